import pytest

import corpus_pipeline
from callcast import cli
from callcast.llm import decontamination, jobs
from callcast.llm.simhash import HammingIndex
from callcast.llm.tables import DOCUMENTS, read_columns
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import SLOW_PLAN_OPERATORS, measured, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("coalescing")

FOOTER = "\n".join(generate_text(seed, 8) for seed in (-1_001, -1_002, -1_003))
BENCHMARK_ITEM = generate_text(2_000, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 64), "en" if doc_id % 4 else "de")
    for doc_id in range(100, 300)
]
TOXIC_DOCS = [(doc_id, generate_toxic_text(doc_id), "en") for doc_id in range(300, 360)]
LABELS = [(doc_id, 1, int(doc_id >= 300)) for doc_id in range(100, 350)]

JOBS = [*cli.discover_jobs([jobs]).values(), corpus_pipeline.run]


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    injected_texts = {
        400: f"{generate_text(400, 40)}\n{FOOTER}",
        401: f"{generate_text(401, 40)}\n{FOOTER}",
        402: FOOTER,
        403: generate_text(100, 64),
        404: replace_words(generate_text(101, 64), 30),
        405: f"{generate_text(405, 20)} {BENCHMARK_ITEM} {generate_text(406, 14)}",
    }
    docs = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *((doc_id, text, "en") for doc_id, text in injected_texts.items()),
    ]
    mixture_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, docs, LABELS, [(1, BENCHMARK_ITEM)]),
        str(tmp_path / "out"),
    )

    remaining_ids = {doc_id for doc_id, _, _ in docs}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(300, 360), [402], [403, 404], [405]]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        remaining_ids = remaining_ids - set(dropped_ids)
        assert stage_df.columns == corpus_pipeline.COLUMNS and collect_sorted_rows(
            stage_df, "doc_id"
        ) == sorted(zip(remaining_ids))
    expected_rows = [
        (text, len(text)) for text in (injected_texts[400], generate_text(401, 40))
    ]
    assert sorted(expected_rows) == collect_sorted_rows(
        stage_df.where("doc_id >= 400"), "text", "n_chars"
    )
    assert {
        row.doc_id for row in mixture_df.collect()
    } <= remaining_ids and mixture_df.count() == pytest.approx(
        len(remaining_ids), rel=0.1
    )


def test_decontamination_uses_hamming_radius_and_drops_trimmed_or_edited_leaks(
    spark, tmp_path, monkeypatch
):
    def hamming_index_spy(stored, radius):
        radii.append(radius)
        return HammingIndex(stored, radius)

    # The trimmed and edited variants of the benchmark item are synthetic test data.
    radii, words = [], BENCHMARK_ITEM.split()
    variants = [
        " ".join(words[3:]),
        " ".join(words[:-3]),
        replace_words(BENCHMARK_ITEM, 1),
        " ".join(words[:15]),
    ]
    docs = [
        (doc_id, f"{generate_text(1, 20)} {variant} {generate_text(2, 20)}", "en")
        for doc_id, variant in enumerate(variants)
    ]
    data_dir = write_corpus(tmp_path, docs, benchmark=[(1, BENCHMARK_ITEM)])
    monkeypatch.setattr(decontamination, "HammingIndex", hamming_index_spy)
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, read_columns(spark, data_dir, DOCUMENTS), data_dir
    )
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [(3,)] and radii == [10]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    data_dir = write_corpus(
        tmp_path,
        [*CLEAN_DOCS, *((*row, None) for row in EDGE_CASE_ROWS)],
        LABELS,
        [(1, BENCHMARK_ITEM), (None, None)],
    )
    input_df = read_columns(spark, data_dir, DOCUMENTS).where("lang IS NULL")
    output_rows = collect_sorted_rows(
        stage(spark, with_conflicting_columns(input_df), data_dir), *input_df.columns
    )
    input_rows = collect_sorted_rows(input_df)
    if name == "near_duplicates":
        assert output_rows == list(dict.fromkeys(input_rows))
    elif name == "mixing":
        assert output_rows and all(
            row in input_rows and row[1].strip() for row in output_rows
        )
    else:
        assert output_rows == input_rows


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables_without_slow_plan_operators(spark, tmp_path, job):
    with measured(spark) as metrics:
        assert job(spark, write_corpus(tmp_path)).collect() == []
    assert metrics.plans and not [
        operator for operator in SLOW_PLAN_OPERATORS if operator in metrics.plans
    ]
