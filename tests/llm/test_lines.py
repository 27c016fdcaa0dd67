import random

from callcast.llm import jobs, jobs_sql
from callcast.llm.lines import remove_repeated_lines
from tests.llm.corpus import make_documents_df, write_corpus
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def test_removes_duplicate_windows_and_merges_overlapping_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n b\r\n\nc\nd\n\ny\na\nb\nc",
        "a\nb",
        "p\nq\nr\nz\np\nq\nr",
        "b\nc\nd",
    ]
    rows = (
        remove_repeated_lines(make_documents_df(spark, texts)).sort("doc_id").collect()
    )
    assert [
        (row.text, row.n_removed_lines, list(map(tuple, row.removed_spans)))
        for row in rows
    ] == [
        ("a\nb\nc\nd", 0, []),
        ("x\n\ny", 8, [(1, 5), (8, 10)]),
        ("a\nb", 0, []),
        ("p\nq\nr\nz", 3, [(4, 6)]),
        ("", 3, [(0, 2)]),
    ]


def test_job_matches_reference_sql(spark, medium_data, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(
            "\n".join(rng.choices([*"abcdefg", " a", ""], k=rng.randrange(12)))
            for _ in range(200)
        ),
    ]
    for data_dir in (
        medium_data,
        write_corpus(tmp_path, [(n, text, "en") for n, text in enumerate(texts)]),
    ):
        result_df = jobs.deduplicated_lines(spark, data_dir).drop("removed_spans")
        assert_same_rows(result_df, run_sql(jobs_sql.DEDUPLICATED_LINES, data_dir))


def test_preserves_edge_case_rows_and_passthrough_columns(odd_documents):
    result_df = remove_repeated_lines(odd_documents)
    expected_df = odd_documents.drop("n_lines")
    assert_same_rows(result_df.select(expected_df.columns), expected_df)
    assert collect_sorted_rows(result_df.where("doc_id < 5"), "doc_id", "n_lines") == [
        (1, 0),
        (2, 0),
        (3, 4),
        (4, 9_000),
    ]


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (None, ""),
    ]


def test_plan_uses_partial_aggregation_and_no_python_udfs(spark):
    plan = get_physical_plan(remove_repeated_lines(make_documents_df(spark, ["a"])))
    assert "partial_min" in plan and "Python" not in plan and "Arrow" not in plan


def test_downstream_filter_does_not_recompute_split(spark):
    result_df = remove_repeated_lines(make_documents_df(spark, ["a"]))
    assert get_physical_plan(result_df.where("n_removed_lines > 0")).count(
        "split("
    ) == get_physical_plan(result_df).count("split(")
