import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from callcast.llm import buckets, jaccard, jobs, jobs_sql, linking
from callcast.llm.arrays import RaggedArray, lengths_to_offsets
from callcast.llm.components import connected_components
from callcast.llm.embeddings import PStableLSH, group_by_cosine
from callcast.llm.jaccard import drop_near_duplicates, group_by_jaccard
from callcast.llm.part_enum import PartEnum
from callcast.llm.rows import to_keyed_rows
from callcast.operators import joins
from callcast.runtime import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_ragged_array(*rows):
    return RaggedArray(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


@pytest.fixture
def guests(monkeypatch):
    """Lower the blocking and skew thresholds, and record the number of cross-block comparisons in each join."""
    comparison_counts = []
    original_meetings = linking._meetings

    def record_comparisons(blocks_df):
        comparison_counts.append(original_meetings(blocks_df).where("is_guest").count())
        return original_meetings(blocks_df)

    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(linking, "SMALL_HOME_BLOCKS", 2)
    monkeypatch.setattr(linking, "_meetings", record_comparisons)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    return comparison_counts


@settings(database=None, deadline=None, max_examples=400)
@given(
    strategies.integers(1, 400),
    strategies.floats(0, 1),
    strategies.integers(5, 10),
    strategies.integers(0, 9_999),
)
def test_sets_at_jaccard_threshold_always_share_a_signature(
    n_common, split_fraction, threshold_tenths, seed
):
    part_enum = PartEnum(Fraction(threshold_tenths, 10))
    n_differences = math.floor(n_common / part_enum.threshold) - n_common
    values = np.random.default_rng(seed).integers(
        1 << 64, size=n_common + n_differences + 1, dtype=np.uint64
    )
    # Evenly spaced differences are the worst case: they affect the most PartEnum partitions.
    values[n_common:-1] = (
        np.arange(n_differences) * ((1 << 32) // max(n_differences, 1)) + seed
    )
    split = n_common + round(split_fraction * n_differences)
    first = values[:split]
    second = np.append(values[:n_common], values[split:-1])
    signatures = part_enum.signatures(make_ragged_array(first, second))
    assert set(signatures.rows(0, 1).values) & set(signatures.rows(1, 2).values)
    assert part_enum.linked(
        make_ragged_array(first),
        make_ragged_array(second, np.append(second, values[-1])),
    ).tolist() == [[True, False]]


def test_unrelated_sets_share_no_signature():
    sets = np.random.default_rng(0).integers(1 << 64, size=(300, 120), dtype=np.uint64)
    signatures = PartEnum().signatures(make_ragged_array(*sets)).values
    assert len(set(signatures)) == len(signatures)


def test_near_duplicates_match_sql_after_shuffle_output_loss(
    spark, medium_data, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_stored = linking.stored

    def drop_shuffle_output_and_store(df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_stored(df)

    monkeypatch.setattr(linking, "stored", drop_shuffle_output_and_store)
    assert_same_rows(
        jobs.near_duplicates(spark, medium_data),
        run_sql(jobs_sql.NEAR_DUPLICATES, medium_data),
    )


def test_large_groups_chains_and_boilerplate_match_sql_across_many_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(linking, "SMALL_HOME_BLOCKS", 8)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    texts = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(1, 3)))
        for _ in range(200)
    ] + [generate_text(3, 30)] * 150
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, rng.randint(1, 30))}"
        for seed in range(100, 200)
    ]
    texts += [
        None,
        "",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "a b c d e f g h i",
        "a b c d e f g h",
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(
        tmp_path, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    assert_same_rows(
        jobs.near_duplicates(spark, data_dir),
        run_sql(jobs_sql.NEAR_DUPLICATES, data_dir),
    )


def test_dense_near_duplicate_cluster_needs_no_cross_block_comparisons(spark, guests):
    texts = [
        replace_words(generate_text(1, 400), position) for position in range(400)
    ] + [generate_text(1, 400)] * 5
    groups_df = group_by_jaccard(make_documents_df(spark, texts))
    assert collect_sorted_rows(groups_df, "component_id", "n_links") == [
        (0, 404)
    ] * 405 and guests == [0]


def test_shared_boilerplate_causes_no_cross_block_comparisons(spark, guests):
    texts = [
        f"{generate_text(0, 30)} {generate_text(seed, 200)} {suffix}"
        for seed in range(1, 151)
        for suffix in ("one", "other")
    ]
    groups_df = group_by_jaccard(make_documents_df(spark, texts))
    assert collect_sorted_rows(groups_df, "component_id", "n_links") == [
        (doc_id - doc_id % 2, 1) for doc_id in range(300)
    ]
    assert guests == [0]


def test_small_blocks_are_batched_into_one_cross_block_comparison(monkeypatch):
    batch_sizes, original_linked = [], PartEnum.linked
    monkeypatch.setattr(
        PartEnum,
        "linked",
        lambda *args: batch_sizes.append(len(args[2])) or original_linked(*args),
    )
    blocks = [
        [
            {
                "item": item,
                "copies": 1,
                "payload": replace_words(generate_text(1, 200), item),
            }
        ]
        for item in range(41)
    ]
    block_rows = [
        {
            "host": 0,
            "is_guest": block is not blocks[0],
            "weight": 4_096,
            "members": block,
        }
        for block in blocks
    ]
    [result] = linking._compare_blocks(
        PartEnum(), [pa.RecordBatch.from_pylist(block_rows)]
    )
    assert result["links"].to_pylist() == [40] + [1] * 40 and batch_sizes == [1, 40]


def test_candidate_filter_prunes_isolated_items_across_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "HASHES_PER_BUCKET", 20)
    texts = [
        generate_text(1, 100),
        generate_text(1, 110),
        None,
        *(generate_text(seed // 2, 60) for seed in range(10, 30)),
    ]
    docs_df = to_keyed_rows(
        make_documents_df(spark, texts), "doc_id", "text"
    ).repartition(5)
    items_df = linking.count_copies(
        jaccard._fingerprint_docs(docs_df, PartEnum()), "n_shingles"
    )
    assert collect_sorted_rows(
        jaccard._filter_candidates(items_df, docs_df, PartEnum(), reach=1), "n_shingles"
    ) == [(96,), (106,)]
    assert (
        jaccard._filter_candidates(items_df, docs_df, PartEnum(), reach=0).count() == 12
    )


def test_any_two_central_items_are_linked():
    rng = np.random.default_rng(4)
    texts = [
        replace_words(generate_text(1, 300), *rng.integers(300, size=rng.integers(8)))
        for _ in range(200)
    ]
    vectors = rng.normal(size=3) + rng.normal(0, 0.3, (200, 3))
    for method, payloads in (
        (PartEnum(), texts),
        (PStableLSH.tuned(0.93, 0.99, 200), vectors.tolist()),
    ):
        items = method.decode(pa.array(payloads))
        central_items = items.take(
            np.flatnonzero(method.central(items, method.centre(items)))
        )
        assert (
            20 < len(central_items) < 180
            and method.linked(central_items, central_items).all()
        )


@pytest.mark.usefixtures("coalescing")
def test_edge_case_documents_are_grouped_and_deduplicated(spark, odd_documents):
    duplicates_df = make_documents_df(
        spark, [(10, replace_words(LONG_TEXT, 5)), (11, generate_text(8, 40))]
    )
    docs_df = odd_documents.unionByName(with_conflicting_columns(duplicates_df))
    assert collect_sorted_rows(
        group_by_jaccard(docs_df), "doc_id", "component_id", "n_links", "kept"
    ) == [
        *((doc_id, doc_id, 0, True) for doc_id in (1, 2, 3)),
        (4, 4, 1, True),
        (5, 5, 0, True),
        (6, 6, 0, True),
        (6, 6, 1, True),
        (6, 6, 1, True),
        (9, 9, 0, True),
        (10, 4, 1, False),
        (11, 11, 1, True),
        (None, 11, 1, False),
        (None, None, 0, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        9,
        11,
        None,
    ]


@pytest.mark.usefixtures("coalescing")
def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((2_000, leaf) for leaf in range(100, 2_001))]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0 if node < 100 else 100) for node in range(1, 2_001) if node != 100
    ]


@pytest.mark.parametrize("vectors", [100, 1_000_000])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(vectors):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(0).normal(size=(2_000, 64, 2))
    )[0].transpose(2, 0, 1)
    lsh = PStableLSH.tuned(0.93, 0.99, vectors)
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    base_sigs, similar_sigs, orthogonal_sigs = (
        lsh.signatures(make_ragged_array(*rows)).values.reshape(2_000, -1)
        for rows in (base, similar, orthogonal)
    )
    assert (base_sigs == similar_sigs).any(axis=1).mean() > 0.975
    # Allow one chance collision even when the expected total is below one.
    assert (base_sigs == orthogonal_sigs).sum() <= max(base_sigs.size / vectors, 1)


def test_embedding_duplicates_match_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(linking, "SMALL_HOME_BLOCKS", 4)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 32))
    vector_groups = [
        centres,
        centres[:60] + rng.normal(0, 0.38, (60, 32)),
        centres[0] + rng.normal(0, 0.1, (120, 32)),
    ]
    vector_groups += [
        centres[0] + rng.normal(0, 0.3, (60, 32)),
        centres[2] + rng.normal(0, 0.1, (50, 32)),
    ]
    rows = [(vector.tolist(), 1) for vector in np.vstack(vector_groups)] + [
        (centres[1].tolist(), 1)
    ] * 40
    rows += [(centres[0].tolist(), label) for label in (2, None, None)] + [
        ([1.0, 0.0], 1),
        ([3e38, 1e-30], 1),
    ]
    rows += [
        (invalid, 1)
        for invalid in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [-math.inf, 1.0],
        )
        * 2
    ]
    data_dir = write_corpus(
        tmp_path,
        embeddings=[
            (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
        ],
    )
    assert_same_rows(
        jobs.embedding_duplicates(spark, data_dir),
        run_sql(jobs_sql.EMBEDDING_DUPLICATES, data_dir),
    )


@pytest.mark.usefixtures("coalescing")
def test_group_by_cosine_handles_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, [1e300, 0.0]),
        (4, [2.0, 0.1]),
        (4, [2.0, 0.1]),
        (4, [0.0, 1.0]),
        (None, None),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    groups_df = group_by_cosine(vectors_df.withColumn("payload", lit(1)))
    assert collect_sorted_rows(groups_df) == [
        (4, 0, 4, True),
        *[(4, 2, 4, True)] * 2,
        (None, 0, None, True),
        (None, 2, 4, False),
    ]
