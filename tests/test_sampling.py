import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    floor,
    lit,
    nullif,
    row_number,
    sequence,
)

from callcast.operators import sampling
from callcast.operators.records import require_partition
from callcast.plans import preparation_sql
from callcast.plans import sampling as jobs
from tests.support import (
    assert_same_rows,
    make_call,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

# Row count -> (train, test, validate) sizes, using half-to-even rounding.
EXPECTED_SPLIT_SIZES = {
    0: (0, 0, 0),
    1: (1, 0, 0),
    5: (3, 2, 0),
    15: (9, 4, 2),
    25: (15, 8, 2),
    50_000: (30_000, 15_000, 5_000),
}


def sizes(df):
    counts = dict(df.groupBy("split").count().collect())
    return tuple(counts.get(name, 0) for name in sampling.SPLITS)


def assert_unbiased_sample(df, is_sampled, expected_fraction, *group_columns):
    for group_column in group_columns:
        for _, size, actual_fraction in (
            df.groupBy(group_column)
            .agg(F.count("*"), avg(is_sampled.cast("int")))
            .collect()
        ):
            assert size < 100 or abs(
                actual_fraction - expected_fraction
            ) <= 2.5 / math.sqrt(size)


@pytest.mark.parametrize("count", EXPECTED_SPLIT_SIZES)
def test_split_sizes_are_exact(spark, count):
    assert (
        sizes(sampling.three_way_split(spark.range(count), "id"))
        == EXPECTED_SPLIT_SIZES[count]
    )


def test_split_sizes_are_exact_per_stratum(spark):
    strata_df = spark.range(1).select(explode(lit([1, 5, 15, 25])).alias("size"))
    df = strata_df.select(
        nullif("size", lit(15)).alias("stratum"), explode(sequence(lit(1), "size"))
    )
    split_df = sampling.stratified_split(df, "col", ["stratum"])
    for stratum in (1, 5, None, 25):
        assert (
            sizes(split_df.where(col("stratum").eqNullSafe(stratum)))
            == EXPECTED_SPLIT_SIZES[stratum or 15]
        )


def test_histogram_split_boundaries_match_global_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_HISTOGRAM_BITS", 3)
    monkeypatch.setattr(sampling, "_LISTED_DRAWS", 10)
    df = spark.range(3_000)
    random_key = sampling.random_draw(["id"], 1)
    actual = sampling.random_parts(df, random_key, lambda count: [0, 1, 1_234, count])
    rank = row_number().over(Window.orderBy(random_key))
    expected = 1 + (rank > 1).cast("int") + (rank > 1_234).cast("int")
    assert collect_sorted_rows(
        df.select("id", actual.alias("part"))
    ) == collect_sorted_rows(df.select("id", expected.alias("part")))


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.three_way_split(df, "id", seed),
        lambda df, seed: sampling.stratified_split(df, "id", ["class"], seed),
        lambda df, seed: sampling.assign_folds(df, "id", 5, seed),
        lambda df, seed: sampling.sample_fraction(df, 0.6, "id", seed),
        lambda df, seed: sampling.sample_fraction(df.select("class"), 0.6, seed=seed),
    ],
    ids=["three_way", "stratified", "folds", "sample_by_key", "sample_of_copies"],
)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark, draw):
    df = spark.range(2_000).withColumn("class", col("id") % 13)
    baseline = collect_sorted_rows(draw(df, 1))
    assert baseline == collect_sorted_rows(
        draw(df.repartition(3).sortWithinPartitions(desc("id")), 1)
    )
    assert baseline != collect_sorted_rows(draw(df, 2))


def test_split_assignment_is_unbiased(spark, medium_data):
    for split_df in (
        jobs.three_way_split(spark, medium_data),
        jobs.stratified_split(spark, medium_data),
    ):
        for name, fraction in zip(sampling.SPLITS, (0.6, 0.3, 0.1), strict=True):
            assert_unbiased_sample(
                split_df,
                col("split") == name,
                fraction,
                "core_topic",
                floor(col("call_id") / 1_000),
            )


def test_union_of_saved_splits_equals_modelling_table(spark, awkward_data, tmp_path):
    assert sizes(jobs.three_way_split(spark, awkward_data, str(tmp_path))) == (
        480,
        240,
        80,
    )
    train_df, test_df, validation_df = (
        spark.read.parquet(f"{tmp_path}/sets/*/*/split={name}")
        for name in sampling.SPLITS
    )
    assert_same_rows(
        train_df.union(test_df).union(validation_df),
        run_sql(preparation_sql.CALL_FEATURES, awkward_data),
    )


@pytest.mark.parametrize(
    ("keys", "complaint"), [([1, None], "not be null"), ([1, 2, 2], "must be unique")]
)
def test_split_rejects_null_or_duplicate_keys(spark, tmp_path, keys, complaint):
    with pytest.raises(ValueError, match=complaint):
        jobs.three_way_split(
            spark, write_tables(tmp_path, calls=[make_call(key) for key in keys])
        )


def test_require_partition_rejects_overlapping_or_incomplete_splits(spark):
    with pytest.raises(RuntimeError, match="2 values"):
        require_partition(spark.range(4), spark.range(3).union(spark.range(1)), "id")


def test_fold_sizes_differ_by_at_most_one(spark):
    fold_sizes = dict(
        sampling.assign_folds(spark.range(1_003), "id", 5)
        .groupBy("fold")
        .count()
        .collect()
    )
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5] and sorted(fold_sizes.values()) == [
        200,
        200,
        201,
        201,
        201,
    ]


def test_sample_size_is_exact_and_duplicates_are_sampled_individually(
    spark, awkward_data
):
    feed_counts = Counter(
        collect_sorted_rows(
            run_sql(
                "SELECT message_id, sent_at, call_id, call_source FROM call_feed",
                awkward_data,
            )
        )
    )
    sample_counts = Counter(
        collect_sorted_rows(jobs.sample_fraction(spark, awkward_data))
    )
    assert (
        sample_counts.total() == round(0.6 * feed_counts.total())
        and sample_counts <= feed_counts
    )
    [(most_common_row, duplicate_count)] = feed_counts.most_common(1)
    assert abs(
        sample_counts[most_common_row] / duplicate_count - 0.6
    ) <= 2.5 / math.sqrt(duplicate_count)


def test_permute_columns_returns_random_permutation(spark):
    permuted_df = sampling.permute_columns(spark.range(2_000), "id", ["id"], "other")
    pairs_df = permuted_df.select("id", col("other.id").alias("of"))
    assert (
        collect_sorted_rows(pairs_df, "of")
        == collect_sorted_rows(pairs_df, "id")
        == [(i,) for i in range(2_000)]
    )
    assert abs(pairs_df.corr("id", "of")) < 0.1
