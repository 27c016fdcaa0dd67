"""Tests for operators that mitigate data skew by distributing hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from callcast.operators import joins
from callcast.operators.ordering import (
    SLICE,
    descending_key,
    reverse_running_max,
    previous_values,
    rank_rows,
    running_totals,
)
from callcast.operators.records import latest_per_key
from callcast.operators.sampling import number_duplicates
from callcast.runtime import create_small_dataframe
from tests.support import (
    assert_same_rows,
    measured,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null, and the rest are evenly distributed."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1_000)
    return spark.range(NUM_ROWS, numPartitions=8).select(
        "id", key.alias("key"), (xxhash64("id") % 9).alias("amount")
    )


def get_max_partition_size(df):
    return max(
        Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist()).values()
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_window_function_with_balanced_partitions(skewed, by):
    totals_df = running_totals(skewed, by, [descending_key("id")], ["amount"])
    assert get_max_partition_size(totals_df) < NUM_ROWS / 5

    window = Window.partitionBy(*by)
    expected_df = skewed.withColumns(
        {
            "amount_through": F.sum("amount").over(
                window.orderBy(descending_key("id"))
            ),
            "amount_total": F.sum("amount").over(window),
        }
    ).withColumn("peak", F.max("amount_through").over(window.orderBy("id")))
    assert_same_rows(
        reverse_running_max(totals_df, by, ["id"], "amount_through", "peak").drop(
            SLICE
        ),
        expected_df,
    )


@pytest.mark.usefixtures("coalescing")
def test_rank_rows_with_single_partition(spark):
    ranked_df = rank_rows(
        spark.range(5).withColumn("odd", col("id") % 2), ["odd"], [descending_key("id")]
    )
    assert collect_sorted_rows(ranked_df, "id", "rank", "size") == [
        (0, 3, 3),
        (1, 2, 2),
        (2, 2, 3),
        (3, 1, 2),
        (4, 1, 3),
    ]


@pytest.mark.parametrize("slices", [1, 8])
def test_null_handling_is_independent_of_partition_count(spark, slices):
    df = spark.range(100, numPartitions=slices).withColumn(
        "amount", when(col("id").isin(40, 41), col("id"))
    )
    totals_df = running_totals(df, [], ["id"], ["amount"])
    assert totals_df.select(SLICE).distinct().count() == slices
    assert (
        collect_sorted_rows(totals_df, "amount_through", "amount_total")
        == [(0, 81)] * 40 + [(40, 81)] + [(81, 81)] * 59
    )
    previous = collect_sorted_rows(
        previous_values(df, [], ["id"], ["amount"]), "id", "previous_amount"
    )
    assert [value for _, value in previous] == [None] * 41 + [40] + [41] * 58


def test_physical_plan_size_is_bounded_with_many_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        ranked_df = rank_rows(
            spark.range(3_000, numPartitions=300).withColumn("odd", col("id") % 2),
            ["odd"],
            ["id"],
        )
        assert get_physical_plan(ranked_df).count("CASE WHEN") <= 2 * 9
        assert collect_sorted_rows(ranked_df, "id", "rank") == [
            (i, i // 2 + 1) for i in range(3_000)
        ]


def test_running_totals_shuffle_rows_once(spark, skewed):
    with measured(spark) as metrics:
        running_totals(skewed, ["key"], ["id"], ["amount"]).toArrow()
    assert NUM_ROWS <= metrics.shuffled < 1.05 * NUM_ROWS


def test_ranks_are_deterministic_after_shuffle_output_loss(spark, skewed):
    ranked_df = rank_rows(skewed, ["key"], ["id"])
    expected = collect_sorted_rows(ranked_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(ranked_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join_with_balanced_partitions(
    spark, skewed, how
):
    lookup_df = create_small_dataframe(
        spark,
        [(key, str(key)) for key in (None, *range(1, 900, 2))],
        "key int, name string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
        assert get_max_partition_size(joined_df) < NUM_ROWS / 5
        assert_same_rows(
            joined_df, joins.null_safe_join(skewed, lookup_df, ["key"], how)
        )


def test_hot_key_detection_returns_only_frequent_keys(skewed):
    assert len(joins.hot_key_hashes(skewed, ["key"])) == 2
    assert joins.hot_key_hashes(skewed, ["id"]) == []


def test_broadcast_if_small_respects_row_limit(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_dfs = [
            joins.broadcast_if_small(spark.range(10), limit) for limit in (10, 9)
        ]
        plans = [
            get_physical_plan(skewed.join(lookup_df, "id")) for lookup_df in lookup_dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_exclude_keys_is_null_safe(spark):
    def make_keys_df(*keys):
        return create_small_dataframe(spark, zip(keys), "key bigint")

    df = make_keys_df(1, 2, 2, None)
    assert collect_sorted_rows(
        joins.exclude_keys(df, make_keys_df(1, None), "key")
    ) == [(2,), (2,)]
    assert collect_sorted_rows(joins.exclude_keys(df, make_keys_df(), "key")) == [
        (1,),
        (2,),
        (2,),
        (None,),
    ]
    assert collect_sorted_rows(
        joins.exclude_keys_multi(df, [make_keys_df(1, 1), make_keys_df(2, 5)], "key")
    ) == [(None,)]


def test_latest_per_key_uses_partial_aggregation(skewed):
    assert "partial_max_by" in get_physical_plan(
        latest_per_key(skewed, ["key"], ["id"])
    )


def test_number_duplicates_distributes_large_group_across_partitions(spark):
    numbered_df = number_duplicates(
        spark.range(200_000).select(lit("same").alias("text")), "copy"
    )
    assert (
        numbered_df.agg(count("*"), count_distinct("copy"), F.max("copy") + 1).first()
        == (200_000,) * 3
    )
    assert get_max_partition_size(numbered_df) < 60_000
