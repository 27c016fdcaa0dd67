"""Test curves against a hand-computed example and approximate jobs against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, rand, when

from callcast.domain.rules_sql import LATEST_SCORES, FEATURES, SCORED_CALLS
from callcast.operators import comparison, roc, thresholds, uncertainty
from callcast.operators.running_auc import approx_running_auc
from callcast.plans import comparisons, curves, curves_sql, exploration
from callcast.runtime import create_small_dataframe
from tests.support import brute_force_auc, collect_sorted_rows, run_sql, settings

SCORES_AND_LABELS = [
    (0.9, 1),
    (0.8, 1),
    (0.8, 0),
    (0.6, 1),
    (0.6, 0),
    (0.4, 0),
    (0.3, 1),
    (0.1, 0),
]


@pytest.fixture
def example(spark):
    invalid_rows = [(None, 1), (math.nan, 0), (0.7, None), (0.7, -1)]
    return roc.labelled_scores(
        create_small_dataframe(
            spark, SCORES_AND_LABELS + invalid_rows, "p double, y int"
        ),
        "p",
        "y",
    )


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_placement_values(scores, labels):
    concordance = (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    return concordance.mean(axis=1), concordance.mean(axis=0)


def compute_delong_standard_error(pos_placements, neg_placements):
    return math.sqrt(
        sum(
            values.var(ddof=1) / len(values)
            for values in (pos_placements, neg_placements)
        )
    )


def assert_near_rank(values, estimate, quantile):
    target_rank = quantile * len(values)
    tolerance = 0.001 * len(values) + 1
    assert estimate in set(values)
    assert (values < estimate).sum() <= target_rank + tolerance and (
        values <= estimate
    ).sum() >= target_rank - tolerance


def test_tied_scores_form_one_roc_point(example):
    assert collect_sorted_rows(roc.roc_curve(example), "fp", "tp", "cutoff") == [
        (0, 0, math.inf),
        (0, 1, 0.9),
        (1, 2, 0.8),
        (2, 3, 0.6),
        (3, 3, 0.4),
        (3, 4, 0.3),
        (4, 4, 0.1),
    ]
    assert collect_sorted_rows(roc.roc_vs_chance(example)) == [
        (4, 4, 0.6875, 0.1875, 0.25)
    ]


def test_thresholds_match_hand_computed_values(example):
    thresholds_df = thresholds.select_threshold(example, [0, 25, 74, 100])
    assert collect_sorted_rows(thresholds_df, "max_fpr_percent", "cutoff") == [
        (0, 0.9),
        (25, 0.8),
        (74, 0.6),
        (100, 0.3),
    ]
    assert collect_sorted_rows(
        thresholds.cost_optimal_threshold(example, [(1, 1)], 0.6)
    ) == [(1, 1, 0.9, 0, 3, 3, 3)]
    vertices = collect_sorted_rows(
        thresholds.roc_convex_hull(example), "corner", "cutoff"
    )
    assert vertices == [(1, math.inf), (2, 0.9), (3, 0.3), (4, 0.1)]


def test_large_counts_do_not_overflow_or_drop_hull_vertices(spark):
    n = 10**13
    scores = create_small_dataframe(
        spark,
        [(0.9, n + 1, n), (0.5, n + 2, n + 1)],
        "score double, pos bigint, neg bigint",
    )
    assert collect_sorted_rows(thresholds.roc_convex_hull(scores), "cutoff") == [
        (0.5,),
        (0.9,),
        (math.inf,),
    ]
    assert roc.roc_area(scores).first().auc == pytest.approx(0.5)


def test_compare_models_counts_flags_per_class_and_propagates_nulls(spark):
    df = spark.range(15_000).select(
        (col("id") >= 7_233).cast("int").alias("actual"), "id"
    )
    df = df.withColumns({"perfect": col("actual"), "patchy": when(col("id") > 0, 1)})
    report = comparison.compare_models(df, ["actual"], ["perfect", "patchy"])
    assert collect_sorted_rows(report) == [
        (0, 7_233, 0, None),
        (1, 7_767, 7_767, 7_767),
    ]


def test_auc_difference_matches_brute_force_and_z_is_null_for_equal_rankings(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    a = rng.integers(0, 20, 300) / 20
    c = rng.random(300)
    models = {"a": a, "b": a**2, "c": c}
    scores_pdf = pd.concat(
        pd.DataFrame({"id": range(300), "model": m, "p": p, "y": labels})
        for m, p in models.items()
    )
    df = create_small_dataframe(
        spark,
        scores_pdf.itertuples(index=False),
        "id int, model string, p double, y int",
    )
    result = {
        row[:2]: row
        for row in uncertainty.auc_difference_test(
            df, "id", "model", "p", "y"
        ).collect()
    }

    assert (result["a", "b"].std_error, result["a", "b"].z) == (0, None)
    std_error = compute_delong_standard_error(
        *map(
            np.subtract,
            compute_placement_values(a, labels),
            compute_placement_values(c, labels),
        )
    )
    assert result["a", "c"].z == pytest.approx(
        (brute_force_auc(a, labels) - brute_force_auc(c, labels)) / std_error
    )


def test_perfect_vs_constant_model_has_zero_std_error_and_null_z(spark):
    labels_df = spark.range(1_001).withColumn("y", (col("id") % 3 == 0).cast("int"))
    wide_df = labels_df.withColumns({"blind": lit(0.5), "perfect": col("y") / 1})
    long_df = wide_df.unpivot(["id", "y"], ["blind", "perfect"], "model", "p")
    result = collect_sorted_rows(
        uncertainty.auc_difference_test(long_df, "id", "model", "p", "y")
    )
    assert result == [("blind", "perfect", 1_001, 0.5, 1.0, 0.0, None)]


def test_downsampled_roc_curve_is_subset_of_exact_curve_within_tolerance(
    spark, data_dir
):
    downsampled = curves.thinned_roc_curve(spark, data_dir).toPandas()
    exact = run_sql(curves_sql.ROC_CURVE, data_dir).to_pandas().dropna()
    assert len(downsampled.merge(exact)) == len(downsampled)
    for model, points in exact.groupby("model_name"):
        sampled_points = downsampled[downsampled.model_name == model]
        assert len(sampled_points) <= 500 and {math.inf, points.cutoff.min()} <= set(
            sampled_points.cutoff
        )
        distances = np.abs(
            points[["tpr", "fpr"]].to_numpy()[:, None]
            - sampled_points[["tpr", "fpr"]].to_numpy()
        )
        assert distances.max(axis=2).min(axis=1).max() <= 0.005


def test_running_auc_is_within_tolerance_each_day_even_for_clustered_scores(
    spark, data_dir
):
    sql = f"SELECT *, call_start_time::DATE AS day FROM {SCORED_CALLS} WHERE call_start_time IS NOT NULL"
    calls = run_sql(sql, data_dir).to_pandas()
    result = comparisons.approx_running_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        set(zip(calls.model_name, calls.day, strict=True))
    )
    for row in result:
        calls_to_date = calls[
            (calls.model_name == row.model_name) & (calls.day <= row.call_date)
        ]
        assert (row.positives, row.positives + row.negatives) == (
            calls_to_date.core_topic.sum(),
            len(calls_to_date),
        )
        assert row.auc_estimate == pytest.approx(
            brute_force_auc(calls_to_date.score, calls_to_date.core_topic), abs=0.002
        )


def test_running_auc_stays_accurate_with_skewed_daily_volume(spark):
    first_day_df = create_small_dataframe(
        spark,
        [(1, 0.3 + 1e-12, 1, 0), (1, 0.3, 0, 1)],
        "day int, score double, pos int, neg int",
    )
    label = (col("id") >= 50_000).cast("int")
    second_day_df = spark.range(100_000).select(
        lit(2), 0.7 + col("id") * 1e-13, label, 1 - label
    )
    result = collect_sorted_rows(
        approx_running_auc(first_day_df.union(second_day_df), "day")
    )
    # The only discordant pairs are the day 1 positive paired with each day 2 negative.
    exact_auc = 1 - 50_000 / 50_001**2
    assert result == [
        (1, 1, 1, 1.0),
        (2, 50_001, 50_001, pytest.approx(exact_auc, abs=0.002)),
    ]


def test_bootstrap_interval_matches_delong_regardless_of_partitioning(spark, data_dir):
    calls = run_sql(f"SELECT * FROM {SCORED_CALLS}", data_dir).to_pandas()
    result = collect_sorted_rows(comparisons.bootstrap_auc_interval(spark, data_dir))
    groups = [
        group
        for _, group in calls.groupby("model_name")
        if group.core_topic.nunique() == 2
    ]
    for (_, n, auc, lower, upper), group in zip(result, groups, strict=True):
        std_error = compute_delong_standard_error(
            *compute_placement_values(
                group.score.to_numpy(), group.core_topic.to_numpy()
            )
        )
        assert (n, auc) == (
            len(group),
            pytest.approx(brute_force_auc(group.score, group.core_topic)),
        )
        assert (lower, upper) == pytest.approx(
            (auc - 1.96 * std_error, auc + 1.96 * std_error), abs=std_error
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(comparisons.bootstrap_auc_interval(spark, data_dir))
            == result
        )


def test_bootstrap_blocks_aggregate_to_full_dataset(spark):
    df = spark.range(40_000).select(
        (col("id") % 2).alias("y"), (rand(1) + col("id") % 2 / 4).alias("p")
    )
    scores = roc.labelled_scores(df, "p", "y")
    n, auc, lower, upper = uncertainty.bootstrap_auc_interval(scores).first()
    assert (n, auc) == (40_000, pytest.approx(roc.roc_area(scores).first().auc))
    assert 0.003 < auc - lower < 0.007 and 0.003 < upper - auc < 0.007


def test_capacity_thresholds_flag_approximately_the_target_fraction(spark, data_dir):
    scores = run_sql(f"SELECT * FROM {LATEST_SCORES}", data_dir).to_pandas()
    result = curves.approx_capacity_threshold(spark, data_dir).collect()
    assert len(result) == 5 * scores.model_name.nunique()
    for model, percent, n, cutoff in result:
        values = scores.score[scores.model_name == model]
        assert n == len(values)
        assert_near_rank(values, cutoff, 1 - percent / 100)


def test_duration_percentiles_are_within_their_rank_error(spark, data_dir):
    calls = run_sql(f"SELECT * FROM {FEATURES}", data_dir).to_pandas()
    result = exploration.approx_duration_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * 2 * 7
    for duration, label, percentile, n, seconds in result:
        values = calls[duration][calls.core_topic == label].dropna()
        assert n == len(values)
        assert_near_rank(values, seconds, percentile / 100)


def test_estimated_distinct_counts_are_within_five_percent(spark, data_dir):
    tables = {
        name: run_sql(f"SELECT * FROM {name}", data_dir)
        for name in ("calls", "call_feed", "call_outcomes")
    }
    result = exploration.approx_profile(spark, data_dir).collect()
    assert len(result) == sum(table.num_columns for table in tables.values())
    for table, name, n, null_count, estimate in result:
        column = tables[table][name]
        assert (n, null_count) == (len(column), column.null_count)
        assert estimate == pytest.approx(len(column.drop_null().unique()), rel=0.05)
