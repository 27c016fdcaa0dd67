"""Exploratory data analysis jobs to run before fitting a model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from callcast.domain import features
from callcast.domain.features import LABEL
from callcast.functions.flags import is_binary
from callcast.functions.times import month_label
from callcast.operators import comparison, profiling, quantiles
from callcast.sources.schemas import CALL_FEED, CALL_OUTCOMES, CALLS
from callcast.sources.tables import read_calls, read_raw_table

DURATION_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the call history: data type, null count, exact distinct count, min and max."""
    return profiling.profile_table(read_raw_table(spark, data_dir, CALLS))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history, feed and outcomes tables in one pass each, with approximate distinct counts."""
    profiles = (
        profiling.approx_profile(read_raw_table(spark, data_dir, spec)).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in (CALLS, CALL_FEED, CALL_OUTCOMES)
    )
    return reduce(DataFrame.union, profiles)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and the share of unlabelled calls, per month and overall."""
    month = coalesce(month_label(col("call_start_time")), lit("unknown"))
    return comparison.class_counts(
        read_calls(spark, data_dir).withColumn("call_month", month), LABEL, "call_month"
    )


def _labelled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_predictors(
        read_calls(spark, data_dir).where(is_binary(col(LABEL)))
    )


def duration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core-topic rate per exact decile of the two duration predictors, to reveal nonlinearity."""
    values = quantiles.unpivot_columns(
        _labelled_calls(spark, data_dir), features.MODEL_DURATIONS, "predictor", [LABEL]
    )
    rename_map = {
        "group": "decile",
        "least": "min_seconds",
        "greatest": "max_seconds",
        "rate": "core_rate",
    }
    return quantiles.quantile_groups(
        values, ["predictor"], LABEL, 10
    ).withColumnsRenamed(rename_map)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of all four durations per class."""
    values = quantiles.unpivot_columns(
        _labelled_calls(spark, data_dir), features.DURATIONS, "duration", [LABEL]
    )
    percentiles = quantiles.approx_percentiles(
        values, ["duration", LABEL], DURATION_PERCENTILES
    )
    return percentiles.select(
        "duration", LABEL, "percentile", "n", col("value").alias("value_seconds")
    )


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric predictors and the label."""
    numeric_cols = [
        predictor.name
        for predictor in features.ALL_PREDICTORS
        if not predictor.categorical
    ]
    return profiling.correlations(
        features.build_feature_table(read_calls(spark, data_dir)),
        sorted([*numeric_cols, LABEL]),
    )
