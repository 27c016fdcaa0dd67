"""Jobs that audit model inputs for look-ahead bias, label leakage, timezone errors and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, every, struct, when

from callcast.domain import features
from callcast.domain.features import KEY, LABEL
from callcast.domain.messages import get_latest_messages
from callcast.functions.times import (
    elapsed_since,
    is_repeated,
    is_skipped,
    parse_in_zone,
    whole_weeks,
)
from callcast.functions.zones import usable_zone
from callcast.operators import screening
from callcast.sources.schemas import CALL_FEED, DEFAULT_TIMEZONE
from callcast.sources.tables import read_calls, read_table

_COMPLETION_FLAGS = ("cancel_complete", "status_request_complete")


def _durations_in_weeks(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: whole_weeks(col(name)) for name in features.MODEL_DURATIONS}
    )


def hindsight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations and tickets by timing relative to the call start, with each group's core-topic rate."""
    calls = read_calls(spark, data_dir, "reservation_id")
    events = calls.unpivot(
        ["call_start_time", "reservation_id", LABEL],
        list(features.POST_START_EVENTS),
        "event",
        "at",
    )
    event_time = col("at")
    call_start = col("call_start_time")
    timing = (
        when(event_time.isNull(), "absent")
        .when(call_start.isNull(), "no_start")
        .when(event_time < call_start, "before")
        .when(event_time == call_start, "equal")
        .otherwise("after")
    )
    label = when(col(LABEL).isin(0, 1), col(LABEL))
    return events.groupBy("event", timing.alias("timing")).agg(
        count("*").alias("n"),
        count(label).alias("labelled"),
        avg(label).alias("core_rate"),
        count_distinct("reservation_id").alias("reservations"),
    )


def label_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each predictor and post-call column predicts the label on its own, to detect leakage."""
    post_call_cols = ["touches_to_resolve", *_COMPLETION_FLAGS]
    calls = read_calls(spark, data_dir, *_COMPLETION_FLAGS).withColumn(
        "_hindsight", struct(*post_call_cols)
    )
    feature_table = _durations_in_weeks(
        features.build_feature_table(calls, "_hindsight.*")
    )
    columns = [
        *(predictor.name for predictor in features.ALL_PREDICTORS),
        *post_call_cols,
    ]
    return screening.label_leak_scan(feature_table, columns, LABEL).withColumnRenamed(
        "pure_rows", "pure_calls"
    )


def timezone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nonexistent and ambiguous check-in times (e.g. DST) per logged timezone, and the error from ignoring it."""
    # Check-in times have low cardinality, so aggregate first to reduce timezone conversions.
    checkins = read_calls(spark, data_dir).groupBy("timezone_hotel", "checkin").count()
    checkin, zone = col("checkin"), col("zone")
    offset_error = elapsed_since(
        parse_in_zone(checkin, DEFAULT_TIMEZONE), parse_in_zone(checkin, zone)
    )
    dst_counts = (
        F.sum(
            when(predicate(checkin, zone), col("count")).when(zone.isNotNull(), 0)
        ).alias(name)
        for name, predicate in (
            ("skipped_checkins", is_skipped),
            ("repeated_checkins", is_repeated),
        )
    )
    return (
        checkins.withColumn("zone", usable_zone("timezone_hotel"))
        .groupBy("timezone_hotel")
        .agg(
            F.sum("count").alias("n"),
            every(zone.isNotNull()).alias("is_valid"),
            *dst_counts,
            F.min(offset_error).alias("min_shift"),
            F.max(offset_error).alias("max_shift"),
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's drift (PSI) from the history to new feed calls, and count calls with unseen values."""
    calls = read_calls(spark, data_dir)
    new_calls = get_latest_messages(read_table(spark, data_dir, CALL_FEED)).join(
        calls.select(KEY), KEY, "left_anti"
    )
    baseline, current = (
        _durations_in_weeks(features.with_predictors(df)) for df in (calls, new_calls)
    )
    drift = screening.population_stability(
        baseline,
        current,
        [predictor.name for predictor in features.CALL_TIME_PREDICTORS],
    )
    return drift.withColumnsRenamed(
        {"column_name": "predictor", "unseen_rows": "unseen_calls"}
    )
