"""Individual data preparation steps, exposed as standalone jobs so each step's output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callcast.domain import features
from callcast.domain.features import KEY, LABEL, LEAKY_FLAG, WEEKDAY, to_instant
from callcast.domain.scores import PROBABILITY_THRESHOLD, get_latest_scores
from callcast.functions import flags, times
from callcast.operators import columns, encoding
from callcast.sources.schemas import CALL_SCORES, DEFAULT_TIMEZONE, TIME_COLUMNS
from callcast.sources.tables import read_calls, read_table


def _known_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.mask_future_data(read_calls(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call history and validate its schema, keeping any extra columns."""
    return read_calls(spark, data_dir)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls as of their start time, with all derived columns alongside their source columns."""
    return features.with_features(read_calls(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``touches_to_resolve``, which is only known after the call."""
    return columns.drop_columns(read_calls(spark, data_dir), "touches_to_resolve")


def drop_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the completion flags, which are only known after the call."""
    return columns.drop_by_suffix(
        read_calls(spark, data_dir), features.POST_CALL_SUFFIX
    )


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calls whose reservation was already cancelled at call start."""
    cancelled = col("reservation_cancelled")
    return _known_at_start(spark, data_dir).select(
        KEY, cancelled, flags.presence_flag(cancelled).alias("is_cancelled")
    )


def conjunction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag core calls that already had a ticket at call start."""
    flag = flags.conjunction_flag(col(LABEL), col("ticket_created"))
    return _known_at_start(spark, data_dir).select(
        KEY, LABEL, "ticket_created", flag.alias(LEAKY_FLAG)
    )


def class_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each call's label as the 0/1 outcome used in reports."""
    return read_calls(spark, data_dir).select(
        KEY, flags.class_indicator(col(LABEL)).alias("actual_results")
    )


def threshold_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged scores, classified as positive when strictly above 0.6."""
    scores = get_latest_scores(read_table(spark, data_dir, CALL_SCORES))
    return scores.withColumn(
        "prediction", flags.threshold_classify(col("score"), PROBABILITY_THRESHOLD)
    )


def parse_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four timestamps logged in Amsterdam local time to UTC."""
    utc_cols = (
        times.wall_clock_in(to_instant(c), "UTC").alias(f"{c}_utc")
        for c in TIME_COLUMNS
        if c != "checkin"
    )
    return read_calls(spark, data_dir).select(KEY, *utc_cols)


def parse_in_row_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each check-in time from its hotel's time zone to UTC."""
    checkin_utc = times.wall_clock_in(to_instant("checkin"), "UTC")
    return read_calls(spark, data_dir).select(
        KEY, "checkin", "timezone_hotel", checkin_utc.alias("checkin_utc")
    )


def to_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each call's start time to Unix epoch seconds."""
    start_epoch = times.to_epoch_seconds(to_instant("call_start_time"))
    return read_calls(spark, data_dir).select(
        KEY, "call_start_time", start_epoch.alias("call_start_epoch")
    )


def from_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each start time from epoch seconds back to Amsterdam local time. Times in a DST gap are shifted."""
    restored = times.wall_clock_in(
        times.from_epoch_seconds(col("call_start_epoch")), DEFAULT_TIMEZONE
    )
    return to_epoch_seconds(spark, data_dir).withColumn("restored_start_time", restored)


def elapsed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds from ticket creation, cancellation and booking to each call's start."""
    start = to_instant("call_start_time")
    ages = (
        times.elapsed_since(to_instant(event), start).alias(age)
        for age, event in features.AGE_EVENT_COLUMNS.items()
    )
    return _known_at_start(spark, data_dir).select(KEY, *ages)


def time_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds from each call's start to check-in, negative if check-in has already passed."""
    seconds_to_checkin = times.time_until(
        to_instant("checkin"), to_instant("call_start_time")
    )
    return read_calls(spark, data_dir).select(
        KEY, seconds_to_checkin.alias("distance_to_checkin")
    )


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday on which each call started, in Amsterdam local time."""
    return read_calls(spark, data_dir).select(
        KEY, times.weekday_label(col("call_start_time")).alias(WEEKDAY.name)
    )


def as_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's level index for every categorical column in the feature table."""
    feature_table = features.build_feature_table(read_calls(spark, data_dir))
    encoded = encoding.as_categorical(feature_table, features.CATEGORICAL_VARIABLES)
    return encoded.select(
        KEY, *(f"{category.name}_index" for category in features.CATEGORICAL_VARIABLES)
    )


def as_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the weekday as a nominal category, indexing the observed days in order from Sunday."""
    return encoding.as_categorical(weekday_label(spark, data_dir), [WEEKDAY])
