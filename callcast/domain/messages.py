"""Parse, validate and deduplicate records from the call feed and the outcome log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from callcast.domain.features import KEY, LABEL
from callcast.functions.flags import is_binary
from callcast.functions.times import parse_wall_clock
from callcast.operators.records import latest_per_key
from callcast.sources.schemas import TIME_COLUMNS

ACCEPTED = "accepted"

# Ordering columns for deduplication: the record that sorts last is kept for each call.
MESSAGE_ORDER = ("sent_at", "message_id")
OUTCOME_ORDER = ("recorded_at", "outcome_id")


def message_status() -> Column:
    """Return a raw message's validation status: ``ACCEPTED`` or the rejection reason."""
    invalid_start = parse_wall_clock(col("call_start_time")).isNull()
    return (
        when(col(KEY).isNull(), "no_call_id")
        .when(invalid_start, "no_start")
        .otherwise(ACCEPTED)
    )


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse the time columns as ``timestamp_ntz``, and add an ``unreadable_times`` count and a ``status``."""
    parsed_times = {name: parse_wall_clock(col(name)) for name in TIME_COLUMNS}
    error_count = sum(
        (col(name).isNotNull() & parsed.isNull()).cast("int")
        for name, parsed in parsed_times.items()
    )
    return feed.withColumns(
        {**parsed_times, "unreadable_times": error_count, "status": message_status()}
    )


def get_accepted_messages(feed: DataFrame) -> DataFrame:
    """Return the raw messages that have a call ID and a parseable start time."""
    return feed.where(message_status() == ACCEPTED)


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid messages with their raw values and ``status``."""
    return (
        feed.withColumn("status", message_status())
        .where(col("status") != ACCEPTED)
        .distinct()
    )


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest accepted message for each call, with its time columns parsed."""
    return parse_messages(
        latest_per_key(get_accepted_messages(feed), [KEY], MESSAGE_ORDER)
    )


def is_usable_outcome() -> Column:
    return col(KEY).isNotNull() & is_binary(col(LABEL))


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome for each call among those with a 0/1 label."""
    return latest_per_key(outcomes.where(is_usable_outcome()), [KEY], OUTCOME_ORDER)
