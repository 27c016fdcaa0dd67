"""Jobs that validate, ingest and merge incoming data. Each is safe to interrupt and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, find_in_set, lit

from callcast.domain import features, messages
from callcast.domain.feature_store import FeatureStore
from callcast.domain.features import KEY
from callcast.domain.history import CallHistory
from callcast.domain.versions import build_feature_versions, get_features_as_of
from callcast.sources.schemas import CALL_FEED, CALL_OUTCOMES, CALLS, TIME_COLUMNS
from callcast.sources.store import AppendTable, JobOutputs
from callcast.sources.tables import read_calls, read_raw_table, read_table

VERSIONS_TABLE = "feature_versions"

MERGED_COLUMNS = (
    KEY,
    *TIME_COLUMNS,
    "timezone_hotel",
    "touches_to_resolve",
    "call_source",
    "cancel_start",
    "cancel_complete",
    "status_request_start",
    "status_request_complete",
    "core_topic",
    "reservation_id",
    "hotel_id",
)


def validate_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return whether each call is valid for modelling, with all rejection reasons for invalid calls.

    Writes each call unchanged to ``accepted`` or ``quarantine``, and the count per reason to ``problem_counts``.
    """
    outputs = JobOutputs(spark, out_dir)
    calls = read_raw_table(spark, data_dir, CALLS)
    accepted = outputs.publish("accepted", features.get_accepted_calls(calls))
    quarantined = outputs.publish("quarantine", features.get_rejected_calls(calls))

    reasons = list(features.rejection_conditions(calls))
    reasons_col = quarantined.columns[-1]
    counts = quarantined.agg(
        *(
            count_if(find_in_set(lit(name), reasons_col) > 0).alias(name)
            for name in reasons
        )
    )
    outputs.write("problem_counts", counts.unpivot([], reasons, "problem", "calls"))

    accepted_results = accepted.select(
        KEY, lit(True).alias("accepted"), lit("").alias("problems")
    )
    return accepted_results.union(quarantined.select(KEY, lit(False), reasons_col))


def ingest_call_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and ingest the raw feed, and return all messages ingested so far with their status.

    Appends parsed messages to ``messages``, partitioned by call date, and invalid ones with their raw text
    to ``quarantine``. Messages stored by a previous run are skipped.
    """
    outputs = JobOutputs(spark, out_dir)
    feed = read_table(spark, data_dir, CALL_FEED)
    parsed = messages.parse_messages(messages.get_accepted_messages(feed).distinct())
    with_call_date = parsed.withColumn("call_date", col("call_start_time").cast("date"))
    rejected = messages.rejected_messages(feed)

    messages_table = AppendTable(
        outputs.table("messages", ["call_date"], with_call_date.schema), ["message_id"]
    )
    quarantine_table = AppendTable(
        outputs.table("quarantine", schema=rejected.schema), ["message_id"]
    )
    messages_table.append_new(with_call_date)
    quarantine_table.append_new(rejected)

    cols = ("message_id", "sent_at", KEY, *TIME_COLUMNS, "unreadable_times", "status")
    return (
        messages_table.read()
        .select(*cols)
        .union(messages.parse_messages(quarantine_table.read()).select(*cols))
    )


def upsert_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new calls, corrections and late-arriving labels into a stored copy of the call history.

    Maintains ``calls``, and quarantines records in ``rejected_messages`` and ``unmatched_outcomes``.
    """
    history = CallHistory(
        JobOutputs(spark, out_dir), read_calls(spark, data_dir, *CALLS.optional)
    )
    history.merge(
        read_table(spark, data_dir, CALL_FEED),
        read_table(spark, data_dir, CALL_OUTCOMES),
    )
    return history.read().select(*MERGED_COLUMNS, "action")


def refresh_call_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increments: int = 2
) -> DataFrame:
    """Incrementally update the stored feature table from the feed and the outcomes.

    Maintains ``features``, partitioned by call month, alongside the ``upsert_calls`` tables. ``applied_days`` lets
    an interrupted run resume, and ``applied_files`` lets later runs read only new files.
    """
    store = FeatureStore(
        JobOutputs(spark, out_dir), read_calls(spark, data_dir, *CALLS.optional)
    )
    store.catch_up(
        read_table(spark, data_dir, CALL_FEED),
        read_table(spark, data_dir, CALL_OUTCOMES),
        increments,
    )
    return store.features.read()


def call_feature_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every version of each call's feature row with its validity interval (SCD Type 2).

    Writes ``feature_versions``. Intervals run from ``valid_from`` up to ``valid_to``, both UTC and null if unbounded.
    """
    feed = read_table(spark, data_dir, CALL_FEED)
    outcomes = read_table(spark, data_dir, CALL_OUTCOMES)
    versions = build_feature_versions(read_calls(spark, data_dir), feed, outcomes)
    return JobOutputs(spark, out_dir).publish(VERSIONS_TABLE, versions)


def rebuild_with_saved_versions(
    spark: SparkSession, data_dir: str, instant: str
) -> DataFrame:
    """Return the feature table as of a UTC instant. ``data_dir`` is the ``call_feature_history`` output directory."""
    return get_features_as_of(
        JobOutputs(spark, data_dir).table(VERSIONS_TABLE).read(), instant
    )
