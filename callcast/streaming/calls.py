"""Streaming jobs over the call feed. See ``StreamJob`` for restart and termination behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from callcast.domain.features import (
    KEY,
    LABEL,
    MODEL_DURATIONS,
    START_FLAGS,
    with_predictors,
)
from callcast.domain.messages import (
    ACCEPTED,
    MESSAGE_ORDER,
    OUTCOME_ORDER,
    get_accepted_messages,
    is_usable_outcome,
    message_status,
    parse_messages,
)
from callcast.domain.scores import score_messages
from callcast.functions.times import hour_start
from callcast.operators.records import latest_per_key
from callcast.plans.logistic import MODEL_TABLE, fit_logistic, load_model
from callcast.runtime import cached
from callcast.sources.schemas import CALL_FEED, CALL_OUTCOMES
from callcast.sources.store import KeyedTable
from callcast.streaming.runner import FILES_PER_BATCH, StreamJob, deduplicate_stream

# A call's first label is late if it is recorded more than this many hours after the call's first message.
LABEL_DEADLINE_HOURS = 48


def _build_live_features(raw_df: DataFrame) -> DataFrame:
    predictors = (
        "call_source",
        *START_FLAGS,
        *MODEL_DURATIONS,
        "is_cancelled",
        "call_start_day",
    )
    return with_predictors(parse_messages(raw_df)).select(
        KEY, "message_id", *predictors
    )


def stream_call_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Update each call's features from its latest accepted message.

    Upserts features into ``live_features`` and rejected messages into ``feed_quarantine``.
    """
    job = StreamJob(spark, data_dir, out_dir, files_per_batch, poll_seconds)
    feed_df = job.read(CALL_FEED).withColumn("status", message_status())
    features_table = KeyedTable(
        job.outputs.table("live_features", schema=_build_live_features(feed_df).schema),
        [KEY],
    )
    quarantine_table = KeyedTable(
        job.outputs.table("feed_quarantine", schema=feed_df.schema), ["message_id"]
    )

    # Keep the latest accepted message per call, and deduplicate rejected messages by message ID.
    is_accepted = col("status") == ACCEPTED
    keyed_df = feed_df.withColumn(
        "subject", when(is_accepted, col(KEY)).otherwise(col("message_id"))
    )
    latest_df = latest_per_key(keyed_df, ["subject", "status"], MESSAGE_ORDER).drop(
        "subject"
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as df:
            features_table.upsert(
                _build_live_features(df.where(is_accepted)), batch_label
            )
            quarantine_table.upsert(df.where(~is_accepted), batch_label)

    job.for_each_batch(latest_df, "live_features", process_batch)
    return features_table.read()


def stream_score_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Score every accepted message once with a saved logistic model, and append the result to ``score_log``.

    If ``model_dir`` is omitted, use the model in ``out_dir``, which the first run fits before streaming.
    """
    job = StreamJob(spark, data_dir, out_dir, files_per_batch, poll_seconds)
    if model_dir is None and not job.outputs.table(MODEL_TABLE).has():
        fit_logistic(spark, data_dir, job.outputs.folder)
    model = load_model(spark, model_dir or job.outputs.folder)

    scored_df = score_messages(
        parse_messages(get_accepted_messages(job.read(CALL_FEED))), model
    )
    score_log_df = scored_df.select(
        "message_id", KEY, "status", "probability", "flagged"
    )
    return job.append(deduplicate_stream(score_log_df, ["message_id"]), "score_log")


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain exact distinct counts of messages, calls and calls with a started cancellation, per hour and source.

    Upserts into ``hourly_volume``.
    """
    job = StreamJob(spark, data_dir, out_dir, files_per_batch, poll_seconds)
    id_cols_by_metric = {
        "messages": col("message_id"),
        "calls": col(KEY),
        "cancel_calls": when(col("cancel_start") == 1, col(KEY)),
    }
    # Streaming does not support distinct aggregations, so deduplicate the IDs before counting them.
    metric_ids_df = parse_messages(get_accepted_messages(job.read(CALL_FEED))).select(
        hour_start(col("call_start_time")).alias("hour_start"),
        "call_source",
        posexplode(array(*id_cols_by_metric.values())).alias("kind", "id"),
    )
    keys = ["hour_start", "call_source"]
    count_exprs = (
        count_if(col("kind") == index).alias(name)
        for index, name in enumerate(id_cols_by_metric)
    )
    volume_df = (
        deduplicate_stream(metric_ids_df.where(col("id").isNotNull()))
        .groupBy(*keys)
        .agg(*count_exprs)
    )
    return job.upsert(volume_df, "hourly_volume", keys)


def stream_label_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Match calls to their outcomes and flag late, missing or changed labels.

    Upserts into ``call_labels``. The two streams are unioned and aggregated by call, so the state holds one small
    row per call, whereas a stream-stream join would retain every record.
    """
    job = StreamJob(spark, data_dir, out_dir, files_per_batch, poll_seconds)
    feed_df = job.read(CALL_FEED).where(col(KEY).isNotNull()).select(KEY, "sent_at")
    outcomes_df = (
        job.read(CALL_OUTCOMES)
        .where(is_usable_outcome())
        .select(KEY, LABEL, *OUTCOME_ORDER)
    )
    events_df = feed_df.unionByName(outcomes_df, allowMissingColumns=True)
    per_call_df = events_df.groupBy(KEY).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.min("recorded_at").alias("first_labelled_at"),
        F.max(struct(*OUTCOME_ORDER, LABEL))[LABEL].alias(LABEL),
        coalesce(F.min(LABEL) != F.max(LABEL), lit(False)).alias("relabelled"),
    )

    deadline = col("first_sent_at") + expr(f"INTERVAL {LABEL_DEADLINE_HOURS} HOURS")
    labelled_at = col("first_labelled_at")
    status = (
        when(labelled_at.isNull(), "missing")
        .when(labelled_at > deadline, "late")
        .otherwise("on_time")
    )
    labels_df = per_call_df.where(col("first_sent_at").isNotNull()).withColumn(
        "status", status
    )
    return job.upsert(labels_df, "call_labels", [KEY])
