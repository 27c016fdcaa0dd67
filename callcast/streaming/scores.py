"""Streaming jobs over the score log. See ``StreamJob`` for restart and termination behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, window

from callcast.domain.features import KEY, LABEL
from callcast.domain.messages import OUTCOME_ORDER, is_usable_outcome
from callcast.domain.scores import MODEL, SCORE_ORDER, flag, is_valid_score
from callcast.operators.records import latest_per_key
from callcast.runtime import cached
from callcast.sources.schemas import CALL_OUTCOMES, CALL_SCORES
from callcast.sources.store import KeyedTable
from callcast.streaming.runner import FILES_PER_BATCH, StreamJob, deduplicate_stream

HEALTH_WINDOW_DURATION = "24 hours"
HEALTH_SLIDE_DURATION = "6 hours"

# A fact row holds a model's score for a call, or the call's label if the model is null.
_FACT_KEY = [KEY, MODEL]
_FACT_ORDER = ["at", "record_id"]
_REPORT_SCHEMA = f"{MODEL} string, actual_results int, n bigint, predictions bigint"


def _read_fact_stream(job: StreamJob) -> DataFrame:
    scores_df = job.read(CALL_SCORES).where(col(KEY).isNotNull())
    outcomes_df = job.read(CALL_OUTCOMES).where(is_usable_outcome())
    scores_df = scores_df.select(KEY, *SCORE_ORDER, MODEL, "score").toDF(
        KEY, *_FACT_ORDER, MODEL, "score"
    )
    labels_df = outcomes_df.select(KEY, *OUTCOME_ORDER, LABEL).toDF(
        KEY, *_FACT_ORDER, LABEL
    )
    return scores_df.unionByName(labels_df, allowMissingColumns=True)


def _compute_report_deltas(facts_df: DataFrame, sign: int) -> DataFrame:
    """Compute the facts' contributions to the report: additions if ``sign`` is 1, retractions if it is -1."""
    labelled_df = facts_df.withColumn(
        "actual_results", F.max(LABEL).over(Window.partitionBy(KEY))
    )
    valid_df = labelled_df.where(is_valid_score() & col("actual_results").isNotNull())
    prediction_delta = sign * flag(col("score"), col(MODEL))
    return valid_df.select(
        MODEL,
        "actual_results",
        lit(sign).alias("n"),
        prediction_delta.alias("predictions"),
    )


def _update_report(
    report_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the report with the facts in ``before_df`` retracted and those in ``after_df`` added."""
    df = report_df.union(_compute_report_deltas(before_df, -1)).union(
        _compute_report_deltas(after_df, 1)
    )
    totals_df = df.groupBy(MODEL, "actual_results").agg(
        *(F.sum(name).alias(name) for name in ("n", "predictions"))
    )
    return totals_df.where(col("n") > 0)


def stream_model_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain positive prediction counts per model and true class as scores and labels arrive or change.

    Writes the counts to ``report`` and each call's latest scores and label to ``call_facts``. Each micro-batch
    retracts the affected calls' previous contributions and recomputes them from the updated facts.
    """
    job = StreamJob(spark, data_dir, out_dir, files_per_batch, poll_seconds)
    stream_df = _read_fact_stream(job)
    facts_table = KeyedTable(
        job.outputs.table("call_facts", schema=stream_df.schema), _FACT_KEY
    )
    report_table = job.outputs.table("report", schema=_REPORT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Facts are committed last, so a replayed batch can still read the previous facts it needs to retract.
        if facts_table.last_upsert() == batch_label:
            return
        with (
            cached(latest_per_key(batch_df, _FACT_KEY, _FACT_ORDER)) as incoming_df,
            cached(facts_table.read(within=incoming_df)) as before_df,
        ):
            after_df = latest_per_key(
                before_df.unionByName(incoming_df), _FACT_KEY, _FACT_ORDER
            )
            latest_version = next(report_table.newest_first(), None)
            if not latest_version or latest_version.label != batch_label:
                report_table.write(
                    _update_report(report_table.read(), before_df, after_df),
                    batch_label,
                )
            facts_table.upsert(after_df, batch_label)

    job.for_each_batch(stream_df, "report", process_batch)
    return report_table.read()


def stream_score_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Monitor each model's invalid score count, flagged count and mean score over a 24-hour sliding window.

    Upserts into ``score_health``. Labels are not required.
    """
    job = StreamJob(spark, data_dir, out_dir, files_per_batch, poll_seconds)
    scores_df = job.read(CALL_SCORES).select(MODEL, "score", *SCORE_ORDER)
    valid_score = when(is_valid_score(), col("score"))
    windowed = deduplicate_stream(scores_df, ["score_id"]).groupBy(
        MODEL, window("scored_at", HEALTH_WINDOW_DURATION, HEALTH_SLIDE_DURATION)
    )
    health_df = windowed.agg(
        col("window.start").alias("period_start"),
        count("*").alias("records"),
        count_if(valid_score.isNull()).alias("invalid"),
        count_if(flag(valid_score, col(MODEL)) == 1).alias("flagged"),
        avg(valid_score).alias("mean_score"),
    )
    return job.upsert(health_df.drop("window"), "score_health", [MODEL, "period_start"])
