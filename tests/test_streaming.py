"""Test streaming jobs across batches and runs, including late and duplicate records, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from callcast.domain.rules_sql import ACCEPTED_MESSAGES, with_predictors
from callcast.plans import loading_sql, logistic
from callcast.sources.store import KeyedTable, JobOutputs
from callcast.sources.tables import SchemaError
from callcast.streaming import calls, calls_sql, scores, scores_sql
from callcast.streaming.runner import STATE_STORE_CONFIG
from tests.plain_models import ReferenceLogisticRegression, load_usable_calls
from tests.support import (
    add_file,
    assert_same_rows,
    message,
    make_outcome,
    collect_sorted_rows,
    run_sql,
    score,
    stop_before_writing,
    write_tables,
)

LOG_TABLES = ("call_feed", "call_outcomes", "call_scores")


@pytest.fixture
def deliver(awkward_data, tmp_path):
    """Return a function that appends the next third of each log table as a new file, not in event-time order."""
    tables = {
        name: run_sql(f"SELECT * FROM {name}", awkward_data) for name in LOG_TABLES
    }
    deliveries = []

    def write_next_batch():
        for name, rows in tables.items():
            add_file(tmp_path, name, rows[len(deliveries) :: 3])
        deliveries.append(True)
        return str(tmp_path)

    return write_next_batch


def delete_last_checkpoint_commit(out_dir):
    """Delete the latest commit to simulate a stop between writing a batch and committing it to the checkpoint."""
    [commits_dir] = Path(out_dir).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "last_table", "sql"),
    [
        (calls.stream_call_features, "feed_quarantine", calls_sql.LIVE_FEATURES),
        (calls.stream_hourly_volume, "hourly_volume", calls_sql.HOURLY_VOLUME),
        (calls.stream_label_calls, "call_labels", calls_sql.CALL_LABELS),
        (scores.stream_model_report, "call_facts", scores_sql.LIVE_MODEL_REPORT),
        (scores.stream_score_health, "score_health", scores_sql.SCORE_HEALTH),
    ],
    ids=["features", "volume", "labels", "report", "health"],
)
def test_restarts_and_replays_are_exactly_once(
    spark, awkward_data, deliver, tmp_path, job, last_table, sql
):
    data_dir = deliver()
    out_dir = str(tmp_path / "out")
    deliver()
    with stop_before_writing(last_table, skip=1):
        job(spark, data_dir, out_dir, files_per_batch=1)
    job(spark, data_dir, out_dir, files_per_batch=1)
    delete_last_checkpoint_commit(out_dir)
    assert_same_rows(job(spark, deliver(), out_dir), run_sql(sql, awkward_data))
    assert not spark.streams.active and all(
        spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG
    )


def test_invalid_messages_are_quarantined_once(spark, awkward_data, deliver, tmp_path):
    data_dir = [deliver() for _ in range(3)][0]
    calls.stream_call_features(
        spark, data_dir, str(tmp_path / "out"), files_per_batch=1
    )
    quarantine_df = KeyedTable(
        JobOutputs(spark, tmp_path / "out").table("feed_quarantine"), ["message_id"]
    ).read()
    rejected_sql = f"SELECT message_id, status FROM ({loading_sql.INGEST_CALL_FEED}) WHERE status <> 'accepted'"
    assert_same_rows(
        quarantine_df.select("message_id", "status"),
        run_sql(rejected_sql, awkward_data),
    )


def test_every_message_is_scored_once_by_the_saved_model(
    spark, awkward_data, deliver, tmp_path
):
    out_dir = str(tmp_path / "out")
    model_dir = str(tmp_path / "model")
    logistic.fit_logistic(spark, awkward_data, model_dir)
    first_run_rows = collect_sorted_rows(
        calls.stream_score_calls(spark, deliver(), out_dir, model_dir)
    )
    delete_last_checkpoint_commit(out_dir)
    deliver()
    score_log_df = calls.stream_score_calls(
        spark, deliver(), out_dir, model_dir, files_per_batch=1
    )
    assert set(first_run_rows) < set(collect_sorted_rows(score_log_df))

    messages_pdf = run_sql(
        f"SELECT * FROM {with_predictors(ACCEPTED_MESSAGES)}", awkward_data
    ).to_pandas()
    joined_pdf = messages_pdf.merge(
        score_log_df.toPandas(), on=["message_id", "call_id"]
    )
    assert len(joined_pdf) == len(messages_pdf) == score_log_df.count()
    scored_pdf = joined_pdf[joined_pdf.status == "scored"]
    assert np.allclose(
        scored_pdf.probability,
        ReferenceLogisticRegression(load_usable_calls(awkward_data)).probability(
            scored_pdf
        ),
        atol=1e-8,
    )
    batch_scores_df = logistic.score_with_saved_model(spark, awkward_data, model_dir)
    assert set(collect_sorted_rows(batch_scores_df, *score_log_df.columns)) < set(
        collect_sorted_rows(score_log_df)
    )


def test_correction_retracts_previous_call_contribution(spark, tmp_path):
    initial_scores = [score(1, 7, 0.9), score(2, 7, 0.9, "rf")]
    data_dir = write_tables(
        tmp_path, call_scores=initial_scores, call_outcomes=[make_outcome(1, 7, 0)]
    )
    out_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        scores.stream_model_report(spark, data_dir, out_dir)
    ) == [("glm", 0, 1, 1), ("rf", 0, 1, 1)]
    add_file(data_dir, "call_scores", [score(3, 7, 0.6), score(4, 7, None, "rf")])
    add_file(data_dir, "call_outcomes", [make_outcome(2, 7, 1)])
    assert collect_sorted_rows(
        scores.stream_model_report(spark, data_dir, out_dir)
    ) == [("glm", 1, 1, 0)]


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_tables(tmp_path, call_feed=[message(1, 7)])
    out_dir = str(tmp_path / "out")
    calls.stream_label_calls(spark, data_dir, out_dir)
    add_file(data_dir, "call_feed", [message(2, 8)])
    os.utime(max((tmp_path / "call_feed.parquet").iterdir()), (1e9, 1e9))
    assert collect_sorted_rows(
        calls.stream_label_calls(spark, data_dir, out_dir), "call_id"
    ) == [(7,), (8,)]


def test_stream_accepts_empty_source_but_rejects_file_with_missing_column(
    spark, awkward_data, tmp_path
):
    (tmp_path / "call_scores.parquet").mkdir()
    assert scores.stream_score_health(spark, str(tmp_path)).count() == 0
    add_file(
        tmp_path,
        "call_scores",
        run_sql("SELECT * EXCLUDE (score) FROM call_scores", awkward_data),
    )
    with pytest.raises(SchemaError, match="score is missing"):
        scores.stream_score_health(spark, str(tmp_path))


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, call_feed=[message(1, 7)])
    out_dir = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            calls.stream_label_calls, spark, data_dir, out_dir, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data_dir, "call_outcomes", [make_outcome(1, 7, 1)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "call_id", "status") == [(7, "on_time")]
