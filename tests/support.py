"""Test helpers for building small input tables and comparing results."""

import math
import time
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callcast.sources import schemas
from callcast.sources.store import VersionedTable

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPECS = [
    spec for spec in vars(schemas).values() if isinstance(spec, schemas.TableSpec)
]
SCHEMAS = {
    spec.name: pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in {**spec.required, **spec.optional}.items()
        }
    )
    for spec in _SPECS
}
SCHEMAS["calls"] = SCHEMAS["calls"].append(pa.field("agent_note", pa.string()))

SLOW_PLAN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")

parse_timestamp = datetime.fromisoformat


def make_call(call_id, **changes):
    """Build a valid call record, applying the given column overrides."""
    return {
        "call_id": call_id,
        "call_start_time": parse_timestamp("2019-03-01 10:00"),
        "reservation_created": parse_timestamp("2019-02-28 10:00"),
        "checkin": parse_timestamp("2019-03-02 15:00"),
        "timezone_hotel": "Europe/Amsterdam",
        "touches_to_resolve": 1,
        "call_source": "web",
        "cancel_start": 0,
        "status_request_start": 0,
        "core_topic": 1,
        "reservation_id": call_id,
        "hotel_id": 1,
    } | changes


def message(message_id, call_id, sent_at="2019-03-01 09:00", **changes):
    """Build a valid feed message, applying the given column overrides."""
    payload = {
        name: str(value) if isinstance(value, datetime) else value
        for name, value in make_call(call_id).items()
    }
    return (
        payload
        | {"message_id": message_id, "sent_at": parse_timestamp(sent_at)}
        | changes
    )


def make_outcome(outcome_id, call_id, core_topic, recorded_at="2019-03-02 09:00"):
    return {
        "outcome_id": outcome_id,
        "recorded_at": parse_timestamp(recorded_at),
        "call_id": call_id,
        "core_topic": core_topic,
    }


def score(score_id, call_id, value, model_name="glm", scored_at="2019-03-01 09:00"):
    record = {
        "score_id": score_id,
        "scored_at": parse_timestamp(scored_at),
        "call_id": call_id,
    }
    return record | {"model_name": model_name, "score": value}


def add_file(data_dir, table, rows):
    """Append one Parquet file to an input table, from dictionaries or an Arrow table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(rows, SCHEMAS[table])
    )
    # Write to a temporary name and rename, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all input tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_sorted_rows(table, *columns):
    """Collect a Spark DataFrame or Arrow table as a sorted list of tuples."""

    def sort_key(row):
        return [
            (
                value is None,
                f"{value + 0:025.9f}" if isinstance(value, float) else value,
            )
            for value in row
        ]

    table = _to_arrow(table)
    return sorted(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        ),
        key=sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that two tables have the same columns, types and rows, ignoring row order and floating-point noise."""

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    row_pairs = zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    )
    assert [pair for pair in row_pairs if not all(map(values_match, *pair))][:3] == []


def brute_force_auc(scores, labels):
    """Compute ROC AUC by comparing every class 1 score with every class 0 score."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else None


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_writing(table, skip=0):
    """Fail a write to ``table`` after ``skip`` writes, leaving an uncommitted version, and expect the block to raise."""
    original_write = VersionedTable.write
    attempted_labels = []

    def write_or_fail(self, df, label="snapshot"):
        if self.path.endswith(f"/{table}"):
            attempted_labels.append(label)
            if len(attempted_labels) > skip:
                version = len(list(Path(self.path).glob("table_version=*"))) + 1
                uncommitted_dir = (
                    Path(self.path) / f"table_version={version}/table_batch={label}"
                )
                uncommitted_dir.mkdir(parents=True)
                # Write a deliberately truncated Parquet file, as a killed task might leave behind.
                (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1 cut short")
                raise SimulatedJobFailure(f"stopped at {table}")
        original_write(self, df, label)

    with mock.patch.object(VersionedTable, "write", write_or_fail), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark):
    """Yield job metrics, populated on exit: ``read``, ``shuffled`` and ``written`` row counts and physical ``plans``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    start_ms = int(1000 * time.time())
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)

    queries, metrics.plans = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator(),
        "",
    )
    while queries.hasNext() and (query := queries.next()).submissionTime() >= start_ms:
        metrics.plans += query.physicalPlanDescription()
