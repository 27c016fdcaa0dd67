"""Persisted feature table, updated incrementally from messages and outcomes."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis, xxhash64

from callcast.domain.features import KEY, build_feature_table
from callcast.domain.history import CallHistory
from callcast.domain.messages import MESSAGE_ORDER, OUTCOME_ORDER
from callcast.functions.literals import is_one_of
from callcast.functions.times import month_label
from callcast.runtime import create_small_dataframe
from callcast.sources.store import KeyedTable, JobOutputs
from callcast.sources.tables import FILE_SCHEMA, list_input_files

# One row per day and log, with a digest of the record IDs. A log is identified by its time column's name.
_DAY_SCHEMA = "day date, log string, digest string"


def _monthly_features(calls: DataFrame) -> DataFrame:
    return build_feature_table(
        calls, month_label(col("call_start_time")).alias("call_month")
    )


def _daily_digests(records: DataFrame, time_col: str, id_col: str) -> DataFrame:
    digest = F.sum(xxhash64(id_col).cast("decimal(38, 0)")).cast("string")
    return records.groupBy(col(time_col).cast("date").alias("day")).agg(
        lit(time_col).alias("log"), digest.alias("digest")
    )


def _filter_by_days(
    records: DataFrame, time_col: str, days: Sequence[Row]
) -> DataFrame:
    dates = [row.day.isoformat() for row in days if row.log == time_col]
    if not dates:
        return records.where(lit(False))
    # The range filter is logically redundant, but only a range is pushed down to the Parquet scan.
    day = col(time_col).cast("date")
    return records.where(
        day.between(min(dates), max(dates)) & day.cast("string").isin(dates)
    )


def _filter_by_files(records: DataFrame, files: Sequence[Row]) -> DataFrame:
    """Keep records from ``files`` and any file modified in the same millisecond. Spark prunes all other files."""
    with_mtime = records.withColumn(
        "_modified", unix_millis("_metadata.file_modification_time")
    )
    return with_mtime.where(
        is_one_of("_modified", [file.modified for file in files])
    ).select(records.columns)


class FeatureStore:
    """The feature table, partitioned by call month, and the call history it is derived from."""

    def __init__(self, outputs: JobOutputs, calls: DataFrame) -> None:
        """Open the store in ``outputs``, initialising it from ``calls`` on the first run."""
        initial_features = _monthly_features(calls)
        self.history = CallHistory(outputs, calls)
        self.features = KeyedTable(
            outputs.table("features", ["call_month"], initial_features.schema), [KEY]
        )
        self.applied_days = KeyedTable(
            outputs.table("applied_days", schema=_DAY_SCHEMA), ["day", "log"]
        )
        self.applied_files = KeyedTable(
            outputs.table("applied_files", schema=FILE_SCHEMA), ["path"]
        )
        self.features.initialise(initial_features)

    def apply(self, batch_id: str, feed: DataFrame, outcomes: DataFrame) -> bool:
        """Recompute features for the calls affected by a batch. Return ``False`` if it was already applied.

        Features are committed last, under ``batch_id``, which marks the batch as applied. If the job
        fails before that commit, a retry safely repeats the merge.
        """
        if self.features.has(batch_id):
            return False
        self.features.upsert(
            _monthly_features(self.history.merge(feed, outcomes)), batch_id
        )
        return True

    def catch_up(self, feed: DataFrame, outcomes: DataFrame, max_batches: int) -> None:
        """Apply new or modified feed and outcome files in batches of days, oldest first.

        Previously applied files are listed but not read.
        """
        applied = self.applied_files.read()
        new_files = [
            list_input_files(log).join(applied, applied.columns, "left_anti").collect()
            for log in (feed, outcomes)
        ]
        if not any(new_files):
            return
        feed, outcomes = map(_filter_by_files, (feed, outcomes), new_files)
        digests = _daily_digests(feed, *MESSAGE_ORDER).union(
            _daily_digests(outcomes, *OUTCOME_ORDER)
        )
        pending_days = sorted(
            digests.join(
                self.applied_days.read(), digests.columns, "left_anti"
            ).collect()
        )
        for batch in batched(
            pending_days, max(1, math.ceil(len(pending_days) / max_batches))
        ):
            batch_id = f"{batch[0].day}_{batch[-1].day}_{hashlib.sha256(repr(batch).encode()).hexdigest()[:16]}"
            self.apply(
                batch_id,
                _filter_by_days(feed, MESSAGE_ORDER[0], batch),
                _filter_by_days(outcomes, OUTCOME_ORDER[0], batch),
            )
            self.applied_days.upsert(
                create_small_dataframe(feed.sparkSession, batch, _DAY_SCHEMA), batch_id
            )
        self.applied_files.upsert(
            create_small_dataframe(feed.sparkSession, chain(*new_files), FILE_SCHEMA)
        )
