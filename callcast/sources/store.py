"""Crash-safe, versioned Parquet storage for job outputs.

Each write goes to a new directory, ``<table>/table_version=<n>/table_batch=<label>``, and is committed only when
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so writes appear atomic to readers,
even on object stores. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from callcast.operators.joins import (
    broadcast_if_small,
    build_range_filter,
    null_safe_join,
)
from callcast.operators.records import latest_per_key
from callcast.runtime import (
    scratch_folder,
    num_shuffle_partitions,
    create_small_dataframe,
)
from callcast.sources.tables import compute_file_digest

Schema = str | StructType

VERSION, BATCH = "table_version", "table_batch"
SNAPSHOT, MERGED_FROM = "snapshot", "merged-from-"
# Parquet stores min/max statistics per page, so a lookup on sorted keys reads about this many rows per key.
ROWS_PER_PAGE = 2_000
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9._-]+")
_VERSION_PATH_PATTERN = re.compile(rf".*/{VERSION}=(\d+)/{BATCH}=([^/]+)")


class TableVersion(NamedTuple):
    number: int
    label: str
    path: str


class VersionedTable:
    """A table in which each write creates a new version. Reads default to the latest committed version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: Schema | None = None,
    ) -> None:
        if partition_by and schema is None:
            raise ValueError(
                "a partitioned table needs a schema, since an empty version has no file to tell it"
            )
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = schema

    def _locate(self, path: str) -> tuple:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(f"{self.path}/{pattern}")
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def _numbers(self) -> list[int]:
        return [int(path.rpartition("=")[2]) for path in self._glob(f"{VERSION}=*")]

    def _finished(
        self, number: int | str = "*", label: str = "*"
    ) -> list[TableVersion]:
        matches = map(
            _VERSION_PATH_PATTERN.match,
            self._glob(f"{VERSION}={number}/{BATCH}={label}/_SUCCESS"),
        )
        return sorted(
            TableVersion(int(match[1]), match[2], match[0]) for match in matches
        )

    def load(self, versions: Sequence[TableVersion]) -> DataFrame:
        """Load the given versions, with each row's version number in the ``VERSION`` column."""
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"{self.path} holds no such finished version")
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return (
            reader.option("basePath", self.path)
            .parquet(*(version.path for version in versions))
            .drop(BATCH)
        )

    def versions(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        return self._finished()

    def newest_first(self) -> Iterator[TableVersion]:
        """Yield the committed versions, newest first, listing each version directory lazily."""
        for number in sorted(self._numbers(), reverse=True):
            yield from self._finished(number)

    def size(self, version: TableVersion) -> int:
        fs, hadoop_path = self._locate(version.path)
        return fs.getContentSummary(hadoop_path).getLength()

    def has(self, label: str = SNAPSHOT) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._finished(label=label))

    def write(self, df: DataFrame, label: str = SNAPSHOT) -> None:
        """Write ``df`` as the next version, skipping version numbers used by interrupted writes."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        if reserved := {VERSION, BATCH} & {name.lower() for name in df.columns}:
            raise ValueError(
                f"these column names are taken by the table's folders: {sorted(reserved)}"
            )
        next_version = max(self._numbers(), default=0) + 1
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        writer.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{VERSION}={next_version}/{BATCH}={label}"
        )

    def read(self, number: int | None = None) -> DataFrame:
        """Read the version with the given number, or the latest version by default."""
        versions = (
            list(islice(self.newest_first(), 1))
            if number is None
            else self._finished(number)
        )
        return self.load(versions).drop(VERSION)


class AppendTable:
    """An append-only table with unique keys, read as the union of all its versions."""

    def __init__(self, table: VersionedTable, keys: Sequence[str]) -> None:
        self.table, self.keys = table, list(keys)

    def append_new(self, df: DataFrame) -> None:
        """Append rows with new keys. Keys must be unique in ``df``, and a key's partition values must never change."""
        partition_cols = self.table.partition_by
        if self.table.versions():
            existing_df = self.read()
            for name in partition_cols:
                # Prune to the partitions being written, since only they can contain these keys.
                partition_col = col(name).cast("string")
                partition_values = [
                    value for (value,) in df.select(partition_col).distinct().collect()
                ]
                existing_df = existing_df.where(
                    partition_col.isin(partition_values) | partition_col.isNull()
                )
            df = df.join(existing_df, self.keys, "left_anti")
        if partition_cols:
            # Range partitioning limits file counts but still splits large partitions; hashing spreads the small ones.
            df = df.repartitionByRange(
                num_shuffle_partitions(df), xxhash64(*partition_cols), *self.keys
            )
        self.table.write(df, "append")

    def read(self) -> DataFrame:
        return self.table.load(self.table.versions()).drop(VERSION)


def _is_compaction(label: str) -> bool:
    return label == SNAPSHOT or label.startswith(MERGED_FROM)


def _get_oldest_covered_version(version: TableVersion) -> int:
    """Return the oldest version number that ``version`` covers. It supersedes earlier versions from that number on."""
    if version.label.startswith(MERGED_FROM):
        return int(version.label.removeprefix(MERGED_FROM))
    return version.number


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus deltas, each sorted by key.

    Incremental cost scales with the affected rows: lookups read only pages that may contain the keys, and upserts
    write only their own rows. Once ``compact_after`` deltas are active, the newest are compacted into one. An older
    version, including the snapshot, is compacted with them only when their combined size reaches half of its size.

    To delete a row, upsert a tombstone: a row in which the boolean column named by ``deleted`` is true.
    """

    def __init__(
        self,
        table: VersionedTable,
        keys: Sequence[str],
        compact_after: int = 32,
        deleted: str | None = None,
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.compact_after = compact_after
        self.deleted = deleted

    def _in_use(self) -> list[TableVersion]:
        """Return the active deltas, newest first, followed by the snapshot if there is one."""
        active_versions = []
        for version in self.table.newest_first():
            if not active_versions or version.number < _get_oldest_covered_version(
                active_versions[-1]
            ):
                active_versions.append(version)
            if version.label == SNAPSHOT:
                break
        return active_versions

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self.table.has(label)

    def last_upsert(self) -> str | None:
        """Return the label of the latest committed upsert, if any."""
        return next(
            (
                version.label
                for version in self.table.newest_first()
                if not _is_compaction(version.label)
            ),
            None,
        )

    def _write(self, df: DataFrame, label: str) -> None:
        sort_cols = [*self.table.partition_by, *self.keys]
        self.table.write(
            (
                df.sort(sort_cols)
                if _is_compaction(label)
                else df.sortWithinPartitions(sort_cols)
            ),
            label,
        )

    def initialise(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless the table already has a committed version."""
        if not any(self.table.newest_first()):
            self._write(df, SNAPSHOT)

    def upsert(self, df: DataFrame, label: str = "upsert") -> None:
        """Insert or replace rows by key. Keys must be unique in ``df``."""
        if _is_compaction(label):
            raise ValueError(f"the label {label!r} is kept for compacted versions")
        self._write(df, label)
        active_versions = self._in_use()
        if (
            sum(version.label != SNAPSHOT for version in active_versions)
            >= self.compact_after
        ):
            self._compact(active_versions)

    def _compact(self, active_versions: Sequence[TableVersion]) -> None:
        sizes = list(map(self.table.size, active_versions))
        num_to_merge = max(2, self.compact_after // 2)
        while num_to_merge < len(sizes) and sizes[num_to_merge] <= 2 * sum(
            sizes[:num_to_merge]
        ):
            num_to_merge += 1
        if num_to_merge < len(sizes):
            label = f"{MERGED_FROM}{_get_oldest_covered_version(active_versions[num_to_merge - 1])}"
            self._write(
                self._current(active_versions[:num_to_merge], self.table.load), label
            )
        else:
            self._write(
                self._undeleted(self._current(active_versions, self.table.load)),
                SNAPSHOT,
            )

    def _current(
        self,
        versions: Sequence[TableVersion],
        load: Callable[[Sequence[TableVersion]], DataFrame],
    ) -> DataFrame:
        """Return the latest row per key across ``versions``. The oldest, largest version is only anti-joined."""
        deltas = versions[:-1]
        base_df = load(versions[-1:]).drop(VERSION)
        if not deltas:
            return base_df
        delta_df = load(deltas)
        latest_df = (
            latest_per_key(delta_df, self.keys, [VERSION]) if deltas[1:] else delta_df
        ).drop(VERSION)
        return null_safe_join(
            base_df, delta_df.select(self.keys), self.keys, "left_anti"
        ).unionByName(latest_df)

    def _undeleted(self, df: DataFrame) -> DataFrame:
        return df.where(~col(self.deleted)) if self.deleted else df

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``within`` on the first key, which must be an integer."""
        load = self.table.load
        join_key = self.keys[0]
        active_versions = self._in_use()
        if active_versions and within is not None:
            keys_df = broadcast_if_small(within.select(join_key))
            range_filter = build_range_filter(within, join_key)

            def load(versions: Sequence[TableVersion]) -> DataFrame:
                return (
                    self.table.load(versions)
                    .where(range_filter)
                    .join(keys_df, join_key, "left_semi")
                )

        df = self._undeleted(self._current(active_versions, load))
        return df.drop(self.deleted) if self.deleted else df


class JobOutputs:
    """A job's output tables under one directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = str(out_dir or scratch_folder(spark)).rstrip("/")

    def table(
        self, name: str, partition_by: Sequence[str] = (), schema: Schema | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_by, schema)

    def write(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents by writing a new version."""
        self.table(name).write(df)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents and read them back, so downstream steps use the persisted data."""
        table = self.table(name, partition_by, df.schema)
        table.write(df)
        return table.read()

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table if a previous run committed it; otherwise build and publish it."""
        table = self.table(name)
        return table.read() if table.has() else self.publish(name, build())

    def claim(self, source_df: DataFrame, settings: Mapping[str, object]) -> None:
        """Bind the output directory to a run's input files and settings, so mismatched runs cannot reuse its stages."""
        run_config = json.dumps(
            {**settings, "input": compute_file_digest(source_df)}, sort_keys=True
        )
        table = self.table("settings", schema="settings string")
        if not table.has():
            table.write(
                create_small_dataframe(self.spark, [(run_config,)], table.schema)
            )
        elif (stored := table.read().first().settings) != run_config:
            raise ValueError(
                f"{self.folder} holds a run with the settings {stored}; use a new folder for {run_config}"
            )
