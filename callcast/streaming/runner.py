"""Write streams to output tables with exactly-once semantics across restarts.

Late records are always processed, so there is no watermark and state is never evicted. State is stored
in RocksDB, on disk rather than on the heap, unless the session configures its own state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from callcast.sources.schemas import TableSpec
from callcast.sources.store import KeyedTable, JobOutputs
from callcast.sources.tables import read_table_stream

FILES_PER_BATCH = 1_000

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream. Rows with equal ``keys`` must be identical, since only the keys are stored in state.

    Streaming ``dropDuplicates`` shuffles all duplicates to one task, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def _apply_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_STORE_CONFIG`` defaults for unset keys. A query copies them when it starts."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """The sources, sinks and trigger of a streaming job.

    If ``poll_seconds`` is 0, the job processes the files added since its last run with this ``out_dir`` and exits.
    Otherwise, it polls for new files at that interval until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        files_per_batch: int,
        poll_seconds: int,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.outputs = JobOutputs(spark, out_dir)
        self.files_per_batch = files_per_batch
        self.trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return read_table_stream(self.spark, self.data_dir, spec, self.files_per_batch)

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.outputs.folder}/checkpoints/{name}"
        )
        with _apply_state_store_config(self.spark):
            query = writer.trigger(**self.trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, str], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and a label that is stable on replay."""
        writer = stream_df.writeStream.outputMode("update")
        self._run(
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"stream-{batch_id}")
            ),
            name,
        )

    def upsert(self, stream_df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Upsert a streaming aggregate into the table ``name`` and return its contents. Replays are idempotent."""
        table = KeyedTable(self.outputs.table(name, schema=stream_df.schema), keys)
        self.for_each_batch(stream_df, name, table.upsert)
        return table.read()

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append to a plain Parquet directory using Spark's exactly-once file sink, and return its full contents."""
        path = f"{self.outputs.folder}/{name}"
        self._run(stream_df.writeStream.format("parquet").option("path", path), name)
        return self.spark.read.schema(stream_df.schema).parquet(path)
