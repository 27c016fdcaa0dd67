"""Spark session setup, shared scratch storage and persistence of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright, spark_partition_id
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULT_SIZE_SETTING = "spark.driver.maxResultSize"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Unspecified settings are left to ``spark-submit``."""
    defaults = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    builder = SparkSession.builder.appName("callcast").config(
        map=defaults | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/callcast-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this provides size statistics and column pruning."""
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lineage is preserved, so lost partitions are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads, overlapping their Spark jobs to reduce idle time, and return the results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def require_collectable(spark: SparkSession, size_bytes: int, description: str) -> None:
    """Raise ``ValueError`` if a planned collect or broadcast of ``size_bytes`` exceeds the driver's result limit."""
    max_result_size = spark.conf.get(RESULT_SIZE_SETTING, "1g")
    if (
        0
        < spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            max_result_size
        )
        < size_bytes
    ):
        raise ValueError(
            f"{description} may take {size_bytes} bytes, but {RESULT_SIZE_SETTING} is {max_result_size}"
        )


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for explicitly sizing small but compute-heavy shuffles."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def merge_group_key() -> Column:
    """Return a key shared by 1,024 partitions, used to pre-merge sketches so no single task reads them all."""
    return shiftright(spark_partition_id(), 10)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to use every core. Large tables are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    arrow_table = pa.table(
        {
            name: [row[index] for row in rows]
            for index, name in enumerate(struct_type.names)
        }
    )
    return spark.createDataFrame(arrow_table, struct_type)
