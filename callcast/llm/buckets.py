"""Hash bucketing to reduce shuffle overhead: each task packs its hashes into one row per hash range (*bucket*)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from callcast.llm.arrays import RaggedArray, run_starts
from callcast.llm.text import to_byte_rows

HASHES_PER_BUCKET = 1 << 20
BUCKET_SCHEMA = "bucket long, hashes binary, numbers binary"


def bucket_count(spark: SparkSession, hashes: float) -> int:
    """Return the number of buckets needed to bound the bucket size and keep every core busy."""
    return max(
        math.ceil(hashes / HASHES_PER_BUCKET), spark.sparkContext.defaultParallelism
    )


def encode_binary(rows: RaggedArray) -> pa.Array:
    """Encode each row of 64-bit numbers as a single binary value."""
    buffers = [None, pa.py_buffer(8 * rows.bounds), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def decode_binary(values: pa.Array) -> RaggedArray:
    byte_rows = to_byte_rows(values)
    return RaggedArray(byte_rows.values.view(np.uint64), byte_rows.bounds // 8)


def partition_into_buckets(
    hashes: np.ndarray, numbers: np.ndarray, n_buckets: int
) -> dict:
    """Range-partition ascending unsigned ``hashes`` and their 64-bit ``numbers`` into ``BUCKET_SCHEMA`` columns."""
    bucket_ids = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(hashes))
    hashes, numbers = (
        encode_binary(RaggedArray(values, offsets)) for values in (hashes, numbers)
    )
    return {"bucket": bucket_ids[offsets[:-1]], "hashes": hashes, "numbers": numbers}


def unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    """Decode a bucket's ``hashes`` and ``numbers`` columns into flat uint64 arrays."""
    return [
        decode_binary(bucket[name].combine_chunks()).values
        for name in ("hashes", "numbers")
    ]
