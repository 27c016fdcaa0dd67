"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    lit,
    raise_error,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from callcast.functions.times import as_wall_clock
from callcast.functions.zones import usable_zone
from callcast.runtime import create_small_dataframe
from callcast.sources.schemas import (
    CALLS,
    DEFAULT_TIMEZONE,
    TIME_COLUMNS,
    TableSpec,
    ddl,
)

FILE_SCHEMA = "path string, length bigint, modified bigint"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Maps each declared type to the source types that can be converted to it.
COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": ("float", "double"),
    "string": ("string",),
    "timestamp_ntz": ("timestamp_ntz", "timestamp", "date", "string"),
}


class SchemaError(ValueError):
    """Raised when required columns are missing or have incompatible types."""


def scan_table(
    spark: SparkSession, path: str, required_columns: Mapping[str, str]
) -> DataFrame:
    """Load a Parquet table without casting, including any extra columns.

    Raises ``SchemaError`` listing every required column that is missing or has an incompatible type.
    """
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in required_columns.items()
        if actual_types.get(name) not in COMPATIBLE_TYPES[expected_type]
    ]
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    return df


def is_invalid_timestamp(df: DataFrame, name: str) -> Column:
    """Return a predicate for non-null values that cannot be parsed as ISO timestamps."""
    return (
        col(name).isNotNull()
        & as_wall_clock(col(name), df.schema[name].dataType).isNull()
    )


def _parse_local_timestamp(df: DataFrame, name: str) -> Column:
    """Parse a column as local time. Malformed values fail the job, since null would mean the event never happened."""
    zone = (
        usable_zone("timezone_hotel")
        if name == "checkin"
        else DEFAULT_TIMEZONE if name in TIME_COLUMNS else "UTC"
    )
    error = raise_error(
        concat(
            lit(f"{name} holds text that is no ISO time: "), col(name).cast("string")
        )
    )
    return when(is_invalid_timestamp(df, name), error).otherwise(
        as_wall_clock(col(name), df.schema[name].dataType, zone)
    )


def cast_to_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types where the actual types differ."""
    actual_types = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        if expected_types[name] == "timestamp_ntz":
            return _parse_local_timestamp(df, name)
        return col(name).cast(expected_types[name])

    casts = {
        name: cast_column(name)
        for name in expected_types
        if actual_types[name] != expected_types[name]
    }
    return df.withColumns(casts) if casts else df


def read_raw_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table and validate its schema without casting."""
    return scan_table(spark, spec.path(data_dir), spec.required)


def read_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    optional_columns: Iterable[str] = (),
) -> DataFrame:
    """Read an input table, validating and casting its required columns and the given ``optional_columns``."""
    expected_types = {
        **spec.required,
        **{name: spec.optional[name] for name in optional_columns},
    }
    return cast_to_schema(
        scan_table(spark, spec.path(data_dir), expected_types), expected_types
    )


def read_calls(spark: SparkSession, data_dir: str, *optional_columns: str) -> DataFrame:
    """Read the labelled call history."""
    return read_table(spark, data_dir, CALLS, optional_columns)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one ``FILE_SCHEMA`` row per input file of ``df``, without opening the files."""
    if not (paths := df.inputFiles()):
        return create_small_dataframe(df.sparkSession, [], FILE_SCHEMA)
    # Decode the URIs and escape special characters so the reader does not treat them as glob patterns.
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    files_df = df.sparkSession.read.format("binaryFile").load(escaped_paths)
    return files_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def compute_file_digest(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the input files for change detection."""
    files_df = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files_df.agg(
        F.hex(zeroifnull(bit_xor(xxhash64(*files_df.columns))))
    ).first()[0]


def read_table_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema. The directory may initially be empty."""
    try:
        # Validate first, since an explicit schema would silently fill missing columns with nulls.
        read_raw_table(spark, data_dir, spec)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # The file source rejects a single-file path, but accepts a glob that matches a file or a directory.
    pattern = spec.path(data_dir).removesuffix(".parquet") + ".{parquet}"
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(ddl(spec.required)).parquet(pattern)
