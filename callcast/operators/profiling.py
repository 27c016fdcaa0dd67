"""Data profiling: null counts, distinct counts, value ranges and correlations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    stddev_pop,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from callcast.functions.literals import array_literal
from callcast.functions.numbers import varies
from callcast.functions.times import as_wall_clock
from callcast.operators.joins import complete
from callcast.runtime import merge_group_key

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of about 0.8%.
_SKETCH_BITS = 14


def _quoted_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names in arbitrary tables may contain dots."""
    return col(f"`{name.replace('`', '``')}`")


def _as_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType | TimestampType):
        return substring_index(as_wall_clock(value, data_type).cast("string"), ".", 1)
    return value.cast("string")


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    """Profile columns of the same type together by unpivoting them into (position, value) rows."""
    unpivoted = df.select(
        posexplode(array(*map(_quoted_column, columns))).alias("place", "value")
    )
    return (
        unpivoted.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            array_literal(columns, "string")[col("place")].alias("column_name"),
            F.sum("count").alias("n"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            _as_text(F.min("value"), data_type).alias("min_value"),
            _as_text(F.max("value"), data_type).alias("max_value"),
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count, exact distinct count, and min and max as strings."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = reduce(
        DataFrame.union,
        (
            _profile_columns_of_type(df, columns, dtype)
            for dtype, columns in columns_by_type.items()
        ),
    )
    count_cols = ["n", "null_count", "distinct_count"]
    return complete(
        profiles.drop("place"),
        df.dtypes,
        "column_name string, data_type string",
        count_cols,
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and approximate distinct count, without shuffling input rows."""
    # Hash first so the HLL sketch can handle any data type, as well as empty strings.
    hashes = [
        when(_quoted_column(name).isNotNull(), xxhash64(_quoted_column(name)))
        for name in df.columns
    ]
    partial_aggs = df.groupBy(merge_group_key()).agg(
        count("*").alias("n"),
        array(*(count(_quoted_column(name)) for name in df.columns)).alias("filled"),
        array(*(hll_sketch_agg(hashed, _SKETCH_BITS) for hashed in hashes)).alias(
            "sketch"
        ),
    )
    with_names = partial_aggs.withColumn(
        "column_name", array_literal(df.columns, "string")
    )
    profiles = (
        with_names.select("n", inline(arrays_zip("column_name", "filled", "sketch")))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("n") - col("filled")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return complete(
        profiles,
        zip(df.columns),
        "column_name string",
        ["n", "null_count", "distinct_estimate"],
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, using the rows where both columns are non-null.

    The correlation is null if either column is constant over those rows.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))

    def summarize_pair(col_a: str, col_b: str) -> Column:
        x = when(col(col_b).isNotNull(), col(col_a))
        y = when(col(col_a).isNotNull(), col(col_b))
        correlation = covar_pop(x, y) / when(
            varies(x) & varies(y), stddev_pop(x) * stddev_pop(y)
        )
        name_fields = lit(col_a).alias("column_a"), lit(col_b).alias("column_b")
        return struct(
            *name_fields, count(x).alias("n"), correlation.alias("correlation")
        )

    return numeric_df.agg(
        array(*starmap(summarize_pair, combinations(columns, 2))).alias("pairs")
    ).select(inline("pairs"))
