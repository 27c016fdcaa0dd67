"""Predictor definitions, category levels and numeric encoding of model inputs."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    crc32,
    grouping_id,
    inline,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from callcast.functions.flags import all_of
from callcast.functions.literals import array_literal
from callcast.operators.columns import drop_columns
from callcast.operators.ordering import rank_rows

INTERCEPT = "intercept"

Levels = Mapping[str, Sequence]


@dataclass(frozen=True)
class Predictor:
    """A feature column that a model may use.

    A numeric predictor is divided by ``unit``, so its coefficient is per unit. A categorical predictor holds
    strings, integers or booleans. Levels listed in ``order`` come first and the rest are sorted by value;
    the first level is the baseline.

    ``penalty`` is the L2 regularization strength: a regression subtracts it times the predictor's squared coefficients
    from the log-likelihood. This shrinks every level's effect towards zero, so a penalized category needs no baseline
    and allows rows with no level.
    """

    name: str
    categorical: bool = False
    unit: float = 1
    order: tuple[str, ...] = ()
    penalty: float = 0

    @property
    def is_shrunk_category(self) -> bool:
        return self.categorical and self.penalty > 0

    @classmethod
    def from_dict(cls, fields: Mapping) -> Predictor:
        return cls(**{**fields, "order": tuple(fields["order"])})


def infer_predictors(df: DataFrame, *excluded: str) -> list[Predictor]:
    """Infer predictors from all but the ``excluded`` columns, usually key and label. Non-numerics are categorical."""
    fields = drop_columns(df, *excluded).schema
    return [
        Predictor(field.name, categorical=not isinstance(field.dataType, NumericType))
        for field in fields
    ]


def term_name(predictor: str, level: object = None) -> str:
    """Return a coefficient's name: the predictor name, followed by ``=level`` for a categorical predictor."""
    return predictor if level is None else f"{predictor}={level}"


def value_counts(df: DataFrame, columns: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate ``measures`` by each column separately, in a single pass using grouping sets.

    ``column_name`` identifies the column a row was grouped by; the other grouping columns are null in that row.
    """
    # grouping_id has one bit per column (last column = lowest bit), which is 0 only if the row is grouped by it.
    full_mask = 2 ** len(columns) - 1
    grouping_ids = [full_mask - 2**bit for bit in reversed(range(len(columns)))]
    name_by_id = map_from_arrays(
        array_literal(grouping_ids, "bigint"), array_literal(columns, "string")
    )
    grouped = df.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(name_by_id[grouping_id()].alias("column_name"), *measures)


def as_unordered(observed: Iterable, order: Sequence = ()) -> list:
    """Return the observed levels of a nominal category: those in ``order`` first, then the rest sorted by value."""
    observed = set(observed)
    return [level for level in order if level in observed] + sorted(
        observed.difference(order)
    )


def find_levels(df: DataFrame, predictors: Iterable[Predictor]) -> dict[str, list]:
    """Collect the non-null levels of every categorical predictor to the driver, since a model must store them."""
    categories = [predictor for predictor in predictors if predictor.categorical]
    if not categories:
        return {}
    distinct_values = value_counts(
        df, [category.name for category in categories]
    ).toArrow()
    return {
        c.name: as_unordered(distinct_values[c.name].drop_null().to_pylist(), c.order)
        for c in categories
    }


def level_text(level: object) -> str:
    """Format a level the way Spark casts it to a string."""
    return str(level).lower() if isinstance(level, bool) else str(level)


def level_code(column: str, levels: Sequence) -> Column:
    """Encode each value as its 1-based index in ``levels``. Unknown values map to 0 and nulls stay null.

    The levels are stored as a hash table, so the cost per row does not depend on cardinality.
    """
    num_buckets = max(len(levels), 1)
    bucket_keys = [[] for _ in range(num_buckets)]
    bucket_codes = [[0] for _ in range(num_buckets)]
    for code, text in enumerate(map(level_text, levels), 1):
        bucket_index = zlib.crc32(text.encode()) % num_buckets
        bucket_keys[bucket_index].append(text)
        bucket_codes[bucket_index].append(code)
    value = col(column).cast("string")
    bucket = (crc32(value) % num_buckets).cast("int")
    position = array_position(
        array_literal(bucket_keys, "array<string>")[bucket], value
    )
    return array_literal(bucket_codes, "array<int>")[bucket][position.cast("int")]


def has_known_levels(levels: Levels) -> Column:
    """Return a predicate that is true when every column in ``levels`` holds one of its known levels."""
    return all_of(level_code(name, values) > 0 for name, values in levels.items())


def _level_order(category: Predictor) -> list[Column]:
    """Return sort keys that match the ordering of ``as_unordered``."""
    if not category.order:
        return [col(category.name)]
    position = level_code(category.name, category.order)
    return [position == 0, position, col(category.name)]


def category_levels(df: DataFrame, categories: Sequence[Predictor]) -> DataFrame:
    """Return every level of every category as a string, with its index and frequency. Supports any cardinality."""
    names = [category.name for category in categories]
    level = coalesce(*(col(name).cast("string") for name in names))
    counts = (
        value_counts(df, names, count("*").alias("n"))
        .withColumn("level", level)
        .where("level IS NOT NULL")
    )
    ranked = rank_rows(
        counts,
        ["column_name"],
        [key for category in categories for key in _level_order(category)],
    )
    return ranked.select(
        "column_name", "level", col("rank").cast("int").alias("level_index"), "n"
    )


def as_categorical(df: DataFrame, categories: Sequence[Predictor]) -> DataFrame:
    """Add ``<column>_index`` for every category: the 1-based level index, with MLlib nominal attribute metadata.

    The metadata lists all levels. The lookup is a column expression, so the rows are not shuffled.
    """
    levels = find_levels(df, categories)

    def build_index_column(name: str) -> Column:
        metadata = {
            "ml_attr": {
                "type": "nominal",
                "vals": ["__unknown", *map(level_text, levels[name])],
            }
        }
        return level_code(name, levels[name]).alias(f"{name}_index", metadata=metadata)

    return df.select("*", *map(build_index_column, levels))


def _baselines(df: DataFrame, categories: Sequence[Predictor]) -> dict[str, object]:
    if not categories:
        return {}
    first_levels = (
        min_by(c.name, when(col(c.name).isNotNull(), struct(*_level_order(c)))).alias(
            c.name
        )
        for c in categories
    )
    return (
        value_counts(df, [category.name for category in categories])
        .agg(*first_levels)
        .first()
        .asDict()
    )


def design_matrix(
    df: DataFrame, key: str, predictors: Sequence[Predictor]
) -> DataFrame:
    """Return the non-zero entries of the design matrix as (key, term, value) rows, with numeric values unscaled.

    Categorical predictors are one-hot encoded, dropping the baseline level unless the predictor is penalized.
    """
    baselines = _baselines(
        df, [predictor for predictor in predictors if predictor.categorical]
    )

    def build_entry(term: Column, value: Column) -> Column:
        return struct(term.alias("term"), value.alias("value"))

    entries = [build_entry(lit(INTERCEPT), lit(1).cast("long"))]
    for predictor in predictors:
        value = col(predictor.name)
        if predictor.categorical:
            term = concat(lit(term_name(predictor.name, "")), value.cast("string"))
            has_term = (
                value.isNotNull()
                if predictor.is_shrunk_category
                else value != lit(baselines[predictor.name])
            )
            entries.append(build_entry(term, has_term.cast("long")))
        else:
            entries.append(build_entry(lit(predictor.name), value))
    return df.select(key, inline(array(*entries))).where(col("value") != 0)
