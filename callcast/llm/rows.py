"""Helpers for keying documents, packing and unpacking their columns, and sampling training examples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Ids may be null or duplicated, so documents use a composite key of id and text digest.
KEY = ("id", "digest")


def to_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each document's ``KEY`` and ``text``, with all its columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        col(id_col).alias("id"),
        xxhash64(text_col).alias("digest"),
        coalesce(text_col, lit("")).alias("text"),
        struct("*").alias("row"),
    )


def unpack_rows(
    rows: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing any column of the same name in place."""
    new_cols = {
        name.lower(): column.alias(name) for name, column in (result_cols or {}).items()
    }
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*row_cols, *new_cols.values())


def key_schema(rows: DataFrame) -> str:
    return f"id {rows.schema['id'].dataType.simpleString()}, digest bigint"


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample at most ``max_examples`` ids from ``labels`` and return their documents with a ``label``.

    Null ids and null labels are ignored, and an id with several labels gets the maximum. Only ids are shuffled: the
    sample is bounded, so it is broadcast for the join with the documents.
    """
    labelled_ids = labels.select(
        col(id_col).alias("id"), col(label_col).alias("label")
    ).dropna()
    labelled_ids = labelled_ids.groupBy("id").agg(F.max("label").alias("label"))
    labelled_ids = labelled_ids.join(
        docs.select(col(id_col).alias("id")).distinct(), "id", "left_semi"
    )
    # Downsample first so that the single task computing the top rows has little to read.
    downsampled = labelled_ids.where(
        uniform(seed, "id") * labelled_ids.count() < 2 * max_examples + 100
    )
    sampled_ids = (
        downsampled.orderBy(uniform(seed, "id"), "id")
        .limit(max_examples)
        .withColumnRenamed("id", id_col)
    )
    return docs.drop("label").join(broadcast(sampled_ids), id_col)
