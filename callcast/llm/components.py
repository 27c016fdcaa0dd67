"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    nullif,
    when,
)

from callcast.operators.joins import lookup_join
from callcast.runtime import stored


def _canonical_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [greatest(src, dst).alias("high"), least(src, dst).alias("low")]


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's ``parent`` (its smallest neighbour, or null if none is smaller) and degree (``edges``)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        nullif(F.min("low"), col("node")).alias("parent"), count("*").alias("edges")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Rewire every edge towards the smallest node of its component.

    An edge to a parent is redirected to the grandparent, and any other edge to the parents of its two endpoints.
    This halves path lengths without increasing the number of edges.
    """
    # Stars form around their smallest node, so "low" is the join key that may be skewed.
    joined = lookup_join(edges, parents.toDF("low", "low_parent"), ["low"]).join(
        parents.toDF("high", "parent"), "high"
    )
    new_endpoint = when(col("low") == col("parent"), col("high")).otherwise(
        col("parent")
    )
    return (
        joined.select(*_canonical_edge(new_endpoint, coalesce("low_parent", "low")))
        .where("high != low")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be a materialised DataFrame with two node columns. Roots themselves get no output row. Edges are
    contracted until every component is a star. The number of iterations is logarithmic in the longest path, and
    each iteration is written to shared storage.
    """
    edges = edges.select(*_canonical_edge(*edges.columns)).where("high != low")
    while True:
        children = stored(_find_parents(edges).dropna())
        if children.where("edges > 1").isEmpty():
            return children.select("node", col("parent").alias("root"))
        edges = stored(_contract_edges(edges, children.drop("edges")))
