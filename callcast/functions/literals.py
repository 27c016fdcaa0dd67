"""Helpers for embedding Python lists as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, which may be empty or nested. Avoids the per-element JVM calls made by ``lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_one_of(column: str, values: Sequence[int]) -> Column:
    """Build the equivalent of ``isin`` for a long list of integers in a single JVM call."""
    return (
        expr(f"`{column}` IN ({', '.join(map(str, values))})") if values else lit(False)
    )
