"""Boolean conditions and integer 0/1 flags."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl, raise_error, typeof, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, lit(True))


def is_binary(value: Column) -> Column:
    """Check whether a value is 0 or 1. The result is never null."""
    return value.isNotNull() & value.isin(0, 1)


def binary_label(column: str) -> Column:
    """Cast the named column to an integer training label. A value other than 0, 1 or null fails the job."""
    label = col(column)
    return when(~label.isin(0, 1), raise_error(f"{column} must be 0 or 1")).otherwise(
        label.cast("int")
    )


def nan_as_null(value: Column) -> Column:
    """Cast to double and replace NaN with null, since Spark orders NaN above all numbers."""
    return nanvl(value.cast("double"), lit(None).cast("double"))


def presence_flag(value: Column) -> Column:
    """Return 0 if the value is missing (null or a floating-point NaN), else 1."""
    is_nan = typeof(value).isin("float", "double") & (value.cast("string") == "NaN")
    return (value.isNotNull() & ~is_nan).cast("int")


def class_indicator(label: Column, positive_class: object = 1) -> Column:
    """Return 1 for ``positive_class``, 0 for any other class and null for a null label."""
    return (label == positive_class).cast("int")


def conjunction_flag(
    label: Column, value: Column, positive_class: object = 1
) -> Column:
    """Return 1 if the label equals ``positive_class`` and the value is present.

    A missing value always gives 0; a present value with a null label gives null.
    """
    return ((label == positive_class) & (presence_flag(value) == 1)).cast("int")


def threshold_classify(
    score: Column, threshold: float | Column, inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds the threshold, else 0. A null or NaN score gives null.

    Set ``inclusive`` for a cutoff taken from a ROC curve, where scores equal to the cutoff are also positive.
    """
    score = nan_as_null(score)
    return (score >= threshold if inclusive else score > threshold).cast("int")
