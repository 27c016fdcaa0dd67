"""Input DataFrames shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from callcast.domain.features import KEY, LABEL, get_usable_calls
from callcast.domain.scores import MODEL, get_latest_scores
from callcast.functions.flags import is_binary
from callcast.operators.roc import labelled_scores
from callcast.operators.sampling import three_way_split
from callcast.runtime import repartition_if_small
from callcast.sources.schemas import CALL_SCORES, CALLS
from callcast.sources.tables import read_calls, read_table


def scored_calls(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Join each logged model's latest scores to the labelled calls."""
    calls = read_calls(spark, data_dir, *extra_cols).where(is_binary(col(LABEL)))
    call_attributes = calls.select(
        KEY, LABEL, "call_start_time", "call_source", *extra_cols
    )
    return get_latest_scores(read_table(spark, data_dir, CALL_SCORES)).join(
        call_attributes, KEY
    )


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``scored_calls`` as labelled scores, grouped by model."""
    return labelled_scores(scored_calls(spark, data_dir), "score", LABEL, [MODEL])


def modelling_calls(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return the usable rows of the feature table, with the call history columns in ``extra_cols`` appended."""
    calls = read_calls(
        spark, data_dir, *(name for name in extra_cols if name in CALLS.optional)
    )
    return get_usable_calls(repartition_if_small(calls), *extra_cols)


def split_calls(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Return ``modelling_calls`` with a train/test/validate ``split`` column."""
    return three_way_split(modelling_calls(spark, data_dir), KEY, seed)


def in_split(*split_names: str) -> Column:
    return col("split").isin(*split_names)
