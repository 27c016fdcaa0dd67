"""Version history (SCD Type 2) of each call's feature row, for point-in-time queries of the feature table.

A row has two independently updated parts: the predictors, overwritten by messages, and the label, overwritten by
outcomes. Both record types are combined into one timeline per call, and each part is forward-filled. The timeline
is split into ranges, so there is no limit on the number of records per call.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from callcast.domain.features import (
    FEATURE_COLUMNS,
    KEY,
    LABEL,
    LEAKY_FLAG,
    with_predictors,
)
from callcast.domain.messages import (
    MESSAGE_ORDER,
    OUTCOME_ORDER,
    get_accepted_messages,
    is_usable_outcome,
    parse_messages,
)
from callcast.functions.flags import conjunction_flag
from callcast.operators.ordering import descending_key, previous_values, rank_rows

_PREDICTORS = [name for name in FEATURE_COLUMNS if name not in (KEY, LABEL, LEAKY_FLAG)]


def _build_timeline(
    calls: DataFrame, feed: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the ``facts`` and ``outcome`` updates per call and effective time ``at`` (null for initial rows)."""
    facts = struct(
        *_PREDICTORS, when(col("ticket_created").isNotNull(), True).alias("ticket")
    ).alias("facts")
    outcome = struct(LABEL).alias("outcome")
    messages = with_predictors(parse_messages(get_accepted_messages(feed))).select(
        KEY, *MESSAGE_ORDER, facts
    )
    labels = outcomes.where(is_usable_outcome()).select(KEY, *OUTCOME_ORDER, outcome)
    updates = (
        messages.toDF(KEY, "at", "record", "facts")
        .unionByName(
            labels.toDF(KEY, "at", "record", "outcome"), allowMissingColumns=True
        )
        .groupBy(KEY, "at")
        .agg(
            *(
                max_by(name, when(isnotnull(name), col("record"))).alias(name)
                for name in ("facts", "outcome")
            )
        )
    )
    return updates.unionByName(
        with_predictors(calls).select(KEY, facts, outcome), allowMissingColumns=True
    )


def _feature_row(facts_col: str, outcome_col: str) -> Column:
    """Combine the facts and outcome structs into a feature row, or null if the call does not exist yet."""
    label = col(outcome_col)[LABEL]
    leaky_flag = conjunction_flag(label, col(facts_col)["ticket"])
    fields = (
        *(col(facts_col)[name].alias(name) for name in _PREDICTORS),
        label.alias(LABEL),
        leaky_flag.alias(LEAKY_FLAG),
    )
    return when(isnotnull(facts_col), struct(*fields))


def build_feature_versions(
    calls: DataFrame, feed: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return one row per call and validity interval, starting a new ``version`` only when its feature row changes.

    Records with the same timestamp are applied together. A new call's history starts at its first accepted message.
    """
    timeline = previous_values(
        _build_timeline(calls, feed, outcomes), [KEY], ["at"], ["facts", "outcome"]
    )
    timeline = timeline.withColumns(
        {name: coalesce(name, f"previous_{name}") for name in ("facts", "outcome")}
    )
    state = _feature_row("facts", "outcome")
    previous_state = _feature_row("previous_facts", "previous_outcome")
    changes = timeline.where(~state.eqNullSafe(previous_state)).select(
        KEY, "at", state.alias("state")
    )
    return previous_values(
        rank_rows(changes, [KEY], ["at"]), [KEY], [descending_key("rank")], ["at"]
    ).select(
        KEY,
        col("rank").cast("int").alias("version"),
        col("at").alias("valid_from"),
        col("previous_at").alias("valid_to"),
        *(f"state.{name}" for name in FEATURE_COLUMNS if name != KEY),
    )


def get_features_as_of(versions: DataFrame, as_of: str | datetime) -> DataFrame:
    """Return a snapshot of the feature table as of the given UTC time."""
    as_of_ts = lit(str(as_of)).cast("timestamp_ntz")
    has_started = coalesce(col("valid_from") <= as_of_ts, lit(True))
    has_ended = col("valid_to") <= as_of_ts
    return versions.where(has_started & ~has_ended.eqNullSafe(True)).select(
        *FEATURE_COLUMNS
    )
