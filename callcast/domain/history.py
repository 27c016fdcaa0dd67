"""Merge new calls, corrections and late-arriving labels into the call history."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from callcast.domain.features import KEY, LABEL, START_FLAGS
from callcast.domain.messages import (
    MESSAGE_ORDER,
    OUTCOME_ORDER,
    get_accepted_messages,
    get_latest_messages,
    get_latest_outcomes,
    is_usable_outcome,
    rejected_messages,
)
from callcast.operators.joins import broadcast_if_small, lookup_join
from callcast.runtime import checkpoint, run_concurrently
from callcast.sources.schemas import CALL_FEED, CALL_OUTCOMES, TIME_COLUMNS, ddl
from callcast.sources.store import KeyedTable, JobOutputs


class _UpdateSpec(NamedTuple):
    """A type of update record, with its ordering columns and the call columns it overwrites."""

    name: str
    order: Sequence[str]
    columns: Sequence[str]

    @property
    def stamp(self) -> str:
        """Name of the column that tracks the last applied record, so that older updates cannot overwrite it."""
        return f"last_{self.name}"

    def no_stamp(self) -> Column:
        time_col, id_col = self.order
        return lit(None).cast(f"struct<{time_col}: timestamp_ntz, {id_col}: bigint>")

    def as_struct(self, records: DataFrame) -> DataFrame:
        return records.select(
            KEY,
            struct(struct(*self.order).alias(self.stamp), *self.columns).alias(
                self.name
            ),
        )

    def applied(self) -> dict[str, Column]:
        record = col(self.name)
        last_applied = col(self.stamp)
        is_newer = record.isNotNull() & (
            last_applied.isNull() | (record[self.stamp] > last_applied)
        )
        return {
            name: when(is_newer, record[name]).otherwise(col(name))
            for name in (self.stamp, *self.columns)
        }


_MESSAGE = _UpdateSpec(
    "message",
    MESSAGE_ORDER,
    (
        *TIME_COLUMNS,
        "timezone_hotel",
        "call_source",
        *START_FLAGS,
        "reservation_id",
        "hotel_id",
    ),
)
_OUTCOME = _UpdateSpec(
    "outcome",
    OUTCOME_ORDER,
    (LABEL, "touches_to_resolve", "cancel_complete", "status_request_complete"),
)


def _with_merge_columns(calls: DataFrame) -> DataFrame:
    """Add the metadata columns that track merge state."""
    last_applied_cols = {spec.stamp: spec.no_stamp() for spec in (_MESSAGE, _OUTCOME)}
    return calls.withColumns({"from_feed": lit(False), **last_applied_cols})


def _get_latest_updates(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per call with its latest message, its latest outcome or both."""
    messages = _MESSAGE.as_struct(get_latest_messages(feed))
    labels = _OUTCOME.as_struct(get_latest_outcomes(outcomes))
    return checkpoint(messages.join(labels, KEY, "full"))


def _is_upsertable() -> Column:
    """Check whether an update joined to the history matches an existing call or has a message to insert one."""
    return col("from_feed").isNotNull() | col(_MESSAGE.name).isNotNull()


def _apply_updates(joined: DataFrame) -> DataFrame:
    changes = {
        **_MESSAGE.applied(),
        **_OUTCOME.applied(),
        "from_feed": coalesce("from_feed", lit(True)),
    }
    return (
        joined.where(_is_upsertable())
        .withColumns(changes)
        .drop(_MESSAGE.name, _OUTCOME.name)
    )


def _get_unmatched_outcomes(outcomes: DataFrame, joined: DataFrame) -> DataFrame:
    """Return the deduplicated outcomes that are invalid or have no matching call."""
    unmatched = lookup_join(
        outcomes, joined.where(~_is_upsertable()).select(KEY), [KEY], "left_semi"
    )
    return unmatched.union(outcomes.where(~is_usable_outcome())).distinct()


def _with_action(merged: DataFrame) -> DataFrame:
    is_updated = col(_MESSAGE.stamp).isNotNull() | col(_OUTCOME.stamp).isNotNull()
    action = (
        when(col("from_feed"), "inserted").when(is_updated, "updated").otherwise("kept")
    )
    return merged.withColumn("action", action).drop(
        "from_feed", _MESSAGE.stamp, _OUTCOME.stamp
    )


def merge_calls(calls: DataFrame, feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the same merged history as ``CallHistory``, without persisting a copy of the calls."""
    updates = _get_latest_updates(feed, outcomes)
    history = _with_merge_columns(calls)
    update_keys = broadcast_if_small(updates.select(KEY))
    affected_calls = _apply_updates(
        updates.join(history.join(update_keys, KEY, "left_semi"), KEY, "left")
    )
    return _with_action(
        history.join(update_keys, KEY, "left_anti").unionByName(affected_calls)
    )


class CallHistory:
    """A persisted copy of the calls into which messages and outcomes are merged.

    A merge atomically writes only the affected calls. Merges are idempotent, and the result does not
    depend on how records are batched or the order in which they arrive.
    """

    def __init__(self, outputs: JobOutputs, calls: DataFrame) -> None:
        """Open the history in ``outputs``, initialising it from ``calls`` on the first run."""
        initial_calls = _with_merge_columns(calls)
        self.calls = KeyedTable(
            outputs.table("calls", schema=initial_calls.schema), [KEY]
        )
        self.rejected_messages = KeyedTable(
            outputs.table("rejected_messages"), ["message_id"]
        )
        quarantine = outputs.table(
            "unmatched_outcomes",
            schema=ddl({**CALL_OUTCOMES.required, "resolved": "boolean"}),
        )
        self.unmatched_outcomes = KeyedTable(
            quarantine, [KEY, "outcome_id"], deleted="resolved"
        )
        self.calls.initialise(initial_calls)

    def merge(self, feed: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Merge raw messages and outcomes, and return the affected calls in their merged state.

        Records that cannot be applied are quarantined. An unmatched outcome is retried and removed from
        quarantine when its call's first message arrives.
        """
        feed, outcomes = feed.select(*CALL_FEED.required), outcomes.select(
            *CALL_OUTCOMES.required
        )
        pending_outcomes = self.unmatched_outcomes.read(
            within=get_accepted_messages(feed)
        ).where(is_usable_outcome())
        updates = _get_latest_updates(feed, outcomes.unionByName(pending_outcomes))
        joined = checkpoint(updates.join(self.calls.read(within=updates), KEY, "left"))
        affected_calls = _apply_updates(joined)

        def upsert_calls_and_outcomes() -> None:
            # Write calls first so a failure cannot leave an outcome marked as resolved but not applied.
            self.calls.upsert(affected_calls)
            unmatched = _get_unmatched_outcomes(outcomes, joined).withColumn(
                "resolved", lit(False)
            )
            self.unmatched_outcomes.upsert(
                unmatched.unionByName(
                    pending_outcomes.withColumn("resolved", lit(True))
                )
            )

        run_concurrently(
            feed.sparkSession,
            upsert_calls_and_outcomes,
            lambda: self.rejected_messages.upsert(rejected_messages(feed)),
        )
        return affected_calls

    def read(self) -> DataFrame:
        """Return the merged calls, with ``action`` set to ``inserted``, ``updated`` or ``kept``."""
        return _with_action(self.calls.read())
