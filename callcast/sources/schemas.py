"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its required columns, and the optional columns that only some jobs need."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    def path(self, data_dir: str) -> str:
        """Return the table's path, which may be a single Parquet file or a directory."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


TIME_COLUMNS = (
    "call_start_time",
    "reservation_created",
    "reservation_cancelled",
    "ticket_created",
    "checkin",
)

# All call timestamps are local times in this time zone, except check-in, which uses the hotel's time zone.
DEFAULT_TIMEZONE = "Europe/Amsterdam"

CALLS = TableSpec(
    "calls",
    required={
        "call_id": "bigint",
        **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
        "timezone_hotel": "string",
        "touches_to_resolve": "int",
        "call_source": "string",
        "cancel_start": "int",
        "status_request_start": "int",
        "core_topic": "int",
    },
    optional={
        "cancel_complete": "int",
        "status_request_complete": "int",
        "reservation_id": "bigint",
        "hotel_id": "bigint",
    },
)

CALL_FEED = TableSpec(
    "call_feed",
    required={
        "message_id": "bigint",
        "sent_at": "timestamp_ntz",
        "call_id": "bigint",
        **dict.fromkeys(TIME_COLUMNS, "string"),
        "timezone_hotel": "string",
        "call_source": "string",
        "cancel_start": "int",
        "status_request_start": "int",
        "reservation_id": "bigint",
        "hotel_id": "bigint",
    },
)

CALL_OUTCOMES = TableSpec(
    "call_outcomes",
    required={
        "outcome_id": "bigint",
        "recorded_at": "timestamp_ntz",
        "call_id": "bigint",
        "core_topic": "int",
        "touches_to_resolve": "int",
        "cancel_complete": "int",
        "status_request_complete": "int",
    },
)

CALL_SCORES = TableSpec(
    "call_scores",
    required={
        "score_id": "bigint",
        "scored_at": "timestamp_ntz",
        "call_id": "bigint",
        "model_name": "string",
        "score": "double",
    },
)

CALL_EXCLUSIONS = TableSpec(
    "call_exclusions",
    required={"call_id": "bigint", "list_name": "string", "added_at": "timestamp_ntz"},
)

HOTELS = TableSpec(
    "hotels",
    required={
        "hotel_id": "bigint",
        "hotel_name": "string",
        "property_type": "string",
        "timezone_hotel": "string",
    },
)
