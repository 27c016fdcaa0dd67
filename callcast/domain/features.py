"""Point-in-time features derived from raw calls, as of each call's start time.

All transformations are projections or filters, so they need no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from callcast.functions.flags import all_of, conjunction_flag, is_binary, presence_flag
from callcast.functions.times import (
    DAY_SECONDS,
    WEEKDAYS,
    elapsed_since,
    parse_in_row_zone,
    parse_in_zone,
    time_until,
    weekday_label,
)
from callcast.functions.zones import is_iana_zone
from callcast.operators.columns import (
    derive_columns,
    drop_by_suffix,
    mask_future_events,
)
from callcast.operators.encoding import Predictor, infer_predictors
from callcast.sources.schemas import CALLS, DEFAULT_TIMEZONE, TIME_COLUMNS
from callcast.sources.tables import is_invalid_timestamp

KEY = "call_id"
LABEL = "core_topic"

# Events that may occur after the call starts, and columns that are only populated after the call.
POST_START_EVENTS = ("reservation_cancelled", "ticket_created")
POST_CALL_COLUMNS = ("touches_to_resolve", "agent_note")
POST_CALL_SUFFIX = "complete"

START_FLAGS = ("cancel_start", "status_request_start")
MODEL_DURATIONS = ("age_of_reservation", "distance_to_checkin")

# Maps each duration ending at call start to the event column it is measured from.
AGE_EVENT_COLUMNS = {
    "age_of_ticket": "ticket_created",
    "time_since_reservation_was_cancelled": "reservation_cancelled",
    "age_of_reservation": "reservation_created",
}
DURATIONS = (*AGE_EVENT_COLUMNS, "distance_to_checkin")

# Target leakage: derived from the call's own label, so it inflates model metrics and is unavailable for new calls.
LEAKY_FLAG = "core_ticket_already_open"

FEATURE_COLUMNS = (
    KEY,
    "call_source",
    *START_FLAGS,
    LABEL,
    *MODEL_DURATIONS,
    "is_cancelled",
    LEAKY_FLAG,
    "call_start_day",
)

SOURCE = Predictor("call_source", categorical=True)
WEEKDAY = Predictor("call_start_day", categorical=True, order=WEEKDAYS)
CALL_TIME_PREDICTORS = (
    *(Predictor(name) for name in (*START_FLAGS, "is_cancelled")),
    *(Predictor(name, unit=DAY_SECONDS) for name in MODEL_DURATIONS),
    SOURCE,
    WEEKDAY,
)
ALL_PREDICTORS = (*CALL_TIME_PREDICTORS, Predictor(LEAKY_FLAG))

# Feature table columns that are categorical rather than continuous.
CATEGORICAL_VARIABLES = (
    *(
        Predictor(name, categorical=True)
        for name in (LABEL, *START_FLAGS, LEAKY_FLAG, "is_cancelled")
    ),
    SOURCE,
    WEEKDAY,
)


def mask_future_data(calls: DataFrame) -> DataFrame:
    """Null out events after call start and drop any post-call columns."""
    masked = mask_future_events(calls, "call_start_time", POST_START_EVENTS)
    return drop_by_suffix(masked.drop(*POST_CALL_COLUMNS), POST_CALL_SUFFIX)


def to_instant(column: str, hotel_zone_col: str = "timezone_hotel") -> Column:
    """Convert a call's time column to an instant, using the time zone it was logged in."""
    if column == "checkin":
        return parse_in_row_zone(col(column), hotel_zone_col)
    return parse_in_zone(col(column), DEFAULT_TIMEZONE)


def duration_columns() -> dict[str, Column]:
    """Return expressions for ``DURATIONS``, in actual elapsed seconds."""
    start = to_instant("call_start_time")
    ages = {
        name: elapsed_since(to_instant(event_col), start)
        for name, event_col in AGE_EVENT_COLUMNS.items()
    }
    return ages | {"distance_to_checkin": time_until(to_instant("checkin"), start)}


def with_predictors(calls: DataFrame) -> DataFrame:
    """Mask future data, then add the durations and other predictors that do not depend on the label."""
    other_predictors = {
        "is_cancelled": presence_flag(col("reservation_cancelled")),
        "call_start_day": weekday_label(col("call_start_time")),
    }
    return derive_columns(
        mask_future_data(calls), duration_columns() | other_predictors
    )


def with_features(calls: DataFrame) -> DataFrame:
    """Apply ``with_predictors`` and add ``LEAKY_FLAG``."""
    return derive_columns(
        with_predictors(calls),
        {LEAKY_FLAG: conjunction_flag(col(LABEL), col("ticket_created"))},
    )


def build_feature_table(calls: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Build the feature table, one row per call, with ``extra_cols`` appended."""
    return with_features(calls).select(*FEATURE_COLUMNS, *extra_cols)


def get_extra_predictors(
    calls: DataFrame, excluded_cols: Collection[str] = ()
) -> list[Predictor]:
    """Infer predictors from the non-required columns known at call start, skipping ``excluded_cols``."""
    return infer_predictors(
        mask_future_data(calls).drop(
            *CALLS.required, *FEATURE_COLUMNS, *DURATIONS, *excluded_cols
        )
    )


def has_valid_flags() -> Column:
    cancel_valid, status_request_valid = (is_binary(col(name)) for name in START_FLAGS)
    return cancel_valid & status_request_valid


def rejection_conditions(calls: DataFrame) -> dict[str, Column]:
    """Map each reason for excluding a call from modelling to the condition that triggers it.

    ``bad_time`` only applies to time columns stored as strings.
    """
    conditions = {
        "no_start": col("call_start_time").isNull(),
        "no_reservation_time": col("reservation_created").isNull(),
        "no_checkin": col("checkin").isNull(),
        "bad_zone": ~is_iana_zone("timezone_hotel"),
        "no_source": col("call_source").isNull(),
        "bad_flag": ~has_valid_flags(),
        "bad_label": ~is_binary(col(LABEL)),
    }
    if string_time_cols := [
        name
        for name, dtype in calls.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]:
        conditions["bad_time"] = ~all_of(
            ~is_invalid_timestamp(calls, name) for name in string_time_cols
        )
    return conditions


def rejection_reasons(calls: DataFrame) -> Column:
    """Return each call's comma-separated rejection reasons, or an empty string if it is valid."""
    return concat_ws(
        ",",
        *(
            when(condition, reason)
            for reason, condition in rejection_conditions(calls).items()
        ),
    )


def get_accepted_calls(calls: DataFrame) -> DataFrame:
    """Return valid calls. The predicates use stored columns, so they are pushed down to the Parquet scan."""
    return calls.where(
        all_of(~condition for condition in rejection_conditions(calls).values())
    )


def get_rejected_calls(calls: DataFrame) -> DataFrame:
    """Return invalid calls with a ``problems`` column appended, suffixed with underscores on a name collision."""
    reasons_col = "problems"
    while reasons_col in map(str.lower, calls.columns):
        reasons_col += "_"
    return calls.withColumn(reasons_col, rejection_reasons(calls)).where(
        col(reasons_col) != ""
    )


def get_usable_calls(calls: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the feature rows usable for training: no nulls, and binary flags and labels."""
    return build_feature_table(get_accepted_calls(calls), *extra_cols)
