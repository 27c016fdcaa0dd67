from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from callcast.domain import features
from callcast.operators.columns import derive_columns, drop_by_suffix, drop_columns
from callcast.sources.schemas import TIME_COLUMNS
from callcast.sources.tables import read_calls
from tests.support import (
    SCHEMAS,
    add_file,
    parse_timestamp,
    make_call,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def make_event_fields(cancelled_at, ticket_created_at):
    return {
        "reservation_cancelled": cancelled_at and parse_timestamp(cancelled_at),
        "ticket_created": parse_timestamp(ticket_created_at),
    }


def make_time_fields(start, created, checkin, zone):
    return {
        "call_start_time": parse_timestamp(start),
        "reservation_created": parse_timestamp(created),
        "checkin": parse_timestamp(checkin),
        "timezone_hotel": zone,
    }


# Input calls and their hand-computed features: four durations, is_cancelled, core_ticket_already_open and weekday.
CASES = [
    (
        make_call(1, **make_event_fields("2019-03-01 09:00", "2019-03-01 09:30")),
        (1800, 3600, 86400, 104400, 1, 1, "Fri"),
    ),
    (
        make_call(
            2,
            **make_event_fields("2019-03-01 10:00:01", "2019-03-01 10:00:01"),
            timezone_hotel="America/New_York",
        ),
        (None, None, 86400, 126000, 0, 0, "Fri"),
    ),
    (
        make_call(
            3,
            **make_event_fields("2019-03-01 10:00", "2019-03-01 10:00"),
            timezone_hotel="Asia/Kolkata",
            core_topic=0,
        ),
        (0, 0, 86400, 88200, 1, 0, "Fri"),
    ),
    (
        make_call(
            4,
            **make_time_fields(
                "2019-03-04 00:30", "2019-03-01 00:30", "2019-03-03 15:00", "Asia/Tokyo"
            ),
        ),
        (None, None, 259200, -63000, 0, 0, "Mon"),
    ),
    (
        make_call(
            5,
            **make_time_fields(
                "2019-03-31 12:00",
                "2019-03-30 12:00",
                "2019-04-01 15:00",
                "Australia/Sydney",
            ),
            **make_event_fields(None, "2019-03-31 01:30"),
        ),
        (34200, None, 82800, 64800, 0, 1, "Sun"),
    ),
    (
        make_call(
            6,
            **make_event_fields("2019-03-01 09:00", "2019-03-01 09:30"),
            call_start_time=None,
        ),
        (None, None, None, None, 0, 0, None),
    ),
    (
        make_call(
            7,
            **make_event_fields(None, "2019-03-01 09:30"),
            timezone_hotel=None,
            core_topic=None,
        ),
        (1800, None, 86400, None, 0, None, "Fri"),
    ),
]
CALLS = pa.Table.from_pylist([row for row, _ in CASES], SCHEMAS["calls"])
EXPECTED = [(row["call_id"], *values) for row, values in CASES]
DERIVED_COLUMNS = (
    "call_id",
    *features.DURATIONS,
    "is_cancelled",
    features.LEAKY_FLAG,
    "call_start_day",
)


def collect_derived_features(spark, data_dir, calls):
    add_file(data_dir, "calls", calls)
    return collect_sorted_rows(
        features.with_features(read_calls(spark, str(data_dir))), *DERIVED_COLUMNS
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "Pacific/Kiritimati"])
def test_features_are_independent_of_session_timezone(spark, tmp_path, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert collect_derived_features(spark, tmp_path, CALLS) == EXPECTED


@pytest.mark.parametrize("stored_as", [pa.string(), pa.timestamp("us", "UTC")])
def test_supports_string_and_timezone_aware_timestamps(spark, tmp_path, stored_as):
    schema = pa.schema(
        field.with_type(stored_as) if field.name in TIME_COLUMNS else field
        for field in CALLS.schema
    )
    assert collect_derived_features(spark, tmp_path, CALLS.cast(schema)) == EXPECTED


def write_string_timestamps(data_dir, **timestamps):
    calls = pa.Table.from_pylist(
        [make_call(1, timezone_hotel="Asia/Tokyo")], SCHEMAS["calls"]
    ).drop_columns(list(timestamps))
    for name, value in timestamps.items():
        calls = calls.append_column(name, [[value]])
    add_file(data_dir, "calls", calls)
    return str(data_dir)


def test_delaying_post_start_events_does_not_change_features(spark, tmp_path):
    rows = CALLS.to_pylist()
    for event in features.POST_START_EVENTS:
        rows[1][event] += timedelta(days=400)
    assert collect_derived_features(spark, tmp_path, rows) == EXPECTED


def test_feature_plan_avoids_shuffle_prunes_columns_and_pushes_down_filters(
    spark, small_data
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = get_physical_plan(
            features.get_usable_calls(read_calls(spark, small_data))
        )
    assert "Exchange" not in plan and "Python" not in plan and "agent_note" not in plan
    assert "IsNotNull(checkin)" in plan.partition("PushedFilters")[2]


def test_column_operators(spark):
    df = derive_columns(
        spark.range(1),
        {"a": lit(1), "was_COMPLETE": lit(0)},
        {"completed": col("a") + 1},
    )
    assert drop_columns(drop_by_suffix(df, "complete"), "id").first().asDict() == {
        "a": 1,
        "completed": 2,
    }
    assert drop_by_suffix(df, "nothing").columns == df.columns
    with pytest.raises(ValueError, match="typo"):
        drop_columns(df, "a", "typo")
