import math
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, struct

from callcast.functions import flags, numbers, times, zones
from callcast.runtime import create_small_dataframe
from tests.awkward import INVALID_TIMESTAMPS, INVALID_TIMEZONES
from tests.support import parse_timestamp


def evaluate_expression(spark, values, data_type, expression):
    return (
        create_small_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_dst_transitions_use_earlier_offset_and_fractional_seconds_round_down(spark):
    timestamps = [
        "2019-03-31 02:30",
        "2018-10-28 02:30",
        "1970-01-01 00:59:59.5",
        "1969-12-31 23:59:59.5",
    ]
    epoch_seconds = times.to_epoch_seconds(
        times.parse_in_zone(col("x"), "Europe/Amsterdam")
    )
    assert evaluate_expression(
        spark, map(parse_timestamp, timestamps), "timestamp_ntz", epoch_seconds
    ) == [1553995800, 1540686600, -1, -3601]


def test_dst_gap_and_overlap_include_start_and_exclude_end(spark):
    spring = [
        "2019-03-31 01:59:59",
        "2019-03-31 02:00",
        "2019-03-31 02:59:59",
        "2019-03-31 03:00",
    ]
    autumn = [timestamp.replace("2019-03-31", "2018-10-28") for timestamp in spring]
    timestamps = list(map(parse_timestamp, spring + autumn))
    in_transition = [False, True, True, False]
    is_skipped, is_repeated = (
        predicate(col("x"), "Europe/Amsterdam")
        for predicate in (times.is_skipped, times.is_repeated)
    )
    assert evaluate_expression(
        spark, timestamps, "timestamp_ntz", is_skipped
    ) == in_transition + 4 * [False]
    assert (
        evaluate_expression(spark, timestamps, "timestamp_ntz", is_repeated)
        == 4 * [False] + in_transition
    )


def test_all_iana_timezones_convert_and_invalid_timezones_return_null(spark):
    epoch_seconds = times.to_epoch_seconds(
        times.parse_in_row_zone(expr("TIMESTAMP_NTZ '2019-01-01 12:00:00'"), "x")
    )
    result = dict(
        zip(
            zones.iana_names(),
            evaluate_expression(spark, zones.iana_names(), "string", epoch_seconds),
            strict=True,
        )
    )
    assert len(result) > 590 and None not in result.values()
    assert (
        result["EST"] - result["UTC"] == 5 * 3600
        and result["Asia/Calcutta"] == result["Asia/Kolkata"]
    )
    assert set(
        evaluate_expression(spark, [*INVALID_TIMEZONES, None], "string", epoch_seconds)
    ) == {None}


def test_parses_only_valid_naive_timestamps(spark):
    valid_timestamps = [
        "2020-02-29",
        "0001-01-01 00:00:00",
        "1582-10-10",
        "2019-03-31 02:30:00",
        "9999-12-31 23:59:59",
    ]
    parsed = evaluate_expression(
        spark,
        [*valid_timestamps, *INVALID_TIMESTAMPS],
        "string",
        times.parse_wall_clock(col("x")),
    )
    assert parsed == [
        *map(parse_timestamp, valid_timestamps),
        *[None] * len(INVALID_TIMESTAMPS),
    ]


def test_calendar_labels_use_local_time_without_conversion(spark):
    timestamps = [parse_timestamp("2019-03-10 02:30:01.5")]
    x = col("x")
    labels = struct(
        times.weekday_label(x),
        times.month_label(x),
        times.hour_start(x),
        times.week_start(x),
    )
    [result] = evaluate_expression(spark, timestamps, "timestamp_ntz", labels)
    assert list(result.values()) == [
        "Sun",
        "2019-03",
        parse_timestamp("2019-03-10 02:00"),
        date(2019, 3, 4),
    ]


def test_weeks_round_down(spark):
    assert evaluate_expression(
        spark, [-1, 0, 604_799, 604_800], "bigint", times.whole_weeks(col("x"))
    ) == [-1, 0, 0, 1]


def test_threshold_is_exclusive_by_default(spark):
    scores = [0.59, 0.6, 0.61, None]
    assert evaluate_expression(
        spark, scores, "double", flags.threshold_classify(col("x"), 0.6)
    ) == [0, 0, 1, None]
    assert evaluate_expression(
        spark, scores, "double", flags.threshold_classify(col("x"), 0.6, True)
    ) == [0, 1, 1, None]
    assert evaluate_expression(
        spark, [float("nan")], "double", flags.threshold_classify(col("x"), 0.6)
    ) == [None]


def test_nan_is_treated_as_missing_only_in_numeric_columns(spark):
    assert evaluate_expression(
        spark, [0.0, math.nan, None], "double", flags.presence_flag(col("x"))
    ) == [1, 0, 0]
    assert evaluate_expression(
        spark, ["", "NaN", None], "string", flags.presence_flag(col("x"))
    ) == [1, 1, 0]


def test_class_indicator_matches_label(spark):
    assert evaluate_expression(
        spark, ["no", "yes", None], "string", flags.class_indicator(col("x"), "yes")
    ) == [0, 1, None]


@pytest.mark.parametrize("steps", [7, 10])
def test_step_index_is_exact_near_boundaries(spark, steps):
    values = [
        math.nextafter(i / steps, toward)
        for i in range(steps + 1)
        for toward in (-1, i / steps, 2)
    ]
    values += [-5.0, 9.0]
    expected = [
        sum(value >= i / steps for i in range(steps + 1)) - 1 for value in values
    ]
    assert (
        evaluate_expression(
            spark, values, "double", numbers.step_index(col("x"), steps)
        )
        == expected
    )


def test_value_on_bin_edge_is_assigned_to_lower_bin(spark):
    bins = numbers.count_edges_below("x", [-1.0, 0.0, 10.0])
    assert evaluate_expression(spark, [-2, -1, 0, 1, 10, 11, None], "bigint", bins) == [
        0,
        0,
        1,
        2,
        2,
        3,
        None,
    ]
