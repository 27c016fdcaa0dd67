"""Test reports against hand-computed values for a dataset of eight calls."""

from math import log, nan

import pytest

from callcast import cli
from tests.support import (
    parse_timestamp,
    make_call,
    message,
    collect_sorted_rows,
    score,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("coalescing")

# The first three calls start on Friday 1 March at 10:00; the rest start on these two Mondays.
MARCH_4 = parse_timestamp("2019-03-04 10:00")
APRIL_1 = parse_timestamp("2019-04-01 10:00")
UNLABELLED = {
    "core_topic": None,
    "call_start_time": APRIL_1,
    "timezone_hotel": "America/New_York",
}
CALLS = [
    make_call(1, ticket_created=parse_timestamp("2019-03-01 09:00")),
    make_call(
        2,
        core_topic=0,
        ticket_created=parse_timestamp("2019-03-01 10:00"),
        timezone_hotel="asia/tokyo",
    ),
    make_call(3, call_source="app", ticket_created=APRIL_1),
    make_call(
        4, call_start_time=MARCH_4, hotel_id=2, ticket_created=APRIL_1, reservation_id=3
    ),
    make_call(
        5, call_start_time=MARCH_4, hotel_id=2, core_topic=0, timezone_hotel=None
    ),
    make_call(
        6, call_start_time=APRIL_1, hotel_id=None, core_topic=0, call_source=None
    ),
    make_call(7, checkin=parse_timestamp("2019-03-10 02:30"), **UNLABELLED),
    make_call(8, checkin=parse_timestamp("2018-11-04 01:30"), **UNLABELLED),
]
SCORES = [
    *(
        score(call_id, call_id, value)
        for call_id, value in enumerate([1.0, 0.6, 0.6, 0.3, 0.1, 0.0, 0.9, 0.9], 1)
    ),
    *(
        score(10 + call_id, call_id, value, "rf")
        for call_id, value in [(1, 0.5), (2, 0.52), (2, 0.52), (5, 0.9)]
    ),
    score(9, 5, nan, "rf", "2019-03-01 12:00"),
]
FEED = [
    *[message(1, 20)] * 2,
    message(
        2, 20, call_source="chat", call_start_time="2019-03-01 10:59:59", cancel_start=1
    ),
    message(3, 21),
    message(4, 21, cancel_start=1),
    message(5, 1, call_start_time="2019-03-01 11:00:00"),
    message(6, None),
]
HOTELS = [
    {
        "hotel_id": 1,
        "hotel_name": "Canal View",
        "property_type": "hostel",
        "timezone_hotel": "Asia/Tokyo",
    }
]

GLM_FILTER = "model_name = 'glm'"
# Smoothed call_source proportions (web, app, null, chat) for the historical and the new calls.
SHARES = zip((0.65, 0.15, 0.15, 0.05), (0.375, 0.125, 0.125, 0.375))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("eight")
    return write_tables(
        tmp_dir, calls=CALLS, call_scores=SCORES, call_feed=FEED, hotels=HOTELS
    )


def test_label_leak_scan_requires_thirty_single_class_calls_for_a_pure_level(
    spark, tmp_path
):
    calls = [
        make_call(
            call_id, core_topic=int(call_id < 30), touches_to_resolve=int(call_id < 30)
        )
        for call_id in range(59)
    ]
    report_df = cli.discover_jobs()["label_leak_scan"](
        spark, write_tables(tmp_path, calls=calls)
    )
    assert ("touches_to_resolve", 2, 1.0, 30) in collect_sorted_rows(report_df)
