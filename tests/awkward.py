"""Small synthetic input tables covering nulls, ties, duplicates, skewed keys and DST transitions."""

import math
import random
from datetime import timedelta

from tests.support import parse_timestamp, write_tables

VALID_TIMEZONES = [
    "Europe/Amsterdam",
    "America/New_York",
    "Asia/Calcutta",
    "Australia/Lord_Howe",
    "America/Sao_Paulo",
    "EST",
    "UTC",
]
INVALID_TIMEZONES = [
    "",
    "europe/paris",
    "Europe/Paris ",
    "+02:00",
    "PST",
    "Z",
    "SystemV/EST5",
    "Europe/Atlantis",
]
CALL_SOURCES = [
    "web",
    "Web",
    "web ",
    "",
    "app",
    "réception",
    "a=b",
    "it's",
    "～",
    "\U0001f4de",
]

# Local times in or near a DST gap or overlap in one of the time zones above or the test session's time zone.
DST_TRANSITIONS = [
    "2018-03-11 02:30",
    "2018-03-25 02:30",
    "2018-04-01 01:45",
    "2018-10-07 02:15",
    "2018-10-28 02:30",
    "2018-11-04 00:30",
    "2018-11-04 01:30",
    "2019-02-16 23:30",
]

# Deliberately malformed timestamp strings.
INVALID_TIMESTAMPS = [
    "",
    "NA",
    "2019-03",
    "02/03/2019 15:58",
    "2019-02-29 10:00:00",
    "0000-01-01",
    "2019-03-01 24:00:00",
    "2019-03-01 10:00:60",
    "2019-03-01T10:00:00",
    "2019-03-01 10:00:00.5",
    " 2019-03-01",
    "2019-03-01\n",
    "٢٠١٩-03-01",
]


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, default, *edge_cases, chance=0.04):
        return self.choice([None, *edge_cases]) if self.random() < chance else default

    def flag(self):
        return self.sometimes(self.randint(0, 1), -1, 9, 10)

    def hot(self, max_key):
        """Return a skewed, nullable key up to ``max_key``; about a third of the keys are 1."""
        return self.sometimes(1 if self.random() < 1 / 3 else self.randint(1, max_key))

    def moment(self):
        offset = self.choice(
            [
                0,
                0,
                1_800,
                -1_800,
                604_800,
                self.randint(-900_000, 900_000),
                self.uniform(0, 9),
            ]
        )
        return parse_timestamp(self.choice(DST_TRANSITIONS)) + timedelta(seconds=offset)

    def logged_at(self):
        return parse_timestamp("2019-03-09") + timedelta(
            hours=self.choice([0, 6, 48, 54, self.randint(0, 200)])
        )

    def call_state(self):
        start = self.moment()

        def generate_event_time():
            offset = self.choice(
                [0, 1, -1, 1e-6, -3_600, -604_800, self.randint(-90_000, 90_000)]
            )
            return self.sometimes(start + timedelta(seconds=offset), chance=0.4)

        return {
            "call_start_time": self.sometimes(start),
            "reservation_created": self.sometimes(
                self.moment(), parse_timestamp("1969-12-31 23:59:59.5")
            ),
            "reservation_cancelled": generate_event_time(),
            "ticket_created": generate_event_time(),
            "checkin": self.sometimes(self.moment()),
            "timezone_hotel": self.sometimes(
                self.choice(VALID_TIMEZONES), *INVALID_TIMEZONES, chance=0.12
            ),
            "call_source": self.sometimes(self.choice(CALL_SOURCES)),
            "cancel_start": self.flag(),
            "status_request_start": self.flag(),
            "reservation_id": self.hot(200),
            "hotel_id": self.hot(25),
        }

    def result(self):
        flags = {
            name: self.flag()
            for name in ("core_topic", "cancel_complete", "status_request_complete")
        }
        return flags | {"touches_to_resolve": self.sometimes(self.randint(1, 5))}

    def message(self, message_id):
        state = self.call_state()
        for name in (
            "call_start_time",
            "reservation_created",
            "reservation_cancelled",
            "ticket_created",
            "checkin",
        ):
            text = state[name] and str(state[name])[: self.choice([10, 19, 19, 19])]
            state[name] = self.sometimes(text, *INVALID_TIMESTAMPS, chance=0.1)
        state["call_source"] = self.sometimes(state["call_source"], "chat", chance=0.1)
        return state | {
            "message_id": message_id,
            "sent_at": self.logged_at(),
            "call_id": self.hot(1_200),
        }

    def score(self, score_id):
        model = self.choice(["glm", "glm", "rf", "rf", "RF", "narrow"])
        default = {"glm": self.random(), "narrow": 0.5 + self.random() * 1e-7}.get(
            model, self.randint(0, 10) / 10
        )
        value = self.sometimes(
            default,
            math.nan,
            -1.0,
            60.0,
            0.0,
            0.6,
            1.0,
            0.1 + 0.2,
            0.7 + 0.1,
            0.5,
            chance=0.15,
        )
        record = {
            "score_id": score_id,
            "scored_at": self.logged_at(),
            "call_id": self.hot(900),
        }
        return record | {"model_name": model, "score": value}

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
        self.shuffle(rows)
        return rows


def write_edge_case_tables(output_dir, seed=7):
    gen = _EdgeCaseGenerator(seed)
    notes = ["", 'said "later"\tthen\nhung up', "x" * 5_000]
    calls = [
        {
            "call_id": call_id,
            **gen.call_state(),
            **gen.result(),
            "agent_note": gen.sometimes(None, *notes),
        }
        for call_id in range(1, 801)
    ]
    outcomes = [
        {
            "outcome_id": outcome_id,
            "recorded_at": gen.logged_at(),
            "call_id": gen.hot(1_300),
            **gen.result(),
        }
        for outcome_id in range(700)
    ]
    scores = [gen.score(score_id) for score_id in range(5_000)]
    for label, model in ((1, "only_core"), (0, "never_core")):
        call_ids = [row["call_id"] for row in calls if row["core_topic"] == label][:5]
        scores += [
            gen.score(len(scores) + i) | {"call_id": key, "model_name": model}
            for i, key in enumerate(call_ids)
        ]
    list_names = ["opt_out", "opt_out", "Opt_out", "pilot"]
    exclusions = [
        {
            "call_id": gen.sometimes(gen.randint(2, 1_200)),
            "list_name": gen.choice(list_names),
            "added_at": gen.logged_at(),
        }
        for _ in range(300)
    ]
    hotels = [
        {
            "hotel_id": hotel_id,
            "hotel_name": f"Hotel {hotel_id % 7}",
            "property_type": gen.choice(["resort", None]),
            "timezone_hotel": gen.sometimes(
                gen.choice(VALID_TIMEZONES), *INVALID_TIMEZONES, chance=0.3
            ),
        }
        for hotel_id in range(1, 21)
    ]
    return write_tables(
        output_dir,
        calls=calls,
        call_feed=gen.with_copies(
            [gen.message(message_id) for message_id in range(700)]
        ),
        call_outcomes=gen.with_copies(outcomes),
        call_scores=gen.with_copies(scores),
        call_exclusions=gen.with_copies(exclusions),
        hotels=hotels,
    )
