"""Reference implementation of the call data business rules, as DuckDB subqueries.

The ``*_sql`` modules define expected job output in simple SQL that is not optimised for scale. Tests compare
the Spark jobs against them; no job runs them.
"""

from __future__ import annotations

HOME_ZONE = "'Europe/Amsterdam'"
WEEKDAY = "strftime(call_start_time, '%a')"

# DuckDB also lists abbreviations and obsolete names, which are not in the IANA database.
IANA_ZONES = """(
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND name NOT IN ('Canada/East-Saskatchewan', 'US/Pacific-New')
      AND (length(name) <> 3
           OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
)"""


def epoch_seconds_sql(column: str, zone: str = HOME_ZONE) -> str:
    """Build SQL that converts a wall-clock time to Unix seconds.

    The previous day's UTC offset is tried first because DuckDB resolves an ambiguous time to its second occurrence.
    """
    local_ts = f"date_trunc('second', {column})"
    candidate = f"epoch(timezone({zone}, {local_ts} - INTERVAL 1 DAY)) + 86400"
    return f"if(timezone({zone}, to_timestamp({candidate})) = {local_ts}, {candidate}, epoch(timezone({zone}, {local_ts})))::BIGINT"


def parse_time_sql(column: str) -> str:
    """Build SQL that parses a timestamp string from the feed as a wall-clock time."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"if(regexp_full_match({column}, '{pattern}') AND {column} >= '0001', try_cast({column} AS TIMESTAMP), NULL)"


ZONED_CALLS = f"(SELECT calls.*, name AS zone FROM calls LEFT JOIN {IANA_ZONES} ON name = timezone_hotel)"

MASKED_EVENTS = """
    if(reservation_cancelled <= call_start_time, reservation_cancelled, NULL) AS reservation_cancelled,
    if(ticket_created <= call_start_time, ticket_created, NULL) AS ticket_created
"""


def with_predictors(calls: str) -> str:
    return f"""(
        SELECT * EXCLUDE (name),
               {epoch_seconds_sql("call_start_time")} - {epoch_seconds_sql("ticket_created")} AS age_of_ticket,
               {epoch_seconds_sql("call_start_time")} - {epoch_seconds_sql("reservation_cancelled")} AS time_since_reservation_was_cancelled,
               {epoch_seconds_sql("call_start_time")} - {epoch_seconds_sql("reservation_created")} AS age_of_reservation,
               {epoch_seconds_sql("checkin", "name")} - {epoch_seconds_sql("call_start_time")} AS distance_to_checkin,
               (reservation_cancelled IS NOT NULL)::INT AS is_cancelled,
               {WEEKDAY} AS call_start_day
        FROM (SELECT * REPLACE ({MASKED_EVENTS}) FROM {calls}) LEFT JOIN {IANA_ZONES} ON name = timezone_hotel
    )"""


def with_features(calls: str) -> str:
    return f"""(
        SELECT *, (core_topic = 1 AND ticket_created IS NOT NULL)::INT AS core_ticket_already_open
        FROM {with_predictors(calls)}
    )"""


FEATURES = with_features("calls")

FEATURE_COLUMNS = """
    call_id, call_source, cancel_start, status_request_start, core_topic, age_of_reservation, distance_to_checkin,
    is_cancelled, core_ticket_already_open, call_start_day
"""

USABLE_CALLS = f"""(
    SELECT * FROM (SELECT {FEATURE_COLUMNS} FROM {FEATURES})
    WHERE COLUMNS(*) IS NOT NULL AND core_topic IN (0, 1) AND cancel_start IN (0, 1) AND status_request_start IN (0, 1)
)"""

PARSED_TIMES = f"""
    {parse_time_sql("call_start_time")} AS call_start_time,
    {parse_time_sql("reservation_created")} AS reservation_created,
    {parse_time_sql("reservation_cancelled")} AS reservation_cancelled,
    {parse_time_sql("ticket_created")} AS ticket_created,
    {parse_time_sql("checkin")} AS checkin
"""

ACCEPTED_MESSAGES = f"""(
    SELECT * FROM (SELECT DISTINCT * REPLACE ({PARSED_TIMES}) FROM call_feed)
    WHERE call_id IS NOT NULL AND call_start_time IS NOT NULL
)"""

LATEST_MESSAGES = f"""(
    SELECT * FROM {ACCEPTED_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

LATEST_OUTCOMES = """(
    SELECT * FROM call_outcomes WHERE call_id IS NOT NULL AND core_topic IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY recorded_at DESC, outcome_id DESC) = 1
)"""

LATEST_SCORES = """(
    SELECT call_id, model_name, score FROM call_scores WHERE call_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, call_id ORDER BY scored_at DESC, score_id DESC) = 1
        AND score BETWEEN 0 AND 1
)"""

SCORED_CALLS = f"(SELECT * FROM {LATEST_SCORES} JOIN calls USING (call_id) WHERE core_topic IN (0, 1))"

FLAGGED = "(score > if(model_name = 'rf', 0.5, 0.6)::DOUBLE)"


def auc_sql(scored: str, group_cols: str) -> str:
    """Build SQL that computes ``n``, ``positives`` and ``auc`` per group, using the rank-sum formula."""
    return f"""(
        SELECT {group_cols}, count(*) AS n, sum(core_topic)::BIGINT AS positives,
               (sum(core_topic * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * (n - positives), 0) AS auc
        FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
              FROM {scored} WINDOW by_score AS (PARTITION BY {group_cols} ORDER BY score))
        GROUP BY {group_cols}
    )"""
