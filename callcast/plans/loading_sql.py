"""DuckDB SQL reference queries for the loading jobs."""

from callcast.domain.rules_sql import (
    LATEST_MESSAGES,
    LATEST_OUTCOMES,
    FEATURE_COLUMNS,
    PARSED_TIMES,
    ZONED_CALLS,
    with_features,
)

_TIMES = "call_start_time, reservation_created, reservation_cancelled, ticket_created, checkin"


def _overwrite_columns_sql(source: str, columns: str) -> str:
    return ", ".join(
        f"if({source}.call_id IS NULL, calls.{c}, {source}.{c}) AS {c}"
        for c in columns.split(", ")
    )


VALIDATE_CALLS = f"""
SELECT call_id, problems = '' AS accepted, problems
FROM (
    SELECT call_id, concat_ws(',',
        if(call_start_time IS NULL, 'no_start', NULL),
        if(reservation_created IS NULL, 'no_reservation_time', NULL),
        if(checkin IS NULL, 'no_checkin', NULL),
        if(zone IS NULL, 'bad_zone', NULL),
        if(call_source IS NULL, 'no_source', NULL),
        if(cancel_start IN (0, 1) AND status_request_start IN (0, 1), NULL, 'bad_flag'),
        if(core_topic IN (0, 1), NULL, 'bad_label')) AS problems
    FROM {ZONED_CALLS})
"""

INGEST_CALL_FEED = f"""
SELECT message_id, sent_at, call_id, {_TIMES},
       (texts - list_count([{_TIMES}]))::INT AS unreadable_times,
       CASE WHEN call_id IS NULL THEN 'no_call_id' WHEN call_start_time IS NULL THEN 'no_start'
            ELSE 'accepted' END AS status
FROM (SELECT DISTINCT message_id, sent_at, call_id, list_count([{_TIMES}]) AS texts, {PARSED_TIMES} FROM call_feed)
"""

UPSERT_CALLS = f"""
SELECT coalesce(calls.call_id, message.call_id) AS call_id,
       {_overwrite_columns_sql("message", _TIMES + ", timezone_hotel")},
       {_overwrite_columns_sql("outcome", "touches_to_resolve")},
       {_overwrite_columns_sql("message", "call_source, cancel_start")},
       {_overwrite_columns_sql("outcome", "cancel_complete")},
       {_overwrite_columns_sql("message", "status_request_start")},
       {_overwrite_columns_sql("outcome", "status_request_complete, core_topic")},
       {_overwrite_columns_sql("message", "reservation_id, hotel_id")},
       CASE WHEN calls.call_id IS NULL THEN 'inserted'
            WHEN message.call_id IS NULL AND outcome.call_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM calls
FULL JOIN {LATEST_MESSAGES} message ON message.call_id = calls.call_id
LEFT JOIN {LATEST_OUTCOMES} outcome ON outcome.call_id = coalesce(calls.call_id, message.call_id)
"""

REFRESH_CALL_FEATURES = f"""
SELECT {FEATURE_COLUMNS}, strftime(call_start_time, '%Y-%m') AS call_month FROM {with_features(f"({UPSERT_CALLS})")}
"""
