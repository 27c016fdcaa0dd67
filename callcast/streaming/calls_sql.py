"""DuckDB reference queries for the final output of the call feed streaming jobs."""

from callcast.domain.rules_sql import (
    ACCEPTED_MESSAGES,
    LATEST_MESSAGES,
    LATEST_OUTCOMES,
    with_predictors,
)

LIVE_FEATURES = f"""
SELECT call_id, message_id, call_source, cancel_start, status_request_start, age_of_reservation, distance_to_checkin,
       is_cancelled, call_start_day
FROM {with_predictors(LATEST_MESSAGES)}
"""

HOURLY_VOLUME = f"""
SELECT date_trunc('hour', call_start_time) AS hour_start, call_source, count(DISTINCT message_id) AS messages,
       count(DISTINCT call_id) AS calls, count(DISTINCT call_id) FILTER (cancel_start = 1) AS cancel_calls
FROM {ACCEPTED_MESSAGES} GROUP BY hour_start, call_source
"""

CALL_LABELS = f"""
SELECT call_id, first_sent_at, first_labelled_at, core_topic, coalesce(classes = 2, false) AS relabelled,
       CASE WHEN core_topic IS NULL THEN 'missing'
            WHEN first_labelled_at > first_sent_at + INTERVAL 48 HOUR THEN 'late' ELSE 'on_time' END AS status
FROM (SELECT call_id, min(sent_at) AS first_sent_at FROM call_feed WHERE call_id IS NOT NULL GROUP BY call_id)
LEFT JOIN (SELECT call_id, min(recorded_at) AS first_labelled_at, count(DISTINCT core_topic) AS classes
           FROM call_outcomes WHERE core_topic IN (0, 1) GROUP BY call_id) USING (call_id)
LEFT JOIN {LATEST_OUTCOMES} USING (call_id)
"""
