"""DuckDB reference queries for the audit jobs."""

from callcast.domain.rules_sql import (
    LATEST_MESSAGES,
    FEATURES,
    ZONED_CALLS,
    auc_sql,
    epoch_seconds_sql,
    with_predictors,
)

_BINNED_PREDICTORS = """
    call_source, call_start_day, cancel_start, status_request_start, is_cancelled,
    floor(age_of_reservation / 604800)::BIGINT AS age_of_reservation,
    floor(distance_to_checkin / 604800)::BIGINT AS distance_to_checkin
"""

HINDSIGHT_AUDIT = """
SELECT event,
       CASE WHEN happened IS NULL THEN 'absent' WHEN call_start_time IS NULL THEN 'no_start'
            WHEN happened < call_start_time THEN 'before' WHEN happened = call_start_time THEN 'equal'
            ELSE 'after' END AS timing,
       count(*) AS n,
       count(*) FILTER (core_topic IN (0, 1)) AS labelled,
       avg(core_topic) FILTER (core_topic IN (0, 1)) AS core_rate,
       count(DISTINCT reservation_id) AS reservations
FROM calls UNPIVOT INCLUDE NULLS (happened FOR event IN (reservation_cancelled, ticket_created))
GROUP BY event, timing
"""

LABEL_LEAK_SCAN = f"""
WITH labelled AS (
    SELECT core_topic, {_BINNED_PREDICTORS}, core_ticket_already_open,
           touches_to_resolve, cancel_complete, status_request_complete
    FROM {FEATURES} WHERE core_topic IN (0, 1)
), scored AS (
    SELECT *, avg(core_topic) OVER same_level AS score, count(*) OVER same_level AS level_size
    FROM (SELECT core_topic, COLUMNS(* EXCLUDE (core_topic))::VARCHAR FROM labelled)
        UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(* EXCLUDE (core_topic))))
    WINDOW same_level AS (PARTITION BY column_name, level)
)
SELECT column_name, count(DISTINCT [level]) AS levels, any_value(auc) AS auc,
       count(*) FILTER (level_size >= 30 AND score IN (0, 1)) AS pure_calls
FROM scored JOIN {auc_sql("scored", "column_name")} USING (column_name)
GROUP BY column_name
"""

TIMEZONE_AUDIT = f"""
WITH placed AS (
    SELECT timezone_hotel, zone, date_trunc('second', checkin) AS clock, {epoch_seconds_sql("checkin", "zone")} AS instant,
           {epoch_seconds_sql("checkin")} AS misread
    FROM {ZONED_CALLS}
)
SELECT timezone_hotel, count(*) AS n, zone IS NOT NULL AS is_valid,
       if(is_valid, count(*) FILTER (timezone(zone, to_timestamp(instant)) <> clock), NULL) AS skipped_checkins,
       if(is_valid, count(*) FILTER (epoch(timezone(zone, clock)) <> instant), NULL) AS repeated_checkins,
       min(instant - misread) AS min_shift, max(instant - misread) AS max_shift
FROM placed GROUP BY timezone_hotel, zone
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT false AS is_new, {_BINNED_PREDICTORS} FROM {FEATURES}
    UNION ALL
    SELECT true, {_BINNED_PREDICTORS} FROM {with_predictors(LATEST_MESSAGES)} ANTI JOIN calls USING (call_id)
), bins AS (
    SELECT predictor, count(*) FILTER (NOT is_new) AS old_calls, count(*) FILTER (is_new) AS new_calls
    FROM (SELECT is_new, COLUMNS(* EXCLUDE (is_new))::VARCHAR FROM sides)
        UNPIVOT INCLUDE NULLS (bin FOR predictor IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY predictor, bin
), shares AS (
    SELECT *, (old_calls + 0.5) / sum(old_calls + 0.5) OVER (PARTITION BY predictor) AS old_share,
              (new_calls + 0.5) / sum(new_calls + 0.5) OVER (PARTITION BY predictor) AS new_share
    FROM bins
)
SELECT predictor, count(*) AS bins, sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index,
       sum(if(old_calls = 0, new_calls, 0))::BIGINT AS unseen_calls
FROM shares GROUP BY predictor
"""
