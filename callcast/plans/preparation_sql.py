"""DuckDB SQL reference queries for the data preparation jobs."""

from callcast.domain.rules_sql import (
    FEATURE_COLUMNS,
    FEATURES,
    HOME_ZONE,
    IANA_ZONES,
    MASKED_EVENTS,
    USABLE_CALLS,
    ZONED_CALLS,
    epoch_seconds_sql,
)

_WEEK = "['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat']"

CALL_FEATURES = f"SELECT {FEATURE_COLUMNS} FROM {FEATURES}"

MASK_FUTURE_EVENTS = f"""
SELECT * EXCLUDE (touches_to_resolve, cancel_complete, status_request_complete, agent_note) REPLACE ({MASKED_EVENTS})
FROM calls
"""

RESOLVE_TIME_ZONES = f"""
SELECT call_id,
       {epoch_seconds_sql("call_start_time")} AS call_start_time_epoch,
       {epoch_seconds_sql("reservation_created")} AS reservation_created_epoch,
       {epoch_seconds_sql("reservation_cancelled")} AS reservation_cancelled_epoch,
       {epoch_seconds_sql("ticket_created")} AS ticket_created_epoch,
       {epoch_seconds_sql("checkin", "zone")} AS checkin_epoch,
       timezone({HOME_ZONE}, to_timestamp(checkin_epoch)) AS checkin_amsterdam
FROM {ZONED_CALLS}
"""

RELATIVE_TIMES = f"""
SELECT call_id, age_of_ticket, time_since_reservation_was_cancelled, age_of_reservation, distance_to_checkin
FROM {FEATURES}
"""

_TICKET_COUNTS = """
SELECT call_id,
       CASE WHEN call_start_time IS NOT NULL AND reservation_id IS NOT NULL THEN (
           SELECT count(*) FROM calls other
           WHERE other.reservation_id = this.reservation_id AND other.core_topic = 1
             AND other.call_start_time < this.call_start_time AND other.ticket_created <= this.call_start_time
       ) END AS reservation_core_tickets,
       CASE WHEN call_start_time IS NOT NULL AND hotel_id IS NOT NULL THEN (
           SELECT count(*) FROM calls other
           WHERE other.hotel_id = this.hotel_id AND other.core_topic = 1
             AND other.call_start_time < this.call_start_time AND other.ticket_created <= this.call_start_time
             AND other.ticket_created > this.call_start_time - INTERVAL 168 HOUR
       ) END AS hotel_core_tickets
FROM calls this
"""

OPEN_CORE_TICKETS = f"SELECT *, (reservation_core_tickets > 0)::INT AS core_ticket_open FROM ({_TICKET_COUNTS})"

REPAIR_HOTEL_ZONES = f"""
SELECT call_id, hotel_id, timezone_hotel AS logged_zone, repaired_zone,
       {epoch_seconds_sql("checkin", "repaired_zone")} - {epoch_seconds_sql("call_start_time")} AS distance_to_checkin
FROM {ZONED_CALLS}
LEFT JOIN (SELECT hotel_id, name AS repaired_zone FROM hotels JOIN {IANA_ZONES} ON name = timezone_hotel)
    USING (hotel_id)
WHERE zone IS NULL
"""

CATEGORY_LEVELS = f"""
WITH levels AS (
    UNPIVOT (
        SELECT COLUMNS(*)::VARCHAR FROM (
            SELECT core_topic, cancel_start, status_request_start, core_ticket_already_open, is_cancelled,
                   call_source, call_start_day
            FROM {FEATURES})
    ) ON COLUMNS(*) INTO NAME column_name VALUE level
)
SELECT column_name, level,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY CASE column_name WHEN 'call_start_day' THEN list_position({_WEEK}, level)
                                     WHEN 'call_source' THEN 0 ELSE try_cast(level AS INT) END, level
       )::INT AS level_index,
       count(*) AS n
FROM levels GROUP BY column_name, level
"""

DESIGN_MATRIX = f"""
WITH usable AS {USABLE_CALLS}
SELECT call_id, term, value FROM (
    UNPIVOT (SELECT 1::BIGINT AS intercept, COLUMNS(* EXCLUDE (core_topic, call_source, call_start_day))::BIGINT
             FROM usable)
    ON COLUMNS(* EXCLUDE (call_id)) INTO NAME term VALUE value
) WHERE value <> 0
UNION ALL
SELECT call_id, 'call_source=' || call_source, 1 FROM usable WHERE call_source <> (SELECT min(call_source) FROM usable)
UNION ALL
SELECT call_id, 'call_start_day=' || call_start_day, 1 FROM usable
WHERE call_start_day <> (SELECT arg_min(call_start_day, list_position({_WEEK}, call_start_day)) FROM usable)
"""
