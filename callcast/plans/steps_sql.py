"""DuckDB SQL reference queries for the individual data preparation steps."""

from callcast.domain.rules_sql import (
    LATEST_SCORES,
    FEATURES,
    HOME_ZONE,
    WEEKDAY,
    ZONED_CALLS,
    epoch_seconds_sql,
)


def _local_time_sql(epoch_seconds: str, timezone: str = "'UTC'") -> str:
    return f"timezone({timezone}, to_timestamp({epoch_seconds}))"


def _level_index_sql(column: str, order_by: str = "") -> str:
    rank_sql = f"dense_rank() OVER (ORDER BY {order_by or column} NULLS LAST)"
    return f"if({column} IS NULL, NULL, {rank_sql})::INT AS {column}_index"


SCAN_TABLE = "SELECT * FROM calls"

DERIVE_COLUMNS = f"""
SELECT * EXCLUDE (touches_to_resolve, cancel_complete, status_request_complete, agent_note) FROM {FEATURES}
"""

DROP_COLUMNS = "SELECT * EXCLUDE (touches_to_resolve) FROM calls"

DROP_BY_SUFFIX = (
    "SELECT * EXCLUDE (cancel_complete, status_request_complete) FROM calls"
)

PRESENCE_FLAG = f"SELECT call_id, reservation_cancelled, is_cancelled FROM {FEATURES}"

CONJUNCTION_FLAG = f"SELECT call_id, core_topic, ticket_created, core_ticket_already_open FROM {FEATURES}"

CLASS_INDICATOR = "SELECT call_id, (core_topic = 1)::INT AS actual_results FROM calls"

THRESHOLD_CLASSIFY = (
    f"SELECT *, (score > 0.6::DOUBLE)::INT AS prediction FROM {LATEST_SCORES}"
)

PARSE_IN_ZONE = f"""
SELECT call_id,
       {_local_time_sql(epoch_seconds_sql("call_start_time"))} AS call_start_time_utc,
       {_local_time_sql(epoch_seconds_sql("reservation_created"))} AS reservation_created_utc,
       {_local_time_sql(epoch_seconds_sql("reservation_cancelled"))} AS reservation_cancelled_utc,
       {_local_time_sql(epoch_seconds_sql("ticket_created"))} AS ticket_created_utc
FROM calls
"""

PARSE_IN_ROW_ZONE = f"""
SELECT call_id, checkin, timezone_hotel, {_local_time_sql(epoch_seconds_sql("checkin", "zone"))} AS checkin_utc FROM {ZONED_CALLS}
"""

TO_EPOCH_SECONDS = f"SELECT call_id, call_start_time, {epoch_seconds_sql('call_start_time')} AS call_start_epoch FROM calls"

FROM_EPOCH_SECONDS = f"""
SELECT *, {_local_time_sql("call_start_epoch", HOME_ZONE)} AS restored_start_time FROM ({TO_EPOCH_SECONDS})
"""

ELAPSED_SINCE = f"""
SELECT call_id, age_of_ticket, time_since_reservation_was_cancelled, age_of_reservation FROM {FEATURES}
"""

TIME_UNTIL = f"SELECT call_id, distance_to_checkin FROM {FEATURES}"

WEEKDAY_LABEL = f"SELECT call_id, {WEEKDAY} AS call_start_day FROM calls"

AS_CATEGORICAL = f"""
SELECT call_id, {_level_index_sql("core_topic")}, {_level_index_sql("cancel_start")}, {_level_index_sql("status_request_start")},
       {_level_index_sql("core_ticket_already_open")}, {_level_index_sql("is_cancelled")}, {_level_index_sql("call_source")},
       {_level_index_sql("call_start_day", "dayofweek(call_start_time)")}
FROM {FEATURES}
"""

AS_UNORDERED = f"""
SELECT call_id, call_start_day, {_level_index_sql("call_start_day", "dayofweek(call_start_time)")} FROM {FEATURES}
"""
