"""DuckDB reference queries for the exact exploration jobs."""

from itertools import combinations

from callcast.domain.rules_sql import FEATURES
from callcast.sources.schemas import CALLS

_NUMBERS = (
    "age_of_reservation",
    "cancel_start",
    "core_ticket_already_open",
    "core_topic",
    "distance_to_checkin",
    "is_cancelled",
    "status_request_start",
)


def _profile_sql(column: str, data_type: str) -> str:
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')"
        if data_type == "timestamp_ntz"
        else "{}::VARCHAR"
    )
    return f"""
        SELECT '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               {cast_template.format(f"min({column})")} AS min_value, {cast_template.format(f"max({column})")} AS max_value
        FROM calls"""


def _correlation_sql(col_a: str, col_b: str) -> str:
    return f"""
        SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
               if(min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}), corr({col_a}, {col_b}), NULL)
                   AS correlation
        FROM features WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL"""


PROFILE_TABLE = " UNION ALL ".join(
    _profile_sql(*column)
    for column in {**CALLS.required, **CALLS.optional, "agent_note": "string"}.items()
)

CLASS_COUNTS = """
SELECT call_month, core_topic, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY call_month) AS share
FROM (SELECT unnest([coalesce(strftime(call_start_time, '%Y-%m'), 'unknown'), 'all']) AS call_month, core_topic
      FROM calls)
GROUP BY call_month, core_topic
"""

DURATION_DECILES = f"""
WITH durations AS (
    UNPIVOT (SELECT core_topic, age_of_reservation, distance_to_checkin FROM {FEATURES} WHERE core_topic IN (0, 1))
    ON age_of_reservation, distance_to_checkin INTO NAME predictor VALUE duration
), placed AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY predictor ORDER BY duration) - 1)
                   // count(*) OVER (PARTITION BY predictor))::INT AS decile
    FROM durations
)
SELECT predictor, decile, count(*) AS n, min(duration) AS min_seconds, max(duration) AS max_seconds,
       avg(core_topic) AS core_rate
FROM placed GROUP BY predictor, decile
"""

PREDICTOR_CORRELATIONS = (
    f"WITH features AS MATERIALIZED {FEATURES}"
    + " UNION ALL ".join(_correlation_sql(*pair) for pair in combinations(_NUMBERS, 2))
)
