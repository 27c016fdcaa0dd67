"""Validation and normalisation of IANA time zone names."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, java_method, lit, when

# IANA names missing from Java's zone IDs, each mapped to an equivalent supported zone.
UNLISTED_ZONES = {
    "EST": "America/Panama",
    "Factory": "Etc/UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@cache
def iana_names() -> tuple[str, ...]:
    """Return all IANA zone names, including legacy ones, according to the JVM that will convert the timestamps."""
    zone_ids_col = java_method(lit("java.time.ZoneId"), lit("getAvailableZoneIds"))
    zone_ids = (
        SparkSession.active()
        .range(1, numPartitions=1)
        .select(zone_ids_col)
        .first()[0]
        .strip("[]")
        .split(", ")
    )
    return tuple(
        sorted(
            {name for name in zone_ids if not name.startswith("SystemV/")}
            | set(UNLISTED_ZONES)
        )
    )


def is_iana_zone(col_name: str) -> Column:
    """Return whether the column value exactly matches an IANA zone name. The result is never null.

    Offsets such as ``+02:00`` and abbreviations such as ``PST`` are rejected, even though Spark accepts them.
    """
    quoted_names = ", ".join(f"'{name}'" for name in iana_names())
    return expr(f"`{col_name}` IS NOT NULL AND `{col_name}` IN ({quoted_names})")


def usable_zone(col_name: str) -> Column:
    """Map the column to a zone ID that Spark supports, or to null if the value is not an IANA name."""
    alias_cases = " ".join(
        f"WHEN '{name}' THEN '{zone_id}'" for name, zone_id in UNLISTED_ZONES.items()
    )
    return when(
        is_iana_zone(col_name),
        expr(f"CASE `{col_name}` {alias_cases} ELSE `{col_name}` END"),
    )
