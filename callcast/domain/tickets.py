"""Point-in-time core ticket features: a leakage-free alternative to ``LEAKY_FLAG``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, stack, when

from callcast.domain.features import KEY, LABEL
from callcast.operators.intervals import count_open_intervals

# Lookback window for the per-hotel core ticket count.
HOTEL_TICKET_HOURS = 168


def known_core_tickets(calls: DataFrame) -> DataFrame:
    """For each call, count core tickets from earlier calls for the same reservation and for the same hotel.

    A ticket is counted once it has been created, provided its call started strictly before this one.
    It counts towards the reservation indefinitely, and towards the hotel for one week after creation.
    """
    scopes = stack(lit(2), lit(False), "reservation_id", lit(True), "hotel_id").alias(
        "is_hotel", "id"
    )
    just_after_start = col("call_start_time") + expr("INTERVAL 1 MICROSECOND")
    expiry = col("ticket_created") + expr(f"INTERVAL {HOTEL_TICKET_HOURS} HOURS")
    ticket_intervals = (
        calls.where(col(LABEL) == 1)
        .dropna(subset=["call_start_time", "ticket_created"])
        .select(
            scopes,
            greatest("ticket_created", just_after_start).alias("opens"),
            expiry.alias("closes"),
        )
        .withColumn("closes", when(col("is_hotel"), col("closes")))
    )
    call_starts = calls.select(scopes, col("call_start_time").alias("at"), KEY)
    scope_counts = count_open_intervals(
        call_starts, ticket_intervals, ["is_hotel", "id"], KEY
    )
    ticket_counts = scope_counts.groupBy(KEY).agg(
        F.max(when(~col("is_hotel"), col("open"))).alias("reservation_core_tickets"),
        F.max(when(col("is_hotel"), col("open"))).alias("hotel_core_tickets"),
    )
    return ticket_counts.withColumn(
        "core_ticket_open", (col("reservation_core_tickets") > 0).cast("int")
    )
