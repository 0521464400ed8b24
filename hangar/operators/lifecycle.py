"""Accumulating snapshot of bookings: one row per booking, with its milestones from the first status to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions.dates import epoch_seconds

LATEST = ("passenger_id", "flight_id", "booking_date", "travel_date")


def booking_lifecycle(bookings: DataFrame, cancelled: str = "Cancelled") -> DataFrame:
    """Per booking: its latest ids and dates, first and current status, when the current one began, and how often it changed.

    Statuses are compared as stored, and null is a status. ``notice_days`` is how many days (UTC) before
    travel a cancelled booking was cancelled. Copies of a delivered row count once.
    """
    keys = ["booking_id", "landed_at"]
    rows = bookings.select(*keys, *LATEST, "booking_status").repartition("booking_id").dropDuplicates(keys)
    before = F.lag(F.struct("booking_status")).over(Window.partitionBy("booking_id").orderBy("landed_at"))
    rows = rows.withColumn("before", before)
    changed = F.col("before").isNotNull() & ~F.col("booking_status").eqNullSafe(F.col("before.booking_status"))
    first = F.struct("landed_at", "booking_status")
    out = rows.groupBy("booking_id").agg(
        F.max_by(F.struct(*LATEST, "booking_status"), "landed_at").alias("last"), F.min_by(first, "landed_at").alias("first"),
        F.max(F.when(changed, F.col("landed_at"))).alias("changed_at"), F.count_if(changed).cast("int").alias("status_changes"))
    out = out.withColumn("status_since", F.coalesce("changed_at", "first.landed_at"))
    notice = F.unix_date("last.travel_date") - F.floor(epoch_seconds("status_since") / 86_400)
    return out.select("booking_id", *[F.col(f"last.{c}").alias(c) for c in LATEST],
                      F.col("first.landed_at").alias("first_landed_at"), F.col("first.booking_status").alias("first_status"),
                      F.col("last.booking_status").alias("current_status"), "status_since", "status_changes",
                      F.when(F.col("last.booking_status") == cancelled, notice).cast("int").alias("notice_days"))
