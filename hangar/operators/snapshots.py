"""Periodic snapshots of bookings, from the days on which something changed.

A snapshot per booking and day would multiply the feed by the days before departure.
Instead each booking contributes only its changes: one on the day it is confirmed on a
flight and one on the day it leaves it. These are summed per flight and day, and a running
sum over the flight's days gives what is on hand at the end of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.operators.joins import lookup_join


def daily_changes(bookings: DataFrame, status: str) -> DataFrame:
    """Per flight and day (UTC) of a landed change: by how much the bookings with ``status`` and their fare change.

    A day without an entry changes nothing; an entry may be 0. Copies of a row count once.
    """
    counted = F.coalesce(F.col("booking_status") == status, F.lit(False))
    state = F.struct(F.when(counted, F.col("flight_id")).alias("flight_id"),
                     F.when(counted, F.coalesce("fare_amount", F.lit(0)).cast("decimal(28,2)")).alias("fare"))
    ends = bookings.groupBy("booking_id", F.to_date("landed_at").alias("day")).agg(F.max_by(state, "landed_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("booking_id").orderBy("day"))
    moves = ends.withColumn("before", before).select("day", F.inline(F.array(
        F.struct("now.flight_id", F.lit(1).alias("bookings"), F.col("now.fare").alias("fare")),
        F.struct("before.flight_id", F.lit(-1).alias("bookings"), (-F.col("before.fare")).cast("decimal(28,2)").alias("fare")))))
    return moves.where("flight_id is not null").groupBy("flight_id", "day").agg(
        F.sum("bookings").alias("bookings"), F.sum(F.col("fare").cast("decimal(38,2)")).alias("fare"))


def flight_daily_snapshot(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Confirmed bookings and their fare at the end of each day, per flight.

    A flight has a row for every day from that of its first landed booking to its flight date,
    or to the last day on which anything landed.
    """
    landed = bookings.select("flight_id", F.to_date("landed_at").alias("day"))
    per_flight = landed.groupBy("flight_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).checkpoint(eager=True)
    last = per_flight.agg(F.max("last_day")).first()[0]
    spans = lookup_join(flights.select("flight_id", "flight_date"), per_flight.drop("last_day"), "flight_id", "inner")
    end = F.least("flight_date", F.lit(last).cast("date"))
    days = spans.where(F.col("first_day") <= end).select("flight_id", F.explode(F.sequence("first_day", end)).alias("day"))
    so_far = Window.partitionBy("flight_id").orderBy("day")
    return days.join(daily_changes(bookings, "Confirmed"), ["flight_id", "day"], "left").select(
        "flight_id", F.col("day").alias("snapshot_date"),
        F.coalesce(F.sum("bookings").over(so_far), F.lit(0)).cast("long").alias("confirmed"),
        F.coalesce(F.sum("fare").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("confirmed_fare"))
