"""How a month's sales changed after the month was closed.

Both the reported and the current figure come from one pass over the feed: each landed
state of a booking holds until the next one lands, so it is known from the two
instants alone whether it counted at the close of its month and whether it counts now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions.dates import month_start, seconds_into_day
from hangar.runtime import partitions_for


def sales_restatement(bookings: DataFrame, status: str = "Confirmed", close_after_days: int = 1) -> DataFrame:
    """Per booking month: fare reported at the close, late deliveries, amendments, and the fare now.

    A month closes at midnight UTC, ``close_after_days`` days into the next one. Fare counts while
    the booking's latest landed row has ``status``; a null fare counts as 0. A booking that moved
    to another month counts in each for the time it was there. Copies of a row count once.
    """
    sold = F.when(F.col("booking_status") == status, F.col("fare_amount"))
    states = bookings.select("booking_id", "landed_at", month_start("booking_date").alias("booking_month"),
                             F.coalesce(sold, F.lit(0)).cast("decimal(18,2)").alias("fare"))
    # The window needs the rows of a booking together; copies are dropped there without another shuffle.
    parts = partitions_for(bookings.sparkSession, bookings.count())
    states = states.where("booking_month is not null").repartition(parts, "booking_id").distinct()
    of_booking = Window.partitionBy("booking_id").orderBy("landed_at")
    states = states.withColumns({"next_at": F.lead("landed_at").over(of_booking),
                                 "first_at": F.first("landed_at").over(of_booking)})
    close = F.date_add(F.add_months("booking_month", 1), close_after_days)

    def closed_by(instant: str) -> Column:
        return F.coalesce(seconds_into_day(instant, close) >= 0, F.lit(True))

    def total(counts: Column) -> Column:
        return F.sum(F.when(counts, F.col("fare")).otherwise(F.lit(0).cast("decimal(18,2)")))

    now = F.col("next_at").isNull()
    sums = states.groupBy("booking_month").agg(
        total(~closed_by("landed_at") & closed_by("next_at")).alias("reported"),
        total(now & closed_by("first_at")).alias("late"), total(now).alias("current"))
    amended = F.col("current") - F.col("reported") - F.col("late")
    return sums.select("booking_month", *[c.cast("decimal(38,2)").alias(f"{name}_fare") for name, c in (
        ("reported", F.col("reported")), ("late", F.col("late")), ("amended", amended), ("current", F.col("current")))])
