"""Daily booking demand per route for the weeks after the feed ends.

The forecast of a day is the usual number of bookings on that weekday (the median
of its recent weeks, which one extreme day cannot move) times the route's share
of all bookings. Shares come from the whole history, recent weeks counting most,
so every route has one. Days without bookings need no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.facts import latest_rows
from hangar.operators.joins import lookup_join

ROUTE = ["origin_airport_code", "dest_airport_code"]


def daily_route_bookings(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings per route and booking day; a booking delivered several times counts once."""
    once = latest_rows(bookings.select("booking_id", "landed_at", "flight_id", "booking_date"), "booking_id", "landed_at")
    per_flight = once.groupBy("flight_id", "booking_date").agg(F.count(F.lit(1)).alias("n"))
    routed = lookup_join(per_flight, flights.select("flight_id", *ROUTE), "flight_id", "inner")
    return routed.groupBy(*ROUTE, "booking_date").agg(F.sum("n").alias("bookings"))


def seasonal_forecast(daily: DataFrame, end: dt.date, weeks: int = 8, horizon_days: int = 28,
                      half_life_days: int = 20) -> DataFrame:
    """Forecast of every route for the ``horizon_days`` days after ``end``, from all days up to it.

    Routes gain and lose bookings with the flights on sale, so a day's weight in the
    shares halves every ``half_life_days``.
    """
    past = daily.where(F.col("booking_date") <= F.lit(end))
    # One row per day of the last weeks: a short list.
    totals = {r[0]: float(r[1]) for r in past.where(F.col("booking_date") > F.date_sub(F.lit(end), 7 * weeks))
              .groupBy("booking_date").agg(F.sum("bookings")).collect()}
    usual = []
    for ahead in range(1, horizon_days + 1):
        day = end + dt.timedelta(ahead)
        same = sorted(totals.get(day - dt.timedelta(7 * k), 0.0) for k in range(1, weeks + ahead // 7 + 2)
                      if end - dt.timedelta(7 * weeks) < day - dt.timedelta(7 * k) <= end)
        middle = len(same) // 2
        usual.append((day, (same[middle] + same[-middle - 1]) / 2 if same else 0.0))
    # An extreme day counts like a usual one in the shares as well.
    level = sorted(totals.values())[len(totals) // 2] if totals else 0.0
    cap = {d: 2 * level / n for d, n in totals.items() if n > 2 * level}
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(end), "booking_date") / half_life_days)
    for day, part in cap.items():
        weight = F.when(F.col("booking_date") == F.lit(day), weight * part).otherwise(weight)
    routes = past.groupBy(*ROUTE).agg(F.sum(F.col("bookings") * weight).alias("_w"))
    total = routes.agg(F.sum("_w")).first()[0] or 1.0
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(n).alias("n")) for d, n in usual])
    return routes.withColumn("_d", F.explode(days)).select(
        *ROUTE, F.col("_d.day").alias("forecast_date"), (F.col("_d.n") * F.col("_w") / total).alias("forecast_bookings"))


def recent_mean_forecast(daily: DataFrame, end: dt.date, weeks: int = 8, horizon_days: int = 28) -> DataFrame:
    """The plain alternative: each route's mean of the last weeks, the same for every day ahead."""
    recent = daily.where((F.col("booking_date") <= F.lit(end)) & (F.col("booking_date") > F.date_sub(F.lit(end), 7 * weeks)))
    days = F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days))
    return recent.groupBy(*ROUTE).agg((F.sum("bookings") / (7 * weeks)).alias("forecast_bookings")).withColumn(
        "forecast_date", F.explode(days))


def backtest(daily: DataFrame, end: dt.date, weeks: int = 8, horizon_days: int = 28) -> dict[str, float]:
    """Squared error per route and day, summed, of both forecasts made ``horizon_days`` before ``end``."""
    cut = end - dt.timedelta(horizon_days)
    actual = daily.where((F.col("booking_date") > F.lit(cut)) & (F.col("booking_date") <= F.lit(end)))
    actual = actual.withColumnRenamed("booking_date", "forecast_date")
    errors = {}
    for name, method in (("seasonal", seasonal_forecast), ("recent_mean", recent_mean_forecast)):
        both = method(daily, cut, weeks, horizon_days).join(actual, [*ROUTE, "forecast_date"], "full")
        gap = F.coalesce("forecast_bookings", F.lit(0.0)) - F.coalesce("bookings", F.lit(0))
        errors[name] = both.agg(F.sum(gap * gap)).first()[0]
    return errors
