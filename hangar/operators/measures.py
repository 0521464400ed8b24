"""Sales measures over the gold fact.

Fare, tax and miles are additive and are summed exactly (decimal totals are
widened to decimal(38,2)). Ratios such as fare per passenger are recomputed from
each group's own rows. Totals include every booking status unless a status is
given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions.dates import key_to_date
from hangar.operators.joins import lookup_join
from hangar.operators.partitioning import key_range_filter


def money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def daily_sales(fact: DataFrame, boundaries: Sequence[int], lo: int = 20240501, hi: int = 20240531,
                key: str = "booking_date_key") -> DataFrame:
    """Fare and tax per booking day in [lo, hi]; reads only the ranges that overlap it."""
    rows = key_range_filter(fact, key, lo, hi, boundaries)
    return rows.groupBy(key).agg(money_sum("fare_amount").alias("total_fare"),
                                 money_sum("tax_amount").alias("total_tax"))


def fare_class_sales(fact: DataFrame, fare_class: str = "Business", collation: str | None = None) -> DataFrame:
    """Fare and tax of one fare class; no row when none match.

    Text matches exactly (binary) by default, which keeps the filter pushed down
    to Parquet. ``collation`` (for example ``UTF8_LCASE_RTRIM``) matches ignoring
    case and trailing spaces instead and groups all matching spellings under the
    requested name.
    """
    if collation is None:
        rows = fact.where(F.col("fare_class") == F.lit(fare_class))
        return (rows.groupBy("fare_class")
                .agg(money_sum("fare_amount").alias("total_fare"), money_sum("tax_amount").alias("total_tax")))
    rows = fact.where(F.collate(F.col("fare_class"), collation) == F.lit(fare_class))
    return (rows.groupBy(F.lit(fare_class).alias("fare_class"))
            .agg(money_sum("fare_amount").alias("total_fare"), money_sum("tax_amount").alias("total_tax")))


# Attributes a measure can be grouped by, and the lookup each needs.
_DATE_ATTRS = {
    "booking_year": lambda: (F.col("booking_date_key") / 10000).cast("int"),
    "booking_month": lambda: ((F.col("booking_date_key") / 100).cast("int") % 100).cast("int"),
    "booking_date_key": lambda: F.col("booking_date_key"),
    "travel_date_key": lambda: F.col("travel_date_key"),
}
_FACT_ATTRS = ("fare_class", "booking_status")
_FLIGHT_ATTRS = ("origin_airport_code", "dest_airport_code", "aircraft_code", "flight_number")
_PASSENGER_ATTRS = ("frequent_flyer_tier", "home_airport_code", "passenger_id")
_REGION_ATTRS = {"origin_region": "origin_airport_code", "dest_region": "dest_airport_code"}


def additive_measures(fact: DataFrame, flights: DataFrame, passengers: DataFrame, airports: DataFrame,
                      status: str | None = None,
                      by: Sequence[str] = ("booking_year", "origin_region", "frequent_flyer_tier")) -> DataFrame:
    """Fare, tax and miles summed by any of the model's attributes (``by``).

    Only the lookups the attributes need are joined: flights and passengers on
    their surrogate keys, airports on the flight's codes with a left join, so an
    unmatched code forms a null group and the totals over all groups always
    equal the fact's totals. ``status`` keeps only rows with that exact status.
    The fact is summed by surrogate key before it is joined; with attributes of both, flights
    are looked up first and the sums by their attributes are joined to passengers.
    """
    by = list(by)
    unknown = [c for c in by if c not in _DATE_ATTRS and c not in _FACT_ATTRS and c not in _FLIGHT_ATTRS
               and c not in _PASSENGER_ATTRS and c not in _REGION_ATTRS]
    if unknown:
        raise ValueError(f"cannot group by {unknown}")
    f = fact if status is None else fact.where(F.col("booking_status") == F.lit(status))
    flight_cols = sorted({c for c in by if c in _FLIGHT_ATTRS} | {_REGION_ATTRS[c] for c in by if c in _REGION_ATTRS})
    passenger_cols = [c for c in by if c in _PASSENGER_ATTRS]
    own = [_DATE_ATTRS[c]().alias(c) if c in _DATE_ATTRS else F.col(c) for c in by if c in _DATE_ATTRS or c in _FACT_ATTRS]
    amounts = ["fare_amount", "tax_amount", "miles_earned"]

    def summed(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in amounts])

    f = f.select(*own, *["flight_sk"] * bool(flight_cols), *["passenger_sk"] * bool(passenger_cols), *amounts)
    if flight_cols:
        if not passenger_cols:
            f = summed(f, *[c for c in f.columns if c not in amounts])
        f = lookup_join(f, flights.select("flight_sk", *flight_cols), "flight_sk", "left", feed=fact).drop("flight_sk")
    for region, code in _REGION_ATTRS.items():
        if region in by:
            f = lookup_join(f, airports.select(F.col("airport_code").alias(code), F.col("region").alias(region)),
                            code, "left")
    if passenger_cols:
        # Pairs of passenger and flight hardly repeat, those of passenger and flight attribute do.
        f = summed(f, *[c for c in by if c not in passenger_cols], "passenger_sk")
        f = lookup_join(f, passengers.select("passenger_sk", *passenger_cols), "passenger_sk", "left", feed=fact)
    return (f.groupBy(*by)
            .agg(money_sum("fare_amount").alias("total_fare"), money_sum("tax_amount").alias("total_tax"),
                 F.sum("miles_earned").cast("long").alias("total_miles")))


def fare_per_passenger(fact: DataFrame, passengers: DataFrame, by: Sequence[str] = ("fare_class",)) -> DataFrame:
    """Total fare over distinct passengers per group of fact columns ``by``, rounded half away from zero to cents.

    The ratio is not additive, so each group is computed from its own rows. The
    fact is summed per passenger version before the versions are looked up, then per
    passenger, so one busy passenger collapses early.
    """
    by = list(by)
    f = lookup_join(fact.groupBy(*by, "passenger_sk").agg(F.sum("fare_amount").alias("fare_amount")),
                    passengers.select("passenger_sk", "passenger_id"), "passenger_sk", "left", feed=fact)
    per = f.groupBy(*by, "passenger_id").agg(F.sum("fare_amount").alias("_fare"))
    agg = per.groupBy(*by).agg(
        F.sum("_fare").cast("decimal(38,2)").alias("total_fare"),
        F.count("passenger_id").cast("long").alias("distinct_passengers"))
    # Exact integer arithmetic on cents: round half away from zero of cents / passengers.
    cents = "CAST(total_fare * 100 AS BIGINT)"
    rounded = F.expr(f"CASE WHEN distinct_passengers > 0 THEN CAST(signum({cents}) AS BIGINT) * "
                     f"((abs({cents}) * 2 + distinct_passengers) div (2 * distinct_passengers)) END")
    ratio = rounded.cast("decimal(38,0)") / 100
    return agg.withColumn("fare_per_passenger", ratio.cast("decimal(38,2)"))


def flight_sums(fact: DataFrame, flights: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Bookings, fare and tax summed per flight (and ``by``), with the flight's route."""
    sums = fact.groupBy("flight_sk", *by).agg(F.count(F.lit(1)).alias("bookings"), F.sum("fare_amount").alias("fare"),
                                              F.sum("tax_amount").alias("tax"))
    return lookup_join(sums, flights.select("flight_sk", "origin_airport_code", "dest_airport_code"), "flight_sk", "left")


def route_revenue(fact: DataFrame, flights: DataFrame) -> DataFrame:
    return (flight_sums(fact, flights).groupBy("origin_airport_code", "dest_airport_code")
            .agg(F.sum("bookings").alias("bookings"), money_sum("fare").alias("total_fare"),
                 money_sum("tax").alias("total_tax")))


def region_flows(fact: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Bookings and fare between origin and destination regions.

    The fact is summed per flight, then per route, so the flight lookup runs on
    flights and the airport lookups on routes, not on bookings.
    """
    routes = (flight_sums(fact, flights).groupBy("origin_airport_code", "dest_airport_code")
              .agg(F.sum("bookings").alias("_n"), F.sum("fare").alias("_fare")))
    region = airports.select("airport_code", "region")
    r = lookup_join(routes, region.withColumnRenamed("airport_code", "origin_airport_code")
                    .withColumnRenamed("region", "origin_region"), "origin_airport_code", "left")
    r = lookup_join(r, region.withColumnRenamed("airport_code", "dest_airport_code")
                    .withColumnRenamed("region", "dest_region"), "dest_airport_code", "left")
    return (r.groupBy("origin_region", "dest_region")
            .agg(F.sum("_n").cast("long").alias("bookings"), money_sum("_fare").alias("total_fare")))


def monthly_sales_rollup(fact: DataFrame) -> DataFrame:
    """Month, year and grand-total rows in one ``rollup``."""
    f = fact.select((F.col("booking_date_key") / 10000).cast("int").alias("booking_year"),
                    ((F.col("booking_date_key") / 100).cast("int") % 100).alias("booking_month"),
                    "fare_amount", "tax_amount", "miles_earned")
    return (f.rollup("booking_year", "booking_month")
            .agg(F.count(F.lit(1)).alias("bookings"), money_sum("fare_amount").alias("total_fare"),
                 money_sum("tax_amount").alias("total_tax"), F.sum("miles_earned").cast("long").alias("total_miles")))


def booking_lead_time(fact: DataFrame) -> DataFrame:
    """Days from booking to travel per fare class: min, nearest-rank median and p90, max, mean.

    Leads are first counted per (class, lead), a table bounded by the number of
    distinct lead days, and the nearest-rank percentiles are read from running
    counts over that small table, so no class's rows are gathered in one task.
    """
    lead = F.datediff(key_to_date("travel_date_key"), key_to_date("booking_date_key")).alias("lead")
    counts = fact.select("fare_class", lead).groupBy("fare_class", "lead").count()
    w = Window.partitionBy("fare_class").orderBy("lead").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy("fare_class")
    running = (counts.withColumn("_cum", F.sum("count").over(w))
               .withColumn("_n", F.sum("count").over(tot)))

    def nearest_rank(q: float) -> Column:
        return F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col("lead")))

    return running.groupBy("fare_class").agg(
        F.sum("count").cast("long").alias("bookings"),
        F.min("lead").cast("int").alias("min_lead"),
        nearest_rank(0.5).cast("int").alias("median_lead"),
        nearest_rank(0.9).cast("int").alias("p90_lead"),
        F.max("lead").cast("int").alias("max_lead"),
        (F.sum(F.col("lead") * F.col("count")) / F.sum("count")).cast("double").alias("mean_lead"),
    )


def passenger_value_rank(fact: DataFrame, passengers: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` passengers by total fare (ties by ascending id).

    A global ``row_number`` over the aggregate would move every passenger into
    one task; a top-k (``orderBy().limit()``) keeps only ``top`` rows per task.
    """
    sums = fact.groupBy("passenger_sk").agg(F.sum("fare_amount").alias("fare"), F.count(F.lit(1)).alias("bookings"))
    f = lookup_join(sums, passengers.select("passenger_sk", "passenger_id"), "passenger_sk", "left", feed=fact)
    per = f.groupBy("passenger_id").agg(money_sum("fare").alias("total_fare"), F.sum("bookings").alias("bookings"))
    best = per.orderBy(F.col("total_fare").desc(), F.col("passenger_id").asc()).limit(top)
    w = Window.orderBy(F.col("total_fare").desc(), F.col("passenger_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "passenger_id", "total_fare",
                       F.col("bookings").cast("long"))


def airport_traffic(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Departures, arrivals and departure fare per airport code seen on the fact's flights."""
    per_flight = fact.groupBy("flight_sk").agg(F.count(F.lit(1)).alias("_n"), F.sum("fare_amount").alias("_fare"))
    f = lookup_join(per_flight, flights.select("flight_sk", "origin_airport_code", "dest_airport_code"),
                    "flight_sk", "inner")
    dep = f.select(F.col("origin_airport_code").alias("airport_code"), F.col("_n").alias("dep"),
                   F.lit(0).alias("arr"), F.col("_fare").alias("fare"))
    arr = f.select(F.col("dest_airport_code").alias("airport_code"), F.lit(0).alias("dep"),
                   F.col("_n").alias("arr"), F.lit(None).cast("decimal(18,2)").alias("fare"))
    return (dep.unionByName(arr).groupBy("airport_code")
            .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"),
                 F.coalesce(F.sum("fare"), F.lit(0)).cast("decimal(38,2)").alias("departure_fare")))


def aircraft_utilization(fact: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights, seats offered and bookings per (manufacturer, model); unknown codes form a null group."""
    per_flight = fact.groupBy("flight_sk").agg(F.count(F.lit(1)).alias("_bookings"))
    fl = flights.select("flight_sk", "aircraft_code").join(per_flight, "flight_sk", "left")  # one row per flight on both sides
    fl = lookup_join(fl, aircraft.select("aircraft_code", "manufacturer", "model", "seat_capacity"),
                     "aircraft_code", "left")
    return (fl.groupBy("manufacturer", "model")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("seat_capacity").cast("long").alias("seats_offered"),
                 F.coalesce(F.sum("_bookings"), F.lit(0)).cast("long").alias("bookings")))


def top_routes_monthly(fact: DataFrame, flights: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` routes by fare in each booking month.

    Fare is summed per (month, flight) before the flights are looked up, then per
    (month, route); the ranking window partitions the much smaller route table by month.
    """
    month = F.trunc(key_to_date("booking_date_key"), "month").alias("booking_month")
    per = (flight_sums(fact, flights, [month]).groupBy("booking_month", "origin_airport_code", "dest_airport_code")
           .agg(money_sum("fare").alias("total_fare")))
    w = Window.partitionBy("booking_month").orderBy(F.col("total_fare").desc(), "origin_airport_code",
                                                    "dest_airport_code")
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("booking_month", "rank", "origin_airport_code", "dest_airport_code", "total_fare"))


def load_factor(latest: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Confirmed bookings (latest state) over seat capacity, per flight."""
    confirmed = (latest.where(F.col("booking_status") == F.lit("Confirmed")).groupBy("flight_id")
                 .agg(F.count(F.lit(1)).alias("confirmed")))
    fl = flights.select("flight_id", "aircraft_code").join(confirmed, "flight_id", "left")  # one row per flight on both sides
    fl = lookup_join(fl, aircraft.select("aircraft_code", "seat_capacity"), "aircraft_code", "left")
    conf = F.coalesce("confirmed", F.lit(0)).cast("long")
    return fl.select("flight_id", conf.alias("confirmed"), "seat_capacity",
                     (conf / F.col("seat_capacity")).cast("double").alias("load_factor"))


def cancellation_rates(latest: DataFrame) -> DataFrame:
    """Cancellation and no-show counts and rate per booking month and fare class."""
    return (latest.groupBy(F.trunc("booking_date", "month").alias("booking_month"), "fare_class")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(F.col("booking_status") == "Cancelled").alias("cancelled"),
                 F.count_if(F.col("booking_status") == "NoShow").alias("no_shows"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("bookings")).cast("double")))
