"""Named jobs of the airline warehouse, each a function of (spark, landed folder).

Every job reads the landed tables under ``root`` (or tables the warehouse built
from them) and returns a DataFrame; sinks return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.functions.dates import date_key, key_to_date
from hangar.functions.ranges import range_id
from hangar.operators import (checks, contracts, facts, forecast, hierarchy, keys, learning, lifecycle, measures,
                              restatement, scd, sketches, snapshots)
from hangar.operators.joins import lookup_join
from hangar.operators.partitioning import partition_scan_report as _scan_report
from hangar.operators.partitioning import stored_boundaries, write_partitioned_fact
from hangar.plans import airline as A
from hangar.plans import history, loads, medallion, silver
from hangar.plans.warehouse import Warehouse
from hangar.runtime import WAREHOUSE, work_location
from hangar.sources import bronze, text_feed
from hangar.sources.store import TableStore


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.open(spark, root, spark.conf.get(WAREHOUSE, None))


def _load_store(spark: SparkSession, name: str) -> TableStore:
    """Where a restartable load continues: below the named warehouse, or else in a private folder of this run."""
    named = spark.conf.get(WAREHOUSE, None)
    return TableStore(spark, f"{named.rstrip('/')}/{name}" if named else work_location(spark, name))


# ---- silver -------------------------------------------------------------
def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of every distinct booking and travel date, keyed yyyymmdd."""
    return _wh(spark, root).dim_date()


def dim_passenger(spark: SparkSession, root: str) -> DataFrame:
    """Flat passenger dimension, keys by ascending passenger id."""
    return _wh(spark, root).dim_passenger()


def dim_airport(spark: SparkSession, root: str) -> DataFrame:
    """Flat airport dimension with city, country and region."""
    return _wh(spark, root).dim_airport()


def dim_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft dimension with model, manufacturer and seats."""
    return _wh(spark, root).dim_aircraft()


def dim_flight(spark: SparkSession, root: str) -> DataFrame:
    """Flight dimension; airport and aircraft codes stay codes."""
    return _wh(spark, root).dim_flight()


# ---- gold ---------------------------------------------------------------
def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """First-form ticket-sales fact bound to the flat passenger dimension."""
    return _wh(spark, root).fact_sales()


def fact_sales_current(spark: SparkSession, root: str) -> DataFrame:
    """Ticket-sales fact bound to each passenger's current Type 2 version."""
    return _wh(spark, root).fact_sales_current()


def _gold_bounds(wh: Warehouse) -> list[int]:
    wh.gold_fact()
    return stored_boundaries(wh.holder("fact_ticket_sales"), "fact_ticket_sales")


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Fare and tax per booking day of May 2024, reading only the two overlapping ranges."""
    wh = _wh(spark, root)
    return measures.daily_sales(wh.gold_fact(), _gold_bounds(wh), 20240501, 20240531)


def fare_class_sales(spark: SparkSession, root: str) -> DataFrame:
    """Fare and tax of the Business class over the whole gold fact."""
    return measures.fare_class_sales(_wh(spark, root).gold_fact(), "Business")


def partition_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows held and matched per booking-date range for the May 2024 filter."""
    wh = _wh(spark, root)
    return _scan_report(wh.gold_fact(), "booking_date_key", _gold_bounds(wh), 20240501, 20240531)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows against source booking rows."""
    wh = _wh(spark, root)
    return checks.reconcile_counts(wh.fact_sales(), wh.bookings())


def null_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the fact's four dimension keys."""
    return checks.null_key_audit(_wh(spark, root).fact_sales(),
                                 ["booking_date_key", "travel_date_key", "passenger_sk", "flight_sk"])


# ---- landed tables and sinks -------------------------------------------
def bronze_scan(spark: SparkSession, root: str) -> DataFrame:
    """The landed bookings with their declared schema; a missing or retyped column fails."""
    return _wh(spark, root).bookings()


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily booking batches appended to a fresh typed table; a batch with one bad row is refused whole."""
    store = _load_store(spark, "append")
    bookings = _wh(spark, root).bookings()
    bad = F.size(contracts.broken_rules(A.BOOKINGS_CONTRACT, allowed=False)) > 0
    return loads.append_batches(store, "bronze_bookings", bookings, "batch_date", bad)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys for passengers (load 1), then for new ids of the change feed (load 2), continuing the sequence."""
    wh = _wh(spark, root)
    first = wh.landed("passengers").select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
    keyed1 = keys.assign_keys(first, ["passenger_id"], "sk").withColumn("load", F.lit(1))
    n = keyed1.agg(F.max("sk")).first()[0] or 0
    second = (wh.landed("passenger_updates").select("passenger_id").where(F.col("passenger_id").isNotNull())
              .distinct().join(first, "passenger_id", "left_anti"))
    keyed2 = keys.assign_keys(second, ["passenger_id"], "sk", start=n + 1).withColumn("load", F.lit(2))
    return keyed1.unionByName(keyed2).select("passenger_id", F.col("sk").cast("int"), F.col("load").cast("int"))


# ---- snowflake geography -------------------------------------------------
def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct country and region pairs, keyed by country name."""
    return _wh(spark, root).dim_country()


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """One row per city within its country."""
    return _wh(spark, root).dim_city()


def dim_airport_snowflake(spark: SparkSession, root: str) -> DataFrame:
    """Airports pointing at their city."""
    return _wh(spark, root).dim_airport_snowflake()


def resolve_geography(spark: SparkSession, root: str) -> DataFrame:
    """Snowflaked airports resolved back to flat rows."""
    wh = _wh(spark, root)
    return hierarchy.resolve_geography(wh.dim_airport_snowflake(), wh.dim_city(), wh.dim_country())


def snowflake_geography_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the three geography levels, check their references, resolve every airport."""
    wh = _wh(spark, root)
    country, city, airport = wh.dim_country(), wh.dim_city(), wh.dim_airport_snowflake()
    for child, col, parent, what in ((city, "country_sk", country, "dim_city.country_sk"),
                                     (airport, "city_sk", city, "dim_airport_snowflake.city_sk")):
        bad = checks.check_foreign_keys(child, col, parent, col, what).limit(1).collect()
        if bad:
            raise checks.ConstraintViolation(f"{what} has no parent: {bad[0].asDict()}")
    return hierarchy.resolve_geography(airport, city, country)


# ---- Type 2 passenger history -------------------------------------------
def scd2_initial(spark: SparkSession, root: str) -> DataFrame:
    """Every passenger current from 2024-01-01."""
    return _wh(spark, root).scd2_initial()


def scd2_expire(spark: SparkSession, root: str) -> DataFrame:
    """Current versions the first extract closes, with their end date."""
    return _wh(spark, root).first_extract_changes().expired


def scd2_new_members(spark: SparkSession, root: str) -> DataFrame:
    """Passengers of the first extract without a current version, inserted."""
    return _wh(spark, root).first_extract_changes().new_members


def scd2_new_versions(spark: SparkSession, root: str) -> DataFrame:
    """New current versions for the versions the first extract closed."""
    return _wh(spark, root).first_extract_changes().new_versions


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """The whole Type 2 dimension after the first extract."""
    return _wh(spark, root).scd2_after_first()


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each passenger named in the first extract, in history order."""
    wh = _wh(spark, root)
    return scd.scd2_history(wh.scd2_after_first(), wh.first_extract(), A.PASSENGER_SCD)


def passenger_history_build(spark: SparkSession, root: str) -> DataFrame:
    """The Type 2 passenger history after every monthly extract."""
    return _wh(spark, root).passenger_history()


def scd2_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: new members, changes, no-ops and quarantined rows."""
    wh = _wh(spark, root)
    wh.passenger_history()
    return history.change_summary(wh.holder("dim_passenger_scd"), "dim_passenger_scd")


def check_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Broken version rules of the passenger history (none when correct)."""
    return checks.check_scd2(_wh(spark, root).passenger_history(), "passenger_id", "passenger_sk")


def passenger_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every passenger's version valid on 2024-07-15."""
    return scd.state_as_of(_wh(spark, root).passenger_history(), A.PASSENGER_SCD, A.STATE_AS_OF).select(
        "passenger_id", "passenger_sk", "passenger_name", "home_airport_code", "frequent_flyer_tier")


def tier_migration(spark: SparkSession, root: str) -> DataFrame:
    """Tier transitions between consecutive versions, counted per change date."""
    t = scd.version_transitions(_wh(spark, root).passenger_history(), A.PASSENGER_SCD, "frequent_flyer_tier")
    return (t.groupBy("change_date", F.col("from_frequent_flyer_tier").alias("from_tier"),
                      F.col("to_frequent_flyer_tier").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("passengers")))


def passenger_feed_restart(spark: SparkSession, root: str) -> DataFrame:
    """Replay the last extract, then every extract, on a built history: nothing changes."""
    wh = Warehouse(spark, root, work_location(spark, "restart"))
    wh.passenger_history()
    updates = wh.landed("passenger_updates")
    dates = history.extract_dates(updates)
    for d in dates[-1:] + dates:
        history.apply_extract(wh.store, "dim_passenger_scd", updates, d, A.PASSENGER_SCD)
    return wh.store.read("dim_passenger_scd")


def fact_sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Bookings bound to the passenger version valid on the booking date."""
    return _wh(spark, root).fact_sales_as_of()


# ---- checks -------------------------------------------------------------
def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys of the landed tables held by more than one row."""
    wh = _wh(spark, root)
    out = None
    for table, key_cols in A.LANDED_KEYS:
        df = wh.bookings() if table == "bookings" else wh.landed(table)
        part = checks.check_unique(df, key_cols, table)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Booking references to passengers and flights with no parent row."""
    wh = _wh(spark, root)
    b = wh.bookings()
    return (checks.check_foreign_keys(b, "passenger_id", wh.landed("passengers"), "passenger_id",
                                      "bookings.passenger_id")
            .unionByName(checks.check_foreign_keys(b, "flight_id", wh.landed("flights"), "flight_id",
                                                   "bookings.flight_id")))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per required column of the bookings contract."""
    return checks.check_not_null(_wh(spark, root).bookings(), A.BOOKINGS_CONTRACT.required)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Text values of the agency CSV lines that do not fit their declared types."""
    return checks.check_types(_wh(spark, root).landed("booking_text"), A.BOOKING_TEXT_FIELDS)


def check_grain(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with more than one fact row."""
    return checks.check_grain(_wh(spark, root).fact_sales(), ["booking_id"])


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Every bookings row the first-form fact refuses, with the reason."""
    return _wh(spark, root).fact_sales_refused().select("booking_id", "landed_at", "reason")


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per booking date: source and fact rows and fares, and the fare gap."""
    wh = _wh(spark, root)
    src = wh.bookings().groupBy("booking_date").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.coalesce(F.sum("fare_amount"), F.lit(0)).cast("decimal(38,2)").alias("source_fare"))
    fact = wh.fact_sales().groupBy(key_to_date("booking_date_key").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("fare_amount").cast("decimal(38,2)").alias("fact_fare"))
    j = src.join(fact, "booking_date", "left")
    return j.select("booking_date", F.col("source_rows").cast("long"),
                    F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"), "source_fare",
                    F.coalesce("fact_fare", F.lit(0)).cast("decimal(38,2)").alias("fact_fare"),
                    (F.col("source_fare") - F.coalesce("fact_fare", F.lit(0))).cast("decimal(38,2)")
                    .alias("fare_gap"))


def code_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Airport and aircraft codes on flights and passengers that match no reference row."""
    wh = _wh(spark, root)
    out = None
    for relation, child, col, parent, pcol in A.CODE_REFERENCES:
        part = checks.code_reference_audit(wh.landed(child), col, wh.landed(parent), pcol, relation)
        out = part if out is None else out.unionByName(part)
    return out


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the first-form star and return its verification counts."""
    wh = _wh(spark, root)
    for build in (wh.dim_date, wh.dim_passenger, wh.dim_airport, wh.dim_aircraft, wh.dim_flight):
        build()
    counts = checks.reconcile_counts(wh.fact_sales(), wh.bookings()).first()
    nulls = checks.null_key_audit(wh.fact_sales(), ["booking_date_key", "travel_date_key", "passenger_sk",
                                                    "flight_sk"]).first()
    return spark.createDataFrame(
        [(counts.fact_rows, counts.source_rows, *nulls)],
        "fact_rows bigint, source_rows bigint, null_booking_date_key bigint, null_travel_date_key bigint, "
        "null_passenger_sk bigint, null_flight_sk bigint")


# ---- contract -----------------------------------------------------------
def contract_schema(spark: SparkSession, root: str) -> DataFrame:
    """Required and length rules broken by each delivered booking, with the owner."""
    return contracts.contract_schema(_wh(spark, root).bookings(), A.BOOKINGS_CONTRACT)


def contract_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Fare-class and status values outside the allowed lists."""
    return contracts.contract_allowed_values(_wh(spark, root).bookings(), A.BOOKINGS_CONTRACT)


def contract_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery day graded against the 03:00 promise and the 06:00 limit."""
    return contracts.contract_freshness(_wh(spark, root).bookings(), A.BOOKINGS_CONTRACT)


def contract_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Version 1 and version 2 bookings combined after a schema compatibility check.

    Values that a row's own version has not announced are counted in the table ``unannounced_values``.
    """
    old = bronze.bronze_scan(spark, root, "bookings", A.BOOKINGS_SCHEMA)
    new = bronze.bronze_scan(spark, root, "bookings_v2", A.BOOKINGS_V2_SCHEMA)
    versions = contracts.contract_evolution(old, new, 1, 2)
    _wh(spark, root).built("unannounced_values", lambda: contracts.unannounced_values(
        versions, [A.BOOKINGS_CONTRACT, A.BOOKINGS_CONTRACT_V2]))
    return versions


def contract_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day: rows, rows the contract quarantines, and their share."""
    return contracts.daily_scorecard(_wh(spark, root).bookings(), A.BOOKINGS_CONTRACT)


def booking_contract_gate(spark: SparkSession, root: str) -> DataFrame:
    """Route every delivered booking to accepted or quarantined; both sides are written."""
    gated = contracts.contract_gate(_wh(spark, root).bookings(), A.BOOKINGS_CONTRACT).checkpoint(eager=True)
    store = _load_store(spark, "gate")
    commit = store.begin()
    commit.write("bronze_bookings", gated.where(F.col("verdict") == "accepted").drop("broken_rules", "verdict"))
    commit.write("bookings_quarantine", gated.where(F.col("verdict") == "quarantined").drop("verdict")
                 .withColumn("owner", F.lit(A.BOOKINGS_CONTRACT.owner)))
    commit.publish()
    return gated.select("booking_id", "batch_date", "landed_at", "broken_rules", "verdict")


def booking_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Type the agency CSV lines, skip resent files, append valid lines, quarantine the rest."""
    lines = text_feed.skip_resends(_wh(spark, root).landed("booking_text"))
    typed = text_feed.type_lines(lines, A.BOOKING_TEXT_FIELDS)
    return loads.ingest_files(_load_store(spark, "ingest"), typed)


# ---- gold layouts and loads --------------------------------------------
def range_partition(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct booking-date key with its monthly range."""
    date_keys = _wh(spark, root).bookings().select(date_key("booking_date").alias("booking_date_key")).distinct()
    return date_keys.where(F.col("booking_date_key").isNotNull()).withColumn(
        "range_id", range_id("booking_date_key", A.FACT_BOUNDARIES))


def partitioned_fact(spark: SparkSession, root: str) -> DataFrame:
    """The first-form fact stored one folder per booking-date range, read back."""
    wh = _wh(spark, root)
    if not wh.store.exists("fact_sales_partitioned"):
        write_partitioned_fact(wh.store, "fact_sales_partitioned", wh.fact_sales(), "booking_date_key",
                               ["fact_ticket_sales_id"], A.FACT_BOUNDARIES)
    return wh.store.read("fact_sales_partitioned").select(*A.FACT_COLUMNS, "range_id")


def partitioned_fact_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Drop and reload the gold fact (current passenger versions) in thirteen ranges."""
    wh = _wh(spark, root)
    return wh.rebuild_gold().select(*A.FACT_COLUMNS, "range_id")


def booking_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's latest delivered row."""
    return facts.latest_rows(_wh(spark, root).bookings(), "booking_id", "landed_at")


def incremental_fact_append(spark: SparkSession, root: str) -> DataFrame:
    """Append bookings to a gold fact batch by batch, continuing ids; rerunnable."""
    wh = _wh(spark, root)
    lookups = [wh.current_passengers().select("passenger_id", "passenger_sk"), wh.dim_flight()]
    fact = loads.incremental_fact_append(_load_store(spark, "incremental"), "fact_ticket_sales", wh.bookings(), lookups,
                                         A.TICKET_SALES)
    return fact.select(*A.FACT_COLUMNS, "batch_date")


def fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per booking: batches merged by booking id, later deliveries replacing earlier ones."""
    wh = _wh(spark, root)
    store = _load_store(spark, "upsert")
    commit = store.begin()
    latest = loads.upsert_latest(commit, "bookings_latest", wh.bookings(), "booking_id", "landed_at")
    lookups = [wh.current_passengers().select("passenger_id", "passenger_sk"), wh.dim_flight()]
    resolved = facts.resolve(latest, lookups, A.TICKET_SALES).where(F.col("reason").isNull())
    commit.write("fact_latest_sales", resolved.select(*A.FACT_COLUMNS[1:], "batch_date"))
    commit.publish()
    for name in ("bookings_latest", "fact_latest_sales"):
        store.remove_replaced(name)
    return store.read("fact_latest_sales")


def versioned_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """One fact from both contract versions of the bookings feed, each row held to its own version's values."""
    wh = _wh(spark, root)
    versions = contracts.contract_evolution(wh.bookings(), bronze.bronze_scan(spark, root, "bookings_v2", A.BOOKINGS_V2_SCHEMA), 1, 2)
    lookups = [wh.current_passengers().select("passenger_id", "passenger_sk"), wh.dim_flight()]
    fact = loads.versioned_fact(_load_store(spark, "versions"), versions, [A.BOOKINGS_CONTRACT, A.BOOKINGS_CONTRACT_V2], lookups,
                                A.TICKET_SALES)
    return fact.select(*A.FACT_COLUMNS[1:], "promo_code", "contract_version")


def flight_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings and fare of each flight at the end of every day from its first booking to departure."""
    wh = _wh(spark, root)
    return snapshots.flight_daily_snapshot(wh.bookings(), wh.landed("flights"))


def booking_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per booking with its first and current status and when they arrived, kept up to date batch by batch."""
    return loads.refresh_touched(_load_store(spark, "lifecycle"), "booking_lifecycle", _wh(spark, root).bookings(), "booking_id",
                                 lifecycle.booking_lifecycle)


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each month's confirmed fare changed after the month was closed: late deliveries and amendments."""
    return restatement.sales_restatement(_wh(spark, root).bookings())


def silver_bookings_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every booking with its labels, and its flight's codes, in their reference spelling.

    Stored values without a reference spelling are counted in the table ``values_without_spelling``.
    """
    wh = _wh(spark, root)
    if wh.store.exists(silver.CONFORMED):
        return wh.store.read(silver.CONFORMED)
    return silver.conform_bookings(wh.store, wh.bookings(), *[wh.landed(t) for t in ("flights", "airports", "aircraft")])


def medallion_build(spark: SparkSession, root: str) -> DataFrame:
    """Build bronze → silver → gold with checks, then report every table's row count."""
    return medallion.medallion_build(spark, root, work_location(spark, "medallion"))


# ---- measures over the gold fact ---------------------------------------
def additive_measures(spark: SparkSession, root: str) -> DataFrame:
    """Fare, tax and miles by booking year, origin region and tier."""
    wh = _wh(spark, root)
    return measures.additive_measures(wh.gold_fact(), wh.dim_flight(), wh.current_passengers(),
                                      wh.landed("airports"))


def fare_per_passenger(spark: SparkSession, root: str) -> DataFrame:
    """Average fare per distinct passenger for each fare class."""
    wh = _wh(spark, root)
    return measures.fare_per_passenger(wh.gold_fact(), wh.passenger_history())


def route_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, fare and tax per route."""
    wh = _wh(spark, root)
    return measures.route_revenue(wh.gold_fact(), wh.dim_flight())


def region_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and fare between origin and destination regions."""
    wh = _wh(spark, root)
    return measures.region_flows(wh.gold_fact(), wh.dim_flight(), wh.landed("airports"))


def monthly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, year and grand total."""
    return measures.monthly_sales_rollup(_wh(spark, root).gold_fact())


def load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings over seat capacity per flight."""
    wh = _wh(spark, root)
    latest = facts.latest_rows(wh.bookings().select("booking_id", "flight_id", "booking_status", "landed_at"),
                         "booking_id", "landed_at")
    return measures.load_factor(latest, wh.landed("flights"), wh.landed("aircraft"))


def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation and no-show rates per booking month and fare class."""
    latest = facts.latest_rows(_wh(spark, root).bookings().select("booking_id", "booking_date", "fare_class",
                                                           "booking_status", "landed_at"),
                         "booking_id", "landed_at")
    return measures.cancellation_rates(latest)


def booking_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from booking to travel per fare class."""
    return measures.booking_lead_time(_wh(spark, root).gold_fact())


def passenger_value_rank(spark: SparkSession, root: str) -> DataFrame:
    """The top 100 passengers by total fare."""
    wh = _wh(spark, root)
    return measures.passenger_value_rank(wh.gold_fact(), wh.passenger_history(), 100)


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and departure fare per airport code."""
    wh = _wh(spark, root)
    return measures.airport_traffic(wh.gold_fact(), wh.dim_flight())


def aircraft_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Flights, seats offered and bookings per aircraft model."""
    wh = _wh(spark, root)
    return measures.aircraft_utilization(wh.gold_fact(), wh.dim_flight(), wh.landed("aircraft"))


def top_routes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue routes of each booking month."""
    wh = _wh(spark, root)
    return measures.top_routes_monthly(wh.gold_fact(), wh.dim_flight(), 5)


# ---- approximate answers ------------------------------------------------
def approx_distinct_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct passengers per booking month (HyperLogLog++)."""
    b = _wh(spark, root).bookings().select(F.trunc("booking_date", "month").alias("booking_month"), "passenger_id")
    return sketches.approx_distinct(b, ["booking_month"], "passenger_id", 0.01).withColumnRenamed(
        "distinct_estimate", "distinct_passengers")


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile fare per class, within 0.001 rank error."""
    b = _wh(spark, root).bookings().where(F.col("fare_class").isNotNull())
    q = sketches.approx_quantiles(b, ["fare_class"], "fare_amount", [0.5, 0.9, 0.99], 0.001)
    return q.select("fare_class", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                    for i, n in enumerate(["p50", "p90", "p99"])])


def approx_route_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Routes with at least 1% of the bookings, from a bounded-memory summary."""
    wh = _wh(spark, root)
    routes = lookup_join(wh.bookings().select("flight_id"),
                         wh.landed("flights").select("flight_id", "origin_airport_code", "dest_airport_code"),
                         "flight_id", "inner")
    return sketches.heavy_hitters(routes, ["origin_airport_code", "dest_airport_code"], 0.01, 0.0005)


# ---- learned and forecast answers ---------------------------------------
def noshow_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a no-show for every booking, from a model fitted on past outcomes."""
    wh = _wh(spark, root)
    feed = wh.bookings().select(*learning.BOOKING_COLUMNS)
    # Kept, as its counts, the end of the feed and the features all start from it.
    latest = facts.latest_rows(feed, "booking_id", "landed_at", rows=feed.count()).checkpoint(eager=True)
    features = learning.noshow_features(latest, wh.landed("passengers"), wh.landed("flights")).checkpoint(eager=True)
    return learning.score_noshow(learning.fit_noshow(features), features)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings per route for the four weeks after the last booking date."""
    wh = _wh(spark, root)
    daily = forecast.daily_route_bookings(wh.bookings(), wh.landed("flights")).checkpoint(eager=True)
    end = daily.agg(F.max("booking_date")).first()[0]
    return forecast.seasonal_forecast(daily, end or A.INITIAL_PASSENGER_RUN, 8, 28)


def passenger_tier_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Days each passenger spent in each frequent-flyer tier, up to the last extract's feed date."""
    wh = _wh(spark, root)
    hist = wh.passenger_history()
    as_of = wh.landed("passenger_updates").agg(F.max("feed_date")).first()[0] or A.INITIAL_PASSENGER_RUN
    return scd.tenure_by_value(hist, A.PASSENGER_SCD, "frequent_flyer_tier", as_of).select(
        "passenger_id", "frequent_flyer_tier", "days")
