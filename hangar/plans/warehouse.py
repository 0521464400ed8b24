"""The airline warehouse: bronze tables in, silver dimensions and gold fact out.

``Warehouse`` builds each table once into a snapshot store and reads it back
from there, so later tables and queries start from written data instead of a
growing lineage. Opening the same landed folder again in a session reuses the built tables.

A warehouse with a named location outlives its session. Opening it loads what has landed
since into the dimensions, the passenger history and the gold fact, which keep their keys
(see ``refresh``); tables derived from them for single jobs belong to the files they were
built from and are built anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.operators import dimensions as dims
from hangar.operators import hierarchy, scd
from hangar.operators.facts import asof_keys, epoch_of, load_fact
from hangar.operators.joins import lookup_join
from hangar.operators.partitioning import write_partitioned_fact
from hangar.plans import airline as A
from hangar.plans.history import build_history, keep_aside, quarantined_rows
from hangar.plans.refresh import refresh
from hangar.runtime import work_location
from hangar.sources.bronze import bronze_scan, landed_state, read_landed
from hangar.sources.store import TableStore


class Warehouse:
    _opened: dict = {}

    def __init__(self, spark: SparkSession, root: str, location: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, location or work_location(spark, "warehouse"))
        self.kept: TableStore | None = None
        self._first_changes = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, location: str | None = None) -> "Warehouse":
        """The warehouse of the files now in ``root``, built lazily and reused; private to the session without a location."""
        landed = landed_state(spark, root)
        key = (spark.sparkContext.applicationId, root.rstrip("/"), landed, location)
        wh = cls._opened.get(key)
        if wh is None and location:
            kept = TableStore(spark, location)
            refresh(kept, root)
            wh = cls(spark, root, f"{kept.location}/landed-{landed}")
            wh.kept = kept
        wh = cls._opened[key] = wh or cls(spark, root)
        return wh

    def holder(self, name: str) -> TableStore:
        """The store that holds a table: the lasting one for tables that are kept up to date."""
        return self.kept if self.kept and self.kept.exists(name) else self.store

    # ---- bronze ---------------------------------------------------------
    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def bookings(self) -> DataFrame:
        return bronze_scan(self.spark, self.root, "bookings", A.BOOKINGS_SCHEMA)

    # ---- build helper ---------------------------------------------------
    def built(self, name: str, build: Callable[[], DataFrame], **write_kw) -> DataFrame:
        store = self.holder(name)
        if not store.exists(name):
            store.write(name, build(), **write_kw)
        return store.read(name)

    # ---- silver ---------------------------------------------------------
    def dim_date(self) -> DataFrame:
        return self.built("dim_date", lambda: dims.dim_date(self.bookings(), ["booking_date", "travel_date"]))

    def dim_passenger(self) -> DataFrame:
        return self.built("dim_passenger", lambda: dims.build_dimension(self.landed("passengers"), A.DIM_PASSENGER))

    def dim_airport(self) -> DataFrame:
        return self.built("dim_airport", lambda: dims.build_dimension(self.landed("airports"), A.DIM_AIRPORT))

    def dim_aircraft(self) -> DataFrame:
        return self.built("dim_aircraft", lambda: dims.build_dimension(self.landed("aircraft"), A.DIM_AIRCRAFT))

    def dim_flight(self) -> DataFrame:
        return self.built("dim_flight", lambda: dims.build_dimension(self.landed("flights"), A.DIM_FLIGHT))

    def dim_country(self) -> DataFrame:
        return self.built("dim_country", lambda: hierarchy.dim_country(self.landed("airports")))

    def dim_city(self) -> DataFrame:
        return self.built("dim_city", lambda: hierarchy.dim_city(self.landed("airports"), self.dim_country()))

    def dim_airport_snowflake(self) -> DataFrame:
        return self.built("dim_airport_snowflake", lambda: hierarchy.dim_airport_snowflake(
            self.landed("airports"), self.dim_city(), self.dim_country()))

    def passenger_history(self) -> DataFrame:
        """The Type 2 passenger history after every extract (table ``dim_passenger_scd``)."""
        if self.holder("dim_passenger_scd") is self.kept:
            return self.kept.read("dim_passenger_scd")
        return build_history(self.store, "dim_passenger_scd", self.landed("passengers"),
                             self.landed("passenger_updates"), A.PASSENGER_SCD, A.INITIAL_PASSENGER_RUN)

    def current_passengers(self) -> DataFrame:
        return self.passenger_history().where(F.col("is_current"))

    def scd2_initial(self) -> DataFrame:
        """The passenger seed of the Type 2 dimension (run date 2024-01-01)."""
        return self.built("scd2_initial", lambda: scd.scd2_initial(
            self.landed("passengers"), A.PASSENGER_SCD, A.INITIAL_PASSENGER_RUN))

    def first_extract(self) -> DataFrame:
        updates = self.landed("passenger_updates")
        return updates.where(F.col("feed_date") == F.lit(A.FIRST_EXTRACT))

    def first_extract_changes(self) -> "scd.Scd2Changes":
        """The first extract classified against the seed (kept for this session)."""
        if self._first_changes is None:
            self._first_changes = scd.scd2_changes(self.scd2_initial(), self.first_extract(), A.PASSENGER_SCD,
                                                   A.FIRST_EXTRACT)
        return self._first_changes

    def scd2_after_first(self) -> DataFrame:
        def build() -> DataFrame:
            dim, changes = scd.scd2_apply(self.scd2_initial(), self.first_extract(), A.PASSENGER_SCD, A.FIRST_EXTRACT)
            refused = quarantined_rows(changes.classified, A.PASSENGER_SCD, F.lit(A.FIRST_EXTRACT))
            keep_aside(self.store, "scd2_after_first_quarantine", refused, [A.FIRST_EXTRACT])
            return dim
        return self.built("scd2_after_first", build)

    # ---- gold -----------------------------------------------------------
    def _fact(self, name: str, passenger_lookup: DataFrame, spec=A.TICKET_SALES, feed: DataFrame | None = None,
              partitioned: bool = False) -> DataFrame:
        store = self.holder(name)
        if not store.exists(name):
            source = feed if feed is not None else self.bookings()
            rows = source.count()  # sizes the keyed and the range-partitioned passes
            fact, refused = load_fact(source, [passenger_lookup, self.dim_flight()], spec, rows=rows)
            commit = store.begin()
            commit.write(f"{name}_refused", refused)
            if partitioned:
                write_partitioned_fact(commit, name, fact, "booking_date_key", ["fact_ticket_sales_id"],
                                       A.FACT_BOUNDARIES, rows=rows)
            else:
                commit.write(name, fact)
            commit.publish()
        return store.read(name)

    def fact_sales(self) -> DataFrame:
        """First form: bookings bound to the flat passenger dimension."""
        return self._fact("fact_sales", self.dim_passenger())

    def fact_sales_refused(self) -> DataFrame:
        self.fact_sales()
        return self.store.read("fact_sales_refused")

    def gold_fact(self) -> DataFrame:
        """Final form: bound to current passenger versions, stored in booking-date ranges."""
        return self._fact("fact_ticket_sales", self.current_passengers(), partitioned=True)

    def rebuild_gold(self) -> DataFrame:
        """Reloads the gold fact; the new copy replaces the previous one, which is removed if this process wrote it."""
        store, rows = self.holder("fact_ticket_sales"), self.bookings().count()
        fact, refused = load_fact(self.bookings(), [self.current_passengers(), self.dim_flight()], A.TICKET_SALES,
                                  rows=rows)
        commit = store.begin()
        loaded = rows - commit.rows_written(commit.write("fact_ticket_sales_refused", refused), refused.schema)
        write_partitioned_fact(commit, "fact_ticket_sales", fact, "booking_date_key", ["fact_ticket_sales_id"],
                               A.FACT_BOUNDARIES, rows=rows, meta={"last_id": loaded})
        commit.publish()
        for name in ("fact_ticket_sales", "fact_ticket_sales_refused"):
            store.remove_replaced(name)
        return store.read("fact_ticket_sales")

    def fact_sales_current(self) -> DataFrame:
        return self.gold_fact().select(*A.FACT_COLUMNS)

    def fact_sales_as_of(self) -> DataFrame:
        """Bookings bound to the passenger version valid on the booking date."""
        if not self.store.exists("fact_sales_as_of"):
            hist = self.passenger_history()
            bounds = [r[0] for r in hist.select(F.explode(F.array("effective_from", "effective_to")).alias("d"))
                      .where(F.col("d").isNotNull()).distinct().collect()]
            versions, multi = asof_keys(hist, "passenger_id", "passenger_sk", "effective_from", "effective_to",
                                        bounds)
            versions = versions.checkpoint(eager=True)
            # Only bookings of passengers with several versions need their booking-date epoch.
            feed = lookup_join(self.bookings(), multi.withColumn("_multi", F.lit(True)), "passenger_id", "left")
            feed = feed.withColumn("_epoch", F.when(F.col("_multi"), epoch_of("booking_date", bounds))
                                   .otherwise(F.lit(0))).drop("_multi")
            return self._fact("fact_sales_as_of", versions, A.TICKET_SALES_AS_OF, feed)
        return self.store.read("fact_sales_as_of")
