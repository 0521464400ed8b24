"""Keeps a stored warehouse up to date: newly landed files are loaded into its tables.

The warehouse remembers every file it has loaded. A refresh reads only the others,
and publishes all tables it changes as one commit, after checks; until then readers
see the previous state, and a stopped or failed refresh leaves it as it was.

- Dimension rows keep their surrogate keys; new members are numbered after the largest.
- Pending passenger extracts are applied to the Type 2 history.
- Each daily batch of bookings is loaded once. Rows that arrive for a loaded batch are kept
  in ``bookings_repeated``.
- Fact rows bound to a passenger version that has been closed move to the current one.
- Refused bookings keep their landed columns and are loaded once their passenger or flight is known.

The result equals a build from everything landed so far, but for the order of the fact's row ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.operators import checks, hierarchy
from hangar.operators.dimensions import build_dimension
from hangar.operators.facts import load_fact
from hangar.operators.joins import BROADCAST_ROWS, lookup_join
from hangar.operators.keys import keep_keys, next_key
from hangar.operators.partitioning import range_layout, write_partitioned_fact
from hangar.operators.scd import ensure_one_current, scd2_initial
from hangar.plans import airline as A
from hangar.plans.history import applied_extracts, build_history, seed_history
from hangar.plans.loads import extend_dates, recorded
from hangar.sources.bronze import conform
from hangar.sources.store import Commit, TableStore

HISTORY, FACT, REFUSED = "dim_passenger_scd", "fact_ticket_sales", "fact_ticket_sales_refused"
FILES = ["path", "length", "modified"]


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet files of the landed tables in ``root``: table_name, path, length, modified."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root))
    table = F.regexp_extract("path", rf"/({'|'.join(A.BRONZE_TABLES)})\.parquet(?:/[^/]*)*$", 1)
    return files.select(table.alias("table_name"), "path", "length", F.col("modificationTime").alias("modified")).where(
        "table_name <> ''")


def refresh(store: TableStore, root: str, anew: bool = False) -> bool:
    """Loads the files of ``root`` that the warehouse in ``store`` has not loaded yet; False if there are none.

    ``root`` may hold all landed files or only new ones. With ``anew`` everything in it is loaded
    into new tables, which replace the stored ones.
    """
    commit = store.begin(anew)
    files = landed_files(store.spark, root)
    if commit.exists("landed_files"):
        files = files.join(commit.read("landed_files").select(*FILES), FILES, "left_anti")
    found = files.collect()  # paths only: Spark lists the files it reads here, too
    if not found:
        return False
    new = {name: store.spark.read.parquet(*[f.path for f in found if f.table_name == name])
           for name in sorted({f.table_name for f in found})}
    _load_dimensions(commit, new)
    _load_history(commit, new)
    before = None if anew or not store.exists(FACT) else store.read(HISTORY)
    _load_fact(commit, new, before)
    commit.write("landed_files", store.spark.createDataFrame(found, files.schema), mode="append")
    check_changes(commit)
    commit.publish()
    return True


def _load_dimensions(commit: Commit, new: dict[str, DataFrame]) -> None:
    def merged(name: str, rows: DataFrame, key: list[str], sk: str) -> DataFrame:
        commit.write(name, keep_keys(commit.read(name), rows, key, sk) if commit.exists(name) else rows)
        return commit.read(name)

    for table, spec in (("passengers", A.DIM_PASSENGER), ("airports", A.DIM_AIRPORT), ("aircraft", A.DIM_AIRCRAFT),
                        ("flights", A.DIM_FLIGHT)):
        if table in new:
            merged(spec.name, build_dimension(new[table], spec), list(spec.key), spec.sk)
    if "airports" in new:
        airports = new["airports"]
        country = merged("dim_country", hierarchy.dim_country(airports), ["country_name"], "country_sk")
        city = merged("dim_city", hierarchy.dim_city(airports, country), ["city_name", "country_sk"], "city_sk")
        merged("dim_airport_snowflake", hierarchy.dim_airport_snowflake(airports, city, country), ["airport_code"], "airport_sk")


def _load_history(commit: Commit, new: dict[str, DataFrame]) -> None:
    """Passengers that the history lacks start on the first run date; then pending extracts are applied."""
    spec, first = A.PASSENGER_SCD, A.INITIAL_PASSENGER_RUN
    if "passengers" in new and commit.exists(HISTORY):
        held = commit.read(HISTORY)
        unknown = new["passengers"].join(held.select(spec.key), spec.key, "left_anti")
        if unknown.limit(1).count():
            seeds = scd2_initial(unknown, spec, first).withColumn(spec.sk, (F.col(spec.sk) + next_key(held, spec.sk) - 1).cast("int"))
            commit.write(HISTORY, held.unionByName(seeds), meta={"kind": "seed", "run_date": first.isoformat()})
    elif "passengers" in new:
        seed_history(commit, HISTORY, new["passengers"], spec, first)
    if "passenger_updates" in new:
        updates = new["passenger_updates"]
        done = [dt.date.fromisoformat(m["feed_date"]) for m in applied_extracts(commit, HISTORY)]
        again = updates.where(F.col("feed_date").isin(done)).withColumn("reason", F.lit("extract was applied before"))
        if done and again.limit(1).count():
            commit.write(f"{HISTORY}_refused", again, mode="append")
        build_history(commit, HISTORY, updates.limit(0), updates, spec, first, snapshot_each=False)


def _load_fact(commit: Commit, new: dict[str, DataFrame], before: DataFrame | None) -> None:
    """Binds stored fact rows anew where ``before``, the published history, has been overtaken, and loads new rows."""
    current = commit.read(HISTORY).where("is_current").select("passenger_id", "passenger_sk")
    feed = _new_batches(commit, new["bookings"]) if "bookings" in new else None
    retried = None
    if before is not None:
        held = before.where("is_current").select("passenger_id", F.col("passenger_sk").alias("_held"))
        bound = current.join(held, "passenger_id", "left").where("_held is null or _held <> passenger_sk").checkpoint(eager=True)
        _bind_anew(commit, bound.where("_held is not null").select(F.col("_held").alias("passenger_sk"),
                                                                  F.col("passenger_sk").alias("_now")))
        flights = new["flights"].select("flight_id").distinct() if "flights" in new else None
        retried = _take_back(commit, bound.where("_held is null").select("passenger_id"), flights)
    columns = A.BOOKINGS_SCHEMA.fieldNames()
    parts = [p.select(*columns) for p in (feed, retried) if p is not None]
    if not parts:
        return
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    n = rows.count()
    start = 1 + max((entry.meta.get("last_id", 0) for entry in commit.log(FACT)), default=0)
    fact, refused = load_fact(rows, [current, commit.read("dim_flight")], A.TICKET_SALES, start=start, rows=n)
    loaded = n - commit.rows_written(commit.write(REFUSED, refused, mode="append"), refused.schema)
    batches = [] if feed is None else [r[0].isoformat() for r in feed.select("batch_date").distinct().collect()]
    write_partitioned_fact(commit, FACT, fact, "booking_date_key", ["fact_ticket_sales_id"], A.FACT_BOUNDARIES,
                           mode="append", rows=n, meta={"last_id": start - 1 + loaded, "batches": batches})


def _new_batches(commit: Commit, bookings: DataFrame) -> DataFrame:
    """The bookings of batches that are not loaded yet; adds their dates to the date dimension."""
    feed = conform(bookings, A.BOOKINGS_SCHEMA, "bookings")
    done = [dt.date.fromisoformat(d) for d in sorted(recorded(commit, FACT, "batches"))]
    if done:
        repeated = feed.where(F.col("batch_date").isin(done))
        if repeated.limit(1).count():
            commit.write("bookings_repeated", repeated, mode="append")
        feed = feed.where(~F.col("batch_date").isin(done))
    extend_dates(commit, feed, ["booking_date", "travel_date"])
    return feed


def _bind_anew(commit: Commit, moved: DataFrame) -> None:
    """Rewrites the fact with each closed passenger version (passenger_sk) replaced by the current one (_now).

    Few changed passengers are sent to the tasks that read the fact, and each task writes the
    ranges it has read: nothing is shuffled. Many need a join, after which the ranges are laid out again.
    """
    n = moved.count()
    if not n:
        return
    fact = commit.read(FACT)
    bound = lookup_join(fact, moved, "passenger_sk", "left", dim_rows=n)
    bound = bound.withColumn("passenger_sk", F.coalesce("_now", "passenger_sk")).select(*fact.columns)
    order = ["booking_date_key", "fact_ticket_sales_id"]
    if n > BROADCAST_ROWS:
        prepare = range_layout(order[0], order[1:])
    else:
        def prepare(rows: DataFrame) -> DataFrame:
            return rows.sortWithinPartitions("range_id", *order)
    commit.write(FACT, bound, partition_by=["range_id"], meta=commit.meta(FACT) | {"batches": []}, prepare=prepare)


def _take_back(commit: Commit, passengers: DataFrame, flights: DataFrame | None) -> DataFrame | None:
    """Removes the refused bookings whose passenger or flight has become known from their table, and returns them."""
    refused = commit.read(REFUSED)
    marked = lookup_join(refused, passengers.withColumn("_passenger", F.lit("unknown_passenger")), "passenger_id", "left")
    known = F.col("reason") == F.col("_passenger")
    if flights is not None:
        marked = lookup_join(marked, flights.withColumn("_flight", F.lit("unknown_flight")), "flight_id", "left")
        known = F.coalesce(known, F.lit(False)) | (F.col("reason") == F.col("_flight"))
    marked = marked.withColumn("_known", F.coalesce(known, F.lit(False))).select(*refused.columns, "_known").checkpoint(eager=True)
    if not marked.where("_known").limit(1).count():
        return None
    commit.write(REFUSED, marked.where("not _known").drop("_known"))
    return marked.where("_known").drop("_known", "reason")


def _require_none(violations: DataFrame, what: str) -> None:
    bad = violations.limit(1).collect()
    if bad:
        raise checks.ConstraintViolation(f"{what}: {bad[0].asDict()}")


def check_changes(commit: Commit) -> None:
    """Keys, references and history rules of the tables that a commit changes; raises ``ConstraintViolation``."""
    keys = {"dim_date": "date_key", "dim_passenger": "passenger_sk", "dim_airport": "airport_sk", "dim_aircraft": "aircraft_sk",
            "dim_flight": "flight_sk", "dim_country": "country_sk", "dim_city": "city_sk", "dim_airport_snowflake": "airport_sk",
            HISTORY: "passenger_sk"}
    for name, key in keys.items():
        if commit.changed(name) is not None:
            checks.require_unique(commit.read(name), [key], name)
    for child, col, parent in (("dim_city", "country_sk", "dim_country"), ("dim_airport_snowflake", "city_sk", "dim_city"),
                               (FACT, "passenger_sk", HISTORY), (FACT, "flight_sk", "dim_flight"),
                               (FACT, "booking_date_key", "dim_date"), (FACT, "travel_date_key", "dim_date")):
        rows, key = commit.changed(child), keys[parent]
        if rows is not None:
            _require_none(checks.check_foreign_keys(rows, col, commit.read(parent), key, f"{child}.{col}"), f"{child}.{col}")
    if commit.changed(HISTORY) is not None:
        ensure_one_current(commit.read(HISTORY), A.PASSENGER_SCD)
        _require_none(checks.check_scd2(commit.read(HISTORY), "passenger_id", "passenger_sk"), "history rule")
