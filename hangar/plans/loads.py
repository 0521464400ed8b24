"""Batch-at-a-time loads that survive a stop: append, ingest, incremental fact, upsert.

Each load publishes its tables, the rows it refused and the record of what it has taken as
one commit. A rerun skips recorded batches or files, and a stopped run, wherever it stops,
leaves nothing behind that readers see. A catch-up run takes every pending batch in one Spark job,
deciding refusals per batch, instead of one job per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.operators.contracts import broken_rules
from hangar.operators.dimensions import add_new_dates, dim_date
from hangar.operators.facts import FactSpec, latest_rows, load_fact, resolve
from hangar.operators.keys import next_key
from hangar.sources.store import TableStore
from hangar.specs import Contract


def recorded(store: TableStore, name: str, field: str) -> set[str]:
    """What the log entries of a table list under ``field``."""
    out: set[str] = set()
    for e in store.log(name):
        out.update(e.meta.get(field, []))
    return out


def append_batches(store: TableStore, name: str, df: DataFrame, batch_col: str, bad_row: Column,
                   empty_schema=None) -> DataFrame:
    """Append pending batches to table ``name``, refusing a whole batch when any row is bad.

    Returns one row per batch of ``df``: batch_rows, accepted, table_rows (the
    table's rows after that batch, in batch order).
    """
    if not store.exists(name):  # the table starts empty but typed
        store.write(name, df.limit(0) if empty_schema is None else empty_schema, meta={"batches": []})
    done = recorded(store, name, "batches")
    verdict = (df.groupBy(batch_col)
               .agg(F.count(F.lit(1)).alias("batch_rows"), F.max(bad_row.cast("int")).alias("_bad"))
               .withColumn("accepted", F.col("_bad") == 0))
    # One row per batch: bounded by the number of delivery days.
    batches = verdict.collect()
    pending_ok = sorted(r[batch_col] for r in batches
                        if r["accepted"] and r[batch_col].isoformat() not in done)
    if pending_ok:
        keep = df.sparkSession.createDataFrame([(d,) for d in pending_ok], f"{batch_col} date")
        rows = df.join(F.broadcast(keep), batch_col, "left_semi")
        store.write(name, rows.select(*df.columns), mode="append",
                    meta={"batches": [d.isoformat() for d in pending_ok]})
    # Table rows after each batch: a running sum over per-batch counts (one row per delivery day).
    held = store.read(name).groupBy(batch_col).agg(F.count(F.lit(1)).alias("_held"))
    days = verdict.select(batch_col, F.lit(0).cast("long").alias("_held")).unionByName(held) \
        .groupBy(batch_col).agg(F.sum("_held").alias("_held"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(batch_col, F.sum("_held").over(w).cast("long").alias("table_rows"))
    return (verdict.join(running, batch_col, "left")
            .select(batch_col, F.col("batch_rows").cast("long"), "accepted", "table_rows"))


def ingest_files(store: TableStore, typed: DataFrame, file_col: str = "source_file",
                 failed_col: str = "failed_fields") -> DataFrame:
    """Takes the typed lines of files not yet ingested; returns all valid lines so far.

    Valid lines are appended to ``bronze_bookings``, the others with the names of their failed
    fields to ``bookings_quarantine``, and the files to ``ingested_files``.
    """
    pending = typed
    if store.exists("ingested_files"):
        pending = typed.join(store.read("ingested_files"), file_col, "left_anti")
    if pending.limit(1).count() or not store.exists("ingested_files"):
        commit = store.begin()
        commit.write("bronze_bookings", pending.where(F.size(failed_col) == 0).drop(failed_col), mode="append")
        commit.write("bookings_quarantine", pending.where(F.size(failed_col) > 0), mode="append")
        commit.write("ingested_files", pending.select(file_col).distinct(), mode="append")
        commit.publish()
    return store.read("bronze_bookings")


def incremental_fact_append(store: TableStore, name: str, feed: DataFrame, lookups: Sequence[DataFrame],
                            spec: FactSpec, batch_col: str = "batch_date",
                            until: dt.date | None = None) -> DataFrame:
    """Append pending batches (up to ``until``) to the fact, continuing row ids.

    Ids continue from the table's largest id; pending batches are numbered in
    batch order, then by ``spec.order_by`` within a batch, which is exactly what
    appending them one at a time would give. Refused rows go to ``<name>_refused`` and new
    dates to ``dim_date``, in the same commit.
    """
    done = recorded(store, name, "batches")
    batch_dates = sorted(r[0] for r in feed.select(batch_col).distinct().collect()
                         if r[0].isoformat() not in done and (until is None or r[0] <= until))
    if batch_dates or not store.exists(name):
        start = next_key(store.read(name), spec.id_col) if store.exists(name) else 1
        keep = feed.sparkSession.createDataFrame([(d,) for d in batch_dates], f"{batch_col} date")
        pending = feed.join(F.broadcast(keep), batch_col, "left_semi")
        fact, refused = load_fact(pending, lookups, spec, start=start, extra=(batch_col,),
                                  order_prefix=(batch_col,))
        commit = store.begin()
        commit.write(name, fact, mode="append", meta={"batches": [d.isoformat() for d in batch_dates]})
        commit.write(f"{name}_refused", refused, mode="append")
        extend_dates(commit, pending, [c for c, _ in spec.date_keys])
        commit.publish()
    return store.read(name)


def extend_dates(store: TableStore, feed: DataFrame, date_cols: Sequence[str]) -> None:
    """Adds the dates of ``feed`` that the table ``dim_date`` lacks."""
    if store.exists("dim_date"):
        store.write("dim_date", add_new_dates(store.read("dim_date"), feed, date_cols), mode="append")
    else:
        store.write("dim_date", dim_date(feed, date_cols))


def upsert_latest(store: TableStore, name: str, feed: DataFrame, key: str, order: str, batch_col: str = "batch_date",
                  batch_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Merge pending batches into a one-row-per-key table; a later ``order`` value replaces.

    The merge unions the current rows with the pending batches' latest row per
    key and keeps the greatest ``order`` per key, published as a new snapshot.
    """
    done = recorded(store, name, "batches")
    dates = sorted(d for d in (batch_dates if batch_dates is not None else
                               [r[0] for r in feed.select(batch_col).distinct().collect()])
                   if d.isoformat() not in done)
    if not dates and store.exists(name):
        return store.read(name)
    keep = feed.sparkSession.createDataFrame([(d,) for d in dates], f"{batch_col} date")
    incoming = latest_rows(feed.join(F.broadcast(keep), batch_col, "left_semi"), key, order)
    merged = incoming if not store.exists(name) else latest_rows(
        store.read(name).select(*incoming.columns).unionByName(incoming), key, order)
    store.write(name, merged, mode="replace", meta={"batches": sorted(done | {d.isoformat() for d in dates})})
    return store.read(name)


def refresh_touched(store: TableStore, name: str, feed: DataFrame, key: str, summarize: Callable[[DataFrame], DataFrame],
                    batch_col: str = "batch_date", until: dt.date | None = None) -> DataFrame:
    """Brings a one-row-per-key summary up to date with the pending batches (up to ``until``) of ``feed``.

    Only keys that a pending batch names are summarized again, from all their rows in batches taken
    so far; ``feed`` must therefore hold the earlier batches, too. So batches may bring rows
    older than those taken before, and taking them one by one equals taking all at once.
    """
    done = recorded(store, name, "batches")
    landed = [r[0] for r in feed.select(batch_col).distinct().collect()]  # one date for each delivery day
    pending = sorted(d for d in landed if d.isoformat() not in done and (until is None or d <= until))
    if not pending and store.exists(name):
        return store.read(name)
    taken = feed.where(F.col(batch_col).isin([d for d in landed if d in pending or d.isoformat() in done]))
    if store.exists(name):
        touched = feed.where(F.col(batch_col).isin(pending)).select(key).distinct().checkpoint(eager=True)
        fresh = summarize(taken.join(touched, key, "left_semi"))
        fresh = store.read(name).join(touched, key, "left_anti").unionByName(fresh)
    else:
        fresh = summarize(taken)
    store.write(name, fresh, meta={"batches": sorted(done | {d.isoformat() for d in pending})})
    store.remove_replaced(name)
    return store.read(name)


def rebuild_table(store: TableStore, name: str, df: DataFrame, **write_kw) -> str:
    """Drop-and-recreate for a reload: a new snapshot replaces the old one once written.

    Readers keep seeing the previous snapshot until the new one is published, and
    a failed rebuild publishes nothing.
    """
    return store.write(name, df, mode="replace", **write_kw)


def versioned_fact(store: TableStore, versions: DataFrame, contracts: Sequence[Contract], lookups: Sequence[DataFrame],
                   spec: FactSpec, order: str = "landed_at") -> DataFrame:
    """One fact row per business id from feeds of several contract versions (column ``contract_version``).

    Each row is held to its own version's contract. Of an id's rows that pass and whose lookups
    are known, the latest counts, and of equally late ones that of the newest version, so a failing
    amendment leaves the last good state. One commit replaces ``versioned_fact``, ``versioned_quarantine``
    (failing rows with version and broken rules), ``versioned_refused`` (unknown keys) and extends ``dim_date``.
    """
    rules = F.lit(None).cast("array<string>")
    for contract in contracts:
        rules = F.when(F.col("contract_version") == contract.version, broken_rules(contract)).otherwise(rules)
    judged = versions.withColumn("broken_rules", rules)
    passed = judged.where(F.size("broken_rules") == 0).drop("broken_rules")
    resolved = resolve(passed, lookups, spec)
    loadable = resolved.where(F.col("reason").isNull()).select(
        *spec.columns[1:], *[c for c in versions.columns if c not in spec.columns],
        F.struct(order, "contract_version").alias("_order"))
    commit = store.begin()
    commit.write("versioned_fact", latest_rows(loadable, spec.degenerate, "_order", rows=versions.count()).drop("_order"))
    commit.write("versioned_quarantine", judged.where(F.size("broken_rules") > 0))
    commit.write("versioned_refused", resolved.where(F.col("reason").isNotNull()).select(*versions.columns, "reason"))
    extend_dates(commit, versions, [c for c, _ in spec.date_keys])
    commit.publish()
    return store.read("versioned_fact")
