"""Building and replaying the Type 2 passenger history, one extract at a time.

The history lives in a snapshot table. Every applied extract publishes a new
snapshot whose log entry records the extract's feed date and its classification
counts, so the log is also the record of applied extracts: a restarted build
resumes after the last recorded extract, and publishing is atomic with the
record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.operators.scd import KINDS, RunDateError, as_of_extract, scd2_apply, scd2_apply_many, scd2_initial
from hangar.sources.store import TableStore
from hangar.specs import Scd2Spec


def extract_dates(updates: DataFrame, date_col: str = "feed_date") -> list[dt.date]:
    """The distinct extract dates, ascending (one per delivered extract: a short list)."""
    return [r[0] for r in updates.select(date_col).distinct().orderBy(date_col).collect() if r[0] is not None]


def _recorded(store: TableStore, table: str) -> set[str]:
    """Feed dates whose rows a side table already holds."""
    return {d for e in store.log(table) for d in e.meta.get("feed_dates", [])} if store.exists(table) else set()


def keep_aside(store: TableStore, table: str, rows: DataFrame, dates: list[dt.date], date_col: str = "feed_date") -> None:
    """Append the rows of ``dates`` to a side table, once for each date however often a build is restarted."""
    fresh = [d for d in dates if d.isoformat() not in _recorded(store, table)]
    if fresh:
        store.write(table, rows.where(F.col(date_col).isin(fresh)), mode="append",
                    meta={"feed_dates": [d.isoformat() for d in fresh]})


def quarantined_rows(classified: DataFrame, spec: Scd2Spec, date: Column, date_col: str = "feed_date") -> DataFrame:
    """Feed rows that would open a version but lack a tracked value, with the reason and their feed date."""
    rules = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c}:required")) for c in spec.tracked]))
    return classified.where(F.col("kind") == "quarantined").select(
        date.cast("date").alias(date_col), spec.key, *spec.carried, *spec.tracked, rules.alias("broken_rules"))


def _refuse(store: TableStore, name: str, updates: DataFrame, dates: list[dt.date], date_col: str) -> None:
    """Keep the rows of extracts that come too late to be applied in ``<name>_refused``."""
    reason = F.lit("extract is dated before the latest version start")
    keep_aside(store, f"{name}_refused", updates.withColumn("reason", reason), dates, date_col)


def seed_history(store: TableStore, name: str, members: DataFrame, spec: Scd2Spec, run_date: dt.date) -> None:
    if not store.exists(name):
        store.write(name, scd2_initial(members, spec, run_date),
                    meta={"kind": "seed", "run_date": run_date.isoformat()})


def apply_extract(store: TableStore, name: str, updates: DataFrame, feed_date: dt.date, spec: Scd2Spec,
                  date_col: str = "feed_date") -> dict:
    """Apply one extract with run date = feed date; publish the new snapshot.

    Returns the log record. An extract dated before the latest version start is
    refused whole: its rows go to ``<name>_refused``. Rows that lack a tracked
    value they would change go to ``<name>_quarantine`` before the snapshot is published.
    """
    dim = store.read(name)
    batch = updates.where(F.col(date_col) == F.lit(feed_date))
    try:
        new_dim, changes = scd2_apply(dim, batch, spec, feed_date)
    except RunDateError as exc:
        _refuse(store, name, updates, [feed_date], date_col)
        return {"kind": "refused", "feed_date": feed_date.isoformat(), "reason": str(exc)}
    record = {"kind": "extract", "feed_date": feed_date.isoformat(), "counts": changes.counts,
              "feed_rows": sum(changes.counts.values())}
    keep_aside(store, f"{name}_quarantine", quarantined_rows(changes.classified, spec, F.lit(feed_date), date_col),
               [feed_date], date_col)
    store.write(name, new_dim, meta=record)
    return record


def applied_extracts(store: TableStore, name: str) -> list[dict]:
    """Records of applied extracts, in the order they were published."""
    out = []
    for e in store.log(name):
        if e.meta.get("kind") == "extract":
            out.append(e.meta)
        elif e.meta.get("kind") == "extracts":
            out.extend(e.meta["extracts"])
    return out


def build_history(store: TableStore, name: str, members: DataFrame, updates: DataFrame, spec: Scd2Spec,
                  initial_run: dt.date, date_col: str = "feed_date", snapshot_each: bool = True) -> DataFrame:
    """Seed, then apply every extract not yet applied, in feed-date order.

    The pending extracts are classified and keyed in one pass (``scd2_apply_many``),
    then the state after each extract is published as its own snapshot, oldest
    first, each with its record. A build stopped between two publications resumes
    from the last one. Extracts dated before the latest version start are refused;
    their rows and quarantined rows are kept as ``apply_extract`` keeps them.
    With ``snapshot_each=False`` a catch-up over many extracts writes the
    dimension once, publishing the final state with the records of all of them.
    """
    seed_history(store, name, members, spec, initial_run)
    done = {m["feed_date"] for m in applied_extracts(store, name)}
    pending = [d for d in extract_dates(updates, date_col) if d.isoformat() not in done]
    if not pending:
        return store.read(name)
    base = store.read(name)
    top = base.agg(F.max(spec.valid_from)).first()[0]
    late = [d for d in pending if top is not None and d < top]
    _refuse(store, name, updates, late, date_col)
    pending = [d for d in pending if d not in late]
    if not pending:
        return base
    batch = scd2_apply_many(base, updates.where(F.col(date_col).isin(pending)), spec, date_col)
    keep_aside(store, f"{name}_quarantine", quarantined_rows(batch.classified, spec, F.col(date_col), date_col),
               batch.dates, date_col)
    if not snapshot_each:
        records = [_record(d, batch.counts) for d in batch.dates]
        store.write(name, batch.dim, meta={"kind": "extracts", "extracts": records})
        return store.read(name)
    final = batch.dim.checkpoint(eager=True)
    for d in batch.dates:
        store.write(name, as_of_extract(final, spec, d), meta=_record(d, batch.counts))
    return store.read(name)


def _record(d: dt.date, counts_by_date: dict) -> dict:
    counts = counts_by_date.get(d, {k: 0 for k in KINDS})
    return {"kind": "extract", "feed_date": d.isoformat(), "counts": counts, "feed_rows": sum(counts.values())}


def change_summary(store: TableStore, name: str) -> DataFrame:
    """Per applied extract: feed rows and how many were new members, changes, no-ops, quarantined."""
    rows, seen = [], set()
    for m in applied_extracts(store, name):
        if m["feed_date"] in seen:  # a replay of an applied extract changes nothing
            continue
        seen.add(m["feed_date"])
        c = m["counts"]
        rows.append((dt.date.fromisoformat(m["feed_date"]), int(m["feed_rows"]), int(c["new_member"]),
                     int(c["changed"]), int(c["unchanged"]), int(c["quarantined"])))
    schema = ("feed_date date, feed_rows bigint, new_members bigint, changed bigint, unchanged bigint, "
              "quarantined bigint")
    return store.spark.createDataFrame(rows, schema)
