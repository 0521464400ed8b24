"""Type 2 slowly changing dimensions without ``MERGE``.

A change extract is compared with the current rows in one join. Each feed row is
classified as a new member, a change (a tracked column differs; text compares
exactly and a null never differs), unchanged, or quarantined (a new member or
change carrying a null tracked value). Changes close the current row on the run
date and open a new version; new members are inserted. The result is a complete
new dimension, to be written as a new snapshot: existing keys never change, new
keys continue after the largest one (new members first, then new versions, each
in business-key order).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.operators.checks import ConstraintViolation, require_unique
from hangar.operators.joins import lookup_join
from hangar.operators.keys import assign_keys
from hangar.specs import Scd2Spec

KINDS = ("new_member", "changed", "unchanged", "quarantined")


class RunDateError(ValueError):
    """A change extract dated before the latest version start was refused."""


def scd2_initial(df: DataFrame, spec: Scd2Spec, run_date: dt.date) -> DataFrame:
    """Every member current from ``run_date``; keys 1..n by ascending business key."""
    src = df.select(spec.key, *spec.carried, *spec.tracked, *spec.kept)
    rows = require_unique(src, [spec.key], "initial load")
    keyed = assign_keys(src, [spec.key], spec.sk, rows=rows)
    return keyed.select(
        *[F.col(c) for c in [spec.sk, spec.key, *spec.carried, *spec.tracked, *spec.kept]],
        F.lit(True).alias(spec.current),
        F.lit(run_date).alias(spec.valid_from),
        F.lit(None).cast("date").alias(spec.valid_to),
    )


@dataclass
class Scd2Changes:
    classified: DataFrame   # distinct feed rows with ``kind`` and the matched current row (``_cur_*``)
    expired: DataFrame      # current rows being closed, as they will be stored
    inserted: DataFrame     # new members and new versions with their keys
    counts: dict            # kind -> feed rows
    run_date: dt.date

    @property
    def new_members(self) -> DataFrame:
        return self.inserted.where(F.col("_kind") == "new_member").drop("_kind")

    @property
    def new_versions(self) -> DataFrame:
        return self.inserted.where(F.col("_kind") == "changed").drop("_kind")


def scd2_changes(dim: DataFrame, feed: DataFrame, spec: Scd2Spec, run_date: dt.date) -> Scd2Changes:
    """Classify one extract against ``dim`` and build the rows it closes and inserts."""
    top, top_sk, n_current = dim.agg(F.max(spec.valid_from), F.max(spec.sk),
                                     F.count_if(F.col(spec.current))).first()
    if top is not None and run_date < top:
        raise RunDateError(f"run date {run_date} is before the latest version start {top}")
    start = 1 if top_sk is None else int(top_sk) + 1
    rows = feed.select(spec.key, *spec.carried, *spec.tracked).distinct()

    cur = dim.where(F.col(spec.current)).select(
        spec.key, F.col(spec.sk).alias("_cur_sk"),
        *[F.col(c).alias(f"_cur_{c}") for c in (*spec.tracked, *spec.kept)])
    joined = lookup_join(rows, cur, spec.key, "left", dim_rows=int(n_current))
    differs = F.lit(False)
    has_null = F.lit(False)
    for c in spec.tracked:
        differs = differs | F.coalesce(F.col(c) != F.col(f"_cur_{c}"), F.lit(False))
        has_null = has_null | F.col(c).isNull()
    kind = (F.when(F.col("_cur_sk").isNull(),
                   F.when(has_null, F.lit("quarantined")).otherwise(F.lit("new_member")))
            .when(differs, F.when(has_null, F.lit("quarantined")).otherwise(F.lit("changed")))
            .otherwise(F.lit("unchanged")))
    # The feed-sized classification feeds four outputs; cut its lineage once.
    classified = joined.withColumn("kind", kind).checkpoint(eager=True)
    # One pass: the kind counts and the one-state-per-member rule of the extract.
    stats = classified.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.key).alias("members"),
                           *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS]).first()
    if stats["rows"] != stats["members"]:
        require_unique(classified, [spec.key], "change extract (one state per member)")
    counts = {k: int(stats[k]) for k in KINDS}
    ins = classified.where(F.col("kind").isin("new_member", "changed"))
    kept_cols = []
    for c in spec.kept:
        if c in spec.new_member_defaults:
            kept_cols.append(F.when(F.col("kind") == "new_member", F.lit(run_date).cast("date"))
                             .otherwise(F.col(f"_cur_{c}")).alias(c))
        else:
            kept_cols.append(F.col(f"_cur_{c}").alias(c))
    shaped = ins.select(
        F.col("kind").alias("_kind"), spec.key, *spec.carried, *spec.tracked, *kept_cols,
        F.lit(True).alias(spec.current), F.lit(run_date).alias(spec.valid_from),
        F.lit(None).cast("date").alias(spec.valid_to))
    rank = F.when(F.col("_kind") == "new_member", F.lit(0)).otherwise(F.lit(1))
    inserted = assign_keys(shaped, [rank, F.col(spec.key)], spec.sk, start=start,
                           rows=counts["new_member"] + counts["changed"]) \
        .select("_kind", *spec.columns)

    closing = classified.where(F.col("kind") == "changed").select(F.col("_cur_sk").alias(spec.sk))
    expired = (dim.join(closing, spec.sk, "left_semi")
               .withColumn(spec.current, F.lit(False))
               .withColumn(spec.valid_to, F.lit(run_date).cast("date"))
               .select(*spec.columns))
    return Scd2Changes(classified, expired, inserted, counts, run_date)


def scd2_apply(dim: DataFrame, feed: DataFrame, spec: Scd2Spec, run_date: dt.date) -> tuple[DataFrame, Scd2Changes]:
    """The whole dimension after one extract, and the classified changes."""
    ch = scd2_changes(dim, feed, spec, run_date)
    closing = ch.classified.where(F.col("kind") == "changed").select(
        F.col("_cur_sk").alias(spec.sk), F.lit(True).alias("_close"))
    if ch.counts["changed"] == 0:
        kept = dim.select(*spec.columns)
    else:
        marked = lookup_join(dim, closing, spec.sk, "left", dim_rows=ch.counts["changed"])
        kept = marked.select(*[
            (F.when(F.col("_close"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == spec.current else
             F.when(F.col("_close"), F.lit(run_date).cast("date")).otherwise(F.col(c)).alias(c)
             if c == spec.valid_to else F.col(c))
            for c in spec.columns])
    return kept.unionByName(ch.inserted.select(*spec.columns)), ch


def scd2_history(dim: DataFrame, feed: DataFrame, spec: Scd2Spec) -> DataFrame:
    """All versions of the members named in ``feed``, in history order."""
    members = feed.select(spec.key).distinct()
    return (dim.join(members, spec.key, "left_semi")
            .orderBy(spec.key, spec.valid_from, spec.sk)
            .select(*spec.columns))


def state_as_of(dim: DataFrame, spec: Scd2Spec, as_of: dt.date) -> DataFrame:
    """The version of each member valid on ``as_of`` ([from, to) intervals)."""
    d = F.lit(as_of).cast("date")
    return dim.where((F.col(spec.valid_from) <= d) & (F.col(spec.valid_to).isNull() | (F.col(spec.valid_to) > d)))


def version_transitions(dim: DataFrame, spec: Scd2Spec, col: str) -> DataFrame:
    """Consecutive versions of each member: (change_date, from_<col>, to_<col>).

    Versions of a member are few (one per applied extract at most); the window
    is partitioned by member.
    """
    w = Window.partitionBy(spec.key).orderBy(spec.valid_from, spec.sk)
    return (dim.select(spec.key, spec.valid_from, spec.sk, col,
                       F.lag(col).over(w).alias("_prev"), F.lag(spec.sk).over(w).alias("_prev_sk"))
            .where(F.col("_prev_sk").isNotNull())
            .select(F.col(spec.valid_from).alias("change_date"), F.col("_prev").alias(f"from_{col}"),
                    F.col(col).alias(f"to_{col}")))


def ensure_one_current(dim: DataFrame, spec: Scd2Spec) -> None:
    bad = dim.groupBy(spec.key).agg(F.count_if(F.col(spec.current)).alias("n")).where("n != 1").limit(1).collect()
    if bad:
        raise ConstraintViolation(f"member {bad[0][spec.key]} has {bad[0]['n']} current rows")


@dataclass
class Scd2Batch:
    """Several extracts applied in one pass."""

    dim: DataFrame                    # the whole dimension after the last extract
    classified: DataFrame             # distinct feed rows with ``kind`` and their extract date
    counts: dict                      # extract date -> kind -> rows
    dates: list                       # applied extract dates, ascending


def scd2_apply_many(dim: DataFrame, feed: DataFrame, spec: Scd2Spec, date_col: str) -> Scd2Batch:
    """Apply every extract of ``feed`` (one per ``date_col`` value, run date = that date) in one pass.

    Gives the same rows and keys as applying the extracts one after another.
    Before a feed row, a member's tracked state is that of its latest earlier feed
    row with no null tracked value, or else its current row in ``dim``: such a row
    either opens a version with exactly its values or matches the state already
    held, and rows with a null change nothing. So one window per member (a member
    has at most one row per extract) classifies all rows, and one numbering
    ordered by (extract date, new members first, business key) gives the keys
    the sequential build would give.
    """
    top, top_sk, n_current = dim.agg(F.max(spec.valid_from), F.max(spec.sk),
                                     F.count_if(F.col(spec.current))).first()
    rows = feed.select(spec.key, *spec.carried, *spec.tracked, F.col(date_col).alias("_run")).distinct()
    low = rows.agg(F.min("_run")).first()[0]
    if low is None:
        return Scd2Batch(dim.select(*spec.columns), rows.withColumn("kind", F.lit(None).cast("string")), {}, [])
    if top is not None and low < top:
        raise RunDateError(f"run date {low} is before the latest version start {top}")
    start = 1 if top_sk is None else int(top_sk) + 1

    cur = dim.where(F.col(spec.current)).select(
        spec.key, F.col(spec.sk).alias("_cur_sk"),
        *[F.col(c).alias(f"_cur_{c}") for c in (*spec.tracked, *spec.kept)])
    joined = lookup_join(rows, cur, spec.key, "left", dim_rows=int(n_current))
    complete = F.lit(True)
    for c in spec.tracked:
        complete = complete & F.col(c).isNotNull()
    so_far = Window.partitionBy(spec.key).orderBy("_run")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # A null in the current row never differs: it stays until another tracked value opens a version.
    gap, moved = F.lit(False), F.lit(False)
    for c in spec.tracked:
        gap = gap | F.col(f"_cur_{c}").isNull()
        moved = moved | F.coalesce(F.col(c) != F.col(f"_cur_{c}"), F.lit(False))
    opened = F.max(complete & moved).over(so_far)
    joined = joined.withColumn("_holds", complete & (F.col("_cur_sk").isNull() | ~gap | opened))
    prev = F.last(F.when(F.col("_holds"), F.struct(*[F.col(c).alias(c) for c in spec.tracked])), ignorenulls=True) \
        .over(before)
    staged = joined.withColumn("_prev", prev)
    member = F.col("_prev").isNotNull() | F.col("_cur_sk").isNotNull()
    differs = F.lit(False)
    for c in spec.tracked:
        state = F.when(F.col("_prev").isNotNull(), F.col(f"_prev.{c}")).otherwise(F.col(f"_cur_{c}"))
        differs = differs | F.coalesce(F.col(c) != state, F.lit(False))
    kind = (F.when(~member, F.when(complete, F.lit("new_member")).otherwise(F.lit("quarantined")))
            .when(differs, F.when(complete, F.lit("changed")).otherwise(F.lit("quarantined")))
            .otherwise(F.lit("unchanged")))
    # Feed-sized, read by several outputs: cut its lineage once.
    classified = staged.withColumn("kind", kind).drop("_prev", "_holds").checkpoint(eager=True)

    stats = classified.groupBy("_run", "kind").count().collect()
    counts: dict = {}
    for r in stats:
        counts.setdefault(r["_run"], {k: 0 for k in KINDS})[r["kind"]] = int(r["count"])
    dupes = classified.groupBy(spec.key, "_run").count().where("count > 1").limit(1).collect()
    if dupes:
        raise ConstraintViolation(f"change extract (one state per member): {dupes[0].asDict()}")

    accepted = classified.where(F.col("kind").isin("new_member", "changed"))
    by_member = Window.partitionBy(spec.key).orderBy("_run")
    first_new = F.min(F.when(F.col("kind") == "new_member", F.col("_run"))).over(Window.partitionBy(spec.key))
    kept_cols = []
    for c in spec.kept:
        default = first_new.cast("date") if c in spec.new_member_defaults else F.lit(None)
        kept_cols.append(F.coalesce(F.col(f"_cur_{c}"), default).alias(c))
    versions = accepted.select(
        F.when(F.col("kind") == "new_member", F.lit(0)).otherwise(F.lit(1)).alias("_rank"),
        spec.key, *spec.carried, *spec.tracked, *kept_cols,
        F.col("_run").alias(spec.valid_from),
        F.lead("_run").over(by_member).alias(spec.valid_to))
    n_versions = sum(v["new_member"] + v["changed"] for v in counts.values())
    keyed = assign_keys(versions, [F.col(spec.valid_from), F.col("_rank"), F.col(spec.key)], spec.sk,
                        start=start, rows=n_versions)
    inserted = keyed.withColumn(spec.current, F.col(spec.valid_to).isNull()).select(*spec.columns)

    closes = (accepted.where(F.col("kind") == "changed").groupBy(F.col("_cur_sk").alias(spec.sk))
              .agg(F.min("_run").alias("_close_on")))
    closes = closes.where(F.col(spec.sk).isNotNull())
    n_closed = sum(v["changed"] for v in counts.values())
    marked = lookup_join(dim, closes, spec.sk, "left", dim_rows=n_closed)
    kept = marked.select(*[
        (F.when(F.col("_close_on").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c) if c == spec.current else
         F.coalesce(F.col("_close_on"), F.col(c)).alias(c) if c == spec.valid_to else F.col(c))
        for c in spec.columns])
    out = kept.unionByName(inserted)
    return Scd2Batch(out, classified.withColumnRenamed("_run", date_col), counts, sorted(counts))


def as_of_extract(history: DataFrame, spec: Scd2Spec, run_date) -> DataFrame:
    """The dimension as it stood right after the extract of ``run_date`` was applied."""
    d = F.lit(run_date).cast("date")
    ended = F.col(spec.valid_to).isNotNull() & (F.col(spec.valid_to) <= d)
    return (history.where(F.col(spec.valid_from) <= d)
            .withColumn(spec.valid_to, F.when(ended, F.col(spec.valid_to)))
            .withColumn(spec.current, ~ended)
            .select(*spec.columns))


def tenure_by_value(dim: DataFrame, spec: Scd2Spec, col: str, as_of) -> DataFrame:
    """Days each member spent with each value of ``col``, up to ``as_of`` ([from, to) intervals).

    Versions starting after ``as_of`` count nothing; an open version counts up to
    ``as_of``. The sum over a member's values equals the days from its first
    version to ``as_of``.
    """
    end = F.lit(as_of).cast("date")
    until = F.least(F.coalesce(F.col(spec.valid_to), end), end)
    return (dim.where(F.col(spec.valid_from) <= end)
            .groupBy(spec.key, col)
            .agg(F.sum(F.datediff(until, F.col(spec.valid_from))).cast("long").alias("days")))
