"""Fact loads: swap business keys for surrogate keys, refuse what does not resolve.

Each booking is looked up in the passenger and flight dimensions (many-to-one,
see ``lookup_join``). Date keys are computed from the dates themselves: the date
dimension is built from the same columns, so the lookup would only repeat the
arithmetic. Refused rows are kept with a reason so nothing is lost silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions.dates import date_key
from hangar.operators.joins import lookup_join
from hangar.operators.keys import assign_keys
from hangar.runtime import dealt_by

REFUSAL_REASONS = ("unknown_passenger", "unknown_flight", "missing_value")


@dataclass(frozen=True)
class FactSpec:
    """How a feed row becomes a fact row."""

    id_col: str                      # row id of the fact, numbered by ``order_by``
    order_by: tuple[str, ...]        # business order of the ids (ties are identical rows)
    lookups: tuple[tuple, ...]  # (business key or key tuple, surrogate key, reason if unmatched)
    date_keys: tuple[tuple[str, str], ...]     # (date column, key column)
    required: tuple[str, ...]        # measures that must be present
    carried: tuple[str, ...]         # columns copied to the fact as stored
    missing_reason: str = "missing_value"
    degenerate: str = "booking_id"   # business id kept on the fact without a dimension

    @property
    def columns(self) -> list[str]:
        keys = [k for _, k in self.date_keys] + [sk for _, sk, _ in self.lookups]
        return [self.id_col, self.degenerate, *keys, *self.carried]


def resolve(feed: DataFrame, lookups: Sequence[DataFrame], spec: FactSpec, rows: int | None = None) -> DataFrame:
    """Every feed row with its surrogate keys and ``reason`` (null when accepted).

    ``lookups[i]`` holds (business key, surrogate key) for ``spec.lookups[i]``.
    The reason is the first that applies, in the order of ``spec.lookups`` and
    then the missing-measure rule. ``rows`` may pass the feed's row count.
    """
    out = feed
    for (bk, sk, _), lk in zip(spec.lookups, lookups):
        keys = [bk] if isinstance(bk, str) else list(bk)
        out = lookup_join(out, lk.select(*keys, sk), keys, "left", feed=feed, rows=rows)
    reason: Column | None = None
    for _, sk, why in spec.lookups:
        cond = F.col(sk).isNull()
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    missing = F.lit(False)
    for c in spec.required:
        missing = missing | F.col(c).isNull()
    reason = reason.when(missing, F.lit(spec.missing_reason))
    for dc, kc in spec.date_keys:
        out = out.withColumn(kc, date_key(dc))
    return out.withColumn("reason", reason)


def load_fact(feed: DataFrame, lookups: Sequence[DataFrame], spec: FactSpec, start: int = 1,
              extra: Sequence[str] = (), order_prefix: Sequence[str] = (),
              rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(fact rows, refused rows) from one resolution pass.

    Accepted rows are numbered ``start, start + 1, ...`` in ``order_prefix`` then
    ``spec.order_by`` order; refused rows sort before them in the same keyed pass, so the joins
    run once and one checkpoint cuts the lineage for both outputs. Refused rows keep all columns
    of the feed, so they can be loaded later.
    """
    rows = feed.count() if rows is None else rows
    resolved = resolve(feed, lookups, spec, rows)
    # Only refused rows keep their reason and the landed columns a fact row lacks: accepted rows carry one null for them.
    aside = [c for c in feed.columns if c not in {*spec.columns, *extra, *order_prefix, *spec.order_by}]
    refusal = F.when(F.col("reason").isNotNull(), F.struct("reason", *aside))
    resolved = resolved.withColumn("_refusal", refusal).drop("reason", *aside)
    is_refused = F.col("_refusal").isNotNull()
    # A sort compares its first column fastest, so that one tells accepted rows apart and is null for refused ones.
    first, *others = (*order_prefix, *spec.order_by)
    order = [F.when(~is_refused, F.col(first)), ~is_refused, *[F.col(c) for c in others]]
    # The lookups are many-to-one left joins: the feed's row count sizes the partitions.
    keyed = assign_keys(resolved, order, spec.id_col, start=start, dtype="long", rows=rows, aside=is_refused)
    fact = keyed.where(~is_refused).select(*spec.columns, *extra)
    refused = keyed.where(is_refused).select(
        *[F.col(f"_refusal.{c}" if c in aside else c) for c in feed.columns], "_refusal.reason")
    return fact, refused


def latest_rows(df: DataFrame, key: str, order: str, rows: int | None = None) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (ties must be identical rows).

    ``max_by`` over a struct is a hash aggregate with a map-side partial step, so
    a key repeated many times collapses inside each task before the shuffle. ``rows``, when the
    caller knows it, adds partitions to a large feed, whose rows are then sorted once, after the shuffle.
    """
    df = df if rows is None else dealt_by(df, [key], rows)
    cols = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
            .select(*df.columns))


def asof_keys(history: DataFrame, key: str, sk: str, valid_from: str, valid_to: str,
              boundaries: Sequence) -> tuple[DataFrame, DataFrame]:
    """Versions as (key, epoch, sk) for an equi-join as-of lookup, and the keys with several versions.

    ``boundaries`` are the distinct version start and end dates (one per applied
    extract, a short list). Epoch ``e`` of a date is the number of boundaries at
    or before it. A member with one version gets a single row at epoch 0 and its
    bookings look it up at epoch 0. A member with several versions gets one row per
    epoch its [from, to) interval covers, its first version also covering every
    earlier epoch, so a date before the first version binds to it; versions of a
    member tile the time line, so that is at most one row per epoch.
    """
    bs = sorted(boundaries)
    by_member = Window.partitionBy(key)
    first = F.row_number().over(by_member.orderBy(F.col(valid_from), F.col(sk))) == 1
    spans = history.select(
        key, sk,
        F.count(F.lit(1)).over(by_member).alias("_versions"),
        F.when(first, F.lit(0)).otherwise(epoch_of(valid_from, bs)).alias("_lo"),
        F.when(F.col(valid_to).isNull(), F.lit(len(bs) + 1)).otherwise(epoch_of(valid_to, bs)).alias("_hi"),
    )
    single = spans.where(F.col("_versions") == 1).select(key, sk, F.lit(0).alias("_epoch"))
    several = (spans.where((F.col("_versions") > 1) & (F.col("_hi") > F.col("_lo")))
               .select(key, sk, F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)).alias("_epoch")))
    multi = spans.where(F.col("_versions") > 1).select(key).distinct()
    return single.unionByName(several), multi


def epoch_of(c, boundaries: Sequence) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    e = F.lit(0)
    for b in sorted(boundaries):
        e = e + (col >= F.lit(b)).cast("int")
    return e
