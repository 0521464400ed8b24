"""Many-to-one lookups from a large fact-like table into a keyed dimension.

A dimension is broadcast only after its row count has been checked against a
bound. Larger dimensions are joined with one shuffle join, salted where a key
carries a large share of the fact's rows (a group-booking account, a hub
flight): such keys, found from a sample, are spread over ``salts`` buckets on the
fact side while their few dimension rows are copied to every bucket. Rows with
a null key, which cannot match, are spread the same way instead of all hashing
to one task. The fact is read once by the join; the result is exact. Each task keeps
its share of the dimension in memory, so the many fact rows are not sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.runtime import partitions_for

# A dimension up to this many rows is broadcast (a few tens of bytes per row).
BROADCAST_ROWS = 2_000_000
# A key with at least this share of the sampled fact rows is treated as hot.
HOT_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SALTS = 32
# A task keeps up to this many dimension rows in memory; with larger shares both sides are sorted and merged.
HASHED_ROWS = 250_000


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left",
                broadcast_rows: int = BROADCAST_ROWS, hot_share: float = HOT_SHARE,
                sample_fraction: float = SAMPLE_FRACTION, dim_rows: int | None = None,
                salts: int = SALTS, feed: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique on ``on``) with ``how`` in ('left', 'inner', 'left_semi').

    ``dim`` must hold at most one row per key; callers check that with
    ``check_unique`` when building the dimension. ``dim_rows`` may pass a row
    count the caller already knows, which saves the size check. ``feed`` may pass
    the rows that ``fact`` was derived from; hot keys are then found there, so a
    chain of lookups does not repeat its earlier joins to sample them. ``rows`` may
    pass the row count of the feed, which saves counting it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    members = dim.count() if dim_rows is None else dim_rows
    if members <= broadcast_rows:
        return fact.join(F.broadcast(dim), keys, how)
    feed = fact if feed is None else feed
    return salted_join(fact, dim, keys, how, hot_keys(feed, keys, hot_share, sample_fraction), salts,
                       feed.count() if rows is None else rows, members)


def salted_join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str, hot: DataFrame,
                salts: int, rows: int | None = None, dim_rows: int | None = None) -> DataFrame:
    """One shuffle join where ``hot`` keys (a short list) and null keys are spread over ``salts`` buckets.

    ``rows``, when the caller knows the fact's, adds partitions if the shuffle setting has too few for them.
    ``dim_rows``, when known, tells whether a task can hold its share of ``dim`` in memory.
    """
    flag = F.broadcast(hot.withColumn("_hot", F.lit(True)))  # at most 1 / hot_share rows
    missing = F.lit(False)
    for k in keys:
        missing = missing | F.col(k).isNull()
    spread = F.coalesce(F.col("_hot"), F.lit(False)) | missing
    fact_s = (fact.join(flag, keys, "left")
              .withColumn("_salt", F.when(spread, (F.rand(3) * salts).cast("int")).otherwise(F.lit(0)))
              .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    dim_s = (dim.join(flag, keys, "left")
             .withColumn("_salt", F.explode(copies))
             .drop("_hot"))
    n = partitions_for(fact.sparkSession, rows)
    setting = partitions_for(fact.sparkSession, None)
    if n > setting:
        fact_s, dim_s = (side.repartition(n, *keys, "_salt") for side in (fact_s, dim_s))
    if dim_rows is not None and dim_rows <= HASHED_ROWS * max(n, setting):
        dim_s = dim_s.hint("shuffle_hash")
    return fact_s.join(dim_s, [*keys, "_salt"], how).drop("_salt")


def hot_keys(fact: DataFrame, keys: Sequence[str], hot_share: float = HOT_SHARE,
             sample_fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Keys holding at least ``hot_share`` of a sample of ``fact``.

    At most 1 / hot_share keys can qualify, which bounds the broadcast.
    """
    sample = fact.select(*keys).sample(fraction=sample_fraction, seed=11)
    total = sample.count()
    threshold = max(2, int(total * hot_share))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    hot = (sample.where(present).groupBy(*keys).count()
           .where(F.col("count") >= threshold).drop("count"))
    return fact.sparkSession.createDataFrame(hot.collect(), hot.schema)
