"""Dense, repeatable surrogate keys at any scale.

A global ``row_number()`` moves every row into one task and
``monotonically_increasing_id()`` leaves gaps that overflow ``int``. Instead the
rows are range partitioned and sorted on the business key, cut from their lineage
with a reliable checkpoint (range bounds are sampled, so the partition contents
must not be recomputed), counted per partition, and numbered as
``start + rows in earlier partitions + position within the partition``.
Only one count per partition reaches the driver.

Rows that tie on the ordering columns are spread over partitions by a scattered
tiebreak, so one hot key cannot pile up in a single task; ties only occur
between rows the caller treats as interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar.operators.joins import lookup_join
from hangar.runtime import checkpoint_dir, partitions_for

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
TIES = 4096  # shares over which equal rows are spread
_RUN = 12  # 2 ** 12 rows that follow each other in a task fall to one share: such a column takes next to no room in the shuffle


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_checkpoint(df: DataFrame, order_by: Sequence, num_partitions: int | None = None) -> DataFrame:
    """Range partition and sort ``df`` by ``order_by`` and checkpoint it reliably."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [_col(c) for c in order_by]
    tie = F.pmod(F.hash(F.shiftright(F.monotonically_increasing_id(), _RUN)), F.lit(TIES))
    staged = (df.withColumn("_tie", tie)
              .repartitionByRange(n, *cols, F.col("_tie"))
              .sortWithinPartitions(*cols, F.col("_tie")))
    return staged.checkpoint(eager=True)


def assign_keys(df: DataFrame, order_by: Sequence, name: str, start: int = 1, dtype: str = "int",
                num_partitions: int | None = None, rows: int | None = None, aside: Column | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    The result does not depend on how the input is split or ordered, except among
    rows equal on every ordering column. ``rows``, when the caller knows it,
    sizes the partitions (a single partition needs no range sampling). Rows for which
    ``aside`` holds must come first in the order; their numbers end before ``start``.
    """
    spark = df.sparkSession
    ordered = ordered_checkpoint(df, order_by, num_partitions or partitions_for(spark, rows))
    counts = (ordered.groupBy(F.spark_partition_id().alias("_pid"))
              .agg(F.count("*").alias("count"), F.count_if(F.lit(False) if aside is None else aside).alias("aside"))
              .orderBy("_pid").collect())
    offsets, running = [], -sum(int(r["aside"]) for r in counts)
    for r in counts:
        offsets.append((int(r["_pid"]), running))
        running += int(r["count"])
    schema = T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_base", T.LongType())])
    # One row per partition: a size bound known before the broadcast.
    base = F.broadcast(spark.createDataFrame(offsets, schema))
    tagged = (ordered.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_row", _SHIFT).cast("int")))
    within = F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), _SHIFT)
    keyed = (tagged.join(base, "_pid")
             .withColumn(name, (F.lit(start).cast("long") + F.col("_base") + within).cast(dtype)))
    return keyed.drop("_pid", "_row", "_base", "_tie")


def next_key(df: DataFrame, key: str) -> int:
    """1 + the largest key of ``df`` (1 for an empty table): one scalar to the driver."""
    top = df.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def keep_keys(stored: DataFrame, fresh: DataFrame, natural: Sequence[str], sk: str) -> DataFrame:
    """``stored`` with the members of ``fresh``, both unique on ``natural``.

    A known member keeps its key ``sk`` and takes the fresh attributes; new members are numbered
    after the largest stored key, in ``natural`` order.
    """
    held = lookup_join(fresh.drop(sk), stored.select(*natural, sk), natural, "left")
    known = held.where(F.col(sk).isNotNull())
    added = assign_keys(held.where(F.col(sk).isNull()).drop(sk), natural, sk, start=next_key(stored, sk))
    others = stored.join(fresh.select(*natural), list(natural), "left_anti")
    return others.unionByName(known).unionByName(added).select(*stored.columns)
