"""Approximate aggregates with stated error bounds and bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose
  ``accuracy`` parameter bounds the rank error by 1 / accuracy;
* heavy hitters: frequent-items sketches (``approx_top_k``), whose number of
  tracked items bounds the error of the counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, by: Sequence, col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("long").alias("distinct_estimate"))


def approx_quantiles(df: DataFrame, by: Sequence, col: str, qs: Sequence[float], rank_error: float = 0.001) -> DataFrame:
    """Values of ``col`` at quantiles ``qs`` per group, each within ``rank_error`` in rank."""
    accuracy = int(round(1.0 / rank_error))
    est = F.percentile_approx(col, list(qs), accuracy)
    return df.where(F.col(col).isNotNull()).groupBy(*by).agg(est.alias("_q"))


def heavy_hitters(df: DataFrame, cols: Sequence[str], support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Value combinations of ``cols`` with at least ``support`` of the rows, from a frequent-items sketch.

    The sketch tracks enough items for estimates within ``error`` * n. A value is
    reported when its estimate reaches (support - error) * n, so every value with
    share >= support is reported and none with share below support - 2 * error is.
    Rows are read once. Returns (cols..., est_rows, share).
    """
    shape = T.StructType([df.schema[c] for c in cols])
    tracked = math.ceil(3.5 / error)  # the sketch's error is 3.5 / size of its map
    most = math.ceil(1 / (support - 2 * error))  # no more values than this can be reported
    top = F.call_function("approx_top_k", F.to_json(F.struct(*cols)), F.lit(most), F.lit(tracked))
    found = df.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.lit(support - error) * F.col("n"))
            .select(F.from_json("item", shape).alias("v"), F.col("count").alias("est_rows"),
                    (F.col("count") / F.col("n")).cast("double").alias("share"))
            .select("v.*", "est_rows", "share"))
