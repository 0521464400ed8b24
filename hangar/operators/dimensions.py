"""Dimension loads: the date dimension and surrogate-keyed flat dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.functions.dates import date_key, month_name
from hangar.operators.checks import require_unique
from hangar.operators.keys import assign_keys
from hangar.specs import DimensionSpec


def dim_date(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """One row per distinct non-null date found in any of ``date_cols``.

    Both role-playing date columns are read in a single scan (``explode`` of an
    array) and made distinct with a map-side partial aggregation, so only the
    few distinct dates per task are shuffled. Dates that never occur are absent.
    """
    dates = (df.select(F.explode(F.array(*[F.col(c) for c in date_cols])).alias("full_date"))
             .where(F.col("full_date").isNotNull())
             .distinct())
    return dates.select(
        date_key("full_date").alias("date_key"),
        F.col("full_date"),
        F.dayofmonth("full_date").cast("tinyint").alias("day_number"),
        F.month("full_date").cast("tinyint").alias("month_number"),
        month_name("full_date").alias("month_name"),
        F.year("full_date").cast("int").alias("year_number"),
    )


def build_dimension(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Columns as stored plus a dense surrogate key in ascending business-key order.

    A business key held by two rows fails the load before anything is written.
    """
    src = df.select(*spec.columns)
    rows = require_unique(src, list(spec.key), spec.name)
    keyed = assign_keys(src, list(spec.key), spec.sk, rows=rows)
    return keyed.select(spec.sk, *spec.columns)


def add_new_dates(existing: DataFrame, df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Date-dimension rows for dates of ``df`` that ``existing`` lacks."""
    fresh = dim_date(df, date_cols)
    return fresh.join(existing.select("date_key"), "date_key", "left_anti")
