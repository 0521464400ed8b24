"""Constraint and reconciliation checks.

Parquet tables enforce no key, reference or not-null constraint, so each one is a
Spark job returning its violations (empty when the rule holds). Every check
aggregates before it joins, so a hot key collapses to one row per task early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import text as tx


class ConstraintViolation(ValueError):
    """A load was refused because a declared rule does not hold; nothing was written."""


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*cols).count().where(F.col("count") > 1).withColumnRenamed("count", "row_count")


def require_unique(df: DataFrame, cols: Sequence[str], what: str) -> int:
    """Raise ``ConstraintViolation`` when a key value occurs twice; else return the row count.

    One aggregation answers both: rows per key, then their maximum and total.
    """
    per_key = df.groupBy(*cols).count()
    top, total = per_key.agg(F.max("count"), F.sum("count")).first()
    if top is not None and top > 1:
        dup = duplicate_keys(df, cols).limit(1).collect()
        raise ConstraintViolation(f"{what}: key {tuple(cols)} is not unique, e.g. {dup[0].asDict()}")
    return int(total or 0)


def check_unique(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """table_name, key_value (as text, composite parts joined by '|'), row_count."""
    return (duplicate_keys(df, cols)
            .select(F.lit(table_name).alias("table_name"), _key_text(cols).alias("key_value"),
                    F.col("row_count").cast("long")))


def check_foreign_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       relation: str) -> DataFrame:
    """Non-null child values with no parent row: relation, child_value, row_count."""
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).count()
    parents = parent.select(F.col(parent_col).alias(child_col)).distinct()
    return (counts.join(parents, child_col, "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(child_col).alias("child_value"),
                    F.col("count").cast("long").alias("row_count")))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with its null count (zero included), from a single aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot_counts(agg, cols, "null_count")


def _unpivot_counts(one_row: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias(value))
                      for c in cols])
    return one_row.select(F.inline(pairs))


# Text typing rules by declared type name.
_TEXT_RULES = {
    "bigint": tx.fits_bigint,
    "int": tx.fits_int,
    "date": tx.fits_date,
    "decimal(18,2)": tx.fits_decimal,
}


def text_fits(col: str, declared: str, max_length: int | None = None) -> Column:
    """True/false whether a text value fits its declared type (null for null text)."""
    if declared == "string":
        return tx.fits_length(col, max_length) if max_length else F.col(col).isNotNull()
    return _TEXT_RULES[declared](col)


def check_types(df: DataFrame, declared: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Per column, the non-null text values that do not fit (column, type, max length)."""
    agg = df.agg(*[F.count_if(~text_fits(c, t, n)).alias(c) for c, t, n in declared])
    return _unpivot_counts(agg, [c for c, _, _ in declared], "bad_count")


def check_grain(fact: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Grain values with more than one fact row."""
    return duplicate_keys(fact, grain).withColumn("row_count", F.col("row_count").cast("long"))


def reconcile_counts(fact: DataFrame, source: DataFrame) -> DataFrame:
    """One row: fact_rows, source_rows and their difference (rows refused by the load).

    Both counts are global aggregates (one number each); they are combined on the driver.
    """
    f = fact.count()
    s = source.count()
    return fact.sparkSession.createDataFrame([(f, s, s - f)], "fact_rows bigint, source_rows bigint, difference bigint")


def null_key_audit(fact: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row: the null count of each key column; all null when the fact is empty."""
    return fact.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"null_{c}")
                      for c in key_cols])


def check_scd2(dim: DataFrame, key: str, sk: str, current: str = "is_current",
               valid_from: str = "effective_from", valid_to: str = "effective_to") -> DataFrame:
    """Broken version rules per member: (key, rule).

    Rules: current_count (not exactly one current row), closed_open (closed row
    without an end), current_closed (current row with an end), order (end before
    start), gap / overlap (an end before / after the next version's start, with
    versions ordered by start then surrogate key; intervals are [from, to)).
    The window is partitioned by member, and a member has at most one version
    per applied extract, so no window partition grows with the data.
    """
    per_member = (dim.groupBy(key).agg(F.count_if(F.col(current)).alias("_n"))
                  .where(F.col("_n") != 1).select(key, F.lit("current_count").alias("rule")))
    w = Window.partitionBy(key).orderBy(F.col(valid_from), F.col(sk))
    rows = dim.withColumn("_next_from", F.lead(valid_from).over(w))
    rules = F.array(
        F.when(~F.col(current) & F.col(valid_to).isNull(), F.lit("closed_open")),
        F.when(F.col(current) & F.col(valid_to).isNotNull(), F.lit("current_closed")),
        F.when(F.col(valid_to) < F.col(valid_from), F.lit("order")),
        F.when(F.col(valid_to) < F.col("_next_from"), F.lit("gap")),
        F.when(F.col(valid_to) > F.col("_next_from"), F.lit("overlap")),
    )
    per_row = rows.select(key, F.explode(F.array_compact(rules)).alias("rule"))
    return per_member.unionByName(per_row).distinct()


def code_reference_audit(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                         relation: str) -> DataFrame:
    """Unmatched non-null text codes: relation, code as stored, row_count."""
    out = check_foreign_keys(child, child_col, parent, parent_col, relation)
    return out.select("relation", F.col("child_value").alias("code"), "row_count")
