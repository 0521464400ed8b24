"""Stored labels and codes brought to their reference spelling.

A value conforms to the reference value that equals it without regard to letter case and
outer spaces. Of several such reference values the smallest in binary order is taken,
so the choice does not depend on the order of rows. Each function adds the conformed
value beside the stored one, null where there is none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.operators.joins import lookup_join


def folded(c: Column | str) -> Column:
    """The value in lower case without leading and trailing spaces; inner spaces and accents stay."""
    return F.lower(F.trim(c))


def conform_label(column: str, allowed: Sequence[str]) -> Column:
    """The allowed value that a stored label stands for, from a short fixed list."""
    return F.coalesce(*[F.when(folded(column) == folded(F.lit(v)), F.lit(v)) for v in sorted(allowed)])


def conform_code(df: DataFrame, column: str, reference: DataFrame, reference_column: str, name: str) -> DataFrame:
    """Adds ``name``: the value of ``reference_column`` that the stored code stands for."""
    spellings = reference.where(F.col(reference_column).isNotNull()).groupBy(folded(reference_column).alias("_folded")).agg(
        F.min(reference_column).alias(name))
    coded = df.withColumn("_folded", folded(column))
    return lookup_join(coded, spellings, "_folded", "left", dim_rows=reference.count()).drop("_folded")


def without_spelling(df: DataFrame, conformed: Mapping[str, str]) -> DataFrame:
    """Stored values that conform to no reference value, by column, with row counts.

    ``conformed`` maps each stored column to the one with its conformed value.
    """
    left = F.array(*[F.when(F.col(name).isNull(), F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")))
                     for column, name in conformed.items()])
    return (df.select(F.explode(left).alias("v")).where("v.value is not null")
            .groupBy("v.column_name", "v.value").agg(F.count("*").alias("row_count")))
