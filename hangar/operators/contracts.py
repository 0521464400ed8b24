"""Data-contract rules turned into Spark columns.

A contract names required columns, length limits and allowed values. Each row
gets the sorted list of rules it breaks (``<column>:required``,
``<column>:length``, ``<column>:allowed``); an empty list means accepted. All
rules of a row are one expression, so a contract check is a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar.functions.dates import seconds_into_day
from hangar.specs import Contract


class BreakingChange(ValueError):
    """A new contract version renames, removes or retypes a column; nothing is combined."""


def required_rules(contract: Contract) -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(f"{c}:required")) for c in contract.required]


def length_rules(contract: Contract) -> list[Column]:
    return [F.when(F.length(F.rtrim(F.col(c))) > n, F.lit(f"{c}:length")) for c, n in contract.max_lengths.items()]


def allowed_rules(contract: Contract) -> list[Column]:
    return [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit(f"{c}:allowed"))
            for c, values in contract.allowed.items()]


def broken_rules(contract: Contract, allowed: bool = True) -> Column:
    rules = required_rules(contract) + length_rules(contract) + (allowed_rules(contract) if allowed else [])
    return F.array_sort(F.array_compact(F.array(*rules)))


def contract_schema(df: DataFrame, contract: Contract) -> DataFrame:
    """Required and length rules per row, with the contract owner."""
    return df.select("booking_id", "batch_date", "landed_at", broken_rules(contract, allowed=False).alias("broken_rules"),
                     F.lit(contract.owner).alias("owner"))


def contract_gate(df: DataFrame, contract: Contract) -> DataFrame:
    """Every row with all broken rules and its verdict ('accepted' or 'quarantined')."""
    rules = broken_rules(contract, allowed=True)
    return df.withColumn("broken_rules", rules).withColumn(
        "verdict", F.when(F.size("broken_rules") == 0, F.lit("accepted")).otherwise(F.lit("quarantined")))


def contract_allowed_values(df: DataFrame, contract: Contract) -> DataFrame:
    """Counts of non-null values outside each allowed list, by column and value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in contract.allowed])
    cells = df.select(F.inline(pairs))
    outside = None
    for c, values in contract.allowed.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(*values)
        outside = cond if outside is None else outside | cond
    return (cells.where(F.col("value").isNotNull() & outside).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def delivery_status(last_landed: Column, batch_day: Column, contract: Contract) -> Column:
    """on_time / late / notify by the last arrival's local time on the batch day; missing when none."""
    local = F.from_utc_timestamp(last_landed, contract.time_zone)
    secs = seconds_into_day(local, batch_day)
    return (F.when(last_landed.isNull(), F.lit("missing"))
            .when(secs <= contract.on_time_seconds, F.lit("on_time"))
            .when(secs <= contract.notify_seconds, F.lit("late"))
            .otherwise(F.lit("notify")))


def contract_freshness(df: DataFrame, contract: Contract, batch_col: str = "batch_date",
                       landed_col: str = "landed_at") -> DataFrame:
    """Every day from the first to the last batch date: last arrival and delivery status.

    The per-day maximum is a partial aggregate; the calendar of days is generated
    from the two end dates (one row per day) and left-joined, so absent days show.
    """
    last = df.groupBy(batch_col).agg(F.max(landed_col).alias("last_landed_at"))
    days = (df.agg(F.min(batch_col).alias("lo"), F.max(batch_col).alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias(batch_col)))
    return (days.join(last, batch_col, "left")
            .select(batch_col, "last_landed_at",
                    delivery_status(F.col("last_landed_at"), F.col(batch_col), contract).alias("status")))


def schema_changes(old: T.StructType, new: T.StructType) -> tuple[list[str], list[str]]:
    """(breaking problems, compatible additions) from the old to the new schema."""
    new_types = {f.name: f for f in new.fields}
    old_names = {f.name for f in old.fields}
    breaking = []
    for f in old.fields:
        if f.name not in new_types:
            breaking.append(f"column {f.name} was removed or renamed")
        elif new_types[f.name].dataType != f.dataType:
            breaking.append(f"column {f.name} changed type from {f.dataType.simpleString()} to "
                            f"{new_types[f.name].dataType.simpleString()}")
    added = []
    for f in new.fields:
        if f.name not in old_names:
            if not f.nullable:
                breaking.append(f"added column {f.name} is not nullable")
            else:
                added.append(f.name)
    return breaking, added


def contract_evolution(old: DataFrame, new: DataFrame, old_version: int = 1, new_version: int = 2,
                       defaults: dict | None = None) -> DataFrame:
    """Rows of both versions matched by name; refuses breaking changes before combining.

    Columns added by the new version take their default (null unless given) on
    the old rows. Output columns follow the new schema, plus ``contract_version``.
    """
    breaking, added = schema_changes(old.schema, new.schema)
    if breaking:
        raise BreakingChange("; ".join(breaking))
    fill = defaults or {}
    old_rows = old
    for c in added:
        dtype = new.schema[c].dataType
        old_rows = old_rows.withColumn(c, F.lit(fill.get(c)).cast(dtype))
    cols = [f.name for f in new.schema.fields]
    return (old_rows.select(*cols).withColumn("contract_version", F.lit(old_version))
            .unionByName(new.select(*cols).withColumn("contract_version", F.lit(new_version))))


def unannounced_values(versions: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Counts of non-null values that the contract version of their row does not allow, by version, column and value."""
    found = [contract_allowed_values(versions.where(F.col("contract_version") == c.version), c)
             .withColumn("contract_version", F.lit(c.version)) for c in contracts]
    return reduce(DataFrame.unionByName, found)


def daily_scorecard(df: DataFrame, contract: Contract, batch_col: str = "batch_date") -> DataFrame:
    """Per delivery: rows, rows breaking any rule, and their share."""
    rules = broken_rules(contract, allowed=True)
    return (df.groupBy(batch_col)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.size(rules) > 0).alias("quarantined"))
            .withColumn("quarantined_share", (F.col("quarantined") / F.col("rows")).cast("double")))
