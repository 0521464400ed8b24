"""Reading landed (bronze) tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table as stored (Parquet footers give the schema; nothing is inferred)."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, declared: T.StructType, what: str = "table") -> DataFrame:
    """The declared columns of ``df``, in declared order; other stored columns are dropped.

    A declared column that is missing, or stored with another type, is an error.
    Values are not changed.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def bronze_scan(spark: SparkSession, root: str, name: str, declared: T.StructType) -> DataFrame:
    return conform(read_landed(spark, root, name), declared, name)


def landed_state(spark: SparkSession, root: str) -> str:
    """A mark of the Parquet files in ``root`` by path, size and time; it changes whenever files land, change or go."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root))
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
    count, total = files.agg(F.count(F.lit(1)), mark).first()
    return f"{count}-{int(total or 0) % (1 << 64):016x}"
