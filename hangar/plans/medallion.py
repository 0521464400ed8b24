"""The whole medallion build: bronze → nine silver dimensions → partitioned gold fact.

All tables are written and checked before one commit publishes them. Readers of the
location see the previous build until then, and go on seeing it if a write or check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangar.plans import airline as A
from hangar.plans.refresh import refresh
from hangar.sources.bronze import read_landed
from hangar.sources.store import TableStore

SILVER = ("dim_date", "dim_passenger", "dim_passenger_scd", "dim_airport", "dim_country", "dim_city",
          "dim_airport_snowflake", "dim_aircraft", "dim_flight")


def medallion_build(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Builds and publishes the warehouse of ``root`` at ``location``; returns each layer's tables with their row counts."""
    store = TableStore(spark, location)
    refresh(store, root, anew=True)
    rows = [("bronze", name, read_landed(spark, root, name).count()) for name in A.BRONZE_TABLES]
    rows += [("silver", name, store.read(name).count()) for name in SILVER]
    rows.append(("gold", "fact_ticket_sales", store.read("fact_ticket_sales").count()))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
