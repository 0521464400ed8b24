"""A named warehouse outlives its session and notices files that land later."""

from pyspark.sql import functions as F

from hangar.operators.contracts import unannounced_values
from hangar.plans import airline as A
from hangar.plans import jobs
from hangar.plans.warehouse import Warehouse
from hangar.sources import store


def land(spark, source, folder):
    for name in A.BRONZE_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").limit(400).write.parquet(f"{folder}/{name}.parquet")


def test_later_session_reuses_built_tables(spark, sf001, tmp_path, monkeypatch):
    landed = str(tmp_path / "landed")
    land(spark, sf001, landed)
    first = Warehouse.open(spark, landed, str(tmp_path / "warehouse"))
    rows = first.dim_flight().count()
    monkeypatch.setattr(Warehouse, "_opened", {})  # what a new process starts with
    monkeypatch.setattr(store, "_LOG_CACHE", {})
    second = Warehouse.open(spark, landed, str(tmp_path / "warehouse"))
    assert second is not first and second.kept.exists("dim_flight")
    assert second.dim_flight().count() == rows and len(second.kept.log("dim_flight")) == 1


def test_rows_that_land_later_are_loaded(spark, sf001, tmp_path):
    landed = str(tmp_path / "landed")
    land(spark, sf001, landed)
    before = jobs.reconcile_counts(spark, landed).first()
    more = spark.read.parquet(f"{landed}/bookings.parquet").limit(50).withColumn("booking_id", F.col("booking_id") + 10**9)
    more.write.mode("append").parquet(f"{landed}/bookings.parquet")
    after = jobs.reconcile_counts(spark, landed).first()
    assert after.source_rows == before.source_rows + 50
    assert after.source_rows - after.fact_rows == jobs.orphan_bookings(spark, landed).count()


def test_values_are_judged_by_the_version_of_their_row(spark):
    rows = spark.createDataFrame([("Ultra Economy", "Confirmed", 1), ("Ultra Economy", "Confirmed", 2), (None, "Odd", 2)],
                                 "fare_class string, booking_status string, contract_version int")
    found = unannounced_values(rows, [A.BOOKINGS_CONTRACT, A.BOOKINGS_CONTRACT_V2]).collect()
    assert {(r.contract_version, r.value, r.row_count) for r in found} == {(1, "Ultra Economy", 1), (2, "Odd", 1)}
