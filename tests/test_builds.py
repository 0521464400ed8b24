"""Whole builds: the medallion report and the gold rebuild."""

from pyspark.sql import functions as F

from hangar.plans import jobs
from tests.compare import diff


def test_medallion_report_counts_every_layer(spark, sf001):
    report = {(r.layer, r.table_name): r.row_count for r in jobs.medallion_build(spark, sf001).collect()}
    for name in ("airports", "aircraft", "passengers", "flights", "bookings", "passenger_updates"):
        assert report[("bronze", name)] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    for name in ("dim_date", "dim_passenger", "dim_airport", "dim_country", "dim_city", "dim_airport_snowflake",
                 "dim_aircraft", "dim_flight"):
        assert report[("silver", name)] == getattr(jobs, name)(spark, sf001).count(), name
    assert report[("silver", "dim_passenger_scd")] == jobs.passenger_history_build(spark, sf001).count()
    assert report[("gold", "fact_ticket_sales")] == jobs.fact_sales_current(spark, sf001).count()
    assert len(report) == 16


def test_gold_rebuild_replaces_the_fact_with_the_same_rows(spark, sf001):
    before = jobs.fact_sales_current(spark, sf001).collect()
    rebuilt = jobs.partitioned_fact_rebuild(spark, sf001)
    assert rebuilt.where(F.col("range_id").isNull()).count() == 0
    extra, missing = diff(rebuilt.drop("range_id").collect(), before)
    assert not extra and not missing
    again = jobs.partitioned_fact_rebuild(spark, sf001).collect()
    assert len(again) == len(before)
