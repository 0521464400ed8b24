"""Physical plans: folder pruning, pushdown, column pruning, and no row-at-a-time Python."""

import pytest

from hangar.plans import jobs


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_daily_sales_reads_only_two_ranges(spark, sf001, capsys):
    text = plan(jobs.daily_sales(spark, sf001), capsys)
    assert "PartitionFilters: [range_id" in text and "IN (5,6)]" in text
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("passenger_sk" not in line and "booking_status" not in line for line in read)


def test_fare_class_filter_is_pushed_to_parquet_and_reads_all_ranges(spark, sf001, capsys):
    text = plan(jobs.fare_class_sales(spark, sf001), capsys)
    assert "EqualTo(fare_class,Business)" in text
    assert "PartitionFilters: [range_id" not in text


@pytest.mark.parametrize("name", ["route_revenue", "region_flows", "daily_sales", "additive_measures",
                                  "fact_sales", "booking_lead_time", "top_routes_monthly", "contract_freshness",
                                  "check_types", "booking_file_ingest", "load_factor"])
def test_no_python_in_the_plan(spark, sf001, capsys, name):
    text = plan(getattr(jobs, name)(spark, sf001), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, (name, marker)


def test_large_dimension_lookup_salts_the_hot_key(spark, capsys):
    from pyspark.sql import functions as F

    from hangar.operators.joins import lookup_join
    # One key holds a third of the rows.
    fact = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"))
    dim = spark.range(0, 30000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    joined = lookup_join(fact, dim, "k", "left", broadcast_rows=100, sample_fraction=0.05)
    text = plan(joined, capsys)
    assert "_salt" in text and ("SortMergeJoin" in text or "ShuffledHashJoin" in text)
    assert joined.count() == 30000
    small = plan(lookup_join(fact, dim.limit(50), "k", "left"), capsys)
    assert "BroadcastHashJoin" in small and "_salt" not in small


def test_route_sales_are_summed_before_flights_are_looked_up(spark, sf001):
    plan = jobs.route_revenue(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Join"):]
