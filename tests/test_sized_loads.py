"""Large feeds get partitions by their rows, whatever the shuffle setting says."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hangar import runtime
from hangar.operators import facts, joins, measures
from hangar.operators.facts import latest_rows
from hangar.operators.joins import lookup_join
from hangar.operators.restatement import sales_restatement
from hangar.plans import airline as A


@pytest.fixture
def few_rows_fill_a_task(monkeypatch):
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_PARTITION", 50)


def test_large_lookups_are_dealt_to_partitions_of_bounded_size(spark, few_rows_fill_a_task):
    fact, dim = spark.range(1000).withColumn("k", F.col("id") % 300), spark.range(300).select(F.col("id").alias("k"), "id")
    joined = lookup_join(fact, dim.withColumnRenamed("id", "v"), "k", broadcast_rows=10)
    assert "hashpartitioning(k" in (plan := joined._jdf.queryExecution().executedPlan().toString()) and ", 20)" in plan
    assert joined.where("v = k").count() == 1000


def test_large_lookups_sort_no_rows_while_a_task_can_hold_its_share_of_the_dimension(spark, monkeypatch):
    fact = spark.range(1000).select("id", F.when(F.col("id") % 10 > 0, F.col("id") % 400).alias("k"))
    dim = spark.range(300).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    expected = {(i, i % 400 * 2 if i % 10 and i % 400 < 300 else None) for i in range(1000)}
    for held, sorts in ((joins.HASHED_ROWS, False), (10, True)):
        monkeypatch.setattr(joins, "HASHED_ROWS", held)
        joined = lookup_join(fact, dim, "k", broadcast_rows=10)
        assert ("SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()) == sorts
        assert {(r.id, r.v) for r in joined.collect()} == expected


def test_a_feed_of_known_size_is_not_counted_for_its_lookups(spark, monkeypatch):
    feed = spark.range(100).withColumn("k", F.col("id") % 30)
    monkeypatch.setattr(joins, "hot_keys", lambda *args: spark.createDataFrame([], "k long"))
    monkeypatch.setattr(type(feed), "count", lambda self: pytest.fail("counted"))
    joined = lookup_join(feed, spark.range(30).select(F.col("id").alias("k"), F.col("id").alias("v")), "k", broadcast_rows=10, dim_rows=30, rows=100)
    assert len(joined.collect()) == 100


def test_latest_rows_are_dealt_to_partitions_of_bounded_size(spark, few_rows_fill_a_task):
    states = spark.range(1000).select((F.col("id") % 400).alias("k"), "id", F.col("id").cast("string").alias("text"))
    latest = latest_rows(states, "k", "id", rows=1000)
    assert latest.rdd.getNumPartitions() == 20
    assert {(r.k, r.id) for r in latest.collect()} == {(i % 400, i) for i in range(600, 1000)}


def test_restatement_is_dealt_to_partitions_of_bounded_size(spark, few_rows_fill_a_task):
    rows = [(i, dt.datetime(2024, 3, 2), dt.date(2024, 3, 1), "Confirmed", Decimal("1.00")) for i in range(1000)]
    bookings = spark.createDataFrame(rows, "booking_id long, landed_at timestamp, booking_date date, booking_status string, "
                                           "fare_amount decimal(18,2)")
    sums = sales_restatement(bookings)
    assert ", 20)" in sums._jdf.queryExecution().executedPlan().toString()
    assert [r.current_fare for r in sums.collect()] == [Decimal("1000.00")]


def test_accepted_bookings_are_numbered_without_the_columns_only_refused_ones_keep(spark, monkeypatch):
    numbered = []

    def spy(df, *args, **kw):
        numbered.append(df)
        return assign_keys(df, *args, **kw)

    assign_keys = facts.assign_keys
    monkeypatch.setattr(facts, "assign_keys", spy)
    day, price = dt.date(2024, 3, 1), Decimal("1.00")
    landed = [(i, i, 7, day, day, "First", price, price, "Confirmed", 5, day, dt.datetime(2024, 3, 2)) for i in (3, 1, 2)]
    feed = spark.createDataFrame(landed, A.BOOKINGS_SCHEMA)
    passengers = spark.createDataFrame([(1, 11), (3, 13)], "passenger_id long, passenger_sk int")
    flights = spark.createDataFrame([(7, 70)], "flight_id long, flight_sk int")
    fact, refused = facts.load_fact(feed, [passengers, flights], A.TICKET_SALES)
    assert not {"passenger_id", "flight_id", "booking_date", "travel_date", "batch_date", "reason"} & set(numbered[0].columns)
    assert [(r.fact_ticket_sales_id, r.booking_id, r.passenger_sk) for r in fact.orderBy("booking_id").collect()] == [
        (1, 1, 11), (2, 3, 13)]
    assert [tuple(r) for r in refused.collect()] == [(*landed[2], "unknown_passenger")]


def test_bookings_are_sorted_by_a_column_that_tells_them_apart_first(spark, monkeypatch):
    orders = []

    def spy(df, order_by, *args, **kw):
        orders.append((df, order_by))
        return assign_keys(df, order_by, *args, **kw)

    assign_keys = facts.assign_keys
    monkeypatch.setattr(facts, "assign_keys", spy)
    day, price = dt.date(2024, 3, 1), Decimal("1.00")
    landed = [(i or None, i % 3, 7, day, day, "First", price, price, "Confirmed", 5, day, dt.datetime(2024, 3, 2)) for i in range(9)]
    feed = spark.createDataFrame(landed, "booking_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in A.BOOKINGS_SCHEMA.fields[1:]))
    passengers = spark.createDataFrame([(0, 10), (1, 11)], "passenger_id long, passenger_sk int")
    flights = spark.createDataFrame([(7, 70)], "flight_id long, flight_sk int")
    fact, refused = facts.load_fact(feed, [passengers, flights], A.TICKET_SALES, start=5)
    df, order_by = orders[0]
    assert df.select(order_by[0].alias("first")).distinct().count() == 6
    assert [(r.fact_ticket_sales_id, r.booking_id) for r in fact.orderBy("fact_ticket_sales_id").collect()] == [
        (5, None), (6, 1), (7, 3), (8, 4), (9, 6), (10, 7)]
    assert sorted(r.booking_id for r in refused.collect()) == [2, 5, 8]


def test_passengers_are_looked_up_for_sums_by_flight_attribute(spark, monkeypatch):
    looked_up = {}

    def spy(rows, dim, on, *args, **kw):
        looked_up[on] = rows.count()
        return lookup_join(rows, dim, on, *args, **kw)

    monkeypatch.setattr(measures, "lookup_join", spy)
    fact = spark.range(100).selectExpr("20240301 as booking_date_key", "cast(id as int) as flight_sk", "1 as passenger_sk",
                                       "1.00 as fare_amount", "0.50 as tax_amount", "2 as miles_earned")
    flights = spark.range(100).selectExpr("cast(id as int) as flight_sk", "'AAA' as origin_airport_code")
    passengers = spark.createDataFrame([(1, "Gold")], "passenger_sk int, frequent_flyer_tier string")
    airports = spark.createDataFrame([("AAA", "North")], "airport_code string, region string")
    sums = measures.additive_measures(fact, flights, passengers, airports).collect()
    assert [tuple(r) for r in sums] == [(2024, "North", "Gold", Decimal("100.00"), Decimal("50.00"), 200)]
    assert looked_up["passenger_sk"] == 1
