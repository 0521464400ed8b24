"""Properties over generated change extracts and layouts."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hangar.operators import measures, scd
from hangar.plans import airline as A
from hangar.plans import jobs
from hangar.plans.warehouse import Warehouse
from tests.compare import diff
from tests.history_fold import fold

SCD_COLS = ["passenger_sk", "passenger_id", "passenger_name", "home_airport_code", "frequent_flyer_tier",
            "signup_date", "is_current", "effective_from", "effective_to"]
DATES = [dt.date(2024, m, 1) for m in (2, 3, 4)]
# Made-up passenger states: a few ids, codes and tiers, nulls and odd spellings included.
row = st.tuples(st.integers(1, 6), st.sampled_from(["N1", "N2"]), st.sampled_from(["AAA", "BBB", "aaa", None]),
                st.sampled_from(["Blue", "Gold", "Gold ", None]))
extract = st.lists(row, max_size=6, unique_by=lambda r: r[0])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(extract, min_size=1, max_size=3))
def test_one_pass_equals_sequential_and_fold(spark, extracts):
    members = pd.DataFrame([(i, f"P{i}", "AAA", "Blue", dt.date(2020, 1, 1)) for i in (1, 2, 3)],
                           columns=["passenger_id", "passenger_name", "home_airport_code", "frequent_flyer_tier",
                                    "signup_date"])
    updates = pd.DataFrame([(*r, DATES[i]) for i, ex in enumerate(extracts) for r in ex],
                           columns=["passenger_id", "passenger_name", "home_airport_code", "frequent_flyer_tier",
                                    "feed_date"])
    want, _ = fold(members, updates)
    seed = scd.scd2_initial(spark.createDataFrame(members), A.PASSENGER_SCD, dt.date(2024, 1, 1))
    schema = "passenger_id bigint, passenger_name string, home_airport_code string, frequent_flyer_tier string, " \
             "feed_date date"
    feed = spark.createDataFrame([tuple(None if pd.isna(v) else v for v in r)
                                  for r in updates.itertuples(index=False)], schema)
    one = scd.scd2_apply_many(seed, feed, A.PASSENGER_SCD, "feed_date").dim.collect()
    seq = seed
    for d in sorted(set(updates.feed_date)):
        seq, _ = scd.scd2_apply(seq, feed.where(F.col("feed_date") == F.lit(d)), A.PASSENGER_SCD, d)
        seq = seq.checkpoint(eager=True)
    expected = [tuple(None if pd.isna(v) else v for v in r) for r in want[SCD_COLS].itertuples(index=False)]
    for got in (one, seq.collect()):
        extra, missing = diff(got, expected)
        assert not extra and not missing, (extra, missing)


def test_pruned_and_unpruned_daily_sales_agree(spark, sf001):
    fact = Warehouse.open(spark, sf001).gold_fact()
    pruned = measures.daily_sales(fact, A.FACT_BOUNDARIES, 20240501, 20240531).collect()
    plain = (fact.where(F.col("booking_date_key").between(20240501, 20240531)).groupBy("booking_date_key")
             .agg(F.sum("fare_amount").cast("decimal(38,2)"), F.sum("tax_amount").cast("decimal(38,2)")).collect())
    assert sorted(map(tuple, pruned)) == sorted(map(tuple, plain))


def test_collated_class_match_takes_every_spelling(spark, sf001):
    fact = Warehouse.open(spark, sf001).gold_fact()
    exact = measures.fare_class_sales(fact, "Business").first()
    loose = measures.fare_class_sales(fact, "Business", collation="UTF8_LCASE_RTRIM").first()
    spellings = fact.where(F.lower(F.rtrim("fare_class")) == "business").agg(F.sum("fare_amount")).first()[0]
    assert loose.total_fare == spellings >= exact.total_fare


def test_additive_totals_hold_at_every_grouping(spark, sf001):
    fact_total = Warehouse.open(spark, sf001).gold_fact().agg(F.sum("fare_amount")).first()[0]
    for name in ("route_revenue", "region_flows", "additive_measures"):
        df = getattr(jobs, name)(spark, sf001)
        assert df.agg(F.sum("total_fare")).first()[0] == fact_total, name
    rollup = jobs.monthly_sales_rollup(spark, sf001)
    grand = rollup.where(F.col("booking_year").isNull()).first().total_fare
    years = rollup.where(F.col("booking_year").isNotNull() & F.col("booking_month").isNull()) \
        .agg(F.sum("total_fare")).first()[0]
    assert grand == years == fact_total


def test_additive_measures_by_any_attributes_keep_the_totals(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    fact = wh.gold_fact()
    want = fact.agg(F.sum("fare_amount"), F.sum("tax_amount"), F.sum("miles_earned")).first()
    for by in (["fare_class"], ["dest_region", "booking_month"], ["home_airport_code", "booking_status"],
               ["origin_region", "dest_region", "aircraft_code"]):
        out = measures.additive_measures(fact, wh.dim_flight(), wh.current_passengers(), wh.landed("airports"),
                                         by=by)
        got = out.agg(F.sum("total_fare"), F.sum("total_tax"), F.sum("total_miles")).first()
        assert tuple(got) == tuple(want), by
        assert out.columns[:len(by)] == by
    confirmed = measures.additive_measures(fact, wh.dim_flight(), wh.current_passengers(), wh.landed("airports"),
                                           status="Confirmed", by=["fare_class"])
    assert confirmed.agg(F.sum("total_fare")).first()[0] == \
        fact.where(F.col("booking_status") == "Confirmed").agg(F.sum("fare_amount")).first()[0]
