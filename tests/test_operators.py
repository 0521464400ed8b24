"""Hand-built cases for the generic operators, with odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hangar.functions.ranges import range_id, ranges_overlapping
from hangar.operators import checks, contracts, dimensions, hierarchy, keys, scd, sketches
from hangar.operators.joins import lookup_join
from hangar.plans import airline as A
from hangar.runtime import work_location
from hangar.sources.store import TableStore

D = dt.date


def test_keys_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    a = keys.assign_keys(df.repartition(3), ["k"], "sk", num_partitions=2).collect()
    b = keys.assign_keys(df.repartition(11), ["k"], "sk", num_partitions=7).collect()
    assert sorted((r.k, r.sk) for r in a) == sorted((r.k, r.sk) for r in b) == [(i, i + 1) for i in range(5000)]


def test_keys_continue_and_split_a_hot_key(spark):
    # One value holds half of the rows: ties spread over partitions, keys stay dense.
    df = spark.range(0, 4000).select(F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"))
    out = keys.assign_keys(df, ["k"], "sk", start=101, num_partitions=4, dtype="long")
    got = sorted(r.sk for r in out.collect())
    assert got == list(range(101, 4101))
    parts = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) < 2000


def test_ties_change_only_after_long_runs_of_rows(spark):
    # Neighbouring rows share their tiebreak, so that it takes little room in the shuffle; far ones do not.
    ordered = keys.ordered_checkpoint(spark.range(0, 40000, numPartitions=2).withColumn("k", F.lit(1)), ["k"], 2)
    assert 2 < ordered.select("_tie").distinct().count() <= 10


def test_range_ids_follow_month_end_boundaries(spark):
    keys_ = [20231231, 20240130, 20240131, 20240229, 20240430, 20240530, 20240531, 20241230, 20241231]
    df = spark.createDataFrame([(k,) for k in keys_], "k int")
    got = [r[0] for r in df.select(range_id("k", A.FACT_BOUNDARIES)).collect()]
    assert got == [1, 1, 2, 3, 5, 5, 6, 12, 13]
    assert ranges_overlapping(A.FACT_BOUNDARIES, 20240501, 20240531) == [5, 6]


def test_dim_date_leap_day_and_nulls(spark):
    df = spark.createDataFrame([(D(2024, 2, 29), D(2024, 2, 29)), (None, D(2024, 2, 29))], "b date, t date")
    got = dimensions.dim_date(df, ["b", "t"]).collect()
    assert [tuple(r) for r in got] == [(20240229, D(2024, 2, 29), 29, 2, "February", 2024)]


def test_dimension_with_repeated_key_fails(spark):
    df = spark.createDataFrame([("AAA", "x", "c", "k", "r"), ("AAA", "x", "c", "k", "r")],
                               "airport_code string, airport_name string, city string, country string, region string")
    with pytest.raises(checks.ConstraintViolation):
        dimensions.build_dimension(df, A.DIM_AIRPORT)


def _airports(spark, rows):
    return spark.createDataFrame(rows, "airport_code string, airport_name string, city string, country string, "
                                       "region string")


def test_geography_keeps_same_city_name_in_two_countries(spark):
    # Made-up airports for the test; one row is repeated on purpose.
    a = _airports(spark, [("LHR", "Heathrow", "London", "UK", "Europe"), ("LCY", "City", "London", "UK", "Europe"),
                          ("YXU", "London Intl", "London", "Canada", "Americas"),
                          ("YXU", "London Intl", "London", "Canada", "Americas")])
    country = hierarchy.dim_country(a)
    city = hierarchy.dim_city(a, country)
    airport = hierarchy.dim_airport_snowflake(a, city, country)
    assert (country.count(), city.count(), airport.count()) == (2, 2, 3)
    flat = hierarchy.resolve_geography(airport, city, country).collect()
    assert sorted(tuple(r) for r in flat) == sorted(tuple(r) for r in a.distinct().collect())


def test_country_in_two_regions_fails(spark):
    a = _airports(spark, [("AAA", "A", "X", "Land", "North"), ("BBB", "B", "Y", "Land", "South")])
    with pytest.raises(checks.ConstraintViolation):
        hierarchy.dim_country(a)


SCD_SCHEMA = "passenger_id bigint, passenger_name string, home_airport_code string, frequent_flyer_tier string"


@pytest.fixture(scope="module")
def seeded(spark):
    # Made-up passengers for the test.
    members = spark.createDataFrame(
        [(i, f"P{i}", "AAA", "Blue", D(2020, 1, 1)) for i in range(1, 6)],
        SCD_SCHEMA + ", signup_date date")
    return scd.scd2_initial(members, A.PASSENGER_SCD, D(2024, 1, 1))


def _apply(spark, dim, rows, run):
    out, ch = scd.scd2_apply(dim, spark.createDataFrame(rows, SCD_SCHEMA), A.PASSENGER_SCD, run)
    return out.checkpoint(eager=True), ch


JUNE = [(1, "P1", "AAA", "Gold"), (2, "P2 Jr", "BBB", "Blue"), (3, "P3 Jr", "AAA", "Blue"), (4, "P4", "AAA", "Blue"),
        (6, "P6", "CCC", "Blue")]


def test_scd2_hand_case(spark, seeded):
    dim, ch = _apply(spark, seeded, JUNE, D(2024, 6, 1))
    rows = {(r.passenger_sk): r for r in dim.collect()}
    assert len(rows) == 8 and sum(r.is_current for r in rows.values()) == 6
    assert rows[1].effective_to == D(2024, 6, 1) and not rows[1].is_current
    assert rows[6].passenger_id == 6 and rows[6].signup_date == D(2024, 6, 1)
    assert rows[7].passenger_id == 1 and rows[7].frequent_flyer_tier == "Gold" and rows[7].signup_date == D(2020, 1, 1)
    assert rows[8].passenger_id == 2 and rows[8].passenger_name == "P2 Jr"
    assert rows[3].passenger_name == "P3" and rows[3].is_current
    assert ch.counts == {"new_member": 1, "changed": 2, "unchanged": 2, "quarantined": 0}
    # Replaying the same extract on the same day changes nothing.
    again, ch2 = _apply(spark, dim, JUNE, D(2024, 6, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))
    assert ch2.counts["changed"] == ch2.counts["new_member"] == 0
    # A second change gives a third version.
    third, _ = _apply(spark, dim, [(1, "P1", "AAA", "Platinum")], D(2024, 9, 1))
    assert third.where("passenger_id = 1").count() == 3
    assert checks.check_scd2(third, "passenger_id", "passenger_sk").count() == 0


def test_scd2_nulls_and_repeats(spark, seeded):
    same, ch = _apply(spark, seeded, [(4, "P4", None, "Blue")], D(2024, 6, 1))
    assert ch.counts["unchanged"] == 1 and same.count() == 5
    q, ch = _apply(spark, seeded, [(4, "P4", None, "Gold")], D(2024, 6, 1))
    assert ch.counts["quarantined"] == 1 and q.where("is_current").count() == 5
    with pytest.raises(checks.ConstraintViolation):
        _apply(spark, seeded, [(4, "P4", "AAA", "Blue"), (4, "P4", "AAA", "Gold")], D(2024, 6, 1))
    with pytest.raises(scd.RunDateError):
        later, _ = _apply(spark, seeded, JUNE, D(2024, 6, 1))
        _apply(spark, later, JUNE, D(2024, 5, 1))


def test_freshness_grades_the_boundaries(spark):
    day = D(2024, 3, 1)
    base = dt.datetime(2024, 3, 1)
    rows = [(D(2024, 3, 1), base + dt.timedelta(hours=3)), (D(2024, 3, 2), base + dt.timedelta(days=1, seconds=10801)),
            (D(2024, 3, 3), base + dt.timedelta(days=2, hours=6)),
            (D(2024, 3, 4), base + dt.timedelta(days=3, seconds=21601)),
            (D(2024, 3, 6), base + dt.timedelta(days=5, hours=1))]
    df = spark.createDataFrame(rows, "batch_date date, landed_at timestamp")
    got = {r.batch_date: r.status for r in contracts.contract_freshness(df, A.BOOKINGS_CONTRACT).collect()}
    assert got == {day: "on_time", D(2024, 3, 2): "late", D(2024, 3, 3): "late", D(2024, 3, 4): "notify",
                   D(2024, 3, 5): "missing", D(2024, 3, 6): "on_time"}


def test_contract_evolution_refuses_breaking_changes(spark):
    old = spark.createDataFrame([(1, "Confirmed", Decimal("1.00"))], "booking_id bigint, booking_status string, "
                                                                      "fare_amount decimal(18,2)")
    for new in (old.withColumnRenamed("booking_status", "status"), old.drop("fare_amount"),
                old.withColumn("booking_id", F.col("booking_id").cast("string"))):
        with pytest.raises(contracts.BreakingChange):
            contracts.contract_evolution(old, new)
    added = old.withColumn("promo_code", F.substring("booking_status", 1, 1))
    out = contracts.contract_evolution(old, added).collect()
    assert [(r.promo_code, r.contract_version) for r in out] == [(None, 1), ("C", 2)]


def test_contract_rules_on_dirty_rows(spark):
    # Made-up bookings with planted contract breaks, for the test.
    rows = [(1, 1, 1, D(2024, 1, 1), D(2024, 1, 2), "Ultra Economy", Decimal("1"), Decimal("1"), "Pending", 1),
            (2, 1, 1, D(2024, 1, 1), D(2024, 1, 2), "E" * 51, None, Decimal("1"), "Confirmed", 1),
            (3, 1, 1, D(2024, 1, 1), D(2024, 1, 2), "Economy" + " " * 60, Decimal("1"), Decimal("1"), "NoShow", 1)]
    df = spark.createDataFrame(rows, "booking_id bigint, passenger_id bigint, flight_id bigint, booking_date date, "
                                     "travel_date date, fare_class string, fare_amount decimal(18,2), "
                                     "tax_amount decimal(18,2), booking_status string, miles_earned int")
    got = {r.booking_id: r.broken_rules for r in contracts.contract_gate(df, A.BOOKINGS_CONTRACT).collect()}
    assert got[1] == ["booking_status:allowed", "fare_class:allowed"]
    assert got[2] == ["fare_amount:required", "fare_class:allowed", "fare_class:length"]
    assert got[3] == ["fare_class:allowed"]


def test_text_typing_rules(spark):
    from hangar.sources.text_feed import type_lines
    fields = (("n", "bigint", None), ("d", "date", None), ("a", "decimal(18,2)", None), ("t", "string", 5))
    # Made-up malformed CSV fields for the test.
    rows = [("f", 1, " 42 ", "2024-02-29", "1.5", "abc  "), ("f", 2, "4 2", "2024-02-30", "1,50", "abcdef"),
            ("f", 3, "", "24-02-01", "1.505", ""), ("f", 4, "-9223372036854775808", " 2024-01-01 ", "-12", None),
            ("f", 5, "9223372036854775808", "2024/01/01", "$1", "x")]
    df = spark.createDataFrame(rows, "source_file string, line_number int, n string, d string, a string, t string")
    got = {r.line_number: (r.n, r.d, r.a, r.t, r.failed_fields) for r in type_lines(df, fields).collect()}
    assert got[1] == (42, D(2024, 2, 29), Decimal("1.50"), "abc  ", [])
    assert got[2][4] == ["a", "d", "n", "t"]
    assert got[3][4] == ["a", "d", "n", "t"]
    assert got[4][:3] == (-9223372036854775808, D(2024, 1, 1), Decimal("-12.00")) and got[4][4] == ["t"]
    assert got[5][4] == ["a", "d", "n"]


def test_lookup_join_hot_key_path_matches_broadcast(spark):
    fact = spark.range(0, 20000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500)
                                        .alias("k"), F.col("id"))
    fact = fact.union(spark.createDataFrame([(None, -1)], "k long, id long"))
    dim = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    small = lookup_join(fact, dim, "k", "left").collect()
    split = lookup_join(fact, dim, "k", "left", broadcast_rows=10, sample_fraction=0.2).collect()
    assert sorted(map(tuple, small), key=str) == sorted(map(tuple, split), key=str)
    assert len(split) == 20001


def test_store_keeps_previous_snapshot_when_a_write_fails(spark):
    store = TableStore(spark, work_location(spark, "store-test"))
    store.write("t", spark.range(3))
    bad = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("x"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.write("t", spark.range(5, 7), mode="append")
    assert store.read("t").count() == 5


def test_rows_of_one_write_are_counted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for rows in (spark.range(7), spark.range(5), spark.range(3).where("id > 5")):
        assert store.rows_written(store.write("t", rows, mode="append"), rows.schema) == rows.count()


def test_heavy_hitters_within_bounds(spark):
    n = 40000
    df = spark.range(0, n).select(
        F.when(F.col("id") % 10 == 0, F.lit("A")).when(F.col("id") % 50 == 1, F.lit("B"))
        .when(F.col("id") % 250 == 2, F.lit("C")).otherwise(F.concat(F.lit("x"), (F.col("id") % 3000).cast("string")))
        .alias("r"))
    got = {r.r: r.est_rows for r in sketches.heavy_hitters(df.repartition(6), ["r"], 0.01, 0.0005).collect()}
    exact = {r.r: r["count"] for r in df.groupBy("r").count().collect()}
    assert set(got) >= {k for k, v in exact.items() if v >= 0.01 * n}
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(exact[k] - v) <= 0.001 * n for k, v in got.items())


def test_approx_quantiles_rank_error(spark, sf001):
    from hangar.plans import jobs
    got = jobs.approx_fare_quantiles(spark, sf001).collect()
    import pandas as pd
    b = pd.read_parquet(f"{sf001}/bookings.parquet").dropna(subset=["fare_class", "fare_amount"])
    for r in got:
        fares = b[b.fare_class == r.fare_class].fare_amount
        n = len(fares)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (fares <= v).sum() >= (q - 0.01) * n
            assert (fares < v).sum() <= (q + 0.01) * n


def test_approx_distinct_within_five_percent(spark, sf001):
    from hangar.plans import jobs
    import pandas as pd
    b = pd.read_parquet(f"{sf001}/bookings.parquet")
    b["m"] = pd.to_datetime(b.booking_date).dt.to_period("M").dt.start_time.dt.date
    exact = b.groupby("m").passenger_id.nunique()
    for r in jobs.approx_distinct_passengers(spark, sf001).collect():
        assert abs(r.distinct_passengers - exact[r.booking_month]) <= 0.05 * exact[r.booking_month]


def test_heavy_hitter_routes_on_tables(spark, sf001):
    from hangar.plans import jobs
    import pandas as pd
    b = pd.read_parquet(f"{sf001}/bookings.parquet")
    f = pd.read_parquet(f"{sf001}/flights.parquet")
    j = b.merge(f, on="flight_id")
    exact = j.groupby(["origin_airport_code", "dest_airport_code"]).size()
    n = len(j)
    got = {(r.origin_airport_code, r.dest_airport_code): r.est_rows
           for r in jobs.approx_route_heavy_hitters(spark, sf001).collect()}
    assert set(got) >= set(exact[exact >= 0.01 * n].index)
    assert all(exact[k] >= 0.005 * n and abs(exact[k] - v) <= 0.001 * n for k, v in got.items())


def test_partition_sizing_follows_the_row_count(spark):
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert keys.partitions_for(spark, 0) == 1
    assert keys.partitions_for(spark, 50_000) == 1
    assert keys.partitions_for(spark, 120_000) == min(setting, 3)
    assert keys.partitions_for(spark, 10**9) == max(setting, 1000)
    assert keys.partitions_for(spark, 4 * 10**12) == 4_000_000
