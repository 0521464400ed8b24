"""Rows that come late, split or incomplete are stored, never lost. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from hangar.operators.scd import scd2_apply, scd2_apply_many
from hangar.plans import airline as A
from hangar.plans.history import apply_extract, build_history, seed_history
from hangar.sources.store import TableStore
from hangar.streaming.passengers import apply_staged, staged_rows, stream_apply_extracts

UPDATES = "passenger_id long, passenger_name string, home_airport_code string, frequent_flyer_tier string, feed_date date"


def members(spark):
    rows = [(1, "Ann", "AAA", "Blue", dt.date(2020, 1, 1)), (2, "Bob", "AAA", "Blue", dt.date(2020, 1, 1))]
    return spark.createDataFrame(rows, "passenger_id long, passenger_name string, home_airport_code string, "
                                       "frequent_flyer_tier string, signup_date date")


def test_extract_in_two_files_is_applied_whole(spark, tmp_path):
    store, landing, out = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "landing"), str(tmp_path / "out")
    seed_history(store, "h", members(spark), A.PASSENGER_SCD, dt.date(2024, 1, 1))
    day = dt.date(2024, 2, 1)
    for row in ((1, "Ann", "AAA", "Gold", day), (2, "Bob", "AAA", "Gold", day)):
        update = spark.createDataFrame([row], UPDATES)
        update.coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(update.schema).parquet(landing)
        stream_apply_extracts(source, store, "h", A.PASSENGER_SCD, out, str(tmp_path / "progress")).awaitTermination()
        assert store.read("h").count() == 2
    apply_staged(store, "h", staged_rows(source, out), A.PASSENGER_SCD, ended=True)
    assert store.read("h").where("is_current and frequent_flyer_tier = 'Gold'").count() == 2


def test_quarantined_and_refused_rows_are_kept(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    feb, mar = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    march = spark.createDataFrame([(1, "Ann", "BBB", None, mar), (2, "Bob", "AAA", "Gold", mar)], UPDATES)
    for _ in range(2):
        build_history(store, "h", members(spark), march, A.PASSENGER_SCD, dt.date(2024, 1, 1))
    held = store.read("h_quarantine").collect()
    assert [(r.feed_date, r.passenger_id, r.broken_rules) for r in held] == [(mar, 1, ["frequent_flyer_tier:required"])]
    late = march.union(spark.createDataFrame([(1, "Ann", "CCC", "Gold", feb)], UPDATES))
    build_history(store, "h", members(spark), late, A.PASSENGER_SCD, dt.date(2024, 1, 1))
    apply_extract(store, "h", late, feb, A.PASSENGER_SCD)
    assert [(r.feed_date, r.home_airport_code) for r in store.read("h_refused").collect()] == [(feb, "CCC")]


def test_null_in_the_current_row_never_differs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    seed = members(spark).withColumn("frequent_flyer_tier", F.lit(None).cast("string"))
    seed_history(store, "h", seed, A.PASSENGER_SCD, dt.date(2024, 1, 1))
    rows = [(1, "Ann", "AAA", "Gold", dt.date(2024, 2, 1)), (1, "Ann", "AAA", "Blue", dt.date(2024, 3, 1)),
            (1, "Ann", "BBB", "Blue", dt.date(2024, 4, 1)), (1, "Ann", "BBB", "Gold", dt.date(2024, 5, 1))]
    feed = spark.createDataFrame(rows, UPDATES)
    step = store.read("h")
    for r in rows:
        step, _ = scd2_apply(step, feed.where(F.col("feed_date") == F.lit(r[4])), A.PASSENGER_SCD, r[4])
    once = scd2_apply_many(store.read("h"), feed, A.PASSENGER_SCD, "feed_date").dim
    assert sorted(map(str, once.collect())) == sorted(map(str, step.collect())) and once.count() == 4
