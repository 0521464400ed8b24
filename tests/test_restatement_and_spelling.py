"""Restated months and reference spellings on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hangar.operators.conforming import conform_code, conform_label, without_spelling
from hangar.operators.restatement import sales_restatement
from hangar.plans import airline as A
from hangar.plans import silver
from hangar.runtime import work_location
from hangar.sources.bronze import bronze_scan
from hangar.sources.store import TableStore

UTC = dt.timezone.utc


def booking(booking_id, day, landed, status="Confirmed", fare="10.00"):
    """A made-up bookings row: booked on `day`, landed at the instant `landed`."""
    return (booking_id, dt.date(*day), status, fare and Decimal(fare), dt.datetime(*landed, tzinfo=UTC))


def restated(spark, rows):
    feed = spark.createDataFrame(rows, "booking_id long, booking_date date, booking_status string, fare_amount decimal(18,2), "
                                       "landed_at timestamp")
    return {r.booking_month.month: tuple(float(x) for x in r[1:]) for r in sales_restatement(feed).collect()}


def test_months_are_split_into_reported_late_and_amended_fare(spark):
    rows = [booking(1, (2024, 1, 5), (2024, 1, 6)), booking(1, (2024, 1, 5), (2024, 1, 6)),   # a copy counts once
            booking(2, (2024, 1, 31), (2024, 2, 1, 23, 59, 59), fare="5.00"),                 # just before the close
            booking(3, (2024, 1, 31), (2024, 2, 2), fare="7.00"),                             # at the close: late
            booking(4, (2024, 1, 9), (2024, 1, 10)), booking(4, (2024, 1, 9), (2024, 3, 1), "Cancelled"),
            booking(5, (2024, 1, 9), (2024, 1, 10), fare=None), booking(6, (2024, 1, 9), (2024, 1, 10), None)]
    assert restated(spark, rows) == {1: (25.0, 7.0, -10.0, 22.0)}


def test_a_booking_that_moves_to_another_month_leaves_the_first(spark):
    rows = [booking(1, (2024, 1, 5), (2024, 1, 6)), booking(1, (2024, 2, 5), (2024, 2, 10), fare="12.00"),
            booking(2, (2024, 1, 5), (2024, 1, 6)), booking(2, (2024, 2, 5), (2024, 1, 20))]
    assert restated(spark, rows) == {1: (10.0, 0.0, -10.0, 0.0), 2: (22.0, 0.0, 0.0, 22.0)}
    assert restated(spark, rows[:0]) == {}


def test_labels_and_codes_take_the_smallest_matching_spelling(spark):
    codes = spark.createDataFrame([("abc",), ("ABC",), ("ab c",), ("ÉA",), (None,)], "code string")
    stored = spark.createDataFrame([(" aBc ",), ("AB C",), ("EA",), ("éa",), ("",), (None,), ("EA",)], "stored string")
    got = conform_code(stored, "stored", codes, "code", "found")
    assert {(r.stored, r.found) for r in got.collect()} == {
        (" aBc ", "ABC"), ("AB C", "ab c"), ("EA", None), ("éa", "ÉA"), ("", None), (None, None)}
    assert {tuple(r) for r in without_spelling(got, {"stored": "found"}).collect()} == {("stored", "EA", 2), ("stored", "", 1)}
    label = stored.select(conform_label("stored", ["ab C", "AB c"]).alias("l")).where("l is not null")
    assert [r.l for r in label.collect()] == ["AB c"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_letter_case_and_outer_spaces_change_nothing(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    bookings = bronze_scan(spark, root, "bookings", A.BOOKINGS_SCHEMA)
    flights, airports, aircraft = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("flights", "airports", "aircraft"))

    def conformed(name, bookings, flights):
        store = TableStore(spark, work_location(spark, name))
        rows = silver.conform_bookings(store, bookings, flights, airports, aircraft)
        return rows, store.read(silver.UNKNOWN)

    def restyled(df, columns):
        return df.withColumns({c: F.concat(F.lit("  "), F.upper(c), F.lit(" ")) for c in columns})

    rows, unknown = conformed("as-stored", bookings, flights)
    other, _ = conformed("restyled", restyled(bookings, ["fare_class", "booking_status"]),
                         restyled(flights, ["origin_airport_code", "dest_airport_code", "aircraft_code"]))
    assert rows.count() == bookings.count()
    assert rows.exceptAll(other).count() == 0
    listed = unknown.where("column_name = 'fare_class'").agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    nulls = bookings.where("fare_class is null").count()
    assert listed == rows.where("fare_class is null").count() - nulls
