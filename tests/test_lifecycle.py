"""The lifecycle table of bookings: loading batch by batch, redeliveries, and statuses as stored."""

import datetime as dt

from pyspark.sql import functions as F

from hangar.operators.lifecycle import booking_lifecycle
from hangar.plans import airline as A
from hangar.plans import loads
from hangar.runtime import work_location
from hangar.sources.bronze import bronze_scan
from hangar.sources.store import TableStore


def test_batches_one_by_one_equal_all_at_once(spark, odd):
    feed = bronze_scan(spark, odd, "bookings", A.BOOKINGS_SCHEMA).checkpoint()
    days = sorted(r[0] for r in feed.select("batch_date").distinct().collect())
    store = TableStore(spark, work_location(spark, "lifecycle"))
    for until in (*days[:3], days[len(days) // 2], days[-1]):
        table = loads.refresh_touched(store, "booking_lifecycle", feed, "booking_id", booking_lifecycle, until=until)
        assert table.exceptAll(booking_lifecycle(feed.where(F.col("batch_date") <= until))).count() == 0
    whole = booking_lifecycle(feed.union(feed.limit(50)))
    assert whole.count() == table.count() and whole.exceptAll(table).count() == 0
    entries = len(store.log("booking_lifecycle"))
    loads.refresh_touched(store, "booking_lifecycle", feed, "booking_id", booking_lifecycle)
    assert len(store.log("booking_lifecycle")) == entries


def test_changes_count_null_as_a_status_and_notice_runs_from_the_last_change(spark):
    def row(day, status, hour=0):  # made-up deliveries of one booking that travels on 10 May
        return (1, 7, None, dt.date(2024, 5, 1), dt.date(2024, 5, 10), status, dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc))

    rows = [row(1, "Confirmed"), row(2, None), row(3, None), row(4, "confirmed"), row(5, "Cancelled", 23), row(6, "Cancelled")]
    feed = spark.createDataFrame(rows, "booking_id long, passenger_id long, flight_id long, booking_date date, travel_date date, "
                                       "booking_status string, landed_at timestamp")
    r = booking_lifecycle(feed).first()
    assert (r.first_status, r.current_status, r.status_changes, r.notice_days) == ("Confirmed", "Cancelled", 3, 5)
    assert booking_lifecycle(feed.limit(1)).first().notice_days is None
