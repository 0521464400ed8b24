"""Restartable loads: reruns and resumed runs give the same rows and ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hangar.operators.contracts import broken_rules
from hangar.plans import airline as A
from hangar.plans import jobs
from hangar.plans.history import build_history, seed_history, apply_extract, extract_dates
from hangar.plans.loads import append_batches, incremental_fact_append, ingest_files, upsert_latest
from hangar.plans.warehouse import Warehouse
from hangar.runtime import WAREHOUSE, work_location
from hangar.sources.store import Commit, TableStore
from hangar.sources.text_feed import skip_resends, type_lines
from tests.compare import diff


def test_incremental_append_resumes_with_the_same_ids(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    feed = wh.bookings()
    lookups = [wh.current_passengers().select("passenger_id", "passenger_sk"), wh.dim_flight()]
    one = TableStore(spark, work_location(spark, "inc-one"))
    incremental_fact_append(one, "f", feed, lookups, A.TICKET_SALES)
    two = TableStore(spark, work_location(spark, "inc-two"))
    incremental_fact_append(two, "f", feed, lookups, A.TICKET_SALES, until=dt.date(2024, 6, 30))
    incremental_fact_append(two, "f", feed, lookups, A.TICKET_SALES)   # resume after the stop
    incremental_fact_append(two, "f", feed, lookups, A.TICKET_SALES)   # rerun: nothing new
    extra, missing = diff(one.read("f").collect(), two.read("f").collect())
    assert not extra and not missing


def test_upsert_rerun_changes_nothing(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    store = TableStore(spark, work_location(spark, "upsert-test"))
    dates = sorted(r[0] for r in wh.bookings().select("batch_date").distinct().collect())
    half = dates[: len(dates) // 2]
    upsert_latest(store, "b", wh.bookings(), "booking_id", "landed_at", batch_dates=half)
    upsert_latest(store, "b", wh.bookings(), "booking_id", "landed_at")
    first = store.read("b").collect()
    upsert_latest(store, "b", wh.bookings(), "booking_id", "landed_at")
    assert len(first) == store.read("b").count() == wh.bookings().select("booking_id").distinct().count()


def test_ingest_rerun_appends_nothing(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    typed = type_lines(skip_resends(wh.landed("booking_text")), A.BOOKING_TEXT_FIELDS)
    store = TableStore(spark, work_location(spark, "ingest-test"))
    ingest_files(store, typed.where(F.col("source_file") < F.lit("landing/agency-feed/2024-06")))
    counts = []
    for _ in range(2):
        valid, quarantined = ingest_files(store, typed), store.read("bookings_quarantine")
        counts.append((valid.count(), quarantined.count()))
    assert counts[0] == counts[1] and sum(counts[0]) == typed.count()
    assert quarantined.where(F.size("failed_fields") == 0).count() == 0


def test_stop_before_publishing_loses_and_repeats_nothing(spark, sf001, monkeypatch):
    wh = Warehouse.open(spark, sf001)
    feed = wh.bookings().where("batch_date >= '2024-06-01' and batch_date < '2024-06-05'")
    lookups = [wh.current_passengers().select("passenger_id", "passenger_sk"), wh.dim_flight()]
    tables = ("f", "f_refused", "dim_date")

    def stop(commit):
        raise KeyboardInterrupt

    store, whole = (TableStore(spark, work_location(spark, name)) for name in ("stopped", "whole"))
    incremental_fact_append(store, "f", feed, lookups, A.TICKET_SALES, until=dt.date(2024, 6, 2))
    held = [store.read(t).count() for t in tables]
    with monkeypatch.context() as patch:
        patch.setattr(Commit, "publish", stop)
        with pytest.raises(KeyboardInterrupt):  # all three tables are written, none is published
            incremental_fact_append(store, "f", feed, lookups, A.TICKET_SALES)
    assert held == [store.read(t).count() for t in tables]
    incremental_fact_append(store, "f", feed, lookups, A.TICKET_SALES)
    incremental_fact_append(whole, "f", feed, lookups, A.TICKET_SALES)
    for t in tables:
        extra, missing = diff(store.read(t).collect(), whole.read(t).collect())
        assert not extra and not missing, t
    assert store.read("f").count() + store.read("f_refused").count() == feed.count()


def test_loads_go_on_in_a_named_warehouse(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    spark.conf.set(WAREHOUSE, str(tmp_path / "named"))
    try:
        for job in (jobs.incremental_fact_append, jobs.booking_file_ingest, jobs.fact_upsert):
            first, second = job(spark, root).collect(), job(spark, root).collect()
            assert first and not any(diff(first, second)), job.__name__
        held = TableStore(spark, str(tmp_path / "named" / "incremental"))
        assert len(held.log("fact_ticket_sales")) == len(held.log("fact_ticket_sales_refused")) == 1
        assert len(TableStore(spark, str(tmp_path / "named" / "ingest")).log("bronze_bookings")) == 1
        assert jobs.fact_sales_current(spark, root).count() == len(jobs.incremental_fact_append(spark, root).collect())
    finally:
        spark.conf.unset(WAREHOUSE)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versioned_fact_equals_a_plain_selection(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    wh = Warehouse.open(spark, root)
    passengers = {r.passenger_id: r.passenger_sk for r in wh.current_passengers().collect()}
    flights = {r.flight_id: r.flight_sk for r in wh.dim_flight().collect()}
    best = {}
    for version, table, classes in ((1, "bookings", A.FARE_CLASSES), (2, "bookings_v2", A.FARE_CLASSES_V2)):
        for r in spark.read.parquet(f"{root}/{table}.parquet").collect():
            sound = all(r[c] is not None for c in A.BOOKING_COLUMNS) and r.fare_class in classes
            if sound and r.booking_status in A.BOOKING_STATUSES and r.passenger_id in passengers and r.flight_id in flights:
                held = best.get(r.booking_id)
                if held is None or (r.landed_at, version) > held[:2]:
                    best[r.booking_id] = (r.landed_at, version, r)
    want = [(r.booking_id, int(f"{r.booking_date:%Y%m%d}"), int(f"{r.travel_date:%Y%m%d}"), passengers[r.passenger_id],
             flights[r.flight_id], r.fare_amount, r.tax_amount, r.miles_earned, r.fare_class, r.booking_status,
             r.promo_code if version == 2 else None, version) for _, version, r in best.values()]
    extra, missing = diff(jobs.versioned_fact_load(spark, root).collect(), want)
    assert not extra and not missing, (extra[:2], missing[:2])


def test_append_refused_batch_leaves_table_unchanged(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    bad = F.size(broken_rules(A.BOOKINGS_CONTRACT, allowed=False)) > 0
    store = TableStore(spark, work_location(spark, "append-test"))
    report = append_batches(store, "b", wh.bookings(), "batch_date", bad).orderBy("batch_date").collect()
    table = store.read("b")
    accepted = [r.batch_date for r in report if r.accepted]
    refused = [r.batch_date for r in report if not r.accepted]
    assert refused and accepted
    assert table.where(F.col("batch_date").isin(refused)).count() == 0
    assert table.count() == report[-1].table_rows == sum(r.batch_rows for r in report if r.accepted)
    again = append_batches(store, "b", wh.bookings(), "batch_date", bad).orderBy("batch_date").collect()
    assert store.read("b").count() == table.count()
    assert [(r.batch_date, r.table_rows) for r in again] == [(r.batch_date, r.table_rows) for r in report]


def test_history_resumes_after_a_stop(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    updates = wh.landed("passenger_updates")
    store = TableStore(spark, work_location(spark, "history-stop"))
    seed_history(store, "h", wh.landed("passengers"), A.PASSENGER_SCD, A.INITIAL_PASSENGER_RUN)
    for d in extract_dates(updates)[:3]:        # a run that stopped after three extracts
        apply_extract(store, "h", updates, d, A.PASSENGER_SCD)
    resumed = build_history(store, "h", wh.landed("passengers"), updates, A.PASSENGER_SCD, A.INITIAL_PASSENGER_RUN)
    extra, missing = diff(resumed.collect(), wh.passenger_history().collect())
    assert not extra and not missing


def test_history_catch_up_in_one_write_equals_snapshot_per_extract(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    store = TableStore(spark, work_location(spark, "history-once"))
    once = build_history(store, "h", wh.landed("passengers"), wh.landed("passenger_updates"), A.PASSENGER_SCD,
                         A.INITIAL_PASSENGER_RUN, snapshot_each=False)
    extra, missing = diff(once.collect(), wh.passenger_history().collect())
    assert not extra and not missing
    from hangar.plans.history import applied_extracts
    assert [m["feed_date"] for m in applied_extracts(store, "h")] == \
        [d.isoformat() for d in extract_dates(wh.landed("passenger_updates"))]
