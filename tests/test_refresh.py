"""A stored warehouse takes in what lands later and then equals one built from everything landed."""

import pytest
from pyspark.sql import functions as F

from hangar.operators import checks
from hangar.plans import airline as A
from hangar.plans import refresh as refreshing
from hangar.plans.medallion import SILVER
from hangar.plans.refresh import refresh
from hangar.sources.store import TableStore
from tests.compare import diff

DAY = {"bookings": "batch_date", "passenger_updates": "feed_date", "flights": "flight_date"}


def land(spark, source, folder, low, high, tables=A.BRONZE_TABLES):
    """Lands the rows of [low, high) of the tables that have a date, and all rows of the others."""
    for name in tables:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name in DAY:
            rows = rows.where((F.col(DAY[name]) >= low) & (F.col(DAY[name]) < high))
        rows.write.mode("append").parquet(f"{folder}/{name}.parquet")


def tables_of(store):
    """Every table's rows with surrogate keys of flights replaced by flight ids, as later flights are numbered later."""
    flights = store.read("dim_flight").select("flight_sk", "flight_id")
    fact = store.read("fact_ticket_sales").join(flights, "flight_sk").drop("flight_sk", "fact_ticket_sales_id")
    out = {name: store.read(name).drop("flight_sk") for name in SILVER}
    return out | {"fact": fact.select(sorted(fact.columns)), "refused": store.read("fact_ticket_sales_refused")}


def test_refreshed_tables_equal_a_build_of_all_landings(spark, data_dir, tmp_path):
    source, landed = f"{data_dir}/sf0.001", str(tmp_path / "landed")
    store = TableStore(spark, str(tmp_path / "warehouse"))
    feeds = ("bookings", "passenger_updates", "flights")
    land(spark, source, landed, "2000-01-01", "2024-06-30")
    assert refresh(store, landed)
    keys = {r.passenger_id: r.passenger_sk for r in store.read("dim_passenger").collect()}
    land(spark, source, landed, "2024-06-30", "2024-09-01", feeds)
    store.reload()
    assert refresh(store, landed)
    land(spark, source, str(tmp_path / "later"), "2024-09-01", "2030-01-01", feeds)
    assert refresh(store, str(tmp_path / "later"))  # a folder that holds new files only
    before = {name: len(store.log(name)) for name in ("fact_ticket_sales", "landed_files", "dim_date")}
    assert not refresh(store, landed)
    assert before == {name: len(store.log(name)) for name in before}
    assert keys == {r.passenger_id: r.passenger_sk for r in store.read("dim_passenger").collect()}

    whole = TableStore(spark, str(tmp_path / "whole"))
    refresh(whole, source, anew=True)
    expected = tables_of(whole)
    for name, rows in tables_of(store).items():
        extra, missing = diff(rows.collect(), expected[name].select(rows.columns).collect())
        assert not extra and not missing, (name, extra[:2], missing[:2])
    ids = store.read("fact_ticket_sales").agg(F.count("*"), F.count_distinct("fact_ticket_sales_id")).first()
    assert ids[0] == ids[1] > 0


def test_failed_check_leaves_the_previous_build(spark, data_dir, tmp_path, monkeypatch):
    landed, store = str(tmp_path / "landed"), TableStore(spark, str(tmp_path / "warehouse"))
    land(spark, f"{data_dir}/sf0.001", landed, "2000-01-01", "2024-03-01")
    refresh(store, landed)
    before = {name: store.read(name).count() for name in ("fact_ticket_sales", "dim_date", "dim_flight")}
    land(spark, f"{data_dir}/sf0.001", landed, "2024-03-01", "2030-01-01", ("bookings", "flights"))

    def fail(commit):
        assert commit.read("fact_ticket_sales").count() > before["fact_ticket_sales"]
        raise checks.ConstraintViolation("made to fail")

    with monkeypatch.context() as patch:
        patch.setattr(refreshing, "check_changes", fail)
        for anew in (False, True):
            with pytest.raises(checks.ConstraintViolation):
                refresh(store, landed, anew)
    store.reload()
    assert before == {name: store.read(name).count() for name in before}
    assert refresh(store, landed) and store.read("fact_ticket_sales").count() > before["fact_ticket_sales"]


def test_repeated_batches_are_kept_aside(spark, data_dir, tmp_path):
    landed, store = str(tmp_path / "landed"), TableStore(spark, str(tmp_path / "warehouse"))
    land(spark, f"{data_dir}/sf0.001", landed, "2000-01-01", "2024-03-01")
    refresh(store, landed)
    rows = store.read("fact_ticket_sales").count()
    land(spark, f"{data_dir}/sf0.001", landed, "2024-02-01", "2024-03-01", ("bookings", "passenger_updates"))
    refresh(store, landed)
    assert store.read("fact_ticket_sales").count() == rows
    again = spark.read.parquet(f"{data_dir}/sf0.001/bookings.parquet").where("batch_date >= '2024-02-01' and batch_date < '2024-03-01'")
    assert store.read("bookings_repeated").count() == again.count() > 0


def test_only_the_current_copy_is_left_and_other_folders_stay(spark, tmp_path):
    location = tmp_path / "tables"
    store, other = TableStore(spark, str(location)), location / "t" / "notes"
    for n in (3, 4, 5):
        store.write("t", spark.range(n))
    other.mkdir()
    assert store.remove_replaced("t") == []
    assert store.read("t").count() == 5
    assert sorted(p.name[:7] for p in (location / "t").iterdir()) == ["_log", "notes", "v=00000"]
