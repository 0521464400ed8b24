"""The Type 2 passenger history and everything bound to it, against a plain-Python fold."""

import datetime as dt

import pandas as pd
import pytest

from hangar.plans import jobs
from tests.compare import diff
from tests.history_fold import fold

COLS = ["passenger_sk", "passenger_id", "passenger_name", "home_airport_code", "frequent_flyer_tier", "signup_date",
        "is_current", "effective_from", "effective_to"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    passengers = pd.read_parquet(f"{root}/passengers.parquet")
    updates = pd.read_parquet(f"{root}/passenger_updates.parquet")
    history, summary = fold(passengers, updates)
    return root, history, summary


def _rows(pdf, cols):
    return [tuple(None if pd.isna(v) else v for v in r) for r in pdf[cols].itertuples(index=False)]


def test_history_build_equals_fold(spark, case):
    root, history, _ = case
    got = jobs.passenger_history_build(spark, root).select(*COLS).collect()
    extra, missing = diff(got, _rows(history, COLS))
    assert not extra and not missing, (extra[:3], missing[:3])


def test_change_summary_equals_fold(spark, case):
    root, _, summary = case
    got = jobs.scd2_change_summary(spark, root).collect()
    cols = ["feed_date", "feed_rows", "new_members", "changed", "unchanged", "quarantined"]
    extra, missing = diff(got, _rows(summary, cols))
    assert not extra and not missing
    for r in got:
        assert r.new_members + r.changed + r.unchanged + r.quarantined == r.feed_rows


def test_history_has_no_broken_rules(spark, case):
    assert jobs.check_scd2(spark, case[0]).count() == 0


def test_state_as_of(spark, case):
    root, history, _ = case
    d = dt.date(2024, 7, 15)
    valid = history[(history.effective_from <= d) & (history.effective_to.isna() | (history.effective_to > d))]
    cols = ["passenger_id", "passenger_sk", "passenger_name", "home_airport_code", "frequent_flyer_tier"]
    extra, missing = diff(jobs.passenger_state_as_of(spark, root).collect(), _rows(valid, cols))
    assert not extra and not missing


def test_tier_migration(spark, case):
    root, history, _ = case
    h = history.sort_values(["passenger_id", "effective_from", "passenger_sk"])
    h["prev"] = h.groupby("passenger_id")["frequent_flyer_tier"].shift()
    h["n"] = h.groupby("passenger_id").cumcount()
    t = h[h.n > 0].groupby(["effective_from", "prev", "frequent_flyer_tier"], dropna=False).size().reset_index()
    extra, missing = diff(jobs.tier_migration(spark, root).collect(), _rows(t, list(t.columns)))
    assert not extra and not missing


def _bookings(root):
    return pd.read_parquet(f"{root}/bookings.parquet")


def _expected_fact(root, history, bind):
    b = _bookings(root)
    flights = pd.read_parquet(f"{root}/flights.parquet").sort_values("flight_id")
    flights["flight_sk"] = range(1, len(flights) + 1)
    ok = b.dropna(subset=["fare_amount", "tax_amount", "miles_earned", "fare_class", "booking_status",
                          "passenger_id", "flight_id"])
    ok = ok.merge(flights[["flight_id", "flight_sk"]], on="flight_id")
    ok["passenger_sk"] = [bind(int(p), d) for p, d in zip(ok.passenger_id, ok.booking_date)]
    ok = ok[ok.passenger_sk.notna()]
    return {(int(r.booking_id), int(r.passenger_sk), int(r.flight_sk)) for r in ok.itertuples()}, len(ok)


def test_fact_current_binds_current_version(spark, case):
    root, history, _ = case
    cur = {int(r.passenger_id): int(r.passenger_sk) for r in history[history.is_current].itertuples()}
    want, n = _expected_fact(root, history, lambda p, d: cur.get(p))
    got = jobs.fact_sales_current(spark, root).select("booking_id", "passenger_sk", "flight_sk").collect()
    assert len(got) == n
    assert {tuple(r) for r in got} == want
    ids = sorted(r[0] for r in jobs.fact_sales_current(spark, root).select("fact_ticket_sales_id").collect())
    assert ids == list(range(1, n + 1))


def test_fact_as_of_binds_version_of_booking_date(spark, case):
    root, history, _ = case
    by_member = {}
    for r in history.sort_values(["effective_from", "passenger_sk"]).itertuples():
        by_member.setdefault(int(r.passenger_id), []).append(r)

    def bind(p, d):
        versions = by_member.get(p)
        if not versions:
            return None
        for v in versions:
            if v.effective_from <= d and (pd.isna(v.effective_to) or d < v.effective_to):
                return v.passenger_sk
        return versions[0].passenger_sk if d < versions[0].effective_from else None

    want, n = _expected_fact(root, history, bind)
    got = jobs.fact_sales_as_of(spark, root).select("booking_id", "passenger_sk", "flight_sk").collect()
    assert len(got) == n
    assert {tuple(r) for r in got} == want


def test_additive_measures_totals(spark, case):
    root, history, _ = case
    got = jobs.additive_measures(spark, root).collect()
    fact = jobs.fact_sales_current(spark, root).toPandas()
    assert sum(r.total_fare for r in got) == fact.fare_amount.sum()
    assert sum(r.total_miles for r in got) == fact.miles_earned.sum()
    tiers = {r.frequent_flyer_tier for r in got}
    assert tiers <= set(history.frequent_flyer_tier)


def test_feed_restart_leaves_history_unchanged(spark, case):
    root, history, _ = case
    got = jobs.passenger_feed_restart(spark, root).select(*COLS).collect()
    extra, missing = diff(got, _rows(history, COLS))
    assert not extra and not missing


def test_incremental_append_equals_batch_order(spark, case):
    root, history, _ = case
    got = jobs.incremental_fact_append(spark, root).toPandas()
    assert sorted(got.fact_ticket_sales_id) == list(range(1, len(got) + 1))
    ordered = got.sort_values("fact_ticket_sales_id")
    keys = list(zip(ordered.batch_date, ordered.booking_id))
    assert keys == sorted(keys)
    assert len(got) == jobs.fact_sales_current(spark, root).count()


def test_upsert_keeps_latest_row_per_booking(spark, case):
    root, history, _ = case
    b = _bookings(root).sort_values("landed_at").groupby("booking_id").tail(1)
    cur = set(history[history.is_current].passenger_id.astype(int))
    flights = set(pd.read_parquet(f"{root}/flights.parquet").flight_id)
    ok = b.dropna(subset=["fare_amount", "tax_amount", "miles_earned", "fare_class", "booking_status",
                          "passenger_id", "flight_id"])
    ok = ok[ok.passenger_id.isin(cur) & ok.flight_id.isin(flights)]
    got = jobs.fact_upsert(spark, root).select("booking_id", "booking_status", "batch_date").collect()
    assert {tuple(r) for r in got} == {(int(r.booking_id), r.booking_status, r.batch_date) for r in ok.itertuples()}


def test_tier_tenure_adds_up_per_passenger(spark, case):
    root, history, _ = case
    got = jobs.passenger_tier_tenure(spark, root).toPandas()
    end = pd.read_parquet(f"{root}/passenger_updates.parquet").feed_date.max()
    first = history.groupby("passenger_id").effective_from.min()
    per = got.groupby("passenger_id").days.sum()
    for pid, days in per.items():
        assert days == (end - first[pid]).days
    h = history[history.effective_from <= end].copy()
    h["until"] = [min(t, end) if not pd.isna(t) else end for t in h.effective_to]
    h["d"] = [(u - f).days for u, f in zip(h.until, h.effective_from)]
    want = h.groupby(["passenger_id", "frequent_flyer_tier"]).d.sum().reset_index()
    extra, missing = diff(got.itertuples(index=False), want.itertuples(index=False))
    assert not extra and not missing
