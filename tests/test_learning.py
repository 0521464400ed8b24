"""Held-out quality of the no-show model and a backtest of the demand forecast."""

import datetime as dt

from pyspark.sql import functions as F

from hangar.operators.facts import latest_rows
from hangar.operators.forecast import backtest, daily_route_bookings, seasonal_forecast
from hangar.operators.learning import fit_noshow, noshow_features
from hangar.plans import jobs
from hangar.plans.warehouse import Warehouse


def test_noshow_model_is_calibrated_on_held_out_bookings(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    latest = latest_rows(wh.bookings(), "booking_id", "landed_at")
    features = noshow_features(latest, wh.landed("passengers"), wh.landed("flights")).checkpoint(eager=True)
    fitted = fit_noshow(features)
    assert fitted.train_rows > 0 and fitted.test_rows > 0
    # The held-out log loss is no worse than always guessing the training no-show rate.
    assert fitted.test_log_loss is not None and fitted.test_log_loss <= fitted.base_log_loss + 0.005, fitted
    assert fitted.test_auc is not None and 0.0 <= fitted.test_auc <= 1.0


def test_noshow_scores_every_booking_once(spark, sf001):
    out = jobs.noshow_propensity(spark, sf001)
    n_bookings = spark.read.parquet(f"{sf001}/bookings.parquet").select("booking_id").distinct().count()
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("booking_id").alias("d"),
                    F.min("p_noshow").alias("lo"), F.max("p_noshow").alias("hi")).first()
    assert stats.n == stats.d == n_bookings
    assert 0.0 <= stats.lo <= stats.hi <= 1.0


def test_forecast_beats_the_recent_mean_on_held_out_weeks(spark, data_dir):
    wh = Warehouse.open(spark, f"{data_dir}/sf0.1")
    daily = daily_route_bookings(wh.bookings(), wh.landed("flights")).checkpoint(eager=True)
    end = daily.agg(F.max("booking_date")).first()[0]
    errors = backtest(daily, end - dt.timedelta(1))  # the feed's last day gathers late rows
    assert errors["seasonal"] < errors["recent_mean"], errors
    forecast = seasonal_forecast(daily, end)
    assert forecast.count() == 28 * daily.select("origin_airport_code", "dest_airport_code").distinct().count()


def test_an_extreme_day_does_not_move_its_weekday(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(70)]
    rows = [("AAA", r, d, 1000 if d == days[-1] and r == "BBB" else 10) for d in days for r in ("BBB", "CCC")]
    daily = spark.createDataFrame(rows, "origin_airport_code string, dest_airport_code string, booking_date date, bookings long")
    found = seasonal_forecast(daily, days[-1]).groupBy("forecast_date").agg(F.sum("forecast_bookings").alias("n")).collect()
    assert len(found) == 28 and all(abs(r.n - 20) < 1e-6 for r in found)
