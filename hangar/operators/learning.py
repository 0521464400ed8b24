"""No-show propensity: a logistic regression learned from delivered bookings.

Each booking counts once, by its latest delivered state. A booking whose travel
date has passed by the end of the feed has an outcome: it ended as a no-show or
it did not (confirmed). Cancelled bookings never travel and are not outcomes.
Status and class text is normalised for learning only (case and spaces), so
'No Show' and 'NOSHOW' are the same outcome. Features are built with DataFrame
expressions and joins; the model is Spark ML's distributed logistic regression,
fitted on a deterministic 80% of the outcome bookings (by booking id hash) and
evaluated on the other 20%. Every booking is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.joins import lookup_join


# What the features take from a booking.
BOOKING_COLUMNS = ("booking_id", "passenger_id", "flight_id", "booking_date", "travel_date", "fare_class", "fare_amount",
                   "booking_status", "batch_date", "landed_at")


def _norm(c: str):
    return F.upper(F.regexp_replace(F.col(c), r"\s+", ""))


def noshow_features(latest: DataFrame, passengers: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per booking: outcome label (null when unknown) and model features."""
    feed_end = latest.agg(F.max("batch_date")).first()[0]  # one date: the end of the feed
    # Kept, as a lookup first counts these rows and then joins them.
    per_passenger = latest.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("passenger_bookings")).checkpoint(eager=True)
    per_flight = latest.groupBy("flight_id").agg(F.count(F.lit(1)).alias("flight_bookings")).checkpoint(eager=True)
    b = latest.withColumn("_end", F.lit(feed_end).cast("date"))
    b = lookup_join(b, per_passenger, "passenger_id", "left", feed=latest)
    b = lookup_join(b, per_flight, "flight_id", "left", feed=latest)
    b = lookup_join(b, passengers.select("passenger_id", "frequent_flyer_tier"), "passenger_id", "left", feed=latest)
    b = lookup_join(b, flights.select("flight_id", "origin_airport_code"), "flight_id", "left", feed=latest)
    status = _norm("booking_status")
    label = (F.when(F.col("travel_date") > F.col("_end"), None)
             .when(status == "NOSHOW", 1.0).when(status == "CONFIRMED", 0.0))
    return b.select(
        "booking_id",
        label.alias("label"),
        F.coalesce(_norm("fare_class"), F.lit("UNKNOWN")).alias("fare_class_n"),
        F.coalesce(_norm("frequent_flyer_tier"), F.lit("UNKNOWN")).alias("tier_n"),
        F.datediff("travel_date", "booking_date").cast("double").alias("lead_days"),
        F.log1p(F.greatest(F.coalesce(F.col("fare_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_fare"),
        F.log1p(F.coalesce("passenger_bookings", F.lit(0)).cast("double")).alias("log_passenger_bookings"),
        F.log1p(F.coalesce("flight_bookings", F.lit(0)).cast("double")).alias("log_flight_bookings"),
        F.dayofweek("travel_date").cast("string").alias("travel_dow"),
        (F.abs(F.xxhash64("booking_id")) % 10 < 8).alias("in_training"),
    )


@dataclass
class NoShowModel:
    model: PipelineModel
    test_auc: float | None
    train_rows: int
    test_rows: int
    test_log_loss: float | None = None
    base_log_loss: float | None = None   # a constant guess at the training no-show rate


def fit_noshow(features: DataFrame, max_iter: int = 50) -> NoShowModel | None:
    """A logistic regression on the rows with a known outcome; None if there are none to learn from."""
    cats = ["fare_class_n", "tier_n", "travel_dow"]
    nums = ["lead_days", "log_fare", "log_passenger_bookings", "log_flight_bookings"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats] + nums, outputCol="features",
                              handleInvalid="keep"),
              LogisticRegression(maxIter=max_iter, regParam=0.01, labelCol="label")]
    labelled = features.where(F.col("label").isNotNull())
    train = labelled.where("in_training")
    test = labelled.where(~F.col("in_training"))
    # One pass for the sizes of both parts, their outcomes and the no-show rate.
    parts = {r.in_training: r for r in labelled.groupBy("in_training").agg(
        F.count("label").alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi"), F.avg("label").alias("rate")).collect()}
    if True not in parts:
        return None
    model = Pipeline(stages=stages).fit(train)
    n_test = parts[False].n if False in parts else 0
    auc = loss = base = None
    if n_test and parts[False].lo < parts[False].hi:
        scored = model.transform(test).withColumn("_p", vector_to_array("probability")[1])
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
        rate = parts[True].rate
        eps = 1e-12

        def log_loss(p):
            p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
            return -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))

        r = scored.agg(F.avg(log_loss(F.col("_p"))).alias("m"), F.avg(log_loss(F.lit(rate))).alias("b")).first()
        loss, base = r["m"], r["b"]
    return NoShowModel(model, auc, parts[True].n, n_test, loss, base)


def score_noshow(fitted: NoShowModel | None, features: DataFrame) -> DataFrame:
    """Every booking's no-show probability (null without a model), its outcome and its part in the fit."""
    probability = vector_to_array("probability")[1] if fitted else F.lit(None).cast("double")
    scored = fitted.model.transform(features) if fitted else features
    split = (F.when(F.col("label").isNull(), F.lit("unknown"))
             .when(F.col("in_training"), F.lit("train")).otherwise(F.lit("test")))
    return scored.select("booking_id", probability.alias("p_noshow"),
                         F.col("label").cast("int").alias("noshow"), split.alias("split"))
