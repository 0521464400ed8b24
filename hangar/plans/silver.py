"""The silver layer's conformed bookings: labels and codes in their reference spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.conforming import conform_code, conform_label, without_spelling
from hangar.operators.joins import lookup_join
from hangar.plans import airline as A
from hangar.sources.store import TableStore

CONFORMED, UNKNOWN = "silver_bookings", "values_without_spelling"


def conform_bookings(store: TableStore, bookings: DataFrame, flights: DataFrame, airports: DataFrame,
                     aircraft: DataFrame) -> DataFrame:
    """Writes every booking with conformed labels and its flight's conformed codes, and the values that conform to nothing.

    Codes are looked up once for each flight, not for each booking.
    """
    codes = {"origin_airport_code": (airports, "airport_code"), "dest_airport_code": (airports, "airport_code"),
             "aircraft_code": (aircraft, "aircraft_code")}
    coded = flights.select("flight_id", *codes)
    for column, (reference, key) in codes.items():
        coded = conform_code(coded, column, reference, key, f"conformed_{column}")
    labels = A.BOOKINGS_CONTRACT.allowed
    labelled = bookings.select("booking_id", "landed_at", "flight_id", *labels, *[
        conform_label(column, allowed).alias(f"conformed_{column}") for column, allowed in labels.items()])
    routes = coded.select("flight_id", *[f"conformed_{c}" for c in codes])
    rows = lookup_join(labelled, routes, "flight_id", "left", dim_rows=flights.count())

    commit = store.begin()
    commit.write(CONFORMED, rows.select("booking_id", "landed_at", *[
        F.col(f"conformed_{c}").alias(c) for c in (*labels, *codes)]))
    commit.write(UNKNOWN, without_spelling(labelled, {c: f"conformed_{c}" for c in labels}).unionByName(
        without_spelling(coded, {c: f"conformed_{c}" for c in codes})))
    commit.publish()
    return store.read(CONFORMED)
