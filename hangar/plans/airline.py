"""The airline ticket-sales model: landed tables, dimensions, fact and contract.

Only this module (and the jobs built on it) knows airline column names; the
operators take them through specs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from hangar.operators.facts import FactSpec
from hangar.specs import Contract, DimensionSpec, Scd2Spec

# Landed (bronze) tables of the airline feed, in load order.
BRONZE_TABLES = ("airports", "aircraft", "passengers", "flights", "bookings", "passenger_updates")

# Booking-date range boundaries of the gold fact: month ends of 2024, RANGE RIGHT.
FACT_BOUNDARIES = [20240131, 20240229, 20240331, 20240430, 20240531, 20240630, 20240731, 20240831,
                   20240930, 20241031, 20241130, 20241231]

INITIAL_PASSENGER_RUN = dt.date(2024, 1, 1)

BOOKING_COLUMNS = ("booking_id", "passenger_id", "flight_id", "booking_date", "travel_date", "fare_class",
                   "fare_amount", "tax_amount", "booking_status", "miles_earned")

BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("fare_class", T.StringType()),
    T.StructField("fare_amount", T.DecimalType(18, 2)),
    T.StructField("tax_amount", T.DecimalType(18, 2)),
    T.StructField("booking_status", T.StringType()),
    T.StructField("miles_earned", T.IntegerType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
])

BOOKINGS_V2_SCHEMA = T.StructType(
    BOOKINGS_SCHEMA.fields[:10] + [T.StructField("promo_code", T.StringType())] + BOOKINGS_SCHEMA.fields[10:])

# Allowed values of the bookings contract, version 1.
FARE_CLASSES = ("Economy", "Premium Economy", "Business", "First")
BOOKING_STATUSES = ("Confirmed", "Cancelled", "NoShow")
# Version 2 announces one more fare class.
FARE_CLASSES_V2 = FARE_CLASSES + ("Ultra Economy",)

BOOKINGS_CONTRACT = Contract(
    name="bookings",
    owner="Revenue & Analytics",
    version=1,
    schema=BOOKINGS_SCHEMA,
    required=BOOKING_COLUMNS,
    max_lengths={"fare_class": 50, "booking_status": 50},
    allowed={"fare_class": FARE_CLASSES, "booking_status": BOOKING_STATUSES},
)
BOOKINGS_CONTRACT_V2 = BOOKINGS_CONTRACT.with_version(
    2, BOOKINGS_V2_SCHEMA, {"fare_class": FARE_CLASSES_V2, "booking_status": BOOKING_STATUSES})

# Columns a fact row needs besides its keys; a null in one refuses the booking.
FACT_MEASURES = ("fare_amount", "tax_amount", "miles_earned", "fare_class", "booking_status")

FACT_COLUMNS = ("fact_ticket_sales_id", "booking_id", "booking_date_key", "travel_date_key", "passenger_sk",
                "flight_sk", "fare_amount", "tax_amount", "miles_earned", "fare_class", "booking_status")

DIM_PASSENGER = DimensionSpec("dim_passenger", ("passenger_id",), "passenger_sk",
                              ("passenger_id", "passenger_name", "home_airport_code", "frequent_flyer_tier",
                               "signup_date"))
DIM_AIRPORT = DimensionSpec("dim_airport", ("airport_code",), "airport_sk",
                            ("airport_code", "airport_name", "city", "country", "region"))
DIM_AIRCRAFT = DimensionSpec("dim_aircraft", ("aircraft_code",), "aircraft_sk",
                             ("aircraft_code", "model", "manufacturer", "seat_capacity"))
DIM_FLIGHT = DimensionSpec("dim_flight", ("flight_id",), "flight_sk",
                           ("flight_id", "flight_number", "origin_airport_code", "dest_airport_code",
                            "aircraft_code", "flight_date"))

PASSENGER_SCD = Scd2Spec(
    key="passenger_id",
    sk="passenger_sk",
    tracked=("home_airport_code", "frequent_flyer_tier"),
    carried=("passenger_name",),
    kept=("signup_date",),
    new_member_defaults=("signup_date",),
)

# Declared keys of the landed tables: (table, key columns).
LANDED_KEYS = (
    ("airports", ("airport_code",)),
    ("aircraft", ("aircraft_code",)),
    ("passengers", ("passenger_id",)),
    ("flights", ("flight_id",)),
    ("bookings", ("booking_id",)),
    ("passenger_updates", ("passenger_id", "feed_date")),
)

# Code columns that point at reference tables without a declared foreign key.
CODE_REFERENCES = (
    ("flights.origin_airport_code", "flights", "origin_airport_code", "airports", "airport_code"),
    ("flights.dest_airport_code", "flights", "dest_airport_code", "airports", "airport_code"),
    ("passengers.home_airport_code", "passengers", "home_airport_code", "airports", "airport_code"),
    ("flights.aircraft_code", "flights", "aircraft_code", "aircraft", "aircraft_code"),
)

# Bookings become fact rows: ids by booking then arrival, two lookups, two date keys.
TICKET_SALES = FactSpec(
    id_col="fact_ticket_sales_id",
    order_by=("booking_id", "landed_at"),
    lookups=(("passenger_id", "passenger_sk", "unknown_passenger"),
             ("flight_id", "flight_sk", "unknown_flight")),
    date_keys=(("booking_date", "booking_date_key"), ("travel_date", "travel_date_key")),
    required=FACT_MEASURES,
    carried=("fare_amount", "tax_amount", "miles_earned", "fare_class", "booking_status"),
)

# The same load bound to the passenger version valid on the booking date.
TICKET_SALES_AS_OF = FactSpec(
    id_col="fact_ticket_sales_id",
    order_by=("booking_id", "landed_at"),
    lookups=((("passenger_id", "_epoch"), "passenger_sk", "unknown_passenger"),
             ("flight_id", "flight_sk", "unknown_flight")),
    date_keys=(("booking_date", "booking_date_key"), ("travel_date", "travel_date_key")),
    required=FACT_MEASURES,
    carried=("fare_amount", "tax_amount", "miles_earned", "fare_class", "booking_status"),
)

# The first monthly passenger extract, applied on its own feed date to the seed.
FIRST_EXTRACT = dt.date(2024, 2, 1)
# The date the passenger state is reconstructed for.
STATE_AS_OF = dt.date(2024, 7, 15)

# Text columns of the agency CSV feed: (column, declared type, max length of text).
BOOKING_TEXT_FIELDS = (
    ("booking_id", "bigint", None),
    ("passenger_id", "bigint", None),
    ("flight_id", "bigint", None),
    ("booking_date", "date", None),
    ("travel_date", "date", None),
    ("fare_class", "string", 50),
    ("fare_amount", "decimal(18,2)", None),
    ("tax_amount", "decimal(18,2)", None),
    ("booking_status", "string", 50),
    ("miles_earned", "int", None),
)

# A booking arriving more than this many days after its booking date is late for the stream totals.
STREAM_LATE_DAYS = 7
