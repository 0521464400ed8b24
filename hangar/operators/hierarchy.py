"""Snowflaked hierarchies: normalize a flat table into levels linked by keys.

Each level is the distinct set of its natural key (plus attributes) and points at
its parent's surrogate key. Names compare exactly, so a city name used in two
countries stays two cities. Levels are built top-down because each needs its
parent's keys; every level is deduplicated with a partial aggregate before it
joins, so the joins see one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.checks import ConstraintViolation, require_unique
from hangar.operators.joins import lookup_join
from hangar.operators.keys import assign_keys


def dim_country(airports: DataFrame) -> DataFrame:
    """Distinct (country, region); a country listed with two regions fails."""
    pairs = airports.select(F.col("country").alias("country_name"), "region").distinct()
    try:
        rows = require_unique(pairs, ["country_name"], "dim_country")
    except ConstraintViolation as exc:
        raise ConstraintViolation(f"a country belongs to two regions: {exc}") from exc
    return assign_keys(pairs, ["country_name"], "country_sk", rows=rows).select("country_sk", "country_name",
                                                                                 "region")


def dim_city(airports: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct (city, country key), keys by city name then country key."""
    cities = airports.select(F.col("city").alias("city_name"), F.col("country").alias("country_name")).distinct()
    linked = lookup_join(cities, country.select("country_name", "country_sk"), "country_name", "inner")
    return (assign_keys(linked.select("city_name", "country_sk"), ["city_name", "country_sk"], "city_sk")
            .select("city_sk", "city_name", "country_sk"))


def dim_airport_snowflake(airports: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct (code, name, city key); the city is matched on its name and its country."""
    city_keys = (lookup_join(city, country.select("country_sk", "country_name"), "country_sk", "inner")
                 .select("city_name", "country_name", "city_sk"))
    rows = airports.select("airport_code", "airport_name", F.col("city").alias("city_name"),
                           F.col("country").alias("country_name")).distinct()
    linked = lookup_join(rows, city_keys, ["city_name", "country_name"], "inner")
    out = linked.select("airport_code", "airport_name", "city_sk")
    rows = require_unique(out, ["airport_code"], "dim_airport_snowflake")
    return assign_keys(out, ["airport_code"], "airport_sk", rows=rows).select("airport_sk", "airport_code",
                                                                              "airport_name", "city_sk")


def resolve_geography(airport: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Flatten airports back through city and country to one row per airport."""
    up = lookup_join(airport, city, "city_sk", "inner")
    up = lookup_join(up, country, "country_sk", "inner")
    return up.select("airport_code", "airport_name", "city_name", "country_name", "region")
