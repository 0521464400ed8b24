"""hangar: a Spark-native library for building dimensional warehouses.

Raw landed tables (bronze) become surrogate-keyed dimensions, Type 2 histories
and snowflaked hierarchies (silver) and a range-partitioned fact (gold), with
constraint, reconciliation and data-contract checks run as Spark jobs.

Layout:
    functions/   column expressions (date keys, range ids, text typing rules)
    sources/     reading landed tables, typing text feeds, the snapshot store
    operators/   generic DataFrame operators (keys, dimensions, SCD2, facts, checks...)
    plans/       the airline ticket-sales model: specs, warehouse build, named jobs
    streaming/   Structured Streaming jobs over the bookings and passenger feeds
"""

__version__ = "0.1.0"
