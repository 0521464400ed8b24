"""Structured Streaming jobs over the landed bookings and passenger feeds.

Each job takes a streaming DataFrame (for example ``spark.readStream`` over a
landing folder), writes its outputs under ``location`` and keeps its progress in
``checkpoint``, so a stopped job restarts where it left off. Outputs written from
``foreachBatch`` are keyed by the micro-batch id and overwritten on a replay,
which makes them exactly-once.
"""
