"""Idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replayed batch's rows."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Every written micro-batch of a sink (empty, with ``schema_ddl``, before the first batch)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if schema_ddl and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema_ddl + ", batch_id bigint")
        raise


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark) -> None:
    """Keep large streaming state in RocksDB (off the JVM heap) unless the session chose a provider.

    Applies to queries started afterwards with a new checkpoint; an existing
    checkpoint keeps the provider it was written with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(key, ROCKSDB_STATE)
