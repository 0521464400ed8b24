"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before
left. `run` writes each stage's result as Parquet below the session's shared folder
and reads it again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import line_dedup, mixing, near_dedup, outliers, packing
from hangar.llm.spread import written


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return outliers.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred before; those of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(line_dedup.WORD))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, by the shingles of two words that `near_duplicate_documents` uses."""
    return near_dedup.drop_near_duplicates(docs, width=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or dropped so that the sources have their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, laid into sequences of 4,096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicates", near_duplicates),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a landed folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
