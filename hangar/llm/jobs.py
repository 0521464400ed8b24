"""The corpus operators bound to the tables of a landed folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import (fm, html_text, language_model, line_dedup, merges, mixing, near_dedup, outliers, packing, periodic,
                        toxicity, vectors, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2, 1 and share 150 % of all words."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.assign_copies(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document or line holds."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose sets of two-word shingles overlap by 80 % or more."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), width=2, percent=80)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece with a checksum of its ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, root, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether fixed limits and robust outlier detection keep it."""
    found = outliers.quality_verdicts(_table(spark, root, "documents"))
    return found.select("doc_id", *outliers.COUNTS[:5], "base_failed", "kept", "distance", "lang", "source")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.9 or more."""
    return vectors.similar_vectors(_table(spark, root, "embeddings"), least=0.9)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every landed web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.classify_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return fm.classify_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The likelihood of every document under a hidden Markov model of the corpus, beside a word-frequency baseline."""
    return language_model.score_texts(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings along the eight leading components of their covariance, in standard deviations.

    Components are first made whole numbers (1,024 to the unit, from 100,000), so that sums over any number of rows are exact.
    """
    x = whitening.fixed_point(F.col("embedding"), scale=1024, offset=100_000)
    return whitening.whiten(_table(spark, root, "embeddings").select("vec_id", x.alias("x")), components=8)


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text that decoding them gives."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return merges.encode_texts(_table(spark, root, "documents"), file, decoded=True).select(
        "doc_id", "n_tokens", F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of 24 words and three periods or more in documents, as digests."""
    return periodic.run_digests(periodic.periodic_runs(docs, least=24, repeats=3))
