"""Quality rules: fixed limits, then robust multivariate outliers among text statistics.

For every language and source, the minimum-covariance-determinant estimate finds
the most concentrated half of the documents. Documents far from it by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.llm.spread import join_checked, written
from hangar.llm.words import hash_words, shingles

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stops"]
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
STOPS = np.zeros(256, bool)
STOPS[list(b".,;:!?")] = True
GROUP = ["lang", "source"]
FEATURES = ["x0", "x1", "x2", "x3", "x4", "x5"]
#: Least standard deviation of each feature: groups in which a statistic is constant don't reject a slight change.
FLOOR = [0.12, 0.04, 0.04, 0.05, 0.04, 0.06]
STEPS = 4
#: How many documents the estimate of its language adds to a source's own.
LANGUAGE_WEIGHT = 100


def count_texts(texts: pa.Array) -> np.ndarray:
    """The counts named in COUNTS, one row per text; a null text has none of anything."""
    counts: list[list[int]] = []
    for _, words in hash_words(texts, fold_case=False):
        data = words.data
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        sums = [np.concatenate([[0], np.cumsum(t[data])])[words.text_bounds] for t in (SYMBOLS, UPPER, STOPS)]
        raw = data.tobytes()
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            lines = [x for x in raw[words.text_bounds[i]:words.text_bounds[i + 1]].split(b"\n") if x.strip()]
            chars = int((letters[words.ends[a:b]] - letters[words.starts[a:b]]).sum())
            symbols, upper, stops = (int(s[i + 1] - s[i]) for s in sums)
            counts.append([int(b - a), chars, symbols, len(lines) - len(set(lines)),
                           _repeated(words.hashes[a:b]), upper, stops])
    return np.array(counts, np.int64).reshape(-1, len(COUNTS))


def row_hash() -> Column:
    """A hash of all that a document is judged by; tells rows of one doc_id apart."""
    return F.xxhash64(*(F.col(c).cast("string") for c in ("text", "lang", "source")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, lang, source, row_hash) with the counts named in COUNTS."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "lang", "source", "row_hash")),
                                              *(pa.array(c) for c in count_texts(batch["text"]).T)],
                                             ["doc_id", "lang", "source", "row_hash", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                       F.col("text").cast("string"), row_hash().alias("row_hash")).mapInArrow(
        run, "doc_id long, lang string, source string, row_hash long, " + ", ".join(f"{c} long" for c in COUNTS))


def _repeated(hashes: np.ndarray) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    grams = shingles(hashes, 3)
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    covered = np.zeros(len(hashes) + 2, bool)
    at = np.concatenate([order[same], order[same + 1]])
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def _features() -> dict:
    """Bounded, roughly symmetric transforms of the counts, none of which depends on a text's length."""
    words, letters = F.col("n_words"), F.greatest(F.col("word_chars"), F.lit(1))
    return {"x0": F.log(letters / words), "x1": F.asinh(10 * F.col("n_symbols") / letters) / 3,
            "x2": F.sqrt(F.col("n_dup_lines") / words), "x3": F.col("n_repeat_words") / words,
            "x4": F.asinh(10 * F.col("n_upper") / letters) / 10, "x5": F.asinh(10 * F.col("n_stops") / letters) / 10}


def _chi_square(dimensions: int, z: float) -> float:
    """The chi-square quantile at the normal quantile z (Wilson-Hilferty)."""
    k = 2 / (9 * dimensions)
    return dimensions * (1 - k + z * k ** 0.5) ** 3


def _distance(center: str = "center", inverse: str = "inverse"):
    d = len(FEATURES)
    apart = [F.col(x) - F.col(center)[i] for i, x in enumerate(FEATURES)]
    return sum((apart[i] * apart[j] * F.col(inverse)[i * d + j] * (1 if i == j else 2)
                for i in range(d) for j in range(i, d)), F.lit(0.0))


def _towards_language(groups: DataFrame, column: str, size: int) -> DataFrame:
    """Averages an array of each source (n documents) with that of its language, which counts as LANGUAGE_WEIGHT documents."""
    total = [F.sum(F.col("n") * F.col(column)[i]) / F.sum("n") for i in range(size)]
    both = join_checked(groups, groups.groupBy("lang").agg(F.array(*total).alias("whole")), ["lang"])
    weight = F.col("n") + LANGUAGE_WEIGHT
    blended = F.zip_with(column, "whole", lambda own, whole: (own * F.col("n") + whole * LANGUAGE_WEIGHT) / weight)
    return both.withColumn(column, blended).drop("whole", "n")


def _moments(rows: DataFrame) -> DataFrame:
    """Center and inverse covariance for each source from sums that are added up before the shuffle."""
    d = len(FEATURES)
    sums = [F.avg(x) for x in FEATURES] + [F.avg(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in range(d) for j in range(d)]
    table = rows.groupBy(*GROUP).agg(F.count("*").alias("n"), F.array(*sums).alias("m"))
    table = _towards_language(written(table, "sums"), "m", len(sums))
    least = np.diag(np.square(FLOOR))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            m = np.stack(batch.pop("m").to_numpy()) if len(batch) else np.zeros((0, d + d * d))
            center = m[:, :d]
            spread = m[:, d:].reshape(-1, d, d) - center[:, :, None] * center[:, None, :]
            inverse = np.linalg.inv(spread * 1.5 + least)
            yield batch.assign(center=list(center), inverse=list(inverse.reshape(-1, d * d)))

    return written(table.mapInPandas(invert, "lang string, source string, center array<double>, inverse array<double>"), "moments")


def flag_outliers(stats: DataFrame, z: float = 6.0) -> DataFrame:
    """Adds `distance` (squared, robust) and `outlier` to rows with FEATURES, lang and source.

    The estimate starts from each group's medians and repeats concentration steps:
    take the half of the group nearest to the last center, and estimate anew from
    it. Every step reads all rows; groups are only ever seen as sums and quantile
    summaries, so a group of any size is fine. Too few rows cannot tell outliers from
    spread, so a source's center and covariance are averaged with its language's, which
    counts as LANGUAGE_WEIGHT documents: the more a source holds, the more it is judged by
    its own. FLOOR keeps constant statistics from making the covariance singular, and
    widens what is tolerated.
    """
    rows, d = written(stats, "statistics"), len(FEATURES)
    middle = rows.groupBy(*GROUP).agg(F.count("*").alias("n"), F.array(*[F.percentile_approx(x, 0.5, 1000) for x in FEATURES]).alias("center"))
    middle = _towards_language(written(middle, "medians"), "center", d)
    even = [1 / f ** 2 if i == j else 0.0 for i, f in enumerate(FLOOR) for j in range(d)]
    model = written(middle.withColumn("inverse", F.array(*[F.lit(x) for x in even])), "moments")
    for _ in range(STEPS):
        near = join_checked(rows, model, GROUP).withColumn("distance", _distance())
        half = written(near.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("half")), "halves")
        model = _moments(join_checked(near, half, GROUP).where("distance <= half"))
    out = join_checked(rows, model, GROUP).withColumn("distance", _distance())
    return out.withColumn("outlier", F.col("distance") > _chi_square(d, z)).drop("center", "inverse")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, row_hash, COUNTS, distance, base_failed, kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated
    three-word windows. The others are kept unless they are outliers of their
    language and source. Null, empty and short texts fail; null languages and sources
    are groups of their own; repeated rows are judged alike. Other columns are not read.
    """
    stats = written(text_statistics(docs), "counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    judged = flag_outliers(stats.where("not base_failed").withColumns(_features()))
    columns = ["doc_id", "lang", "source", "row_hash", *COUNTS, "base_failed"]
    passed = judged.select(*columns, "distance", (~F.col("outlier")).alias("kept"))
    return stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"),
                                             F.lit(False).alias("kept")).union(passed)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the quality rules keep, each by its own verdict, also where doc_ids are null or shared."""
    good = quality_verdicts(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("row_hash").alias("__hash")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (row_hash() == F.col("__hash"))
    return docs.join(good, same, "left_semi")
