"""Runs of words that repeat with a period, found while reading each text once.

For each word, its earlier occurrences give the lags at which the text repeats itself; a
lag's match grows by one with every word that keeps to it, and when it ends, a long enough
match is a run. To follow few lags only, an occurrence counts if the words before it agree
as well: of a run whose period is at most w words, w words in a row recur first at exactly
that lag. So for w = 16, 32, 64 ... one lag at a time is active, and the work is linear in
the text for each of these widths, even for texts that are one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.words import U, Words, hash_words, mix, shingles

RESULT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _lags(windows: np.ndarray, text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words ago each window of words began last in the same text (0 if never), and whether it occurs there more than once."""
    order = np.lexsort((place, windows, text))
    before, after = order[:-1], order[1:]
    same = (windows[after] == windows[before]) & (text[after] == text[before])
    lags = np.zeros(len(windows), np.int64)
    lags[after[same]] = (place[after] - place[before])[same]
    several = np.zeros(len(windows), bool)
    several[after[same]] = several[before[same]] = True
    return lags, several


def _follow(places: np.ndarray, lags: np.ndarray, width: int, least: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Follows the active lag word by word; gives (start, length, period) when a long enough match ends."""
    lag = begin = last = -1
    for place, now in zip([*places.tolist(), -1], [*lags.tolist(), 0]):
        if now == lag and place == last + 1:
            last = place
            continue
        length = last + width - begin + lag
        if lag > 0 and length >= max(least, repeats * lag):
            yield begin - lag, length, lag
        lag, begin, last = now, place, place


def find_runs(words: Words, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of `least` words and `repeats` periods or more within the texts of `words`, by start."""
    # Of a run, at least this many words in a row are equal to those one period earlier.
    width = min(max(least - q, (repeats - 1) * q) for q in range(1, least + 1))
    windows = shingles(words.hashes, width)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    ends = words.bounds[1:][text]
    place = np.flatnonzero(np.arange(len(text)) + width <= ends)
    found, shortest = [], 1
    while len(place):
        lags, several = _lags(windows[place], text[place], place)
        some = (lags >= shortest) & (lags <= width)
        found += _follow(place[some], lags[some], width, least, repeats)
        # A window of twice the width occurs twice only where its first half does.
        place = place[several & (place + 2 * width <= ends[place])]
        doubled = np.zeros_like(windows)
        doubled[place] = mix(windows[place] * U(0x9E3779B97F4A7C15) + windows[place + width])
        windows, shortest, width = doubled, width + 1, 2 * width
    return sorted((start, period, length) for start, length, period in found)


def periodic_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """Finds the periodic runs of each text (doc_id, text) and collapses them to their first period.

    Words are what white space (space, tab to carriage return) separates, compared exactly and
    numbered from 0. A run is a stretch of words with a smallest period q, `least` words and
    `repeats` (3 or more) times q long or longer, which neither neighbouring word continues.

    Returns per row: doc_id, runs (start, length and period of each, by start, then period) and
    collapsed (the text without the words that a run holds after its first q, joined by
    single spaces). A null, empty or blank text has no runs and collapses to an empty text. Every
    row is judged by itself, repeated ones and those with a null doc_id too, and in its whole
    length. Other columns are not read.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_words(batch["text"], fold_case=False):
                yield collapsed(batch["doc_id"].slice(first, len(words.bounds) - 1), words)

    def collapsed(ids: pa.Array, words: Words) -> pa.RecordBatch:
        found = find_runs(words, least, repeats)
        owner = np.searchsorted(words.bounds, [start for start, _, _ in found], "right") - 1
        dropped = np.zeros(len(words.hashes), bool)
        for start, period, length in found:
            dropped[start + period:start + length] = True
        raw, texts, touched = words.data.tobytes(), [], set(owner.tolist())
        for i, (a, b) in enumerate(zip(words.text_bounds[:-1], words.text_bounds[1:])):
            kept = raw[a:b].split()
            if i in touched:
                kept = list(compress(kept, ~dropped[words.bounds[i]:words.bounds[i + 1]]))
            texts.append(b" ".join(kept))
        begin = words.bounds[owner] if found else []
        runs = pa.array([(start - a, length, period) for (start, period, length), a in zip(found, begin)], RUN)
        cuts = pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)), pa.int32())
        return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(cuts, runs), pa.array(texts, pa.binary()).cast(pa.string())],
                                          ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RESULT)


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each of `periodic_runs`: the number of runs, the one with most periods, and checksums of runs and collapsed text."""
    most = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, r: F.when(
        best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
