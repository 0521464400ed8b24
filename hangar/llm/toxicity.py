"""Toxicity by a weighted lexicon that is learned from labels and matched by Aho-Corasick.

Texts are folded first: look-alike letters of other scripts, digits and signs
that stand for letters, case. An entry is a word or the beginning of a word.
Entries inside an exception phrase don't count.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.spread import distinct_sample, fold, written

TRAIN_ROWS = 20_000
LEAST_DOCS = 4
STEM = 5

#: Cyrillic and Greek letters that look like Latin ones, and the Latin letters they stand for.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝαβεικνορτυχ", "abekmhopctyxijsdqwabeikvoptux"))
#: Digits and signs that stand for letters inside words.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))
INSIDE = re.compile(r"[0134578@$!|](?=[^\W\d_])|(?<=[^\W\d_])[0134578]")
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
APART = re.compile(r"[\W_]+")
FOLDED = str.maketrans(LOOKALIKES)


def fold_text(text: str | None) -> str:
    """Lower-case words between single spaces, with look-alikes and substitutes folded; " " if there are none."""
    text = (text or "").lower()
    if not text.isascii():
        text = INVISIBLE.sub("", unicodedata.normalize("NFKC", text)).translate(FOLDED)
    for _ in range(2):
        text = INSIDE.sub(lambda m: SUBSTITUTES.get(m[0], "i"), text)
    return f" {APART.sub(' ', text).strip()} "


def _candidates(text: str) -> set[str]:
    """Whole words and, for longer words, their beginnings."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(STEM, min(len(w), STEM + 3))}


class Lexicon:
    """Weighted entries and exception phrases in one automaton, with the weights that turn matches into a score."""

    def __init__(self, entries: dict[str, float], exceptions: Iterable[str] = (), calibration=(-4.0, 2.0, 1.0)):
        import ahocorasick

        self.entries, self.exceptions, self.calibration = entries, list(exceptions), calibration
        self.automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        for entry, weight in entries.items():
            if entry not in self.exceptions:
                self.automaton.add_word(entry, (len(entry), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """Places (start, end, weight) in a folded text: the longest entry at each start, outside exception phrases."""
        if not len(self.automaton):
            return []
        found, spared = {}, []
        for end, (length, weight) in self.automaton.iter(text):
            start = end - length + 1
            if weight:
                found[start] = (end, weight)
            else:
                spared.append((start, end))
        # One sweep: a match lies in a phrase if one that starts no later reaches as far.
        spared.sort()
        left, reach, at = [], -1, 0
        for start in sorted(found):
            while at < len(spared) and spared[at][0] <= start:
                reach, at = max(reach, spared[at][1]), at + 1
            if found[start][0] > reach:
                left.append((start, *found[start]))
        return left

    def inputs(self, text: str) -> list[float]:
        """The sum of matched weights, and the same for each hundred words."""
        total = sum(w for _, _, w in self.matches(text))
        return [1.0, np.log1p(total), np.log1p(100 * total / max(text.count(" ") - 1, 1))]

    def score(self, text: str | None) -> float:
        z = float(np.dot(self.inputs(fold_text(text)), self.calibration))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _entries(counts: Iterable, toxic: int, clean: int) -> dict[str, float]:
    """Entries by log odds of occurring in toxic and clean documents; a longer one only if it says more than its beginning."""
    odds = {c.term: np.log((c.toxic + 0.5) / (toxic + 1)) - np.log((c.clean + 0.5) / (clean + 1)) for c in counts}
    kept: dict[str, float] = {}
    for term in sorted(odds, key=lambda t: (len(t), t)):
        beginnings = range(STEM + 1, min(len(term), STEM + 4))
        if not any(kept.get(term[:n], -1) >= odds[term] - 1 for n in beginnings):
            kept[term] = float(odds[term])
    return kept


def _calibrate(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w.tolist()


def _phrases(lexicon: Lexicon, text: str) -> set[str]:
    """Each matched word with its left and with its right neighbour."""
    out = set()
    for start, _, _ in lexicon.matches(text):
        stop = text.index(" ", start + 1)
        before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
        out |= {text[before:stop + 1]} if before >= 0 else set()
        out |= {text[start:after + 1]} if after >= 0 else set()
    return out


def _count_terms(sample: DataFrame, terms: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """How many clean and how many toxic texts hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sides = terms(), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                sides[1 if label else 0].update(held(fold_text(text)))
        names = list(sides[0] | sides[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([side[t] for t in names], pa.int64()) for side in sides)], ["term", "clean", "toxic"])

    return sample.mapInArrow(run, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_lexicon(labelled: DataFrame, seed: int = 3) -> Lexicon:
    """Learns entries, exception phrases and calibration from rows (text, text_hash, label), from TRAIN_ROWS different texts at most.

    A term becomes an entry if LEAST_DOCS toxic documents hold it and it is at least
    20 times as frequent there as in clean ones. A phrase of a matched word and a neighbour
    that LEAST_DOCS clean documents and no toxic one hold is an exception. None is left out:
    only the sample bounds the lexicon.
    """
    sample = distinct_sample(labelled, TRAIN_ROWS, seed)
    sample = written(sample.select(F.col("text").cast("string"), F.col("label").cast("int")).repartition(
        max(2, labelled.sparkSession.sparkContext.defaultParallelism)), "labelled")
    sizes = {r.toxic: r["count"] for r in sample.groupBy((F.col("label") != 0).alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    terms = _count_terms(sample, lambda: _candidates).where((F.col("toxic") >= LEAST_DOCS) & (ratio >= 20))
    entries = _entries(terms.collect(), toxic, clean)

    def neighbours() -> Callable[[str], set[str]]:
        return partial(_phrases, Lexicon(entries))

    spared = _count_terms(sample, neighbours).where((F.col("clean") >= LEAST_DOCS) & (F.col("toxic") == 0))
    exceptions = [r.term for r in spared.select("term").collect()]

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(entries, exceptions)
        for batch in batches:
            found = [lexicon.inputs(fold_text(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch["label"]], ["x", "y"])

    rows = sample.mapInArrow(inputs, "x array<double>, y int").collect()
    if not toxic or not clean:
        return Lexicon(entries, exceptions)
    return Lexicon(entries, exceptions, _calibrate(np.array([r.x for r in rows]), np.array([r.y != 0 for r in rows], float)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rows (doc_id, score): the probability that a text is toxic, from its lexicon matches and its length."""
    parts = lexicon.entries, lexicon.exceptions, lexicon.calibration

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*parts)
        for batch in batches:
            scores = [lexicon.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def classify_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", held_out: int = 0) -> DataFrame:
    """Scores every document (doc_id, text) for the 0/1 label of `labels` (doc_id, label).

    Returns per row: doc_id, held_out, score, predicted (1 if score >= 0.5). Documents whose
    crc32(doc_id as text) modulo 5 is `held_out` teach nothing; ids and other columns are
    never inputs. A null or empty text has no match and so the lowest score. Null labels
    are ignored; without labels the lexicon is empty and nothing is toxic. Repeated rows are
    scored each, and alike. The time for a text grows with its length, however many matches it holds.
    """
    known = labels.where(fold("doc_id", 5) != held_out).select("doc_id", F.col(label).alias("label"))
    lexicon = learn_lexicon(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(known, "doc_id"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", (fold("doc_id", 5) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
