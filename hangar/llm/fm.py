"""A text quality classifier: a factorization machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.outliers import count_texts
from hangar.llm.spread import distinct_sample, fold
from hangar.llm.words import U, hash_words

BUCKETS = 1024
RANK = 8
TRAIN_ROWS = 8_000
EPOCHS = 30


def features(texts: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """One row per text: hashed word shares, ratios of the text's structure, and the stored length as metadata."""
    out = np.zeros((len(texts), BUCKETS + 9), np.float32)
    for first, words in hash_words(texts, fold_case=True):
        n = np.diff(words.bounds)
        row = np.repeat(np.arange(len(n)), n)
        counts = np.bincount(row * BUCKETS + (words.hashes % U(BUCKETS)).astype(np.int64), minlength=len(n) * BUCKETS)
        shares = np.sqrt(counts.reshape(len(n), BUCKETS))
        out[first:first + len(n), :BUCKETS] = shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1)
    words, chars, symbols, lines, repeated, upper, stops = np.maximum(count_texts(texts).T, 0).astype(float)
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    stored = np.log1p(np.maximum(n_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))
    out[:, BUCKETS:] = np.stack([
        np.log1p(words) / 10, chars / some / 10, np.minimum(5 * symbols / letters, 1), np.minimum(5 * lines / some, 1),
        repeated / some, upper / letters, np.minimum(5 * stops / letters, 1), stored / 12, np.ones(len(texts))], axis=1)
    return out


@dataclass
class Machine:
    """score = sigmoid(x w + 1/2 sum_f ((x v_f)^2 - x^2 v_f^2)): all pairs of features in linear time."""

    w: np.ndarray
    v: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return x @ self.w + 0.5 * (np.square(x @ self.v) - np.square(x) @ np.square(self.v)).sum(1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 3) -> Machine:
    """Trains with Adam on the log loss, with a light penalty on all weights."""
    rng = np.random.default_rng(seed)
    weights = [np.zeros(x.shape[1], np.float32), rng.normal(0, 0.02, (x.shape[1], RANK)).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = x[order[at:at + 128]]
            machine = Machine(*weights)
            error = ((machine.score(rows) - y[order[at:at + 128]]) / len(rows)).astype(np.float32)
            inner = rows @ weights[1]
            slopes = [rows.T @ error, rows.T @ (error[:, None] * inner) - (np.square(rows).T @ error)[:, None] * weights[1]]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + 1e-5 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * np.square(slope)
                size = 0.02 * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                weights[i] = weights[i] - size * first[i] / (np.sqrt(second[i]) + 1e-8)
    return Machine(*weights)


def train(labelled: DataFrame, seed: int = 3) -> Machine:
    """Fits on rows (text, text_hash, n_chars, label): TRAIN_ROWS different texts at most, in one task."""
    sample = distinct_sample(labelled, TRAIN_ROWS, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = [np.zeros((0, BUCKETS + 9), np.float32)], [np.zeros(0)]
        for batch in batches:
            x.append(features(batch["text"], batch["n_chars"]))
            y.append(batch["label"].to_numpy(zero_copy_only=False).astype(float))
        machine = fit(np.concatenate(x), np.concatenate(y), seed)
        yield pa.RecordBatch.from_pydict({"w": [machine.w.tobytes()], "v": [machine.v.tobytes()]})

    row = sample.select("text", F.col("n_chars").cast("long"), F.col("label").cast("int")).coalesce(1).mapInArrow(
        run, "w binary, v binary").first()
    if row is None:
        return Machine(np.zeros(BUCKETS + 9, np.float32), np.zeros((BUCKETS + 9, RANK), np.float32))
    return Machine(np.frombuffer(row.w, np.float32), np.frombuffer(row.v, np.float32).reshape(-1, RANK))


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """Rows (doc_id, score): the probability that a text is good, from its words, structure and stored length alone."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.w, machine.v))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine(*shared.value)
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.slice(at, 2048)
                scores = machine.score(features(batch["text"], batch["n_chars"])).astype(float)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("n_chars").cast("long")
                       ).mapInArrow(run, "doc_id long, score double")


def classify_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", held_out: int = 0,
                     threshold: float = 0.3) -> DataFrame:
    """Scores every document (doc_id, text, n_chars) for the 0/1 label of `labels` (doc_id, label).

    Returns per row: doc_id, held_out, score, predicted (1 if score >= `threshold`).
    Documents whose crc32(doc_id as text) modulo 5 is `held_out` teach nothing. The
    id, language and source are never inputs. Null and empty texts are scored by
    their lack of words; null labels are ignored; without any labels all scores are 0.5.
    """
    known = labels.where(fold("doc_id", 5) != held_out).select("doc_id", F.col(label).alias("label"))
    machine = train(docs.select("doc_id", "text", "n_chars", F.xxhash64("text").alias("text_hash")).join(known, "doc_id"))
    scored = score_quality(docs, machine)
    return scored.select("doc_id", (fold("doc_id", 5) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
