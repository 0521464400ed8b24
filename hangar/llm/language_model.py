"""Scoring texts with a hidden Markov language model.

The states emit symbols. The most frequent words are symbols of their own; the
others are grouped by their last letters, and within a group a word has its share
of the group's count. So the model covers every word of the corpus, while its
own tables stay small. Baum-Welch passes add up expected counts in every partition;
the scaled forward recursion gives the exact likelihood of a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.spread import fold, written
from hangar.llm.words import FOLD, U, Words, hash_words

STATES = 8
HEAD = 65_536
GROUPS = 509
END = HEAD + GROUPS
SYMBOLS = END + 1
SEGMENT = 256
SAMPLE_ROWS = 2_000
PASSES = 2


def _groups(words: Words) -> np.ndarray:
    """The group of each word: its last three bytes, hashed."""
    out = np.zeros(len(words.starts), np.int64)
    for back in (1, 2, 3):
        place = words.ends - back
        inside = place >= words.starts
        out = out * 257 + np.where(inside, FOLD[words.data[np.maximum(place, 0)]] + 1, 0)
    return out % GROUPS


@dataclass
class Model:
    """head: sorted hashes of the frequent words; counts: theirs; tail: log10 of each group's smoothed size."""

    head: np.ndarray
    counts: np.ndarray
    tail: np.ndarray
    share: np.ndarray
    start: np.ndarray | None = None
    move: np.ndarray | None = None
    emit: np.ndarray | None = None

    def symbols(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts with an end after each, and the texts' bounds among them."""
        at = np.minimum(np.searchsorted(self.head, words.hashes), max(len(self.head) - 1, 0))
        known = self.head[at] == words.hashes if len(self.head) else np.zeros(len(at), bool)
        found = np.where(known, at, HEAD + _groups(words))
        return np.insert(found, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))

    def likelihood(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of the probability of each text's symbols, by the forward recursion over all texts side by side."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = bounds[:-1][order], lengths[order]
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right") if len(lengths) else []
        total = np.zeros(len(order))
        state = None
        for t, n in enumerate(active):
            seen = self.emit[symbols[begin[:n] + t]]
            state = (self.start if t == 0 else state[:n] @ self.move) * seen
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.zeros(len(order))
        out[order] = total
        return out

    def expected(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions (symbol by state) over segments of the texts."""
        pieces = -(-np.diff(bounds) // SEGMENT)
        first = np.repeat(bounds[:-1], pieces) + SEGMENT * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(np.repeat(bounds[1:], pieces) - first, SEGMENT)
        place = np.minimum(first[:, None] + np.arange(SEGMENT), len(symbols) - 1)
        inside = np.arange(SEGMENT) < size[:, None]
        seen = np.where(inside[:, :, None], self.emit[symbols[place]], 1).astype(np.float32).transpose(1, 0, 2).copy()
        ahead, scale = np.empty_like(seen), np.empty(seen.shape[:2], np.float32)
        move = self.move.astype(np.float32)
        for t in range(SEGMENT):
            now = (self.start.astype(np.float32) if t == 0 else ahead[t - 1] @ move) * seen[t]
            scale[t] = now.sum(1)
            ahead[t] = now / scale[t][:, None]
        back = np.ones(seen.shape[1:], np.float32)
        moves = np.zeros((STATES, STATES))
        for t in range(SEGMENT - 1, 0, -1):
            later = back * seen[t] / scale[t][:, None]
            moves += (ahead[t - 1] * inside[:, t, None]).T @ later
            ahead[t] *= back
            back = later @ move.T
        ahead[0] *= back
        weight = ahead.transpose(1, 0, 2)[inside]
        at = symbols[place[inside]]
        emitted = np.stack([np.bincount(at, weight[:, k], SYMBOLS) for k in range(STATES)], axis=1)
        return ahead[0][np.isin(first, bounds[:-1])].sum(0), moves * move, emitted

    def updated(self, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
        """The next model; a little of the corpus-wide symbol shares keeps every emission possible."""
        emit = (emitted + 100 * self.share[:, None]) / (emitted.sum(0) + 100)
        return replace(self, start=(start + 1) / (start + 1).sum(), emit=emit,
                       move=(moves + 1) / (moves + 1).sum(1, keepdims=True))


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (hash, group, count) for all distinct words; equal words are added up within a task's batches first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, groups = [np.zeros(0, U)], [np.zeros(0, np.int64)]
            for _, words in hash_words(batch["text"], fold_case=True):
                hashes.append(words.hashes)
                groups.append(_groups(words))
            found, first, count = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.concatenate(groups)[first]),
                                              pa.array(count)], ["hash", "group", "count"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "hash long, group long, count long").groupBy(
        "hash").agg(F.max("group").alias("group"), F.sum("count").alias("count"))


def _first_model(model: Model, sample: list[str | None], seed: int) -> Model:
    """States from clusters of sampled texts by their symbol shares; Baum-Welch goes on from there."""
    rows = []
    for _, words in hash_words(pa.array(sample, pa.string()), fold_case=True):
        symbols, bounds = model.symbols(words)
        rows += [symbols[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    rows = rows or [np.array([END])]
    often = np.argsort(-model.share)[:1000]
    place = np.full(SYMBOLS, -1)
    place[often] = np.arange(len(often))
    x = np.stack([np.sqrt(np.bincount(p[p >= 0], minlength=len(often))) for r in rows for p in [place[r]]])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    centers = x[[np.random.default_rng(seed).integers(len(x))]]
    while len(centers) < STATES:
        centers = np.concatenate([centers, x[[np.argmin((x @ centers.T).max(1))]]])
    for _ in range(10):
        own = (x @ centers.T).argmax(1)
        centers = np.stack([x[own == k].sum(0) if (own == k).any() else centers[k] for k in range(STATES)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    emitted = np.zeros((SYMBOLS, STATES))
    for k in range(STATES):
        mine = [r for r, o in zip(rows, own) if o == k]
        emitted[:, k] = np.bincount(np.concatenate(mine), minlength=SYMBOLS) if mine else 0
    return model.updated(np.ones(STATES), np.eye(STATES) * 1000, emitted)


def train(docs: DataFrame, counts: DataFrame, texts: int, seed: int = 11) -> Model:
    """Fits the model to all of `docs`; only the starting point comes from SAMPLE_ROWS texts."""
    head = written(counts.orderBy(F.desc("count"), "hash").limit(HEAD), "head").toArrow()
    hashes, order = head["hash"].to_numpy().view(U), np.argsort(head["hash"].to_numpy().view(U))
    count, group = head["count"].to_numpy(), head["group"].to_numpy()
    sums = np.zeros((2, GROUPS))
    for r in counts.groupBy("group").agg(F.sum("count").alias("n"), F.count("*").alias("kinds")).collect():
        sums[:, r.group] = r.n, r.kinds
    sums -= np.stack([np.bincount(group, count, GROUPS), np.bincount(group, minlength=GROUPS)])
    share = np.full(SYMBOLS, 0.5)
    share[:len(count)] += count[order]
    share[HEAD:END] += sums[0]
    share[END] += texts
    model = Model(hashes[order], count[order], np.log10(sums[0] + 0.5 * (sums[1] + 1)), share / share.sum())
    sample = docs.select(F.col("text").cast("string")).orderBy(F.xxhash64("text", F.lit(seed))).limit(SAMPLE_ROWS)
    sample = written(sample, "sample")
    model = _first_model(model, [r.text for r in sample.collect()], seed)
    for _ in range(PASSES):
        model = _pass(docs, model)
    return model


def _pass(docs: DataFrame, model: Model) -> Model:
    """One Baum-Welch pass over all texts. Rows past the symbols hold the expected moves and starts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        for batch in batches:
            for _, words in hash_words(batch["text"], fold_case=True):
                start, moves, emitted = shared.value.expected(*shared.value.symbols(words))
                total += np.concatenate([emitted, moves, start[None]])
        some = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(STATES))],
                                         ["symbol", *(f"s{k}" for k in range(STATES))])

    names = [f"s{k}" for k in range(STATES)]
    rows = docs.select(F.col("text").cast("string")).mapInArrow(
        run, "symbol long, " + ", ".join(f"{n} double" for n in names))
    table = rows.groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros((SYMBOLS + STATES + 1, STATES))
    total[table["symbol"].to_numpy()] = np.stack([table[n].to_numpy() for n in names], axis=1)
    return model.updated(total[-1], total[SYMBOLS:-1], total[:SYMBOLS])


def _score(docs: DataFrame, model: Model) -> DataFrame:
    """A row per text (hash null) with what the model's own tables give, and a row per text and rarer word.

    part, row: name the text. n: tokens of the text, or occurrences of the word. known: frequent
    words and the end. base: sum of log10(count + 0.5) of those. score: log10 likelihood without the rarer words' shares.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["part", "row", "doc_id", "hash", "n", "known", "base", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, row = shared.value, TaskContext.get().partitionId(), 0
        logs = np.log10(model.counts + 0.5)
        for batch in batches:
            found, rare = [], []
            for first, words in hash_words(batch["text"], fold_case=True):
                symbols, bounds = model.symbols(words)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                head, tail = symbols < HEAD, (symbols >= HEAD) & (symbols < END)
                n = len(bounds) - 1
                base = np.bincount(text[head], logs[symbols[head]], n)
                lost = np.bincount(text[tail], model.tail[symbols[tail] - HEAD], n)
                found.append((np.diff(bounds), np.bincount(text[head], minlength=n), base, symbols, bounds, lost))
                own = tail[symbols != END]
                rare.append((first + text[tail], words.hashes[own]))
            if not found:
                continue
            sizes = np.concatenate([f[0] for f in found])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            score = model.likelihood(np.concatenate([f[3] for f in found]), ends) - np.concatenate([f[5] for f in found])
            count = len(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part)), pa.array(row + np.arange(count)), batch["doc_id"], pa.nulls(count, pa.int64()),
                 pa.array(sizes), pa.array(np.concatenate([f[1] for f in found])),
                 pa.array(np.concatenate([f[2] for f in found])), pa.array(score)], names)
            at, hashes = (np.concatenate(x) for x in zip(*rare))
            order = np.lexsort((hashes, at))
            at, hashes = at[order], hashes[order]
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (hashes[1:] != hashes[:-1])])[:len(at)])
            times = np.diff(np.append(new, len(at)))
            none = pa.nulls(len(new), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(new), part)), pa.array(row + at[new]), pa.nulls(len(new), pa.int64()),
                 pa.array(hashes[new].view(np.int64)), pa.array(times), pa.nulls(len(new), pa.int64()), none, none], names)
            row += count

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "part long, row long, doc_id long, hash long, n long, known long, base double, score double")


def score_texts(docs: DataFrame, held_out: int = 1) -> DataFrame:
    """log10 likelihood of every text (doc_id, text) under a model of the other folds' texts.

    Returns per row: doc_id, held_out (crc32(doc_id as text) modulo 5 is `held_out`: not learned
    from), n_tokens (words in lower case A-Z and one end), n_known (tokens that the learned texts
    hold), train_tokens, base_score (single words with half a count added) and score (this model).

    A word that was never seen takes half a count in its group. A null or empty text is
    its end alone. Repeated rows are scored one by one. Other columns are not read. Words are told
    apart by 64-bit hashes.
    """
    learned = docs.where(fold("doc_id", 5) != held_out)
    counts = written(count_words(learned), "words")
    texts = learned.count()
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, kinds = total + texts, kinds + (texts > 0)
    model = train(learned, counts, texts)
    rows = written(_score(docs, model), "scores")
    rare = rows.where("hash is not null").select("part", "row", "hash", "n").join(counts.select("hash", "count"), "hash", "left")
    rare = rare.groupBy("part", "row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare"),
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("rare_known"))
    out = rows.where("hash is null").drop("hash").join(rare, ["part", "row"], "left")
    more = F.coalesce("rare", F.lit(0.0))
    base = F.col("base") + more + float(np.log10(texts + 0.5)) - F.col("n") * float(np.log10(total + 0.5 * (kinds + 1)))
    return out.select(
        "doc_id", (fold("doc_id", 5) == held_out).alias("held_out"), F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + more).alias("score"))
