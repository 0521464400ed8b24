"""Packing tokenized documents into training sequences with an even mixture of sources.

Deficit round-robin over source queues: in every turn (one sequence)
each source earns tokens in proportion to its target share, and spends them on
the next documents of its queue, the last of which may go on in a later turn. What it has not spent is carried on, also
from one part of the corpus to the next: the parts are dealt at random, their token
counts are summed beforehand, and so every part knows the balance its predecessors leave.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.spread import written
from hangar.llm.words import Words, hash_words

PART_TOKENS = 1 << 22
LEAST_SLICE = 512
HELD_WORDS = 3_000_000


def _width(tokenizer_file: str) -> int:
    """Bytes that an id of this tokenizer needs while its texts are moved about."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


class WordIds:
    """The token ids of the words met so far, sorted by the words' hashes; forgotten when they are more than HELD_WORDS."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encodes words that are not held yet; one call for many words costs far less than one for each."""
        ids, size = [self.ids], []
        for i in range(0, len(words), 8192):
            some = words[i:i + 8192]
            coded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(coded.ids, np.uint32))
            size.append(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(some)))
        if size:
            size = np.concatenate(size)
            at = np.searchsorted(self.hashes, hashes)
            self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
            self.size = np.insert(self.size, at, size)
            self.hashes = np.insert(self.hashes, at, hashes)
            self.ids = np.concatenate(ids)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and each text's bounds among them."""
        if len(self.hashes) > HELD_WORDS:
            self._forget()
        distinct, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        fresh = (at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != distinct)
        raw, first = words.data.tobytes(), first[fresh]
        self._learn(distinct[fresh], [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
        at = np.searchsorted(self.hashes, distinct)[word]
        n = self.size[at]
        ends = np.cumsum(n)
        stream = self.ids[np.repeat(self.begin[at] - (ends - n), n) + np.arange(n.sum())]
        return stream, np.concatenate([[0], ends])[words.bounds]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    """One for each worker process, so that its later tasks know the words of the earlier ones."""
    return WordIds(tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, width: int) -> DataFrame:
    """Rows (doc_id, source, n, ids): the ids of each text and `end_id`, as little-endian numbers of `_width` bytes.

    For tokenizers that never join text across white space: each distinct word is
    encoded once, and the texts are put together from the words' ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, counts = [], []
            for _, words in hash_words(batch["text"], fold_case=False):
                stream, cuts = _word_ids(tokenizer_file).encode(words)
                for a, b in zip(cuts[:-1], cuts[1:]):
                    out.append(np.append(stream[a:b], np.uint32(end_id)).astype(f"<u{width}").tobytes())
                    counts.append(b - a + 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(counts, pa.int64()),
                                              pa.array(out, pa.binary())], ["doc_id", "source", "n", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")
                       ).mapInArrow(run, "doc_id long, source string, n long, ids binary")


def _due(weights: Mapping[str | None, float]) -> Column:
    """The tokens that each source of a part is due: sources with weights share what they hold together, others keep their own."""
    weight = F.lit(None).cast("double")
    for source, w in weights.items():
        weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(w))).otherwise(weight)
    part = Window.partitionBy("part")
    held = F.sum(F.when(weight.isNotNull(), F.col("n"))).over(part)
    return F.coalesce(held * weight / F.sum(weight).over(part), F.col("n"))


def _balances(tokens: DataFrame, length: int, weights: Mapping[str | None, float]) -> DataFrame:
    """One row per part and source: what the source earns in a turn, its balance at the start, and the part's first sequence.

    A source earns by what it is due in the part. Without weights that is what it holds there,
    which makes the queues end together, and is close to its target, for the parts are
    random samples. The balance that the parts before leave to a source moves its first
    documents by up to a turn.
    """
    sums = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    sums = sums.withColumn("due", _due(weights) if weights else F.col("n"))
    parts = sums.groupBy("part").agg(F.sum("n").alias("part_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sequences = F.floor(F.col("part_n") / length) + F.bit_count(F.col("part_n") % length)
    parts = parts.select("part", "part_n", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("all_before"),
                         F.coalesce(F.sum(sequences).over(before), F.lit(0)).cast("long").alias("first_sequence"))
    own = Window.partitionBy("source")
    total = tokens.agg(F.sum("n")).first()[0] or 1
    sums = sums.withColumns({
        "share": F.sum("due").over(own) / total,
        "own_before": F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    balance = F.col("share") * F.col("all_before") - F.col("own_before")
    earned = F.col("due") / F.col("part_n") * length
    return sums.join(parts, "part").select("part", "source", earned.alias("earned"), "first_sequence",
                                           F.greatest(-earned, F.least(earned, balance)).alias("balance"))


def _turns(n: np.ndarray, queue: np.ndarray, earned: np.ndarray, balance: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents of sizes n cut into slices, in the order in which deficit round-robin takes them: row, start, size.

    A source's slice goes in the first turn in which what the source has earned
    covers it and all before it. That turn follows from the running sum of the
    queue, so no turn has to be played. A source that earns little saves up to LEAST_SLICE.
    """
    found = []
    for q, (gain, owed) in enumerate(zip(earned, balance)):
        rows = np.flatnonzero(queue == q)
        ends = np.cumsum(n[rows])
        step = gain * max(1, int(np.ceil(LEAST_SLICE / gain)))
        cuts = np.arange(owed % step, ends[-1], step).astype(np.int64)
        edges = np.unique(np.concatenate([[0], ends, cuts]))
        doc = np.searchsorted(ends, edges[:-1], "right")
        turn = np.maximum(np.ceil((edges[1:] - owed) / gain - 1e-6), 0)
        found.append((turn, np.full(len(doc), q), rows[doc], edges[:-1] - (ends - n[rows])[doc], np.diff(edges)))
    turn, q, row, start, size = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((np.arange(len(q)), q, turn))
    return row[order], start[order], size[order]


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, seed: int = 29,
         weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Cuts all documents into pieces and lays them into sequences of `length` tokens (a power of two).

    Returns one row per piece: doc_id, source, start (tokens of the document before it),
    length, doc_tokens (with the end token), sequence_id (dense from 0), offset (place
    in the sequence, without gaps) and ids (little-endian unsigned 32-bit). Every
    token of every document lies in exactly one piece. What is left at the end of a
    part of the corpus fills sequences whose lengths are smaller powers of two, so
    nothing is padded.

    The target share of a source is its share of all tokens, so that the mixture
    lasts to the end. `weights` (above 0, by source) gives other targets: the sources named
    there share their tokens in a sequence by weight until one has no more; then the others
    go on by theirs. A null source is a source; a null or empty text is its end token;
    repeated rows are packed as often as they occur. An empty table gives no pieces.
    """
    if any(w <= 0 for w in (weights or {}).values()):
        raise ValueError("a source's weight must be above 0, or its documents would never be packed")
    width = _width(tokenizer_file)
    tokens = written(tokenize(docs, tokenizer_file, end_id, width).withColumn("deal", F.rand(seed)), "tokens")
    parts = max(1, -(-(tokens.agg(F.sum("n")).first()[0] or 0) // PART_TOKENS))
    tokens = tokens.withColumn("part", F.floor(F.col("deal") * parts).cast("int"))
    balances = written(_balances(tokens.select("part", "source", "n"), length, weights or {}), "balances")

    def lay(docs: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["deal", "doc_id"], kind="stable").reset_index(drop=True)
        place = {s: i for i, s in enumerate(sources["source"])}
        order, within, n = _turns(docs["n"].to_numpy(), docs["source"].map(place).to_numpy(),
                                  sources["earned"].to_numpy(), sources["balance"].to_numpy())
        ends = np.cumsum(n)
        total = int(ends[-1])
        whole = np.arange(0, total - total % length + 1, length)
        rest = [1 << b for b in reversed(range(length.bit_length())) if (total % length) >> b & 1]
        edges = np.concatenate([whole, whole[-1] + np.cumsum(rest, dtype=np.int64)]).astype(np.int64)
        cuts = np.unique(np.concatenate([edges, ends, ends - n]))
        begin, size = cuts[:-1], np.diff(cuts)
        doc = np.searchsorted(ends, begin, "right")
        sequence = np.searchsorted(edges, begin, "right") - 1
        start = within[doc] + begin - (ends - n)[doc]
        row = order[doc]
        raw = docs["ids"].to_numpy()
        return pd.DataFrame({
            "doc_id": docs["doc_id"].to_numpy()[row], "source": docs["source"].to_numpy()[row], "start": start,
            "length": size, "doc_tokens": docs["n"].to_numpy()[row], "sequence_id": sequence + int(sources["first_sequence"].iloc[0]),
            "offset": begin - edges[sequence],
            "ids": [np.frombuffer(raw[r], f"<u{width}", s, width * a).astype("<u4").tobytes()
                    for r, a, s in zip(row, start, size)]})

    # Nulls travel as text and as a flag here, for pandas would turn ids with nulls into floats.
    safe = tokens.withColumns({"source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                               "doc_id": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
    sources = balances.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    pieces = safe.groupBy("part").cogroup(sources.groupBy("part")).applyInPandas(
        lay, "doc_id string, source string, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")
    return pieces.withColumns({"doc_id": F.when(F.col("doc_id") != "", F.col("doc_id").cast("long")),
                               "source": F.when(F.col("source") != "", F.expr("substring(source, 2)"))})
