"""Byte-pair encoding and decoding by a deterministic automaton.

The merges of a tokenizer are compiled one after the other. At first one state reads
every byte as a token. A merge of the tokens a and b adds a gadget: wherever an arc a
leads to a state with an arc b, an arc a+b joins the two, and b may no longer follow
that a. What is left in the end are the paths of the one right encoding of each text.
An arc is kept as its difference to the arc it was copied from, so the automaton is as
small as the list of merges.

Words are read byte by byte through a transition table. A state of the table stands for
the tokens that may be in progress; it is made when a text first needs it, and names the
token that ends at the byte just read. Going back from a word's last byte by the lengths of
these tokens gives the word's encoding, in linear time even for very long words.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hangar.llm.words import hash_parts, text_slices

SPACE, LETTER, NUMBER, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
HELD_STATES = 250_000
LONG_WORD = 256


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Whether each Unicode character is white space, a letter, a number or something else."""
    codes = np.arange(0x110000, dtype="<u4")
    codes[0xD800:0xE000] = 0xFFFF  # halves of surrogate pairs are no characters
    characters = codes.tobytes().decode("utf-32-le")
    table = np.full(len(characters), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, characters):
            table[found.start():found.end()] = kind
    return table


def split_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 texts start, by the split rule of byte-level tokenizers; `bounds` are the texts' bounds.

    Letters, numbers and other characters in a row are words, with the space before them if there
    is one. Of white space before a word its last character is apart from the rest. An English
    contraction ('s, 't, 're, 've, 'm, 'll, 'd) at the start of a word is a word.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    characters, at = data, None
    if data.max() > 127:
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        bounds = np.searchsorted(at, bounds)
    n = len(characters)
    kind = _classes()[characters]
    first = np.zeros(n + 4, bool)
    first[bounds[bounds <= n]] = True
    new = first[:n].copy()
    new[1:] |= kind[1:] != kind[:-1]
    start = new.copy()
    start[1:] &= first[1:n] | (kind[1:] == SPACE) | (characters[:-1] != 32)
    start[:-1] |= (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]
    quotes = np.flatnonzero(start & (characters == 39))
    after = np.concatenate([characters, np.zeros(3, characters.dtype)])
    for letters in CONTRACTIONS:
        found = quotes
        for k, letter in enumerate(letters, 1):
            found = found[(after[found + k] == ord(letter)) & ~first[found + k]]
        start[found + 1] = False
        ends = found + 1 + len(letters)
        start[ends[ends < n]] = True
    places = np.flatnonzero(start)
    return places if at is None else at[places]


@lru_cache(maxsize=1)
def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _label(token: str) -> bytes:
    return bytes(map(_byte_symbols().__getitem__, token))


def _described(file: str) -> tuple[dict, dict[bytes, int]]:
    """The model part of a tokenizer file, and the ids of the texts of its special tokens."""
    with open(file, encoding="utf-8") as source:
        described = json.load(source)
    return described["model"], {t["content"].encode(): t["id"] for t in described["added_tokens"]}


class MergeAutomaton:
    """The tokens of a byte-level vocabulary as arcs, and the states between them."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.labels = {i: _label(token) for token, i in vocabulary.items()}
        self.first = {vocabulary[c]: -1 for c in _byte_symbols()}
        self.copied: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(merges):
            self._merge(vocabulary[a], vocabulary[b], vocabulary[a + b], time)
        # The arcs' labels as a tree of bytes: children of a node, and the token that ends in it.
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int] = [-1]
        for token in self.first:
            node = 0
            for byte in self.labels[token]:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.token)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = token
        self.lengths = np.zeros(max(self.labels) + 1, np.int64)
        self.lengths[list(self.labels)] = [len(x) for x in self.labels.values()]
        self._forget()

    def _merge(self, a: int, b: int, merged: int, time: int) -> None:
        """The gadget of one merge: `merged` comes where a could, and leads where b did; b is taken from the state after a."""
        self.removed.setdefault((a, b), time)
        if merged not in self.first:
            self.first[merged] = time
            self.copied[merged] = (a, b)

    def follows(self, token: int, after: int) -> bool:
        """Whether the state after the token `after` has an arc `token`."""
        until = len(self.removed) + len(self.first)
        while self.removed.get((after, token), until) >= until:
            made, came = self.first[after], self.first[token]
            if made < 0 and came < 0:
                return True
            if token == after:
                (token, after), until = self.copied[token], made
            elif came > made:
                a, b = self.copied[token]
                if a == b == after:  # of three equal tokens, the first two are merged
                    return False
                token, until = a, came
            else:
                after, until = self.copied[after][1], made
        return False

    def _forget(self) -> None:
        self.table: dict[int, int] = {}
        # What may be in progress: for each token, the place in the tree of labels and the token before it, in one number.
        self.progress = [struct.pack("<q", 0)]
        self.states: dict[bytes, int] = {}
        self.ends: list[int] = [-1]

    def _step(self, state: int, byte: int) -> int:
        """Makes the table's entry for this state and byte."""
        ended, going, nodes = -1, [], len(self.token)
        for each, in struct.iter_unpack("<q", self.progress[state]):
            after, node = divmod(each, nodes)
            below = self.children[node].get(byte)
            if below is None:
                continue
            if ended < 0 and self.token[below] >= 0 and (not after or self.follows(self.token[below], after - 1)):
                ended = self.token[below]
            if self.children[below]:
                going.append(each - node + below)
        going.append((ended + 1) * nodes)
        key = struct.pack(f"<{len(going)}q", *going)
        found = self.states.setdefault(key, len(self.progress))
        if found == len(self.progress):
            self.progress.append(key)
            self.ends.append(ended)
        self.table[state << 8 | byte] = found
        return found

    def _read_long(self, word: np.ndarray) -> tuple[list[int], list[int]]:
        """The ids of one word, and the places where their tokens end."""
        state, ends = 0, []
        for byte in word.tolist():
            following = self.table.get(state << 8 | byte)
            state = self._step(state, byte) if following is None else following
            ends.append(self.ends[state])
        places, at = [], len(word)
        while at:
            places.append(at)
            at -= len(self.labels[ends[at - 1]])
        return [ends[at - 1] for at in places], places

    def _read(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ended: np.ndarray) -> None:
        """Reads the next byte of all words at once, until the longest has ended."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], -sizes[order]
        state = np.zeros(len(starts), np.int64)
        for k in range(-int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(sizes, -k, "left"))
            at = starts[:n] + k
            keys, place = np.unique(state[:n] << 8 | data[at], return_inverse=True)
            keys = keys.tolist()
            following = [self._step(key >> 8, key & 255) if x is None else x for key, x in zip(keys, map(self.table.get, keys))]
            state[:n] = np.array(following)[place]
            ended[at] = np.array([self.ends[x] for x in following], np.int32)[place]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of words of the split rule, given as places in `data`: all ids, and each word's first place and number among them."""
        if len(self.progress) > HELD_STATES:
            self._forget()
        ended = np.zeros(len(data), np.int32)
        short = sizes <= LONG_WORD
        self._read(data, starts[short], sizes[short], ended)
        # Back from the last byte of each word, token by token: what is met belongs to the encoding.
        met = np.zeros(len(data) + 1, bool)
        for a, n in zip(starts[~short].tolist(), sizes[~short].tolist()):
            ids, places = self._read_long(data[a:a + n])
            met[a + np.array(places)] = True
            ended[a + np.array(places) - 1] = ids
        at, first = (starts + sizes)[short], starts[short]
        while len(at):
            met[at] = True
            at = at - self.lengths[ended[at - 1]]
            at, first = at[at > first], first[at > first]
        before = np.concatenate([[0], np.cumsum(met[1:])])
        return ended[met[1:]], before[starts], before[starts + sizes] - before[starts]


class Encoder:
    """A byte-level tokenizer: the automaton of its merges, and special tokens, whose texts are never split."""

    def __init__(self, file: str):
        model, self.special = _described(file)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton({t: i for t, i in model["vocab"].items() if t.encode() not in self.special}, pairs)
        longest = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile(b"|".join(map(re.escape, longest))) if longest else None

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts with these bounds in `data`, and each text's bounds among them. Equal words are encoded once."""
        raw, special = data.tobytes(), []
        if self.cut and self.cut.search(raw):
            special = [found.span() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) for found in self.cut.finditer(raw, a, b)]
        starts = split_words(data, np.unique(np.concatenate([bounds, np.array(special, np.int64).ravel()])))
        for a, b in special:
            starts = starts[(starts <= a) | (starts >= b)]
        ends = np.append(starts[1:], len(data))[:len(starts)]
        _, one, word = np.unique(hash_parts(data, starts, ends), return_index=True, return_inverse=True)
        ids, begin, size = self.automaton.encode_words(data, starts[one], (ends - starts)[one])
        for k, (a, b) in enumerate(special):
            at = word[np.searchsorted(starts, a)]
            begin[at], size[at] = len(ids) + k, 1
        ids = np.concatenate([ids, np.array([self.special[raw[a:b]] for a, b in special], np.int32)])
        return parts_of(ids, begin[word], size[word]), np.concatenate([[0], np.cumsum(size[word])])[np.searchsorted(starts, bounds)]


def parts_of(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The parts values[begin:begin + size], one after the other."""
    return values[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]


class Decoder:
    """The labels of a tokenizer's arcs, one after the other."""

    def __init__(self, file: str):
        model, special = _described(file)
        labels = {i: _label(t) for t, i in model["vocab"].items()} | {i: t for t, i in special.items()}
        ids = sorted(labels)
        self.data = np.frombuffer(b"".join(labels[i] for i in ids), np.uint8)
        self.size = np.full(ids[-1] + 1, -1)
        self.size[ids] = [len(labels[i]) for i in ids]
        self.begin = np.cumsum(np.maximum(self.size, 0)) - np.maximum(self.size, 0)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        size = self.size[ids]
        if (size < 0).any():
            raise ValueError("the tokenizer lacks some of the ids")
        raw = parts_of(self.data, self.begin[ids], size).tobytes()
        cuts = np.concatenate([[0], np.cumsum(size)])[bounds].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(file: str) -> Encoder:
    """One for each worker process, so that later tasks find the states that earlier ones made."""
    return Encoder(file)


@lru_cache(maxsize=1)
def _decoder(file: str) -> Decoder:
    return Decoder(file)


def encode_texts(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Rows (doc_id, n_tokens, ids): the token ids of each text, without special tokens around it.

    `tokenizer_file` describes a byte-level vocabulary and its merges, in the order they were
    learned; every executor must find it there. A null or empty text has no ids. Texts of special
    tokens become their ids. Each row is encoded by itself and whole, repeated ones and those with
    a null doc_id too; other columns are not read. With `decoded`, the column `text` holds what
    `decode_ids` makes of the ids, from the same tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch["text"]):
                ids, cuts = _encoder(tokenizer_file).encode(data, bounds)
                out = {"doc_id": batch["doc_id"].slice(first, len(cuts) - 1), "n_tokens": np.diff(cuts),
                       "ids": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))}
                if decoded:
                    out["text"] = pa.array(_decoder(tokenizer_file).decode(ids, cuts), pa.string())
                yield pa.RecordBatch.from_pydict(out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>" + ", text string" * decoded)


def decode_ids(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds `text`, the text that each row's `ids` stand for; columns `ids` (array<int>) and others as in `coded`.

    Bytes that are no UTF-8 become U+FFFD, as when a list of ids is cut inside a character; null
    or empty ids give an empty text. An id that the tokenizer lacks is an error, and so is a null
    in a list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            texts = _decoder(tokenizer_file).decode(batch["ids"].flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rest = coded.drop("text")
    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("text", StringType())]))
