"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles. A document's sketch is its k
smallest hashes. Inverted lists hold the documents that share a run of three
neighbouring sketch values; within a list, the union sketch of two documents
estimates their Jaccard similarity and drops the dissimilar ones; the shingle
sets of the rest are compared in full.

Documents at a similarity of 0.8 miss each other with a probability below one
in a million: of 40 smallest values of their union, no three neighbours would
have to be shared. Where the sketch holds the whole set, three neighbours are
always shared, but for sets of four and five shingles, which therefore also
meet through two neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.spread import by_cell, cells, components, join_checked, may_compare, spanning, written
from hangar.llm.words import U, hash_words, mix, shingles

SKETCH = 40
RUN = 3
LIST_BLOCK = 1024
TEXT_BLOCK = 256
ESTIMATE_MARGIN = 0.3
TOP = np.uint64(2**64 - 1)


def sketch_documents(docs: DataFrame, width: int, sketch: int = SKETCH) -> DataFrame:
    """Per document: doc_id, n_shingles, two checksums of its shingle set, and its `sketch` smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, words in hash_words(batch["text"], fold_case=True):
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    found = np.unique(shingles(words.hashes[a:b], width))
                    rows.append((len(found), int(found.sum().astype(np.int64)),
                                 int(mix(found).sum().astype(np.int64)), found[:sketch].tobytes()))
            n, one, two, least = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(least, pa.binary())], ["doc_id", "n_shingles", "sum_one", "sum_two", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, sum_one long, sum_two long, sketch binary")


def _inverted(sketches: DataFrame) -> DataFrame:
    """Rows (key, doc_id): one for each run of neighbouring sketch values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [], []
            for i, (n, raw) in enumerate(zip(batch["n_shingles"].to_pylist(), batch["sketch"].to_pylist())):
                values = np.frombuffer(raw, U)
                found = shingles(values, RUN) if n > 4 else np.zeros(0, U)
                if 4 <= n <= 5:
                    found = np.concatenate([found, shingles(values, 2)])
                keys.append(found.view(np.int64))
                places.append(np.full(len(found), i))
            if keys:
                at = pa.array(np.concatenate(places).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), batch["doc_id"].take(at)], ["key", "doc_id"])

    return sketches.select("doc_id", "n_shingles", "sketch").mapInArrow(run, "key long, doc_id long")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common values of each two sets, counted through the values that several sets hold."""
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.flatnonzero(np.bincount(at, minlength=len(values)) > 1)
    column = np.full(len(values), -1)
    column[common] = np.arange(len(common))
    column = column[at]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, len(common), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sets), min(4096, len(common) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        total += held @ held.T
    return total


def estimated_links(cell: dict[str, np.ndarray], similarity: float, sketch: int = SKETCH) -> dict | None:
    """Links that connect the documents of a list whose union sketches suggest that `similarity` may be reached."""
    ids, first = np.unique(cell["doc_id"], return_index=True)
    if len(ids) < 2:
        return None
    n = cell["n_shingles"][first].astype(float)
    sets = [np.frombuffer(x, U) for x in cell["sketch"][first]]
    shared = _shared(sets)
    last = np.array([s[-1] if len(s) == sketch else TOP for s in sets])
    below = np.stack([np.searchsorted(s, last, "right") for s in sets])  # values of i up to the last one of j
    sizes = np.array([len(s) for s in sets])
    union = np.where(last[:, None] <= last[None, :], sizes[:, None] + below.T, sizes[None, :] + below) - shared
    likely = shared >= (similarity - ESTIMATE_MARGIN) * union
    near = likely & (np.minimum(n[:, None], n[None, :]) >= similarity * np.maximum(n[:, None], n[None, :]))
    i, j = np.nonzero(near & may_compare(cell["block"][first]))
    a, b = spanning(ids, i, j)
    return {"a": a, "b": b} if len(a) else None


def exact_links(cell: dict[str, np.ndarray], width: int, percent: int) -> dict | None:
    """Links that connect the documents of a cell with 100 * intersection >= percent * union of their whole sets."""
    ids, first = np.unique(cell["doc_id"], return_index=True)
    if len(ids) < 2:
        return None
    sets = []
    for _, words in hash_words(pa.array(cell["text"][first], pa.string()), fold_case=True):
        sets += [np.unique(shingles(words.hashes[a:b], width)) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    sizes = np.array([len(s) for s in sets])
    shared = _shared(sets).astype(np.int64)
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    i, j = np.nonzero(near & may_compare(cell["block"][first]))
    a, b = spanning(ids, i, j)
    return {"a": a, "b": b} if len(a) else None


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by near-duplicate texts.

    Returns one row per row of `docs`: doc_id, n_shingles (size of its set of
    `width`-word shingles), component_id (smallest doc_id reachable by links of
    `percent` per cent or more) and kept (doc_id = component_id).

    A null or wordless text has no shingles and links with nothing; a text of
    fewer than `width` words is one shingle. A row with a null doc_id links with
    nothing, has a null component_id and is kept. Repeated rows of a doc_id get
    the same class. Other columns are not read.

    Equal sets meet by their checksums first, so copies cost one row each. A list
    longer than a block is compared block against block: no task holds all of it,
    though the comparisons within one list grow with the square of its length.
    """
    sketches = written(sketch_documents(docs, width), "sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum_one", "sum_two"]
    first = written(full.groupBy(*same).agg(F.min_by(F.struct("doc_id", "sketch"), "doc_id").alias("r"))
                    .select(*same, "r.doc_id", "r.sketch"), "distinct")
    lists = cells(_inverted(first), "key", "doc_id", LIST_BLOCK).join(first.drop("sum_one", "sum_two"), "doc_id")
    likely = components(by_cell(lists, lambda c: estimated_links(c, percent / 100), "a long, b long"))
    members = likely.union(likely.select("component", "component").distinct()).toDF("doc_id", "likely")
    groups = cells(written(members, "likely"), "likely", "doc_id", TEXT_BLOCK)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(groups.hint("merge"), "doc_id")
    links = by_cell(texts.select("cell", "block", "doc_id", "text"), lambda c: exact_links(c, width, percent),
                    "a long, b long")
    found = components(links).withColumnRenamed("id", "doc_id")
    classes = first.select(*same, F.col("doc_id").alias("least_id")).join(
        found.withColumnRenamed("doc_id", "least_id"), "least_id", "left").select(
        *same, F.coalesce("component", "least_id").alias("__class"))
    out = sketches.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("__class", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each class of near-duplicates; columns as in `docs`.

    Different texts under one doc_id are documents of their own; rows equal in doc_id and text
    are one. Rows with a null doc_id all stay.
    """
    text = F.xxhash64("text")
    several = written(docs.groupBy("doc_id").agg(F.min(text).alias("__first"), F.max(text).alias("__last")).where(
        "doc_id is not null and __first <> __last").select("doc_id", "__first"), "shared-ids")
    # The further texts of an id get ids above all others, so that others are kept before them.
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    rows = join_checked(docs, several, ["doc_id"]).withColumn(
        "__row", F.when(text != F.col("__first"), further).otherwise(F.col("doc_id").cast("long"))).drop("__first")
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), width, percent)
    gone = found.where("not kept").select(F.col("doc_id").alias("__row")).distinct()
    left = rows.join(gone, "__row", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["__row"]).union(left.where("doc_id is null")).select(*docs.columns)
