"""Near-duplicate vectors by a pivot-permutation index.

Reference points (pivots) are drawn from the vectors. Each vector is described by
its nearest pivots in order of nearness. Inverted lists by pairs of pivots bring together
the vectors that share two of them, at least one of which is among the first few of each;
within a list, cosines are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.spread import by_cell, cells, components, spanning, written

NEAREST = 8
LEADING = 4
MOST_PIVOTS = 16_384
PIVOTS_APART = 0.7
BLOCK = 512


def _pivots(vectors: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """Pivots for each length of vectors; BLOCK vectors of a length or fewer need none, as one list holds them."""
    length = F.size("vector")
    sizes = vectors.groupBy(length.alias("length")).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).collect()
    return {r.length: _sample(vectors.where(length == r.length), r.n, seed) for r in sizes}


def _sample(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """Of `n` vectors of one length: unit vectors, none close to another: a sample by lowest hash of 8 for each square root of the vectors.

    The sample holds MOST_PIVOTS at most. Of a dense group of vectors one pivot stays,
    else the group's members would each be nearest to other pivots.
    """
    wanted = int(min(MOST_PIVOTS, max(32, 8 * n ** 0.5)))
    sample = written(vectors.orderBy(F.xxhash64("code", F.lit(seed))).limit(wanted).select("vector"), "pivots")
    rows = sample.toArrow()["vector"]
    points = np.stack([np.asarray(x, float) for x in rows.to_pylist()])
    points /= np.abs(points).max(1, keepdims=True)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    kept = np.zeros((0, points.shape[1]), np.float32)
    for at in range(0, len(points), 512):
        block = points[at:at + 512]
        block = block[(block @ kept.T < PIVOTS_APART).all(1)]
        close = np.tril(block @ block.T >= PIVOTS_APART, -1)
        free = np.ones(len(block), bool)
        for i in range(len(block)):
            free[i] = not (close[i] & free).any()
        kept = np.concatenate([kept, block[free]])
    return kept


def _lists(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Rows (key, vec_id): the vector is in the list of each two of its nearest pivots, unless both come after the LEADING ones.

    near: those pivots, the nearest first. A pivot far down in the order says little about where a vector
    lies: two such pivots together would bring many vectors into a list that are not alike.

    Each length of vectors has lists of its own. With NEAREST pivots or fewer, its vectors
    would share all of them: one list then holds every vector of that length.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                some = whole.slice(at, 1024)
                lengths = pa.compute.list_value_length(some["vector"])
                for length in lengths.unique().to_pylist():
                    yield listed(some.filter(pa.compute.equal(lengths, length)), length)

    def listed(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        points = shared.value.get(length, ())
        if len(points) <= NEAREST:
            near = np.tile(np.arange(2), (len(batch), 1))
        else:
            x = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            x = x / np.abs(x).max(1, keepdims=True)
            far = -x @ points.T
            near = np.argpartition(far, NEAREST - 1, axis=1)[:, :NEAREST]
            near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1), 1).astype(np.int64)
        left, right = _leading_pairs(near.shape[1])
        keys = length * MOST_PIVOTS ** 2 + _pair(near[:, left], near[:, right])
        place = pa.array(np.repeat(np.arange(len(batch)), len(left)))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel()), batch["vec_id"].take(place),
             pa.array([r.tobytes() for r in near.astype("<i4")], pa.binary()).take(place)],
            ["key", "vec_id", "near"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "key long, vec_id long, near binary")


def _leading_pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each two of n pivots in order of nearness, the first of them among the LEADING ones."""
    left, right = np.triu_indices(n, 1)
    return left[left < LEADING], right[left < LEADING]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for two pivots, whichever comes first."""
    return np.minimum(a, b) * MOST_PIVOTS + np.maximum(a, b)


def _first_list(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vectors with the nearest pivots a and b, row by row: the least number of a list that holds both."""
    same = a[:, :, None] == b[:, None, :]
    held, leads = same.any(2), same[:, :, :LEADING].any(2)
    left, right = _leading_pairs(a.shape[1])
    both = held[:, left] & held[:, right] & (leads[:, left] | leads[:, right])
    return np.where(both, _pair(a[:, left], a[:, right]), MOST_PIVOTS ** 2).min(1)


def _compare(cell: dict[str, np.ndarray], least: float) -> dict | None:
    """Counts and connecting links of the pairs for which this is the first list that holds both."""
    ids = cell["vec_id"]
    if len(ids) < 2:
        return None
    x = np.stack(cell["vector"]).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
    block = cell["block"]
    keep = (block[i] < 0) | (block[i] != block[j])
    i, j = i[keep], j[keep]
    if not len(i):
        return None
    near = np.stack([np.frombuffer(r, "<i4") for r in cell["near"]]).astype(np.int64)
    here = cell["key"][0] % MOST_PIVOTS ** 2
    own = [_first_list(near[i[at:at + (1 << 15)]], near[j[at:at + (1 << 15)]]) == here for at in range(0, len(i), 1 << 15)]
    own = np.concatenate(own)
    i, j = i[own], j[own]
    copies = cell["copies"].astype(np.int64)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    a, b = spanning(ids, i, j)
    some = np.flatnonzero(links)
    return {"a": np.concatenate([a, ids[some]]), "b": np.concatenate([b, ids[some]]),
            "n": np.concatenate([np.zeros(len(a), np.int64), links[some].astype(np.int64)])}


def similar_vectors(table: DataFrame, least: float = 0.9, seed: int = 5) -> DataFrame:
    """Links between vectors (vec_id, embedding) with a cosine of `least` or more, in double precision.

    Returns per row: vec_id, n_links (other vectors linked with it), component_id
    (smallest vec_id reachable by links, itself included), kept (vec_id = component_id).

    Every link returned has been computed; a link is missed if two vectors share fewer
    than two of their NEAREST pivots, or none of those shared is among the LEADING ones of each. Vectors that all lie close together are compared
    in full, each with each. Equal vectors are compared once and counted as often
    as they occur, and only counts and connecting links leave a list, never all its
    pairs. Null, zero and empty vectors, and those with null or non-finite components,
    link with nothing; the others link only with vectors of their own length. Repeated rows
    link with each other; a null vec_id links with nothing.
    """
    vector = F.col("embedding").cast("array<double>")
    infinite = float("inf")
    sound = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    sound = sound & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    rows = rows.withColumn("code", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("vector")))
    distinct = written(rows.where("code is not null").groupBy("code").agg(
        F.min_by("vector", "vec_id").alias("vector"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    pivots = _pivots(distinct, seed)
    lists = cells(written(_lists(distinct, pivots), "lists"), "key", "vec_id", BLOCK)
    lists = lists.join(distinct.select("vec_id", "vector", "copies"), "vec_id")
    found = written(by_cell(lists.select("cell", "block", "key", "vec_id", "near", "vector", "copies"),
                            lambda c: _compare(c, least), "a long, b long, n long"), "cosines")
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("others"))
    classes = distinct.select("code", "vec_id", "copies").join(links, "vec_id", "left").join(
        components(found.where("n = 0")).withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "code", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"))
    out = rows.select("vec_id", "code").join(classes, "code", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
