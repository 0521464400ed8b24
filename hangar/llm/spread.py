"""Steps that several corpus operators share: written intermediates, checked joins, cells of large groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.runtime import work_location

BROADCAST_ROWS = 100_000


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the session's shared folder: computed once, and safe when an executor is lost."""
    path = work_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join in which null keys match null keys; `right` is broadcast only if it has few rows."""
    small = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    names = {k: f"__{k}" for k in keys}
    right = right.withColumnsRenamed(names)
    on = None
    for k, renamed in names.items():
        same = left[k].eqNullSafe(right[renamed])
        on = same if on is None else on & same
    return left.join(F.broadcast(right) if small else right, on, how).drop(*names.values())


def fold(doc_id: str, parts: int) -> Column:
    """crc32 of the id written as text, modulo `parts`; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def distinct_sample(labelled: DataFrame, limit: int, seed: int) -> DataFrame:
    """Of the labelled rows (text, text_hash, label), one for each different text and label: the `limit` with the lowest hashes.

    The highest hash that belongs to the sample is found first, from hashes alone, so
    that only the sample's texts are shuffled. For that, text_hash has to be made
    before documents and labels are joined. Other columns have their least value.
    """
    known, place = labelled.where("label is not null"), F.xxhash64("text_hash", F.lit(seed))
    lowest = known.select(place.alias("place"), "label").distinct().orderBy("place", "label").limit(limit)
    last = lowest.agg(F.max("place")).first()[0]
    others = [F.min(c).alias(c) for c in labelled.columns if c not in ("text", "text_hash", "label")]
    rows = known.where(place <= F.lit(last)).groupBy("text", "text_hash", "label").agg(F.count("*").alias("copies"), *others)
    return rows.orderBy(place, "label").limit(limit)


def cells(rows: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deals the rows of each key to cells in which every two of its rows meet.

    A key with up to `limit` rows is one cell. A larger one is split into blocks of
    about that size by a hash of `member`, and each pair of blocks is a cell, so no
    task holds a whole large group. Adds `cell` (text-free id) and `block`
    (-1 in a cell of one block; else only rows of different blocks are to be
    compared there). Keys with a single row are left out.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("__n")).where("__n > 1")
    out = rows.join(sizes, key).withColumn("__b", F.ceil(F.col("__n") / limit).cast("int"))
    out = out.withColumn("__i", F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("__b")).cast("int"))
    out = out.withColumn("__j", F.explode(F.expr("sequence(0, __b - 1)")))
    cell = F.xxhash64(key, F.least("__i", "__j"), F.greatest("__i", "__j"))
    return out.withColumns({"cell": cell, "block": F.when(F.col("__i") == F.col("__j"), -1).otherwise(F.col("__i"))}
                           ).drop("__n", "__b", "__i", "__j")


def by_cell(rows: DataFrame, work: Callable[[dict[str, np.ndarray]], dict | None], schema: str) -> DataFrame:
    """Calls `work` with the columns of each cell; it returns columns of result rows, or nothing.

    Rows are shuffled and sorted by cell and streamed, so a task holds one Arrow
    batch and one cell at a time; small cells cost no data frame of their own.
    """
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = None
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            at = table["cell"].to_numpy()
            if not len(at):
                continue
            last = int(np.flatnonzero(at != at[-1])[-1]) + 1 if at[0] != at[-1] else 0
            rest = table.slice(last)
            yield from compare(table.slice(0, last))
        if rest is not None:
            yield from compare(rest)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        columns = {n: table[n].to_numpy() for n in names}
        at = columns["cell"]
        edges = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]]))
        found = [x for a, b in zip(edges[:-1], edges[1:]) if (x := work({n: c[a:b] for n, c in columns.items()}))]
        if found:
            yield pa.RecordBatch.from_pydict({n: np.concatenate([x[n] for x in found]) for n in found[0]})

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def may_compare(block: np.ndarray) -> np.ndarray:
    """Which pairs of a cell's rows are its own: each pair once, and across blocks if it has two."""
    pairs = np.triu(np.ones((len(block), len(block)), bool), 1)
    return pairs if len(block) and block[0] < 0 else pairs & (block[:, None] != block[None, :])


def spanning(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links i-j between places of `ids`, as many as connect the same rows: at most one for each row."""
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in zip(i.tolist(), j.tolist()):
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    a, b = np.array(kept, np.int64).reshape(-1, 2).T
    return ids[a], ids[b]


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (id, component), component being the smallest id; unlinked ids are absent.

    Alternates two linear steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number
    of steps grows with the logarithm of the longest chain, and each writes its links.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = written(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
