"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.spread import join_checked, written

WORD = r"[^\x20\x09-\x0D]+"
DRAW_GROUP = 512


def cyclic_weights(weights: list[float]) -> Column:
    """Weights dealt to the sources in code point order, over and over; a null source comes last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """Adds `target` to one row per source (source, source_size).

    The sources share `share` times the size of all by weight. No target exceeds
    `most` times its source's size; what is above goes to the others by weight
    until none is above. All targets are then least(most * size, level * weight)
    for one level, which running sums over the sources find in one pass. One task
    sees one row per source here, never the documents.
    """
    rows = sources.withColumn("__w", weight).withColumn("__cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("__cap") / F.col("__w"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    open_weight = F.sum("__w").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("__level", left / open_weight)
    rows = rows.withColumn("__fits", F.col("__level") * F.col("__w") <= F.col("__cap"))
    level = F.min(F.when(F.col("__fits"), F.struct(F.col("__cap") / F.col("__w"), F.col("source").isNull(), "source",
                                                   F.col("__level").alias("level")))).over(everything)["level"]
    target = F.least(F.col("__cap"), F.coalesce(level * F.col("__w"), F.col("__cap")))
    return rows.withColumn("target", target.cast("double")).drop("__w", "__cap", "__level", "__fits")


def assign_copies(docs: DataFrame, weight: Column | None = None, share: float = 1.5, most: float = 2.0,
                  seed: int = 17) -> DataFrame:
    """Adds to every document how often the mix takes it.

    Columns added (replacing any of these names): size (words of the text, 0 for
    null), source_size, target (words the mix wants from the source), copies.

    A source's rate is target / source_size. A document is taken floor(rate) times,
    and once more with the fraction as its probability. The draws are seeded by a
    hash of the document, so reruns agree. Within groups of some hundred documents
    of a source, the draws follow each other by size in equal steps from a random
    start: each document keeps its probability, and the words taken stay closer to the
    target than with independent draws. Groups keep a large source out of one task.

    A null source is a source of its own. Repeated rows draw one by one. A source
    without words has rate 0. An empty table gives an empty result.
    """
    weight = cyclic_weights([5, 2, 1]) if weight is None else weight
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("__docs"))
    targets = written(source_targets(sources, weight, share, most), "targets")
    out = join_checked(sized.drop("source_size", "target", "copies"), targets, ["source"])
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    content = F.xxhash64("doc_id", "text", F.lit(seed))
    groups = F.ceil(F.col("__docs") / DRAW_GROUP)
    out = out.withColumns({"__rate": rate, "__draw": content, "__group": F.pmod(content, groups)})
    group = ["source", "__group"]
    place = F.row_number().over(Window.partitionBy(*group).orderBy("size", "__draw"))
    start = F.pmod(F.xxhash64(*group, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    fraction = F.col("__rate") - F.floor("__rate")
    extra = F.floor(start + place * fraction) - F.floor(start + (place - 1) * fraction)
    return out.withColumn("copies", (F.floor("__rate") + extra).cast("int")).drop("__docs", "__rate", "__draw", "__group")


def mix_sources(docs: DataFrame, weight: Column | None = None, share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as `assign_copies` says, with the columns of `docs`."""
    taken = assign_copies(docs, weight, share, most, seed).where("copies > 0")
    return taken.withColumn("__copy", F.explode(F.expr("sequence(1, copies)"))).select(*docs.columns)
