"""Removal of passages that documents repeat, found by winnowing over line hashes.

All of it is DataFrame code: lines become narrow rows (hash, words, place), and
the texts are touched again only to cut the repeated lines out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: its document, place, hash, words, the words up to its start and end, the next such line."""
    split = docs.select("__row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = split.select("__row", "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(WORD)).alias("n"))
    lines = lines.where("n > 0").repartition("__row").groupBy("__row", "pos").agg(F.max("hash").alias("hash"), F.max("n").alias("n"))
    order = Window.partitionBy("__row").orderBy("pos")
    lines = lines.withColumns({"stop": F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                               "next": F.coalesce(F.lead("pos").over(order), F.col("pos") + 1)})
    return lines.withColumn("start", F.col("stop") - F.col("n"))


def repeated_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """Runs of lines that occurred before: rows (__row, from, to) of line places, not overlapping within a document.

    From every line, a window takes lines until it has `least_words` words; another one
    takes lines backwards from it. In a repeated run of that many words, the windows
    ahead leave out at most the last lines, and the window back from its end holds
    those, so together they cover exactly the repeated runs in full length.

    The line with the smallest hash is a window's fingerprint, the same in all copies.
    Windows whose fingerprint occurs once are dropped. The others are compared by all
    their lines; those that occurred before are joined into runs, with the blank lines
    between them.
    """
    lines = _lines(docs)
    ahead = Window.partitionBy("__row").orderBy("start").rangeBetween(0, least_words - 1)
    behind = Window.partitionBy("__row").orderBy("stop").rangeBetween(1 - least_words, 0)
    # A window back that is no longer than the one ahead from its first line is that same window.
    enough = {"ahead": F.max("stop").over(ahead) - F.col("start") >= least_words,
              "behind": F.col("start") - F.min("start").over(behind) >= least_words}
    for name, frame in (("ahead", ahead), ("behind", behind)):
        lines = lines.withColumn(name, F.struct(
            enough[name].alias("enough"), F.min("pos").over(frame).alias("pos"), F.max("pos").over(frame).alias("last"),
            F.max("next").over(frame).alias("next"), F.min(F.struct("hash", "pos")).over(frame).alias("least"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content")))
    windows = lines.select("__row", F.inline(F.array("ahead", "behind"))).where("enough").select(
        "__row", "pos", "last", "next", "content", F.col("least.hash").alias("fingerprint"), F.col("least.pos").alias("place"))
    places = windows.groupBy("fingerprint").agg(F.min(F.struct("__row", "place")).alias("a"),
                                                F.max(F.struct("__row", "place")).alias("b"))
    shared = windows.join(places.where("a <> b").select("fingerprint"), "fingerprint")
    at = F.struct("__row", "pos")
    first = shared.groupBy("content").agg(F.min(at).alias("first"), F.max(at).alias("end")).where("first <> end")
    later = shared.join(first, "content").where(at != F.col("first")).select("__row", "pos", "last", "next")
    order = Window.partitionBy("__row").orderBy("pos")
    reach = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("new", F.when(F.col("pos") <= reach, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("__row", "run").agg(F.min("pos").alias("from"), F.max("last").alias("to")).drop("run")


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """All rows and columns of `docs`, with every later copy of a repeated passage cut out of `text`.

    A passage is a run of whole lines, equal to the character, with `least_words`
    words or more. Its first copy stays: that of the smallest doc_id, and within a
    document the upper one. Adds `removed_lines` (int, replacing a column of that
    name). Shorter repeats, such as license lines, stay. A null text stays null;
    of a text that is a copy as a whole, at most blank lines at its ends are left. Rows equal in doc_id and text
    count as one document and get the same result. A null doc_id comes first.
    """
    docs = docs.withColumn("__row", F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("h")))
    runs = repeated_runs(docs.select("__row", "text"), least_words).groupBy("__row").agg(
        F.collect_list(F.struct("from", "to")).alias("__runs")).select(
        F.col("__row.id").alias("__id"), F.col("__row.h").alias("__h"), "__runs")
    out = docs.join(runs, F.col("__row.id").eqNullSafe(F.col("__id")) & (F.col("__row.h") == F.col("__h")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.exists("__runs", lambda r: (i >= r["from"]) & (i <= r["to"])))
    text = F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("__runs").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return out.withColumns({"removed_lines": removed, "text": text}).drop("__row", "__id", "__h", "__runs")
