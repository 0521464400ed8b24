"""All five stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id long, copies int, start string"


def prose(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def rows():
    rng = random.Random(6)
    texts = [prose(rng, 150) for _ in range(60)]
    near = [" ".join("new" if k == 70 else w for k, w in enumerate(t.split())) for t in texts[:5]]
    shared = "\n".join(prose(rng, 30) for _ in range(4))
    passages = [prose(rng, 80) + "\n" + shared for _ in range(3)]
    odd = [None, "", " \n ", "short", "### " * 200]
    every = [*texts, *near, *passages, *odd]
    found = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), 1, 2, "x") for i, t in enumerate(every)]
    return [*found, found[10], (None, prose(rng, 150), "en", "s0", 5, 1, 2, "x")], len(texts)


def test_stages_chain_on_odd_documents(spark, tmp_path):
    given, plain = rows()
    spark.createDataFrame(given, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{k}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{k}"))
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
    kept = [r.doc_id for r in docs.collect()]
    assert None in kept and len(kept) == len(set(kept))
    assert set(range(plain)) <= set(kept)                          # clean documents stay, repeated rows once
    assert not {*range(plain, plain + 5), *range(plain + 8, plain + 13)} & set(kept)  # near copies and junk go
    cut = {r.doc_id: r.text for r in docs.where(F.col("doc_id").between(plain + 5, plain + 7)).collect()}
    assert sorted(len(t.split("\n")) for t in cut.values()) == [1, 1, 5]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(kept) and len(packed) >= len(kept) // 2


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
