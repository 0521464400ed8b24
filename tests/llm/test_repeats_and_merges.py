"""Periodic runs, byte-pair encoding and whitening against plain versions. All texts and vectors are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hangar.llm import merges, periodic, whitening


def documents(spark, texts):
    """Documents with a null id, a repeated row and columns whose names operators use themselves."""
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "a b c", 1, "x", 2)],
                                 "doc_id long, text string, n_tokens int, ids string, runs int")


def plain_runs(words, least, repeats):
    """All runs by comparing every word with the one q before it, for every q."""
    found = set()
    for q in range(1, len(words) // repeats + 1):
        begin = None
        for i in range(q, len(words) + 1):
            same = i < len(words) and words[i] == words[i - q]
            if same and begin is None:
                begin = i
            if not same and begin is not None:
                start, length = begin - q, i - begin + q
                if length >= max(least, repeats * q) and not any(
                        s <= start and start + length <= s + n and q % p == 0 for s, n, p in found):
                    found.add((start, length, q))
                begin = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a " * 24, "a " * 23, "\x0b".join("ab" * 30), "é " * 5000]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([20, 80, 300, 900]):
            piece = [rng.choice("abcdefgh"[:rng.choice([2, 3, 8])]) for _ in range(rng.randint(1, 60))]
            inner = piece + piece * rng.randint(0, 3) + [rng.choice("xyz")]
            words += inner * rng.randint(1, 5)
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    return texts


@pytest.mark.parametrize("least, repeats", [(24, 3), (10, 4), (2, 3)])
def test_runs_equal_all_lags_compared(spark, least, repeats):
    texts = repeating_texts()
    rows = periodic.periodic_runs(documents(spark, texts), least, repeats).where("doc_id is not null").distinct().collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        expected = plain_runs(words, least, repeats)
        assert [tuple(x) for x in r.runs] == expected
        gone = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_digests_name_the_run_with_most_periods(spark):
    texts = ["a b " * 20 + "x " + "c " * 25, "one two", "a b c " * 10 + "x " + "d e f " * 10]
    rows = {r.doc_id: r for r in periodic.run_digests(periodic.periodic_runs(documents(spark, texts))).collect()}
    assert tuple(rows[0][1:6]) == (2, 41, 25, 1, 25000)
    assert tuple(rows[1][1:6]) == (0, None, None, None, None) and rows[1].runs_sha256
    assert tuple(rows[2][1:6]) == (2, 0, 30, 3, 10000)


def test_runs_of_an_empty_table(spark):
    none = documents(spark, ["a"]).limit(0)
    assert periodic.run_digests(periodic.periodic_runs(none)).count() == 0


def odd_texts(reference):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n  \x85\xa0 a  b\x1c", "aaaa" * 300, "we'll 'S they're", "<|endoftext|> a<|endoftext|>", "é\U0001F600 x",
             "word " * 30000, "\0\0"]
    for _ in range(1500):
        kind = rng.random()
        if kind < 0.4:
            texts.append("".join(rng.choice("aetnoh \n-=s'1") for _ in range(rng.randint(1, 60))))
        elif kind < 0.7:
            texts.append("".join(chr(rng.choice([rng.randint(0, 0x3FF), rng.randint(0x2000, 0x3100)])) for _ in range(20)))
        else:
            texts.append(reference.decode([rng.randrange(50_000) for _ in range(5)]))
    return texts


def test_byte_pairs_equal_the_tokenizers_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(file)
    texts = odd_texts(reference)
    coded = merges.encode_texts(documents(spark, texts), file)
    rows = merges.decode_ids(coded, file).collect()
    assert set(map(str, rows)) == set(map(str, merges.encode_texts(documents(spark, texts), file, decoded=True).collect()))
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "a b c" if r.doc_id is None else texts[r.doc_id] or ""
        ids = reference.encode(text, add_special_tokens=False).ids
        assert (r.ids, r.n_tokens, r.text) == (ids, len(ids), text)


def test_cut_characters_and_null_ids_decode(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = Tokenizer.from_file(file).encode("\U0001F600").ids
    coded = spark.createDataFrame([(1, 1, ids[:1]), (2, 0, None)], "doc_id long, n_tokens long, ids array<int>")
    assert {r.doc_id: r.text for r in merges.decode_ids(coded, file).collect()} == {1: "�", 2: ""}


def vectors(spark, rows):
    return spark.createDataFrame([(i, r, 1, 0.5) for i, r in rows], "vec_id long, embedding array<float>, component int, n double")


def whitened(table, components=8):
    x = whitening.fixed_point(F.col("embedding"), 1024, 100_000)
    return whitening.whiten(table.withColumn("x", x), components).collect()


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(700, 12)) * np.linspace(0.2, 2, 12)
    rows[:, 5] = rows[:, 6]
    rows[100:200] = rows[0]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, [])]
    found = whitened(vectors(spark, [*enumerate(rows.tolist()), *odd]).repartition(20))
    assert len(found) == 700 * 8
    x = np.floor(rows.astype(np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / 700)
    deviation = ((700 * x - x.sum(0)) ** 2).sum(1)
    own = np.zeros((700, 8))
    for r in found:
        own[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 700 and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    expected = (centred @ components[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9)))[:, :8]
    assert np.allclose(own * np.sign((own * expected).sum(0)), expected, atol=1e-8)


def test_whitening_of_equal_mixed_and_no_vectors(spark):
    assert whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])) == []
    assert whitened(vectors(spark, [(1, None)])) == []
    mixed = [(1, [1.0, 2.0]), (1, [3.0, 2.0]), (None, [5.0]), (4, [6.0])]
    found = whitened(vectors(spark, mixed))
    assert [(r.vec_id, r.component, r.n) for r in sorted(found, key=lambda r: r.vec_id or 2)] == [(1, 1, 2), (1, 1, 2), (None, 1, 2), (4, 1, 2)]
    assert all(abs(abs(r.whitened) - 1) < 1e-12 for r in found)


def test_rank_one_updates_keep_repeated_and_tiny_eigenvalues():
    rng = np.random.default_rng(4)
    for rows in (np.repeat(rng.normal(size=(3, 9)), 4, axis=0), np.diag([1e-9, 1, 1, 1e6]), np.zeros((4, 3)), np.ones((5, 1))):
        values, basis = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
        for x in rows:
            values, basis = whitening.rank_one_update(values, basis, x)
        scale = max(1.0, values.max())
        assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-12)
        assert np.allclose(basis * values @ basis.T, rows.T @ rows, atol=1e-12 * scale)
