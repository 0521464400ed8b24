"""The mixture inside packed sequences, and lexicon matches in long texts."""

import os
import random
from collections import Counter

import pytest

from hangar.llm import packing, toxicity


def packed_shares(spark, sizes, **options):
    """Each full sequence's tokens by source, from made-up texts of `sizes` documents by source, in order."""
    rows = [(i, " ".join(["word"] * (50 + i % 300)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    held, whole = {}, Counter()
    for r in packing.pack(docs, file, **options).select("sequence_id", "source", "length").collect():
        held.setdefault(r.sequence_id, Counter())[r.source] += r.length
        whole[r.source] += r.length
    assert sum(whole.values()) == sum(50 + i % 300 + 1 for i in range(len(rows)))
    return [held[i] for i in sorted(held) if sum(held[i].values()) == 4096], whole


def test_each_sequence_holds_the_sources_shares(spark):
    sequences, whole = packed_shares(spark, {"a": 600, "b": 300, None: 300})
    total = sum(whole.values())
    assert len(sequences) > 50
    for held in sequences:
        assert all(abs(held[s] / 4096 - n / total) < 0.15 for s, n in whole.items()), held


def test_given_weights_hold_until_a_source_ends(spark):
    sequences, whole = packed_shares(spark, {"a": 600, "b": 300, None: 300}, weights={"a": 1, "b": 2, None: 1})
    left = Counter(whole)
    checked = 0
    for held in sequences:
        if min(left.values()) < 3 * 4096:
            break
        assert all(abs(held[s] / 4096 - share) < 0.15 for s, share in (("a", 0.25), ("b", 0.5), (None, 0.25))), held
        left.subtract(held)
        checked += 1
    assert checked > 15
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([], "doc_id long, text string, source string"), "", weights={"a": 0})


def test_matches_equal_a_plain_search_and_long_texts_stay_linear():
    lexicon = toxicity.Lexicon({" lout ": 2.0, " lout": 1.0, " idiot ": 5.0, " oaf ": 3.0},
                               [" idiot savant ", " the oaf ", " savant idiot savant lout "])
    rng = random.Random(8)
    words = ["lout", "louts", "idiot", "savant", "the", "oaf", "tree"]

    def plain(text):
        spared = [(i, i + len(p)) for p in lexicon.exceptions for i in range(len(text)) if text.startswith(p, i)]
        found = []
        for i in range(len(text)):
            entries = [e for e in lexicon.entries if text.startswith(e, i)]
            if entries:
                longest = max(entries, key=len)
                if not any(a <= i and i + len(longest) <= b for a, b in spared):
                    found.append((i, i + len(longest) - 1, lexicon.entries[longest]))
        return found

    for _ in range(200):
        text = toxicity.fold_text(" ".join(rng.choices(words, k=rng.randint(0, 30))))
        assert lexicon.matches(text) == plain(text)
    # Comparing each match with each phrase would take hours here.
    text = toxicity.fold_text(" ".join(["idiot savant lout the oaf tree"] * 100_000))
    assert len(lexicon.matches(text)) == 100_000
