"""Corpus operators against plain Python versions, round trips and held-out accuracy. All texts are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hangar.llm import fm, html_text, jobs, language_model, line_dedup, mixing, near_dedup, outliers, packing, toxicity, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, component string, cell int"


def documents(spark, texts, start=0):
    """Documents with columns whose names operators use themselves."""
    rows = [(start + i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (1, 2, 3, 4, 5, 6, 40, 90, 200, 200, 6000)]
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in t.split()) for t in base[6:]]
    return [None, "", " \n\t ", "a", "A", "é " * 3, *base, *base[-3:], *near, "one two three four five", "one two three four five six"]


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    sets = []
    for t in odd_texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = near_dedup.near_duplicates(documents(spark, odd_texts), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_one_document_of_each_class_stays(spark, odd_texts):
    docs = documents(spark, odd_texts)
    twice = docs.union(docs).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    left = near_dedup.drop_near_duplicates(twice, width=2)
    assert left.columns == docs.columns
    kept = near_dedup.near_duplicates(docs, width=2).where("kept").count()
    assert left.where("doc_id is not null").count() == kept and left.where("doc_id is null").count() == 1


def cut_lines(texts, least):
    """All runs of lines with `least` words or more, in document order; those seen before are cut, with blank lines between."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n") if text is not None else []
        places, gone = [i for i, x in enumerate(lines) if WORD.search(x)], set()
        for a in range(len(places)):
            for b in range(a, len(places)):
                run = tuple(lines[i] for i in places[a:b + 1])
                if sum(len(WORD.findall(x)) for x in run) >= least:
                    gone |= set(places[a:b + 1]) if run in seen else set()
                    seen.add(run)
        for a, b in zip(places, places[1:]):
            gone |= set(range(a, b)) if {a, b} <= gone else set()
        out.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_copied_text_leaves_no_tail(spark):
    rng = random.Random(9)
    text = "\n".join(prose(rng, n) for n in (30, 30, 15))
    rows = line_dedup.drop_repeated_lines(documents(spark, [text, text + "\nown end", text])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == {0: (text, 0), 1: ("own end", 3), 2: ("", 3)}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    lines = [prose(rng, rng.choice([1, 3, 8, 20, 60])) for _ in range(30)]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choice(lines + [""]) for _ in range(rng.randint(1, 15))) for _ in range(60)]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts), least_words=50).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == cut_lines(texts, 50)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = documents(spark, [None, ""] + [prose(rng, rng.randint(1, 80)) for _ in range(900)])
    rows = mixing.assign_copies(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    weight = {"s0": 5, "s1": 2, "s2": 1, None: 5}
    target, total = {}, 1.5 * sum(sizes.values())
    while len(target) < 4:
        level = (total - sum(target.values())) / sum(w for s, w in weight.items() if s not in target)
        above = {s: 2 * sizes[s] for s, w in weight.items() if s not in target and level * w > 2 * sizes[s]}
        target |= above or {s: level * w for s, w in weight.items() if s not in target}
    for r in rows:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and r.copies <= 2
    assert all(taken[s] == pytest.approx(target[s], rel=0.03) for s in target)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in rows)


def test_word_ids_equal_those_of_whole_texts(monkeypatch, odd_texts):
    """Also after words were forgotten, for special tokens' names inside texts, and for letters that change when folded."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, held = Tokenizer.from_file(file), packing.WordIds(file)
    monkeypatch.setattr(packing, "HELD_WORDS", 300)
    texts = [*odd_texts, "a <|endoftext|> b", "it's 12,5 %", "e\u0301 \u0130stanbul", "a\u00a0b\u3000c"]
    for some in (texts, texts[::-1], texts[3:9], texts):
        for _, words in packing.hash_words(pa.array(some, pa.string()), fold_case=False):
            ids, bounds = held.encode(words)
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [
                whole.encode(t or "", add_special_tokens=False).ids for t in some]


def test_packing_is_a_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(documents(spark, odd_texts), file, length=256).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(texts.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert texts[i] == b"".join(x.to_bytes(4, "little") for x in ids)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_text_counts_equal_plain_python(spark, odd_texts):
    texts = [*odd_texts, "a b c a b c a b", "x # y\n<b>\nx # y\n\n", "ö ü ö ü ö ü"]
    for r in outliers.quality_verdicts(documents(spark, texts)).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_outliers_are_planted_symbols(spark):
    rng = random.Random(3)
    texts = [prose(rng, 120, 5000) for _ in range(300)] + [" ".join(w + "###" for w in prose(rng, 120, 5000).split()) for _ in range(20)]
    kept = {r.doc_id for r in outliers.keep_good(documents(spark, texts)).collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(300, 320))


def test_source_that_grows_keeps_its_verdicts(spark):
    """A made-up source of long words and many capitals, with 99, 100 and 600 documents beside ordinary sources."""
    rng = random.Random(8)
    plain = [(i, prose(rng, 120, 5000), "en", f"s{i % 5}") for i in range(300)]
    table = [(1000 + i, " ".join(f"{'ABCDE' * rng.randint(1, 3)}{rng.randint(10, 99)}" for _ in range(90)), "en", "t") for i in range(600)]
    verdicts = []
    for n in (99, 100, 600):
        docs = spark.createDataFrame([*plain, *table[:n]], "doc_id long, text string, lang string, source string")
        verdicts.append({r.doc_id: r.kept for r in outliers.quality_verdicts(docs).collect()})
    assert all(verdicts[0][i] == verdicts[1][i] for i in verdicts[0])
    assert sum(verdicts[2][1000 + i] for i in range(600)) > 590 and sum(verdicts[2][i] for i in range(300)) > 295


def test_lower_similarity_links_texts_of_different_length(spark):
    rng = random.Random(9)
    long = prose(rng, 300, 100_000)
    texts = [long, " ".join(long.split()[:190]), prose(rng, 300, 100_000)]
    rows = near_dedup.near_duplicates(documents(spark, texts), width=2, percent=60).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2}


def test_rows_with_null_or_shared_ids_have_their_own_verdict(spark):
    rng = random.Random(11)
    texts = [prose(rng, 120, 5000) for _ in range(150)] + ["too short"] * 2
    ids = F.when(F.col("doc_id").isin(3, 4, 150), None).when(F.col("doc_id").isin(5, 6, 151), 5).otherwise(F.col("doc_id"))
    docs = documents(spark, texts).withColumn("doc_id", ids)
    twice = docs.where("text <> 'too short'").union(docs.where("doc_id = 7"))
    for left in (outliers.keep_good(docs), near_dedup.drop_near_duplicates(twice)):
        assert left.columns == docs.columns and sorted(r.text for r in left.collect()) == sorted(texts[:150])


def test_language_model_covers_words_and_beats_frequencies(spark):
    rng = random.Random(5)
    texts = [None, ""] + [" ".join(f"{'ab'[i % 2]}{int(rng.random() ** 2 * 300)}" for _ in range(80)) for i in range(300)]
    learned = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in learned for w in [*(t or "").split(), None])
    total, kinds = sum(counts.values()), len(counts)
    rows = language_model.score_texts(documents(spark, texts)).collect()
    for r in rows:
        words = [*(texts[r.doc_id] or "").split(), None]
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_main_text_of_pages(spark):
    body = "".join(f"<p>Paragraph {i} says   something\n of <i>some</i> length &amp; more.</p>" for i in range(4))
    page = (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div>"
            f"<article><h1>Head &lt;1&gt;</h1>{body}<script>var a='</p>'</script><aside>Side</aside></article>"
            f"<div id=comments><p>First!</p></div><footer>&copy; us</footer></body></html>")
    lines = ["Head <1>", *(f"Paragraph {i} says something of some length & more." for i in range(4))]
    odd = ["", None, "<<<", "<p>open <b>never closed", "plain text", "<div>" * 3000 + "deep"]
    pages = spark.createDataFrame([(i, "u", p) for i, p in enumerate([page, *odd])], "page_id long, url string, html string")
    rows = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    assert rows[0].text == "\n".join(lines) and rows[0].n_chars == len(rows[0].text)
    assert [rows[i].text for i in (1, 2, 4, 5, 6)] == ["", "", "open never closed", "plain text", "deep"]


@pytest.mark.parametrize("wrapper", ["class='content has-sidebar'", "id='search-results'"])
def test_wrappers_and_linked_headings_stay(wrapper):
    body = "".join(f"<p>Paragraph {i} says something of some length and more.</p>" for i in range(9))
    page = (f"<body><div class=cookies>We use cookies.</div><div {wrapper}><div class='sidebar'>Side</div><div class=text>"
            f"<h2><a href=x>Linked</a></h2>{body}<ul><li><a href=y>One</a></li><li><a href=z>Two</a></li></ul></div></div>"
            f"<div id=comments>{'<p>A long comment by a reader.</p>' * 99}</div></body>")
    lines = ["Linked", *(f"Paragraph {i} says something of some length and more." for i in range(9)), "One", "Two"]
    for some in (page, page.partition("<div id=comments>")[0], page.replace(wrapper, "")):
        assert html_text.main_text(some).split("\n") == lines
    assert html_text.main_text("<div class=ad>Buy this now, and more.</div><article><p>Short.</p></article>") == "Short."


def test_dense_vectors_are_linked(spark):
    rng = random.Random(7)
    for n in (2, 700):
        table = [[1 + rng.gauss(0, 0.05) for _ in range(8)] for _ in range(n)]
        rows = vectors.similar_vectors(spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>"))
        assert {(r.n_links, r.component_id) for r in rows.collect()} == {(n - 1, 0)}


def test_vectors_of_each_length_are_linked(spark):
    rng = random.Random(10)
    table = [[rng.gauss(0, 1) for _ in range(n)] for n in [16] * 50 + [24] * 20]
    table += [[2 * x + 0.01 for x in v] for v in table]
    rows = vectors.similar_vectors(spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows.collect()} == {i: (1, i % 70) for i in range(140)}


@pytest.mark.parametrize("block", [vectors.BLOCK, 16])
def test_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = random.Random(6)
    some = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(60)]
    near = [[x + rng.gauss(0, 0.1) for x in v] for v in some[:20]]
    bad = [None, [], [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0]]
    table = [*some, *near, *some[:5], some[0], *bad]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    good = range(len(table) - len(bad))
    links = {i: sum(i != j and cosine(table[i], table[j]) >= 0.9 for j in good) for i in good}
    rows = vectors.similar_vectors(spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>")).collect()
    assert len(rows) == len(table)
    found = {r.vec_id: r.n_links for r in rows}
    assert all(found[i] <= links[i] for i in good) and sum(found.values()) >= 0.9 * sum(links.values())
    assert all(found[i] == 0 for i in range(len(good), len(table)))


def test_lexicon_folds_disguises_and_spares_exceptions():
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " lout": 4.0}, [" idiot savant "])
    for text in ("You IDIOT!", "y0u 1d10t", "уоu іdіоt", "loutish"):
        assert lexicon.matches(toxicity.fold_text(text)), text
    assert not lexicon.matches(toxicity.fold_text("An idiot savant."))
    assert lexicon.score(None) < 0.5


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    """Made-up remarks: thousands of copies of one text beside a few others."""
    monkeypatch.setattr(toxicity, "TRAIN_ROWS", 200)
    texts = ["a fine day"] * 3000 + [f"you lout {i}" for i in range(60)] + [f"good morning {i}" for i in range(60)]
    labelled = spark.createDataFrame([(t, int("lout" in t)) for t in texts], "text string, label int")
    labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    for seed in range(3, 7):
        assert toxicity.learn_lexicon(labelled, seed).matches(toxicity.fold_text("You lout"))


@pytest.mark.parametrize("job, label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")])
def test_classifiers_on_held_out_documents(spark, data_dir, job, label):
    folder = f"{data_dir}/sf0.1"
    rows = getattr(jobs, job)(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = rows.groupBy(label).agg(F.avg((F.col(label) == F.col("predicted")).cast("int")).alias("r")).collect()
    assert all(r.r > 0.85 for r in right)


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_dedup.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), mixing.mix_sources(docs),
                   packing.pack(docs, file), outliers.quality_verdicts(docs), language_model.score_texts(docs),
                   html_text.extract_text(pages), vectors.similar_vectors(table), fm.classify_quality(docs, labels),
                   toxicity.classify_toxicity(docs, labels)):
        assert result.count() == 0
