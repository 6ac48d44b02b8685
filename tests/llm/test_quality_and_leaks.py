import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerscore.llm import decontamination, quality


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_statistics_equal_plain_counts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "a a a a a", "x\x0by\x0cz\xa0w\x1c", "|é #<>|\n|é #<>|", "w " * 60_000]
    texts += [" ".join(draw.choices(["a", "b", "É", "c\n", "#d", "e f\n"], k=draw.randint(0, 90))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in quality.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert [got[i] for i in range(len(texts))] == [plain_statistics(t) for t in texts]


def test_outliers_go_and_clean_texts_stay(spark):
    """Made-up texts: a tenth of one source is full of signs, as in broken pages."""
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(1500):
        words = draw.choices(vocabulary, k=draw.randint(60, 200))
        rows.append((i, " ".join(w + "%%%" for w in words) if i % 10 == 0 else " ".join(words), "en", None if i % 3 else "a"))
    stats = quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).drop("text").checkpoint()
    judged = quality.judge(stats, quality.fit_outlier_limits(stats)).collect()
    assert len(judged) == len(rows)
    assert all(r.kept == (r.doc_id % 10 != 0) for r in judged)


def test_small_sources_and_languages_are_judged_too(spark):
    """Made-up texts: one in eleven is full of signs, as in broken pages."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(3000)]
    rows = []
    for lang, source, n in [("en", "a", 88), ("en", "b", 11), ("de", "a", 33), ("fr", "a", 11), (None, "c", 11)]:
        for i in range(n):
            words = draw.choices(vocabulary, k=draw.randint(60, 200))
            rows.append((i, " ".join(w + "%%%" for w in words) if i % 11 == 0 else " ".join(words), lang, source))
    stats = quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).drop("text").checkpoint()
    judged = quality.judge(stats, quality.fit_outlier_limits(stats)).collect()
    assert len(judged) == len(rows)
    assert all(r.distance is not None and r.kept == (r.doc_id % 11 != 0) for r in judged)


def test_few_rows_have_no_limits(spark):
    docs = spark.createDataFrame([(1, "w%d " * 70 % tuple(range(70)), None, None), (None, None, "en", "a")], "doc_id long, text string, lang string, source string")
    stats = quality.text_statistics(docs)
    assert [(r.kept, r.distance) for r in quality.judge(stats, quality.fit_outlier_limits(stats)).orderBy("n_words").collect()] == [(False, None), (True, None)]
    assert quality.judge(stats.limit(0), quality.fit_outlier_limits(stats.limit(0))).count() == 0


def test_columns_of_any_name_stay(spark):
    text = " ".join(f"w{i}" for i in range(70))
    names = ["m0", "l00", "_words", "_text", "_doc", "_row", "_lang", "lang_", "pool"]
    docs = spark.createDataFrame([(i, text, "en", "a", 5, *names) for i in range(30)], "doc_id long, text string, lang string, source string, N_words int, "
                                 + ", ".join(f"{n} string" for n in names))
    stats = quality.text_statistics(docs)
    judged = quality.judge(stats, quality.fit_outlier_limits(stats)).collect()
    assert len(judged) == 30 and all(r.kept and r.n_words == 70 and [r[n] for n in names] == names for r in judged)


def plain_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_length():
    draw = random.Random(8)
    for _ in range(300):
        a, b = ([draw.choice([b"a", b"b", b"c", b"d"]) for _ in range(draw.randint(1, 70))] for _ in range(2))
        assert decontamination.common_length(decontamination.word_places(a), len(a), b) == plain_common_length(a, b)


@pytest.fixture(scope="module")
def planted(spark, tables_root):
    """Clean documents, with benchmark items put into every third one; some items are reworded."""
    draw = random.Random(9)
    folder = f"{tables_root}/sf0.01"
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    items = [r for r in benchmark.collect() if len(r.text.split()) >= 12]
    known = {tuple(w[i:i + 4]) for r in items for w in [decontamination.words_of(r.text)] for i in range(len(w) - 3)}
    rows, want = [], set()
    for doc in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        words = decontamination.words_of(doc.text)
        if any(tuple(words[i:i + 4]) in known for i in range(len(words) - 3)):
            continue
        text = (doc.text or "").split(" ")
        if doc.doc_id % 3 == 0:
            item = draw.choice(items)
            passage = item.text.split()
            if doc.doc_id % 2:
                for i in draw.sample(range(len(passage) - 5), k=len(passage) // 8):
                    passage[i] = "reworded"
            at = draw.randrange(len(text) + 1)
            text[at:at] = passage
            want.add((doc.doc_id, item.item_id))
        rows.append((doc.doc_id, " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string"), benchmark, want


def test_leaks_are_found_and_clean_documents_left_alone(planted):
    docs, benchmark, want = planted
    got = {(r.doc_id, x.item) for r in decontamination.find_leaks(docs, benchmark).collect() for x in r.leaks}
    assert len(want) > 100
    assert len(got & want) >= 0.95 * len(want)
    assert len(got - want) <= 0.01 * docs.count()


def test_all_documents_teach_the_latent_terms(spark):
    """A corpus four times over has the latent directions of the corpus itself, however many rows that makes."""
    made = "concat_ws(' ', transform(sequence(1, 40), i -> concat('w', pmod(xxhash64(id % 3000, i), 500))))"
    once, often = (decontamination.latent_terms(spark.range(n).selectExpr("id AS doc_id", f"{made} AS text")) for n in (3000, 12_000))
    own = decontamination.terms_of([b"w%d" % i for i in range(500)])
    cosines = (once * often).sum(axis=1) / (np.linalg.norm(once, axis=1) * np.linalg.norm(often, axis=1))
    assert cosines[own].min() > 0.9999


def test_passages_are_counted_over_every_document(spark, monkeypatch):
    """The number of passages and of those that hold a term, over more rows than one slice takes."""
    seen = []
    count = decontamination.passage_frequencies
    monkeypatch.setattr(decontamination, "passage_frequencies", lambda packed: seen.append(count(packed)) or seen[0])
    texts = "concat_ws(' ', repeat('common ', 40), concat('only', pmod(id, 7)))"
    decontamination.latent_terms(spark.range(25_000).selectExpr("id AS doc_id", f"{texts} AS text"))
    passages, holding = seen[0]
    common, rare = decontamination.terms_of([b"common", b"only3"])
    assert (passages, holding[common], holding[rare]) == (50_000, 50_000, len(range(3, 25_000, 7)))


def test_very_long_and_very_short_items_are_found(spark):
    """Made-up words; each item stands in one document."""
    draw = random.Random(10)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [" ".join(draw.choices(vocabulary, k=n)) for n in (1500, 900, 600, 450, 200, 7, 5, 3, 2)] + ["rareword", "..."]
    texts = [" ".join(draw.choices(vocabulary, k=2000)) for _ in range(60)]
    for i, item in enumerate(items):
        texts[i] = " ".join([*texts[i].split()[:700], item, *texts[i].split()[700:]])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, x.item) for r in decontamination.find_leaks(docs, benchmark).collect() for x in r.leaks}
    assert got == {(i, i) for i in range(10)}


@pytest.mark.parametrize("n", [450, 700, 1500])
def test_long_items_are_compared_with_windows_of_their_length(monkeypatch, n):
    """A copy is close to its item by far, not just above the limit by chance."""
    monkeypatch.setattr(decontamination, "MIN_COSINE", 0.7)
    draw = random.Random(n)
    text = [b"w%d" % draw.randrange(5000) for _ in range(4000)]
    item = text[1003:1003 + n]
    latent = np.random.default_rng(n).standard_normal((decontamination.TERMS, decontamination.RANK)).astype(np.float32)
    vectors = latent[decontamination.terms_of(item)].sum(axis=0)[None]
    items = decontamination.BenchmarkItems([1], [item], [item[-5:]])
    assert len(items.leaks(b" ".join(text).decode(), latent, vectors / np.linalg.norm(vectors))) == 1


def test_odd_texts_and_benchmarks(spark, planted):
    _, benchmark, _ = planted
    passage = benchmark.first().text
    docs = spark.createDataFrame([(None, passage, "x"), (1, None, "x"), (2, "", None), (3, "word " * 50_000 + passage, "y"), (3, passage, "y")], "doc_id long, text string, leaks string")
    got = sorted(len(r.leaks) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert got == [0, 0, 1, 1, 1]
    assert {len(r.leaks) for r in decontamination.find_leaks(docs, benchmark.limit(0)).collect()} == {0}
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
