import math
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from ledgerscore.llm import language_model as lm


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_elias_fano_round_trip(n):
    values = np.sort(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
    coded = lm.CodedSequence(lm.elias_fano(values, 2**64))
    assert (coded.find(values) == np.arange(n)).all()
    absent = np.setdiff1d(np.concatenate((values + np.uint64(1), values - np.uint64(1), np.array([0, 2**64 - 1], np.uint64))), values)
    assert (coded.find(absent) == -1).all()


def test_base_scores_equal_plain_counts_and_copies_gain(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    training = docs.where("doc_id % 5 != 1")
    counts = Counter(w for r in training.collect() for w in [*(r.text or "").encode().lower().split(), None])
    total = sum(counts.values())
    got = {r.doc_id: r.lm for r in lm.score_documents(docs, training).collect()}
    for r in docs.collect():
        words = [*(r.text or "").encode().lower().split(), None]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        one = got[r.doc_id]
        assert (one.n_tokens, one.n_known, one.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert one.base_score == pytest.approx(want) and one.score < 0
    held_out = [s for i, s in got.items() if i % 5 == 1]
    assert sum(s.score for s in held_out) > sum(s.base_score for s in held_out)


def test_probabilities_after_any_word_add_up_to_one(spark):
    """Pairs of every known word and an unknown one, after words that are frequent, rare and unknown."""
    training = spark.createDataFrame([("a b a c a b",), ("b a d",), (None,), ("a " * 40_000,)], "text string")
    texts = [f"{before} {word}" for before in ("a", "d", "new") for word in ("a", "b", "c", "d", "other")]
    docs = spark.createDataFrame([(t,) for t in [*texts, "a", "d", "new"]], "text string")
    got = {r.text: 10**r.lm.score for r in lm.score_documents(docs, training).collect()}
    counts = Counter(w for t in ("a b a c a b", "b a d", "", "a " * 40_000) for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    own = {w: (c - lm.DISCOUNT + lm.DISCOUNT * v / (v + 1)) / n for w, c in counts.items()} | {"other": lm.DISCOUNT * v / (v + 1) / n}
    ends = {"a": 1, "b": 1, "c": 0, "d": 1, "other": 0, "new": 0}
    for before in ("a", "d", "new"):
        # A text's probability is that of its words and its end; take out all but the second word's.
        share = lambda w: lm.PAIR_SHARE * counts[w] / (counts[w] + lm.HALF_SHARE_COUNT)
        end_after = lambda w: (1 - share(w)) * own[None] + share(w) * ends[w] / max(counts[w], 1)
        first = got[before] / end_after(before)
        second = [got[f"{before} {w}"] / first / end_after(w) for w in ("a", "b", "c", "d", "other")]
        assert sum(second) + end_after(before) == pytest.approx(1, abs=1e-3), before


def test_coded_counts():
    counts = np.unique(np.geomspace(1, 2**46, 5000).astype(np.int64))
    assert lm.decoded_counts(lm.coded_counts(counts)) == pytest.approx(counts, rel=4e-4)
    small = np.arange(lm.EXACT_COUNTS)
    assert (lm.decoded_counts(lm.coded_counts(small)) == small).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (2, "a " * 100_000, 0), (None, "a b", 0)], "doc_id long, text string, lm int")
    got = [r.lm for r in lm.score_documents(docs, docs).collect()]
    assert [g.n_tokens for g in got] == [1, 1, 100_001, 3] and all(math.isfinite(g.score) for g in got)
    assert {r.lm.n_known for r in lm.score_documents(docs, docs.limit(0)).collect()} == {0}
    assert lm.score_documents(docs.limit(0), docs).count() == 0


def test_scores_do_not_depend_on_how_many_words_are_counted_at_once(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    want = {r.doc_id: r.lm for r in lm.score_documents(docs, docs).collect()}
    assert [(s.start, s.stop) for s in lm.slices(np.array([3000, 5, 7, 1000]), 1000)] == [(0, 3), (3, 4)]
    monkeypatch.setattr(lm, "WORDS_AT_ONCE", 1000)
    monkeypatch.setattr(lm, "SCORED_AT_ONCE", 500)
    cloudpickle.register_pickle_by_value(lm)  # else the workers would not see the smaller number
    try:
        assert {r.doc_id: r.lm for r in lm.score_documents(docs, docs).collect()} == want
    finally:
        cloudpickle.unregister_pickle_by_value(lm)
