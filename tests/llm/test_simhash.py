import random

import numpy as np
import xxhash

from ledgerscore.llm import simhash
from ledgerscore.llm.components import connected_components


def plain_fingerprint(text, size):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    """Smallest index reachable, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if bin(prints[i] ^ prints[j]).count("1") <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_equals_plain_version():
    draw = random.Random(3)
    for text in [None, "", " \t\n", "One", "One two", "a\x1cb c\xa0d É e", *(" ".join(draw.choices(["The", "cat", "É", "sat\n"], k=n)) for n in range(40))]:
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3), repr(text)


def test_groups_equal_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "same", "same"]
    for _ in range(12):
        base = draw.choices(words, k=120)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(120)] = draw.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs, 3, 3).collect()}
    want = plain_groups([plain_fingerprint(t, 3) for t in texts], 3)
    assert [got[i] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 10


def test_large_bucket_is_cut_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 16)
    draw = np.random.default_rng(1)
    prints = np.unique((1 << draw.integers(0, 63, 300)) ^ (1 << draw.integers(0, 20, 300)))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 3)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_groups([int(p) for p in prints], 3)
    assert [got.get(int(p), int(p)) for p in prints] == [int(prints[g]) for g in want]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (300, 301), (301, 300)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 301: 300} or got == {**{i: 0 for i in range(201)}, 300: 300, 301: 300}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a b"), (None, "lone words here too"), (9, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs, 3, 3).collect()), key=str)
    assert got == [(7, 7), (7, 7), (9, 9), (None, 7), (None, None)]
    assert simhash.near_duplicate_groups(docs.limit(0), 3, 3).count() == 0
