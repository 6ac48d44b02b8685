import hashlib
import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerscore.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(texts):
    """Links by comparing all token ranges of a text."""
    tokenizer, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    with open(A, encoding="utf-8") as f:
        a_bytes = token_alignment.byte_level_tokens(f.read())

    def b_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    found, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        sides = [], []
        if text:
            ids = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
            parts = [[a_bytes[i] for i in ids[0]], [b_bytes(i) for i in ids[1]]]
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                for side, own, part in zip(sides, ids, parts):
                    at = 0
                    for i, p in zip(own, part):
                        side.append((i, at, at + len(p)))
                        at += len(p)
        links = [(a, b) for a, s, e in sides[0] for b, t, f in sides[1] if max(s, t) < min(e, f)]
        for link in links:
            holders[link].add(n)
        ends = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in sides) for lo, hi in zip([0, *ends], ends))
        found.append([len(sides[0]), len(sides[1]), len(ends), len(links), groups, links])
    best = Counter()
    for (a, _), docs in holders.items():
        best[a] = max(best[a], len(docs))
    return [(*row[:5], sum(len(holders[x]) == best[x[0]] for x in row[5]), sum(len(holders[x]) for x in row[5])) for row in found]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    alphabet = ["the ", "cat", "cats ", "é", "€", "😀", " ", "\n", "12", "'s", "<|endoftext|>", "<s>", "ing", "un", "中文", "\t"]
    made = ["".join(draw.choices(alphabet, k=draw.randint(1, 40))) for _ in range(120)]
    return [None, "", " ", "▁", "a ▁ b", "the cat", "the cat", "the " * 700, *made]


def test_equals_a_plain_comparison_of_token_ranges(spark, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", 11)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string").repartition(3)
    rows = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, A, B).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts)


def test_counts_of_a_block():
    """Documents 0 and 9 link pair 5, the latter three times; document 2 links pair 8."""
    found = token_alignment.postings(np.array([5, 5, 5, 8, 5]), np.array([0, 9, 9, 2, 9]), 10)
    pairs, documents, links = token_alignment.pair_counts(SimpleNamespace(**found))
    assert (pairs.tolist(), documents.tolist(), links.tolist()) == ([5, 8], [2, 1], [4, 1])


def test_digests_repeated_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one cat"), (1, "one cat"), (1, "one cat"), (2, None)], "doc_id long, text string")
    digest = hashlib.sha256(plain_alignment(["one cat"])[0][4].encode()).hexdigest()
    rows = token_alignment.align_tokens(docs, A, B, digest_groups=True).collect()
    assert sorted((r.doc_id or 0, r.groups, r.n_links, r.count_sum) for r in rows) == [(0, digest, 2, 6), (1, digest, 2, 6), (1, digest, 2, 6), (2, "", 0, 0)]
    assert token_alignment.align_tokens(docs.limit(0), A, B).count() == 0


def test_a_long_text_without_breaks():
    with open(A, encoding="utf-8") as a, open(B, "rb") as b:
        aligner = token_alignment.TokenAligner(a.read(), b.read())
    for text in (" " * 3_000_000, "é" * 500_000):
        found = aligner.align([text])
        assert found["n_links"][0] >= found["n_groups"][0] > 0
