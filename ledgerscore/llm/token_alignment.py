"""How the tokens of two tokenizers line up in the same texts, and how common each aligned pair is.

Two tokens are linked where their bytes overlap. For every pair of token ids an inverted list tells
which documents link them: bitmaps over a block of documents, one for each binary digit of the number
of links (the multiplicity planes), with their zero bytes left out. The planes of a pair OR-merged and
popcounted give its documents; popcounts of the blocks add up, as blocks hold different documents.
The counts then go back to the blocks, whose postings hand them on to the documents.

Texts are read once. Blocks are written as a table; only bitmaps and counts are shuffled, and no
task holds more than one block's postings.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerscore.session import work_dir

#: A block ends at this many documents or characters; a longer text is a block of its own.
BLOCK_DOCUMENTS = 2048
BLOCK_CHARACTERS = 2_000_000
#: Longer texts are encoded by a slower library, as the fast one fails on very long runs of white space.
FAST_CHARACTERS = 500_000
#: How byte-level tokenizers split texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE tokenizer, by id, special tokens left out.

    Such vocabularies write printable bytes as themselves and the others as letters from U+0100 on.
    """
    model = json.loads(definition)["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    by_id = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items() if all(c in letters for c in token)}
    tokens = [by_id[i] for i in range(len(model["merges"]) + 256)]
    for k, merge in enumerate(model["merges"]):
        merged = "".join(merge.split(" ") if isinstance(merge, str) else merge)
        if bytes(letters[c] for c in merged) != tokens[256 + k]:
            raise ValueError("the vocabulary must list its merges in order")
    return tokens


class TokenAligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        a_bytes = byte_level_tokens(definition)
        self.encoder = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(a_bytes)}, special_tokens={})
        self.slow_encoder = Tokenizer.from_str(definition)
        self.slow_encoder.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        b_bytes = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            special = self.pieces.is_control(i) or self.pieces.is_unknown(i)
            b_bytes.append(b"" if special else bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        self.bytes = a_bytes, b_bytes
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.bytes]
        # Each id as text with the sign behind it: within a side, between the sides, between groups.
        self.texts = [f"{i}{sign}" for tokens, signs in zip(self.bytes, (",|", ",;")) for sign in signs for i in range(len(tokens))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both sides; none if the text is null or empty or either side changes its bytes."""
        if text:
            data = b" " + text.encode()
            fast = len(text) <= FAST_CHARACTERS
            a_ids = self.encoder.encode_ordinary(" " + text) if fast else self.slow_encoder.encode(" " + text, add_special_tokens=False).ids
            ids = a_ids, self.pieces.encode(text)
            if all(b"".join(map(tokens.__getitem__, i)) == data for tokens, i in zip(self.bytes, ids)):
                return ids
        return [], []

    def align(self, texts: list[str | None]) -> dict:
        """Align a block of texts: counts and groups of each, and the postings of all linked pairs."""
        ids = [self.encode(t) for t in texts]
        docs = np.arange(len(texts))
        sides = [np.array([i for pair in ids for i in pair[s]], np.int64) for s in (0, 1)]
        amounts = [np.array([len(pair[s]) for pair in ids]) for s in (0, 1)]
        owners = [np.repeat(docs, n) for n in amounts]
        ends = [np.cumsum(size[side]) for size, side in zip(self.sizes, sides)]

        # Between two neighbouring ends, of either side, exactly one token of each side is at work.
        marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 0, np.uint8)
        marks[ends[0]] |= 1
        marks[ends[1]] |= 2
        at = np.flatnonzero(marks)
        marks = marks[at]
        a, b = (np.cumsum(marks & bit > 0) - (marks & bit > 0) for bit in (1, 2))
        owner, shared = owners[0][a], at[marks == 3]
        return {
            "n_a": amounts[0], "n_b": amounts[1],
            "n_groups": np.bincount(owner[marks == 3], minlength=len(docs)), "n_links": np.bincount(owner, minlength=len(docs)),
            "groups": self._groups(sides, amounts, ends, shared),
        } | postings(sides[0][a] * len(self.bytes[1]) + sides[1][b], owner, len(docs))

    def _groups(self, sides: list[np.ndarray], amounts: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray) -> list[str]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
        groups = [np.searchsorted(shared, e) for e in ends]
        sizes = [np.bincount(g, minlength=len(shared)) for g in groups]
        # A group's tokens of side A stand before those of side B.
        place_a = np.arange(len(sides[0])) + (np.cumsum(sizes[1]) - sizes[1])[groups[0]]
        place_b = np.arange(len(sides[1])) + np.cumsum(sizes[0])[groups[1]]
        order = np.zeros(len(sides[0]) + len(sides[1]), np.int64)
        vocabulary = [len(t) for t in self.bytes]
        order[place_a] = sides[0] + vocabulary[0] * np.isin(ends[0], shared)
        order[place_b] = sides[1] + 2 * vocabulary[0] + vocabulary[1] * np.isin(ends[1], shared)
        borders = np.concatenate(([0], np.cumsum(amounts[0] + amounts[1])))
        return ["".join(map(self.texts.__getitem__, order[s:e].tolist()))[:-1] for s, e in zip(borders, borders[1:])]


def postings(pairs: np.ndarray, owners: np.ndarray, documents: int) -> dict:
    """The inverted lists of a block's links: its distinct pairs in order, and their multiplicity planes.

    A plane has one row of `width` bytes for each pair and one bit for each document. Only its bytes
    that are not zero are kept, with the distance of each from the one before.
    """
    cells, links = np.unique(pairs * documents + owners, return_counts=True)
    held, owner = np.divmod(cells, max(documents, 1))
    first = np.diff(held, prepend=-1) > 0
    width = (documents + 7) // 8
    place, bit = (np.cumsum(first) - 1) * width + owner // 8, (1 << owner % 8).astype(np.uint8)
    planes = []
    for digit in range(int(links.max(initial=0)).bit_length()):
        has = links >> digit & 1 > 0
        starts = np.flatnonzero(np.diff(place[has], prepend=-1))
        merged = np.bitwise_or.reduceat(bit[has], starts) if len(starts) else bit[:0]
        planes.append({"steps": np.diff(place[has][starts], prepend=0).astype("<u4").tobytes(), "bits": merged.tobytes()})
    return {"pairs": held[first].astype("<i8").tobytes(), "width": width, "planes": planes}


def planes_of(block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each plane of a block: links that one bit stands for, places of its bytes, and the bytes."""
    for digit, plane in enumerate(block.planes):
        yield 1 << digit, np.cumsum(np.frombuffer(plane["steps"], "<u4"), dtype=np.int64), np.frombuffer(plane["bits"], np.uint8)


def pair_counts(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's pairs, with the documents that link them and the number of links."""
    pairs = np.frombuffer(block.pairs, "<i8")
    if not len(pairs):
        return pairs, pairs, pairs
    worth, places, bits = zip(*planes_of(block))
    links = sum(w * np.bincount(p // block.width, np.bitwise_count(b), len(pairs)) for w, p, b in zip(worth, places, bits))
    places, bits = np.concatenate(places), np.concatenate(bits)
    order = np.argsort(places, kind="stable")
    starts = np.flatnonzero(np.diff(places[order], prepend=-1))
    merged = np.bitwise_or.reduceat(bits[order], starts)
    documents = np.bincount(places[order][starts] // block.width, np.bitwise_count(merged), len(pairs))
    return pairs, documents.astype(np.int64), links.astype(np.int64)


@lru_cache(maxsize=1)
def aligner_for(definition: str, model: bytes) -> TokenAligner:
    """One aligner for each Python worker, kept from task to task."""
    return TokenAligner(definition, model)


def write_blocks(docs: DataFrame, tokenizer_path: str, model_path: str, key: str, text: str, digest_groups: bool) -> DataFrame:
    """Align all texts in blocks and return the written table of blocks."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as a, open(model_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    plane = T.StructType([T.StructField("steps", T.BinaryType()), T.StructField("bits", T.BinaryType())])
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        *[T.StructField(c, T.ArrayType(T.LongType())) for c in COUNTS], T.StructField("groups", T.ArrayType(T.StringType())),
        T.StructField("pairs", T.BinaryType()), T.StructField("width", T.LongType()), T.StructField("planes", T.ArrayType(plane))])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, number = aligner_for(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            parts = batch["text"].str.len().fillna(0).cumsum() // BLOCK_CHARACTERS * len(batch) + np.arange(len(batch)) // BLOCK_DOCUMENTS
            for _, rows in batch.groupby(parts.to_numpy()):
                found = aligner.align(rows["text"].tolist())
                if digest_groups:
                    found["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]]
                yield pd.DataFrame([{"block": number, "keys": rows["key"].tolist()} | found])
                number += 1

    path = work_dir(spark, "token-alignment")
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(align, schema).write.parquet(path)
    return spark.read.parquet(path)


def score_pairs(blocks: DataFrame, vocabulary: int) -> DataFrame:
    """Every linked pair in the blocks that hold it, with its count of documents over all blocks and
    whether no pair of the same A token has a higher one: columns block, pair, documents, best."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                pairs, documents, _ = pair_counts(block)
                yield pd.DataFrame({"pair": pairs, "documents": documents})

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                yield pd.DataFrame({"pair": np.frombuffer(block.pairs, "<i8")}).assign(block=block.block)

    # An A token has at most as many pairs as there are B tokens.
    same = Window.partitionBy(F.expr(f"pair div {vocabulary}"))
    counts = blocks.select("pairs", "width", "planes").mapInPandas(count, "pair long, documents long")
    totals = counts.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("best", F.col("documents") == F.max("documents").over(same))
    return blocks.select("block", "pairs").mapInPandas(hold, "pair long, block long").join(totals, "pair")


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, key: str = "doc_id", text: str = "text",
                 digest_groups: bool = False) -> DataFrame:
    """One row for each document with its aligned tokens and how common their pairs are.

    Columns: `key`; `n_a` and `n_b` tokens; `n_groups` between byte offsets where tokens of both sides
    end; `n_links` of overlapping tokens; `groups` as `a1,a2|b1;a3|b2,b3`, or its SHA-256 with
    `digest_groups`, which keeps the written blocks small; `n_best` links whose pair is the most
    common one of its A token, ties included; `count_sum` of the documents that hold each link's pair.

    A null or empty text, or one whose bytes either tokenizer changes, has no tokens: its counts are
    zero and `groups` is empty. Repeated rows count as documents of their own and all come back.
    Other columns are ignored, whatever their names.
    """
    blocks = write_blocks(docs, tokenizer_path, model_path, key, text, digest_groups)
    with open(model_path, "rb") as f:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=f.read()).get_piece_size()
    result = T.StructType([T.StructField(key, docs.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("groups", T.StringType()), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def hand_out(found: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        """Give a block's documents the counts of their pairs."""
        parts = []
        for block in found.itertuples():
            scores = scores.sort_values("pair")
            documents, best = scores["documents"].to_numpy(np.int64), scores["best"].to_numpy(np.int64)
            sums = np.zeros((2, 8 * block.width), np.int64)
            for worth, place, bits in planes_of(block):
                at, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
                pair, owner = place[at] // block.width, place[at] % block.width * 8 + bit
                np.add.at(sums[0], owner, worth * best[pair])
                np.add.at(sums[1], owner, worth * documents[pair])
            n = len(block.keys)
            parts.append(pd.DataFrame({key: list(block.keys)} | {c: getattr(block, c) for c in COUNTS}
                                      | {"groups": block.groups, "n_best": sums[0][:n], "count_sum": sums[1][:n]}))
        return pd.concat(parts)

    return blocks.groupBy("block").cogroup(score_pairs(blocks, vocabulary).groupBy("block")).applyInPandas(hand_out, result)
