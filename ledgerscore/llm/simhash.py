"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Every text gets a 64-bit fingerprint: a bit is set when it is set in more than half of the
hashes of the text's word shingles. Texts are linked when their fingerprints differ in few bits.

Distinct fingerprints that agree on two of `max_bits + 2` bit blocks meet in one bucket, which
holds for every pair within the bound. In a bucket, a table of each fingerprint's Hamming
distances to fixed reference fingerprints rules pairs out: by the triangle inequality, the
distances of two fingerprints to any reference differ by no more than their own distance. Only
pairs that pass are compared bit by bit. A bucket yields a spanning forest of its links, never
all of them, and large buckets are cut into bounded pieces that meet pairwise.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerscore.llm.components import connected_components
from ledgerscore.session import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: Most fingerprints of a bucket that are compared in one piece with as many others.
PIECE = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Repeated
    shingles count again. A text with fewer words than a shingle is one shingle; one without
    words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at:at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Add the column `fingerprint` (bigint); a null text has no words."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(text))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every two of `max_bits + 2` blocks; a pair within the bound agrees under one of them."""
    edges = np.linspace(0, BITS, max_bits + 3).round().astype(int)
    blocks = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what the links between these distinct fingerprints connect, and no more."""
    codes = prints.view(np.uint64)
    table = np.bitwise_count(codes[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(codes)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            passed = np.flatnonzero(np.abs(table[left] - table[at]).max(axis=1) <= max_bits)
            near = passed[np.bitwise_count(codes[left[passed]] ^ codes[at]) <= max_bits]
            links += [(int(prints[at]), int(prints[x])) for x in left[near]]
            reached += left[near].tolist()
            left = np.delete(left, near)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints within `max_bits` bits of each other."""
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)))
    keyed = prints.select("fingerprint", F.posexplode(keys).alias("mask", "bits"))
    shared = keyed.groupBy("mask", "bits").count().where("count > 1")
    pieces = (
        keyed.join(shared, ["mask", "bits"])
        .withColumn("n", F.ceil(F.col("count") / PIECE))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "n"))
        .withColumn("piece", F.explode(F.expr(
            "CASE WHEN n = 1 THEN array(0L) ELSE "
            "transform(filter(sequence(0L, n - 1), x -> x != own), x -> least(x, own) * n + greatest(x, own)) END")))
    )

    @F.pandas_udf("a array<bigint>, b array<bigint>")
    def links(members: pd.Series) -> pd.DataFrame:
        found = [list(zip(*spanning_links(np.asarray(m, np.int64), max_bits))) or [(), ()] for m in members]
        return pd.DataFrame({"a": [x[0] for x in found], "b": [x[1] for x in found]})

    met = pieces.groupBy("mask", "bits", "piece").agg(F.collect_list("fingerprint").alias("members"))
    return met.select(links("members").alias("l")).select(F.inline(F.arrays_zip("l.a", "l.b")).alias("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its `key`, `fingerprint` and `component_id`.

    `component_id` is the smallest key among all texts that can be reached over links of at most
    `max_bits` differing bits, its own included. Null and empty texts share fingerprint zero and
    are linked like any other. Rows with a null key take part, but a null key never names a group
    unless the group has no other. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs.select(key, text), shingle, text).select(key, "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    named = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(lowest, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
