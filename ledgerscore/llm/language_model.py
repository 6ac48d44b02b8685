"""Language-model scores of documents from a word-pair trie in Elias-Fano coded files.

The probability of a word rests on how often it follows the word before it and, where that word is
rare or unknown, on its own frequency. After any word, all probabilities add up to one.
Words are stored in a trie by the last word first: one level has the words with their counts, the
next has the words that precede each of them with their counts. An entry of the second level
begins with its word's place in the first, which takes the place of pointers. The trie is cut into
shards by word. A shard's levels are monotone integer sequences in Elias-Fano code, in one file;
readers load one file at a time and search its levels in their coded form.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerscore.session import work_dir

END = np.int64(1)
#: Share of the word before in a probability, if that word is frequent, and the count at which it has half of it.
PAIR_SHARE = 0.5
HALF_SHARE_COUNT = 3
DISCOUNT = 0.5
WORDS_PER_SHARD = 500_000
PAIRS_PER_SHARD = 1_000_000
#: Counts of pairs take two bytes: exact below this number, and in 1,024 steps for each doubling above it.
EXACT_COUNTS = 1 << 15
BEFORE_BITS = 40
#: Words that are counted at once, unless one text is longer. Scoring holds more numbers for each word.
WORDS_AT_ONCE = 1 << 20
SCORED_AT_ONCE = 1 << 18


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words (A-Z in lower case) and of its end."""
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64), END)


def slices(sizes: np.ndarray, words: int) -> Iterator[slice]:
    """Texts of such numbers of words in order, in slices of about `words` words."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // words)) + 1
    return map(slice, [0, *cuts], [*cuts, len(sizes)])


def elias_fano(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """A monotone sequence as packed low bits and a bitmap of high parts in unary code."""
    # With up to 56 low bits, every value's low bits lie within eight bytes.
    low = min(56, max(0, int(math.log2(max(1, universe // max(1, len(values)))))))
    bits = np.empty((len(values), low), np.uint8)
    for k in range(low):
        bits[:, k] = values >> np.uint64(k) & np.uint64(1)
    high = (values >> np.uint64(low)).astype(np.int64) + np.arange(len(values))
    ones = np.zeros(int(high[-1]) + 1 if len(high) else 0, np.uint8)
    ones[high] = 1
    return {"low": np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)), "high": np.packbits(ones), "shape": np.array([len(values), low])}


class CodedSequence:
    """An Elias-Fano code that is searched without decoding it."""

    def __init__(self, coded: dict[str, np.ndarray]):
        self.n, self.low = map(int, coded["shape"])
        self.bytes = np.ascontiguousarray(coded["low"])
        # Eight bytes from every byte on, as one overlapping view.
        self.from_byte = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=(1,))
        # The k-th zero of the bitmap ends the values with the high part k.
        bits = np.unpackbits(coded["high"])
        zeros = np.append(np.flatnonzero(bits == 0), len(bits))
        self.ends = np.concatenate(([0], zeros - np.arange(len(zeros))))

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low
        return self.from_byte[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        high = np.minimum(values >> np.uint64(self.low), np.uint64(len(self.ends) - 1)).astype(np.int64)
        start, end = self.ends[high], self.ends[np.minimum(high + 1, len(self.ends) - 1)]
        out = np.full(len(values), -1)
        open_ = np.flatnonzero(start < end)
        start, end, want = start[open_], end[open_] - 1, values[open_] & np.uint64((1 << self.low) - 1)
        while (start < end).any():
            middle = (start + end) >> 1
            below = self.low_bits(middle) < want
            start, end = np.where(below & (start < end), middle + 1, start), np.where(below, end, middle)
        out[open_] = np.where(self.low_bits(start) == want, start, -1)
        return out


def coded_counts(counts: np.ndarray) -> np.ndarray:
    """Counts as two-byte codes, off by at most 0.04 percent."""
    steps = np.round(np.log2(np.maximum(counts, EXACT_COUNTS) / EXACT_COUNTS) * 1024)
    return np.where(counts < EXACT_COUNTS, counts, np.minimum(EXACT_COUNTS + steps, 65535)).astype(np.uint16)


def decoded_counts(codes: np.ndarray) -> np.ndarray:
    codes = codes.astype(float)
    return np.where(codes < EXACT_COUNTS, codes, EXACT_COUNTS * 2 ** (np.maximum(codes - EXACT_COUNTS, 0) / 1024))


def _before_key(row: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A preceding word relative to the row of the word it precedes: monotone within a shard."""
    return row.astype(np.uint64) << np.uint64(BEFORE_BITS) | before.view(np.uint64) >> np.uint64(64 - BEFORE_BITS)


class TrieShard:
    """One shard of the trie: exact counts of its words, and coded counts of its word pairs."""

    def __init__(self, data: bytes):
        parts = np.load(io.BytesIO(data))
        level = lambda name: CodedSequence({k: parts[f"{name}_{k}"] for k in ("low", "high", "shape")})
        self.words, self.counts, self.pairs, self.pair_counts = level("words"), parts["counts"], level("pairs"), parts["pair_counts"]

    @staticmethod
    def packed(words: np.ndarray, counts: np.ndarray, pair_words: np.ndarray, before: np.ndarray, pair_counts: np.ndarray) -> bytes:
        order = np.argsort(words.view(np.uint64))
        words = words.view(np.uint64)[order]
        keys = _before_key(np.searchsorted(words, pair_words.view(np.uint64)), before)
        keys, first = np.unique(keys, return_index=True)
        levels = {"words": elias_fano(words, 2**64), "pairs": elias_fano(keys, max(1, len(words)) << BEFORE_BITS)}
        out = io.BytesIO()
        np.savez(out, counts=counts[order], pair_counts=coded_counts(pair_counts[first]),
                 **{f"{name}_{k}": v for name, level in levels.items() for k, v in level.items()})
        return out.getvalue()

    def lookup(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs, and how often after the word before it (0 if never)."""
        counts, pair_counts = np.zeros(len(words)), np.zeros(len(words))
        row = self.words.find(words.view(np.uint64))
        known = np.flatnonzero(row >= 0)
        counts[known] = self.counts[row[known]]
        at = self.pairs.find(_before_key(row[known], before[known]))
        pair_counts[known[at >= 0]] = decoded_counts(self.pair_counts[at[at >= 0]])
        return counts, pair_counts


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [tokens(t) for t in batch["text"]]
        for part in slices(np.array([len(t) for t in texts]), WORDS_AT_ONCE) if texts else ():
            words = np.concatenate(texts[part])
            before = np.concatenate(([END], words[:-1]))
            order = np.lexsort((before, words))
            words, before = words[order], before[order]
            first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (before[1:] != before[:-1]))))
            yield pd.DataFrame({"word": words[first], "before": before[first], "n": np.diff(np.append(first, len(words)))})


def score_documents(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Add `lm`: the scores of each text under a model of the `training` texts.

    Its fields are `n_tokens` (words and one end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (log10 probability by smoothed counts alone) and `score` (log10
    probability by the trie). A null text is an empty one. Without training texts all words are
    unknown. A text is never cut, and every row is kept.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    counted = training.select(F.col(text).alias("text")).mapInPandas(_count_pairs, "word bigint, before bigint, n bigint")
    counted.groupBy("word", "before").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.groupBy("word").agg(F.sum("n").alias("count")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    vocabulary, total = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    shards = max(1, math.ceil(vocabulary / WORDS_PER_SHARD), math.ceil(pairs.count() / PAIRS_PER_SHARD))

    floor = DISCOUNT * vocabulary / (vocabulary + 1) if vocabulary else 1.0
    shard = F.pmod("word", F.lit(shards)).alias("shard")

    def write(key: tuple, own_words: pd.DataFrame, own_pairs: pd.DataFrame) -> pd.DataFrame:
        data = TrieShard.packed(*(own_words[c].to_numpy() for c in ("word", "count")), *(own_pairs[c].to_numpy() for c in ("word", "before", "n")))
        store, base = fs.FileSystem.from_uri(folder)
        part = f"{base}/trie/{key[0]}-{np.random.default_rng().integers(1 << 62)}"
        store.create_dir(f"{base}/trie")
        with store.open_output_stream(part) as out:
            out.write(data)
        store.move(part, f"{base}/trie/{key[0]}")
        return pd.DataFrame({"shard": [key[0]]})

    written = words.select("*", shard).groupBy("shard").cogroup(pairs.select("*", shard).groupBy("shard")).applyInPandas(write, "shard bigint")
    present = {r[0] for r in written.collect()}

    @F.pandas_udf("n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    def scores(texts: pd.Series) -> pd.DataFrame:
        found = [tokens(t) for t in texts]
        sizes = np.array([len(t) for t in found])
        word = np.concatenate(found)
        del found
        count, pair = np.zeros(len(word)), np.zeros(len(word))
        home = (word % shards).astype(np.int32)
        store, base = fs.FileSystem.from_uri(folder)
        for k in sorted(present):
            with store.open_input_file(f"{base}/trie/{k}") as f:
                shard = TrieShard(f.read())
            own = np.flatnonzero(home == k)
            for start in range(0, len(own), SCORED_AT_ONCE):
                at = own[start:start + SCORED_AT_ONCE]
                # Every text ends in the same token, so the first word follows the last one.
                count[at], pair[at] = shard.lookup(word[at], word[at - 1])
        ends = np.cumsum(sizes)
        return pd.concat([summed(sizes[part], *(x[ends[part][0] - sizes[part][0]:ends[part][-1]] for x in (count, pair))) for part in slices(sizes, SCORED_AT_ONCE)])

    def summed(sizes: np.ndarray, count: np.ndarray, pair: np.ndarray) -> pd.DataFrame:
        """The scores of some texts from the counts of their words."""
        plain = np.log10((count + 0.5) / (total + 0.5 * (vocabulary + 1)))
        own = (np.maximum(count - DISCOUNT, 0) + floor) / max(total, 1)
        known = np.roll(count, 1)
        share = PAIR_SHARE * known / (known + HALF_SHARE_COUNT)
        model = np.log10((1 - share) * own + share * pair / np.maximum(known, 1))
        starts = np.cumsum(sizes) - sizes
        per_text = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({"n_tokens": sizes, "n_known": per_text((count > 0).astype(np.int64)), "train_tokens": total,
                             "base_score": per_text(plain), "score": per_text(model)})

    return docs.withColumn("lm", scores(text))
