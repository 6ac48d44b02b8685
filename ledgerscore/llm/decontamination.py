"""Search for benchmark items in documents by latent semantic retrieval.

Documents are read as passages of words. A randomised singular value decomposition of the
passages' TF-IDF matrix finds what most passages share; every word gets a short latent vector
outside of those directions. A passage is the sum of its words' vectors, and passages close to a benchmark item by
cosine are candidates. A candidate counts as a leak if it holds most of the item's words in order
(the longest common subsequence), or a good part of them and the item's answer: a paraphrase.
Very short items are looked up word by word instead.

Words are hashed to a fixed number of terms, so the model has a fixed size however large the
corpus is. Document frequencies and latent directions are fitted on the passages of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_digest

from ledgerscore.session import ensure_checkpoint_dir

TERMS = 1 << 14
RANK = 64
#: Leading directions of the passages that are taken out of the latent space.
TOPICS = 16
PASSAGE_WORDS = 32
POWER_ROUNDS = 2
#: Texts are multiplied in slices of about so many words, which fit into a processor's cache.
WORDS_AT_ONCE = 1 << 16

#: Candidate windows are 2, 4, 8, ... steps long, up to the longest item. They begin at every step,
#: those of more than 8 steps at every eighth of their length.
STEP_WORDS = 8
MIN_COSINE = 0.4
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.6
#: Without an answer column, the last words of an item stand for its answer.
ANSWER_WORDS = 5
#: Shorter items say too little for a cosine; they leak where all their words stand in a row.
MIN_ITEM_WORDS = 8
ITEMS_AT_ONCE = 20_000
ITEM_WORDS_AT_ONCE = 1_000_000

#: ASCII signs become spaces; other bytes stay.
SIGNS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(SIGNS).split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def terms_of(words: list[bytes]) -> np.ndarray:
    return (hashes_of(words) % np.uint64(TERMS)).astype(np.int64)


def phrase_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n words in a row."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(out)]
    return out


def _summed(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of packed arrays of one fixed shape, combined in a tree of tasks."""
    zero = np.zeros(shape)
    return parts.rdd.map(lambda r: np.frombuffer(r[0]).reshape(shape)).treeAggregate(zero, lambda a, b: a + b, lambda a, b: a + b, depth=3)


@dataclass
class TermRuns:
    """The words of some texts in the order of their terms: every run holds one term."""

    terms: np.ndarray
    #: Where each passage starts among the words.
    starts: np.ndarray
    #: The passage of every word, in the order of terms.
    passages: np.ndarray
    #: The terms that occur, and where the run of each starts.
    held: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> TermRuns:
        terms = np.concatenate(texts)
        ends = np.cumsum([len(t) for t in texts])
        starts = np.concatenate([np.arange(end - len(t), end, PASSAGE_WORDS) for t, end in zip(texts, ends)])
        passage = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(terms)))
        order = np.argsort(terms, kind="stable")  # a radix sort, as terms have 16 bits
        ordered = terms[order]
        first = np.flatnonzero(np.diff(ordered, prepend=ordered[0] ^ 1))
        return cls(terms, starts, passage[order], ordered[first], first)


def _term_runs(batches: Iterator[pd.DataFrame]) -> Iterator[TermRuns]:
    """The packed terms of all texts with a word, in slices of about `WORDS_AT_ONCE` words."""
    texts, size = [], 0
    for batch in batches:
        for packed in batch["terms"]:
            if packed:
                texts.append(np.frombuffer(packed, "<u2"))
                size += len(texts[-1])
            if size >= WORDS_AT_ONCE:
                yield TermRuns.of(texts)
                texts, size = [], 0
    if texts:
        yield TermRuns.of(texts)


def passage_frequencies(packed: DataFrame) -> tuple[int, np.ndarray]:
    """The number of passages, and how many hold each term; `terms` has the packed terms of a text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(TERMS + 1)
        for runs in _term_runs(batches):
            new = np.diff(runs.passages, prepend=-1) != 0
            new[runs.first] = True
            total[runs.held] += np.add.reduceat(new, runs.first, dtype=np.int64)
            total[TERMS] += len(runs.starts)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    found = _summed(packed.mapInPandas(count, "counts binary"), (TERMS + 1,))
    return int(found[TERMS]), found[:TERMS]


def latent_terms(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The latent vector of every term (`TERMS` x `RANK`), by randomised SVD over Spark tasks.

    Each round multiplies the passage matrix and its transpose with a thin matrix in the tasks
    and makes the sum orthonormal again. The leading directions found this way are what unrelated
    passages share, such as language, topic and boilerplate. Cosines within them would pair up
    whole topics, so the words are described by a Gaussian sketch of all other directions. The
    vectors hold the squared inverse document frequency.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([terms_of(words_of(t)).astype("<u2").tobytes() for t in texts])

    coded = docs.where(F.col(text).isNotNull()).select(packed(text).alias("terms")).checkpoint()
    passages, holding = passage_frequencies(coded)
    idf = np.log((1 + passages) / (1 + holding)) ** 2

    def multiply(thin: np.ndarray) -> np.ndarray:
        sent = docs.sparkSession.sparkContext.broadcast((thin * idf[:, None]).astype(np.float32))

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weighted, out = sent.value, np.zeros((TERMS, thin.shape[1]))
            for runs in _term_runs(batches):
                norms = np.add.reduceat(idf[runs.terms] ** 2, runs.starts)
                product = np.add.reduceat(weighted.take(runs.terms, axis=0), runs.starts) / np.maximum(norms, 1e-9).astype(np.float32)[:, None]
                out[runs.held] += np.add.reduceat(product.take(runs.passages, axis=0), runs.first)
            yield pd.DataFrame({"sums": [(out * idf[:, None]).tobytes()]})

        return _summed(coded.mapInPandas(part, "sums binary"), thin.shape)

    draw = np.random.default_rng(0)
    topics = np.linalg.qr(draw.standard_normal((TERMS, TOPICS)))[0]
    for _ in range(POWER_ROUNDS):
        topics = np.linalg.qr(multiply(topics))[0]
    sketch = draw.standard_normal((TERMS, RANK))
    return (idf[:, None] * (sketch - topics @ (topics.T @ sketch))).astype(np.float32)


def common_length(masks: dict[bytes, int], n: int, words: list[bytes], least: float = 0) -> int:
    """Length of the longest common subsequence; `masks` has the places of each of the n words.

    It can't be longer than the number of words that occur among the n; if those are fewer than
    `least`, the answer is 0.
    """
    shared = list(filter(None, map(masks.get, words)))
    if len(shared) < least:
        return 0
    full = free = (1 << n) - 1
    for mask in shared:
        hit = free & mask
        free = ((free + hit) | (free - hit)) & full
    return n - free.bit_count()


def word_places(words: list[bytes]) -> dict[bytes, int]:
    places: dict[bytes, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]


@dataclass
class BenchmarkItems:
    """A block of benchmark items, ready to be searched in texts."""

    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]

    def __post_init__(self):
        self.places = [word_places(w) for w in self.words]
        self.answer_places = [word_places(w) for w in self.answers]
        # Each item is compared with windows of the length nearest to its own.
        longest = max(map(len, self.words))
        sizes = [2 * STEP_WORDS]
        while sizes[-1] < longest:
            sizes.append(2 * sizes[-1])
        scale = np.array([np.abs(np.log(np.array(sizes) / len(w))).argmin() if len(w) >= MIN_ITEM_WORDS else -1 for w in self.words])
        self.scales = [(size // STEP_WORDS, own) for k, size in enumerate(sizes) if len(own := np.flatnonzero(scale == k))]
        self.phrases: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero(scale < 0).tolist():
            n = len(self.words[i])
            self.phrases.setdefault(n, {}).setdefault(int(phrase_hashes(hashes_of(self.words[i]), n)[0]), []).append(i)
        self.phrase_keys = {n: np.array(sorted(found), np.uint64) for n, found in self.phrases.items()}

    def leaks(self, text: str | None, latent: np.ndarray, vectors: np.ndarray) -> list[dict]:
        """The items that a text leaks, each with its best candidate."""
        words = words_of(text)
        if not words:
            return []
        hashes = hashes_of(words)
        best = self._short_leaks(words, hashes)
        sums = np.add.reduceat(latent.take((hashes % np.uint64(TERMS)).astype(np.int64), axis=0), np.arange(0, len(words), STEP_WORDS))
        running = np.concatenate((np.zeros((1, RANK)), np.cumsum(sums, axis=0, dtype=np.float64)))
        for steps, own in self.scales:
            last = max(0, len(sums) - steps)
            starts = np.append(np.arange(0, last, max(1, steps // 8)), last)
            ends = np.minimum(starts + steps, len(sums))
            windows = _unit((running.take(ends, axis=0) - running.take(starts, axis=0)).astype(np.float32))
            cosines = windows @ vectors[own].T
            for i, k in zip(*np.divmod(np.flatnonzero(cosines >= MIN_COSINE), len(own))):
                item, at = int(own[k]), int(starts[i])
                found = self._check(item, words, at * STEP_WORDS, (at + steps) * STEP_WORDS)
                if found and (item not in best or found["overlap"] > best[item]["overlap"]):
                    best[item] = found | {"cosine": float(cosines[i, k])}
        return [best[i] for i in sorted(best)]

    def _short_leaks(self, words: list[bytes], hashes: np.ndarray) -> dict[int, dict]:
        """The items under `MIN_ITEM_WORDS` words that stand in a text, each at its first place."""
        best: dict[int, dict] = {}
        for n, keys in self.phrase_keys.items():
            found = phrase_hashes(hashes, n)
            hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found)
            values, first = np.unique(found[hits], return_index=True)
            for value, at in zip(values.tolist(), hits[first].tolist()):
                for item in self.phrases[n][value]:
                    if words[at:at + n] == self.words[item]:
                        best[item] = self._check(item, words, at, at + n) | {"cosine": 1.0}
        return best

    def _check(self, item: int, words: list[bytes], start: int, end: int) -> dict | None:
        """Compare the words around a candidate window with the item, and with its answer."""
        n = len(self.words[item])
        start = max(0, start - STEP_WORDS - n // 2)
        near = words[start:end + STEP_WORDS + n // 2]
        share = common_length(self.places[item], n, near, PARAPHRASE_SHARE * n) / n
        if share < PARAPHRASE_SHARE:
            return None
        answer = self.answers[item]
        answered = bool(answer) and common_length(self.answer_places[item], len(answer), near) == len(answer)
        if share < COPY_SHARE and not answered:
            return None
        return {"item": self.ids[item], "word": start, "overlap": share, "answered": answered}


def _item_blocks(benchmark: DataFrame, item: str, text: str, answer: str | None) -> Iterator[BenchmarkItems]:
    """The benchmark in blocks of bounded size."""
    rows, size = [], 0
    for row in benchmark.select(item, text, *([answer] if answer else [])).toLocalIterator():
        words = words_of(row[1])
        if words:
            size += len(words)
            rows.append((row[0], words, words_of(row[2]) if answer else words[-ANSWER_WORDS:]))
        if len(rows) == ITEMS_AT_ONCE or size >= ITEM_WORDS_AT_ONCE:
            yield BenchmarkItems(*map(list, zip(*rows)))
            rows, size = [], 0
    if rows:
        yield BenchmarkItems(*map(list, zip(*rows)))


def _search(sent: Broadcast, leak: T.StructType):
    """A column function that searches one block of items."""

    @F.pandas_udf(T.ArrayType(leak))
    def search(texts: pd.Series) -> pd.Series:
        items, latent, vectors = sent.value
        return pd.Series([items.leaks(t, latent, vectors) for t in texts], dtype=object)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
               item: str = "item_id", item_text: str = "text", answer: str | None = None) -> DataFrame:
    """Add `leaks`: the benchmark items that each text holds, with where and how well they match.

    Each leak has the `item`, the `word` from which it was compared, the `overlap` (share of the
    item's words found in order), whether the answer was found, and the latent `cosine`. Null and
    empty texts leak nothing, nor do items without a word. Benchmarks are searched in blocks, so any number of items works; no rows are shuffled.
    """
    context = docs.sparkSession.sparkContext
    leak = T.StructType([T.StructField("item", benchmark.schema[item].dataType), T.StructField("word", T.LongType()),
                         T.StructField("overlap", T.DoubleType()), T.StructField("answered", T.BooleanType()), T.StructField("cosine", T.DoubleType())])
    latent = latent_terms(docs, text)
    found = []
    for items in _item_blocks(benchmark, item, item_text, answer):
        vectors = _unit(np.stack([latent[terms_of(w)].sum(axis=0) for w in items.words])).astype(np.float32)
        found.append(_search(context.broadcast((items, latent, vectors)), leak)(text))
    return docs.withColumn("leaks", F.concat(F.array().cast(T.ArrayType(leak)), *found))
