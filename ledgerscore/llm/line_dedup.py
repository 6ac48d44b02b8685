"""Removal of repeated lines across documents, including lines that differ by one word.

Two lines are near when one word inserted, deleted or replaced turns one into the other. Such
lines have a variant in common: the line itself or the line without one of its words. So all
variants are hashed and lines are joined on equal hashes, pairs are verified word by word, and
only the earliest line stays.

Emitting the variants of every line would multiply the corpus. But two near lines also share
their first or their last half (by words, for the longer one's length), so a count of halves
first finds the lines that can have a partner at all; only these emit variants. Hashes are
polynomials over word hashes, which gives every half and variant from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.columns import brought_back, set_aside
from ledgerscore.session import work_dir

#: Lines without a word only set others apart and are never removed.
MIN_WORDS = 1
#: Lines with fewer words are only removed as exact repeats: one word is too large a part of them.
NEAR_WORDS = 10
#: Columns with the keys of a line's halves.
HALVES = ("first_half", "last_half", "other_half")
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: The bytes between words: ASCII white space.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: Size of the filter of candidate lines; more lines make it less selective, never wrong.
FILTER_BITS = 1 << 26
WORDS_AT_ONCE = 100_000


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every word, a bounded number of words at once."""
    found = [np.empty(0, np.uint64)]
    for i in range(0, len(start), WORDS_AT_ONCE):
        first, last = start[i:i + WORDS_AT_ONCE], end[i:i + WORDS_AT_ONCE]
        part = data[first[0]:last[-1]]
        size = 1 << len(part).bit_length()
        sums = np.concatenate(([np.uint64(0)], np.cumsum((part + np.uint64(1)) * _powers(BASE, size)[:len(part)])))
        found.append(_mixed((sums[last - first[0]] - sums[first - first[0]]) * _powers(INVERSE, size)[first - first[0]]))
    return np.concatenate(found)


class HashedLines:
    """The lines of some texts with at least `MIN_WORDS` words, and hashes of their parts."""

    def __init__(self, texts: list[str]):
        self.data = "\n".join([*texts, ""]).encode()
        data = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = _word_hashes(data, starts, ends)

        breaks = np.flatnonzero(data == 10)
        upto = np.searchsorted(starts, breaks)
        counts = np.diff(upto, prepend=0)
        per_text = np.array([t.count("\n") + 1 for t in texts], np.int64)
        long = np.flatnonzero(counts >= MIN_WORDS)
        self.row = np.repeat(np.arange(len(texts)), per_text)[long]
        self.number = long - (np.cumsum(per_text) - per_text)[self.row]
        self.count, self.end = counts[long], upto[long]
        self.start = self.end - self.count
        self.bytes = np.stack((starts[self.start], ends[self.end - 1]), axis=1)

        size = 1 << (len(hashes) + 1).bit_length()
        self.inverse = _powers(INVERSE, size)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * _powers(BASE, size)[:len(hashes)])))
        self.hash = self.span(self.start, self.end)

    def words(self, i: int) -> str:
        """Line `i` from its first to its last word."""
        start, end = self.bytes[i]
        return self.data[start:end].decode()

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words from `start` to `end`."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def half_keys(self) -> np.ndarray:
        """Three keys per line: its first and last half, and the one that differs if its partner is a word longer.

        For a partner with one more word, the halves are those of that length: a line with an even number of
        words then has the same first half and a longer last one, any other line the reverse.
        """
        half, even = self.count // 2, self.count % 2 == 0
        first, last = self.span(self.start, self.start + half), self.span(self.start + half, self.end)
        other = np.where(even, self.span(self.start + half - even, self.end), self.span(self.start, self.start + half + 1))
        return np.stack([first, last + np.uint64(1), other + even.astype(np.uint64)]) * np.uint64(BASE)

    def variants(self, i: int) -> np.ndarray:
        """The hashes of line `i` without each of its words."""
        start, end = int(self.start[i]), int(self.end[i])
        at = np.arange(start, end)
        return (self.sums[at] - self.sums[start]) * self.inverse[start] + (self.sums[end] - self.sums[at + 1]) * self.inverse[start + 1]


def _hashed_batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, HashedLines]]:
    """Rows in slices of bounded text size, with their hashed lines."""
    for batch in batches:
        slices = (batch["text"].str.len().cumsum() // (6 * WORDS_AT_ONCE)).to_numpy()
        for _, part in batch.groupby(slices, sort=False):
            yield part, HashedLines(part["text"].tolist())


def _line_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part, found in _hashed_batches(batches):
        if len(found.row):
            yield pd.DataFrame({
                "row": part["row"].to_numpy()[found.row], "doc": part["doc"].array[found.row], "number": found.number,
                "line": found.hash.view(np.int64), "words": found.count,
            } | dict(zip(HALVES, np.where(found.count >= NEAR_WORDS, found.half_keys().view(np.int64), 0))))


def within_one_word(a: str, b: str) -> bool:
    """Whether the words of two lines differ by at most one insertion, deletion or replacement."""
    a, b = sorted((a.encode().split(), b.encode().split()), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: `row` (a hash of the document's key and text) and their numbers, `gone`.

    A line goes if an earlier line is equal to it in words or near it. Earlier means a smaller
    key, then the place in the document; null keys come last. The earlier line may itself be gone.
    """
    folder = work_dir(docs.sparkSession, "line-dedup")
    source = docs.where(F.col(text).isNotNull()).select(F.xxhash64(key, text).alias("row"), F.col(key).alias("doc"), F.col(text).alias("text"))
    doc_type = docs.schema[key].dataType.simpleString()
    halves = ", ".join(f"{h} bigint" for h in HALVES)
    source.mapInPandas(_line_keys, f"row bigint, doc {doc_type}, number bigint, line bigint, words bigint, {halves}").write.parquet(f"{folder}/lines")
    lines = docs.sparkSession.read.parquet(f"{folder}/lines").withColumn("place", F.struct(F.isnull("doc").alias("last"), "doc", "row", "number"))
    firsts = lines.groupBy("line").agg(F.min("place").alias("place"), F.max("place").alias("latest"))

    near = _near_lines(source, lines, firsts, folder)
    removed = (
        firsts.join(near, "line", "left")
        .where(F.col("near") | (F.col("place") != F.col("latest")))
        .select("line", F.when(F.col("near").isNull(), F.col("place")).alias("stays"))
    )
    gone = lines.join(removed, "line").where(~F.col("place").eqNullSafe(F.col("stays")))
    return gone.groupBy("row").agg(F.collect_set("number").alias("gone"))


def _near_lines(source: DataFrame, lines: DataFrame, firsts: DataFrame, folder: str) -> DataFrame:
    """Distinct lines with an earlier near line: `line`, `near` (true)."""
    spark = source.sparkSession
    halves = lines.where(F.col("words") >= NEAR_WORDS).select("line", F.explode(F.array(*HALVES)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("half")
    halves.join(shared, "half").select("line").distinct().write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates").join(firsts.select("line", "place"), "line")

    # A bitmap of fixed size tells the second reading of the texts which lines to emit.
    bit = F.pmod("line", F.lit(FILTER_BITS))
    marks = spark.read.parquet(f"{folder}/candidates").groupBy((bit / 32).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(pmod(line, {FILTER_BITS}) % 32))")).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[marks["at"]] = marks["bits"].to_numpy(np.int64)
    sent = spark.sparkContext.broadcast(bitmap)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, found in _hashed_batches(batches):
            at = found.hash.view(np.int64) % FILTER_BITS
            chosen = np.flatnonzero((sent.value[at // 32] >> (at % 32).astype(np.uint32) & 1 > 0) & (found.count >= NEAR_WORDS))
            for some in np.array_split(chosen, len(chosen) // 2000 + 1) if len(chosen) else ():
                yield pd.DataFrame({
                    "row": part["row"].to_numpy()[found.row[some]], "number": found.number[some], "line": found.hash[some].view(np.int64),
                    "words": [found.words(i) for i in some], "variants": [found.variants(i).view(np.int64) for i in some],
                })

    emitted = source.mapInPandas(emit, "row bigint, number bigint, line bigint, words string, variants array<bigint>")
    # Documents that repeat key and text emit a line more than once. It is dropped where the join has brought it together.
    emitted.join(candidates.select("line", "place", F.col("place.row").alias("row"), F.col("place.number").alias("number")),
                 ["line", "row", "number"]).dropDuplicates(["line", "row", "number"]).select(
        "line", "place", "words", "variants").write.parquet(f"{folder}/variants")
    whole = spark.read.parquet(f"{folder}/variants")
    # Place 0 stands for the line itself. Most variants belong to one line only, so all else is left to the others.
    variants = whole.select("line", F.posexplode(F.concat(F.array("line"), "variants")).alias("at", "variant"))
    several = variants.groupBy("variant").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("variant")
    variants.join(several, "variant").join(whole.select("line", "place"), "line").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Lines that are equal without the word at one place are near each other: link all to the earliest.
    earliest = shared.groupBy("variant", "at").agg(F.min(F.struct("place", "line")).alias("first"))
    replaced = shared.join(earliest, ["variant", "at"]).where("line != first.line").select("line", F.col("first.line").alias("other"))
    # A line that equals another one without a word: the later of the two is linked to the earlier.
    pairs = shared.where("at > 0").join(shared.where("at = 0").select("variant", F.col("place").alias("short")), "variant")
    later = F.col("place") > F.col("short")
    inserted = pairs.select(F.when(later, F.col("line")).otherwise(F.col("variant")).alias("line"),
                            F.when(later, F.col("variant")).otherwise(F.col("line")).alias("other"))
    links = replaced.unionByName(inserted).distinct()

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_word(x, y) for x, y in zip(a, b)], dtype=bool)

    texts = whole.select("line", "words")
    checked = links.join(texts, "line").join(texts.select(F.col("line").alias("other"), F.col("words").alias("other_words")), "other")
    return checked.where(verified("words", "other_words")).select("line").distinct().withColumn("near", F.lit(True))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of `docs` without its repeated lines, and `lines_removed` (bigint).

    Lines without a word stay. A text may end up empty; a null text stays null. Rows that
    repeat both key and text count as one document, so they keep the same lines. Other columns stay
    as they are, but for one named `lines_removed`.
    """
    gone = repeated_lines(docs, key, text).withColumnRenamed("row", "_row").withColumnRenamed("gone", "_gone")

    @F.pandas_udf("string")
    def rest(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([
            t if n is None else "\n".join(line for i, line in enumerate(t.split("\n")) if i not in drop)
            for t, n in zip(texts, numbers) for drop in [set(() if n is None else n)]], dtype=object)

    # A later filter on the text would otherwise be moved below this step, with a second copy of it.
    rest = rest.asNondeterministic()
    joined = docs.select(*set_aside(docs), F.xxhash64(key, text).alias("_row")).join(gone, "_row", "left")
    given_text = f"given{docs.columns.index(text)}"
    return joined.withColumn(given_text, rest(given_text, "_gone")).select(
        *brought_back(docs, ("lines_removed",)), F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long").alias("lines_removed"))
