"""Quality rules for documents: plain limits, and robust multivariate outliers.

Every document gets counts of its words, signs, repeated lines and repeated word windows. The
counts are turned into a vector of four shares. For each language and source, the centre and
covariance of these vectors are estimated by the minimum covariance determinant: repeatedly keep
the three quarters of the rows that lie nearest and estimate again from them, so that junk does
not move its own yardstick. A document far from its centre by Mahalanobis distance is rejected.
Sources with very few documents are judged by their whole language, and languages with very few
by all documents.

Everything runs as DataFrame expressions. Order statistics are taken of rounded values, so their
partial states stay small however many rows a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.columns import brought_back, set_aside
from ledgerscore.llm.joins import broadcast_if_small
from ledgerscore.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: The transformed statistics and, for each, the standard deviation below which differences mean nothing.
VECTOR = {"log_word_length": 0.08, "symbol_share": 0.06, "repeated_line_share": 0.12, "repeated_word_share": 0.12}
KEPT_SHARE = 0.75
#: Makes the covariance of the nearest three quarters of normal rows that of all rows, in four dimensions.
CONSISTENCY = 1.485
#: Squared distance that one in ten thousand normal rows exceeds in four dimensions.
MAX_DISTANCE = 23.5
ROUNDS = 6
#: Five rows for each dimension, the least from which a covariance is estimated.
MIN_GROUP_ROWS = 20


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `n_words`, `word_chars`, `n_symbols`, `n_lines`, `n_dup_lines`, `n_repeat_words`, `base_failed`.

    Words are runs of characters other than ASCII white space; a null text has none. `n_lines`
    counts lines that hold a word, `n_dup_lines` those equal to an earlier one, and
    `n_repeat_words` the words inside three-word windows that the text holds at least twice.
    `base_failed` marks texts under 50 words or with more than half of the words in such windows.
    Other columns of `docs` stay as they are, but those with the names of these statistics are replaced.
    Repeated rows are counted one by one.
    """
    whole = F.col("_text")
    blank = f"[{WHITE_SPACE}]+"
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    windows = F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
                          lambda i: F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(WINDOW))))
    counted = (
        docs.select(*set_aside(docs), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split(whole, blank), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(whole, WHITE_SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn("_windows", F.when(F.col("n_words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
        .drop("_words", "_lines")
    )
    # Windows in hash order with their places: equal neighbours are repeats. Each repeat covers
    # its three words up to the next one's start.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (
        counted.withColumn("_placed", F.when(repeats, placed))
        .withColumn("_at", F.array_sort(F.expr(
            "transform(filter(_placed, (x, k) -> get(_placed, k - 1).h <=> x.h OR get(_placed, k + 1).h <=> x.h), x -> x.i)")))
        .withColumn("n_repeat_words", F.expr(
            f"coalesce(aggregate(transform(_at, (i, k) -> least({WINDOW}, coalesce(get(_at, k + 1) - i, {WINDOW}))), 0L, (a, x) -> a + x), 0L)"))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .select(*brought_back(docs, STATISTICS), *STATISTICS)
    )


def statistic_vector() -> dict[str, Column]:
    """The transformed statistics of a row with at least one word."""
    return {
        "log_word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbol_share": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", "n_symbols")),
        "repeated_line_share": F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        "repeated_word_share": F.sqrt(F.col("n_repeat_words") / F.col("n_words")),
    }


def fit_outlier_limits(stats: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Robust centre and covariance of each group of documents, as one narrow row per group.

    `stats` comes from `text_statistics`; rows with `base_failed` take no part. A group is a
    language and source. With fewer than `MIN_GROUP_ROWS` rows it gets the limits of its whole
    language, and if that has fewer too, those of all rows. Null languages and sources count as
    empty names. Only if all rows together are fewer, there are no limits.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    rows = stats.where(~F.col("base_failed")).select(
        F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source"),
        *(x.alias(name) for name, x in statistic_vector().items()))
    counts = rows.groupBy("lang", "source").count().checkpoint()
    langs = counts.groupBy("lang").agg(F.sum("count").alias("lang_rows"), F.min("count").alias("least")).checkpoint()
    rare_langs = not langs.where(F.col("lang_rows") < MIN_GROUP_ROWS).isEmpty()

    # A row takes part in every pool that some group needs: its source, its language and all rows.
    large, large_lang = F.col("count") >= MIN_GROUP_ROWS, F.col("lang_rows") >= MIN_GROUP_ROWS
    own, whole_lang, everything = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    groups = counts.join(broadcast_if_small(langs), "lang").select(
        "lang", "source", F.when(large, own).when(large_lang, whole_lang).otherwise(everything).alias("pool"),
        F.array_compact(F.array(F.when(large, own), F.when(large_lang & (F.col("least") < MIN_GROUP_ROWS), whole_lang),
                                F.when(F.lit(rare_langs), everything))).alias("pools")).checkpoint()
    rows = rows.join(broadcast_if_small(groups.drop("pool")), ["lang", "source"]).select(F.explode("pools").alias("pool"), *VECTOR).checkpoint()

    # The start: medians, and quartile ranges as standard deviations.
    names = list(VECTOR)
    quartiles = rows.groupBy("pool").agg(F.count("*").alias("n"), *(
        F.percentile(F.round(F.col(x) * 1024), [0.25, 0.5, 0.75]).alias(x) for x in names)).where(F.col("n") >= MIN_GROUP_ROWS)
    limits = quartiles.select("pool", *(c for i, x in enumerate(names) for c in (
        (F.get(x, F.lit(1)) / 1024).alias(f"m{i}"), *(F.lit(0.0).alias(f"l{i}{j}") for j in range(i)),
        F.sqrt(((F.get(x, F.lit(2)) - F.get(x, F.lit(0))) / 1024 / 1.349) ** 2 + VECTOR[x] ** 2).alias(f"l{i}{i}")))).checkpoint()
    for _ in range(ROUNDS):
        limits = _concentrate(rows, limits).checkpoint()
    return groups.join(broadcast_if_small(limits), "pool").drop("pool", "pools").checkpoint()


def _concentrate(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Estimate every group again from the rows nearest to its centre."""
    names, grid = list(VECTOR), 64
    near = rows.join(broadcast_if_small(limits), "pool").select(
        "pool", *names, F.round(F.log1p(squared_distance({x: F.col(x) for x in names})) * grid).alias("d"))
    cut = near.groupBy("pool").agg(F.percentile("d", KEPT_SHARE).alias("cut")).checkpoint()
    kept = near.join(broadcast_if_small(cut), "pool").where(F.col("d") <= F.col("cut"))
    # Few rows underestimate how far normal rows lie out; fitted to simulated normal rows.
    n = F.count("*")
    widened = CONSISTENCY * (1 + 22 / n + 340 / (n * n))
    out = kept.groupBy("pool").agg(
        *(F.avg(x).alias(f"m{i}") for i, x in enumerate(names)),
        *((F.covar_pop(x, y) * widened + (VECTOR[x] ** 2 if x == y else 0)).alias(f"c{i}{j}")
          for i, x in enumerate(names) for j, y in enumerate(names[:i + 1])))
    # Cholesky factor of the covariance, row by row.
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("pool", *(c for i in range(len(names)) for c in (f"m{i}", *(f"l{i}{j}" for j in range(i + 1)))))


def squared_distance(vector: dict[str, Column]) -> Column:
    """Squared Mahalanobis distance of a row to its group's centre, by forward substitution."""
    solved: list[Column] = []
    for i, x in enumerate(vector.values()):
        rest = x - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * z for j, z in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def judge(stats: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add `distance` (squared) and `kept` to rows of `text_statistics`.

    `kept` is false where `base_failed` is true or the distance exceeds `MAX_DISTANCE`. Without
    limits, the distance is null and the base rules alone decide. Other columns stay as they are.
    """
    own = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = (F.coalesce("_own_lang", F.lit("")) == F.col("_lang")) & (F.coalesce("_own_source", F.lit("")) == F.col("_source"))
    rows = stats.select(*set_aside(stats), F.col(lang).alias("_own_lang"), F.col(source).alias("_own_source"), *STATISTICS)
    fitted = rows.join(broadcast_if_small(own), same, "left").withColumn(
        "distance", F.when(~F.col("base_failed"), squared_distance(statistic_vector())))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return fitted.select(*brought_back(stats, ("distance", "kept")), "distance", kept.alias("kept"))
