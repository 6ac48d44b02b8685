"""Score reporting: statistics, bands, cohorts, chart tables and the analysis document.

Everything here is derived from a score summary with one row per distinct integer score
(at most 1,001 rows whatever the number of wallets): per score, the wallet count and the sums
of the cohort features. Statistics, bands, cohort means and histogram bins are then small
aggregates over that table, and the exact median comes from its cumulative counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Class labels of the ten 100-point score bands, lowest band first.
BAND_LABELS = ["Very Poor", "Poor", "Below Average", "Fair", "Average",
               "Above Average", "Good", "Very Good", "Excellent", "Outstanding"]
# Band names, lowest band first; the last band also holds 1000.
BAND_NAMES = [f"{100 * k}-{100 * k + 100}" for k in range(10)]

LOW_SCORE, HIGH_SCORE = 300, 700
HISTOGRAM_BINS = 20

LOW_FEATURES = {"avg_liquidations": "liquidation_count", "avg_consecutive_actions": "consecutive_same_actions",
                "avg_very_short_intervals": "very_short_intervals", "avg_days_active": "days_active"}
HIGH_FEATURES = {"avg_days_active": "days_active", "avg_deposit_to_borrow_ratio": "deposit_to_borrow_ratio",
                 "avg_repay_to_borrow_ratio": "repay_to_borrow_ratio", "avg_unique_reserves": "unique_reserves",
                 "avg_healthy_patterns": "healthy_patterns"}


def band_of(score: Column) -> Column:
    """Band number 0..9 of an integer score; 1000 falls in band 9."""
    return F.least(F.floor(score / 100), F.lit(9)).cast("int")


def score_summary(scored: DataFrame) -> DataFrame:
    """One row per distinct final_score: wallets and the cohort feature sums of those wallets.

    `scored` holds one row per wallet with final_score and the wallet features.
    """
    sums = []
    for name, feature in LOW_FEATURES.items():
        sums.append(F.sum(F.col(feature).cast("double")).alias(f"low_{name}"))
    for name, feature in HIGH_FEATURES.items():
        sums.append(F.sum(F.col(feature).cast("double")).alias(f"high_{name}"))
    return scored.groupBy(F.col("final_score").cast("int").alias("score")).agg(
        F.count(F.lit(1)).alias("wallets"), *sums)


def _with_global_columns(summary: DataFrame) -> DataFrame:
    # The summary has at most 1,001 rows, so unpartitioned windows over it are cheap.
    everything = Window.partitionBy()
    ordered = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("wallets").over(everything)
    mean = F.sum(F.col("score") * F.col("wallets")).over(everything) / total
    return (summary.withColumn("_total", total)
            .withColumn("_mean", mean)
            .withColumn("_before", F.coalesce(F.sum("wallets").over(ordered), F.lit(0))))


def analysis_document(summary: DataFrame) -> DataFrame:
    """One row: score_stats, score_distribution (all ten bands), low and high cohort sections.

    A cohort section is null when no wallet falls in it.
    """
    g = _with_global_columns(summary)
    total = F.first("_total")
    mid_lo = F.floor((F.col("_total") - 1) / 2)
    mid_hi = F.floor(F.col("_total") / 2)

    def holds(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("wallets"))

    median = (F.max(F.when(holds(mid_lo), F.col("score"))) + F.max(F.when(holds(mid_hi), F.col("score")))) / 2.0
    n = F.sum("wallets")
    variance = F.sum(F.col("wallets") * (F.col("score") - F.col("_mean")) ** 2) / (n - 1)
    stats = F.struct(
        F.first("_mean").cast("double").alias("mean"),
        median.cast("double").alias("median"),
        F.when(n > 1, F.sqrt(variance)).cast("double").alias("std"),
        F.min("score").cast("int").alias("min"),
        F.max("score").cast("int").alias("max"),
    )
    band_counts = [F.sum(F.when(band_of(F.col("score")) == k, F.col("wallets")).otherwise(F.lit(0))).cast("bigint")
                   for k in range(10)]
    distribution = F.map_from_arrays(F.array(*[F.lit(b) for b in BAND_NAMES]), F.array(*band_counts))

    def cohort(prefix: str, cond: Column, features: dict) -> Column:
        count = F.sum(F.when(cond, F.col("wallets")).otherwise(F.lit(0))).cast("bigint")
        fields = [count.alias("count")]
        for name in features:
            fields.append((F.sum(F.when(cond, F.col(f"{prefix}_{name}"))) / count).cast("double").alias(name))
        return F.when(count > 0, F.struct(*fields))

    low = cohort("low", F.col("score") < LOW_SCORE, LOW_FEATURES)
    high = cohort("high", F.col("score") >= HIGH_SCORE, HIGH_FEATURES)
    doc = g.agg(stats.alias("score_stats"), distribution.alias("score_distribution"),
                low.alias("low_score_behavior"), high.alias("high_score_behavior"), total.alias("_total"))
    return doc.select("score_stats", "score_distribution", "low_score_behavior", "high_score_behavior")


def score_stats(summary: DataFrame) -> DataFrame:
    """Mean, median, sample standard deviation (null for one wallet), minimum and maximum."""
    return analysis_document(summary).select("score_stats.*")


def low_cohort(summary: DataFrame) -> DataFrame:
    """Profile of wallets scoring below 300; no row when there are none."""
    return (analysis_document(summary).filter(F.col("low_score_behavior").isNotNull())
            .select("low_score_behavior.*"))


def high_cohort(summary: DataFrame) -> DataFrame:
    """Profile of wallets scoring 700 or more; no row when there are none."""
    return (analysis_document(summary).filter(F.col("high_score_behavior").isNotNull())
            .select("high_score_behavior.*"))


def score_bands(summary: DataFrame) -> DataFrame:
    """Ten rows, every band listed: band_no, band, wallets, share_pct and label."""
    counts = [F.sum(F.when(band_of(F.col("score")) == k, F.col("wallets")).otherwise(F.lit(0))).cast("bigint")
              for k in range(10)]
    one = summary.agg(F.array(*counts).alias("_counts"), F.sum("wallets").alias("_total"))
    # Without wallets the aggregate still yields one row, with a null total.
    rows = one.select(F.posexplode("_counts").alias("band_no", "wallets"), F.col("_total"))
    total = F.coalesce(F.col("_total"), F.lit(0))
    share = F.when(total > 0, F.col("wallets") * 100.0 / total).otherwise(F.lit(0.0))
    names = F.array(*[F.lit(b) for b in BAND_NAMES])
    labels = F.array(*[F.lit(b) for b in BAND_LABELS])
    return rows.select(
        F.col("band_no").cast("int").alias("band_no"),
        F.get(names, F.col("band_no")).alias("band"),
        F.coalesce(F.col("wallets"), F.lit(0)).cast("bigint").alias("wallets"),
        share.cast("double").alias("share_pct"),
        F.get(labels, F.col("band_no")).alias("label"),
    )


def score_histogram(summary: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins between the observed minimum and maximum score; bin `bins` holds the maximum.

    When all scores are equal the range is widened by 0.5 on both sides. Every bin is listed.
    """
    g = (summary.withColumn("_lo", F.min("score").over(Window.partitionBy()))
         .withColumn("_hi", F.max("score").over(Window.partitionBy())))
    lo = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo").cast("double"))
    hi = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi").cast("double"))
    g = g.withColumn("lo", lo).withColumn("hi", hi).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    s = F.col("score").cast("double")
    guess = F.least(F.greatest(F.floor((s - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))

    def lower_of(b: Column) -> Column:
        return F.col("lo") + (b - 1) * F.col("w")

    def upper_of(b: Column) -> Column:
        return F.col("lo") + b * F.col("w")

    # Correct the arithmetic guess so that lower <= s < upper holds exactly.
    b = (F.when((guess > 1) & (s < lower_of(guess)), guess - 1)
         .when((guess < bins) & (s >= upper_of(guess)), guess + 1)
         .otherwise(guess))
    per_bin = g.groupBy(b.cast("int").alias("bin")).agg(F.sum("wallets").alias("wallets"),
                                                          F.first("lo").alias("lo"), F.first("w").alias("w"))
    one = per_bin.agg(F.map_from_entries(F.collect_list(F.struct("bin", "wallets"))).alias("_m"),
                      F.first("lo").alias("lo"), F.first("w").alias("w"))
    rows = one.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "w", "_m")
    return rows.filter(F.col("lo").isNotNull()).select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("wallets"),
    )


def score_points(scored: DataFrame, x: str) -> DataFrame:
    """Distinct (x, final_score) pairs with the number of wallets at each, the data of a scatter chart."""
    return scored.groupBy(x, "final_score").agg(F.count(F.lit(1)).alias("wallets"))


def overview(tx: DataFrame) -> DataFrame:
    """Wallets, kept transactions, first and last event time, and transactions per wallet.

    Two-level aggregation: per wallet first (partial aggregation before the shuffle), then one row.
    """
    per_wallet = tx.groupBy("wallet").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"),
                                          F.max("ts").alias("t1"))
    return per_wallet.agg(
        F.count(F.lit(1)).cast("bigint").alias("wallets"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    ).withColumn("avg_transactions_per_wallet",
                 F.when(F.col("wallets") > 0, F.col("transactions") / F.col("wallets")).cast("double"))


def _decimals(x: Column, d: int) -> Column:
    """Half-to-even rounding to d decimals, without thousands separators."""
    return F.regexp_replace(F.format_number(F.coalesce(x, F.lit(0.0)).cast("double"), d), ",", "")


def _percent(x: Column) -> Column:
    return F.concat(_decimals(F.coalesce(x, F.lit(0.0)) * 100.0, 1), F.lit("%"))


def _thousands(x: Column) -> Column:
    return F.format_number(F.coalesce(x, F.lit(0.0)).cast("double"), 0)


def report_metrics(document: DataFrame, overview_row: DataFrame) -> DataFrame:
    """The report's named values as text, one row per metric.

    Both inputs are single-row frames; they are combined through a one-row key, not a cross join.
    """
    doc = document.withColumn("_k", F.lit(1))
    ov = overview_row.withColumn("_k", F.lit(1))
    j = doc.join(ov, "_k")
    st, lo, hi = F.col("score_stats"), F.col("low_score_behavior"), F.col("high_score_behavior")
    na = F.lit("N/A")
    metrics = [
        ("total_wallets", F.col("wallets").cast("string")),
        ("mean_score", _decimals(st.getField("mean"), 1)),
        ("median_score", _decimals(st.getField("median"), 0)),
        ("std_dev", _decimals(st.getField("std"), 1)),
        ("score_range", F.concat_ws(" - ", st.getField("min").cast("string"), st.getField("max").cast("string"))),
        ("period", F.concat(F.date_format("first_ts", "yyyy-MM-dd"), F.lit(" to "), F.date_format("last_ts", "yyyy-MM-dd"))),
        ("total_transactions", F.col("transactions").cast("string")),
        ("avg_transactions", _decimals(F.col("avg_transactions_per_wallet"), 1)),
        ("low_count", F.coalesce(lo.getField("count").cast("string"), na)),
        ("low_avg_days", _decimals(lo.getField("avg_days_active"), 1)),
        ("low_avg_liquidations", _decimals(lo.getField("avg_liquidations"), 2)),
        ("low_avg_consecutive", _percent(lo.getField("avg_consecutive_actions"))),
        ("low_avg_short_intervals", _percent(lo.getField("avg_very_short_intervals"))),
        ("high_count", F.coalesce(hi.getField("count").cast("string"), na)),
        ("high_avg_days", _decimals(hi.getField("avg_days_active"), 1)),
        ("high_deposit_ratio", _thousands(hi.getField("avg_deposit_to_borrow_ratio"))),
        ("high_repay_ratio", _thousands(hi.getField("avg_repay_to_borrow_ratio"))),
        ("high_unique_reserves", _decimals(hi.getField("avg_unique_reserves"), 1)),
        ("high_healthy_patterns", _percent(hi.getField("avg_healthy_patterns"))),
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics])
    return j.select(F.inline(entries))


def band_report(ranking: DataFrame, document: DataFrame) -> DataFrame:
    """Score bands rebuilt from a saved ranking and analysis document: counts, share text, label.

    wallets is the document's count for the band (0 when absent); share divides by the number
    of ranked wallets and shows one decimal with a percent sign.
    """
    total = ranking.agg(F.count(F.lit(1)).alias("_ranked")).withColumn("_k", F.lit(1))
    doc = document.select("score_distribution").withColumn("_k", F.lit(1))
    j = doc.join(total, "_k")
    names = F.array(*[F.lit(b) for b in BAND_NAMES])
    labels = F.array(*[F.lit(b) for b in BAND_LABELS])
    rows = j.select(F.posexplode(names).alias("_i", "band"), "score_distribution", "_ranked")
    wallets = F.coalesce(F.element_at("score_distribution", F.col("band")), F.lit(0)).cast("bigint")
    share = F.when(F.col("_ranked") > 0, wallets * 100.0 / F.col("_ranked")).otherwise(F.lit(0.0))
    return rows.select(
        "band",
        wallets.alias("wallets"),
        F.concat(_decimals(share, 1), F.lit("%")).alias("share"),
        F.get(labels, F.col("_i")).alias("label"),
    )


def score_bands_sql(ranking_sql: str) -> str:
    """DuckDB statement for the ten score bands over a ranking query (wallet, final_score)."""
    labels = ", ".join(f"({k}, '{BAND_NAMES[k]}', '{BAND_LABELS[k]}')" for k in range(10))
    return f"""
WITH r AS ({ranking_sql}),
b(band_no, band, label) AS (VALUES {labels}),
c AS (SELECT CAST(least(final_score // 100, 9) AS INTEGER) AS band_no, count(*) AS n FROM r GROUP BY 1),
t AS (SELECT count(*) AS total FROM r)
SELECT CAST(b.band_no AS INTEGER) AS band_no, b.band, CAST(coalesce(c.n, 0) AS BIGINT) AS wallets,
       CASE WHEN t.total > 0 THEN 100.0 * coalesce(c.n, 0) / t.total ELSE 0.0 END AS share_pct, b.label
FROM b LEFT JOIN c USING (band_no), t ORDER BY band_no
"""


def score_stats_sql(ranking_sql: str) -> str:
    """DuckDB statement for mean, median, sample deviation, minimum and maximum of the scores."""
    return f"""SELECT avg(final_score) AS mean, CAST(median(final_score) AS DOUBLE) AS median,
       stddev_samp(final_score) AS std, CAST(min(final_score) AS INTEGER) AS min,
       CAST(max(final_score) AS INTEGER) AS max FROM ({ranking_sql})"""


def cohort_sql(ranking_sql: str, features_sql: str, low: bool) -> str:
    """DuckDB statement for the low (score < 300) or high (score >= 700) cohort profile."""
    cond = "final_score < 300" if low else "final_score >= 700"
    cols = LOW_FEATURES if low else HIGH_FEATURES
    means = ", ".join(f"avg(CAST({feature} AS DOUBLE)) AS {name}" for name, feature in cols.items())
    return f"""SELECT CAST(count(*) AS BIGINT) AS count, {means}
FROM ({ranking_sql}) r JOIN ({features_sql}) f USING (wallet) WHERE {cond} HAVING count(*) > 0"""


def overview_sql(transactions_sql: str) -> str:
    """DuckDB statement for the dataset overview."""
    return f"""SELECT CAST(count(DISTINCT wallet) AS BIGINT) AS wallets, CAST(count(*) AS BIGINT) AS transactions,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) / count(DISTINCT wallet) AS avg_transactions_per_wallet
FROM ({transactions_sql})"""


def score_points_sql(ranking_sql: str, features_sql: str, x: str) -> str:
    """DuckDB statement for the wallets at each (x, final_score) point."""
    return f"""SELECT {x}, final_score, CAST(count(*) AS BIGINT) AS wallets
FROM ({ranking_sql}) r JOIN ({features_sql}) f USING (wallet) GROUP BY 1, 2"""
