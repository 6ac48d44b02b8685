"""The 32 behavioural wallet features and the per-wallet tables behind them.

Every feature is an aggregate over a wallet's cleaned history. The plan is built from pieces
that stay balanced when one wallet holds a large share of all rows:

* order-dependent helpers (gaps, repeats, cycles, rolling spread) come from the skew-safe
  ordered history in `ordering.with_previous`;
* their distinct counts and per-value counts come from one table of counts per wallet and action,
  asset or date, so partial aggregation collapses rows before any shuffle;
* their medians are exact order statistics (`ordering.medians`), or mergeable sketches
  (`percentile_approx`) in the approximate variant.

The rows of all other wallets are shuffled once, and every total is taken where they meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.cleaning import sanitize
from ledgerscore.functions.timestamps import seconds_between
from ledgerscore.operators import ordering
from ledgerscore.session import ensure_checkpoint_dir

# Feature names, in output order.
FEATURE_COLUMNS = [
    "total_transactions", "unique_actions", "days_active", "avg_daily_transactions",
    "total_volume", "avg_transaction_size", "median_transaction_size", "volume_std",
    "volume_coefficient_variation",
    "deposit_ratio", "borrow_ratio", "repay_ratio", "redeem_ratio", "liquidation_ratio",
    "deposit_to_borrow_ratio", "repay_to_borrow_ratio", "net_position",
    "unique_reserves", "reserve_concentration",
    "unique_hours", "unique_days_of_week", "weekend_ratio", "avg_interval_hours",
    "median_interval_hours", "interval_std",
    "very_short_intervals", "consecutive_same_actions", "healthy_patterns",
    "liquidation_count", "liquidation_frequency",
    "activity_consistency", "volume_consistency",
]

INTEGER_FEATURES = {"unique_actions": "int", "days_active": "int", "unique_reserves": "int",
                    "unique_hours": "int", "unique_days_of_week": "int",
                    "total_transactions": "bigint", "liquidation_count": "bigint"}

# Feature groups, each reported on its own.
FEATURE_GROUPS = {
    "activity": ["total_transactions", "unique_actions", "days_active", "avg_daily_transactions"],
    "volume": ["total_volume", "avg_transaction_size", "median_transaction_size", "volume_std",
               "volume_coefficient_variation"],
    "actions": ["deposit_ratio", "borrow_ratio", "repay_ratio", "redeem_ratio", "liquidation_ratio"],
    "risk": ["deposit_to_borrow_ratio", "repay_to_borrow_ratio", "net_position"],
    "portfolio": ["unique_reserves", "reserve_concentration"],
    "timing": ["unique_hours", "unique_days_of_week", "weekend_ratio", "avg_interval_hours",
               "median_interval_hours", "interval_std"],
    "patterns": ["very_short_intervals", "consecutive_same_actions", "healthy_patterns"],
    "liquidation": ["liquidation_count", "liquidation_frequency"],
    "consistency": ["activity_consistency", "volume_consistency"],
}

# The five action values the scorecard gives meaning to, matched exactly.
DEPOSIT, BORROW, REPAY, REDEEM, LIQUIDATION = "deposit", "borrow", "repay", "redeemunderlying", "liquidationcall"

# Gaps strictly shorter than this many seconds count as rapid fire.
SHORT_GAP_SECONDS = 300
# Rolling amount spread uses this many rows.
ROLL_ROWS = 5

DEFAULT_ORDER = ("ts", "seq")


def event_helpers(tx: DataFrame, order_cols: Sequence[str] = DEFAULT_ORDER,
                  hot_rows: int | None = ordering.DEFAULT_HOT_ROWS, within: Sequence[str] = ()) -> DataFrame:
    """Per-row helper values of each wallet's ordered history.

    hour, weekday (Monday 0) and date of ts; gap_s since the previous row; is_repeat (action
    equals the previous action); is_cycle (deposit, borrow, repay ending here); roll_std (sample
    deviation of this and the four previous amounts); first_of_date (first row of its date).
    """
    lags = {"ts": 1, "action": 2, "amount": ROLL_ROWS - 1}
    h = ordering.with_previous(tx, order_cols, lags, hot_rows=hot_rows, within=within)
    amounts = [F.col("amount")] + [F.col(f"prev{k}_amount") for k in range(1, ROLL_ROWS)]
    mean = sum(amounts[1:], amounts[0]) / F.lit(float(ROLL_ROWS))
    sq = [(a - mean) * (a - mean) for a in amounts]
    roll_var = sum(sq[1:], sq[0]) / F.lit(float(ROLL_ROWS - 1))
    date = F.to_date("ts")
    return h.select(
        "wallet", *[c for c in tx.columns if c != "wallet"], ordering.HOT,
        F.hour("ts").alias("hour"),
        F.weekday("ts").alias("weekday"),
        date.alias("date"),
        seconds_between(F.col("ts"), F.col("prev1_ts")).alias("gap_s"),
        (F.col("action") == F.col("prev1_action")).alias("is_repeat"),
        F.coalesce((F.col("action") == F.lit(REPAY)) & (F.col("prev1_action") == F.lit(BORROW))
                   & (F.col("prev2_action") == F.lit(DEPOSIT)), F.lit(False)).alias("is_cycle"),
        F.when(F.col(f"prev{ROLL_ROWS - 1}_amount").isNotNull(), F.sqrt(roll_var)).alias("roll_std"),
        (F.col("prev1_ts").isNull() | (F.to_date("prev1_ts") != date)).alias("first_of_date"),
    )


def action_counts(tx: DataFrame) -> DataFrame:
    """Rows and volume per wallet and exact action value, ignored actions included."""
    return tx.groupBy("wallet", "action").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("volume"))


def daily_activity(tx: DataFrame) -> DataFrame:
    """Rows and volume per wallet and active calendar date of the zone-less ts."""
    return tx.groupBy("wallet", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("volume"))


def reserve_counts(tx: DataFrame) -> DataFrame:
    """Rows per wallet and asset (null assets form their own group)."""
    return tx.groupBy("wallet", "reserve").agg(F.count(F.lit(1)).alias("events"))


def _value_summary(tx: DataFrame) -> DataFrame:
    """Per wallet: distinct actions and assets, rows of its top asset, and spread of its daily rows."""
    values = {"action": F.col("action"), "reserve": F.col("reserve"), "date": F.to_date("ts").cast("string")}
    held = tx.select("wallet", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])))
    counted = held.filter(F.col("value").isNotNull()).groupBy("wallet", "kind", "value").agg(F.count(F.lit(1)).alias("events"))

    def of(kind: str) -> F.Column:
        return F.when(F.col("kind") == kind, F.col("events"))

    return counted.groupBy("wallet").agg(
        F.count(of("action")).alias("unique_actions"),
        F.count(of("reserve")).alias("unique_reserves"), F.max(of("reserve")).alias("top_reserve_n"),
        F.stddev_samp(of("date")).alias("day_std"), F.avg(of("date")).alias("day_mean"))


def _history_summary(helpers: DataFrame, approx_medians: bool, accuracy: int, more: Sequence[F.Column] = (),
                     within: Sequence[str] = ()) -> DataFrame:
    aggs = [
        *more,
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("t_first"), F.max("ts").alias("t_last"),
        F.sum("amount").alias("total_volume"),
        F.avg("amount").alias("avg_transaction_size"),
        F.stddev_samp("amount").alias("volume_std"),
        F.count_if(F.col("weekday") >= 5).alias("n_weekend"),
        F.bit_or(F.expr("shiftleft(1L, hour)")).alias("hour_bits"),
        F.bit_or(F.expr("shiftleft(1L, weekday)")).alias("weekday_bits"),
        F.avg("gap_s").alias("gap_mean"),
        F.stddev_samp("gap_s").alias("gap_std"),
        F.count_if(F.col("gap_s") < SHORT_GAP_SECONDS).alias("n_short"),
        F.count_if("is_repeat").alias("n_repeat"),
        F.count_if("is_cycle").alias("n_cycle"),
        F.avg("roll_std").alias("roll_std_mean"),
    ]
    for name, action in {"deposit": DEPOSIT, "borrow": BORROW, "repay": REPAY, "redeem": REDEEM, "liquidation": LIQUIDATION}.items():
        is_action = F.col("action") == action
        aggs += [F.count_if(is_action).alias(f"n_{name}"), F.sum(F.when(is_action, F.col("amount")).otherwise(0.0)).alias(f"v_{name}")]
    if approx_medians:
        aggs += [F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
                 F.percentile_approx("gap_s", 0.5, accuracy).alias("median_gap")]
    else:
        # Exact medians of ordinary wallets; their buffers hold fewer than hot_rows values.
        cold = ~F.col(ordering.HOT)
        aggs += [F.median(F.when(cold, F.col("amount"))).alias("median_amount"),
                 F.median(F.when(cold, F.col("gap_s"))).alias("median_gap")]
    return helpers.groupBy("wallet", *within).agg(*aggs)


def wallet_features(tx: DataFrame, order_cols: Sequence[str] = DEFAULT_ORDER, approx_medians: bool = False,
                    accuracy: int = 10000, hot_rows: int = ordering.DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per distinct wallet with the 32 features; null, NaN and infinity become 0.

    Medians are exact: ordinary wallets use the median aggregate, wallets with at least hot_rows
    rows use order statistics (`ordering.medians`). With approx_medians both medians come from mergeable
    quantile sketches (rank error about 1/accuracy) instead.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    # At most one wallet for every hot_rows rows.
    hot = ordering.hot_groups(tx, "wallet", hot_rows).checkpoint()
    if hot.isEmpty():
        return feature_projection(_ordinary_summary(tx, order_cols, approx_medians, accuracy))
    ordinary = _ordinary_summary(tx.join(F.broadcast(hot), "wallet", "left_anti"), order_cols, approx_medians, accuracy)
    split = _split_summary(tx.join(F.broadcast(hot), "wallet", "left_semi"), order_cols, approx_medians, accuracy, hot_rows)
    return feature_projection(ordinary).unionByName(feature_projection(split))


def features_within(tx: DataFrame, within: str, order_cols: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The features of every wallet and value of `within`; `wallet` becomes a struct of the two.

    No wallet is split. Where the rows of a wallet are together already, they stay there.
    """
    totals = _ordinary_summary(tx, order_cols, False, 0, [within])
    return feature_projection(totals.withColumn("wallet", F.struct("wallet", within)))


def _ordinary_summary(tx: DataFrame, order_cols: Sequence[str], approx_medians: bool, accuracy: int, within: Sequence[str] = ()) -> DataFrame:
    """Totals of wallets without a hot one: their rows are brought together once, and all is counted there."""
    helpers = event_helpers(tx, order_cols, None, within)
    of_reserve, of_date = Window.partitionBy("wallet", *within, "reserve"), Window.partitionBy("wallet", *within, "date")
    counted = helpers.withColumns({"_of_reserve": F.count("reserve").over(of_reserve), "_of_date": F.count(F.lit(1)).over(of_date)})
    day_rows = F.when(F.col("first_of_date"), F.col("_of_date"))
    return _history_summary(counted, approx_medians, accuracy, [
        F.size(F.collect_set("action")).alias("unique_actions"), F.size(F.collect_set("reserve")).alias("unique_reserves"),
        F.max(F.nullif("_of_reserve", F.lit(0))).alias("top_reserve_n"),
        F.stddev_samp(day_rows).alias("day_std"), F.avg(day_rows).alias("day_mean")], within)


def _split_summary(tx: DataFrame, order_cols: Sequence[str], approx_medians: bool, accuracy: int, hot_rows: int) -> DataFrame:
    """The same totals of hot wallets, whose rows never meet in one task."""
    helpers = event_helpers(tx, order_cols, hot_rows)
    joined = _history_summary(helpers, approx_medians, accuracy).join(_value_summary(tx), "wallet")
    if approx_medians:
        return joined
    med_amount = ordering.medians(helpers.select("wallet", "amount"), ["wallet"], "amount", "_hot_median_amount")
    med_gap = ordering.medians(helpers.select("wallet", "gap_s"), ["wallet"], "gap_s", "_hot_median_gap")
    return (joined.drop("median_amount", "median_gap").join(med_amount, "wallet", "left").join(med_gap, "wallet", "left")
            .withColumnsRenamed({"_hot_median_amount": "median_amount", "_hot_median_gap": "median_gap"}))


def feature_projection(j: DataFrame) -> DataFrame:
    """The 32 features from a wallet's counts, sums and other totals."""
    n = F.col("n").cast("double")
    span_s = seconds_between(F.col("t_last"), F.col("t_first"))
    days = F.floor(span_s / F.lit(86400.0)) + F.lit(1)
    floor_div = F.lit(1e-10)
    pairs = F.greatest(F.col("n") - 1, F.lit(1)).cast("double")
    triples = F.greatest(F.col("n") - 2, F.lit(1)).cast("double")
    hour_bits, weekday_bits = F.col("hour_bits"), F.col("weekday_bits")
    exprs = {
        "total_transactions": F.col("n"),
        "unique_actions": F.col("unique_actions"),
        "days_active": days,
        "avg_daily_transactions": n / days,
        "total_volume": F.col("total_volume"),
        "avg_transaction_size": F.col("avg_transaction_size"),
        "median_transaction_size": F.col("median_amount"),
        "volume_std": F.col("volume_std"),
        "volume_coefficient_variation": F.col("volume_std") / F.greatest(F.col("avg_transaction_size"), floor_div),
        "deposit_ratio": F.col("n_deposit") / n,
        "borrow_ratio": F.col("n_borrow") / n,
        "repay_ratio": F.col("n_repay") / n,
        "redeem_ratio": F.col("n_redeem") / n,
        "liquidation_ratio": F.col("n_liquidation") / n,
        "deposit_to_borrow_ratio": F.col("v_deposit") / F.greatest(F.col("v_borrow"), floor_div),
        "repay_to_borrow_ratio": F.col("v_repay") / F.greatest(F.col("v_borrow"), floor_div),
        "net_position": F.col("v_deposit") - F.col("v_borrow") + F.col("v_repay"),
        "unique_reserves": F.col("unique_reserves"),
        "reserve_concentration": F.when(F.col("top_reserve_n").isNull(), F.lit(1.0))
                                  .otherwise(F.col("top_reserve_n") / n),
        "unique_hours": F.bit_count(hour_bits),
        "unique_days_of_week": F.bit_count(weekday_bits),
        "weekend_ratio": F.col("n_weekend") / n,
        "avg_interval_hours": F.col("gap_mean") / F.lit(3600.0),
        "median_interval_hours": F.col("median_gap") / F.lit(3600.0),
        "interval_std": F.col("gap_std") / F.lit(3600.0),
        "very_short_intervals": F.col("n_short") / pairs,
        "consecutive_same_actions": F.col("n_repeat") / pairs,
        "healthy_patterns": F.col("n_cycle") / triples,
        "liquidation_count": F.col("n_liquidation"),
        "liquidation_frequency": F.col("n_liquidation") / days,
        "activity_consistency": F.when(days > 7, F.lit(1.0) - F.col("day_std") / F.greatest(F.col("day_mean"), F.lit(1.0)))
                                 .otherwise(F.lit(0.0)),
        "volume_consistency": F.when(F.col("n") > ROLL_ROWS, F.lit(1.0) / (F.lit(1.0) + F.col("roll_std_mean")))
                               .otherwise(F.lit(0.5)),
    }
    cols = [F.col("wallet")]
    for name in FEATURE_COLUMNS:
        e = exprs[name]
        if name in INTEGER_FEATURES:
            cols.append(F.coalesce(e, F.lit(0)).cast(INTEGER_FEATURES[name]).alias(name))
        else:
            cols.append(sanitize(e.cast("double")).alias(name))
    return j.select(*cols)


def feature_group(features: DataFrame, group: str) -> DataFrame:
    """The wallet key and one named group of features."""
    return features.select("wallet", *FEATURE_GROUPS[group])


def event_sequence(tx: DataFrame, order_cols: Sequence[str] = DEFAULT_ORDER,
                   hot_rows: int = ordering.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per-transaction helper values, with the wallet's per-asset and per-date row counts.

    reserve_n is null for a null asset; day_n is given on the first row of each date only.
    The counts come from two-level aggregates joined back on (wallet, asset) and (wallet, date).
    """
    split = not ordering.hot_groups(tx, "wallet", hot_rows).isEmpty()
    helpers = event_helpers(tx, order_cols, hot_rows if split else None)
    rc = reserve_counts(tx).filter(F.col("reserve").isNotNull()).withColumnRenamed("events", "reserve_n")
    dc = daily_activity(tx).select("wallet", "date", F.col("events").alias("_day_events"))
    out = helpers.join(rc, ["wallet", "reserve"], "left").join(dc, ["wallet", "date"], "left")
    return out.select(
        "wallet", "seq", "ts", "hour", "weekday", "date", "gap_s", "is_repeat", "is_cycle", "roll_std",
        F.col("reserve_n").cast("bigint").alias("reserve_n"),
        F.when(F.col("first_of_date"), F.col("_day_events")).cast("bigint").alias("day_n"),
    )


def wallet_features_sql(transactions_sql: str, order_by: str = "ts, seq") -> str:
    """DuckDB statement computing the 32 features from a transaction query, used as a check.

    It is written differently from the Spark plan: plain per-wallet windows with lag, DuckDB's
    own median and standard deviation, and per-date counts from a grouped subquery.
    """
    return f"""
WITH tx AS ({transactions_sql}),
h AS (
  SELECT *,
    epoch(ts) - epoch(lag(ts) OVER w) AS gap_s,
    action = lag(action) OVER w AS is_repeat,
    coalesce(action = 'repay' AND lag(action, 1) OVER w = 'borrow' AND lag(action, 2) OVER w = 'deposit', false) AS is_cycle,
    CASE WHEN row_number() OVER w >= 5
         THEN stddev_samp(amount) OVER (PARTITION BY wallet ORDER BY {order_by} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS roll_std
  FROM tx WINDOW w AS (PARTITION BY wallet ORDER BY {order_by})
),
daily AS (
  SELECT wallet, stddev_samp(c) AS day_std, avg(c) AS day_mean
  FROM (SELECT wallet, CAST(ts AS DATE) AS d, count(*) AS c FROM tx GROUP BY 1, 2) GROUP BY 1
),
res AS (
  SELECT wallet, count(DISTINCT reserve) AS unique_reserves,
         max(c) AS top_n
  FROM (SELECT wallet, reserve, count(*) AS c FROM tx WHERE reserve IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
agg AS (
  SELECT wallet, count(*) AS n, count(DISTINCT action) AS unique_actions,
    floor((epoch(max(ts)) - epoch(min(ts))) / 86400) + 1 AS days,
    sum(amount) AS total_volume, avg(amount) AS avg_amount, median(amount) AS median_amount,
    stddev_samp(amount) AS volume_std,
    count(*) FILTER (WHERE action = 'deposit') AS n_dep, count(*) FILTER (WHERE action = 'borrow') AS n_bor,
    count(*) FILTER (WHERE action = 'repay') AS n_rep, count(*) FILTER (WHERE action = 'redeemunderlying') AS n_red,
    count(*) FILTER (WHERE action = 'liquidationcall') AS n_liq,
    coalesce(sum(amount) FILTER (WHERE action = 'deposit'), 0) AS v_dep,
    coalesce(sum(amount) FILTER (WHERE action = 'borrow'), 0) AS v_bor,
    coalesce(sum(amount) FILTER (WHERE action = 'repay'), 0) AS v_rep,
    count(DISTINCT hour(ts)) AS unique_hours, count(DISTINCT isodow(ts)) AS unique_dow,
    count(*) FILTER (WHERE isodow(ts) >= 6) AS n_weekend,
    avg(gap_s) AS gap_mean, median(gap_s) AS gap_median, stddev_samp(gap_s) AS gap_std,
    count(*) FILTER (WHERE gap_s < 300) AS n_short,
    count(*) FILTER (WHERE is_repeat) AS n_repeat, count(*) FILTER (WHERE is_cycle) AS n_cycle,
    avg(roll_std) AS roll_mean
  FROM h GROUP BY wallet
),
f AS (
  SELECT a.wallet,
    CAST(n AS BIGINT) AS total_transactions, CAST(unique_actions AS INTEGER) AS unique_actions,
    CAST(days AS INTEGER) AS days_active, n / days AS avg_daily_transactions,
    total_volume, avg_amount AS avg_transaction_size, median_amount AS median_transaction_size,
    volume_std, volume_std / greatest(avg_amount, 1e-10) AS volume_coefficient_variation,
    n_dep / n AS deposit_ratio, n_bor / n AS borrow_ratio, n_rep / n AS repay_ratio,
    n_red / n AS redeem_ratio, n_liq / n AS liquidation_ratio,
    v_dep / greatest(v_bor, 1e-10) AS deposit_to_borrow_ratio,
    v_rep / greatest(v_bor, 1e-10) AS repay_to_borrow_ratio,
    v_dep - v_bor + v_rep AS net_position,
    CAST(coalesce(r.unique_reserves, 0) AS INTEGER) AS unique_reserves,
    CASE WHEN r.top_n IS NULL THEN 1.0 ELSE r.top_n / n END AS reserve_concentration,
    CAST(unique_hours AS INTEGER) AS unique_hours, CAST(unique_dow AS INTEGER) AS unique_days_of_week,
    n_weekend / n AS weekend_ratio,
    gap_mean / 3600 AS avg_interval_hours, gap_median / 3600 AS median_interval_hours,
    gap_std / 3600 AS interval_std,
    n_short / greatest(n - 1, 1) AS very_short_intervals,
    n_repeat / greatest(n - 1, 1) AS consecutive_same_actions,
    n_cycle / greatest(n - 2, 1) AS healthy_patterns,
    CAST(n_liq AS BIGINT) AS liquidation_count, n_liq / days AS liquidation_frequency,
    CASE WHEN days > 7 THEN 1 - d.day_std / greatest(d.day_mean, 1) ELSE 0 END AS activity_consistency,
    CASE WHEN n > 5 THEN 1 / (1 + roll_mean) ELSE 0.5 END AS volume_consistency
  FROM agg a JOIN daily d USING (wallet) LEFT JOIN res r USING (wallet)
)
SELECT wallet, {", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0 ELSE {c} END AS {c}"
    if c not in INTEGER_FEATURES else c for c in FEATURE_COLUMNS)}
FROM f
"""


def daily_activity_sql(transactions_sql: str) -> str:
    """DuckDB statement for rows and volume per wallet and active date."""
    return f"""SELECT wallet, CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS events, sum(amount) AS volume
FROM ({transactions_sql}) GROUP BY 1, 2"""


def action_counts_sql(transactions_sql: str) -> str:
    """DuckDB statement for rows and volume per wallet and exact action value."""
    return f"""SELECT wallet, action, CAST(count(*) AS BIGINT) AS events, sum(amount) AS volume
FROM ({transactions_sql}) GROUP BY 1, 2"""
