"""Loans behind the scores: when they were taken and repaid, what is owed, and how the borrower stood."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators import features as feat_ops
from ledgerscore.operators import normalize, ordering, rules
from ledgerscore.plans.histories import rule_scores
from ledgerscore.session import ensure_checkpoint_dir

#: A rest of at most this share of what was borrowed or deposited counts as nothing.
DUST = 1e-9
#: Decimals of the assets that don't have the usual 18.
ASSET_DECIMALS = {"USDC": 6, "USDT": 6, "WBTC": 8}
LOAN = "wallet string, reserve string, loan_no bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, borrowed double, debt double"


def _follow_debts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Loans from rows in the order of wallet, asset and time; only the current loan is held."""
    columns = ["wallet", "reserve", "loan_no", "opened_at", "closed_at", "borrowed", "debt"]
    held = last = loan = None
    number = 0
    for batch in batches:
        done = []
        for wallet, reserve, ts, seq, borrows, amount in batch.itertuples(index=False, name=None):
            if held != (wallet, reserve):
                if loan:
                    done.append(loan)
                held, last, loan, number = (wallet, reserve), None, None, 0
            if (ts, seq) == last:
                continue
            last = (ts, seq)
            if borrows:
                if loan is None and amount > 0:
                    number += 1
                    loan = [wallet, reserve, number, ts, pd.NaT, 0.0, 0.0]
                if loan:
                    loan[5] += amount
                    loan[6] += amount
            elif loan:
                loan[6] -= amount
                if loan[6] <= DUST * loan[5]:
                    loan[4], loan[6] = ts, 0.0
                    done.append(loan)
                    loan = None
        if done:
            yield pd.DataFrame(done, columns=columns)
    if loan:
        yield pd.DataFrame([loan], columns=columns)


def loan_histories(tx: DataFrame, hot_rows: int = ordering.DEFAULT_HOT_ROWS) -> DataFrame:
    """Every loan of a wallet in an asset, with the wallet's liquidations while it was open.

    A borrow without debt opens a loan, and the repayment that brings the debt to nothing closes it.
    Repayments without debt belong to no loan. Copies of a record count once. The rows of a wallet
    and asset stream through one task in time order; liquidations are counted in slices.
    """
    moves = tx.filter(F.col("action").isin(feat_ops.BORROW, feat_ops.REPAY) & F.col("reserve").isNotNull()).select(
        "wallet", "reserve", "ts", "seq", (F.col("action") == feat_ops.BORROW).alias("borrows"), "amount")
    ordered = moves.repartition("wallet", "reserve").sortWithinPartitions("wallet", "reserve", "ts", "seq")
    ensure_checkpoint_dir(tx.sparkSession)
    loans = ordered.mapInPandas(_follow_debts, LOAN).checkpoint()

    # Liquidations up to the end of a loan less those before its start. At equal times, starts come
    # before liquidations and ends after them.
    def point(ts: Column, place: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(place).alias("place"))

    open_end = F.lit("9999-12-31").cast("timestamp_ntz")
    ends = loans.select("*", F.inline(F.array(point(F.col("opened_at"), 0), point(F.coalesce("closed_at", open_end), 2))))
    hits = tx.filter(F.col("action") == feat_ops.LIQUIDATION).select("wallet", "ts", "seq").distinct().join(
        loans.select("wallet").distinct(), "wallet", "left_semi").select("wallet", "ts", F.lit(1).alias("place"))
    sliced, split = ordering.in_slices(ends.unionByName(hits, allowMissingColumns=True), ["ts", "place"], hot_rows=hot_rows)
    counted = ordering.totals_before(sliced, split, ["wallet"], ["ts", "place"], {"hits": (F.sum, (F.col("place") == 1).cast("bigint"))})
    return counted.filter("place != 1").groupBy(*loans.columns).agg(F.sum(F.when(F.col("place") == 2, F.col("hits")).otherwise(-F.col("hits"))).alias("liquidations"))


def scores_before_borrows(tx: DataFrame, hot_rows: int = ordering.DEFAULT_HOT_ROWS) -> DataFrame:
    """Every borrow with the rule score of the wallet's earlier rows, null if there are none.

    All that the scorecard needs is kept as running totals, so a history is read once, however many
    borrows it has. Copies of a borrow give one row and don't count as earlier rows.
    """
    order = ["ts", "seq"]
    split = not ordering.hot_groups(tx, "wallet", hot_rows).isEmpty()
    helpers = feat_ops.event_helpers(tx, hot_rows=hot_rows if split else None).drop(ordering.HOT)
    rows, split = ordering.in_slices(helpers, order, hot_rows=hot_rows)
    one = F.lit(1).cast("bigint")
    rows = ordering.totals_before(rows, split, ["wallet", "date"], order, {"of_date": (F.sum, one)})
    rows = ordering.totals_before(rows, split, ["wallet", "reserve"], order, {"of_reserve": (F.sum, one)})

    def count(condition: Column) -> tuple:
        return F.sum, F.when(condition, one).otherwise(0)

    known = F.col("reserve").isNotNull()
    totals = {
        "n": (F.sum, one), "t_first": (F.min, F.col("ts")), "t_last": (F.max, F.col("ts")),
        "n_short": count(F.col("gap_s") < feat_ops.SHORT_GAP_SECONDS), "n_repeat": count(F.col("is_repeat")), "n_cycle": count(F.col("is_cycle")),
        "unique_reserves": count(known & (F.col("of_reserve") == 0)), "top_reserve_n": (F.max, F.when(known, F.col("of_reserve") + 1)),
        # The k-th row of a date adds 2k - 1 to the square of the date's rows.
        "days": count(F.col("of_date") == 0), "day_squares": (F.sum, 2 * F.col("of_date") + 1),
    }
    for name, action in {"deposit": feat_ops.DEPOSIT, "borrow": feat_ops.BORROW, "repay": feat_ops.REPAY, "liquidation": feat_ops.LIQUIDATION}.items():
        is_action = F.col("action") == action
        totals |= {f"n_{name}": count(is_action), f"v_{name}": (F.sum, F.when(is_action, F.col("amount")).otherwise(0.0))}
    before = ordering.totals_before(rows, split, ["wallet"], order, totals).filter(F.col("action") == feat_ops.BORROW)
    # The first of a borrow's copies has the fewest rows before it.
    borrows = before.groupBy("wallet", "seq", "ts").agg(F.min(F.struct(*totals)).alias("_t")).select("wallet", "seq", "ts", "_t.*")

    n, days = F.nullif("n", F.lit(0)), F.col("days")
    spread = F.sqrt((F.col("day_squares") - n * n / F.nullif(days, F.lit(0))) / F.nullif(days - 1, F.lit(0)))
    # Features outside the scorecard are left empty.
    unused = ["unique_actions", "total_volume", "avg_transaction_size", "median_amount", "volume_std", "n_redeem", "n_weekend", "hour_bits",
              "weekday_bits", "gap_mean", "median_gap", "gap_std", "roll_std_mean"]
    summary = borrows.select(
        F.struct("wallet", "seq", "ts", F.col("n").alias("earlier_rows")).alias("wallet"), n.alias("n"), spread.alias("day_std"),
        (n / F.nullif(days, F.lit(0))).alias("day_mean"), *(c for c in totals if c not in ("n", "days", "day_squares")), *(F.lit(None).cast("bigint").alias(c) for c in unused))
    scored = rules.base_scores(feat_ops.feature_projection(summary))
    return scored.select("wallet.*", F.when(F.col("wallet.earlier_rows") > 0, rules.round_score(F.col("base_score"))).alias("final_score"))


def latest_prices(typed: DataFrame) -> DataFrame:
    """The last readable dollar price of every asset, by time and then sequence number."""
    readable = F.col("raw_price").rlike(r"\A[0-9]*\.?[0-9]*\z") & F.col("raw_price").rlike("[0-9]")
    return typed.filter(readable & F.col("reserve").isNotNull()).groupBy("reserve").agg(
        F.max_by(F.col("raw_price").cast("double"), F.struct("ts", "record_id")).alias("price"))


def wallet_exposure(raw: DataFrame) -> DataFrame:
    """What each wallet has supplied and still owes in dollars, next to its model-free score.

    Assets count at their latest price; those without one, and rows without an asset, are left out.
    Copies of a record count once.
    """
    typed = normalize.typed_protocol_rows(raw).filter(normalize.rejection_reason().isNull())
    scale = F.lit(1.0)
    for asset, decimals in ASSET_DECIMALS.items():
        scale = F.when(F.col("reserve") == asset, F.lit(10.0 ** (18 - decimals))).otherwise(scale)
    actions = [feat_ops.DEPOSIT, feat_ops.REDEEM, feat_ops.BORROW, feat_ops.REPAY]
    once = typed.filter(F.col("action").isin(actions) & F.col("reserve").isNotNull()).select(
        "record_id", "wallet", "reserve", "action", (F.col("amount") * scale).alias("tokens")).distinct()
    moved = once.groupBy("wallet", "reserve").agg(*(F.sum(F.when(F.col("action") == a, F.col("tokens")).otherwise(0.0)).alias(a) for a in actions))

    def rest(taken: str, returned: str) -> Column:
        left = F.col(taken) - F.col(returned)
        return F.sum(F.when(left >= DUST * F.col(taken), left).otherwise(0.0) * F.col("price"))

    held = moved.join(latest_prices(typed), "reserve").groupBy("wallet").agg(
        rest(feat_ops.DEPOSIT, feat_ops.REDEEM).alias("supplied_usd"), rest(feat_ops.BORROW, feat_ops.REPAY).alias("debt_usd"))
    return rule_scores(normalize.clean_protocol_log(raw)).join(held, "wallet", "left").select(
        "wallet", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("supplied_usd", "debt_usd")), "final_score")
