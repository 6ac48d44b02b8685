"""The explainable rule scorecard: one column per term, their clipped sum, and rounding."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.cleaning import clip

NEUTRAL_SCORE = 500.0
SCORE_MIN, SCORE_MAX = 0.0, 1000.0


def default_rules() -> "OrderedDict[str, Column]":
    """Scorecard terms r00..r15 in the order they are added; weights are the defaults."""
    f = F.col
    return OrderedDict([
        ("r00", F.lit(NEUTRAL_SCORE)),                                            # neutral start
        ("r01", clip(f("days_active") / 30.0 * 50.0, 0, 100)),                    # longevity
        ("r02", f("activity_consistency") * 80.0),                                # consistency
        ("r03", clip(f("deposit_to_borrow_ratio") * 20.0, 0, 60)),                # deposit cover
        ("r04", clip(f("repay_to_borrow_ratio") * 40.0, 0, 40)),                  # repayment
        ("r05", clip(f("unique_reserves") * 10.0, 0, 40)),                        # asset breadth
        ("r06", (F.lit(1.0) - f("reserve_concentration")) * 20.0),                # asset spread
        ("r07", (F.lit(1.0) - F.abs(f("deposit_ratio") - f("borrow_ratio"))) * 40.0),  # balance
        ("r08", f("healthy_patterns") * 40.0),                                    # healthy cycles
        ("r09", -f("consecutive_same_actions") * 100.0),                          # repetition
        ("r10", -f("very_short_intervals") * 100.0),                              # rapid fire
        ("r11", -f("liquidation_count").cast("double") * 50.0),                  # liquidations
        ("r12", -f("liquidation_frequency") * 100.0),                             # liquidation rate
        ("r13", -clip((f("borrow_ratio") - 0.5) * 200.0, 0, 100)),                # heavy borrowing
        ("r14", -clip((F.lit(0.3) - f("repay_ratio")) * 100.0, 0, 50)),           # low repayment
        ("r15", -clip((F.lit(7.0) - f("days_active")) * 10.0, 0, 50)),            # short history
    ])


def rule_breakdown(features: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Wallet, every scorecard term as its own column, and base_score, the clipped sum."""
    rules = rules or default_rules()
    terms = [e.cast("double").alias(name) for name, e in rules.items()]
    with_terms = features.select("wallet", *terms)
    total = None
    for name in rules:
        total = F.col(name) if total is None else total + F.col(name)
    return with_terms.withColumn("base_score", clip(total, SCORE_MIN, SCORE_MAX))


def base_scores(features: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Wallet and base_score only."""
    return rule_breakdown(features, rules).select("wallet", "base_score")


def round_score(score: Column) -> Column:
    """Clip to 0..1000, round to six decimals, then half to even to an int."""
    return F.bround(F.bround(clip(score, SCORE_MIN, SCORE_MAX), 6), 0).cast("int")


def model_free_ranking(features: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Wallet and the rounded rule score, best first; ties in any order."""
    scored = base_scores(features, rules)
    return (scored.select("wallet", round_score(F.col("base_score")).alias("final_score"))
            .orderBy(F.col("final_score").desc(), F.col("wallet")))


def rule_breakdown_sql(features_sql: str) -> str:
    """DuckDB statement computing the scorecard terms and base_score from a features query."""
    return f"""
WITH f AS ({features_sql}),
t AS (
  SELECT wallet, 500.0 AS r00,
    least(greatest(days_active / 30.0 * 50, 0), 100) AS r01,
    activity_consistency * 80 AS r02,
    least(greatest(deposit_to_borrow_ratio * 20, 0), 60) AS r03,
    least(greatest(repay_to_borrow_ratio * 40, 0), 40) AS r04,
    least(greatest(unique_reserves * 10.0, 0), 40) AS r05,
    (1 - reserve_concentration) * 20 AS r06,
    (1 - abs(deposit_ratio - borrow_ratio)) * 40 AS r07,
    healthy_patterns * 40 AS r08,
    -consecutive_same_actions * 100 AS r09,
    -very_short_intervals * 100 AS r10,
    -liquidation_count * 50.0 AS r11,
    -liquidation_frequency * 100 AS r12,
    -least(greatest((borrow_ratio - 0.5) * 200, 0), 100) AS r13,
    -least(greatest((0.3 - repay_ratio) * 100, 0), 50) AS r14,
    -least(greatest((7 - days_active) * 10.0, 0), 50) AS r15
  FROM f
)
SELECT *, least(greatest(r00 + r01 + r02 + r03 + r04 + r05 + r06 + r07 + r08 + r09 + r10 + r11 + r12 + r13 + r14 + r15, 0), 1000) AS base_score
FROM t
"""


def ranking_sql(breakdown_sql: str) -> str:
    """DuckDB statement rounding base_score to the model-free final score."""
    return f"""
SELECT wallet, CAST(round_even(round(base_score, 6), 0) AS INTEGER) AS final_score
FROM ({breakdown_sql}) ORDER BY final_score DESC, wallet
"""
