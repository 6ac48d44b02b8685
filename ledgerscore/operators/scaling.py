"""Robust scaling of wallet features: centre on the median, divide by the interquartile range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators import ordering

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def feature_quartiles(features: DataFrame, columns: Sequence[str], approx: bool = False,
                      accuracy: int = 100_000) -> DataFrame:
    """One row per feature with its 0.25, 0.5 and 0.75 quantiles over all wallets.

    Exact quantiles interpolate linearly between the neighbouring sorted values and are computed
    from range-ranked rows of the unpivoted table. The approximate variant uses mergeable
    quantile sketches, whose rank error is about 1/accuracy.
    """
    long = features.select("wallet", *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        "wallet", list(columns), "feature", "value")
    if approx:
        q = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
        return long.groupBy("feature").agg(q.alias("_q")).select(
            "feature", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)])
    return ordering.quantiles(long, ["feature"], "value", QUARTILES)


def robust_scale(features: DataFrame, columns: Sequence[str], approx: bool = False,
                 accuracy: int = 100_000, keep: Sequence[str] = ()) -> DataFrame:
    """Wallet, the kept columns, and each listed column scaled to (x - median) / IQR as a double.

    An interquartile range of 0 divides by 1, so a constant column scales to 0. The statistics
    form one row of three numbers per feature, which is broadcast to every wallet.
    """
    return apply_scaling(features, columns, feature_quartiles(features, columns, approx, accuracy), keep)


def apply_scaling(features: DataFrame, columns: Sequence[str], quartiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scale features by quartiles from `feature_quartiles`, which may be those of other wallets."""
    quart = quartiles
    one_row = quart.agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.struct("q1", "q2", "q3")))).alias("_stats"))
    joined = ordering.attach_row(features, one_row)
    out = [F.col("wallet")] + [F.col(c) for c in keep]
    for c in columns:
        st = F.element_at(F.col("_stats"), F.lit(c))
        iqr = st.getField("q3") - st.getField("q1")
        div = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
        out.append(((F.col(c).cast("double") - st.getField("q2")) / div).alias(c))
    return joined.select(*out)
