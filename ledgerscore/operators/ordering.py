"""Skew-safe ordered histories and exact order statistics.

A wallet's history is its rows in a fixed order. Partitioning by wallet alone would put a hot
wallet (a bot holding a large share of all rows) into a single task. Both operators here split
hot groups instead:

* `with_previous` cuts every hot wallet (at least `hot_rows` rows) into slices of about `hot_rows`
  rows and carries the last rows of each slice into the next one through a small per-slice table,
  so lags and short row frames stay exact across the cuts. The cuts follow from counts per wallet
  and time, so bursts are cut as finely as quiet times, and any re-evaluation of the plan, such as
  after an executor is lost, cuts at the same places.
* `positions` works on distinct values with their numbers of occurrences, so a value that most rows
  share is one row. Values are ranked by range-partitioning on (group, value) and adding the counts
  of earlier partitions. The partitioned values are checkpointed once to the shared checkpoint
  folder, so every branch of the plan reads the same partition ids.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.session import ensure_checkpoint_dir

CHUNK = "_chunk"
HOT = "_hot"
# Wallets with at least this many rows are split into chunks of about this many rows.
DEFAULT_HOT_ROWS = 100_000
# Quantile sketches are off by at most one in so many ranks.
SKETCH_ACCURACY = 10_000


def hot_groups(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with at least hot_rows rows: one row per key, at most rows / hot_rows in all."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= hot_rows).select(key)


def _rows_before(df: DataFrame, key: str, time_col: str, tie_col: str | None) -> DataFrame:
    """Per key and time: rows at earlier times, rows at this time and the range of their tie column.

    Running sums are taken over the days of a key and over the times of one day, so that no task
    holds all times of a key.
    """
    tie = F.col(tie_col).cast("double") if tie_col else F.lit(0.0)
    times = (df.groupBy(key, time_col)
             .agg(F.count(F.lit(1)).alias("_rows"), F.min(tie).alias("_low"), F.max(tie).alias("_high"))
             .withColumn("_day", F.to_date(time_col)))
    earlier = (Window.unboundedPreceding, -1)
    by_day = Window.partitionBy(key).orderBy("_day").rowsBetween(*earlier)
    in_day = Window.partitionBy(key, "_day").orderBy(time_col).rowsBetween(*earlier)
    days = (times.groupBy(key, "_day").agg(F.sum("_rows").alias("_of_day"))
            .select(key, "_day", F.coalesce(F.sum("_of_day").over(by_day), F.lit(0)).alias("_days_before")))
    before = F.col("_days_before") + F.coalesce(F.sum("_rows").over(in_day), F.lit(0))
    return times.join(days, [key, "_day"]).select(key, time_col, before.alias("_before"), "_rows", "_low", "_high")


def with_chunks(df: DataFrame, key: str, time_col: str, hot_rows: int, tie_col: str | None = None) -> DataFrame:
    """Add `_hot` and `_chunk`: 0 for ordinary keys, a slice of about hot_rows rows for hot keys.

    A slice ends after every hot_rows rows in time order, so slice order follows row order. Rows
    that share one time are cut by the numeric tie column, which is then the row order: evenly
    over its range. Joins are left to the optimizer: a broadcast when the measured size is small,
    otherwise a shuffle join whose skewed partitions adaptive execution splits.
    """
    busy = df.join(hot_groups(df, key, hot_rows), key, "left_semi")
    joined = df.join(_rows_before(busy, key, time_col, tie_col), [key, time_col], "left")
    tie = F.col(tie_col).cast("double") if tie_col else F.col("_low")
    within = (tie - F.col("_low")) / (F.col("_high") - F.col("_low") + F.lit(1.0)) * F.col("_rows")
    chunk = F.floor((F.col("_before") + F.coalesce(within, F.lit(0.0))) / F.lit(float(hot_rows)))
    return (joined.withColumn(HOT, F.col("_before").isNotNull())
            .withColumn(CHUNK, F.coalesce(chunk, F.lit(0)).cast("bigint"))
            .drop("_before", "_rows", "_low", "_high"))


def with_previous(df: DataFrame, order_cols: Sequence[str], lags: Mapping[str, int], key: str = "wallet",
                  hot_rows: int | None = DEFAULT_HOT_ROWS, within: Sequence[str] = ()) -> DataFrame:
    """Add prev<k>_<col> columns: the value of col on the k-th preceding row of the key's history.

    lags maps a column to how many preceding rows are needed (1 for a gap, 4 for a 5-row frame).
    The first order column must be the event time. A value is null when fewer rows precede. Rows
    equal in every order column keep an arbitrary order among themselves. Also keeps `_hot`.
    Without hot_rows no key is split, which is cheaper where none is hot; a key may then have a history
    for each value of the columns `within`.
    """
    if hot_rows is None:
        w = Window.partitionBy(key, *within).orderBy(*[F.col(c) for c in order_cols])
        return df.withColumns({HOT: F.lit(False)} | {
            f"prev{k}_{col}": F.lag(col, k).over(w) for col, k_max in lags.items() for k in range(1, k_max + 1)})
    depth = max(lags.values())
    tie_col = order_cols[1] if len(order_cols) > 1 else None
    chunked = with_chunks(df, key, order_cols[0], hot_rows, tie_col)
    w = Window.partitionBy(key, CHUNK).orderBy(*[F.col(c) for c in order_cols])
    w_last = Window.partitionBy(key, CHUNK).orderBy(*[F.col(c).desc() for c in order_cols])

    carried = list(order_cols) + [c for c in lags if c not in order_cols]
    tail_struct = F.struct(*[F.col(c) for c in carried]).alias("_row")
    tails = (chunked.filter(F.col(HOT))
             .withColumn("_from_end", F.row_number().over(w_last))
             .filter(F.col("_from_end") <= depth)
             .groupBy(key, CHUNK)
             .agg(F.sort_array(F.collect_list(tail_struct)).alias("_tail")))
    # Each chunk holds at least one row, so the `depth` rows before a chunk lie within the
    # previous `depth` chunks of the same key. A key has about rows / hot_rows chunks, so this
    # window over the chunk table stays small.
    w_chunks = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(-depth, -1)
    context = (tails.withColumn("_before", F.flatten(F.collect_list("_tail").over(w_chunks)))
               .withColumn("_before", F.sort_array("_before"))
               .withColumn("_before", F.slice("_before", F.greatest(F.size("_before") - depth + 1, F.lit(1)), depth))
               .select(key, CHUNK, "_before"))

    out = chunked.join(context, [key, CHUNK], "left").withColumn("_pos", F.row_number().over(w))
    for col, k_max in lags.items():
        for k in range(1, k_max + 1):
            from_chunk = F.lag(col, k).over(w)
            idx = F.coalesce(F.size("_before"), F.lit(0)) - (F.lit(k) - F.col("_pos")) - 1
            from_context = F.get(F.col("_before"), idx).getField(col)
            out = out.withColumn(f"prev{k}_{col}", F.when(F.col("_pos") > k, from_chunk).otherwise(from_context))
    return out.drop("_before", "_pos", CHUNK)


def numbered(df: DataFrame, order_cols: Sequence[str], name: str = "position", key: str = "wallet",
             hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add each row's place in its key's history, from 1 and without gaps.

    Rows of a hot key are numbered within their slice, after the rows of earlier slices. The order
    columns are the event time and, if times repeat, a numeric tie column.
    """
    order = [F.col(c) for c in order_cols]
    if hot_groups(df, key, hot_rows).isEmpty():
        return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"))
    chunked = with_chunks(df, key, order_cols[0], hot_rows, order_cols[1] if len(order_cols) > 1 else None)
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = chunked.groupBy(key, CHUNK).agg(F.count(F.lit(1)).alias("_rows")).select(
        key, CHUNK, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(key, CHUNK).orderBy(*order)) + F.col("_before")
    return chunked.join(before, [key, CHUNK]).withColumn(name, place.cast("bigint")).drop("_before", HOT, CHUNK)


def in_slices(df: DataFrame, order_cols: Sequence[str], key: str = "wallet", hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, bool]:
    """Add the `_chunk` that `totals_before` needs, and tell whether any key is hot."""
    if hot_groups(df, key, hot_rows).isEmpty():
        return df.withColumn(CHUNK, F.lit(0).cast("bigint")), False
    return with_chunks(df, key, order_cols[0], hot_rows, order_cols[1]).drop(HOT), True


def totals_before(sliced: DataFrame, split: bool, keys: Sequence[str], order_cols: Sequence[str],
                  totals: Mapping[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Add running totals over the earlier rows of each row's group.

    `sliced` and `split` come from `in_slices`; `keys` are its key and any further columns. `totals`
    maps a name to F.sum, F.min or F.max and what it is taken of. Sums start at 0, the others at
    null. In a hot key each slice is added up on its own, and the totals of earlier slices are added.
    """
    combine = {F.sum: lambda a, b: a + b, F.min: F.least, F.max: F.greatest}

    def over(fn: Callable, value: Column, window) -> Column:
        total = fn(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0)) if fn is F.sum else total

    in_slice = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    out = sliced.withColumns({name: over(fn, value, in_slice) for name, (fn, value) in totals.items()})
    if not split:
        return out
    of_slices = Window.partitionBy(*keys).orderBy(CHUNK)
    slices = sliced.groupBy(*keys, CHUNK).agg(*(fn(value).alias(name) for name, (fn, value) in totals.items())).select(
        *(F.col(k).alias(f"_of_{k}") for k in (*keys, CHUNK)), *(over(fn, F.col(name), of_slices).alias(f"_earlier_{name}") for name, (fn, _) in totals.items()))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in (*keys, CHUNK)]
    return out.join(slices, same).withColumns(
        {name: combine[fn](F.col(name), F.col(f"_earlier_{name}")) for name, (fn, _) in totals.items()}).drop(*slices.columns)


def positions(df: DataFrame, keys: Sequence[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """Distinct (keys..., value) with `_first`, the 0-based position of the value's first occurrence
    in its group's ascending order, `_count`, its occurrences, and `_n`, the group's rows. Nulls in
    `value` must be removed first.

    Equal values are counted before anything is shuffled. The position is the number of occurrences
    of smaller values inside the range partition plus those in earlier partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    # Without an explicit count, adaptive execution may merge small range partitions; merged
    # partitions still hold contiguous ranges. Range bounds are sampled per evaluation, so the
    # chunk ids are fixed by a reliable checkpoint before the two branches below read them.
    ranged = (counted.repartitionByRange(num_partitions, *keys, value) if num_partitions
              else counted.repartitionByRange(*keys, value))
    chunked = ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint(eager=True)
    smaller = Window.partitionBy(*keys, CHUNK).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.coalesce(F.sum("_count").over(smaller), F.lit(0)))
    counts = chunked.groupBy(*keys, CHUNK).agg(F.sum("_count").alias("_cnt"))
    w_before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w_before), F.lit(0)))
               .withColumn("_n", F.sum("_cnt").over(w_all)))
    return (local.join(offsets, [*keys, CHUNK])
            .select(*keys, value, (F.col("_offset") + F.col("_local")).alias("_first"), "_count", "_n"))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
              accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles with linear interpolation per group: one row per group, one column per name.

    For sorted values v0..v(m-1), the p-quantile is at position h = p*(m-1), interpolated
    between v[floor(h)] and v[ceil(h)]. A sketch with a bounded rank error first tells between which
    two values each of them lies. Values between those are counted one by one, all others by the gap
    they lie in, so only a few rows per group are shuffled and ordered. The sketch may be off by one in
    `accuracy` ranks.
    """
    rows = df.filter(F.col(value).isNotNull())
    # One part each for the sketch, for its way of rounding ranks, and to spare.
    reach = 3.0 / accuracy
    sides = [min(max(p + side * reach, 0.0), 1.0) for p in probs.values() for side in (-1, 1)]
    bounds = rows.groupBy(*keys).agg(F.percentile_approx(value, sides, accuracy).alias("_bounds"), F.count(F.lit(1)).alias("_rows"))
    # One row per group; groups are few, such as features or hot wallets.
    placed = rows.select(*keys, value).join(F.broadcast(bounds), keys) if keys else attach_row(rows.select(value), bounds)
    # In a small group one rank is more than the reach, so all its values are counted one by one.
    between = F.col("_rows") <= accuracy
    for i in range(0, len(sides), 2):
        between = between | F.col(value).between(F.get("_bounds", F.lit(i)), F.get("_bounds", F.lit(i + 1)))
    below = F.array_max(F.filter("_bounds", lambda b: b < F.col(value)))
    counted = placed.groupBy(*keys, F.when(between, F.col(value)).otherwise(below).alias("_value"), (~between).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_count"))
    in_order = Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first(), "_gap")
    ranked = counted.withColumns({
        "_first": F.coalesce(F.sum("_count").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_count").over(Window.partitionBy(*keys))})

    def holds(place: Column) -> Column:
        return (F.col("_first") <= place) & (place < F.col("_first") + F.col("_count"))

    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when(holds(lo), F.col("_value"))).alias(f"_{name}_lo"),
            F.max(F.when(holds(hi), F.col("_value"))).alias(f"_{name}_hi"),
            F.max(h - lo).alias(f"_{name}_frac"),
        ]
    grouped = ranked.groupBy(*keys).agg(*aggs)
    outs = []
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        outs.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    # Written once: the few rows are read by many later steps.
    ensure_checkpoint_dir(df.sparkSession)
    return grouped.select(*keys, *outs).checkpoint()


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median per group of any size: the middle value, or the mean of the two middle values."""
    return quantiles(df, keys, value, {name: 0.5})


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame (such as global statistics) to every row of df.

    The single row is broadcast and matched on a constant key, so df is never shuffled.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))
