"""Counting, ranking and dimension lookups shared by many jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, key: str | Sequence[str], counted: str | None = None,
                 name: str = "n") -> DataFrame:
    """Rows per key; with `counted`, only rows where that column is not null count.

    Runs as a partial count on each partition before the shuffle on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    measure = F.count(counted) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


def value_histogram(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Frequency of each value (NULL is one value), in ascending value order, NULL first."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(column).asc_nulls_first()))


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int,
          rank_col: str | None = "rank") -> DataFrame:
    """The first `k` rows under `order`, with a 1-based rank.

    `order` must be total (end it with a unique key) so ties fall the same way every run.
    Planned as TakeOrderedAndProject: each partition keeps its own k best rows and only those
    reach the final merge, so nothing close to the input size moves.
    """
    order = [_col(c) for c in order]
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows remain, so one ordered window over them is cheap.
    return (best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
            .orderBy(rank_col))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group under `order`, ranked 1..k within the group.

    The row_number filter is planned with WindowGroupLimit, which trims every group to k rows
    on the map side before the shuffle, so a hot group sends at most k rows per partition.
    """
    order = [_col(c) for c in order]
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def rows_of_smallest_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """Every row whose `key` is among the `k` smallest distinct key values.

    dense_rank keeps all copies of a key; its filter is planned as a per-partition limit
    (WindowGroupLimit), so only about k keys per partition are gathered for the final pick.
    """
    ranked = df.withColumn("_key_rank", F.dense_rank().over(Window.orderBy(key)))
    return ranked.where(F.col("_key_rank") <= k).drop("_key_rank")


def attach_by_key(df: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join the columns of a dimension keyed by `key`: a left join by default (rows without a
    match get NULLs), or `how="inner"` to drop them.

    The dimension is expected to hold each key once (a lookup, not a fan-out). Spark broadcasts it
    if its real size allows and shuffles both sides otherwise.
    """
    return df.join(dim, key, how)


def attach_to_few(few: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join dimension columns onto a short result, such as a top-k list.

    A semi-join first cuts the dimension to the keys at hand, so that the rest of it is not shuffled.
    """
    return attach_by_key(few, dim.join(few.select(key), key, "left_semi"), key)


def rows_at_extreme(df: DataFrame, column: str, which: str = "min") -> DataFrame:
    """Every row whose `column` equals the global minimum (or maximum); all ties kept.

    The extreme is a one-row aggregate (partial then final), joined back on equality; a
    one-row side is always safe to broadcast.
    """
    agg = F.min(column) if which == "min" else F.max(column)
    extreme = df.agg(agg.alias(column))
    return df.join(F.broadcast(extreme), column, "left_semi")
