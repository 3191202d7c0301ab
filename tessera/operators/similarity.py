"""Item-to-item similarity from co-ratings: the pairs of rating rows one user gave to two
items, and the cosine of the two items' ratings over those co-raters only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.similarity import guarded_cosine
from tessera.operators.relational import top_k, top_k_per_group

# Rating rows of one user that are paired with each other in one piece of work.
BLOCK_ROWS = 5_000
# Item pairs that one task sums up, about 100 MB of them.
TASK_PAIRS = 1_000_000


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def in_blocks(rows: DataFrame, user: str, block_rows: int) -> DataFrame:
    """`rows` once for every two of their user's blocks that they belong to: columns _low, _high, _block.

    A user with n rows has ceil(n / block_rows) blocks. Most users have one; only the others are joined.
    """
    counts = rows.groupBy(user).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("_blocks"))
    blocks = counts.where("_blocks > 1")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other")
    return (rows.join(blocks, user, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1).cast("long")))
            .select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), "_blocks").alias("_block"), other)
            .select(*rows.columns, "_block", F.least("_block", "_other").alias("_low"),
                    F.greatest("_block", "_other").alias("_high")))


def user_self_join(rows: DataFrame, user: str, block_rows: int, cond: Column, tasks: int | None = None,
                   most_rows: int | None = None) -> DataFrame:
    """Self-join `rows` on `user` under the extra condition `cond`, written on the prefixed
    columns a_* and b_*; output columns are the two rows' columns prefixed a_ and b_.

    A user with n rows yields up to n²/2 pairs. Rows are joined block by block, so both sides of
    a very active user are spread over tasks and no group has more than the pairs of two blocks.
    `tasks` sets the number of tasks; by default it follows the size of `rows`, not that of the pairs. No user may have
    more than `most_rows`, if given; where that fits a block, rows are joined by user, without counting them for blocks.
    """
    if most_rows is not None and most_rows <= block_rows:
        whole = rows.repartition(tasks, user) if tasks else rows
        return _prefixed(whole, "a_").join(_prefixed(whole, "b_"), (F.col(f"a_{user}") == F.col(f"b_{user}")) & cond)
    blocks = in_blocks(rows, user, block_rows)
    if tasks:
        blocks = blocks.repartition(tasks, user, "_low", "_high")
    a, b = _prefixed(blocks, "a_"), _prefixed(blocks, "b_")
    same = (F.col("a__low") == F.col("b__low")) & (F.col("a__high") == F.col("b__high"))
    # Two blocks' group joins across them; pairs inside a block come from its own group.
    across = (F.col("a__low") == F.col("a__high")) | (F.col("a__block") != F.col("b__block"))
    pairs = a.join(b, (F.col(f"a_{user}") == F.col(f"b_{user}")) & same & across & cond)
    return pairs.select(*[f"{side}_{c}" for side in "ab" for c in rows.columns])


def co_rating_pairs(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                    rating: str = "rating", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every pair of rating rows (a, b) by one user with a.item < b.item, row by row.

    Repeated rows and re-ratings are separate rows and so make extra pairs; NULL ratings are
    carried. Rows on the same item never pair.
    """
    rows = ratings.select(user, item, rating)
    pairs = user_self_join(rows, user, block_rows, F.col(f"a_{item}") < F.col(f"b_{item}"))
    return pairs.select(F.col(f"a_{user}").alias(user),
                        F.col(f"a_{item}").alias("movie1"), F.col(f"b_{item}").alias("movie2"),
                        F.col(f"a_{rating}").alias("rating1"),
                        F.col(f"b_{rating}").alias("rating2"))


def _per_user_item(ratings: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """Σr, Σr² and the row count per (user, item) over non-NULL ratings.

    Pair sums factor through these: over the pairs of a user's rows on items a and b,
    Σxy = S1a·S1b, Σx² = S2a·nb, Σy² = na·S2b and the pair count is na·nb. Collapsing
    repeats first keeps the quadratic join as small as the distinct items allow.
    """
    r = F.col(rating).cast("bigint")
    # Grouped by (user, item), not by user alone: a user with a third of all rows still
    # spreads over many reducers here, and afterwards holds at most one row per item.
    return (ratings.where(F.col(rating).isNotNull())
            .groupBy(user, item)
            .agg(F.sum(r).alias("s1"), F.sum(r * r).alias("s2"), F.count(F.lit(1)).alias("c")))


def _cosine_from_sums(pairs: DataFrame, keys: list[Column | str]) -> DataFrame:
    sums = pairs.groupBy(*keys).agg(
        F.sum(F.col("a_s1") * F.col("b_s1")).alias("xy"),
        F.sum(F.col("a_s2") * F.col("b_c")).alias("xx"),
        F.sum(F.col("a_c") * F.col("b_s2")).alias("yy"),
        F.sum(F.col("a_c") * F.col("b_c")).alias("n_pairs"))
    return sums.withColumn("score", guarded_cosine(F.col("xy"), F.col("xx"), F.col("yy")))


def pairs_and_most_rows(ratings: DataFrame, user: str) -> tuple[float, int]:
    """How many pairs of one user's rows there are, and the most rows that a user has."""
    counts = ratings.groupBy(user).agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs, most = counts.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.max("n")).first()
    return pairs or 0.0, int(most or 0)


def tasks_for_pairs(ratings: DataFrame, user: str, task_pairs: int = TASK_PAIRS, pairs: float | None = None) -> int:
    """How many tasks leave each about `task_pairs` pairs of one user's rows, at least one per core.

    `pairs` gives the number of pairs if it is known."""
    if pairs is None:
        pairs, _ = pairs_and_most_rows(ratings, user)
    return max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / task_pairs))


def item_cosine(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                rating: str = "rating", block_rows: int = BLOCK_ROWS, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Cosine similarity of every co-rated item pair over their common raters.

    One row per (movie1, movie2) with movie1 < movie2 and at least one pair of non-NULL
    ratings: score = Σxy / (√Σx² × √Σy²) (0 when the divisor is 0) and n_pairs, the number of
    rating-row pairs. All sums run over co-raters only. Few ratings make many pairs, so the
    number of tasks follows the pairs, and with it the memory that a task needs for its sums.
    """
    stats = _per_user_item(ratings, user, item, rating)
    n_pairs, most_rows = pairs_and_most_rows(ratings, user)
    tasks = tasks_for_pairs(ratings, user, task_pairs, n_pairs)
    pairs = user_self_join(stats, user, block_rows, F.col(f"a_{item}") < F.col(f"b_{item}"), tasks, most_rows)
    out = _cosine_from_sums(pairs, [F.col(f"a_{item}").alias("movie1"),
                                    F.col(f"b_{item}").alias("movie2")])
    return out.select("movie1", "movie2", "score", "n_pairs")


def similar_to(ratings: DataFrame, item_id: int, user: str = "user_id",
               item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """The item_cosine rows that involve `item_id`, as (movie_id, score, n_pairs) where
    movie_id is the other item.

    Only the raters of `item_id` are joined, and each of them only against their own other
    ratings, so the cost follows that item's raters rather than all pairs.
    """
    raters = ratings.where((F.col(item) == item_id) & F.col(rating).isNotNull()).select(user).distinct()
    stats = _per_user_item(ratings.join(raters, user, "left_semi"), user, item, rating)
    mine = _prefixed(stats.where(F.col(item) == item_id), "a_")
    others = _prefixed(stats.where(F.col(item) != item_id), "b_")
    pairs = mine.join(others, F.col(f"a_{user}") == F.col(f"b_{user}"))
    out = _cosine_from_sums(pairs, [F.col(f"b_{item}").alias("movie_id")])
    return out.select("movie_id", "score", "n_pairs")


def passes(min_score: float, min_pairs: int) -> Column:
    """Both thresholds are strict: score > min_score and n_pairs > min_pairs."""
    return (F.col("score") > min_score) & (F.col("n_pairs") > min_pairs)


def best_neighbours(neighbours: DataFrame, min_score: float, min_pairs: int,
                    k: int) -> DataFrame:
    """The k best (movie_id, score, n_pairs) rows above both thresholds, ranked 1..k."""
    return top_k(neighbours.where(passes(min_score, min_pairs)),
                 [F.desc("score"), F.asc("movie_id")], k)


def neighbours_of_all(sims: DataFrame, min_score: float, min_pairs: int, k: int) -> DataFrame:
    """For every item, its k best neighbours above both thresholds.

    A qualifying pair makes each item a neighbour of the other; ranks run 1..k per item,
    ties by neighbour id. The per-item limit is applied before the shuffle.
    """
    good = sims.where(passes(min_score, min_pairs))
    # Both directions come from one pass over the pairs, not a union that reads them twice.
    sides = F.explode(F.array(
        F.struct(F.col("movie1").alias("movie_id"), F.col("movie2").alias("neighbor_id")),
        F.struct(F.col("movie2").alias("movie_id"), F.col("movie1").alias("neighbor_id"))))
    both = good.select(sides.alias("_s"), "score", "n_pairs").select(
        "_s.movie_id", "_s.neighbor_id", "score", "n_pairs")
    return (top_k_per_group(both, ["movie_id"], [F.desc("score"), F.asc("neighbor_id")], k)
            .select("movie_id", "rank", "neighbor_id", "score", "n_pairs"))
