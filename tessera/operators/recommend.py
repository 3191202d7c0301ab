"""Explicit-feedback matrix factorisation (ALS) and top-k recommendations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, remove_scratch, scratch_path


@dataclass
class Recommender:
    """A fitted ALS model. `numbers` has, for each id column that ALS can't take as it is, the table of
    its ids and the numbers that stand for them in the model."""

    model: ALSModel
    numbers: dict[str, DataFrame] = field(default_factory=dict)

    def numbered(self, rows: DataFrame) -> DataFrame:
        """`rows` with the model's numbers; those with an id that the model never saw may drop out."""
        for key in set(self.numbers) & set(rows.columns):
            rows = rows.join(self.numbers[key], key)
        return rows


def _wide_ids(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Those of `keys` that hold ids beyond 32 bits."""
    ends = rows.agg(*[f(k).alias(f"{name}_{k}") for k in keys for name, f in (("min", F.min), ("max", F.max))]).first()
    return [k for k in keys if ends[f"min_{k}"] is not None and not -2 ** 31 <= ends[f"min_{k}"] <= ends[f"max_{k}"] < 2 ** 31]


def fit_recommender(ratings: DataFrame, seed: int, rank: int = 10, max_iter: int = 5,
                    reg: float = 0.01, user: str = "user_id", item: str = "movie_id",
                    rating: str = "rating", blocks: int | None = None) -> Recommender:
    """Fit ALS on the rows with a non-NULL rating.

    Ids may be any 64-bit integers. ALS takes 32-bit ones only, so a column with others is numbered
    first. Factors are solved block by block across the cluster; by default there are as many user
    and item blocks as the cluster's default parallelism (at least 10), so block size does not grow
    with the data on a larger cluster. `seed` fixes the initial factors. Long runs checkpoint every
    10 iterations to the shared checkpoint folder.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    n_blocks = blocks or max(10, spark.sparkContext.defaultParallelism)
    rows = ratings.where(F.col(rating).isNotNull()).select(user, item, rating)
    numbers = {key: numbered(spark, rows, key, f"{key}_number") for key in _wide_ids(rows, (user, item))}
    for key, table in numbers.items():
        rows = rows.join(table, key, "left")  # a null id stays, and ALS reports it
    user, item = (f"{key}_number" if key in numbers else key for key in (user, item))
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter,
              regParam=reg, seed=seed, coldStartStrategy="drop", implicitPrefs=False,
              numUserBlocks=n_blocks, numItemBlocks=n_blocks, checkpointInterval=10)
    return Recommender(als.fit(rows.select(user, item, rating)), numbers)


def _merge_best(users: np.ndarray, items: np.ndarray, item_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, chunk: int = 512) -> None:
    """Put those of `items` into each user's best `scores` and `ids` that belong there.

    Items come longest first. A product is at most that of both lengths, so a user is done where that no longer reaches the
    least of the best.
    """
    lengths, reach = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1) * 1.00001  # for rounding
    for at in range(0, len(items), chunk):
        open_ = np.flatnonzero(reach * lengths[at] >= scores[:, -1])
        if not len(open_):
            return
        found = users[open_] @ items[at:at + chunk].T
        better = (found > scores[open_, -1:]).any(axis=1)
        rows = open_[better]
        every = np.hstack((scores[rows], found[better]))
        best = np.argpartition(-every, scores.shape[1] - 1, axis=1)[:, :scores.shape[1]]
        known = np.hstack((ids[rows], np.broadcast_to(item_ids[at:at + chunk], found[better].shape)))
        every, known = np.take_along_axis(every, best, 1), np.take_along_axis(known, best, 1)
        order = np.lexsort((known, -every), axis=1)
        scores[rows], ids[rows] = np.take_along_axis(every, order, 1), np.take_along_axis(known, order, 1)


def best_items(users: DataFrame, items: DataFrame, k: int, block: int = 50_000) -> DataFrame:
    """(id, recommendations): for each user the `k` items with the largest products of factors, as (id, rating), best first.

    Both tables have an `id` and its `features`. Items are taken longest first, `block` at a time, until no user can gain
    from the next: few items are long enough to be among anyone's best, so most pairs need no product. A user's best items
    stay in the user's row, so nothing is shuffled.
    """
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    left = items.select("id", "features", length.alias("length"))
    best = users.select("id", "features", F.lit(None).cast("array<struct<id: int, rating: float>>").alias("recommendations"))
    path, seen = None, 0
    while taken := left.orderBy(F.desc("length"), "id").limit(block).collect():
        vectors, numbers = np.array([r.features for r in taken], np.float32), np.array([r.id for r in taken], np.int32)
        width, had = min(k, seen + len(taken)), min(k, seen)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                    n = part.num_rows
                    own = part.column("features").flatten().to_numpy().reshape(n, -1)
                    scores, ids = np.full((n, width), -np.inf, np.float32), np.zeros((n, width), np.int32)
                    if had:
                        known = part.column("recommendations").flatten()
                        ids[:, :had] = known.field("id").to_numpy().reshape(n, had)
                        scores[:, :had] = known.field("rating").to_numpy().reshape(n, had)
                    _merge_best(own, vectors, numbers, scores, ids)
                    pairs = pa.StructArray.from_arrays([pa.array(ids.ravel()), pa.array(scores.ravel())], names=["id", "rating"])
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pairs)
                    yield pa.RecordBatch.from_arrays([part.column("id"), part.column("features"), lists], names=["id", "features", "recommendations"])

        before, path = path, scratch_path(spark, "best-items")
        best.mapInArrow(run, best.schema).write.parquet(path)
        best = spark.read.schema(best.schema).parquet(path)
        if before:
            remove_scratch(spark, before)
        seen += len(taken)
        last = taken[-1]
        left = left.where((F.col("length") < last.length) | ((F.col("length") == last.length) & (F.col("id") > last.id)))
        if width == k:
            least = F.element_at("recommendations", -1)["rating"] / (length * 1.00001)  # an item must be this long to enter
            needed = best.agg(F.min(F.when(length > 0, least))).first()[0]
            left = left.where(F.col("length") >= needed) if needed is not None else left.where("false")
    return best.select("id", "recommendations")


def _recommended(model: Recommender, users: DataFrame, k: int, user: str, item: str) -> DataFrame:
    """(user, rank, item, score) rows of the best items for `users`, rows of the model's user factors."""
    user_no, item_no = (f"{key}_number" if key in model.numbers else key for key in (user, item))
    recs = best_items(users, model.model.itemFactors, k).withColumnRenamed("id", user_no)
    if user in model.numbers:
        recs = recs.join(model.numbers[user], user_no)
    exploded = recs.select(F.col(user).cast("bigint").alias(user),
                           F.posexplode("recommendations").alias("_pos", "_rec"))
    flat = exploded.select(user, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_rec.id").alias(item_no),
                           F.col("_rec.rating").cast("double").alias("score"))
    if item in model.numbers:
        flat = flat.join(model.numbers[item], item_no)
    return flat.select(user, "rank", F.col(item).cast("bigint").alias(item), "score")


def recommend_for(model: Recommender, users: DataFrame, k: int = 10, user: str = "user_id",
                  item: str = "movie_id") -> DataFrame:
    """The k best items for each user in `users` as (user, rank, item, score) rows.

    Users the model never saw get no rows. Items the user already rated are not excluded.
    """
    chosen = model.numbered(users.select(user)).select(F.col(f"{user}_number" if user in model.numbers else user).alias("id"))
    return _recommended(model, model.model.userFactors.join(chosen, "id", "left_semi"), k, user, item)


def recommend_all(model: Recommender, k: int = 10, user: str = "user_id",
                  item: str = "movie_id") -> DataFrame:
    """The k best items for every trained user as (user, rank, item, score) rows."""
    return _recommended(model, model.model.userFactors, k, user, item)


def predict_pairs(model: Recommender, pairs: DataFrame, user: str = "user_id",
                  item: str = "movie_id") -> DataFrame:
    """Predicted rating for each (user, item) row of `pairs`."""
    return model.model.transform(model.numbered(pairs.select(user, item))).select(
        user, item, F.col("prediction").cast("double").alias("prediction"))


def numbered(spark: SparkSession, ids: DataFrame, key: str, number: str) -> DataFrame:
    """(key, number): the distinct ids of `key`, numbered from 0 without gaps, as ALS takes 32-bit ids only.

    Ids are written once, numbered within their partition; only one count per partition passes through one task.
    """
    path = scratch_path(spark, f"numbered-{key}")
    (ids.select(key).where(F.col(key).isNotNull()).distinct()
     .select(key, F.monotonically_increasing_id().alias("place")).write.parquet(path))
    placed = spark.read.parquet(path).select(key, F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1).alias("place"))
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.join(starts, "part").select(key, (F.col("start") + F.col("place")).cast("int").alias(number))


@dataclass
class Offsets:
    """Mean rating, and how far each user's and movie's ratings lie from it; few ratings count less."""

    mean: float
    users: DataFrame
    items: DataFrame

    def join(self, rows: DataFrame, user: str, item: str) -> DataFrame:
        """`rows` with `expected`, the mean and both offsets; an unknown user or item adds nothing."""
        return (rows.join(self.items, item, "left").join(self.users, user, "left")
                .withColumn("expected", F.lit(self.mean) + F.coalesce("item_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0)))
                .drop("item_offset", "user_offset"))


def fit_offsets(ratings: DataFrame, user: str, item: str, rating: str, weight: float = 10.0) -> Offsets:
    """Offsets of items, then of users from what items explain, as if `weight` more ratings were just the mean."""
    mean = ratings.agg(F.avg(rating)).first()[0] or 0.0
    items = ratings.groupBy(item).agg((F.sum(F.col(rating) - mean) / (F.count(F.lit(1)) + weight)).alias("item_offset"))
    left = F.col(rating) - mean - F.col("item_offset")
    users = ratings.join(items, item).groupBy(user).agg((F.sum(left) / (F.count(F.lit(1)) + weight)).alias("user_offset"))
    return Offsets(mean, users, items)


def unexplained(train: DataFrame, asked: DataFrame, user: str, item: str, rating: str) -> tuple[DataFrame, DataFrame]:
    """What offsets leave unexplained of the ratings in `train`, as (user_no, item_no, left), and `asked` with `expected`.

    Both are written once, in one pass, as fitting reads its input several times and several models may use them.
    """
    spark, path = train.sparkSession, scratch_path(train.sparkSession, "unexplained")
    rows = train.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    known = fit_offsets(train, user, item, rating).join(rows, user, item)
    known.write.parquet(path)
    both = spark.read.schema(known.schema).parquet(path)
    return (both.where("NOT asked").select("user_no", "item_no", (F.col(rating) - F.col("expected")).alias("left")),
            both.where("asked").drop("asked"))


def add_factors(left: DataFrame, asked: DataFrame, rank: int, reg: float, seed: int) -> DataFrame:
    """`asked` with `prediction`: what is expected, and the product of factors fitted to what is `left` beside that."""
    model = fit_recommender(left, seed, rank=rank, reg=reg, user="user_no", item="item_no", rating="left").model
    users = model.userFactors.select(F.col("id").alias("user_no"), F.col("features").alias("of_user"))
    items = model.itemFactors.select(F.col("id").alias("item_no"), F.col("features").alias("of_item"))
    product = F.aggregate(F.zip_with("of_user", "of_item", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    return (asked.join(users, "user_no", "left").join(items, "item_no", "left")
            .withColumn("prediction", F.col("expected") + F.coalesce(product, F.lit(0.0))).drop("expected", "of_user", "of_item"))


def predict_ratings(train: DataFrame, asked: DataFrame, rank: int, reg: float, seed: int, user: str = "user_id",
                    item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """`asked` with `prediction`, from factors fitted to what offsets leave unexplained of the ratings in `train`.

    Users and items are numbered in the int columns `user_no` and `item_no` of both tables. Of users or items without a
    training row only the offsets count, so every prediction is finite.
    """
    return add_factors(*unexplained(train, asked, user, item, rating), rank, reg, seed)


def choose_settings(train: DataFrame, settings: Sequence[tuple[int, float]], seed: int, key: Sequence[str] = ("user_id", "movie_id"),
                    rating: str = "rating", share: int = 10) -> list[dict]:
    """Each (rank, regularisation) with its root mean square `error` on a tenth of the rows (1 / `share`) that it was not
    fitted to, best first. The rows set aside depend on a hash of their key alone."""
    part = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(share))
    left, unseen = unexplained(train.where(part != 0), train.where(part == 0), *key, rating)
    found = []
    for rank, reg in settings:
        errors = add_factors(left, unseen, rank, reg, seed).agg(F.avg((F.col("prediction") - F.col(rating)) ** 2))
        found.append({"rank": rank, "regularisation": reg, "error": (errors.first()[0] or 0.0) ** 0.5})
    return sorted(found, key=lambda s: s["error"])
