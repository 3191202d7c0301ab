"""Recommendation jobs on a rank-10 ALS model of the ratings."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import recommend
from tessera.operators.relational import attach_to_few, count_by_key, top_k
from tessera.operators.upsert import latest_per_key
from tessera.session import scratch_path
from tessera.tables import read_table

LOG = logging.getLogger(__name__)

SEED = 42


def _model(spark: SparkSession, tables_dir: str, seed: int):
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id", "rating")
    return ratings, recommend.fit_recommender(ratings, seed)


def als_top10_for_users(spark: SparkSession, tables_dir: str, seed: int = SEED,
                        k: int = 10) -> DataFrame:
    """Top-k movies with titles for the ten most active users and one unknown user id."""
    ratings, model = _model(spark, tables_dir, seed)
    busiest = top_k(count_by_key(ratings, "user_id"), [F.desc("n"), F.asc("user_id")], 10,
                    rank_col=None).select("user_id")
    unknown = ratings.agg((F.max("user_id") + 1).alias("user_id"))
    users = busiest.unionByName(unknown)
    recs = recommend.recommend_for(model, users, k)
    movies = read_table(spark, tables_dir, "movies", "movie_id", "title")
    return (attach_to_few(recs, movies, "movie_id")
            .select("user_id", "rank", "movie_id", "title", "score")
            .orderBy("user_id", "rank"))


def als_rating_predictions(spark: SparkSession, tables_dir: str,
                           seed: int = SEED) -> DataFrame:
    """Predicted rating of every distinct rated (user, movie) pair."""
    ratings, model = _model(spark, tables_dir, seed)
    pairs = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()
    return recommend.predict_pairs(model, pairs)


def als_top10_all_users(spark: SparkSession, tables_dir: str, seed: int = SEED,
                        k: int = 10) -> DataFrame:
    """Top-k movies for every user with a rating."""
    _, model = _model(spark, tables_dir, seed)
    return recommend.recommend_all(model, k)


SETTINGS = ((10, 0.01), (10, 0.1), (10, 0.3), (4, 0.3))  # rank and regularisation


def recommender_tuning(spark: SparkSession, tables_dir: str, settings: Sequence[tuple[int, float]] = SETTINGS, seed: int = SEED,
                       report_path: str | None = None) -> DataFrame:
    """Each user's latest rating beside what the best of several recommenders predicts for it from all other ratings.

    The latest rating of each user with two or more is held out. `settings` are compared on part of the other ratings, and
    the one with the least error is fitted to all of them. The settings and their errors are logged and written as JSON
    lines to `report_path` (default: a new folder `recommender-settings-...` under the shared checkpoint folder).
    """
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id", "rating", "rated_at").where("rating IS NOT NULL")
    current = latest_per_key(ratings, ["user_id", "movie_id"], ["rated_at", "rating"])
    users, movies = (recommend.numbered(spark, ratings, c, n) for c, n in (("user_id", "user_no"), ("movie_id", "item_no")))
    last = current.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    held = (F.col("n") > 1) & (F.col("movie_id") == F.col("last.movie_id"))
    path = scratch_path(spark, "tuning-ratings")
    (current.join(last, "user_id").join(users, "user_id").join(movies, "movie_id")
     .select("user_id", "movie_id", "rating", "user_no", "item_no", held.alias("held")).write.parquet(path))
    rows = spark.read.parquet(path)
    train, asked = rows.where("NOT held").drop("held"), rows.where("held").drop("held")
    compared = recommend.choose_settings(train, settings, seed)
    for s in compared:
        LOG.info("rank %(rank)d, regularisation %(regularisation)g: error %(error).4f", s)
    spark.createDataFrame(compared, "rank int, regularisation double, error double").coalesce(1).write.json(
        report_path or scratch_path(spark, "recommender-settings"))
    best = compared[0]
    return recommend.predict_ratings(train, asked, best["rank"], best["regularisation"], seed).select(
        "user_id", "movie_id", "rating", "prediction")
