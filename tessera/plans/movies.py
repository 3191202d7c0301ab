"""Popularity jobs over movie ratings: counts, histograms, means and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import (attach_by_key, attach_to_few, count_by_key,
                                          top_k, value_histogram)
from tessera.operators.summaries import mean_by_key
from tessera.tables import read_table


def movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per movie (rows with a user id, not distinct users), most rated first."""
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id")
    return (count_by_key(ratings, "movie_id", counted="user_id")
            .orderBy(F.desc("n"), F.asc("movie_id")))


def top_movies_named(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most rated movies with their titles, ranked 1..k (ties by lower movie id).

    The ranking is a per-partition top-k; titles are then fetched for just those k ids, so the
    catalogue is scanned once and never shuffled. Standalone:
    `python -m tessera top_movies_named TABLES_DIR`.
    """
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id")
    movies = read_table(spark, tables_dir, "movies", "movie_id", "title")
    counts = count_by_key(ratings, "movie_id", counted="user_id")
    best = top_k(counts, [F.desc("n"), F.asc("movie_id")], k)
    return (attach_to_few(best, movies, "movie_id")
            .select("rank", "movie_id", "title", "n").orderBy("rank"))


def movie_rating_counts_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per rated movie with its title (NULL when the catalogue lacks it)."""
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id")
    movies = read_table(spark, tables_dir, "movies", "movie_id", "title")
    counts = count_by_key(ratings, "movie_id", counted="user_id")
    return (attach_by_key(counts, movies, "movie_id")
            .select("movie_id", "title", "n")
            .orderBy(F.desc("n"), F.asc("movie_id")))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rating rows carry each star value, numeric order, NULL group first."""
    ratings = read_table(spark, tables_dir, "ratings", "rating")
    return value_histogram(ratings, "rating")


def movie_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean star rating and number of non-NULL ratings per movie, with its title."""
    ratings = read_table(spark, tables_dir, "ratings", "movie_id", "rating")
    movies = read_table(spark, tables_dir, "movies", "movie_id", "title")
    means = mean_by_key(ratings.where(F.col("rating").isNotNull()), "movie_id", "rating",
                        mean_col="mean_rating", count_col="n_ratings")
    return (attach_by_key(means, movies, "movie_id")
            .select("movie_id", "title", "mean_rating", "n_ratings")
            .orderBy(F.desc("mean_rating"), F.desc("n_ratings"), F.asc("movie_id")))


def movie_distinct_raters_approx(spark: SparkSession, tables_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raters per movie (HyperLogLog++, relative s.d. `rsd`).

    The sketch is built per partition and merged, so a hot movie costs one small sketch per
    partition rather than a shuffle of its users.
    """
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id")
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters"))


MOVIE_RATING_COUNTS_SQL = """
SELECT movie_id, count(user_id) AS n FROM ratings GROUP BY movie_id
ORDER BY n DESC, movie_id
"""

TOP_MOVIES_NAMED_SQL = """
WITH c AS (SELECT movie_id, count(user_id) AS n FROM ratings GROUP BY movie_id),
best AS (SELECT * FROM c ORDER BY n DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY best.n DESC, best.movie_id) AS INT) AS rank,
       best.movie_id, m.title, best.n
FROM best LEFT JOIN movies m ON m.movie_id = best.movie_id
ORDER BY rank
"""

MOVIE_RATING_COUNTS_NAMED_SQL = """
SELECT c.movie_id, m.title, c.n
FROM (SELECT movie_id, count(user_id) AS n FROM ratings GROUP BY movie_id) c
LEFT JOIN movies m ON m.movie_id = c.movie_id
ORDER BY c.n DESC, c.movie_id
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

MOVIE_MEAN_RATING_SQL = """
SELECT r.movie_id, m.title, avg(r.rating) AS mean_rating, count(*) AS n_ratings
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, m.title
ORDER BY mean_rating DESC, n_ratings DESC, r.movie_id
"""


def latest_user_ratings(spark: SparkSession, tables_dir: str,
                        table_path: str | None = None) -> DataFrame:
    """Each user's current rating of each movie (latest rated_at, then highest rating),
    upserted into the keyed table at `table_path` (default: a new folder under the shared
    checkpoint folder)."""
    from tessera.operators.upsert import merge_latest
    from tessera.session import scratch_path

    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id", "rating",
                         "rated_at").where(F.col("rating").isNotNull())
    path = table_path or scratch_path(spark, "latest_user_ratings")
    return merge_latest(spark, path, ratings, ["user_id", "movie_id"], ["rated_at", "rating"])


LATEST_USER_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: non-NULL ratings given, their mean and population standard deviation.

    Shows heavy and harsh raters at a glance; all three statistics combine partially on each
    partition, so a very active user adds no more shuffle than any other.
    """
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "rating")
    return (ratings.where(F.col("rating").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg("rating").alias("mean_rating"),
                 F.stddev_pop("rating").alias("stddev_rating"))
            .orderBy(F.desc("n_ratings"), F.asc("user_id")))


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and distinct rated movies per genre, most rated genre first.

    Ratings are first reduced to one count per movie; only then are the counts joined to the
    catalogue and spread over each movie's genres, so the wide table is never exploded.
    Ratings of movies missing from the catalogue have no genre and are not counted.
    """
    ratings = read_table(spark, tables_dir, "ratings", "user_id", "movie_id")
    movies = read_table(spark, tables_dir, "movies", "movie_id", "genres")
    per_movie = count_by_key(ratings, "movie_id", counted="user_id")
    with_genres = attach_by_key(per_movie, movies, "movie_id", how="inner")
    exploded = with_genres.select("movie_id", "n", F.explode(F.array_distinct("genres"))
                                  .alias("genre"))
    return (exploded.groupBy("genre")
            .agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"))
            .orderBy(F.desc("n_ratings"), F.asc("genre")))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id ORDER BY n_ratings DESC, user_id
"""

GENRE_POPULARITY_SQL = """
SELECT genre, CAST(sum(n) AS BIGINT) AS n_ratings, count(*) AS n_movies
FROM (SELECT c.movie_id, c.n, unnest(list_distinct(m.genres)) AS genre
      FROM (SELECT movie_id, count(user_id) AS n FROM ratings GROUP BY movie_id) c
      JOIN movies m ON m.movie_id = c.movie_id)
GROUP BY genre ORDER BY n_ratings DESC, genre
"""


def movie_rating_trend(spark: SparkSession, tables_dir: str, min_ratings: int = 5) -> DataFrame:
    """Per movie and UTC calendar month of rated_at: non-NULL ratings and their mean, for
    months with at least `min_ratings` of them; ordered by movie, then month.

    The month is derived with date arithmetic on the epoch day, so it does not depend on the
    session time zone.
    """
    ratings = read_table(spark, tables_dir, "ratings", "movie_id", "rating", "rated_at")
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.col("rated_at") / 86400).cast("int"))
    monthly = (ratings.where(F.col("rating").isNotNull())
               .groupBy("movie_id", F.trunc(day, "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    return monthly.where(F.col("n_ratings") >= min_ratings).orderBy("movie_id", "month")


MOVIE_RATING_TREND_SQL = """
SELECT movie_id, CAST(date_trunc('month', to_timestamp(rated_at)) AS DATE) AS month,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id, month HAVING count(*) >= 5 ORDER BY movie_id, month
"""
