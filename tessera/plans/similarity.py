"""Movie-to-movie similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import similarity
from tessera.operators.relational import attach_to_few, count_by_key, top_k
from tessera.tables import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings", "user_id", "movie_id", "rating")


def most_rated_movie(ratings: DataFrame) -> int:
    """The movie with the most rating rows (ties: lowest id)."""
    counts = count_by_key(ratings, "movie_id")
    return top_k(counts, [F.desc("n"), F.asc("movie_id")], 1, rank_col=None).first()[0]


def co_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of one user's rating rows on two movies, smaller movie id first."""
    return similarity.co_rating_pairs(_ratings(spark, tables_dir))


def movie_pair_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated movie pair over common raters."""
    return similarity.item_cosine(_ratings(spark, tables_dir))


def similar_movies(spark: SparkSession, tables_dir: str, movie_id: int | None = None,
                   min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """The k movies most similar to `movie_id` (default: the most rated one), with titles."""
    ratings = _ratings(spark, tables_dir)
    if movie_id is None:
        movie_id = most_rated_movie(ratings)
    best = similarity.best_neighbours(similarity.similar_to(ratings, movie_id),
                                      min_score, min_pairs, k)
    movies = read_table(spark, tables_dir, "movies", "movie_id", "title")
    return (attach_to_few(best, movies, "movie_id")
            .select("rank", "movie_id", "title", "score", "n_pairs").orderBy("rank"))


def similar_movies_all(spark: SparkSession, tables_dir: str, min_score: float = 0.97,
                       min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Every movie's k most similar movies above both thresholds."""
    sims = similarity.item_cosine(_ratings(spark, tables_dir))
    return similarity.neighbours_of_all(sims, min_score, min_pairs, k)


CO_RATING_PAIRS_SQL = """
SELECT a.user_id, a.movie_id AS movie1, b.movie_id AS movie2,
       a.rating AS rating1, b.rating AS rating2
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""

_COSINE = """
SELECT movie1, movie2,
       CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) <> 0
            THEN sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) ELSE 0 END AS score,
       count(*) AS n_pairs
FROM (SELECT a.movie_id AS movie1, b.movie_id AS movie2,
             CAST(a.rating AS BIGINT) AS x, CAST(b.rating AS BIGINT) AS y
      FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL)
GROUP BY movie1, movie2
"""

MOVIE_PAIR_COSINE_SQL = _COSINE

SIMILAR_MOVIES_SQL = f"""
WITH m AS (SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id
           LIMIT 1),
nb AS (SELECT CASE WHEN c.movie1 = m.movie_id THEN c.movie2 ELSE c.movie1 END AS movie_id,
              c.score, c.n_pairs
       FROM ({_COSINE}) c, m
       WHERE (c.movie1 = m.movie_id OR c.movie2 = m.movie_id)
         AND c.score > 0.97 AND c.n_pairs > 50),
best AS (SELECT * FROM nb ORDER BY score DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY best.score DESC, best.movie_id) AS INT) AS rank,
       best.movie_id, mv.title, best.score, best.n_pairs
FROM best LEFT JOIN movies mv ON mv.movie_id = best.movie_id
ORDER BY rank
"""

SIMILAR_MOVIES_ALL_SQL = f"""
WITH good AS (SELECT * FROM ({_COSINE}) WHERE score > 0.97 AND n_pairs > 50),
both_sides AS (SELECT movie1 AS movie_id, movie2 AS neighbor_id, score, n_pairs FROM good
               UNION ALL
               SELECT movie2, movie1, score, n_pairs FROM good)
SELECT movie_id, CAST(rank AS INT) AS rank, neighbor_id, score, n_pairs FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbor_id) AS rank
  FROM both_sides) WHERE rank <= 10
"""
