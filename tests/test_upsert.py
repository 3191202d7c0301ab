import os
import tempfile

from tessera.operators.upsert import latest_per_key, merge_latest, read_latest
from tessera.plans import movies
from tests.oracle import assert_matches

SCHEMA = "user_id long, movie_id long, rating int, rated_at long"


def test_latest_user_ratings_matches_sql(spark, odd_dir):
    assert_matches(movies.latest_user_ratings(spark, odd_dir), odd_dir,
                   movies.LATEST_USER_RATINGS_SQL)


def test_latest_per_key_ties_and_repeats(spark):
    rows = [(1, 1, 3, 10), (1, 1, 3, 10), (1, 1, 5, 10), (1, 1, 4, 9), (2, 1, 1, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in latest_per_key(df, ["user_id", "movie_id"],
                                                  ["rated_at", "rating"]).collect())
    assert got == [(1, 1, 5, 10), (2, 1, 1, 1)]


def test_merge_is_idempotent_and_newer_wins(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    first = spark.createDataFrame([(1, 1, 3, 10), (1, 2, 4, 10), (2, 1, 5, 7)], SCHEMA)
    keys, order = ["user_id", "movie_id"], ["rated_at", "rating"]
    snap = lambda df: sorted(tuple(r) for r in df.collect())
    v1 = snap(merge_latest(spark, path, first, keys, order))
    assert snap(merge_latest(spark, path, first, keys, order)) == v1
    assert snap(merge_latest(spark, path, first.limit(1), keys, order)) == v1
    newer = spark.createDataFrame([(1, 1, 1, 11), (2, 1, 2, 6), (3, 3, 3, 3)], SCHEMA)
    got = snap(merge_latest(spark, path, newer, keys, order))
    assert got == [(1, 1, 1, 11), (1, 2, 4, 10), (2, 1, 5, 7), (3, 3, 3, 3)]
    assert snap(read_latest(spark, path)) == got


def test_a_stored_row_stays_unless_the_new_one_is_later(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    keys, order = ["user_id", "movie_id"], ["rated_at", "rating"]
    merge_latest(spark, path, spark.createDataFrame([], SCHEMA), keys, order)
    merge_latest(spark, path, spark.createDataFrame([(1, 1, 3, 10)], SCHEMA), keys, order)
    same_time = spark.createDataFrame([(1, 1, 5, 10), (2, 1, 1, 4), (2, 1, 2, 4)], SCHEMA)
    got = sorted(tuple(r) for r in merge_latest(spark, path, same_time, keys, order).collect())
    assert got == [(1, 1, 3, 10), (2, 1, 2, 4)]
