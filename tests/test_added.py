import pytest

from tessera.operators import graph
from tessera.plans import heroes, logs, movies, weather
from tests.oracle import assert_matches

CASES = [
    (movies.user_rating_stats, movies.USER_RATING_STATS_SQL, True),
    (movies.genre_popularity, movies.GENRE_POPULARITY_SQL, True),
    (movies.movie_rating_trend, movies.MOVIE_RATING_TREND_SQL, True),
    (weather.station_monthly_precipitation, weather.STATION_MONTHLY_PRECIPITATION_SQL, True),
    (heroes.hero_mutual_neighbours, heroes.HERO_MUTUAL_NEIGHBOURS_SQL, False),
    (logs.log_error_rate_by_hour, logs.LOG_ERROR_RATE_BY_HOUR_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def test_mutual_pairs(spark):
    e = spark.createDataFrame([(1, 2), (2, 1), (2, 1), (1, 3), (4, 4), (3, 5), (5, 3)],
                              "src long, dst long")
    got = sorted(tuple(r) for r in graph.mutual_pairs(e).collect())
    assert got == [(1, 2, 1, 2), (3, 5, 1, 1)]
