import pytest

from tessera.plans import movies
from tests.oracle import assert_matches

CASES = [
    (movies.top_movies_named, movies.TOP_MOVIES_NAMED_SQL, True),
    (movies.movie_rating_counts, movies.MOVIE_RATING_COUNTS_SQL, True),
    (movies.movie_rating_counts_named, movies.MOVIE_RATING_COUNTS_NAMED_SQL, True),
    (movies.rating_value_histogram, movies.RATING_VALUE_HISTOGRAM_SQL, True),
    (movies.movie_mean_rating, movies.MOVIE_MEAN_RATING_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def test_top_movies_shuffles_no_titles(spark, sf_dir):
    top = movies.top_movies_named(spark, sf_dir)
    top.collect()
    plan = top._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Titles are cut to the few wanted ones where they are read; only rating counts are shuffled.
    assert "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan
    shuffled = [line.split("Exchange hashpartitioning")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(set(shuffled)) == 1


def test_distinct_raters_within_error(spark, odd_dir):
    from pyspark.sql import functions as F
    from tessera.tables import read_table
    approx = movies.movie_distinct_raters_approx(spark, odd_dir)
    exact = (read_table(spark, odd_dir, "ratings").groupBy("movie_id")
             .agg(F.countDistinct("user_id").alias("exact")))
    rows = approx.join(exact, "movie_id").collect()
    assert len(rows) == exact.count() == approx.count()
    rel = [abs(r.raters - r.exact) / r.exact for r in rows if r.exact]
    assert max(rel) <= 0.10
    assert (sum(x * x for x in rel) / len(rel)) ** 0.5 <= 0.03
