import pytest

from tessera.operators import similarity
from tessera.plans import similarity as plans
from tests.oracle import assert_matches

CASES = [
    (plans.co_rating_pairs, plans.CO_RATING_PAIRS_SQL, False),
    (plans.movie_pair_cosine, plans.MOVIE_PAIR_COSINE_SQL, False),
    (plans.similar_movies, plans.SIMILAR_MOVIES_SQL, True),
    (plans.similar_movies_all, plans.SIMILAR_MOVIES_ALL_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int")


def test_cosine_over_co_raters_only(spark):
    r = _ratings(spark, [(1, 1, 1), (2, 1, 2), (3, 1, 5), (1, 2, 2), (2, 2, 1)])
    (row,) = similarity.item_cosine(r).collect()
    assert (row.movie1, row.movie2, row.n_pairs) == (1, 2, 2)
    assert abs(row.score - 0.8) < 1e-12


def test_zero_norm_scores_zero(spark):
    r = _ratings(spark, [(1, 1, 0), (1, 2, 0)])
    assert similarity.item_cosine(r).first().score == 0.0


def test_salted_pairs_equal_plain_pairs(spark):
    # one hot user (40 rows, with a repeated row and a NULL rating) and two ordinary ones
    rows = [(1, m, m % 5 + 1) for m in range(40)] + [(1, 3, 4), (1, 7, None)]
    rows += [(2, 1, 3), (2, 2, 4), (3, 5, 1)]
    r = _ratings(spark, rows)
    salted = similarity.co_rating_pairs(r, block_rows=5).collect()
    plain = similarity.co_rating_pairs(r, block_rows=10_000).collect()
    assert sorted(map(tuple, salted), key=repr) == sorted(map(tuple, plain), key=repr)
    n = len([x for x in rows if x[0] == 1])
    same = sum(1 for a in rows for b in rows if a[0] == b[0] == 1 and a[1] == b[1]) - n
    assert len([p for p in salted if p.user_id == 1]) == (n * (n - 1) - same) // 2
    cos_salted = sorted(map(tuple, similarity.item_cosine(r, block_rows=5).collect()))
    cos_plain = sorted(map(tuple, similarity.item_cosine(r, block_rows=10_000).collect()))
    assert cos_salted == cos_plain


def test_neighbours_from_both_sides_and_strict_thresholds(spark):
    sims = spark.createDataFrame(
        [(1, 5, 0.99, 60), (5, 9, 0.98, 51), (5, 7, 0.97, 80), (2, 5, 0.99, 50)],
        "movie1 long, movie2 long, score double, n_pairs long")
    got = [(r.movie_id, r.rank, r.neighbor_id) for r in
           similarity.neighbours_of_all(sims, 0.97, 50, 10).orderBy("movie_id", "rank").collect()]
    assert got == [(1, 1, 5), (5, 1, 1), (5, 2, 9), (9, 1, 5)]


def test_no_group_of_an_active_user_exceeds_two_blocks(spark):
    rows = spark.range(1000).selectExpr("1L AS user_id", "id AS movie_id", "3 AS rating")
    blocks = similarity.in_blocks(rows, "user_id", 100)
    largest = blocks.groupBy("_low", "_high").count().agg({"count": "max"}).first()[0]
    assert largest < 2 * 150  # two hash blocks of about 100
    assert similarity.co_rating_pairs(rows, block_rows=100).count() == 1000 * 999 // 2


def test_pairs_of_few_ratings_are_spread_over_more_tasks(spark):
    rows = spark.createDataFrame([(u, i, 1 + (u * i) % 5) for u in range(40) for i in range(30)], "user_id int, movie_id int, rating int")
    tasks = similarity.tasks_for_pairs(rows, "user_id", task_pairs=100)
    assert tasks == 40 * 30 * 29 // 2 // 100
    many = similarity.item_cosine(rows, task_pairs=100)
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert any("Repartition" in line and line.endswith(f", {tasks}") for line in plan.splitlines())
    assert {r[:2] + (round(r[2], 9), r[3]) for r in many.collect()} == {r[:2] + (round(r[2], 9), r[3]) for r in similarity.item_cosine(rows).collect()}


def test_no_task_sums_up_many_millions_of_pairs(spark):
    rows = spark.range(10_000).selectExpr("1 AS user_id", "id AS movie_id")
    assert 10_000 * 9_999 / 2 / similarity.tasks_for_pairs(rows, "user_id") < 2_000_000


def test_rows_are_counted_for_blocks_only_where_a_user_may_need_several(spark):
    rows = [(u, m, (u * m) % 6 or None) for u in range(1, 8) for m in range(1, 4 + u)] + [(1, 2, 5), (1, 2, 5), (None, 1, 3), (None, 2, 4)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    whole, cut = similarity.item_cosine(ratings), similarity.item_cosine(ratings, block_rows=3)
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (whole, cut)]
    assert joins[0] == 1 < joins[1]
    assert sorted(whole.collect()) == sorted(cut.collect()) and whole.count()
    assert similarity.item_cosine(ratings.where("false")).count() == 0
