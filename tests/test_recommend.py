import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import recommend
from tessera.plans import recommend as plans


def test_top10_for_users(spark, sf_dir):
    out = plans.als_top10_for_users(spark, sf_dir).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 10  # the unknown user gets no rows
    for rows in by_user.values():
        assert [r.rank for r in rows] == list(range(1, 11))
        assert len({r.movie_id for r in rows}) == 10
        scores = [r.score for r in rows]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_predictions_beat_the_mean(spark, sf_dir):
    from tessera.tables import read_table
    preds = plans.als_rating_predictions(spark, sf_dir)
    ratings = read_table(spark, sf_dir, "ratings").where(F.col("rating").isNotNull())
    assert preds.count() == ratings.select("user_id", "movie_id").distinct().count()
    joined = ratings.join(preds, ["user_id", "movie_id"])
    mean = ratings.agg(F.avg("rating")).first()[0]
    stats = joined.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("m"),
                       F.avg((F.lit(mean) - F.col("rating")) ** 2).alias("b")).first()
    assert math.isfinite(stats.m) and stats.m < stats.b


def test_planted_low_rank_matrix_is_recovered(spark):
    # a made-up rank-2 taste matrix: two user groups that like opposite halves of the items
    import random
    rnd = random.Random(3)
    cells = [(u, i) for u in range(40) for i in range(20)]
    rnd.shuffle(cells)
    train, test = cells[:600], cells[600:]
    rows = [(u, i, 5 if (u < 20) == (i < 10) else 1) for u, i in train]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating int")
    model = recommend.fit_recommender(df, seed=1, rank=2, max_iter=10, reg=0.01)
    held = spark.createDataFrame(test, "user_id int, movie_id int")
    preds = recommend.predict_pairs(model, held).collect()
    err = [abs(p.prediction - (5 if (p.user_id < 20) == (p.movie_id < 10) else 1))
           for p in preds]
    assert sum(err) / len(err) < 0.5


def _wide_ratings(spark, folder):
    # Made-up ratings with ids beyond 32 bits, in a table of their own.
    rows = [(2 ** 40 * u, -(2 ** 50) + i, 1 + (u * i) % 5) for u in range(30) for i in range(12) if (u + i) % 3]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating int").write.parquet(str(folder / "ratings.parquet"))
    return rows


def test_best_movies_for_chosen_users_with_ids_beyond_32_bits(spark, tmp_path):
    rows = _wide_ratings(spark, tmp_path)
    spark.createDataFrame([(-(2 ** 50) + i, f"Made-up film {i}") for i in range(12)], "movie_id long, title string").write.parquet(
        str(tmp_path / "movies.parquet"))
    got = plans.als_top10_for_users(spark, str(tmp_path)).collect()
    assert len(got) == 100 and {r.user_id for r in got} <= {r[0] for r in rows}
    assert all(r.title == f"Made-up film {r.movie_id + 2 ** 50}" for r in got)


def test_predictions_for_ids_beyond_32_bits(spark, tmp_path):
    rows = _wide_ratings(spark, tmp_path)
    got = {(r.user_id, r.movie_id): r.prediction for r in plans.als_rating_predictions(spark, str(tmp_path)).collect()}
    assert got.keys() == {r[:2] for r in rows}
    mean = sum(r[2] for r in rows) / len(rows)
    assert sum((got[r[:2]] - r[2]) ** 2 for r in rows) < sum((mean - r[2]) ** 2 for r in rows)


def test_best_movies_for_ids_beyond_32_bits(spark, tmp_path):
    rows = _wide_ratings(spark, tmp_path)
    got = plans.als_top10_all_users(spark, str(tmp_path)).collect()
    assert sorted((r.user_id, r.rank) for r in got) == [(u, k) for u in sorted({r[0] for r in rows}) for k in range(1, 11)]
    assert {r.movie_id for r in got} <= {r[1] for r in rows} and len({(r.user_id, r.movie_id) for r in got}) == len(got)
    predicted = {(r.user_id, r.movie_id): r.prediction for r in plans.als_rating_predictions(spark, str(tmp_path)).collect()}
    assert all(abs(predicted.get((r.user_id, r.movie_id), r.score) - r.score) < 1e-2 for r in got)


def test_all_users(spark, small_dir):
    out = plans.als_top10_all_users(spark, small_dir)
    assert out.columns == ["user_id", "rank", "movie_id", "score"]
    from tessera.tables import read_table
    users = read_table(spark, small_dir, "ratings").where("rating IS NOT NULL").select(
        "user_id").distinct().count()
    assert out.select("user_id").distinct().count() == users
    assert out.groupBy("user_id").count().where("count <> 10").count() == 0


def test_tuned_recommender_predicts_latest_ratings(spark, sf_dir, tmp_path):
    path = str(tmp_path / "settings")
    got = plans.recommender_tuning(spark, sf_dir, report_path=path).toPandas()
    ratings = spark.read.parquet(f"{sf_dir}/ratings.parquet").where("rating IS NOT NULL").toPandas()
    current = ratings.sort_values(["rated_at", "rating"]).drop_duplicates(["user_id", "movie_id"], keep="last")
    last = current.sort_values(["rated_at", "movie_id"]).groupby("user_id").tail(1)
    last = last[last["user_id"].isin(current["user_id"].value_counts().loc[lambda n: n > 1].index)]
    assert set(zip(got.user_id, got.movie_id, got.rating)) == set(zip(last.user_id, last.movie_id, last.rating)) and len(got) == len(last)
    train = current.drop(last.index)
    error = ((got.prediction - got.rating) ** 2).mean() ** 0.5
    assert error < ((train.rating.mean() - got.rating) ** 2).mean() ** 0.5
    report = spark.read.json(path)
    assert report.count() == len(plans.SETTINGS) and not report.where("rank = 10 AND regularisation = 0.01 AND error > 0").isEmpty()


def test_settings_are_chosen_without_the_latest_ratings(spark, tmp_path):
    # Made-up ratings with ids beyond 32 bits. The latest ones are changed in the second table.
    rows = [(2 ** 40 * u, -(2 ** 50) + i, 1 + (u * i) % 5, 100 * i + u) for u in range(30) for i in range(12) if (u + i) % 3]
    latest = {}
    for r in rows:
        latest[r[0]] = max(latest.get(r[0], r), r, key=lambda x: (x[3], x[1]))
    for name, made in (("a", rows), ("b", [(*r[:2], 6 - r[2], r[3]) if r in latest.values() else r for r in rows])):
        spark.createDataFrame(made, "user_id long, movie_id long, rating int, rated_at long").coalesce(1).write.parquet(
            str(tmp_path / name / "ratings.parquet"))
    a, b = ({(r.user_id, r.movie_id): r.prediction for r in plans.recommender_tuning(spark, str(tmp_path / n)).collect()} for n in "ab")
    assert a.keys() == b.keys() == {r[:2] for r in latest.values()}
    assert all(abs(a[k] - b[k]) < 1e-3 for k in a)


def test_numbers_have_no_gaps(spark):
    ids = spark.createDataFrame([(2 ** 40 * (i % 50),) for i in range(200)] + [(None,)], "id long").repartition(7)
    assert sorted(r.n for r in recommend.numbered(spark, ids, "id", "n").collect()) == list(range(50))


def test_best_items_are_those_of_all_products(spark):
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(300, 4)).astype("f4"), rng.normal(size=(250, 4)).astype("f4")
    users[0] = 0  # every product is 0
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(t)], "id int, features array<float>") for t in (users, items)]
    exact = -np.sort(-(users @ items.T), axis=1)
    for k, block in ((10, 1000), (10, 7), (300, 100)):
        got = {r.id: r.recommendations for r in recommend.best_items(*tables, k, block=block).collect()}
        assert sorted(got) == list(range(300))
        for u, best in got.items():
            assert len({b.id for b in best}) == len(best) == min(k, 250)
            assert np.allclose([b.rating for b in best], exact[u, :k], atol=1e-5)
            assert np.allclose([users[u] @ items[b.id] for b in best], [b.rating for b in best], atol=1e-5)


def test_best_movies_need_no_join_of_all_users_with_all_movies(spark, small_dir):
    plan = plans.als_top10_all_users(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
