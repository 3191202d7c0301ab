import pytest
from pyspark.sql import functions as F

from tessera.operators import regression
from tessera.plans import regression as plans
from tessera.sources.records import parse_labeled_points
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (plans.train_test_split_stable, plans.TRAIN_TEST_SPLIT_STABLE_SQL),
    (plans.listing_features, plans.LISTING_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_linear_fit_matches_closed_form(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.point_id: (r.label, r.prediction) for r in
           plans.linear_regression_holdout(spark, tables).collect()}
    _, rows = duckdb_rows(tables, plans.LINEAR_REGRESSION_HOLDOUT_SQL)
    want = {r[0]: (r[1], r[2]) for r in rows}
    assert got.keys() == want.keys()
    for k, (label, pred) in want.items():
        assert got[k][0] == label
        assert abs(got[k][1] - pred) <= 1e-6 * max(1.0, abs(pred))


def test_split_is_stable_across_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "point_id")
    one = regression.with_split(df.coalesce(1), "point_id").where("is_train")
    seven = regression.with_split(df.repartition(7), "point_id").where("is_train")
    assert one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0
    share = one.count() / 5000
    assert 0.77 <= share <= 0.83


def test_split_share_on_points(spark, sf_dir):
    df = plans.train_test_split_stable(spark, sf_dir)
    share = df.where("is_train").count() / df.count()
    assert abs(share - 0.8) <= 0.03


def test_quarantine_keeps_ids(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4, 9.0), (2, None, 3.0, 4, 9.0),
                                (3, 1.0, None, None, 9.0)],
                               "listing_id long, house_age double, distance_to_station double,"
                               " convenience_stores int, price_per_area double")
    valid, bad = regression.assemble_features(
        df, ["house_age", "distance_to_station", "convenience_stores"],
        keep=["listing_id", "price_per_area"])
    assert [tuple(r) for r in valid.collect()] == [(1, 9.0, [2.0, 3.0, 4.0])]
    assert sorted((r.listing_id, tuple(r.missing_features)) for r in bad.collect()) == [
        (2, ("house_age",)), (3, ("distance_to_station", "convenience_stores"))]


def test_tree_leaves_are_training_means(spark, sf_dir):
    out = plans.tree_regression_holdout(spark, sf_dir)
    assert out.columns == ["listing_id", "price_per_area", "prediction"]
    rows = out.collect()
    assert rows and all(r.prediction == r.prediction for r in rows)
    valid, _ = plans.listing_features_split(spark, sf_dir)
    held = regression.with_split(valid, "listing_id").where(~F.col("is_train")).count()
    assert len(rows) == held


def test_parse_labeled_points(spark):
    # made-up lines, including an empty and an unparsable field
    lines = spark.createDataFrame([("1.5,0.7",), (",2.0",), ("abc,3",), ("-0.01,",)],
                                  "value string")
    got = [tuple(r) for r in parse_labeled_points(lines).collect()]
    assert got == [(1.5, 0.7), (None, 2.0), (None, 3.0), (-0.01, None)]


def test_tree_leaves_predict_training_means_and_beat_the_mean(spark, sf_dir):
    valid, _ = plans.listing_features_split(spark, sf_dir)
    rows = regression.with_split(valid, "listing_id")
    train = rows.where("is_train")
    model = regression.fit_tree(train, "features", "price_per_area", seed=42)
    fitted = regression.score_holdout(model, train, "features", "listing_id", "price_per_area")
    leaves = fitted.groupBy("prediction").agg(F.avg("price_per_area").alias("mean")).collect()
    assert len(leaves) > 1
    assert all(abs(r.prediction - r["mean"]) <= 1e-6 * max(1.0, abs(r["mean"])) for r in leaves)
    held = plans.tree_regression_holdout(spark, sf_dir)
    mean = train.agg(F.avg("price_per_area")).first()[0]
    err = held.agg(F.avg((F.col("prediction") - F.col("price_per_area")) ** 2).alias("tree"),
                   F.avg((F.lit(mean) - F.col("price_per_area")) ** 2).alias("base")).first()
    assert err.tree < err.base


def test_listing_quarantine_is_written(spark, odd_dir):
    import os
    import tempfile
    path = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    valid = plans.listing_features(spark, odd_dir, quarantine_path=path)
    bad = spark.read.parquet(path)
    total = spark.read.parquet(os.path.join(odd_dir, "listings.parquet")).count()
    assert valid.count() + bad.count() == total
    assert bad.where("listing_id IS NULL OR size(missing_features) = 0").count() == 0
