"""Regression jobs: a repeatable split, a one-feature elastic net and a price tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression
from tessera.session import scratch_path
from tessera.tables import read_table

LISTING_FEATURES = ("house_age", "distance_to_station", "convenience_stores")


def train_test_split_stable(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every point with is_train: about 80% true, fixed by point_id and seed alone."""
    points = read_table(spark, tables_dir, "points", "point_id", "label", "x")
    return regression.with_split(points, "point_id", seed)


def linear_regression_holdout(spark: SparkSession, tables_dir: str, seed: int = 42,
                              max_iter: int = 10, reg: float = 0.3,
                              l1_ratio: float = 0.8) -> DataFrame:
    """Fit an elastic-net line of label on x over ~80% of the valid points; pair each
    held-out label with its prediction."""
    points = read_table(spark, tables_dir, "points", "point_id", "label", "x")
    valid = regression.with_split(
        points.where(F.col("label").isNotNull() & F.col("x").isNotNull()), "point_id", seed)
    rows = valid.withColumn("features", F.array(F.col("x")))
    model = regression.fit_linear(rows.where("is_train"), "features", "label",
                                  max_iter, reg, l1_ratio)
    return regression.score_holdout(model, rows.where(~F.col("is_train")), "features",
                                    "point_id", "label")


def listing_features_split(spark: SparkSession,
                           tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) training rows of the house listings."""
    listings = read_table(spark, tables_dir, "listings", "listing_id", *LISTING_FEATURES,
                          "price_per_area")
    valid, bad = regression.assemble_features(listings, LISTING_FEATURES,
                                              keep=["listing_id", "price_per_area"])
    return valid.select("listing_id", "features", "price_per_area"), bad


def listing_features(spark: SparkSession, tables_dir: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """House features [age, station distance, store count] and price, for rows with all
    three features. Rows missing a feature are written, with their listing_id and the names of
    the missing features, to the Parquet folder `quarantine_path` (default: a new folder under
    the shared checkpoint folder) instead of failing the job or vanishing."""
    valid, bad = listing_features_split(spark, tables_dir)
    bad.write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "quarantine"))
    return valid


def tree_regression_holdout(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fit a regression tree of price on the three house features over ~80% of listings
    (split by listing id); pair each held-out price with its prediction."""
    valid, _ = listing_features_split(spark, tables_dir)
    rows = regression.with_split(valid, "listing_id", seed)
    model = regression.fit_tree(rows.where("is_train"), "features", "price_per_area", seed)
    return regression.score_holdout(model, rows.where(~F.col("is_train")), "features",
                                    "listing_id", "price_per_area")


_BUCKET = "(('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8))::BIGINT % 100)"

TRAIN_TEST_SPLIT_STABLE_SQL = f"""
SELECT point_id, label, x, {_BUCKET} < 80 AS is_train FROM points
"""

# The one-feature elastic net in closed form (population deviations, label standardised).
LINEAR_REGRESSION_HOLDOUT_SQL = f"""
WITH v AS (SELECT point_id, label, x, {_BUCKET} < 80 AS is_train
           FROM points WHERE label IS NOT NULL AND x IS NOT NULL),
s AS (SELECT avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
             corr(x, label) AS r FROM v WHERE is_train),
f AS (SELECT sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * 0.2 / sy) * sy / sx
             AS slope, mx, my FROM s)
SELECT point_id, label, slope * x + (my - slope * mx) AS prediction
FROM v, f WHERE NOT is_train
"""

LISTING_FEATURES_SQL = """
SELECT listing_id,
       [CAST(house_age AS DOUBLE), CAST(distance_to_station AS DOUBLE),
        CAST(convenience_stores AS DOUBLE)] AS features,
       price_per_area
FROM listings
WHERE house_age IS NOT NULL AND distance_to_station IS NOT NULL
  AND convenience_stores IS NOT NULL
"""
