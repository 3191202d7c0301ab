"""Feature assembly, repeatable train/test splits and regression fits (Spark MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """A number in 0..99 fixed by `key` and `seed` alone: the first 32 bits of
    md5('<seed>:<key>') modulo 100.

    It does not depend on partitioning, row order or the run, so copies of a row always land
    on the same side, and the same rule is easy to state in SQL.
    """
    k = F.col(key) if isinstance(key, str) else key
    # A NULL key hashes like an empty one, so every row lands on one side.
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(k.cast("string"), F.lit(""))))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def with_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 80,
               flag: str = "is_train") -> DataFrame:
    """Add boolean `flag`: true for about `train_percent`% of keys, chosen by `split_bucket`."""
    return df.withColumn(flag, split_bucket(key, seed) < train_percent)


def assemble_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (),
                      out: str = "features") -> tuple[DataFrame, DataFrame]:
    """Pack numeric `features` into an array<double> column, keeping the `keep` columns.

    Returns (valid, quarantined): rows with any NULL feature are not dropped silently but go
    to the quarantined frame with their `keep` columns and the names of the missing features.
    """
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in features]),
                       lambda x: x.isNotNull())
    tagged = df.withColumn("_missing", missing)
    valid = tagged.where(F.size("_missing") == 0).select(
        *keep, F.array(*[F.col(c).cast("double") for c in features]).alias(out))
    quarantined = tagged.where(F.size("_missing") > 0).select(
        *keep, F.col("_missing").alias("missing_features"))
    return valid, quarantined


def _with_vector(df: DataFrame, features: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features)))


def fit_linear(train: DataFrame, features: str, label: str, max_iter: int = 10,
               reg: float = 0.3, l1_ratio: float = 0.8):
    """Fit an elastic-net linear model on an array<double> feature column."""
    lr = LinearRegression(featuresCol="_vec", labelCol=label, maxIter=max_iter, regParam=reg,
                          elasticNetParam=l1_ratio)
    return lr.fit(_with_vector(train, features))


def fit_tree(train: DataFrame, features: str, label: str, seed: int = 42, max_depth: int = 5,
             max_bins: int = 32):
    """Fit a regression tree (variance impurity) on an array<double> feature column."""
    tree = DecisionTreeRegressor(featuresCol="_vec", labelCol=label, maxDepth=max_depth,
                                 maxBins=max_bins, seed=seed)
    return tree.fit(_with_vector(train, features))


def score_holdout(model, test: DataFrame, features: str, key: str, label: str) -> DataFrame:
    """Pair each held-out row's label with the model's prediction."""
    return model.transform(_with_vector(test, features)).select(key, label, "prediction")
