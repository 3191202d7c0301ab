"""Keep the latest version of each keyed row, in a DataFrame and in a table on storage.

The table is a folder of Parquet snapshots, one subfolder per version ('version=<n>'). A
merge reads the newest snapshot, folds in the new rows keeping the winner per key, and
writes the next version; readers always take the newest. A merge therefore never changes a
snapshot someone may be reading, and merging the same rows again is a no-op on content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.snapshots import newest_version, read_newest, version_path


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest `order` values, compared left to right.

    max() of a struct compares field by field, so this is a plain aggregate: it combines
    partially on every partition before the shuffle on the key, and a hot key never gathers
    its rows in one place. Exact repeats collapse into one row.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return (rows.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]])
            .select(*rows.columns))


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest snapshot of the table at `table_path`, or None if there is none yet."""
    return read_newest(spark, table_path)


def merge_latest(spark: SparkSession, table_path: str, updates: DataFrame,
                 keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert `updates` into the table at `table_path` and return the new snapshot.

    Of several new rows with one key the greatest `order` wins. It replaces the stored row only
    if its first `order` column is greater, so merging the same rows, or older ones, again
    leaves the content unchanged. Keys must not be NULL.

    Stored rows whose key is not in `updates` are copied through by an anti-join; only the
    others take part in the per-key aggregate.
    """
    merged, version = latest_per_key(updates, keys, order), newest_version(spark, table_path)
    if version is not None:
        current = spark.read.parquet(version_path(table_path, version))
        new = merged.select(*current.columns)
        touched_keys = updates.select(*keys).distinct()
        stored = current.join(touched_keys, list(keys), "left_semi")
        both = (stored.withColumn("_stored", F.lit(True))
                .unionByName(new.withColumn("_stored", F.lit(False))))
        merged = (current.join(touched_keys, list(keys), "left_anti").unionByName(
            latest_per_key(both, keys, [order[0], "_stored", *order[1:]]).drop("_stored")))
    merged.write.parquet(version_path(table_path, (version or 0) + 1))
    return read_newest(spark, table_path)
