"""Visits of web hosts, and the paths that many of them take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path


def visit_lines(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(host, visit, ts, endpoint): different requests of each visit, which starts at `visit`.

    A host's visit ends when it is silent for more than `gap_seconds`. Endpoints have no query string. Visits are found
    from the different seconds of a host, so a busy one has no more rows in a task than its time has seconds.
    """
    lines = parsed.where("host IS NOT NULL AND ts IS NOT NULL").select(
        "host", "ts", F.substring_index("endpoint", "?", 1).alias("endpoint")).distinct()
    order = Window.partitionBy("host").orderBy("ts")
    silent = F.col("ts").cast("double") - F.lag("ts").over(order).cast("double")
    times = lines.select("host", "ts").distinct().withColumn("start", F.when(silent <= gap_seconds, None).otherwise(F.col("ts")))
    times = times.withColumn("visit", F.last("start", ignorenulls=True).over(order))
    return lines.join(times.select("host", "ts", "visit"), ["host", "ts"]).select("host", "visit", "ts", "endpoint")


def common_paths(spark: SparkSession, lines: DataFrame, percent: int = 2) -> DataFrame:
    """(path, n_visits, share): sequences of two or three endpoints that at least `percent` % of visits request in order.

    Each request is later than the one before; others may lie between. `lines` is that of `visit_lines`. A path can only
    be common if its parts are, so rare endpoints are dropped before pairs, and rare pairs before longer paths.
    """
    work = scratch_path(spark, "visits")
    lines.write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    visit = ["host", "visit"]
    total = lines.select(*visit).distinct().count()

    def common(rows: DataFrame, *path: str) -> DataFrame:
        """Paths by visits; `rows` has each visit's once."""
        return rows.groupBy(*path).agg(F.count(F.lit(1)).alias("n_visits")).where(F.col("n_visits") * 100 >= percent * total)

    pages = lines.where("endpoint IS NOT NULL").groupBy(*visit, "endpoint").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    pages = pages.join(common(pages, "endpoint").select("endpoint"), "endpoint")
    starts = pages.select(*visit, F.col("endpoint").alias("a"), "first")
    later = lines.select(*visit, F.col("endpoint").alias("b"), "ts").join(pages.select(F.col("endpoint").alias("b")).distinct(), "b")
    # The earliest request of b after a is all that a third endpoint needs to follow.
    pairs = starts.join(later, visit).where("ts > first").groupBy(*visit, "a", "b").agg(F.min("ts").alias("reached"))
    pairs.write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    two = common(pairs, "a", "b")
    ends = pages.select(*visit, F.col("endpoint").alias("c"), "last")
    triples = pairs.join(two.select("a", "b"), ["a", "b"]).join(ends, visit).where("last > reached")
    triples = triples.join(two.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    paths = two.select(F.concat_ws(" ", "a", "b").alias("path"), "n_visits").union(
        common(triples, "a", "b", "c").select(F.concat_ws(" ", "a", "b", "c"), "n_visits"))
    return paths.withColumn("share", F.col("n_visits") / F.lit(total))
