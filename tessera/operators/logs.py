"""Web-log operators that work the same on a batch table and on a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.access_log import parsed_log_fields


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                     text_col: str = "value") -> DataFrame:
    """One row per line: the `keep` columns, then the parsed fields (NULL when malformed)."""
    return lines.select(*keep, *parsed_log_fields(text_col))


def status_counts(parsed: DataFrame) -> DataFrame:
    """Lines per HTTP status; malformed lines form the NULL group."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def windowed_counts(parsed: DataFrame, time_col: str, key: str = "endpoint",
                    size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Lines per (sliding window, key) on `time_col`; rows with a NULL key or time are left out.

    Windows are [start, start + size) with start a multiple of `slide` since the epoch, so
    with the defaults each line counts in three windows.
    """
    rows = parsed.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    counts = rows.groupBy(F.window(time_col, size, slide).alias("w"), key).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), key, "n")


def rank_window_counts(counts: DataFrame, key: str = "endpoint",
                       k: int | None = None) -> DataFrame:
    """All (window, key) rows in one global order: n descending, then window start, key.

    One ranking across all windows, not one per window; with `k`, only the first k rows.
    """
    ranked = counts.orderBy(F.desc("n"), F.asc("window_start"), F.asc(key))
    return ranked.limit(k) if k else ranked


def with_last_good(parsed: DataFrame, block: int = 3600) -> DataFrame:
    """Each line with a 5xx status beside the same host's last good line (status 200 to 399) before that second.

    Returns (line_id, host, ts, endpoint, status, good_line_id, good_ts, good_endpoint). Of several good lines in the latest
    second the one with the highest line_id counts; the last three are NULL if there is none. Lines without host or time
    are left out.

    A host's lines are split into blocks of `block` seconds, so that a busy host is spread over many tasks. A block needs
    only one line of those before it: the last good one.
    """
    second = F.unix_timestamp("ts")
    rows = (parsed.where(F.col("host").isNotNull() & F.col("ts").isNotNull() & F.col("status").isNotNull())
            .withColumn("second", second).withColumn("block", F.floor(second / block)))
    good = F.when(F.col("status").between(200, 399), F.struct("ts", "line_id", "endpoint"))
    wanted = rows.where(good.isNotNull() | F.col("status").between(500, 599))
    inside = Window.partitionBy("host", "block").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("host").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (wanted.groupBy("host", "block").agg(F.max(good).alias("last"))
              .select("host", "block", F.max("last").over(before).alias("earlier")))
    errors = wanted.withColumn("near", F.max(good).over(inside)).where(F.col("status").between(500, 599))
    found = errors.join(blocks, ["host", "block"]).withColumn("good", F.coalesce("near", "earlier"))
    return found.select("line_id", "host", "ts", "endpoint", "status", F.col("good.line_id").alias("good_line_id"),
                        F.col("good.ts").alias("good_ts"), F.col("good.endpoint").alias("good_endpoint"))
