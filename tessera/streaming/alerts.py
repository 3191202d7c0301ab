"""Alerts on hosts with a burst of errors, from the web log as it arrives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.streaming.logs import append_parquet, parsed_log_stream

ALERT = "host string, opened_at long, last_error_at long, n_errors long"


def follow_errors(times: list[int], recent: list[int], opened: int, n: int, burst: int,
                  quiet: int) -> tuple[list[tuple[int, int, int]], list[int], int, int]:
    """Alerts (opened, last error, errors) after a host's further errors at `times`, and what to remember of it.

    `recent` has its latest errors, `opened` and `n` the open alert (n = 0: none). An alert still open comes last.
    """
    alerts = []
    for t in times:
        if recent and t - recent[-1] > quiet:
            if n:
                alerts.append((opened, recent[-1], n))
            recent, n = [], 0
        recent = [r for r in recent if t - r <= quiet] + [t]
        if n:
            n += 1
        elif len(recent) >= burst:
            opened, n = t, len(recent)
        recent = recent[-burst:]
    if n and times:
        alerts.append((opened, recent[-1], n))
    return alerts, recent, opened, n


def host_alerts(parsed: DataFrame, burst: int = 3, minutes: int = 10) -> DataFrame:
    """Alerts of a stream of parsed lines with their `arrived_at`, as (host, opened_at, last_error_at, n_errors).

    An alert opens when a host has `burst` errors (status 400 to 599) within `minutes`, and takes in further ones until
    none comes for as long. It is returned when it opens and again whenever a micro-batch adds to it; see `latest_alerts`.
    Hosts are forgotten once they have been quiet; of the others only a few times are kept. Lines may come up to
    `minutes` late between micro-batches, but errors are taken in the order in which those bring them.
    """
    quiet = minutes * 60_000_000

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        recent, opened, n = state.get if state.exists else ([], 0, 0)
        times = np.sort(np.concatenate([f["at"].to_numpy() for f in frames])).tolist()
        alerts, recent, opened, n = follow_errors(times, list(recent), opened, n, burst, quiet)
        state.update((recent, opened, n))
        state.setTimeoutTimestamp(max(recent[-1] + quiet, state.getCurrentWatermarkMs() * 1000) // 1000 + 1)
        yield pd.DataFrame([(key[0], *a) for a in alerts], columns=["host", "opened_at", "last_error_at", "n_errors"])

    errors = (parsed.where("host IS NOT NULL AND status BETWEEN 400 AND 599").withWatermark("arrived_at", f"{minutes} minutes")
              .select("host", "arrived_at", F.unix_micros("arrived_at").alias("at")))
    found = errors.groupBy("host").applyInPandasWithState(
        update, ALERT, "recent array<long>, opened long, n long", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("host", F.timestamp_micros("opened_at").alias("opened_at"),
                        F.timestamp_micros("last_error_at").alias("last_error_at"), "n_errors")


def host_alerts_query(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str, name: str = "log_host_alerts",
                      fmt: str = "parquet", files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Watch the log folder and append alerts to the Parquet folder `out_dir` as they open and grow."""
    return append_parquet(host_alerts(parsed_log_stream(spark, log_dir, files_per_trigger, fmt)), name, out_dir, checkpoint_dir, **trigger)


def latest_alerts(published: DataFrame) -> DataFrame:
    """Each published alert once, as it was last."""
    return published.groupBy("host", "opened_at").agg(F.max("last_error_at").alias("last_error_at"), F.max("n_errors").alias("n_errors"))
