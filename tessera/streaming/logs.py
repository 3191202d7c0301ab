"""Streaming web-log jobs.

Log records arrive as new files in a folder. Each job reads them as a stream, applies the
same operators as the batch jobs (tessera.operators.logs), and keeps its progress and state
in a checkpoint folder, so a stopped job restarts where it left off without losing or
recounting lines.

Sinks:
* complete-mode results (running counts, ranked window counts) are published whole on every
  trigger, as a Parquet folder rewritten by foreachBatch under the query's name;
* append-mode results (the parsed-line archive, watermarked windows) go to Spark's Parquet
  file sink, whose commit log makes every row appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import logs
from tessera.session import remove_scratch
from tessera.snapshots import next_version, read_newest, version_path

# Schema of arriving log records: an increasing line id, the arrival time, the raw line.
LOG_RECORD_SCHEMA = "line_id bigint, arrived_at timestamp, value string"


def read_log_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                    fmt: str = "parquet", schema: str = LOG_RECORD_SCHEMA) -> DataFrame:
    """Watch `folder` and stream the log records of each new file, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def read_log_text_stream(spark: SparkSession, folder: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Watch `folder` for plain-text log files (one line per record). Raw files carry no
    arrival time or line id, so each line is stamped with its micro-batch time as
    `arrived_at` and line_id is NULL."""
    lines = read_log_stream(spark, folder, files_per_trigger, fmt="text", schema="value string")
    return with_arrival_time(lines).select(F.lit(None).cast("bigint").alias("line_id"),
                                           "arrived_at", "value")


def with_arrival_time(df: DataFrame, col: str = "arrived_at") -> DataFrame:
    """Stamp every row with the time of the micro-batch that processes it."""
    return df.withColumn(col, F.current_timestamp())


def parsed_log_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The log stream with every line parsed; arrival time is kept as `arrived_at`.

    `fmt="parquet"` reads log records (line_id, arrived_at, value); `fmt="text"` reads raw log
    files and stamps arrival with the micro-batch time.
    """
    records = (read_log_text_stream(spark, folder, files_per_trigger) if fmt == "text"
               else read_log_stream(spark, folder, files_per_trigger))
    return logs.parse_access_log(records, keep=("line_id", "arrived_at"))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def publish(result: DataFrame, name: str, fmt: str = "memory", mode: str = "complete",
            checkpoint_dir: str | None = None, available_now: bool = False,
            interval: str | None = None, **options: str) -> StreamingQuery:
    """Start `result` as a streaming query called `name` writing to any built-in sink
    ("memory", "console", "parquet", ...). With the memory sink the table `name` can be
    queried with spark.table(name); it lives on the driver, so use it only for small results.
    """
    writer = result.writeStream.outputMode(mode).queryName(name).format(fmt)
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    for key, value in options.items():
        writer = writer.option(key, value)
    return _trigger(writer, available_now, interval).start()


def publish_complete(result: DataFrame, name: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, interval: str | None = None, keep: int = 10) -> StreamingQuery:
    """Publish the whole result table on every trigger as a new snapshot in the folder `out_dir`,
    under the query name `name`. Progress and aggregate state live in `checkpoint_dir`.

    `read_published` returns the newest finished snapshot, so readers never meet a half-written table. Each run leaves the
    newest `keep` snapshots that it wrote; a reader has as many triggers' time to finish. Numbers go on from those in the
    folder, so a query with new progress publishes the newest table too.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch: int) -> None:
        path = version_path(out_dir, next_version(batch.sparkSession, out_dir))
        batch.write.parquet(path)
        written.append(path)
        while len(written) > keep:
            remove_scratch(batch.sparkSession, written.pop(0))

    writer = (result.writeStream.outputMode("complete").queryName(name)
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write))
    return _trigger(writer, available_now, interval).start()


def append_parquet(rows: DataFrame, name: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append new rows to the Parquet folder `out_dir`, exactly once across restarts."""
    writer = (rows.writeStream.outputMode("append").queryName(name).format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def status_counts_query(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str,
                        name: str = "log_status_counts", fmt: str = "parquet",
                        files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Running count of lines per HTTP status since the start (malformed lines: NULL).

    `fmt` is "parquet" for log-record files or "text" for raw log files (see
    parsed_log_stream); the other stream jobs take it too.
    """
    counts = logs.status_counts(parsed_log_stream(spark, log_dir, files_per_trigger, fmt))
    return publish_complete(counts, name, out_dir, checkpoint_dir, **trigger)


def endpoint_window_rank_query(spark: SparkSession, log_dir: str, out_dir: str,
                               checkpoint_dir: str, time_col: str = "arrived_at",
                               name: str = "log_endpoint_window_rank", fmt: str = "parquet",
                               files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Hits per endpoint in 30 s windows sliding by 10 s, all rows ranked by count.

    `time_col` is "arrived_at" (when the line reached the folder) or "ts" (the time written
    in the line). No window is ever closed, so late lines still count; state grows with the
    number of windows.
    """
    counts = logs.windowed_counts(parsed_log_stream(spark, log_dir, files_per_trigger, fmt), time_col)
    return publish_complete(logs.rank_window_counts(counts), name, out_dir, checkpoint_dir,
                            **trigger)


def endpoint_windows_query(spark: SparkSession, log_dir: str, out_dir: str,
                           checkpoint_dir: str, time_col: str = "ts",
                           name: str = "log_endpoint_windows", fmt: str = "parquet",
                           files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Hits per endpoint in 30 s windows sliding by 10 s on `time_col`, published whole."""
    counts = logs.windowed_counts(parsed_log_stream(spark, log_dir, files_per_trigger, fmt), time_col)
    return publish_complete(counts, name, out_dir, checkpoint_dir, **trigger)


def watermarked_windows_query(spark: SparkSession, log_dir: str, out_dir: str,
                              checkpoint_dir: str, lateness: str = "15 minutes",
                              ahead: str = "5 minutes",
                              name: str = "log_windows_with_watermark", fmt: str = "parquet",
                              files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Sliding-window endpoint counts on log time with bounded state.

    The watermark trails the latest log time seen by `lateness`. A window is emitted once,
    when the watermark passes its end, and its state is then dropped; lines older than the
    watermark are dropped as too late. A log time more than `ahead` after a line's arrival comes
    from a wrong clock; that limit is taken instead, so that it cannot close later lines' windows.
    """
    parsed = parsed_log_stream(spark, log_dir, files_per_trigger, fmt)
    latest = F.col("arrived_at") + F.expr(f"INTERVAL {ahead}")
    parsed = parsed.withColumn("ts", F.when(F.col("ts") > latest, latest).otherwise(F.col("ts")))
    parsed = parsed.withWatermark("ts", lateness)
    counts = logs.windowed_counts(parsed, "ts")
    return append_parquet(counts, name, out_dir, checkpoint_dir, **trigger)


def archive_query(spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str,
                  name: str = "log_archive", fmt: str = "parquet",
                  files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Parse arriving lines and append them to a Parquet folder, exactly once."""
    parsed = parsed_log_stream(spark, log_dir, files_per_trigger, fmt).drop("arrived_at")
    return append_parquet(parsed, name, out_dir, checkpoint_dir, **trigger)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest table published by a streaming job's sink."""
    return read_newest(spark, out_dir)
