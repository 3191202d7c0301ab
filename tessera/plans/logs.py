"""Batch jobs over the web access log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.access_log import utc_hour_start
from tessera.operators import logs, visits
from tessera.operators.relational import top_k, top_k_per_group
from tessera.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_access_log(read_table(spark, tables_dir, "access_log", "line_id", "value"))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log line parsed into host, UTC time, request fields, status and size."""
    return _parsed(spark, tables_dir)


def log_busiest_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hosts with the most well-formed lines, ties by host."""
    parsed = _parsed(spark, tables_dir).where(F.col("host").isNotNull())
    counts = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("host")], k).select("rank", "host", "n")


def log_distinct_hosts_approx(spark: SparkSession, tables_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per UTC hour of log time."""
    parsed = _parsed(spark, tables_dir).where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    return (parsed.groupBy(utc_hour_start("ts").alias("hour_start"))
            .agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts")))


def log_endpoint_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per endpoint in 30 s windows sliding by 10 s on log time, over the whole table."""
    return logs.windowed_counts(_parsed(spark, tables_dir), "ts")


def log_top_endpoints_per_window(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k busiest endpoints of each 30 s sliding window of log time, ties by endpoint."""
    counts = log_endpoint_windows(spark, tables_dir)
    return (top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("endpoint")], k)
            .select("window_start", "rank", "endpoint", "n"))


_LINE = ("^(\\S+) (\\S+) (\\S+) \\[(\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2} [+-]\\d{4})\\] "
         "\"(\\S+) (\\S+) (\\S+)\" (\\d{3}) (\\d+|-)(?: .*)?$")

PARSE_ACCESS_LOG_SQL = f"""
SELECT line_id,
       CASE WHEN ok THEN g[1] END AS host,
       CASE WHEN ok THEN CAST(try_strptime(g[4], '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) END AS ts,
       CASE WHEN ok THEN g[5] END AS method,
       CASE WHEN ok THEN g[6] END AS endpoint,
       CASE WHEN ok THEN g[7] END AS protocol,
       CASE WHEN ok THEN CAST(g[8] AS INT) END AS status,
       CASE WHEN ok AND g[9] <> '-' THEN TRY_CAST(g[9] AS BIGINT) END AS content_size
FROM (SELECT line_id, regexp_matches(value, '{_LINE}') AS ok,
             regexp_extract(value, '{_LINE}',
                            ['h', 'i', 'u', 't', 'm', 'e', 'p', 's', 'z']) AS st
      FROM access_log) q,
     LATERAL (SELECT [st.h, st.i, st.u, st.t, st.m, st.e, st.p, st.s, st.z] AS g)
"""

_PARSED = f"({PARSE_ACCESS_LOG_SQL})"

LOG_BUSIEST_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, host) AS INT) AS rank, host, n FROM (
  SELECT host, count(*) AS n FROM {_PARSED} WHERE host IS NOT NULL GROUP BY host
  ORDER BY n DESC, host LIMIT 10)
"""

# Each line falls in the windows starting at its 10-second floor and the two before it.
_WINDOWS = f"""
SELECT w AS window_start, w + INTERVAL 30 SECOND AS window_end, endpoint, count(*) AS n
FROM (SELECT endpoint,
             to_timestamp(floor(epoch(ts) / 10) * 10 - k * 10)::TIMESTAMP AS w
      FROM {_PARSED}, (SELECT unnest([0, 1, 2]) AS k)
      WHERE endpoint IS NOT NULL AND ts IS NOT NULL)
GROUP BY w, endpoint
"""

LOG_TOP_ENDPOINTS_PER_WINDOW_SQL = f"""
SELECT window_start, CAST(rank AS INT) AS rank, endpoint, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, endpoint) AS rank
  FROM ({_WINDOWS})) WHERE rank <= 3
"""


def log_error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of log time: well-formed lines, lines with a 5xx status and their share."""
    parsed = _parsed(spark, tables_dir).where(F.col("ts").isNotNull())
    per_hour = parsed.groupBy(utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("n_errors"))
    return (per_hour.withColumn("error_share", F.col("n_errors") / F.col("n_lines"))
            .orderBy("hour_start"))


LOG_ERROR_RATE_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM {_PARSED} WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


LOG_SESSIONS_SQL = f"""
WITH parsed AS ({PARSE_ACCESS_LOG_SQL}),
lines AS (SELECT host, ts, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) AS gap
          FROM parsed WHERE host IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT host, ts, sum(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM lines)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_hits
FROM numbered GROUP BY host, visit
"""


def log_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits per host: first and last line and hits, split where a host is silent for over `gap_seconds`.

    Hits are first counted per host and second, which keeps a busy crawler's rows few.
    """
    lines = _parsed(spark, tables_dir)
    seconds = (lines.where("host IS NOT NULL AND ts IS NOT NULL").groupBy("host", "ts")
               .agg(F.count(F.lit(1)).alias("n")))
    # Windows end before their gap is over, so one more microsecond keeps a gap of just this length inside.
    visit = F.session_window("ts", f"{gap_seconds * 1_000_000 + 1} microseconds")
    return (seconds.groupBy("host", visit)
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.sum("n").alias("n_hits"))
            .select("host", "session_start", "session_end", "n_hits"))


def log_error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each server error beside the same host's last successful request before it."""
    return logs.with_last_good(_parsed(spark, tables_dir))


LOG_ERROR_CONTEXT_SQL = f"""
WITH p AS (SELECT line_id, host, ts, endpoint, status FROM {_PARSED} WHERE host IS NOT NULL AND ts IS NOT NULL),
j AS (SELECT e.*, g.line_id AS good_line_id, g.ts AS good_ts, g.endpoint AS good_endpoint,
             row_number() OVER (PARTITION BY e.line_id ORDER BY g.ts DESC, g.line_id DESC) AS place
      FROM p e LEFT JOIN p g ON g.host = e.host AND g.ts < e.ts AND g.status BETWEEN 200 AND 399
      WHERE e.status BETWEEN 500 AND 599)
SELECT * EXCLUDE (place) FROM j WHERE place = 1
"""


def log_common_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of two or three pages that at least 2 % of visits request in the same order."""
    return visits.common_paths(spark, visits.visit_lines(_parsed(spark, tables_dir)))
