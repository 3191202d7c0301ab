"""Parsing of Common Log Format lines.

A line is well-formed when it starts with

    host ident user [dd/Mon/yyyy:HH:mm:ss ±hhmm] "METHOD endpoint protocol" status size

(single spaces; host, ident and user are non-space tokens; status is three digits; size is
digits or '-'). Anything after a further space, such as referrer and agent fields, is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole well-formed line; groups: host, ident, user, time, method, endpoint, protocol,
# status, size.
LOG_LINE = (r'(?s)^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
            r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)(?: .*)?$')
# Layout of the bracketed local time with its UTC offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Joins the captured groups into one string, so the line is matched once rather than once per
# field. A line break is white space, so no group can hold one.
_SEP = "\n"
_GROUPS = _SEP.join(f"${i}" for i in range(1, 10))

PARSED_FIELDS = ("host", "ts", "method", "endpoint", "protocol", "status", "content_size")


def parsed_log_fields(line: Column | str) -> list[Column]:
    """Columns host, ts (UTC timestamp), method, endpoint, protocol, status, content_size.

    A line that is not well-formed gives NULL in every column; a well-formed line with an
    impossible date gives a NULL ts; a size of '-' gives a NULL content_size.
    """
    value = F.col(line) if isinstance(line, str) else line
    ok = value.rlike(LOG_LINE)
    parts = F.split(F.regexp_replace(value, LOG_LINE, _GROUPS), _SEP)

    def group(i: int) -> Column:
        return F.when(ok, F.get(parts, i - 1))

    size = group(9)
    return [
        group(1).alias("host"),
        F.try_to_timestamp(group(4), F.lit(LOG_TIME_FORMAT)).alias("ts"),
        group(5).alias("method"),
        group(6).alias("endpoint"),
        group(7).alias("protocol"),
        group(8).try_cast("int").alias("status"),
        F.when(size != "-", size).try_cast("bigint").alias("content_size"),
    ]


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding `ts`, whatever the session time zone (date_trunc would
    cut at local hour boundaries)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(c) / 3_600_000_000) * 3600)
