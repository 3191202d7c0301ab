import pytest

from tessera.operators.logs import parse_access_log, status_counts, windowed_counts
from tessera.plans import logs
from tests.oracle import assert_matches

CASES = [
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.log_busiest_hosts, logs.LOG_BUSIEST_HOSTS_SQL),
    (logs.log_top_endpoints_per_window, logs.LOG_TOP_ENDPOINTS_PER_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


# made-up log lines, including malformed ones
LINES = [
    (1, 'localhost - - [01/Jan/2024:01:00:05 +0100] "GET /a HTTP/1.1" 304 -'),
    (2, 'malformed line'),
    (3, 'h - - [31/Feb/2024:01:00:05 +0100] "GET /a?x=1 HTTP/1.1" 200 12 "ref" "agent"'),
    (4, 'h - - [01/Jan/2024:01:00:05 +0100] "GET /a HTTP/1.1" 200 12x'),
    (5, '2001:db8::1 - u7 [01/Jan/2024:00:00:30 -0000] "POST /b HTTP/1.0" 500 7'),
    (6, ''),
]


def test_parse_fields(spark):
    import datetime as dt
    df = spark.createDataFrame(LINES, "line_id long, value string")
    got = {r.line_id: r for r in parse_access_log(df).collect()}
    assert got[1].host == "localhost" and got[1].ts == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert got[1].status == 304 and got[1].content_size is None
    assert all(v is None for v in list(got[2])[1:])
    assert got[3].ts is None and got[3].endpoint == "/a?x=1" and got[3].content_size == 12
    assert all(v is None for v in list(got[4])[1:])
    assert got[5].host == "2001:db8::1" and got[5].status == 500
    assert all(v is None for v in list(got[6])[1:])


def test_status_counts_keep_malformed_group(spark):
    df = parse_access_log(spark.createDataFrame(LINES, "line_id long, value string"))
    got = {r.status: r.n for r in status_counts(df).collect()}
    assert got == {None: 3, 304: 1, 200: 1, 500: 1}


def test_hit_at_second_30_is_in_three_windows(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 30), "/a")],
                               "ts timestamp, endpoint string")
    starts = sorted(r.window_start for r in windowed_counts(df, "ts").collect())
    assert [s.second for s in starts] == [10, 20, 30]


def test_distinct_hosts_within_error(spark, sf_dir):
    from pyspark.sql import functions as F
    approx = {r.hour_start: r.hosts for r in logs.log_distinct_hosts_approx(spark, sf_dir).collect()}
    parsed = logs.parse_access_log(spark, sf_dir).where("host IS NOT NULL AND ts IS NOT NULL")
    exact = {r.h: r.d for r in parsed.groupBy(F.date_trunc("hour", "ts").alias("h"))
             .agg(F.countDistinct("host").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.1 * exact[h] for h in exact)


def test_hours_are_utc_whatever_the_session_zone(spark, sf_dir):
    before = sorted(tuple(r) for r in logs.log_error_rate_by_hour(spark, sf_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(tuple(r) for r in logs.log_error_rate_by_hour(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_odd_characters_do_not_break_parsing(spark):
    # lines made up for the test
    line = 'h - - [01/Mar/2024:00:00:00 +0000] "GET /a{0}b HTTP/1.1" 200 5{1}'
    rows = [(1, line.format("\x01", "")), (2, line.format("", " x\ry")), (3, line.format("", " x\x85y"))]
    from tessera.operators.logs import parse_access_log
    got = parse_access_log(spark.createDataFrame(rows, "line_id long, value string")).collect()
    assert [(r.host, r.status, r.content_size) for r in got] == [("h", 200, 5)] * 3
    assert got[0].endpoint == "/a\x01b"


def test_sessions_match_sql(spark, odd_dir):
    assert_matches(logs.log_sessions(spark, odd_dir), odd_dir, logs.LOG_SESSIONS_SQL)
