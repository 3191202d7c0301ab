"""Streaming jobs over small, made-up log files written by the tests themselves."""

import datetime as dt
import os
import tempfile


from tessera.streaming import logs as stream

# made-up log lines, including a malformed one and one with extra fields
LINES = [
    'a.example - - [01/Mar/2024:00:00:05 +0000] "GET /x HTTP/1.1" 200 10',
    'b.example - - [01/Mar/2024:00:00:15 +0000] "GET /y HTTP/1.1" 404 -',
    'garbage',
    'a.example - - [01/Mar/2024:01:00:25 +0100] "POST /x HTTP/1.1" 500 3 "ref" "agent"',
    'c.example - u1 [01/Mar/2024:00:00:41 +0000] "GET /x HTTP/1.0" 200 99',
    'a.example - - [01/Mar/2024:00:00:44 +0000] "GET /z HTTP/1.1" 200 1',
]


def _stage(spark, folder, rows):
    # one file per call, as a log shipper would drop them
    spark.createDataFrame(rows, stream.LOG_RECORD_SCHEMA).coalesce(1).write.mode(
        "append").parquet(folder)


def _records(start, lines):
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    return [(start + i, base + dt.timedelta(seconds=10 * (start + i)), v)
            for i, v in enumerate(lines)]


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return [os.path.join(base, x) for x in ("in", "out", "ckpt")]


def _wait(q):
    q.awaitTermination()
    assert q.exception() is None


def test_status_counts_survive_restart(spark):
    incoming, out, ckpt = _dirs()
    _stage(spark, incoming, _records(0, LINES[:3]))
    _wait(stream.status_counts_query(spark, incoming, out, ckpt, name="t_status"))
    first = {r.status: r.n for r in stream.read_published(spark, out).collect()}
    assert first == {200: 1, 404: 1, None: 1}
    _stage(spark, incoming, _records(3, LINES[3:]))
    _wait(stream.status_counts_query(spark, incoming, out, ckpt, name="t_status"))
    final = {r.status: r.n for r in stream.read_published(spark, out).collect()}
    assert final == {200: 3, 404: 1, 500: 1, None: 1}


def test_archive_is_exactly_once(spark):
    incoming, out, ckpt = _dirs()
    _stage(spark, incoming, _records(0, LINES[:2]))
    _wait(stream.archive_query(spark, incoming, out, ckpt, name="t_archive"))
    _wait(stream.archive_query(spark, incoming, out, ckpt, name="t_archive"))
    _stage(spark, incoming, _records(2, LINES[2:]))
    _wait(stream.archive_query(spark, incoming, out, ckpt, name="t_archive"))
    ids = sorted(r.line_id for r in spark.read.parquet(out).collect())
    assert ids == list(range(len(LINES)))


def test_ranked_windows_on_arrival_time(spark):
    incoming, out, ckpt = _dirs()
    _stage(spark, incoming, _records(0, LINES))
    _wait(stream.endpoint_window_rank_query(spark, incoming, out, ckpt, name="t_rank"))
    rows = stream.read_published(spark, out).collect()
    assert sum(r.n for r in rows) == 3 * 5  # five well-formed lines, three windows each


def test_text_files_are_stamped_with_arrival_time(spark):
    incoming, out, _ = _dirs()
    os.makedirs(incoming)
    with open(os.path.join(incoming, "part-1.log"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    parsed = stream.parsed_log_stream(spark, incoming, fmt="text")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=5)
    q = stream.publish(parsed, "t_text", fmt="memory", mode="append", available_now=True)
    _wait(q)
    rows = spark.table("t_text").collect()
    assert len(rows) == len(LINES)
    assert all(r.arrived_at >= before for r in rows)
    assert sum(1 for r in rows if r.host is None) == 1


def test_watermark_drops_late_lines(spark):
    incoming, out, ckpt = _dirs()
    base = dt.datetime(2024, 3, 1, 0, 0, 0)

    def line(t, path):
        return f'h - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" 200 1'

    _stage(spark, incoming, [(0, base, line(base, "/a"))])
    later = base + dt.timedelta(hours=1)
    for i in range(3):
        t = later + dt.timedelta(seconds=i)
        _stage(spark, incoming, [(1 + i, t, line(t, "/b"))])
    # arrives after the watermark has moved an hour on and the /a windows were emitted:
    # too late, dropped
    _stage(spark, incoming, [(4, later, line(base + dt.timedelta(seconds=1), "/a"))])
    much_later = base + dt.timedelta(hours=2)
    _stage(spark, incoming, [(5, much_later, line(much_later, "/c"))])
    _wait(stream.watermarked_windows_query(spark, incoming, out, ckpt, lateness="10 minutes",
                                           name="t_wm", files_per_trigger=1))
    rows = spark.read.parquet(out).collect()
    a = [r for r in rows if r.endpoint == "/a"]
    assert len(a) == 3 and all(r.n == 1 for r in a)
    assert {r.endpoint for r in rows} <= {"/a", "/b"}


def test_status_counts_from_raw_text_files(spark):
    incoming, out, ckpt = _dirs()
    os.makedirs(incoming)
    with open(os.path.join(incoming, "access-1.log"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    _wait(stream.status_counts_query(spark, incoming, out, ckpt, name="t_text_status",
                                     fmt="text"))
    got = {r.status: r.n for r in stream.read_published(spark, out).collect()}
    assert got == {200: 3, 404: 1, 500: 1, None: 1}


def test_a_line_from_the_future_closes_no_windows(spark):
    incoming, out, ckpt = _dirs()
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    for i in range(6):
        # made-up lines; one server's clock is ten years ahead
        now = base + dt.timedelta(hours=i)
        logged = now.replace(year=2034) if i == 1 else now
        _stage(spark, incoming, [(i, now, f'h - - [{logged:%d/%b/%Y:%H:%M:%S} +0000] "GET /{i} HTTP/1.1" 200 1')])
    _wait(stream.watermarked_windows_query(spark, incoming, out, ckpt, name="t_future", files_per_trigger=1))
    seen = {r.endpoint for r in spark.read.parquet(out).collect()}
    assert seen == {f"/{i}" for i in range(5)}


def test_old_published_copies_are_deleted(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(6):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(source)
    for run in ("first", "second"):  # the second starts without progress
        counts = spark.readStream.schema("id long").option("maxFilesPerTrigger", 2).parquet(source).groupBy().count()
        stream.publish_complete(counts, f"copies_{run}", out, str(tmp_path / run), keep=2).awaitTermination()
        assert stream.read_published(spark, out).first()[0] == 6
    assert len(list((tmp_path / "out").glob("version=*"))) == 4
