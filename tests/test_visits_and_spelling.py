"""Common paths, spelling suggestions and error alerts against plain computations."""

import itertools
from collections import Counter

from tessera.operators import spelling, visits
from tessera.plans import books
from tessera.plans import logs as log_jobs
from tessera.streaming.alerts import follow_errors


def test_common_paths(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        hosts, own = {}, []
        for r in log_jobs.parse_access_log(spark, tables).where("host IS NOT NULL AND ts IS NOT NULL").collect():
            hosts.setdefault(r.host, set()).add((r.ts.timestamp(), r.endpoint.split("?")[0]))
        for lines in map(sorted, hosts.values()):
            cuts = [0, *[i for i in range(1, len(lines)) if lines[i][0] - lines[i - 1][0] > 1800], len(lines)]
            own += [lines[a:b] for a, b in itertools.pairwise(cuts)]
        pages = Counter(page for lines in own for page in {p for _, p in lines})
        counts = Counter()
        for lines in own:
            ends = {(): float("-inf")}  # the earliest end of each path so far
            for t, page in lines:
                if 100 * pages[page] >= 2 * len(own):
                    longer = [(*path, page) for path, end in ends.items() if len(path) < 3 and end < t]
                    ends = dict.fromkeys(longer, t) | ends
            counts.update(" ".join(path) for path in ends if len(path) > 1)
        got = {r.path: (r.n_visits, r.share) for r in log_jobs.log_common_paths(spark, tables).collect()}
        assert got == {p: (n, n / len(own)) for p, n in counts.items() if 100 * n >= 2 * len(own)}


def test_paths_of_one_visit(spark):
    # made-up requests
    rows = [("h", 0, "/a"), ("h", 60, "/b?x=1"), ("h", 120, "/a"), ("h", 120, "/a"), ("i", 5, None), ("i", 4000, "/a")]
    parsed = spark.createDataFrame(rows, "host string, s long, endpoint string").selectExpr("host", "timestamp_seconds(s) AS ts", "endpoint")
    got = {r.path: r.share for r in visits.common_paths(spark, visits.visit_lines(parsed)).collect()}
    assert got == dict.fromkeys(["/a /b", "/b /a", "/a /a", "/a /b /a"], 1 / 3)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def suggested(counts):
    found = {}
    for word, n in counts.items():
        options = [(-m, other) for other, m in counts.items() if m >= 10 * n and len(word) > 3 < len(other) and near(word, other)]
        if options:
            found[word] = (n, min(options)[1], -min(options)[0])
    return found


def test_spelling_suggestions(spark, small_dir, odd_dir):
    made_up = {"house": 40, "hose": 4, "housse": 5, "huose": 1, "café": 30, "cafe": 2, "cat": 90, "cats": 1, "hoose": 40, "aaaa": 50, "aaaaa": 5}
    counts = spark.createDataFrame(list(made_up.items()), "word string, n long")
    got = {r.word: (r.n, r.suggestion, r.suggestion_n) for r in spelling.spelling_suggestions(counts).collect()}
    assert got == suggested(made_up) and {"hose", "cafe", "aaaaa"} <= set(got)
    for tables in (small_dir, odd_dir):
        counts = {r.word: r.n for r in books.word_counts_unicode(spark, tables).collect()}
        common = {w: n for w, n in counts.items() if n >= 10}
        got = {r.word: (r.n, r.suggestion, r.suggestion_n) for r in books.book_spelling_suggestions(spark, tables).collect()}
        sample = sorted(counts)[::7]
        assert {w: got[w] for w in sample if w in got} == {w: s[w] for w in sample for s in [suggested({**common, w: counts[w]})] if w in s}


def test_alerts_do_not_depend_on_batches():
    minutes = [0, 6, 9, 19, 30, 31, 50, 51, 52, 52]
    expected = {9: (19, 4), 52: (52, 4)}
    for cut in range(len(minutes) + 1):
        memory, alerts = ([], 0, 0), {}
        for part in (minutes[:cut], minutes[cut:]):
            found, *memory = follow_errors(part, *memory, burst=3, quiet=10)
            alerts.update({opened: (last, n) for opened, last, n in found})
        assert alerts == expected
