"""Property checks against plain-Python versions of the same computations."""

import datetime as dt
from collections import Counter, deque

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import graph, similarity
from tessera.operators.logs import windowed_counts
from tessera.operators.regression import with_split
from tessera.operators.text import word_counts
from tessera.operators.upsert import latest_per_key

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXT = st.text(alphabet="abcXYZ019_ -,.'éß中文 \t—", max_size=30)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_unicode_word_counts_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r.n for r in word_counts(df, rule="unicode").collect()}
    want = Counter(w for line in lines for w in regex.split(r"[^\p{L}\p{N}_]+", line.lower())
                   if w)
    assert got == dict(want)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_ascii_word_counts_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r.n for r in word_counts(df, rule="ascii").collect()}
    want = Counter(w.lower() for line in lines for w in regex.split(r"[^A-Za-z0-9_]+", line)
                   if w)
    assert got == dict(want)


RATINGS = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6), st.integers(1, 5)),
                   min_size=2, max_size=30)


@SETTINGS
@given(RATINGS)
def test_cosine_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    got = {(r.movie1, r.movie2): (r.score, r.n_pairs)
           for r in similarity.item_cosine(df, block_rows=3).collect()}
    sums = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                s = sums.setdefault((a[1], b[1]), [0, 0, 0, 0])
                s[0] += a[2] * b[2]
                s[1] += a[2] * a[2]
                s[2] += b[2] * b[2]
                s[3] += 1
    assert got.keys() == sums.keys()
    for k, (xy, xx, yy, n) in sums.items():
        score, n_pairs = got[k]
        assert n_pairs == n
        assert abs(score - xy / (xx ** 0.5 * yy ** 0.5)) < 1e-12
        assert 0 < score <= 1 + 1e-12


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=40),
       st.integers(0, 12), st.integers(0, 12))
def test_bfs_and_separation_match_python(spark, pairs, source, target):
    edges = spark.createDataFrame(pairs or [(0, 0)], "src long, dst long")
    adj = {}
    for a, b in (pairs or [(0, 0)]):
        adj.setdefault(a, []).append(b)
    dist, queue = {source: 0}, deque([source])
    while queue:
        v = queue.popleft()
        if dist[v] < 10:
            for w in adj.get(v, []):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    queue.append(w)
    got = {r.hero_id: r.distance for r in graph.bfs_distances(spark, edges, source).collect()}
    assert got == dist
    sep = graph.separation(spark, edges, source, target).first()
    if source == target:
        assert (sep.distance, sep.n_directions) == (0, 0)
    elif target in dist:
        d = dist[target]
        hits = sum(1 for a, b in (pairs or [(0, 0)]) if b == target and dist.get(a) == d - 1)
        assert (sep.distance, sep.n_directions) == (d, hits)
    else:
        assert (sep.distance, sep.n_directions) == (None, 0)


@SETTINGS
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=60))
def test_split_is_complete_disjoint_and_per_key(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "point_id long")
    rows = with_split(df, "point_id").collect()
    assert sorted(r.point_id for r in rows) == sorted(ids)
    side = {}
    for r in rows:
        assert side.setdefault(r.point_id, r.is_train) == r.is_train


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 300), st.sampled_from(["/a", "/b", None])),
                min_size=1, max_size=30))
def test_sliding_counts_cover_each_line_three_times(spark, hits):
    base = dt.datetime(2024, 3, 1)
    rows = [(base + dt.timedelta(seconds=s), e) for s, e in hits]
    df = spark.createDataFrame(rows, "ts timestamp, endpoint string")
    counts = windowed_counts(df, "ts").collect()
    assert sum(r.n for r in counts) == 3 * sum(1 for _, e in hits if e is not None)
    for r in counts:
        assert (r.window_end - r.window_start).total_seconds() == 30
        assert r.window_start.second % 10 == 0


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(1, 5),
                          st.integers(0, 4)), min_size=1, max_size=25))
def test_latest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    got = sorted(tuple(r) for r in latest_per_key(df, ["user_id", "movie_id"],
                                                  ["rated_at", "rating"]).collect())
    best = {}
    for u, m, r, t in rows:
        best[(u, m)] = max(best.get((u, m), (t, r)), (t, r))
    want = sorted((u, m, r, t) for (u, m), (t, r) in best.items())
    assert got == want


@SETTINGS
@given(RATINGS, st.integers(1, 6))
def test_similar_to_equals_filtering_all_pairs(spark, rows, movie):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    everything = similarity.item_cosine(df).collect()
    want = sorted((r.movie2 if r.movie1 == movie else r.movie1, round(r.score, 12), r.n_pairs)
                  for r in everything if movie in (r.movie1, r.movie2))
    got = sorted((r.movie_id, round(r.score, 12), r.n_pairs)
                 for r in similarity.similar_to(df, movie).collect())
    assert got == want
