import pytest

from tessera.operators import graph
from tessera.plans import heroes
from tests.oracle import assert_matches

CASES = [
    (heroes.hero_graph_edges, heroes.HERO_GRAPH_EDGES_SQL, False),
    (heroes.hero_adjacency, heroes.HERO_ADJACENCY_SQL, False),
    (heroes.hero_degrees, heroes.HERO_DEGREES_SQL, False),
    (heroes.hero_degree_histogram, heroes.HERO_DEGREE_HISTOGRAM_SQL, True),
    (heroes.most_popular_hero, heroes.MOST_POPULAR_HERO_SQL, True),
    (heroes.most_obscure_heroes, heroes.MOST_OBSCURE_HEROES_SQL, False),
    (heroes.hero_bfs_distances, heroes.HERO_BFS_DISTANCES_SQL, False),
    (heroes.hero_separation, heroes.HERO_SEPARATION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def _adj(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return graph.parse_adjacency(df)


def test_degrees_ignore_trailing_space(spark):
    got = {r.hero_id: r.degree for r in graph.degrees(_adj(spark, ["1 2 3 ", "1 3", "4"]))
           .collect()}
    assert got == {1: 3, 4: 0}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_separation_diamond(spark):
    e = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)])
    one = lambda s, t: tuple(graph.separation(spark, e, s, t).first())[2:]
    assert one(1, 4) == (2, 2)
    assert one(1, 5) == (3, 1)
    assert one(1, 1) == (0, 0)
    assert one(5, 1) == (None, 0)


def test_separation_counts_repeated_edges(spark):
    e = _edges(spark, [(1, 2), (1, 2), (1, 3), (3, 2)])
    assert tuple(graph.separation(spark, e, 1, 2).first())[2:] == (1, 2)


def test_bfs_depth_cap(spark):
    e = _edges(spark, [(i, i + 1) for i in range(11)])
    got = {r.hero_id: r.distance for r in graph.bfs_distances(spark, e, 0, 10).collect()}
    assert got == {i: i for i in range(11)}


def test_bfs_matches_python_bfs(spark):
    import random
    from collections import deque
    rnd = random.Random(7)
    pairs = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(150)]
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, []).append(b)
    dist, q = {0: 0}, deque([0])
    while q:
        v = q.popleft()
        if dist[v] == 10:
            continue
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    got = {r.hero_id: r.distance for r in
           graph.bfs_distances(spark, _edges(spark, pairs), 0).collect()}
    assert got == dist


def test_junk_tokens_are_skipped(spark):
    # made-up malformed lines
    adj = _adj(spark, ["7 8 x9 9", "abc 1 2", "   ", "3"])
    got = {r.hero_id: sorted(r.neighbors) for r in adj.collect()}
    assert got == {7: [8, 9], 3: []}
