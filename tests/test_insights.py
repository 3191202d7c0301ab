"""Influence, triangles, search index, shared purchases, clean weather and error context."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import baskets, graph, logs, readings, text
from tessera.plans import books, heroes, purchases, weather
from tessera.plans import logs as log_jobs
from tessera.tables import read_table
from tests.oracle import assert_matches

CASES = [
    (heroes.hero_triangles, heroes.HERO_TRIANGLES_SQL),
    (books.book_search_index, books.BOOK_SEARCH_INDEX_SQL),
    (purchases.items_bought_together, purchases.ITEMS_BOUGHT_TOGETHER_SQL),
    (weather.station_daily_weather, weather.STATION_DAILY_WEATHER_SQL),
    (log_jobs.log_error_context, log_jobs.LOG_ERROR_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def exact_influence(edges, ids):
    """Scores by solving the linear system."""
    place = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        m[place[b], place[a]] += 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / len(ids))
    return np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15 / len(ids)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_influence_is_that_of_the_exact_solution(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.hero_id: r.score for r in heroes.hero_influence(spark, tables).collect()}
    edges = [tuple(r) for r in heroes.hero_graph_edges(spark, tables).collect()]
    ids = sorted(got)
    assert set(ids) >= {v for e in edges for v in e}
    exact = exact_influence(edges, ids)
    assert max(abs(got[v] / e - 1) for v, e in zip(ids, exact)) < 0.005 and abs(sum(got.values()) - 1) < 1e-6


def test_influence_of_three(spark):
    lines = spark.createDataFrame([("1 2",), ("2 1",), ("3 1",)], "value string")
    adj = graph.parse_adjacency(lines)
    got = {r.id: r.score for r in graph.influence(spark, graph.to_edges(adj), graph.vertices(adj)).collect()}
    assert got == pytest.approx({1: 0.486, 2: 0.464, 3: 0.05}, rel=0.006)
    none = adj.where("false")
    assert graph.influence(spark, graph.to_edges(none), graph.vertices(none)).count() == 0


def test_triangles_of_four(spark):
    adj = graph.parse_adjacency(spark.createDataFrame([("1 2 3",), ("2 3 3",), ("4 1",)], "value string"))
    got = sorted((r.id, r.n_neighbours, r.n_triangles, round(r.clustering, 3))
                 for r in graph.triangles(graph.to_edges(adj), graph.vertices(adj)).collect())
    assert got == [(1, 3, 1, 0.333), (2, 2, 1, 1), (3, 2, 1, 1), (4, 1, 0, 0)]


def test_shared_purchases(spark):
    rows = [(1, " 0A"), (1, "B"), (1, "A"), (2, "A "), (2, "B"), (3, "B"), (4, "000")]
    bought = spark.createDataFrame(rows, "customer_id long, item_id string").withColumn("item_id", baskets.item_code(F.col("item_id")))
    got = {(r.item_id, r.other_item_id): (r.n_customers, r.confidence, round(r.lift, 3)) for r in baskets.bought_together(bought).collect()}
    assert got == {("A", "B"): (2, 1.0, 1.333), ("B", "A"): (2, 2 / 3, 1.333)}


def test_search_weights(spark):
    lines = spark.createDataFrame([(1, "A cat"), (2, "a dog, a dog"), (3, "a"), (3, "***")], "book_id long, value string")
    got = {(r.word, r.book_id): (r.n, round(r.weight, 3)) for r in text.search_index(lines, "book_id").collect()}
    assert got == {("a", 1): (1, 0), ("a", 2): (2, 0), ("a", 3): (1, 0), ("cat", 1): (1, round(math.log(2), 3)), ("dog", 2): (2, round(2 * math.log(2), 3))}


def test_rejected_readings_keep_all_columns(spark, odd_dir, tmp_path):
    path = str(tmp_path / "rejected")
    weather.station_daily_weather(spark, odd_dir, rejected_path=path)
    obs, rejected = read_table(spark, odd_dir, "weather_obs"), spark.read.parquet(path)
    assert rejected.columns == [*obs.columns, "reason"] and rejected.where("reason IS NULL").isEmpty()
    used = readings.with_reason(obs).where("reason IS NULL").drop("reason")
    assert used.unionAll(rejected.drop("reason")).exceptAll(obs).isEmpty() and used.count() + rejected.count() == obs.count()
    reasons = spark.createDataFrame([("s", "18000230", "TMAX", 1, None), ("s", "18000228", "WIND", 1, None), ("s", "18000228", " tmin", -9999, None),
                                     ("s", "18000228", "TMIN", 1, "X"), ("s", "18000228", "TMIN", 1, None)],
                                    "station_id string, obs_date string, element string, value int, q_flag string")
    assert [r.reason for r in readings.with_reason(reasons).collect()] == [
        "impossible date", "unknown element", "missing value", "failed quality check", None]


def test_usual_temperatures(spark, sf_dir, tmp_path):
    path = str(tmp_path / "summaries")
    got = weather.station_temperature_quantiles(spark, sf_dir, summaries_path=path).collect()
    days = weather.station_daily_weather(spark, sf_dir).where("tmax_c IS NOT NULL").selectExpr("station_id", "month(obs_day) AS month", "tmax_c")
    own = {}
    for r in days.collect():
        own.setdefault((r.station_id, r.month), []).append(r.tmax_c)
    assert {(r.station_id, r.month): r.n_days for r in got} == {k: len(v) for k, v in own.items()}
    for r in got:
        values = np.array(own[r.station_id, r.month])
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in values and (values < v).mean() <= p + 0.02 and (values <= v).mean() >= p - 0.02
    # One more year, made up for the test, changes no other year's files.
    before = {f for f in path_files(path)}
    new = spark.createDataFrame([("new", 1.5)], "station_id string, tmax_c double").withColumn("obs_day", F.lit("1900-05-01").cast("date"))
    weather.add_years(readings.yearly_summaries(new), path)
    assert before < set(path_files(path))
    assert readings.usual_values(spark.read.parquet(path)).where("station_id = 'new'").first().p50 == 1.5


def path_files(path):
    import glob
    return glob.glob(f"{path}/year=*/*.parquet")


def test_last_good_line_of_an_earlier_block(spark):
    rows = [(1, "h", 0, 200), (2, "h", 5, 404), (3, "h", 7, 500), (4, "h", 9, 503), (5, "h", 20_000, 500), (6, "h", 20_000, 200), (7, "i", 3, 500)]
    parsed = spark.createDataFrame(rows, "line_id long, host string, s long, status int").selectExpr(
        "line_id", "host", "timestamp_seconds(s) AS ts", "concat('/', line_id) AS endpoint", "status")
    got = {r.line_id: r.good_line_id for r in logs.with_last_good(parsed).collect()}
    assert got == {3: 1, 4: 1, 5: 1, 7: None}


def test_influence_with_long_lists_cut_and_spread_over_tasks(spark):
    rng = np.random.default_rng(2)
    edges = [(0, i) for i in range(1, 40)] + [(0, 1)] + [(int(a), int(b)) for a, b in rng.integers(0, 40, (60, 2))]
    table = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.score for r in graph.influence(spark, table, spark.range(40), listed=5, task_links=10).collect()}
    exact = exact_influence(edges, range(40))
    assert max(abs(got[v] / e - 1) for v, e in enumerate(exact)) < 0.005 and len(got) == 40
