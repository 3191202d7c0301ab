"""Jobs over the hero co-appearance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.relational import attach_by_key
from tessera.tables import read_table


def _adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.parse_adjacency(read_table(spark, tables_dir, "hero_graph", "value"))


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hero_names", "hero_id", "name")


def hero_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed (src, dst) row per listed neighbour."""
    return graph.to_edges(_adjacency_lines(spark, tables_dir))


def hero_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of each heading hero merged into one neighbour list."""
    return graph.merge_adjacency(_adjacency_lines(spark, tables_dir))


def hero_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour entries per heading hero, summed over its lines."""
    return graph.degrees(_adjacency_lines(spark, tables_dir))


def hero_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many heading heroes have each degree."""
    return graph.degree_histogram(hero_degrees(spark, tables_dir))


def most_popular_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one hero of highest degree (ties: lowest id), with its name or NULL."""
    return graph.most_connected(hero_degrees(spark, tables_dir), _names(spark, tables_dir)) \
        .select("hero_id", "name", "degree")


def most_obscure_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named heroes tied for the lowest degree; the minimum includes unnamed heroes."""
    return graph.least_connected(hero_degrees(spark, tables_dir), _names(spark, tables_dir)) \
        .select("hero_id", "name", "degree")


def _default_ends(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    row = _adjacency_lines(spark, tables_dir).agg(F.min("hero_id"), F.max("hero_id")).first()
    return row[0], row[1]


def hero_bfs_distances(spark: SparkSession, tables_dir: str, source: int | None = None,
                       max_depth: int = 10) -> DataFrame:
    """Fewest hops from `source` (default: smallest heading id) within `max_depth` hops."""
    if source is None:
        source = _default_ends(spark, tables_dir)[0]
    return graph.bfs_distances(spark, hero_graph_edges(spark, tables_dir), source, max_depth)


def hero_separation(spark: SparkSession, tables_dir: str, source: int | None = None,
                    target: int | None = None, max_depth: int = 10) -> DataFrame:
    """Degrees of separation from `source` (default: smallest heading id) to `target`
    (default: largest heading id)."""
    if source is None or target is None:
        low, high = _default_ends(spark, tables_dir)
        source = low if source is None else source
        target = high if target is None else target
    return graph.separation(spark, hero_graph_edges(spark, tables_dir), source, target,
                            max_depth)


_TOKENS = """
SELECT line_no, list_filter(regexp_split_to_array(value, '\\s+'), lambda t: t <> '') AS t
FROM hero_graph
"""

_LINES = f"""
SELECT CAST(t[1] AS BIGINT) AS hero_id, t[2:] AS neighbors FROM ({_TOKENS}) WHERE len(t) > 0
"""

HERO_GRAPH_EDGES_SQL = f"""
SELECT hero_id AS src, CAST(unnest(neighbors) AS BIGINT) AS dst FROM ({_LINES})
"""

HERO_ADJACENCY_SQL = f"""
SELECT hero_id, flatten(list(CAST(neighbors AS BIGINT[]))) AS neighbors
FROM ({_LINES}) GROUP BY hero_id
"""

HERO_DEGREES_SQL = f"""
SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM ({_LINES}) GROUP BY hero_id
"""

HERO_DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, count(*) AS n_heroes FROM ({HERO_DEGREES_SQL}) GROUP BY degree ORDER BY degree
"""

MOST_POPULAR_HERO_SQL = f"""
SELECT d.hero_id, n.name, d.degree
FROM (SELECT * FROM ({HERO_DEGREES_SQL}) ORDER BY degree DESC, hero_id LIMIT 1) d
LEFT JOIN hero_names n ON n.hero_id = d.hero_id
"""

MOST_OBSCURE_HEROES_SQL = f"""
WITH d AS ({HERO_DEGREES_SQL})
SELECT d.hero_id, n.name, d.degree FROM d JOIN hero_names n ON n.hero_id = d.hero_id
WHERE d.degree = (SELECT min(degree) FROM d)
"""


def _levels_sql(max_depth: int = 10) -> str:
    """CTEs l0..l{max_depth}: vertices first reached at each depth from the smallest head."""
    ctes = [f"e AS ({HERO_GRAPH_EDGES_SQL})",
            f"l0 AS (SELECT min(hero_id) AS id FROM ({_LINES}))"]
    for d in range(1, max_depth + 1):
        earlier = " UNION ALL ".join(f"SELECT id FROM l{j}" for j in range(d))
        ctes.append(f"l{d} AS (SELECT DISTINCT e.dst AS id FROM l{d - 1} JOIN e ON e.src = "
                    f"l{d - 1}.id WHERE e.dst NOT IN ({earlier}))")
    levels = " UNION ALL ".join(f"SELECT id, {d} AS k FROM l{d}" for d in range(max_depth + 1))
    ctes.append(f"levels AS ({levels})")
    return "WITH " + ",\n".join(ctes)


# Breadth-first search unrolled level by level.
HERO_BFS_DISTANCES_SQL = _levels_sql() + """
SELECT id AS hero_id, CAST(k AS INT) AS distance FROM levels
"""

HERO_SEPARATION_SQL = _levels_sql() + f""",
ends AS (SELECT min(hero_id) AS s, max(hero_id) AS t FROM ({_LINES})),
dist AS (SELECT min(k) AS d FROM levels, ends WHERE id = ends.t)
SELECT ends.s AS source, ends.t AS target, CAST(dist.d AS INT) AS distance,
       CAST(CASE WHEN dist.d IS NULL OR dist.d = 0 THEN 0 ELSE (
         SELECT count(*) FROM e JOIN levels lv ON lv.id = e.src
         WHERE lv.k = dist.d - 1 AND e.dst = ends.t) END AS BIGINT) AS n_directions
FROM ends, dist
"""


def hero_mutual_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct heroes that each list the other (hero_a < hero_b), with how many
    times each direction is listed."""
    return graph.mutual_pairs(hero_graph_edges(spark, tables_dir)).withColumnsRenamed(
        {"a": "hero_a", "b": "hero_b"})


HERO_MUTUAL_NEIGHBOURS_SQL = f"""
WITH e AS (SELECT src, dst, count(*) AS n FROM ({HERO_GRAPH_EDGES_SQL}) WHERE src <> dst
           GROUP BY src, dst)
SELECT f.src AS hero_a, f.dst AS hero_b, f.n AS n_ab, r.n AS n_ba
FROM e f JOIN e r ON f.src = r.dst AND f.dst = r.src
WHERE f.src < f.dst
"""


def hero_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every hero: being listed by influential heroes counts for more than being listed often."""
    lines = _adjacency_lines(spark, tables_dir)
    scores = graph.influence(spark, graph.to_edges(lines), graph.vertices(lines)).withColumnRenamed("id", "hero_id")
    return attach_by_key(scores, _names(spark, tables_dir), "hero_id").select("hero_id", "name", "score")


def hero_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles around every hero, to tell members of close teams from heroes who merely know many others."""
    lines = _adjacency_lines(spark, tables_dir)
    return graph.triangles(graph.to_edges(lines), graph.vertices(lines)).withColumnRenamed("id", "hero_id")


HERO_TRIANGLES_SQL = f"""
WITH e AS ({HERO_GRAPH_EDGES_SQL}),
l AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
v AS (SELECT hero_id FROM ({_LINES}) UNION SELECT dst FROM e),
d AS (SELECT a, count(*) AS n FROM l GROUP BY a),
t AS (SELECT x.a, count(*) AS t FROM l x JOIN l y ON y.a = x.a AND y.b > x.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT hero_id, coalesce(n, 0) AS n_neighbours, coalesce(t, 0) AS n_triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) * 2.0::DOUBLE / (n * (n - 1)) ELSE 0.0::DOUBLE END AS clustering
FROM v LEFT JOIN d ON d.a = hero_id LEFT JOIN t ON t.a = hero_id
"""
