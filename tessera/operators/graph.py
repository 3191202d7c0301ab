"""Graphs given as adjacency lines: edges, neighbour lists, degrees and breadth-first search.

A line reads 'ID N1 N2 ...': the heading vertex, then the vertices it links to. A vertex may
head several lines; its neighbours are all of them, repeats kept. Edges are followed as
listed, never mirrored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import attach_by_key, attach_to_few, rows_at_extreme, top_k
from tessera.session import remove_scratch, scratch_path



def parse_adjacency(lines: DataFrame, text_col: str = "value", id_col: str = "hero_id",
                    neighbors_col: str = "neighbors") -> DataFrame:
    """One row per line: the heading id and the array of neighbour ids on that line.

    Lines split on runs of whitespace; empty tokens from leading or trailing spaces are
    dropped. A line with only an id has an empty array; a blank line, or one whose first token
    is not an integer id, gives no row; a neighbour token that is not an integer is skipped.
    """
    toks = F.filter(F.split(F.col(text_col), r"\s+"), lambda t: t != F.lit(""))
    parsed = lines.select(toks.alias("_t")).where(F.size("_t") > 0)
    ids = F.transform(F.slice("_t", 2, F.size("_t")), lambda t: t.try_cast("bigint"))
    return parsed.select(
        F.col("_t")[0].try_cast("bigint").alias(id_col),
        F.filter(ids, lambda x: x.isNotNull()).alias(neighbors_col)
    ).where(F.col(id_col).isNotNull())


def to_edges(adj: DataFrame, id_col: str = "hero_id",
             neighbors_col: str = "neighbors") -> DataFrame:
    """One (src, dst) row per neighbour entry; repeats and self-loops stay."""
    return adj.select(F.col(id_col).alias("src"), F.explode(neighbors_col).alias("dst"))


def merge_adjacency(adj: DataFrame, id_col: str = "hero_id",
                    neighbors_col: str = "neighbors") -> DataFrame:
    """One row per heading id with the neighbours of all its lines in one array."""
    return adj.groupBy(id_col).agg(
        F.flatten(F.collect_list(neighbors_col)).alias(neighbors_col))


def degrees(adj: DataFrame, id_col: str = "hero_id", neighbors_col: str = "neighbors",
            degree_col: str = "degree") -> DataFrame:
    """Neighbour entries per heading id, summed over its lines (partial sums per partition)."""
    return adj.groupBy(id_col).agg(F.sum(F.size(neighbors_col)).cast("bigint").alias(degree_col))


def degree_histogram(deg: DataFrame, degree_col: str = "degree",
                     count_col: str = "n_heroes") -> DataFrame:
    """How many vertices have each degree, in ascending degree."""
    return (deg.groupBy(degree_col).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(degree_col))


@dataclass
class Level:
    """One BFS level: the vertices first reached at `depth`, and how many edge rows from
    the previous level point at the target (0 when no target is set)."""
    depth: int
    vertices: DataFrame
    size: int
    target_hits: int


def _bfs_levels(spark: SparkSession, edges: DataFrame, source: int, max_depth: int,
                target: int | None = None, stop_at_target: bool = False):
    """Yield BFS levels 0..max_depth from `source` over directed `edges` (src, dst).

    Edges are spread evenly by a hash of (src, dst) and written once as a table under the
    shared checkpoint folder, so a hub heading a large share of all edges does not make one
    oversized partition. Each level joins only the frontier to them: broadcast when its counted
    size allows (the edges are then just scanned), otherwise a shuffle join whose hot keys
    adaptive execution splits. Each new level is written there too and read back, so lineage
    stays one level deep, a lost executor recomputes at most one step, and the level's size
    comes from the Parquet footers.
    """
    work = scratch_path(spark, "bfs")
    edges.select("src", "dst").where(F.col("src").isNotNull()) \
        .repartition("src", "dst").write.parquet(f"{work}/edges")
    out_edges = spark.read.schema(edges.select("src", "dst").schema).parquet(f"{work}/edges")
    try:
        frontier, size = spark.createDataFrame([(source,)], "id bigint"), 1
        seen = [frontier]
        yield Level(0, frontier, 1, 0)
        for depth in range(1, max_depth + 1):
            step = out_edges.join(frontier, out_edges["src"] == frontier["id"], "left_semi")
            targets = step.select(F.col("dst").alias("id")).where(F.col("id").isNotNull())
            if target is None:
                reached = targets.distinct()
            else:
                # One row per vertex reached, with the number of edge rows that reach it.
                reached = targets.groupBy("id").agg(F.count(F.lit(1)).alias("_into"))
            visited = seen[0]
            for earlier in seen[1:]:
                visited = visited.unionByName(earlier)
            reached.join(visited, "id", "left_anti").write.parquet(f"{work}/level={depth}")
            new = spark.read.schema(reached.schema).parquet(f"{work}/level={depth}")
            if target is None:
                size, hits, frontier = new.count(), 0, new
            else:
                hit = F.when(F.col("id") == target, F.col("_into"))
                size, hits = new.agg(F.count(F.lit(1)), F.coalesce(F.sum(hit), F.lit(0))).collect()[0]
                frontier = new.select("id")
            yield Level(depth, frontier, size, hits)
            if size == 0 or (stop_at_target and hits > 0):
                return
            seen.append(frontier)
    finally:
        remove_scratch(spark, f"{work}/edges")  # levels are tables of their own


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10,
                  id_col: str = "hero_id") -> DataFrame:
    """Fewest hops from `source` to every vertex reachable within `max_depth` edges.

    Unreachable vertices, and those farther than `max_depth`, get no row.
    """
    parts = [lvl.vertices.select(F.col("id").alias(id_col),
                                 F.lit(lvl.depth).cast("int").alias("distance"))
             for lvl in _bfs_levels(spark, edges, source, max_depth) if lvl.size > 0]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def separation(spark: SparkSession, edges: DataFrame, source: int, target: int,
               max_depth: int = 10) -> DataFrame:
    """Degrees of separation from `source` to `target`, and from how many directions.

    distance is the first level that reaches the target; n_directions counts the edge rows
    (repeats included) from the level before into the target. Source = target gives (0, 0);
    a target not reached within `max_depth` gives (NULL, 0).
    """
    schema = "source bigint, target bigint, distance int, n_directions bigint"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], schema)
    for lvl in _bfs_levels(spark, edges, source, max_depth, target=target,
                           stop_at_target=True):
        if lvl.target_hits > 0:
            return spark.createDataFrame([(source, target, lvl.depth, lvl.target_hits)], schema)
    return spark.createDataFrame([(source, target, None, 0)], schema)


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Vertex pairs (a < b) linked in both directions, with each direction's edge count.

    Each edge is keyed by its unordered pair and the two directions are counted in one
    aggregate (partial per partition), so no self-join is needed; self-loops are ignored.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    counts = e.groupBy(a.alias("a"), b.alias("b")).agg(
        F.count(F.when(F.col("src") < F.col("dst"), 1)).alias("n_ab"),
        F.count(F.when(F.col("src") > F.col("dst"), 1)).alias("n_ba"))
    return counts.where((F.col("n_ab") > 0) & (F.col("n_ba") > 0))


def most_connected(deg: DataFrame, names: DataFrame, id_col: str = "hero_id",
                   degree_col: str = "degree") -> DataFrame:
    """The one vertex of highest degree (ties: lowest id) with its name, NULL if unnamed."""
    best = top_k(deg, [F.desc(degree_col), F.asc(id_col)], 1, rank_col=None)
    return attach_to_few(best, names, id_col)


def least_connected(deg: DataFrame, names: DataFrame, id_col: str = "hero_id",
                    degree_col: str = "degree") -> DataFrame:
    """Every named vertex tied for the lowest degree.

    The minimum is taken over all vertices first; unnamed vertices at the minimum then drop
    out without the minimum being recomputed, so the result may be empty.
    """
    lowest = rows_at_extreme(deg, degree_col, "min")
    return attach_by_key(lowest, names, id_col, how="inner")


def vertices(adj: DataFrame, id_col: str = "hero_id", neighbors_col: str = "neighbors") -> DataFrame:
    """(id): every distinct vertex, heading or listed."""
    return (adj.select(F.explode(F.concat(F.array(id_col), neighbors_col)).alias("id")).where("id IS NOT NULL").distinct())


def influence(spark: SparkSession, edges: DataFrame, ids: DataFrame, follow: float = 0.85, steps: int = 4,
              settled: float = 0.004, listed: int = 10_000, task_links: int = 1_000_000) -> DataFrame:
    """(id, score): how likely a walk along the edges is to be at each vertex; all scores sum to 1.

    The walk follows a random edge with probability `follow`, and goes on at a random vertex otherwise, or where no edge
    leads out. A repeated edge is taken as often as it is listed.

    As all walks go on evenly from an end, scores are in proportion to weights w = 1 + `follow` * (weight passed along the
    edges), which need no account of ends. A round takes `steps` such steps, until one changes no weight by more than the
    share `settled` of it. Between rounds weights are scaled so that their sum fits the equation. Edges are written once, as
    lists of at most about `listed` targets, so that a step joins and sorts a few rows per vertex instead of all edges.
    Lists and weights are dealt alike to as many tasks as leave each about `task_links` edges, so a step shuffles once.
    """
    work = scratch_path(spark, "influence")
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = counts.groupBy("src").agg(F.sum("n").alias("out"), F.ceil(F.count(F.lit(1)) / listed).alias("lists"))
    (counts.join(out, "src").groupBy("src", F.pmod(F.xxhash64("dst"), "lists").alias("list"))
     .agg(F.collect_list(F.struct("dst", (F.col("n") / F.col("out")).alias("share"))).alias("targets"))
     .select("src", "targets").write.parquet(f"{work}/shares"))
    shares = spark.read.parquet(f"{work}/shares")
    links = shares.agg(F.sum(F.size("targets").cast("long"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(links / task_links))
    shares = shares.repartition(tasks, "src").persist()
    passes = out.select(F.col("src").alias("id"), F.lit(follow).alias("passes"))
    ids.join(passes, "id", "left").select("id", F.coalesce("passes", F.lit(0.0)).alias("passes"), F.lit(1.0).alias("weight")) \
        .write.parquet(f"{work}/round=0")
    weights, turn, change = spark.read.parquet(f"{work}/round=0"), 0, 1.0
    none = F.lit(None).cast("double")
    try:
        while change > settled:
            count, total, passed = weights.agg(F.count(F.lit(1)), F.sum("weight"), F.sum(F.col("weight") * F.col("passes"))).first()
            if not count:
                break
            before = weights.repartition(tasks, "id").withColumn("weight", F.col("weight") * (count / (total - passed)))
            every, after = weights.select("id", F.lit(1.0).alias("gain")), before
            for _ in range(steps):
                given = shares.join(after, shares["src"] == after["id"]).select(
                    "weight", F.explode("targets").alias("to")).select(
                    F.col("to.dst").alias("id"), (follow * F.col("weight") * F.col("to.share")).alias("gain"))
                after = given.union(every).repartition(tasks, "id").groupBy("id").agg(F.sum("gain").alias("weight"))
            both = after.select("id", "weight", none.alias("old"), none.alias("passes")).union(
                before.select("id", none, "weight", "passes"))
            turn += 1
            both.groupBy("id").agg(F.max("passes").alias("passes"), F.max("weight").alias("weight"), F.max("old").alias("old")) \
                .write.parquet(f"{work}/round={turn}")
            latest = spark.read.parquet(f"{work}/round={turn}")
            change = latest.agg(F.max(F.abs(F.col("weight") - F.col("old")) / F.col("weight"))).first()[0]
            remove_scratch(spark, f"{work}/round={turn - 1}")
            weights = latest.drop("old")
    finally:
        shares.unpersist()
        remove_scratch(spark, f"{work}/shares")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("id", (F.col("weight") / F.lit(total)).alias("score"))


def triangles(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, n_neighbours, n_triangles, clustering) of every vertex; vertices are linked if either lists the other.

    Each link is directed to the end with more links (ties: the greater id). Then no vertex has more than sqrt(2 m) links
    out among m, hubs included, and a triangle is found once: where the lists of a link's two ends meet.
    """
    pair = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    degree = pair.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbours"))
    ranked = (pair.join(degree.toDF("a", "na"), "a").join(degree.toDF("b", "nb"), "b")
              .select(F.when(F.col("na") <= F.col("nb"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
                      .alias("l")).select(F.col("l.a").alias("low"), F.col("l.b").alias("high")))
    lists = ranked.groupBy("low").agg(F.collect_list("high").alias("out"))
    met = (ranked.join(lists, "low").join(lists.toDF("high", "theirs"), "high")
           .select("low", "high", F.array_intersect("out", "theirs").alias("third")).where(F.size("third") > 0))
    corners = met.select(F.explode(F.concat(
        F.array(F.struct(F.col("low").alias("id"), F.size("third").alias("n")), F.struct(F.col("high").alias("id"), F.size("third").alias("n"))),
        F.transform("third", lambda t: F.struct(t.alias("id"), F.lit(1).alias("n"))))).alias("c"))
    found = corners.groupBy("c.id").agg(F.sum("c.n").alias("n_triangles"))
    n, t = F.coalesce("n_neighbours", F.lit(0).cast("long")), F.coalesce("n_triangles", F.lit(0).cast("long"))
    return ids.join(degree, "id", "left").join(found, "id", "left").select(
        "id", n.alias("n_neighbours"), t.alias("n_triangles"), F.when(n > 1, 2 * t / (n * (n - 1))).otherwise(0.0).alias("clustering"))
