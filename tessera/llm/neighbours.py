"""Approximate nearest neighbours by cosine: NN-descent builds a graph, greedy search walks it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import saved

BLOCK = 1_500  # vectors compared with each other to start the graph


def unit_rows(codes: list[bytes]) -> np.ndarray:
    """Vectors of length 1 from their 8-bit codes."""
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(embeddings: DataFrame, copies: int) -> DataFrame:
    """(id, embedding, members, code): one row per different vector.

    `id` is the smallest vec_id with it and `members` the `copies` smallest ones, which is all that a
    result can hold. `code` has the components as 8-bit shares of the largest. Vectors that are
    NULL, zero or have a NULL or non-finite component are left out.
    """
    sound = ("embedding IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
             "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(sound).distinct()
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = (rows.withColumn("place", place).where(F.col("place") <= copies).groupBy("embedding")
               .agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
               .select(F.col("members")[0].alias("id"), "embedding", "members"))

    def encode(batches):
        for batch in batches:
            vectors = batch.column("embedding").to_pylist()
            codes = [np.round(np.array(v) / np.abs(v).max() * 127).astype(np.int8).tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())],
                                             names=[*batch.schema.names, "code"])

    return classes.mapInArrow(encode, "id long, embedding array<double>, members array<long>, code binary")


def _joined(groups: DataFrame, most: int) -> DataFrame:
    """For each group of ids, codes and least scores, each member's best `most` others that beat its least score."""
    def run(batches):
        for batch in batches:
            out: list[list] = [[], [], []]
            for g in batch.to_pylist():
                ids, first = np.unique(np.array(g["ids"], np.int64), return_index=True)
                if len(ids) < 2:
                    continue
                unit = unit_rows([g["codes"][i] for i in first])
                score = unit @ unit.T
                np.fill_diagonal(score, -2)
                n = min(most, len(ids) - 1)
                best = np.argpartition(-score, n - 1, axis=1)[:, :n]
                score = np.take_along_axis(score, best, 1)
                a, b = np.nonzero(score > np.array(g["least"], np.float32)[first][:, None])
                for column, values in zip(out, (ids[a], ids[best[a, b]], score[a, b])):
                    column.append(values)
            a, b, s = (np.concatenate(c) if c else np.zeros(0) for c in out)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)),
                                              pa.array(s.astype(np.float32))], names=["id", "other", "score"])

    gathered = groups.agg(F.collect_list("member").alias("ids"), F.collect_list("code").alias("codes"),
                          F.collect_list("least").alias("least"))
    return gathered.select("ids", "codes", "least").mapInArrow(run, "id long, other long, score float")


def _best(edges: DataFrame, n: int, key: str = "id") -> DataFrame:
    """The `n` highest scores of each `key`, ties to the smaller id."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "other"))
    return edges.withColumn("place", place).where(F.col("place") <= n).drop("place")


def build_graph(spark: SparkSession, points: DataFrame, degree: int = 32, settled: float = 0.05) -> DataFrame:
    """(id, other, score): about the `degree` nearest others of every vector.

    The start takes the nearest in random blocks of bounded size. In each round every vector
    introduces its neighbours, and some vectors that have it as neighbour, to each other. Rounds
    go on until one renews at most the share `settled` of the edges.
    """
    codes = points.select(F.col("id").alias("member"), "code")
    blocks = -(-points.count() // BLOCK)
    starts = 4 if blocks > 1 else 1
    dealt = codes.select("*", F.explode(F.array(*map(F.lit, range(starts)))).alias("start"), F.lit(-1.0).alias("least"))
    groups = dealt.groupBy("start", F.pmod(F.xxhash64("start", "member"), F.lit(max(1, blocks))))
    graph = saved(spark, _best(_joined(groups, degree // starts).distinct(), degree), "graph")
    turn, renewed = 0, float(blocks > 1)
    while renewed > settled:
        turn += 1
        least = graph.groupBy(F.col("id").alias("member")).agg(F.min("score").alias("least"))
        known_by = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64(F.lit(turn), "id", "other")))
        back = (graph.withColumn("place", known_by).where(F.col("place") <= degree // 2)
                .select(F.col("other").alias("host"), F.col("id").alias("member")))
        met = graph.select(F.col("id").alias("host"), F.col("other").alias("member")).union(back)
        found = _joined(met.join(codes.join(least, "member"), "member").groupBy("host"), degree // 2)
        merged = (graph.withColumn("new", F.lit(0)).union(found.withColumn("new", F.lit(1))).groupBy("id", "other")
                  .agg(F.max("score").alias("score"), F.min("new").alias("new")))
        latest = saved(spark, _best(merged, degree), "graph")
        renewed = latest.agg(F.avg("new")).first()[0]
        graph = latest.drop("new")
    return graph


def _scored(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """(query, other, score) of pairs by their codes."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (unit_rows(batch.column(c).to_pylist()) for c in ("code", "theirs"))
                yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("other"),
                                                  pa.array(np.einsum("ij,ij->i", a, b))], names=["query", "other", "score"])

    theirs = codes.select(F.col("id").alias("other"), F.col("code").alias("theirs"))
    own = codes.select(F.col("id").alias("query"), "code")
    return pairs.join(theirs, "other").join(own, "query").mapInArrow(run, "query long, other long, score float")


def cosine(a: str, b: str) -> Column:
    dot = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), 0D, (s, v) -> s + v)"
    return F.expr(f"{dot.format(a, b)} / sqrt({dot.format(a, a)}) / sqrt({dot.format(b, b)})")


def nearest(spark: SparkSession, embeddings: DataFrame, is_query: Column, k: int = 5, width: int = 336) -> DataFrame:
    """The `k` nearest vectors found for each query row: (query_id, rank, vec_id, score).

    All vectors (vec_id, embedding, all of one length) are indexed. A search starts at the query's own
    place in the graph. Each step visits the neighbours of all new ones among the `width` best vectors seen,
    until there are none. The last candidates are ranked by exact cosine, ties to the smaller vec_id.
    Queries that are no sound vector have no result; with fewer than `k` others all are returned.
    """
    points = saved(spark, distinct_vectors(embeddings, k + 1), "vectors")
    graph = build_graph(spark, points)
    codes = points.select("id", "code")
    # Every query counts, also those beyond the members that are kept of a much repeated vector.
    asked = embeddings.where(is_query & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = saved(spark, asked.join(points.select("id", "embedding"), "embedding").select("query_id", "id", "embedding")
                  .distinct(), "queries")
    seen = saved(spark, graph.join(asked.select("id").distinct(), "id", "left_semi")
                 .select(F.col("id").alias("query"), "other", "score", F.lit(False).alias("left")), "seen")
    near = graph.select(F.col("id").alias("other"), F.col("other").alias("next"))
    while not seen.where("NOT left").isEmpty():
        reached = (seen.where("NOT left").join(near, "other").select("query", F.col("next").alias("other")).distinct()
                   .where("query <> other").join(seen, ["query", "other"], "left_anti"))
        pool = seen.withColumn("left", F.lit(True)).union(_scored(reached, codes).withColumn("left", F.lit(False)))
        seen = saved(spark, _best(pool, width, "query"), "seen")
    # Codes are slightly rounded, so a few more than k candidates are compared exactly.
    last = _best(seen, 3 * k, "query").select(F.col("query").alias("id"), "other")
    last = last.union(asked.select("id", F.col("id").alias("other")).distinct())
    theirs = points.select(F.col("id").alias("other"), F.col("embedding").alias("theirs"), "members")
    found = (asked.join(last, "id").join(theirs, "other").withColumn("score", cosine("embedding", "theirs"))
             .select("query_id", F.explode("members").alias("vec_id"), "score").where("query_id <> vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
