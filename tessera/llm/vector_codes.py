"""Compress vectors to a few bytes: a learned codebook for each part of a vector, and the entries nearest to its parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import Steps

GROUPS = 8  # groups of a codebook's entries, each with a bound of its own
STATE = "vector binary, own binary, bound binary, stamp binary"


def whole_vectors(embeddings: DataFrame, length: int, scale: int, parts: int) -> DataFrame:
    """(vec_id, label, vector, own, bound, stamp) of the sound vectors: 32-bit integers floor(scale * x).

    They stop at a size (|x| of 8192 for parts of 16 and a scale of 1024) up to which squared distances are exact.
    """
    limit = 2 ** 25 // max(1, int(np.ceil(np.sqrt(-(-length // parts)))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(n, length)
            whole = np.floor(x * float(scale)).clip(-limit, limit).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([v.tobytes() for v in whole], pa.binary()),
                 *(pa.array([bytes(size)] * n, pa.binary()) for size in (parts, 4 * GROUPS * parts, GROUPS * parts))],
                names=[*batch.schema.names[:2], "vector", "own", "bound", "stamp"])

    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    label = rows.schema["label"].dataType.simpleString()
    return (rows.where(F.size("embedding") == length)
            .mapInArrow(pack, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {label}, {STATE}"))


def nearest_entries(points: np.ndarray, history: list[np.ndarray], own: np.ndarray, bound: np.ndarray,
                    stamp: np.ndarray) -> tuple[np.ndarray, ...]:
    """(own, error, bound, stamp): the nearest entry of the latest codebook to each point, ties to the lower index.

    `history` has the codebook of every round. `bound[i, g]` is a lower bound of the distance between point i and
    the entries of group g other than its own, as of round `stamp[i, g]`. Since then an entry has moved by the
    distance between its place in that round and now, however it got there, so the bound less the group's largest
    such distance still holds. Only groups that may hold a nearer entry are scanned. Distances are exact, as all
    values are integers of a limited size.
    """
    now, latest = history[-1], len(history) - 1
    groups = np.array_split(np.arange(len(now)), min(GROUPS, len(now)))
    moved = np.stack([np.sqrt(((now - then) ** 2).sum(axis=1)) for then in history])
    everyone, squares = np.arange(len(points)), (points ** 2).sum(axis=1)
    before = ((points - now[own]) ** 2).sum(axis=1)
    best, chosen = before.copy(), own.copy()
    bound, stamp = bound.astype(np.float64), stamp.copy()
    scanned = []
    for g, entries in enumerate(groups):
        still = bound[:, g] - moved[:, entries].max(axis=1)[stamp[:, g]]
        rows = np.flatnonzero(still * (1 - 1e-6) <= np.sqrt(best))
        distance = squares[rows, None] - 2 * points[rows] @ now[entries].T + (now[entries] ** 2).sum(axis=1)
        first = distance.argmin(axis=1)
        least = distance[np.arange(len(rows)), first]
        nearer = (least < best[rows]) | ((least == best[rows]) & (entries[first] < chosen[rows]))
        best[rows[nearer]], chosen[rows[nearer]] = least[nearer], entries[first[nearer]]
        scanned.append((rows, distance))
        # The former own entry counts among the others of its group now, unless it stays the nearest.
        left = np.setdiff1d(everyone[(own >= entries[0]) & (own <= entries[-1])], rows, assume_unique=True)
        scanned[-1] += (left, still[left])
    for g, (entries, (rows, distance, left, still)) in enumerate(zip(groups, scanned)):
        mine = (chosen[rows] >= entries[0]) & (chosen[rows] <= entries[-1])
        distance[mine, chosen[rows[mine]] - entries[0]] = np.inf
        bound[rows, g], stamp[rows, g] = np.sqrt(distance.min(axis=1)), latest
        gone = chosen[left] != own[left]
        bound[left[gone], g] = np.minimum(still[gone], np.sqrt(before[left[gone]]))
        stamp[left[gone], g] = latest
    return chosen, best.astype(np.int64), (bound * (1 - 1e-6)).astype(np.float32), stamp


def _parts(length: int, parts: int) -> list[slice]:
    return [slice(i * length // parts, (i + 1) * length // parts) for i in range(parts)]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _assigned(points: DataFrame, history: list[list[np.ndarray]], cuts: list[slice]) -> DataFrame:
    """Points with the nearest entries of the latest codebooks, their summed `error`, and renewed bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.num_rows
            x, own = _matrix(batch.column("vector"), np.int32).astype(np.float64), _matrix(batch.column("own"), np.uint8).copy()
            bound = _matrix(batch.column("bound"), np.float32).reshape(n, len(cuts), GROUPS).copy()
            stamp = _matrix(batch.column("stamp"), np.uint8).reshape(n, len(cuts), GROUPS).copy()
            error = np.zeros(n, np.int64)
            for p, cut in enumerate(cuts):
                own[:, p], distance, bound[:, p], stamp[:, p] = nearest_entries(
                    x[:, cut], [books[p] for books in history], own[:, p].astype(np.int64), bound[:, p], stamp[:, p])
                error += distance
            made = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (own, bound, stamp)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made, pa.array(error)],
                                             names=[*batch.schema.names[:6], "error"])

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    return points.select("vec_id", "label", "vector", "own", "bound", "stamp").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, {STATE}, error long")


def _renewed(points: DataFrame, books: list[np.ndarray], cuts: list[slice]) -> list[np.ndarray]:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay.

    Each partition sums up its own points, so only sums per entry and component are shuffled and gathered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            if batch.num_rows:
                x, own = _matrix(batch.column("vector"), np.int32), _matrix(batch.column("own"), np.uint8)
                for p, cut in enumerate(cuts):
                    np.add.at(sums[p], own[:, p], np.column_stack((x[:, cut], np.ones(len(x), np.int64))))
        for p, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            width = total.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used) * width, p, np.int32)), pa.array(np.repeat(used, width).astype(np.int32)),
                 pa.array(np.tile(np.arange(width), len(used)).astype(np.int32)), pa.array(total[used].ravel())],
                names=["part", "entry", "place", "total"])

    sums = (points.select("vector", "own").mapInArrow(run, "part int, entry int, place int, total long")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas())
    renewed = [b.copy() for b in books]
    for (p, entry), rows in sums.groupby(["part", "entry"]):
        total = rows.sort_values("place")["total"].to_numpy()
        renewed[p][entry] = total[:-1] // total[-1]
    return renewed


def compress(spark: SparkSession, embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, (vec_id, label, code, error), and the codebook of each part.

    Vectors (vec_id, embedding, label) are cut into equal consecutive parts of integers floor(scale * x). A part's
    codebook starts as that part of the vectors with the `entries` (256 at most) smallest vec_ids. Each of `rounds`
    rounds assigns all parts to their nearest entries and moves these to the means of their parts. `code` has a byte per
    part, the index of its entry, and `error` is the squared distance between a vector and its entries.

    Vectors that are NULL, empty, of another length than the one with the smallest vec_id, or hold a NULL or non-finite
    component, and rows without vec_id, are left out. Repeated rows are coded each time and weigh as much in the means.
    Codebooks pass through the driver; their size depends on the parameters and the vectors' length alone.
    """
    sound = embeddings.where("vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND "
                             "NOT isnan(x) AND abs(x) < double('infinity'))")
    first = sound.select("vec_id", F.size("embedding").alias("n")).orderBy("vec_id", "n").limit(1).collect()
    length = first[0]["n"] if first else parts
    cuts, steps = _parts(length, parts), Steps(spark, "vector-codes")
    points = steps.save(whole_vectors(sound, length, scale, parts))
    start = points.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    vectors = np.frombuffer(b"".join(r["vector"] for r in start), np.int32).reshape(-1, length).astype(np.float64)
    history = [[vectors[:, cut].copy() for cut in cuts]]
    for _ in range(rounds if len(vectors) else 0):
        points = steps.save(_assigned(points, history, cuts))
        history.append(_renewed(points, history[-1], cuts))
    codes = _assigned(points, history, cuts).select("vec_id", "label", F.col("own").alias("code"), "error")
    return steps.save(codes), [b.astype(np.int64) for b in history[-1]]


def with_label_error(codes: DataFrame, salts: int = 32) -> DataFrame:
    """Codes with `label_error`, the summed error of all vectors with an equal label; NULL labels are equal.

    Each label's rows are dealt to `salts` keys, so that a frequent label is spread over several tasks.
    """
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = codes.withColumn("place", F.pmod(F.hash("vec_id"), F.lit(salts)))
    return (salted.join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("place") == F.col("salt")))
            .select(*codes.columns, "label_error"))
