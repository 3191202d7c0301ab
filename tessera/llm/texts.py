"""Helpers to run array code over the texts of a documents table, a batch at a time."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import remove_scratch, scratch_path

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
               "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
               "array<double>": pa.list_(pa.float64())}


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, with about `size` bytes of text at once, as Python strings and what is made of them take
    many times as much memory. A longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, keep: list[str], fn: Callable[[list], dict],
              outputs: dict[str, str]) -> DataFrame:
    """Columns `keep` of `docs` beside the columns that `fn` computes from each batch of texts.

    `fn` gets a list of texts (None where the text is NULL) and returns a list or array per
    name in `outputs`, which gives each name's Spark type. Other columns of `docs` are not read,
    so they may have any name.
    """
    source = docs.select(*keep, F.col("text").cast("string").alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1]]
                       + [f"`{n}` {t}" for n, t in outputs.items()])
    kinds = {n: ARROW_TYPES[t] for n, t in outputs.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            made = fn(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(made[n], type=t) for n, t in kinds.items())],
                names=[*batch.schema.names[:-1], *kinds])

    return source.mapInArrow(run, schema)


def chunks(texts: list, chars: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """(start, end) ranges of `texts` of about `chars` characters, to bound the arrays made of them.

    A longer text is a range of its own and stays whole.
    """
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of `texts` as one array of code points, and where each text starts and ends."""
    ends = np.cumsum([0, *map(len, texts)])
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), ends


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between consecutive `bounds`; 0 for empty segments."""
    running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return running[bounds[1:]] - running[bounds[:-1]]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(h, x.T @ (p - y) + ridge * w), -5, 5)
    return w


POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def word_hashes(points: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each run of characters that are not `space`, and where each run starts."""
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    begun = np.zeros(len(points), np.int64)
    begun[starts] = starts
    place = np.arange(len(points)) - np.maximum.accumulate(begun)
    # Sixty-four multipliers; further on in a long word, characters are shifted to differ as well.
    values = (points.astype(np.uint64) + np.uint64(1) + ((place >> 6) << 21).astype(np.uint64)) * POWERS[place & 63]
    values[space] = 0
    return scrambled(np.add.reduceat(values, starts)), starts


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as a table in the shared checkpoint folder and read back, which cuts its lineage."""
    path = scratch_path(spark, f"{purpose}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    WRITTEN[table] = path
    return table


WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def discard(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete tables that `saved` returned. Nothing may read them any more."""
    for table in tables:
        remove_scratch(spark, WRITTEN.pop(table))


class Steps:
    """A loop's tables: each is written as by `saved`, then the one before is deleted.

    So a table must be computed from the one before it, if from any, and nothing else may read that later.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark, self.purpose, self.path = spark, purpose, None

    def save(self, df: DataFrame) -> DataFrame:
        path, before = scratch_path(self.spark, self.purpose), self.path
        df.write.parquet(path)
        self.path = path
        if before:
            remove_scratch(self.spark, before)
        return self.spark.read.schema(df.schema).parquet(path)


def fold(column: str, parts: int):
    """The part (0 to parts-1) that a row's key falls in, the same on every run and cluster."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` of `rows`, chosen by a hash of `key`; all of them if there are fewer."""
    total = rows.select(key).count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))
                      < int(1_000_000 * limit / total))
