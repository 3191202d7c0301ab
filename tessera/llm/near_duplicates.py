"""Group near-duplicate documents: HyperMinHash sketches find candidates, full shingle sets decide."""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import Steps, chunks, code_points, discard, map_texts, saved, scrambled, word_hashes

MANTISSA = 10  # bits kept after the leading zeros; registers hold 6 + 10 bits
ROWS = 5  # registers in a band


def shingles(texts: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct k-word sequences in rising order, and texts' bounds.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text of fewer
    than k words, but not none, has one sequence of them all.
    """
    points, ends = code_points([t + "\n" for t in texts])
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    words, starts = word_hashes(points, (points == 32) | ((points >= 9) & (points <= 13)))
    bounds = np.searchsorted(starts, ends)
    counts = np.diff(bounds)
    mixed = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words from here to the text's end
    for i in range(k):
        mixed = scrambled(mixed * np.uint64(3) + np.where(left > i, padded[i:i + len(words)], 0) + np.uint64(i + 1))
    text = np.repeat(np.arange(len(texts)), counts)
    whole = (left >= k) | ((np.arange(len(words)) == bounds[text]) & (counts[text] < k))
    mixed, text = mixed[whole], text[whole]
    order = np.lexsort((mixed, text))
    mixed, text = mixed[order], text[order]
    first = np.ones(len(mixed), bool)
    first[1:] = (mixed[1:] != mixed[:-1]) | (text[1:] != text[:-1])
    return mixed[first], np.searchsorted(text[first], np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """HyperMinHash of each set: `size` registers of 16 bits, 0 where no hash falls.

    A hash's leading part picks the register, its scrambled rest competes in it by the least value.
    Of that only the number of leading zeros and the next bits are stored.
    """
    place = ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
    rest = scrambled(hashes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = text * size + place.astype(np.int64)
    least = np.full((len(bounds) - 1) * size, np.uint64(0xFFFFFFFFFFFFFFFF))
    order = np.lexsort((rest, at))
    at, rest = at[order], rest[order]
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    least[at[new]] = rest[new]
    top = np.floor(np.log2(np.maximum(least, 1).astype(np.float64))).astype(np.int64).clip(MANTISSA, 63)
    part = (least >> (top - MANTISSA).astype(np.uint64)) & np.uint64((1 << MANTISSA) - 1)
    packed = ((64 - top).astype(np.uint64) << np.uint64(MANTISSA)) | part
    filled = np.zeros(len(least), bool)
    filled[at[new]] = True
    return np.where(filled, packed, 0).astype(np.uint16).reshape(-1, size)


def coarse(regs: np.ndarray) -> np.ndarray:
    """Four bits of each register, packed in pairs: 0 if it is empty.

    Registers that are equal stay equal, so no estimate falls.
    """
    bits = np.where(regs > 0, regs % 15 + 1, 0).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, bits.shape[1] % 2)))
    return bits[:, ::2] | bits[:, 1::2] << 4


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of sketch `a` with each row of `b`.

    Registers of unlike sets agree by chance 0.17 times in 2 ** MANTISSA; that is taken off.
    """
    used = (a != 0) | (b != 0)
    n = np.maximum(used.sum(axis=1), 1)
    same = ((a == b) & used).sum(axis=1) / n
    chance = 0.17 / (1 << MANTISSA)
    return (same - chance) / (1 - chance)


def sketch(docs: DataFrame, k: int, bands: int) -> DataFrame:
    """(doc_id, n_shingles, content, sketch, keys) of each text.

    `content` identifies the set of shingles; `sketch` has its coarse registers; `keys` has one hash
    per band of registers, which equal bands share. Bands without any value have none.
    """
    size = bands * ROWS

    def batch(texts: list) -> dict:
        out: dict[str, list] = {"n_shingles": [], "content": [], "sketch": [], "keys": []}
        for a, b in chunks(texts):
            hashes, bounds = shingles([t or "" for t in texts[a:b]], k)
            regs = registers(hashes, bounds, size)
            packed = coarse(regs)
            banded = regs.reshape(len(regs), bands, ROWS).astype(np.uint64)
            key = np.zeros(banded.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
            for i in range(ROWS):
                key = scrambled(key * np.uint64(65537) + banded[:, :, i])
            some = banded.any(axis=2)
            second = scrambled(hashes ^ np.uint64(0x5851F42D4C957F2D))
            for i in range(len(regs)):
                own = slice(bounds[i], bounds[i + 1])
                out["n_shingles"].append(bounds[i + 1] - bounds[i])
                out["content"].append(hashes[own].sum(dtype=np.uint64).tobytes() + second[own].sum(dtype=np.uint64).tobytes())
                out["sketch"].append(packed[i].tobytes())
                out["keys"].append(key[i][some[i]].view(np.int64))
        return out

    return map_texts(docs, ["doc_id"], batch, {"n_shingles": "long", "content": "binary", "sketch": "binary",
                                               "keys": "array<long>"})


def _grouped(members: DataFrame) -> DataFrame:
    """Members and their content, gathered by (pivot, low, high): one row per two blocks of a group."""
    return (members.groupBy("pivot", "low", "high")
            .agg(F.collect_list("doc_id").alias("ids"), F.collect_list("block").alias("blocks"),
                 F.collect_list("content").alias("contents")))


def _partners(regs: np.ndarray, ids: np.ndarray, blocks: np.ndarray, i: int, across: bool, least: float) -> np.ndarray:
    """Later rows than i, other documents of the other block if the blocks differ, whose estimate is at least `least`."""
    later = np.arange(i + 1, len(regs))
    if across:
        later = later[(blocks[later] != blocks[i]) & (ids[later] != ids[i])]
    return later[estimated_similarity(regs[i], regs[later]) >= least] if len(later) else later


def _alike(groups: DataFrame, id_type: str, least: float) -> DataFrame:
    """Members whose sketch resembles that of another member of their two blocks.

    Those that such likeness leads to each other get the first of them as their pivot: the group's own pivot if it is
    among them, else the smallest. So texts that meet in several groups are the same rows each time.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for g in batch.to_pylist():
                order = sorted(range(len(g["ids"])), key=lambda i: (g["ids"][i] != g["pivot"], g["ids"][i]))
                members, blocks = [g["ids"][i] for i in order], np.array(g["blocks"])[order]
                packed = np.frombuffer(b"".join(g["contents"]), np.uint8).reshape(len(order), -1)[order]
                regs, ids = np.hstack((packed & 15, packed >> 4)), np.array(members)
                first, near = np.arange(len(regs)), np.zeros(len(regs), bool)
                for i in range(len(regs)):
                    found = _partners(regs, ids, blocks, i, g["low"] != g["high"], least)
                    if len(found):
                        near[i] = near[found] = True
                        met = np.unique(first[[i, *found]])
                        if len(met) > 1:
                            first[np.isin(first, met)] = met[0]
                rows += [(members[first[i]], g["low"], g["high"], int(blocks[i]), members[i]) for i in np.flatnonzero(near)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, (batch.schema.field("pivot").type, pa.int64(), pa.int64(),
                                                               pa.int64(), batch.schema.field("pivot").type))],
                names=["pivot", "low", "high", "block", "doc_id"])

    return groups.mapInArrow(run, f"pivot {id_type}, low long, high long, block long, doc_id {id_type}").distinct()


def _links(groups: DataFrame, id_type: str, k: int, size: int, least: float, percent: int) -> DataFrame:
    """(pivot, a, b): each member `b` of two blocks with one document `a` that links on full sets lead to.

    `a` is the pivot wherever links lead to it.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):  # one group's texts at a time
                g = batch.slice(i, 1).to_pylist()[0]
                sets = [shingles([zlib.decompress(text).decode()], k)[0] for text in g["contents"]]
                regs = registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), size)
                ids, blocks = np.array(g["ids"]), np.array(g["blocks"])
                root = list(range(len(sets)))

                def top(i: int) -> int:
                    while root[i] != i:
                        root[i] = root[root[i]]
                        i = root[i]
                    return i

                for a in range(len(sets)):
                    for b in _partners(regs, ids, blocks, a, g["low"] != g["high"], least).tolist():
                        if top(a) != top(b):
                            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                                root[top(a)] = top(b)
                first: dict[int, object] = {}
                for a in sorted(range(len(sets)), key=lambda a: g["ids"][a] != g["pivot"]):
                    lead = first.setdefault(top(a), g["ids"][a])
                    if lead != g["ids"][a]:
                        rows.append((g["pivot"], lead, g["ids"][a]))
            kind = batch.schema.field("pivot").type
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], type=kind) for k in range(3)], names=["pivot", "a", "b"])

    return groups.mapInArrow(run, f"pivot {id_type}, a {id_type}, b {id_type}")


def _beside_pivot(members: DataFrame) -> DataFrame:
    """Each block's members and the pivot, to be compared with each other."""
    pivots = members.where("doc_id = pivot").select("pivot", "doc_id", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    return members.where("doc_id <> pivot").select("pivot", "doc_id", "block").union(pivots).select(
        "*", F.col("block").alias("low"), F.col("block").alias("high"))


def _beside_rest(members: DataFrame, rest: DataFrame, block_shingles: int) -> DataFrame:
    """Each block's members and each block of the group's `rest`, to be compared with each other."""
    shares = rest.groupBy("pivot").agg(_blocks(block_shingles).alias("rests"))
    every = members.join(shares, "pivot").select("pivot", "doc_id", "blocks", F.col("block").alias("low"),
                                                 F.explode(F.expr("sequence(0L, rests - 1)")).alias("part"), F.lit(0).alias("block"))
    others = rest.join(shares, "pivot").select("pivot", "doc_id", "blocks", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("low"),
                                               F.expr("pmod(xxhash64(doc_id), rests)").alias("part"), F.lit(1).alias("block"))
    return every.union(others).select("pivot", "doc_id", F.col("block").cast("long").alias("block"), "low",
                                      (F.col("blocks") + F.col("part")).alias("high"))


def _blocks(block_shingles: int) -> Column:
    """Blocks to cut a group into: of about `block_shingles`, but not more than it has members."""
    return F.least(F.ceil(F.sum("n_shingles") / block_shingles), F.count(F.lit(1)))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component) of every linked id: the smallest id that links (a, b) lead to.

    Each round takes the smallest label among the neighbours, and then that label's own label,
    which halves long paths; it ends when no label changes.
    """
    steps = Steps(spark, "labels")
    both = saved(spark, links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = steps.save(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        seen = labels.select(F.col("id").alias("other"), F.col("component").alias("theirs"))
        near = both.join(seen, "other").groupBy("id").agg(F.min("theirs").alias("near"))
        nearest = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("other"))
        after = steps.save(nearest.join(seen, "other").select("id", "old", F.least("other", "theirs").alias("component")))
        labels = after.select("id", "component")
        if after.where("component < old").isEmpty():
            discard(spark, both)
            return labels


def near_duplicates(spark: SparkSession, docs: DataFrame, k: int = 5, percent: int = 80, bands: int = 32,
                    block_shingles: int = 200_000) -> DataFrame:
    """Documents linked by similar sets of k-word shingles: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if their sets have a Jaccard similarity of `percent` or more.
    `component_id` is the smallest doc_id that links lead to, and the document with it is `kept`.
    Texts that are NULL or have no words are linked with nothing.

    Texts with equal sets count as one. The rest are compared where a band of sketch registers is
    equal, which at a similarity of 0.8 fails for 3 pairs in a million. Texts that share a band
    belong to the group of its smallest id, the pivot. A large group is cut into blocks of about `block_shingles`
    shingles. Each block is compared with itself and the pivot, which ties near copies in all blocks together. Only
    the rest, which no links lead to the pivot, are compared with all blocks. Sketch estimates leave few pairs to
    compare in full.
    """
    size = bands * ROWS
    least = percent / 100 - 4.5 * (percent / 100 * (1 - percent / 100) / size) ** 0.5
    sketches = saved(spark, sketch(docs, k, bands), "sketches")
    id_type = sketches.schema["doc_id"].dataType.simpleString()
    classes = saved(spark, sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("rep")), "classes")

    banded = sketches.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    pivots = banded.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    groups = saved(spark, banded.join(pivots.where("pivot < last"), "key")
                   .select("pivot", "doc_id", "n_shingles").distinct()
                   .join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"), "band-groups")
    blocks = groups.groupBy("pivot").agg(_blocks(block_shingles).alias("blocks"))
    members = saved(spark, groups.join(blocks, "pivot").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)")), "members")

    def pack(texts: list) -> dict:
        return {"content": [zlib.compress((t or "").encode()) for t in texts]}

    def linked(rows: DataFrame) -> DataFrame:
        compared = saved(spark, rows, "compared")  # its size tells Spark how to join it
        sketched = compared.join(sketches.select("doc_id", F.col("sketch").alias("content")), "doc_id")
        near = saved(spark, _alike(_grouped(sketched), id_type, least), "alike")
        texts = docs.select("doc_id", "text").join(near.select("doc_id").distinct(), "doc_id", "left_semi")
        # Packed between the two joins: else Spark may merge their shuffles into one of all texts.
        packed = map_texts(texts, ["doc_id"], pack, {"content": "binary"})
        links = saved(spark, _links(_grouped(near.join(packed, "doc_id")), id_type, k, size, least, percent), "pairs")
        discard(spark, compared, near)
        return links

    links = linked(_beside_pivot(members))
    settled = links.where("a = pivot").select("pivot", F.col("b").alias("doc_id"))
    large = members.where("blocks > 1")
    rest = saved(spark, large.where("doc_id <> pivot").join(settled, ["pivot", "doc_id"], "left_anti"), "rest")
    parts = [links] if rest.isEmpty() else [links, linked(_beside_rest(large, rest, block_shingles))]
    found = components(spark, functools.reduce(DataFrame.union, parts).select("a", "b"))
    contents = saved(spark, sketches.select("doc_id", "n_shingles", "content"), "contents")
    discard(spark, sketches, groups, members, rest, *parts)
    named = classes.join(found, F.col("rep") == F.col("id"), "left").select(
        "content", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (contents.join(named, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
