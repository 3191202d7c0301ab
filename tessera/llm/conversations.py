"""Repair the structure of conversations with the cheapest edits, by tables of cost-vector transitions.

A sound conversation has an optional system turn, then user and assistant turns in pairs. Only roles' first letters
count. Rows are kept (cost 0), given the role that fits (2) or deleted (3), and missing turns are inserted without text
(2). Blank and repeated rows must be deleted; a truncated row that stays costs 1 more. Among the cheapest edits, those
whose initials come first in ASCII order are taken.

Going backward, the costs to finish from each of the four places in the pattern form a vector. Less its least cost, it
takes few values, so a table gives the next vector for every block of `BLOCK` rows at once. To find the edits, a block is
expanded backward row by row, and the edits are then read off forward.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.texts import saved

BLOCK = 4
BLANKS = " \t\n\v\f\r"
# Places in the pattern: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
FILL = (2, 2, 3, 2)  # the place after the turn that is missing here
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
AT_END = (0, 4, 2, 0)  # cost of the turns that are missing at the end
KINDS = [(role, cut) for role in KEPT for cut in (0, 1)] + [None]  # what a row is to the edits; None: must be deleted
GONE = len(KINDS) - 1


def _row_costs(kind: tuple[str, int] | None, after: tuple[int, ...], place: int) -> dict[str, tuple[int, int]]:
    """Cost to finish and next place for each edit of a row, given the costs after it; "I" comes before the row."""
    costs = {"D": (3 + after[place], place)}
    if kind:
        role, cut = kind
        costs["R"] = (2 + cut + after[FILL[place]], FILL[place])
        if place in KEPT[role]:
            costs["K"] = (cut + after[KEPT[role][place]], KEPT[role][place])
    return costs


def _row_step(kind: tuple[str, int] | None, after: tuple[int, ...]) -> tuple[list[int], list[tuple[str, int]]]:
    """Costs to finish before a row from each place, and the edits up to that row with the place they lead to."""
    plain = [min(c for c, _ in _row_costs(kind, after, p).values()) for p in range(4)]
    costs = list(plain)
    for _ in range(3):  # a turn may be inserted at each place
        costs = [min(costs[p], 2 + costs[FILL[p]]) for p in range(4)]
    edits = []
    for place in range(4):
        made = ""
        while not made or made[-1] == "I":
            options = _row_costs(kind, after, place) | {"I": (2 + costs[FILL[place]], FILL[place])}
            edit = min(e for e, (cost, _) in options.items() if cost == costs[place])
            made, place = made + edit, options[edit][1]
        edits.append((made, place))
    return costs, edits


@dataclass
class Tables:
    """What rows and blocks of `BLOCK` rows do to each normalised cost vector after them. Vector 0 is the one at the end."""

    step: np.ndarray  # vector after, kind of row -> vector before
    place: np.ndarray  # vector after, kind of row, place before -> place after
    edits: list  # vector after, kind of row, place before -> edits
    block_step: np.ndarray  # the same for blocks
    block_place: np.ndarray


@functools.cache
def tables() -> Tables:
    vectors, step, edits = [AT_END], [], []
    for vector in vectors:  # grows while new vectors are found
        rows = [_row_step(kind, vector) for kind in KINDS]
        normal = [tuple(c - min(costs) for c in costs) for costs, _ in rows]
        vectors += dict.fromkeys(v for v in normal if v not in vectors)
        step.append([vectors.index(v) for v in normal])
        edits.append([e for _, e in rows])
    one = np.array(step)
    place = np.array([[[to for _, to in e] for e in row] for row in edits])
    steps, places = one, place
    for _ in range(BLOCK - 1):  # put another row before the block
        places = np.take_along_axis(places[:, :, None], place[steps], 3).transpose(0, 2, 1, 3).reshape(len(one), -1, 4)
        steps = one[steps].transpose(0, 2, 1).reshape(len(one), -1)
    return Tables(one, place, [[[e for e, _ in row] for row in kinds] for kinds in edits], steps, places)


def _blocks(kinds: list[int]) -> tuple[list[int], list[int]]:
    """The leading rows that fill no block, and the numbers of the blocks after them."""
    lead = len(kinds) % BLOCK
    numbers = np.array(kinds[lead:], np.int64).reshape(-1, BLOCK) @ len(KINDS) ** np.arange(BLOCK - 1, -1, -1)
    return kinds[:lead], numbers.tolist()


def passage(kinds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """What a run of rows does to every cost vector after it, and to every place before it under each of those."""
    t = tables()
    lead, blocks = _blocks(kinds)
    vector, after = np.arange(len(t.step)), []
    for step, numbers in ((t.block_step, blocks), (t.step, lead)):
        for number in reversed(numbers):
            after.append(vector)
            vector = step[vector, number]
    place = np.tile(np.arange(4), (len(vector), 1))
    for places, numbers in ((t.place, lead), (t.block_place, blocks)):
        for number in numbers:
            place = places[after.pop()[:, None], number, place]
    return vector, place


def cheapest_edits(kinds: list[int], vector: int = 0, place: int = 0) -> tuple[list[str], int]:
    """Edits up to each row, given the cost vector after the rows and the place before them; and the place after them."""
    t = tables()
    lead, blocks = _blocks(kinds)
    ends = []
    for number in reversed(blocks):
        ends.append(vector)
        vector = int(t.block_step[vector, number])
    made: list[str] = []
    for start in range(len(lead) - (BLOCK if lead else 0), len(kinds), BLOCK):
        rows = kinds[max(start, 0):start + BLOCK]
        vector = vector if start < 0 else ends.pop()
        after = []
        for kind in reversed(rows):
            after.append(vector)
            vector = int(t.step[vector, kind])
        for kind in rows:
            vector = after.pop()
            made.append(t.edits[vector][kind][place])
            place = int(t.place[vector, kind, place])
    return made, place


def faults(roles: list[str], texts: list[str], earlier: Iterable[str] = ()) -> list[str]:
    """The first fault of each row: "blank", "duplicate", "truncated" or "". `earlier` has digests of rows before these."""
    seen, found = set(earlier), []
    for role, text in zip(roles, texts):
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), usedforsecurity=False).hexdigest()
        last = text.rstrip(BLANKS)[-1:]
        found.append("blank" if not last else "duplicate" if digest in seen else "" if last in ".!?" else "truncated")
        seen.add(digest)
    return found


def row_kinds(roles: list[str], found: list[str]) -> list[int]:
    return [GONE if fault in ("blank", "duplicate") else
            KINDS.index((role[:1] if role[:1] in ("s", "u", "a") else "", int(fault == "truncated"))) for role, fault in zip(roles, found)]


def edited(roles: list[str], texts: list[str], edits: list[str], place: int) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits, which may go on after the last row."""
    new_roles, new_texts = [], []
    for role, text, own in itertools.zip_longest(roles, texts, edits, fillvalue=""):
        for edit in own.replace("D", ""):
            place = KEPT[role[:1]][place] if edit == "K" else FILL[place]
            new_roles.append(role if edit == "K" else "user" if place == 2 else "assistant")
            new_texts.append("" if edit == "I" else text)
    return new_roles, new_texts


def _pieces(rows: DataFrame) -> DataFrame:
    """Each conversation's rows in order, as arrays: (conv_id, piece, turns, roles, texts).

    Rows are sorted over all partitions, so that a long conversation lies in several of them. A piece is what an Arrow
    batch has of a conversation; pieces are numbered in order.
    """
    plain = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = (plain.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_pylist()
            starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
            cuts = pa.array([*starts, len(ids)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(starts, pa.int64())), pa.array(range(number, number + len(starts)), pa.int64()),
                 *(pa.ListArray.from_arrays(cuts, batch.column(i)) for i in (1, 2, 3))],
                names=["conv_id", "piece", "turns", "roles", "texts"])
            number += len(starts)

    kind = plain.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, piece long, turns array<long>, roles array<string>, texts array<string>")


def _joints(spark: SparkSession, parted: DataFrame) -> DataFrame:
    """(piece, earlier, vector, place, last): what must be known of the other pieces of a conversation to repair each piece.

    A piece sums up what it does to each cost vector and place; only these small tables are gathered by conversation.
    """
    row = F.transform(F.arrays_zip("roles", "texts"), lambda r: F.md5(F.concat(
        F.length(r["roles"]).cast("string"), F.lit(":"), r["roles"], r["texts"])))
    digests = parted.select("conv_id", "piece", F.explode(F.array_distinct(row)).alias("digest"))
    first = F.min("piece").over(Window.partitionBy("conv_id", "digest"))
    earlier = (digests.withColumn("first", first).where("piece > first").groupBy("piece")
               .agg(F.collect_list("digest").alias("earlier")))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [passage(row_kinds(r["roles"], faults(r["roles"], r["texts"], r["earlier"] or ())))
                    for r in batch.select(["roles", "texts", "earlier"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("piece"), batch.column("earlier"),
                 *(pa.array([m[i].astype(np.uint8).tobytes() for m in made], pa.binary()) for i in (0, 1))],
                names=["conv_id", "piece", "earlier", "vectors", "places"])

    kind = parted.schema["conv_id"].dataType.simpleString()
    summed = saved(spark, parted.join(earlier, "piece", "left").select("conv_id", "piece", "roles", "texts", "earlier").mapInArrow(
        passages, f"conv_id {kind}, piece long, earlier array<string>, vectors binary, places binary"), "passages")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for pieces in batch.column("pieces").to_pylist():
                vector, ends = 0, []
                for p in reversed(pieces):
                    ends.append(vector)
                    vector = p["vectors"][vector]
                place = 0
                for p in pieces:
                    vector = ends.pop()
                    out.append((p["piece"], vector, place, not ends))
                    place = p["places"][4 * vector + place]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.bool_()))],
                                             names=["piece", "vector", "place", "last"])

    gathered = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "vectors", "places"))).alias("pieces"))
    found = gathered.select("pieces").mapInArrow(join, "piece long, vector int, place int, last boolean")
    return found.join(summed.select("piece", "earlier"), "piece")


COUNTS = ("blank", "duplicate", "truncated", "illegal", "n_turns")


def _repaired(pieces: DataFrame) -> DataFrame:
    """Pieces with their edits, repaired roles and texts, and what a report needs of the rows as they were."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {f.name: [] for f in schema}
            for r in batch.to_pylist():
                found = faults(r["roles"], r["texts"], r["earlier"] or ())
                edits, place = cheapest_edits(row_kinds(r["roles"], found), r["vector"], r["place"])
                if r["last"]:
                    edits.append("I" * (AT_END[place] // 2))
                roles, texts = edited(r["roles"], r["texts"], edits, r["place"])
                initials = [role[:1] for role in r["roles"]]
                turns = [t for t in r["turns"] if t is not None]
                paid = sum(f == "truncated" and e[-1] != "D" for f, e in zip(found, edits))
                made = "".join(edits)
                row = {"conv_id": r["conv_id"], "piece": r["piece"], "edits": made, "roles": roles, "texts": texts,
                       "cost": paid + 3 * made.count("D") + 2 * (made.count("R") + made.count("I")),
                       "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
                       "ends": [initials[0], initials[-1]], "turns": turns[:1] + turns[-1:], "n_turns": len(set(turns)),
                       **{f: found.count(f) for f in ("blank", "duplicate", "truncated")}}
                for name, value in row.items():
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema)

    texts = pa.list_(pa.string())
    kind = pieces.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", to_arrow_type(pieces.schema["conv_id"].dataType)), ("piece", pa.int64()), ("edits", pa.string()),
                        ("roles", texts), ("texts", texts), ("ends", texts), ("turns", pa.list_(pa.int64())), ("cost", pa.int64()),
                        *((c, pa.int64()) for c in COUNTS)])
    return pieces.select("conv_id", "piece", "turns", "roles", "texts", "earlier", "vector", "place", "last").mapInArrow(
        run, f"conv_id {kind}, piece long, edits string, roles array<string>, texts array<string>, ends array<string>, "
             f"turns array<long>, cost long, {', '.join(f'{c} long' for c in COUNTS)}")


def _both(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired pieces of the conversations in one piece, and of those in several."""
    pieces = saved(spark, _pieces(rows), "conversations")
    count = F.count(F.lit(1)).over(Window.partitionBy("conv_id"))
    several = saved(spark, pieces.select("piece", count.alias("n")).where("n > 1").select("piece"), "long-conversations")
    single = pieces.join(several, "piece", "left_anti").selectExpr(
        "*", "CAST(NULL AS array<string>) AS earlier", "0 AS vector", "0 AS place", "true AS last")
    parted = pieces.join(several, "piece", "left_semi")
    return _repaired(single), _repaired(parted.join(saved(spark, _joints(spark, parted), "joints"), "piece"))


def repair(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Repaired turns (conv_id, position, role, text) of conversations (conv_id, turn, role, text), see `report`.

    Positions rise along a conversation; they have gaps.
    """
    single, parted = _both(spark, rows)
    return single.union(parted).select(
        "conv_id", "piece", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "row")).select(
        "conv_id", F.struct("piece", "at").alias("position"), F.col("row.roles").alias("role"), F.col("row.texts").alias("text"))


def _summed(pieces: DataFrame) -> DataFrame:
    """One row per conversation from its pieces, which follow each other in order; texts are hashed as they pass."""
    def finish(conv: dict) -> dict:
        turns = conv["turns"]
        return {**conv, "gaps": turns[-1] - turns[0] + 1 - conv["n_turns"] if turns else 0, "audit": "".join(conv["edits"]),
                "repaired_sha256": conv["hash"].hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in itertools.chain(batches, [None]):
            done = []
            for r in batch.to_pylist() if batch is not None else [None]:
                if conv is not None and (r is None or r["conv_id"] != conv["conv_id"]):
                    done.append(finish(conv))
                    conv = None
                if r is None:
                    break
                lines = "\n".join(f"{role}:{text}" for role, text in zip(r["roles"], r["texts"]))
                if conv is None:
                    conv = {**r, "edits": [r["edits"]], "hash": hashlib.sha256(), "begun": False}
                else:
                    conv["illegal"] += r["illegal"] + (conv["ends"][1] + r["ends"][0] not in ("su", "ua", "au"))
                    conv["n_turns"] += r["n_turns"] - (conv["turns"][-1:] == r["turns"][:1] != [])
                    conv["edits"].append(r["edits"])
                    for name in ("cost", "blank", "duplicate", "truncated"):
                        conv[name] += r[name]
                    conv["turns"] = (conv["turns"] or r["turns"])[:1] + (r["turns"] or conv["turns"])[-1:]
                    conv["ends"] = r["ends"]
                if r["roles"]:
                    conv["hash"].update((("\n" if conv["begun"] else "") + lines).encode("utf-8", "surrogatepass"))
                    conv["begun"] = True
            yield pa.RecordBatch.from_arrays([pa.array([d[f.name] for d in done], f.type) for f in schema], schema=schema)

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", to_arrow_type(pieces.schema["conv_id"].dataType)), *((n, pa.int64()) for n in numbers),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return pieces.mapInArrow(run, f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}, "
                                  f"{', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string")


def report(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Faults and repairs of each conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

    Rows (conv_id, turn, role, text) are ordered by turn, NULL first, then role and text. A NULL role or text is one space;
    rows without conv_id form one conversation. A row's first fault counts: blank (no text but white space), duplicate (role
    and text seen earlier) or truncated (the text ends without . ! or ?). `gaps` counts missing turn numbers, `illegal`
    neighbours whose roles don't follow each other. `audit` has the edits' initials in order, `cost` what they cost,
    `repaired_sha256` the digest of the repaired role:text lines.

    A conversation may be longer than a task can hold: its pieces are repaired apart. Only its digest needs them in order,
    and takes them one at a time.
    """
    single, parted = _both(spark, rows)
    return _summed(single).union(_summed(parted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")))
