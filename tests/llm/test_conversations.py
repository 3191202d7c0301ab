"""Conversation repair against a search over all edits, on made-up rows."""

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows, faults):
    """(cost, edits, repaired rows) by the least cost and then the least edits, over single edits from the start."""
    queue, done = [(0, "", 0, "", ())], {}
    while queue:
        cost, edits, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, out
        place = (i, roles[-1:] if roles != "s" else "s")
        if done.setdefault(place, (cost, edits)) != (cost, edits):
            continue
        fits = "user" if roles[-1:] != "u" else "assistant"
        heapq.heappush(queue, (cost + 2, edits + "I", i, roles + fits[0], (*out, (fits, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, roles, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, roles + fits[0], (*out, (fits, text))))
                after = roles + (role[:1] or "-")
                if re.fullmatch(r"s?(ua)*u?", after):
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, after, (*out, (role, text))))


def expected(rows):
    """The report on one conversation's (turn, role, text) rows, in order."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    cost, edits, out = cheapest([r[1:] for r in rows], faults)
    turns = [t for t, *_ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, edits, digest)


def invented(draw, n):
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "s"]
    texts = ["Yes.", "No!", "Why?", "well", " ", "", None, "é. \n"]
    return [(draw.choice([None, *range(n)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Text {draw.random()}.")
            for _ in range(n)]


@pytest.mark.parametrize("batch", [10_000, 3])  # with small batches, conversations lie in many pieces
def test_repairs_equal_a_search(spark, batch):
    draw = random.Random(batch)
    found = {i: invented(draw, 1 + i % 23) for i in range(150)} | {None: invented(draw, 9), 500: invented(draw, 120)}
    rows = [(i, *row, "extra") for i, own in found.items() for row in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(6)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r.conv_id: tuple(r)[1:] for r in conversations.report(spark, table).collect()}
        turns = conversations.repair(spark, table).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: expected(own) for i, own in found.items()}
    for i, own in got.items():
        lines = "\n".join(f"{r.role}:{r.text}" for r in turns if r.conv_id == i)
        assert hashlib.sha256(lines.encode()).hexdigest() == own[-1]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.report(spark, none).count() == 0
