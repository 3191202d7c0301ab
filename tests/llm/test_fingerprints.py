"""Fingerprints against exact similarities of word counts, on made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import fingerprints


def test_collisions_follow_the_weighted_similarity(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    base = [draw.choice(words[:n]) for n in (5, 10, 20, 40) for _ in range(40)]
    texts = [" ".join(base[:160 - 8 * i] + [f"x{draw.randrange(9)}" for _ in range(12 * i)]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    made = fingerprints.fingerprints(docs, ["id"], samples=4096)
    first = made.where("id = 0").select(F.col("fingerprint").alias("first"))
    got = {r.id: r.near for r in made.join(first).select(
        "id", fingerprints.likeness(F.col("first"), F.col("fingerprint")).alias("near")).collect()}
    one = Counter(texts[0].split())
    exact = [sum((one & other).values()) / sum((one | other).values()) for other in map(Counter, map(str.split, texts))]
    errors = [abs(got[i] - e) for i, e in enumerate(exact)]
    assert max(errors) < 0.03 and sum(errors) / 20 < 0.012, (got, exact)


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "A b", "a  B", "b a", "word " * 50_000, "word " * 50_000, "é"]
    rows = [(i % 7 or None, t, "s", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, n int")
    got = {r.n: r for r in fingerprints.fingerprints(docs, ["doc_id", "n", "term"], samples=16).collect()}
    prints = [got[i].fingerprint for i in range(len(texts))]
    assert prints[0] == prints[1] == prints[2] and prints[3] == prints[4] == prints[5] and prints[6] == prints[7]
    assert all(len(p) == 16 * fingerprints.DIGITS for p in prints) and got[3].doc_id == 3 and got[0].term == "s"
    pair = spark.createDataFrame([(prints[0], prints[1]), (prints[0], prints[3])], "a string, b string")
    assert [r.near for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()] == [1, 0]
    repeated = spark.createDataFrame([(1, "a b")] * 3, "doc_id long, text string")
    assert fingerprints.fingerprints(repeated, ["doc_id"]).groupBy("fingerprint").count().first()["count"] == 3
    assert fingerprints.fingerprints(docs.where("false"), ["doc_id"]).count() == 0


def test_words_are_counted_inside_their_row(spark):
    docs = spark.createDataFrame([(0, None), (1, " b  a b\tc B "), (2, "a " * 300 + "é b")], "id long, text string")
    made = fingerprints.fingerprints(docs, ["id"], samples=8)
    assert {r.id: r.fingerprint for r in made.collect()} == {
        0: "5e2ea84f0b1246f3090d70f179a0f078", 1: "ec4f070a3caa963e691c8f32101c560d", 2: "83b1d248baaae128dc515a4b13476a39"}
    # A count grouped by word would hold the words of all texts of a task at once.
    assert "count(1)" not in made._jdf.queryExecution().executedPlan().toString()
