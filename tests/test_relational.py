from pyspark.sql import functions as F

from tessera.operators import relational


def _counts(spark):
    return spark.createDataFrame([(5, 10), (3, 10), (9, 7), (1, 2), (2, 10)], "id long, n long")


def test_top_k_breaks_ties_by_key(spark):
    rows = relational.top_k(_counts(spark), [F.desc("n"), F.asc("id")], 3).collect()
    assert [(r["rank"], r.id) for r in rows] == [(1, 2), (2, 3), (3, 5)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 5), ("a", 3, 5), ("b", 4, 1)],
                               "g string, id long, n long")
    rows = relational.top_k_per_group(df, ["g"], [F.desc("n"), F.asc("id")], 2).orderBy(
        "g", "rank").collect()
    assert [(r.g, r["rank"], r.id) for r in rows] == [("a", 1, 2), ("a", 2, 3), ("b", 1, 4)]


def test_attach_by_key_keeps_unmatched_rows(spark):
    names = spark.createDataFrame([(5, "five"), (9, "nine")], "id long, name string")
    got = sorted(tuple(r) for r in relational.attach_by_key(_counts(spark), names, "id").select("id", "name").collect())
    assert got == [(1, None), (2, None), (3, None), (5, "five"), (9, "nine")]


def test_attach_to_few_keeps_all_rows(spark):
    names = spark.createDataFrame([(5, "five"), (77, "other")], "id long, name string")
    found = relational.attach_to_few(_counts(spark), names, "id")
    assert found.count() == 5 and found.where("name = 'five'").count() == 1


def test_histogram_orders_null_first(spark):
    df = spark.createDataFrame([(10,), (2,), (None,), (2,)], "rating int")
    rows = [tuple(r) for r in relational.value_histogram(df, "rating").collect()]
    assert rows == [(None, 1), (2, 2), (10, 1)]


def test_rows_at_extreme_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 1), (4, 1)], "id long, degree long")
    low = sorted(r.id for r in relational.rows_at_extreme(df, "degree", "min").collect())
    high = sorted(r.id for r in relational.rows_at_extreme(df, "degree", "max").collect())
    assert (low, high) == ([3, 4], [1, 2])
