import pytest

from tessera.plans import books
from tests.oracle import assert_matches

CASES = [
    (books.word_counts_ascii, books.WORD_COUNTS_ASCII_SQL, True),
    (books.word_counts_unicode, books.WORD_COUNTS_UNICODE_SQL, True),
    (books.word_counts_ascii_stripped, books.WORD_COUNTS_ASCII_STRIPPED_SQL, True),
    (books.top_words_ascii, books.TOP_WORDS_ASCII_SQL, True),
    (books.line_tokens, books.LINE_TOKENS_SQL, False),
    (books.book_top_words, books.BOOK_TOP_WORDS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def _count(spark, lines, rule):
    from tessera.operators.text import word_counts
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return {r.word: r.n for r in word_counts(df, rule=rule).collect()}


def test_unicode_rule(spark):
    assert _count(spark, ["A cat, a café."], "unicode") == {"a": 2, "cat": 1, "café": 1}
    # hyphens, apostrophes, no-break and ideographic spaces all separate; CJK runs are words
    assert _count(spark, ["well-known it's　東京タワー x_1 ..."], "unicode") == {
        "well": 1, "known": 1, "it": 1, "s": 1, "東京タワー": 1, "x_1": 1}
    assert _count(spark, ["", "   ", "***", "…"], "unicode") == {}


def test_ascii_rule(spark):
    assert _count(spark, ["café caf 中 Caf"], "ascii") == {"caf": 3}


def test_ascii_stripped_does_not_regroup(spark):
    from tessera.operators.text import ascii_stripped, word_counts
    df = spark.createDataFrame([("café caf 中",)], "value string")
    rows = sorted(tuple(r) for r in ascii_stripped(word_counts(df)).collect())
    assert rows == [("caf", "caf", 1), ("café", "caf", 1)]


def test_positions(spark):
    from tessera.operators.text import tokenize
    df = spark.createDataFrame([(1, 3, " The cat—sat. "), (1, 4, "")],
                               "book_id long, line_no int, value string")
    rows = [tuple(r) for r in tokenize(df, keep=["book_id", "line_no"],
                                       position_col="position").collect()]
    assert rows == [(1, 3, 1, "the"), (1, 3, 2, "cat"), (1, 3, 3, "sat")]


def test_distinct_words_within_error(spark, odd_dir):
    from pyspark.sql import functions as F
    from tessera.operators.text import tokenize
    from tessera.tables import read_table
    approx = {r.book_id: r.distinct_words for r in
              books.distinct_words_approx(spark, odd_dir).collect()}
    lines = read_table(spark, odd_dir, "book_lines")
    exact = {r.book_id: r.d for r in tokenize(lines, keep=["book_id"]).groupBy("book_id")
             .agg(F.countDistinct("word").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)
