"""Word statistics over book lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import spelling, text
from tessera.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines", *cols)


def word_counts_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies under the ASCII word rule, most frequent first."""
    counts = text.word_counts(_lines(spark, tables_dir, "value"), rule="ascii")
    return counts.orderBy(F.desc("n"), F.asc("word"))


def word_counts_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies under the Unicode word rule, rarest first."""
    counts = text.word_counts(_lines(spark, tables_dir, "value"), rule="unicode")
    return counts.orderBy(F.asc("n"), F.asc("word"))


def word_counts_ascii_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode word counts shown with non-ASCII characters removed, rarest first."""
    counts = text.word_counts(_lines(spark, tables_dir, "value"), rule="unicode")
    return text.ascii_stripped(counts).orderBy(F.asc("n"), F.asc("word"))


def top_words_ascii(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words under the ASCII rule."""
    counts = text.word_counts(_lines(spark, tables_dir, "value"), rule="ascii")
    return text.top_words(counts, k)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Unicode word occurrence with its book, line and 1-based position."""
    lines = _lines(spark, tables_dir, "book_id", "line_no", "value")
    return text.tokenize(lines, rule="unicode", keep=["book_id", "line_no"],
                         position_col="position")


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct Unicode words per book."""
    lines = _lines(spark, tables_dir, "book_id", "value")
    return text.distinct_words_approx(lines, "book_id")


def book_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent Unicode words of each book."""
    counts = text.word_counts(_lines(spark, tables_dir, "book_id", "value"), rule="unicode",
                              by=["book_id"])
    return text.top_words_per_group(counts, "book_id", k)


_ASCII_TOKENS = """
SELECT lower(w) AS word
FROM (SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS w FROM book_lines)
WHERE w <> ''
"""

WORD_COUNTS_ASCII_SQL = f"""
SELECT word, count(*) AS n FROM ({_ASCII_TOKENS}) GROUP BY word ORDER BY n DESC, word
"""

_UNICODE_TOKENS = """
SELECT book_id, line_no, w AS word
FROM (SELECT book_id, line_no,
             unnest(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}_]+')) AS w
      FROM book_lines)
WHERE w <> ''
"""

WORD_COUNTS_UNICODE_SQL = f"""
SELECT word, count(*) AS n FROM ({_UNICODE_TOKENS}) GROUP BY word ORDER BY n, word
"""

WORD_COUNTS_ASCII_STRIPPED_SQL = f"""
SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS ascii_word, count(*) AS n
FROM ({_UNICODE_TOKENS}) GROUP BY word
HAVING regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') <> ''
ORDER BY n, word
"""

TOP_WORDS_ASCII_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ({_ASCII_TOKENS}) GROUP BY word)
ORDER BY n DESC, word LIMIT 10
"""

LINE_TOKENS_SQL = """
SELECT book_id, line_no, CAST(i AS INT) AS position, ws[i] AS word FROM (
  SELECT book_id, line_no, ws, unnest(range(1, len(ws) + 1)) AS i FROM (
    SELECT book_id, line_no,
           list_filter(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}_]+'),
                       lambda x: x <> '') AS ws
    FROM book_lines))
"""

BOOK_TOP_WORDS_SQL = f"""
SELECT book_id, CAST(rank AS INT) AS rank, word, n FROM (
  SELECT book_id, word, n,
         row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank
  FROM (SELECT book_id, word, count(*) AS n FROM ({_UNICODE_TOKENS}) GROUP BY book_id, word))
WHERE rank <= 10
"""


def book_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which books each word occurs, how often, and how strongly it marks them."""
    return text.search_index(_lines(spark, tables_dir, "book_id", "value"), "book_id")


BOOK_SEARCH_INDEX_SQL = f"""
WITH c AS (SELECT word, book_id, count(*) AS n FROM ({_UNICODE_TOKENS}) GROUP BY word, book_id),
d AS (SELECT word, count(*) AS d FROM c GROUP BY word),
t AS (SELECT count(DISTINCT book_id) AS total FROM book_lines)
SELECT c.word, c.book_id, c.n, c.n * ln((t.total + 1) / (d.d + 1)) AS weight FROM c JOIN d ON d.word = c.word, t
"""


def book_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all books that look like misspellings of much more common words, with the likely correction."""
    return spelling.spelling_suggestions(text.word_counts(_lines(spark, tables_dir, "value"), rule="unicode"))
