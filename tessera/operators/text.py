"""Word tokens and frequencies over lines of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.words import strip_non_ascii, words
from tessera.operators.relational import top_k, top_k_per_group


def tokenize(lines: DataFrame, text_col: str = "value", rule: str = "unicode",
             keep: Sequence[str] = (), position_col: str | None = None,
             word_col: str = "word") -> DataFrame:
    """One row per word occurrence, carrying the `keep` columns of its line.

    With `position_col`, adds the word's 1-based place among the words of its line. Splitting
    and exploding are generated code inside the scan stage; nothing shuffles.
    """
    arr = words(F.col(text_col), rule)
    if position_col:
        return lines.select(*keep, F.posexplode(arr).alias(position_col, word_col)).withColumn(
            position_col, (F.col(position_col) + 1).cast("int"))
    return lines.select(*keep, F.explode(arr).alias(word_col))


def word_counts(lines: DataFrame, text_col: str = "value", rule: str = "unicode",
                by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct word (per `by` group when given) as column `n`.

    Counting is partial per partition before the shuffle on the word, so a very common word
    costs one row per partition in the exchange.
    """
    toks = tokenize(lines, text_col, rule, keep=by)
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def ascii_stripped(counts: DataFrame) -> DataFrame:
    """Word counts shown with non-ASCII characters removed; words left empty are dropped.

    Words are not regrouped: 'café' and 'caf' remain two rows that both show 'caf'.
    """
    return (counts.withColumn("ascii_word", strip_non_ascii("word"))
            .where(F.col("ascii_word") != "")
            .select("word", "ascii_word", "n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words, ties by word, ranked 1..k."""
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def top_words_per_group(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each group, ties by word, ranked 1..k in the group."""
    return (top_k_per_group(counts, [group], [F.desc("n"), F.asc("word")], k)
            .select(group, "rank", "word", "n"))


def distinct_words_approx(lines: DataFrame, group: str, text_col: str = "value",
                          rule: str = "unicode", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct words per group (HyperLogLog++ sketches merged per group)."""
    toks = tokenize(lines, text_col, rule, keep=[group])
    return toks.groupBy(group).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def search_index(lines: DataFrame, document: str, text_col: str = "value", rule: str = "unicode") -> DataFrame:
    """How often each word occurs in each document, and how strongly it marks it: (word, document, n, weight).

    weight = n ln((D + 1) / (d + 1)) for D documents, d of which hold the word, so a word in all of them has weight 0.
    Documents without words count in D.
    """
    total = lines.select(F.count_distinct(document)).first()[0]
    counts = word_counts(lines, text_col, rule, by=[document])
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    return counts.join(spread, "word").select(
        "word", document, "n", (F.col("n") * F.ln(F.lit(total + 1.0) / (F.col("d") + 1))).alias("weight"))
