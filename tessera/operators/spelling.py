"""Likely misspellings: rare words one edit away from much more common ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word matches another one by a key that both have: the same word with one character masked if a character is
# replaced, or the shorter word itself if one is left out.
_AT = "transform(sequence(1, char_length(word)), i -> struct('{kind}' AS kind, concat(substr(word, 1, i - 1), '{mask}', substr(word, i + 1)) AS word))"
_MASKED = _AT.format(kind="replaced", mask="\\0")
_SHORTER = _AT.format(kind="{kind}", mask="")
_WHOLE = "array(struct('{kind}' AS kind, word AS word))"


def spelling_suggestions(counts: DataFrame, times: int = 10, shortest: int = 4) -> DataFrame:
    """(word, n, suggestion, suggestion_n): words with a word one edit away that occurs `times` as often or more.

    `counts` has each word once with its count `n`. An edit inserts, leaves out or replaces one character. The most
    common candidate is suggested, ties by code points. Words of fewer than `shortest` characters take no part.

    Words are matched by keys, a few for each character, and only the most common word of a key can be suggested by it.
    So no two words are compared with each other, and the work grows with the length of all words.
    """
    words = counts.where(F.char_length("word") >= shortest).select("word", "n")

    def keyed(longer: str, shorter: str) -> DataFrame:
        keys = f"array_distinct(concat({_MASKED}, {_SHORTER.format(kind=longer)}, {_WHOLE.format(kind=shorter)}))"
        return words.select("word", "n", F.explode(F.expr(keys)).alias("key"))

    best = keyed("too short", "too long").groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("less"), "word")).alias("best"))
    found = keyed("too long", "too short").join(best, "key").where(-F.col("best.less") >= times * F.col("n"))
    return found.groupBy("word", "n").agg(F.min("best").alias("best")).select(
        "word", "n", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_n"))
