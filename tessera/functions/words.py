"""Word rules for text jobs.

Two rules are offered because both are in use:

* ASCII rule: a word is a maximal run of [A-Za-z0-9_]; every other character (accented
  letters and CJK included) separates, so 'café' yields 'caf'. Words are lower-cased.
* Unicode rule: the line is lower-cased with Unicode default case mapping, then a word is a
  maximal run of Unicode letters, Unicode digits or underscore. A run of CJK characters is
  one word.

Empty strings are never words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns (Java regular expressions) for the two word rules.
ASCII_SEPARATORS = r"[^A-Za-z0-9_]+"
UNICODE_SEPARATORS = r"[^\p{L}\p{N}_]+"
# Characters outside U+0000..U+007F.
NON_ASCII = r"[^\x00-\x7F]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda w: w != F.lit(""))


def ascii_words(text: Column | str) -> Column:
    """The words of `text` under the ASCII rule, lower-cased, as an array in text order."""
    # Split before lower-casing: a few non-ASCII letters lower-case to ASCII ones.
    return F.transform(_non_empty(F.split(_c(text), ASCII_SEPARATORS)), F.lower)


def unicode_words(text: Column | str) -> Column:
    """The words of `text` under the Unicode rule, as an array in text order."""
    return _non_empty(F.split(F.lower(_c(text)), UNICODE_SEPARATORS))


def words(text: Column | str, rule: str = "unicode") -> Column:
    """Word array of `text` under `rule` ("ascii" or "unicode")."""
    if rule == "ascii":
        return ascii_words(text)
    if rule == "unicode":
        return unicode_words(text)
    raise ValueError(f"unknown word rule {rule!r}")


def strip_non_ascii(word: Column | str) -> Column:
    """`word` with every character outside U+0000..U+007F removed."""
    return F.regexp_replace(_c(word), NON_ASCII, "")
