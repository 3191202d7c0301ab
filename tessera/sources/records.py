"""Turn raw text lines into typed rows, by field position.

Every field is converted with try_cast, so an empty or malformed field becomes NULL; a bad
field never fails the job or drops its row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_records(lines: DataFrame,
                  fields: Sequence[tuple[str, str]] | Mapping[str, tuple[int, str]],
                  sep: str = ",", text_col: str = "value") -> DataFrame:
    """Split each line on the literal `sep` and pick typed fields by position.

    `fields` is either a sequence of (name, type) for fields 0, 1, 2, ... or a mapping
    name -> (0-based index, type) that may skip or reorder fields. Missing fields are NULL;
    an empty field is NULL for every type.
    """
    if isinstance(fields, Mapping):
        picks = [(name, idx, typ) for name, (idx, typ) in fields.items()]
    else:
        picks = [(name, idx, typ) for idx, (name, typ) in enumerate(fields)]
    pattern = "\\Q" + sep + "\\E"
    parts = F.split(F.col(text_col), pattern)
    cols = []
    for name, i, typ in picks:
        raw = F.get(parts, i)
        raw = F.when(raw != "", raw)
        cols.append((raw if typ == "string" else raw.try_cast(typ)).alias(name))
    return lines.select(*cols)


def parse_labeled_points(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """'label,x' lines to (label double, x double)."""
    return parse_records(lines, [("label", "double"), ("x", "double")], ",", text_col)
