"""Readers for delimited text files (CSV, tab-, space- or pipe-separated).

All readers are PERMISSIVE: a field that is empty or does not convert to its declared type
becomes NULL, surplus fields beyond the schema are ignored, and no line fails the job. Leading
and trailing spaces inside fields are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _reader(spark: SparkSession, sep: str, encoding: str, quote: str | None):
    reader = (spark.read.option("sep", sep).option("encoding", encoding)
              .option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if quote is not None:
        # An empty string turns quoting off: a double quote is then an ordinary character.
        # Inside a quoted field, a doubled quote stands for one.
        reader = reader.option("quote", quote).option("escape", quote or "\\")
    return reader


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
                   encoding: str = "UTF-8", quote: str | None = '"',
                   header: bool = False) -> DataFrame:
    """Read delimited files by position against a declared schema.

    Only as many leading fields as the schema names are read; the rest of each line is
    ignored, so a wide file can be read for its first columns.
    """
    return (_reader(spark, sep, encoding, quote).option("header", header)
            .schema(schema).csv(path))


def read_csv_with_header(spark: SparkSession, path: str, types: dict[str, str] | None = None,
                         sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files with a header line, inferring column types from the values.

    Inference costs an extra pass over the files. Columns in `types` have the given type instead (inference
    may, for example, choose int for a 64-bit id); they are read as such, so text such as 00501 stays whole.
    """
    reader = _reader(spark, sep, encoding, '"').option("header", True)
    inferred = reader.option("inferSchema", True).csv(path).schema
    pinned = ", ".join(f"`{f.name}` {(types or {}).get(f.name, f.dataType.simpleString())}" for f in inferred)
    return reader.option("inferSchema", False).schema(pinned).csv(path)
