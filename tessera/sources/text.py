"""Plain-text readers: one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per '\\n'-terminated line of the files under `path`, as column `value`.

    Empty lines read as empty strings; spaces, tabs and no-break spaces are kept.
    """
    return spark.read.option("lineSep", "\n").text(path)


def _decoded(part: Column) -> Column:
    return F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def read_keyed_text(spark: SparkSession, folder: str, key: str,
                    key_type: str = "bigint") -> DataFrame:
    """Lines of every file under `folder`, each tagged with the key its file is named by.

    The key is taken from a '<key>=<v>' folder in the path (as written by partitionBy), or
    else from a file named '<v>' or '<v>.<ext>'. Files are read in parallel; nothing is
    gathered per file.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
             .text(folder).select("value", F.col("_metadata.file_path").alias("_path")))
    from_folder = F.regexp_extract("_path", rf"/{key}=([^/]+)/[^/]*$", 1)
    from_name = F.regexp_extract("_path", r"/([^/.]+)(\.[^/]*)?$", 1)
    # Paths are percent-encoded, and partitionBy encodes its values once more. A plus sign stands for itself.
    raw = F.when(from_folder != "", _decoded(_decoded(from_folder))).otherwise(_decoded(from_name))
    return lines.select(raw.try_cast(key_type).alias(key), "value")
