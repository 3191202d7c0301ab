"""Access to the folder of Parquet tables the named jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table `name` from `tables_dir`, keeping only `columns` when given.

    Selecting early is not needed for pruning (Catalyst prunes anyway) but documents which
    columns a job depends on.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
