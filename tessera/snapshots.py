"""Tables kept as numbered snapshots: a folder with one complete copy per subfolder 'version=<n>'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _newest(spark: SparkSession, path: str, file: str) -> int | None:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*{file}")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
    names = [f.getPath().toString().removesuffix(file) for f in found]
    return max((int(n.rsplit("=", 1)[1]) for n in names), default=None)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest snapshot whose write has finished, or None.

    Spark marks a finished write with a _SUCCESS file, so only file names are read.
    """
    return _newest(spark, path, "/_SUCCESS")


def next_version(spark: SparkSession, path: str) -> int:
    """A number above those of all snapshots, finished or not."""
    newest = _newest(spark, path, "")
    return 0 if newest is None else newest + 1


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def read_newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished snapshot, or None if there is none yet."""
    version = newest_version(spark, path)
    return None if version is None else spark.read.parquet(version_path(path, version))
