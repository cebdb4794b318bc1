"""Looking at and moving files through Spark's own file systems.

A path without a scheme belongs to the cluster's default file system, exactly as
when Spark reads or writes it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(path: str, spark: SparkSession | None = None):
    spark = spark or SparkSession.active()
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(path: str) -> bool:
    """Whether a file or folder exists."""
    fs, target = _at(path)
    return fs.exists(target)


def file_states(path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of a file, or of every file in a folder."""
    fs, target = _at(path)
    if not fs.exists(target):
        return []
    found, files = [], fs.listFiles(target, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def move(source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist."""
    fs, old = _at(source)
    if not fs.rename(old, _at(target)[1]):
        raise RuntimeError(f"could not move {source} to {target}")


def delete(path: str, spark: SparkSession | None = None) -> None:
    """Delete a file or folder that the caller made in this run."""
    fs, target = _at(path, spark)
    fs.delete(target, True)
