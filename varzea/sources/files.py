"""Small file-system helpers over the Hadoop FileSystem of the session.

Paths may live on any Hadoop-compatible store (HDFS, object stores, local).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which tells readers that its folder is complete."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _fs_path(spark, source)
    if not fs.rename(p, _fs_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
