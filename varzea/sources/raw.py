"""Readers for the raw exports.

Raw tables come either as columnar files (one ``<name>.parquet`` per table in a
data folder) or as the original comma-separated ISO-8859-1 text files. Either
way every column is a nullable string; typing happens in the cleaning jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from varzea import schema
from varzea.sources import files

# Stored bytes whose rows one task takes when a table is spread; as text they take about ten times as much.
BYTES_PER_TASK = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None, stored_bytes: int = 0) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when the scan yields fewer splits.

    A small export written as one row group is scanned by a single task; the
    CPU-heavy text parsing that follows then runs on one core. Inputs that scan
    in enough splits are returned unchanged. A large one in few splits is spread
    over more tasks, so that what each of them reads does not grow with it.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(max(target, math.ceil(stored_bytes / BYTES_PER_TASK)))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    encoding: str = "ISO-8859-1",
    **options: str,
) -> DataFrame:
    """Read a raw export as text: header row, no type inference, every column a string.

    Do not pass a schema here: the CSV reader binds a schema by position and the
    column order of the exports is not fixed. Callers may override any reader
    option (quote, escape, multiLine, ...).
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    reader = reader.option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


@dataclass(frozen=True)
class RawInputs:
    """The six raw inputs of the cleaning jobs."""

    scouts: DataFrame
    clubs: DataFrame
    rosters: dict[int, DataFrame]

    def tables(self) -> dict[str, DataFrame]:
        """Raw tables by their stored names."""
        named = {schema.SCOUTS_TABLE: self.scouts, schema.CLUBS_TABLE: self.clubs}
        for year, df in self.rosters.items():
            named[schema.ROSTER_TABLES[year]] = df
        return named


def read_raw_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read scouts, clubs and the yearly rosters from a data folder.

    Each yearly roster is read on its own: one scan over all roster files would
    apply one file's header to every file.
    """
    scouts_bytes = files.stored_bytes(spark, f"{data_dir.rstrip('/')}/{schema.SCOUTS_TABLE}.parquet")
    return RawInputs(
        scouts=spread(read_table(spark, data_dir, schema.SCOUTS_TABLE), stored_bytes=scouts_bytes),
        clubs=read_table(spark, data_dir, schema.CLUBS_TABLE),
        rosters={year: read_table(spark, data_dir, name) for year, name in schema.ROSTER_TABLES.items()},
    )


def read_csv_inputs(spark: SparkSession, scouts_path: str, clubs_path: str, roster_paths: dict[int, str], **options: str) -> RawInputs:
    """Read the six raw inputs from the original comma-separated exports.

    Dots in headers become underscores, as in the stored tables.
    """

    def read(path: str) -> DataFrame:
        df = read_raw_csv(spark, path, **options)
        return df.toDF(*[c.replace(".", "_") for c in df.columns])

    return RawInputs(read(scouts_path), read(clubs_path), {year: read(p) for year, p in roster_paths.items()})
