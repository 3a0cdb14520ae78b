"""Header checks that run before any row is read.

Dropping or renaming a missing column is a silent no-op in Spark, so every
cleaning job first checks that the raw headers it needs exist (case-sensitive,
exact names) and stops with an error that names the missing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingHeadersError(ValueError):
    """A raw input lacks headers that its cleaning job needs."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table} is missing required headers: {', '.join(self.missing)}")


def require_headers(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """Return ``df`` unchanged when it has every required header, else raise."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingHeadersError(table, missing)
    return df


HEADER_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ]
)


def header_report(spark: SparkSession, tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """One row per (table, required column) telling whether the header exists.

    Only schemas are inspected; no rows are read.
    """
    rows = []
    for name, cols in required.items():
        present = set(tables[name].columns)
        rows.extend((name, c, c in present) for c in cols)
    return spark.createDataFrame(rows, HEADER_REPORT_SCHEMA)
