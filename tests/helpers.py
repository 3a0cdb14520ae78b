"""Small helpers shared by the tests."""

from __future__ import annotations

import math

from pyspark.sql import types as T

from varzea import schema


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def raw_frame(spark, columns: list[str], rows: list[tuple]):
    """A raw-shaped DataFrame: every column a nullable string."""
    struct = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.createDataFrame(rows, struct)


def raw_scouts(spark, rows: list[dict]):
    """Raw scouts with every required header; unspecified values are '0'."""
    columns = schema.SCOUT_REQUIRED + ["mes", "dia"]
    return raw_frame(spark, columns, [tuple(r.get(c, "0") for c in columns) for r in rows])
