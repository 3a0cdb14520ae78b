"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from varzea.sources import files
from varzea.sources.workspace import work_dir

# Folders made within each open call of stored_alone.
_made: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it from there.

    Steps that follow read only the columns they need, and a lost executor
    takes nothing with it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if _made:
        _made[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`stored` for what ``make`` returns; tables that it stored on the way are deleted."""
    _made.append([])
    try:
        df = make()
        result = stored(df, name)
    finally:
        *parts, last = _made.pop() or [""]
    for path in parts:
        files.delete(df.sparkSession, path)
    if _made:
        _made[-1].append(last)
    return result
