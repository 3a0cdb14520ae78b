"""Table-level helpers: column lists, unions and text rendering of rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all_by_name(dfs: list[DataFrame]) -> DataFrame:
    """UNION ALL matching columns by name, never by position."""
    return reduce(DataFrame.unionByName, dfs)


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``_hash1`` and ``_hash2``, that together stand for a whole row; NULLs are equal."""
    # NULLs leave a hash as it is, so each value is followed by whether it is NULL.
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


def row_text(columns: list[str], sep: str = ";", decimals: Collection[str] = ()) -> Column:
    """The row's values joined by ``sep`` in column order, NULL as an empty field.

    ``decimals`` names the floating-point columns, which are written in their
    shortest form: without exponents, and whole numbers without a fraction.
    """
    return F.concat_ws(sep, *[F.coalesce(_plain(F.col(c).cast("string"), c in decimals), F.lit("")) for c in columns])


def _plain(text: Column, number: bool) -> Column:
    """A number's shortest text without an exponent: 1.0E-4 as 0.0001 and 5.0 as 5."""
    if not number:
        return text
    digits = F.regexp_replace(F.format_string("%.60f", text.try_cast("double")), r"(\.\d+?)0+$", "$1")
    return F.regexp_replace(F.when(text.contains("E"), digits).otherwise(text), r"\.0$", "")


def preview_text(df: DataFrame, n: int, table_name: str) -> DataFrame:
    """The first ``n`` rows of ``df`` sorted by all its columns (NULLs first), as text.

    The limit is the feature here: each partition keeps its own first ``n``
    rows before a single merge, so no task sees more than n rows per input
    partition.
    """
    columns = df.columns
    ordered = [F.col(c).asc_nulls_first() for c in columns]
    top = df.orderBy(*ordered).limit(n)
    w_order = [F.col(c).asc_nulls_first() for c in columns]
    return top.select(
        F.lit(table_name).alias("table_name"),
        F.row_number().over(Window.orderBy(*w_order)).cast("int").alias("position"),
        row_text(columns, decimals=[c for c, kind in df.dtypes if kind in ("float", "double")]).alias("row_text"),
    )
