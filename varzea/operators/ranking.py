"""Competition and dense ranks computed on distinct values.

Ranking a large group with a window sorts the whole group in one task. Rank
only depends on how many rows hold a greater value, so the rows are first
reduced to (group, value, count) - a table bounded by the number of distinct
values per group - the ranks are computed there, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.operators.joins import equi_join


def value_ranks(
    df: DataFrame,
    partition_cols: list[str],
    value_col: str,
    descending: bool = True,
    max_rank: int | None = None,
) -> DataFrame:
    """(partition_cols, value, rank, dense_rank) for every distinct non-NULL value.

    rank = 1 + rows of the group with a strictly better value; dense_rank =
    1 + distinct strictly better values. With ``max_rank``, only values whose
    rank is at most ``max_rank`` are kept (ties at the cut included).
    """
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*partition_cols, value_col)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    w = Window.partitionBy(*partition_cols).orderBy(order)
    ranked = counted.select(
        *partition_cols,
        value_col,
        (F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
    )
    if max_rank is not None:
        ranked = ranked.where(F.col("rank") <= max_rank)
    return ranked


def rank_by_value(
    df: DataFrame,
    partition_cols: list[str],
    value_col: str,
    descending: bool = True,
    max_rank: int | None = None,
) -> DataFrame:
    """``df`` rows with non-NULL ``value_col`` plus their ``rank`` and ``dense_rank``."""
    ranks = value_ranks(df, partition_cols, value_col, descending, max_rank)
    return equi_join(df.where(F.col(value_col).isNotNull()), ranks, [*partition_cols, value_col], max_broadcast_rows=0)
