"""Equality joins that hold up under skew.

A join is broadcast only after the small side has been counted and found under
a row bound. Otherwise both sides shuffle on the key and hot keys are split
over several tasks:

* with adaptive execution's skew-join handling on (Spark's default), Spark
  splits oversized shuffle partitions at runtime from the map output
  statistics and repeats the matching rows of the other side, at no extra
  pass over the data;
* otherwise keys of the left side that hold more rows than one task should
  handle are salted explicitly: their left rows are spread over several salt
  values and the matching right rows are copied to each of them.

Results are exactly those of the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest right side, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Left rows per key above which the key is salted over several tasks.
DEFAULT_ROWS_PER_TASK = 2_000_000

# Bits that mark which keys a table holds, in words of 64; one row per word is broadcast.
KEY_BITS = 64 * DEFAULT_BROADCAST_ROWS

_SUPPORTED = {"inner", "left", "left_outer", "left_semi", "left_anti"}


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def mark_possible_matches(df: DataFrame, keys: DataFrame, on: list[str], name: str, bits: int = KEY_BITS) -> DataFrame:
    """``df`` with a boolean ``name`` that is false only where ``keys`` has no row with equal ``on`` columns.

    NULLs count as equal. Every key sets one of ``bits`` bits by its hash, and
    these are broadcast, so no row of ``df`` is shuffled however many keys there
    are. Some rows without a match are marked too, more of them the more keys
    there are; callers have to sort these out, by a join of the marked rows alone.
    """
    bit = F.pmod(F.xxhash64(*on), F.lit(bits))
    word, place = F.floor(bit / 64).alias("__word"), (bit % 64).cast("int")
    words = keys.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    marked = df.select("*", word).join(F.broadcast(words), "__word", "left")
    return marked.withColumn(name, F.coalesce(F.getbit("__bits", place) == 1, F.lit(False))).drop("__word", "__bits")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_hot_keys: int = DEFAULT_BROADCAST_ROWS,
    skew: str = "auto",
) -> DataFrame:
    """Join ``left`` to ``right`` on equal, non-NULL ``on`` columns.

    ``right`` is broadcast when it holds at most ``max_broadcast_rows`` rows,
    so the large left side is never shuffled. Otherwise the join shuffles and
    hot keys are split: ``skew="runtime"`` leaves it to adaptive execution,
    ``skew="salt"`` uses :func:`salted_join`, and ``"auto"`` picks the runtime
    split when the session has it enabled.
    """
    if how not in _SUPPORTED:
        raise ValueError(f"unsupported join type {how!r}")
    if max_broadcast_rows > 0 and has_at_most(right, max_broadcast_rows):
        return left.join(F.broadcast(right), on, how)
    if skew == "runtime" or (skew == "auto" and runtime_skew_split(left.sparkSession)):
        return left.join(right, on, how)
    return salted_join(left, right, on, how, rows_per_task=rows_per_task, max_hot_keys=max_hot_keys)


def runtime_skew_split(spark) -> bool:
    """True when adaptive execution will split skewed shuffle-join partitions."""
    conf = spark.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_hot_keys: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Shuffle join on ``on`` with hot left keys split over several tasks.

    A key with n left rows gets ceil(n / rows_per_task) salt values. Left rows
    take a salt from a hash of the whole row (stable when a task is retried);
    right rows of hot keys are repeated once per salt. The hot-key table has at
    most (left rows / rows_per_task) entries; it is counted before being
    broadcast.
    """
    key_rows = left.groupBy(*on).agg(F.count(F.lit(1)).alias("__rows"))
    hot = key_rows.where(F.col("__rows") > rows_per_task).select(
        *on, F.ceil(F.col("__rows") / F.lit(rows_per_task)).cast("int").alias("__salts")
    )
    if not has_at_most(hot, max_hot_keys):
        raise ValueError("too many hot join keys to broadcast; raise rows_per_task")
    hot = F.broadcast(hot)

    salted_left = left.join(hot, on, "left").withColumn(
        "__salt",
        F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.col("__salts")).cast("int")
        ),
    ).drop("__salts")
    salted_right = right.join(hot, on, "left").withColumn(
        "__salt",
        F.explode(
            F.when(F.col("__salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("__salts") - 1)
            )
        ),
    ).drop("__salts")
    return salted_left.join(salted_right, [*on, "__salt"], how).drop("__salt")
