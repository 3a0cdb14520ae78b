"""Exact deduplication of texts by content hash, with a comparison of the bytes.

Only DataFrame functions are used. Texts are grouped by a 128-bit hash and by
their bytes, so different texts with one hash stay apart. Copies within a map
task are merged before anything is shuffled, so a text that makes up much of
the corpus is sent once for each task, not once for each copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The group of equal texts of each row of (doc_id, text).

    Texts are equal when they have the same bytes after :func:`one_space`. The
    row with the smallest doc_id of a group stays. Returns doc_id, keep_id,
    group_size, kept and text_sha256 (of the text with single spaces) for each
    row. Of repeated rows with the smallest doc_id, all count as kept.
    """
    texts = docs.select("doc_id", one_space(F.col("text")).alias("content")).withColumn("hash", content_hash(F.col("content")))
    groups = texts.groupBy("hash", "content").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Within a hash, a text's SHA-256 tells which group a row belongs to.
    digest = F.sha2("content", 256).alias("text_sha256")
    return (
        texts.select("doc_id", "hash", digest)
        .join(groups.select("hash", digest, "keep_id", "group_size"), ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, that with the smallest doc_id, and with all its columns.

    Texts are equal as in :func:`exact_groups`. A row without a doc_id stays if no other row has its text.
    """
    content = one_space(F.col("text"))
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row")
    return docs.groupBy(F.md5(content).alias("hash"), F.sha2(content, 256).alias("digest")).agg(first).select("row.*")
