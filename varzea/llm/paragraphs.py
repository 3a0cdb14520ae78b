"""Removing long passages that repeat across documents.

Whole lines are compared for similarity. They are described by MinHash values in
bands; two that agree on all values of a band may be similar and are joined.
The exact Jaccard similarity of their word shingles decides, similar ones form
clusters, and of each cluster the first occurrence stays. What then still
repeats word for word, within lines or across them, is found by its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from varzea.llm import near, passages
from varzea.llm.storage import stored, stored_alone
from varzea.llm.words import ALPHANUMERIC, mix, split_words, text_slices
from varzea.operators.components import connected_components

# Shorter paragraphs may repeat.
MIN_WORDS = 40
RECALL = 0.9995
# Values that make up a band: more let fewer dissimilar paragraphs collide.
BAND_ROWS = 4


def band_count(similarity: float, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands with which a pair of this similarity collides at least once with probability ``recall``."""
    return near.runs_for_recall(recall, similarity**rows)


def _paragraphs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number, first character and content of each paragraph of at least ``min_words`` words."""
    owner, starts, lines = [], [], []
    for number, text in enumerate(texts.to_pylist()):
        start = 0
        for line in (text or "").split("\n"):
            if len(line) >= 2 * min_words - 1:
                owner.append(number)
                starts.append(start)
                lines.append(line)
            start += len(line) + 1
    found = pa.array(lines, pa.string())
    long = np.flatnonzero(np.diff(split_words(found, ALPHANUMERIC).first) >= min_words)
    return np.array(owner, int)[long], np.array(starts, int)[long], found.take(pa.array(long))


def repeated_paragraphs(docs: DataFrame, similarity: float = near.SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of (doc_id, text) that occur more than once: lines exactly or nearly, others word for word.

    Returns a row for each occurrence: doc_id, ``start`` and ``length`` in
    characters, ``class_id`` and ``kept``. The first occurrence of a class, by
    doc_id and start, is kept. Repeats within one document count too; a row
    that repeats a doc_id and text does not. Passages may overlap.
    """
    lines = stored_alone(lambda: repeated_lines(docs, similarity, min_words), "repeated-lines")
    return lines.union(passages.shared_passages(docs, lines.where(~F.col("kept")), min_words))


def repeated_lines(docs: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """The part of :func:`repeated_paragraphs` that consists of whole lines."""
    id_type = docs.schema["doc_id"].dataType
    bands = band_count(similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            owner, starts, lines = _paragraphs(batch["text"], min_words)
            sets = near.shingle_sets(lines)
            values = near.minhashes(sets, bands * BAND_ROWS).astype(np.uint64).reshape(len(sets), bands, BAND_ROWS)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands))
            for i in range(BAND_ROWS):
                keys = mix(keys * np.uint64(31) + values[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner)),
                    pa.array(starts, pa.int64()),
                    pa.array(map(len, lines.to_pylist()), pa.int64()),
                    pa.array([near.set_key(s).hex() for s in sets], pa.string()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands, keys.reshape(-1).view(np.int64)),
                ],
                ["doc_id", "start", "length", "item", "bands"],
            )

    found = stored(
        docs.select("doc_id", "text").mapInArrow(
            describe, f"doc_id {id_type.simpleString()}, start long, length long, item string, bands array<long>"
        ),
        "paragraphs",
    )
    items = stored(
        found.groupBy("item").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "start", "length")).alias("at"),
            F.min("bands").alias("bands"),
        ),
        "distinct-paragraphs",
    )
    members = _colliding(items).join(items.select("item", "copies", "at"), "item")
    classes, _ = near.verify_classes(_with_shingles(docs, members, id_type), similarity)
    classed = (
        found.drop("bands")
        .join(items.select("item", "copies"), "item")
        .join(classes, "item", "left")
        .where((F.col("copies") > 1) | F.col("class_id").isNotNull())
        .select("doc_id", "start", "length", F.coalesce("class_id", "item").alias("class_id"))
        .distinct()
    )
    first = classed.groupBy("class_id").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("uses"))
    return classed.join(first.where("uses > 1"), "class_id").select(
        "doc_id", "start", "length", "class_id", (F.struct("doc_id", "start") == F.col("first")).alias("kept")
    )


def _colliding(items: DataFrame) -> DataFrame:
    """(item, coarse): groups of items connected by equal bands."""
    banded = items.select("item", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("item").alias("hub"), F.count("*").alias("members")).where("members > 1")
    edges = banded.join(hubs, "band").where("item != hub").select(F.col("item").alias("src"), F.col("hub").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("item"), F.col("component").alias("coarse"))


def _with_shingles(docs: DataFrame, members: DataFrame, id_type) -> DataFrame:
    """(coarse, item, copies, shingles), cut from the text in which each item first occurs."""
    wanted = members.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.start", "at.length", "coarse", "item", "copies")).alias("wanted")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch["text"].to_pylist()
            spans = [(text or "", w) for text, own in zip(texts, batch["wanted"].to_pylist(), strict=True) for w in own]
            sets = near.shingle_sets(pa.array([t[w["start"] : w["start"] + w["length"]] for t, w in spans], pa.string()))
            # Another row with the same doc_id may hold another text.
            rows = [(w, s) for (_, w), s in zip(spans, sets, strict=True) if near.set_key(s).hex() == w["item"]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([w["coarse"] for w, _ in rows], pa.string()),
                    pa.array([w["item"] for w, _ in rows], pa.string()),
                    pa.array([w["copies"] for w, _ in rows], pa.int64()),
                    pa.array([s.tobytes() for _, s in rows], pa.binary()),
                ],
                ["coarse", "item", "copies", "shingles"],
            )

    return docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        cut, "coarse string, item string, copies long, shingles binary"
    )


def drop_repeated_paragraphs(docs: DataFrame, similarity: float = near.SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all but the first occurrence of each repeated paragraph cut from ``text``.

    All rows and columns stay; only texts that lose a paragraph change.
    """
    column = "_cuts"
    while column in docs.columns:
        column += "_"
    cuts = stored_alone(
        lambda: repeated_paragraphs(docs, similarity, min_words)
        .where(~F.col("kept"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias(column)),
        "cuts",
    )
    place, kind = docs.columns.index("text"), to_arrow_type(docs.schema["text"].dataType)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(t, c) for t, c in zip(batch["text"].to_pylist(), batch[column].to_pylist(), strict=True)]
            yield batch.drop_columns([column]).set_column(place, "text", pa.array(texts, kind))

    joined = docs.join(cuts, "doc_id", "left")
    untouched = joined.where(F.col(column).isNull()).select(docs.columns)
    changed = joined.where(F.col(column).isNotNull()).select(*docs.columns, column).mapInArrow(cut, docs.schema)
    return untouched.union(changed)


def _without(text: str | None, cuts: list[dict]) -> str | None:
    if text is None:
        return None
    kept, end = [], 0
    for cut in cuts:
        start, stop = cut["start"], cut["start"] + cut["length"]
        # A whole line goes with its end, and words within a line with one space.
        if text[stop : stop + 1] == ("\n" if text[max(start - 1, 0) : start] in ("", "\n") else " "):
            stop += 1
        kept.append(text[end:start])
        end = max(end, stop)
    return "".join([*kept, text[end:]])
