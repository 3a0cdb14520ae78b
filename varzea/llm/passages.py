"""Finding passages that occur more than once word for word, wherever they stand in a text.

Every run of ``min_words`` words has a hash. Of any ``SPREAD`` neighbouring runs
the one with the smallest hash is picked, which depends on the words alone, not
on line breaks or on what surrounds a passage. Two texts that share ``min_words
+ SPREAD - 1`` words in a row therefore always pick a run in common, and shorter
shared passages often do. Equal runs that overlap are joined into passages,
whose ends are then moved outwards as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.llm.storage import stored, stored_alone
from varzea.llm.words import ALPHANUMERIC, hash_words, mix, split_words, text_slices, word_places

# Neighbouring runs of which one is picked: more make fewer rows, but need longer passages.
SPREAD = 11


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; the last ``length - 1`` places are left out."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, size = np.zeros(count, np.uint64), 0, words, 1
    while True:  # runs of 1, 2, 4, ... words make up the length
        if length & size:
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + power[done : done + count])
            done += size
        if done == length:
            return total
        power = mix(power[:-size] * np.uint64(0xD6E8FEB86659FD93) + power[size:])
        size *= 2


def picked_runs(hashes: np.ndarray, spread: int = SPREAD) -> np.ndarray:
    """Positions whose hash is the smallest of some ``spread`` neighbours."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    edge = np.full(spread - 1, np.iinfo(np.uint64).max, np.uint64)
    padded = np.concatenate([edge, hashes, edge])
    least = np.full(len(hashes) + spread - 1, np.iinfo(np.uint64).max, np.uint64)
    for step in range(spread):
        np.minimum(least, padded[step : step + len(least)], out=least)
    most = np.zeros(len(hashes), np.uint64)
    for step in range(spread):
        np.maximum(most, least[step : step + len(hashes)], out=most)
    return np.flatnonzero(most == hashes)


def _picked(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, start, end, hash) of the picked runs of each text, in characters."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            starts, ends = word_places(batch["text"], ALPHANUMERIC)
            codes = mix(hash_words(words.vocabulary))[words.codes]
            owner, at, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for text, (first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                if last - first >= min_words:
                    own = run_hashes(codes[first:last], min_words)
                    picked = picked_runs(own)
                    owner.append(np.full(len(picked), text))
                    at.append(first + picked)
                    hashes.append(own[picked])
            places = np.concatenate(at)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(np.concatenate(owner))),
                    pa.array(starts[places]),
                    pa.array(ends[places + min_words - 1] if len(places) else places),
                    pa.array(np.concatenate(hashes).view(np.int64)),
                ],
                ["doc_id", "start", "end", "hash"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return texts.mapInArrow(pick, f"doc_id {kind}, start long, end long, hash long")


def _joined(runs: DataFrame, *keys: str) -> DataFrame:
    """Add ``begin``, where the first of the overlapping runs within ``keys`` starts."""
    order = Window.partitionBy(*keys).orderBy("start", "hash")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("start") >= before), F.col("start"))
    return runs.withColumn("begin", opens).withColumn("begin", F.last("begin", ignorenulls=True).over(order))


def shared_passages(docs: DataFrame, taken: DataFrame, min_words: int) -> DataFrame:
    """Passages of (doc_id, text) that occur more than once.

    Places that overlap one of ``taken`` (doc_id, start, length) are left out.
    Returns doc_id, ``start`` and ``length`` in characters, ``class_id`` and
    ``kept``. Of each class one passage is kept; every other one is a part of it
    that comes later, by doc_id and start.
    """
    spans = taken.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    overlaps = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["start"] + s["length"]))

    def repeated_runs() -> DataFrame:
        runs = stored(_picked(docs, min_words), "runs")
        repeated = runs.groupBy("hash").agg(F.count("*").alias("uses")).where("uses > 1").select("hash")
        return runs.join(repeated, "hash").distinct().join(spans, "doc_id", "left").where(F.col("spans").isNull() | ~overlaps).drop("spans")

    free = stored_alone(repeated_runs, "repeated-runs")
    apart = lambda place: (place["doc_id"] != F.col("source.doc_id")) | (place["start"] >= F.col("source.end"))
    sources = (
        free.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "start", "end")).alias("source"), F.max(F.struct("doc_id", "start")).alias("last"))
        .where(apart(F.col("last")))
        .select("hash", "source")
    )
    firsts = _joined(sources.select("hash", "source.*"), "doc_id")
    classes = firsts.select("hash", F.struct("doc_id", "start", "end").alias("source"), F.struct("doc_id", "begin").alias("class"))
    # A run that overlaps its own first occurrence, as in a row of one word, is no repeat.
    later = free.join(classes, "hash").where(apart(F.struct("doc_id", "start")))
    copies = stored(
        _joined(later, "doc_id", "class")
        .groupBy("doc_id", "class", "begin")
        .agg(
            F.min(F.struct("start", F.col("source.start").alias("source"))).alias("left"),
            F.max(F.struct("end", F.col("source.end").alias("source"))).alias("right"),
        ),
        "copied-passages",
    )
    widened = stored(_widened(docs, copies), "passages")
    kept = widened.groupBy("class").agg(F.min("source_start").alias("start"), F.max("source_end").alias("end"))
    name = F.concat_ws(":", F.col("class.doc_id").cast("string"), F.col("class.begin").cast("string")).alias("class_id")
    length = (F.col("end") - F.col("start")).alias("length")
    return widened.select("doc_id", "start", length, name, F.lit(False).alias("kept")).union(
        kept.select("class.doc_id", "start", length, name, F.lit(True).alias("kept"))
    )


def _widened(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``copies`` and their sources with both ends moved outwards over equal words.

    Returns doc_id, class, start, end, source_start and source_end.
    """
    ends = copies.select(
        "doc_id",
        "class",
        "begin",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("left"), F.col("left.start").alias("at"), F.col("left.source").alias("source_at")),
                F.struct(F.lit(False).alias("left"), F.col("right.end").alias("at"), F.col("right.source").alias("source_at")),
            )
        ).alias("edge"),
    ).select("doc_id", "class", "begin", "edge.*")
    places = ends.select("doc_id", "at", "left").union(ends.select("class.doc_id", "source_at", "left")).distinct()
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "left")).alias("wanted"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            starts, ends = word_places(batch["text"], ALPHANUMERIC)
            codes = hash_words(words.vocabulary)[words.codes].view(np.int64)
            owner, at, left, near, steps = [], [], [], [], []
            for text, own in enumerate(batch["wanted"].to_pylist()):
                first, last = words.first[text], words.first[text + 1]
                for edge in own:
                    word = first + np.searchsorted(starts[first:last], edge["at"])
                    if edge["left"]:
                        beside = np.arange(word - 1, max(first, word - SPREAD) - 1, -1)
                    else:
                        beside = np.arange(word, min(last, word + SPREAD))
                    owner.append(text)
                    at.append(edge["at"])
                    left.append(edge["left"])
                    near.append(codes[beside])
                    steps.append((starts if edge["left"] else ends)[beside])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner, pa.int64())),
                    pa.array(at, pa.int64()),
                    pa.array(left, pa.bool_()),
                    pa.array(near, pa.list_(pa.int64())),
                    pa.array(steps, pa.list_(pa.int64())),
                ],
                ["doc_id", "at", "left", "words", "steps"],
            )

    beside = stored(
        docs.select("doc_id", "text")
        .join(wanted, "doc_id")
        .mapInArrow(look, f"doc_id {kind}, at long, left boolean, words array<long>, steps array<long>")
        .dropDuplicates(["doc_id", "at", "left"]),
        "passage-ends",
    )
    source = beside.select(
        F.col("doc_id").alias("source_id"), F.col("at").alias("source_at"), "left", F.col("words").alias("source_words"), F.col("steps").alias("source_steps")
    )
    differs = F.array_position(F.zip_with("words", "source_words", lambda a, b: a.eqNullSafe(b)), False)
    equal = F.when(differs > 0, differs - 1).otherwise(F.size("words")).cast("int")
    moved = lambda steps, at: F.when(F.col("equal") > 0, F.get(steps, F.col("equal") - 1)).otherwise(F.col(at))
    both = (
        ends.withColumn("source_id", F.col("class.doc_id"))
        .join(beside, ["doc_id", "at", "left"])
        .join(source, ["source_id", "source_at", "left"])
        .withColumn("equal", equal)
        .select("doc_id", "class", "begin", "left", moved("steps", "at").alias("at"), moved("source_steps", "source_at").alias("source_at"))
    )
    side = lambda column, left: F.max(F.when(F.col("left") == left, F.col(column)))
    return both.groupBy("doc_id", "class", "begin").agg(
        side("at", True).alias("start"),
        side("at", False).alias("end"),
        side("source_at", True).alias("source_start"),
        side("source_at", False).alias("source_end"),
    ).drop("begin")
