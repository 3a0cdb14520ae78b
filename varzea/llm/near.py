"""Shared steps of finding near copies: shingle sets, MinHash, and exact comparison in blocks.

Two texts are near copies when the Jaccard similarity of their sets of
five-word shingles is high. A text of fewer words has one shingle, all of them;
a text without words has none and no near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from varzea.llm.words import ALPHANUMERIC, hash_words, mix, split_words
from varzea.operators import materialize
from varzea.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Members of a group that one task compares with as many others at once.
BLOCK = 256


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = mix(hash_words(words.vocabulary))[words.codes]
    rolled = hashes.copy()
    for step in range(1, size):
        rolled[:-step] = rolled[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(rolled[start : end - size + 1]))
        else:  # the few words alone, whatever follows them in the batch
            value = np.uint64(end - start)
            for h in hashes[start:end]:
                value = mix((value ^ h)[None])[0]
            sets.append(np.array([value] if end > start else [], np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key that equal sets share; smaller bytes have no meaning."""
    return mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).tobytes() + shingles.sum(dtype=np.uint64).tobytes()


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values of each set, one row for each; an empty set has the largest value everywhere."""
    factors = (np.random.default_rng(7).integers(0, 1 << 32, count, np.uint32) | np.uint32(1))[:, None]
    out = np.full((len(sets), count), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(out, sets, strict=True):
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(low), 1024):
            np.minimum(row, (factors * low[start : start + 1024]).min(axis=1), out=row)
    return out


def in_blocks(members: DataFrame, group: str, item: str, block: int = BLOCK, linked: str | None = None) -> DataFrame:
    """Add ``low`` and ``high`` so that every two members of a group meet in one (group, low, high).

    A group of n members is dealt into n / block parts, and every pair of parts
    is a block of its own. No task holds more than about two parts. Members
    for which the column ``linked`` is true are known to be connected with each
    other. They have parts of their own, which meet only those of the others.
    """
    known = F.col(linked) if linked else F.lit(False)
    parts = lambda which: F.ceil(F.count_if(which) / F.lit(block)).cast("int")
    sizes = members.groupBy(group).agg(F.count("*").alias("members"), parts(~known).alias("open"), parts(known).alias("closed"))
    hashed = F.xxhash64(item, F.lit(11))
    own = F.when(known, F.col("open") + F.pmod(hashed, F.greatest("closed", F.lit(1)))).otherwise(F.pmod(hashed, F.greatest("open", F.lit(1))))
    last = F.when(known, F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1
    return (
        members.join(sizes.where("members > 1 AND open > 0").select(group, "open", "closed"), group)
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("open", "closed", "other")
    )


def first_of_cluster(similar: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each member's component."""
    labels = np.arange(len(similar))
    linked = similar | np.eye(len(similar), dtype=bool)
    while True:
        new = np.where(linked, labels, len(labels)).min(axis=1)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def spanning_links(similar: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (src, dst) that connect what ``similar`` does, for members of one or two parts of a group.

    Members of one part meet in that part's own block as well. Where there are
    two parts, only the components within each are therefore linked with each other.
    """
    roots = first_of_cluster(similar)
    own = np.unique(first_of_cluster(similar & (part[:, None] == part))) if part.min() != part.max() else np.arange(len(part))
    src = own[roots[own] != own]
    return src, roots[src]


def verify_classes(members: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Exact similarity classes within coarse ones.

    ``members`` holds (coarse, item, copies, shingles): an item for each
    distinct text, the number of its copies and its shingle set. Returns
    (item, class_id), class_id being the smallest item, for items with a
    similar one, and (item, links), the copies of the items similar to each.
    Every block adds one array of links for each of its parts, so that large
    groups do not make a row for each member and block.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for coarse, low, high, members in zip(*(batch[c] for c in ("coarse", "low", "high", "items")), strict=True):
                # By item, as a repeated row brings its item twice.
                items = [m for _, m in sorted({m["item"]: m for m in members.as_py()}.items())]
                similar = jaccard_at_least([np.frombuffer(m["shingles"], np.uint64) for m in items], similarity)
                own, names = np.array([m["own"] for m in items]), pa.array([m["item"] for m in items], item_type)
                src, dst = spanning_links(similar, own)
                alone = low.as_py() == high.as_py()
                if not alone:  # members of one part are counted in that part's own block
                    similar &= own[:, None] != own[None]
                links = similar @ np.array([m["copies"] for m in items], np.int64)
                rows = [(part, np.flatnonzero(own == part)) for part in np.unique(own)]
                lists = lambda values: pa.array(values, pa.list_(item_type))
                edges = [[names.take(pa.array(x)).to_pylist()] + [[]] * (len(rows) - 1) for x in (src, dst)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([coarse.as_py()] * len(rows), batch["coarse"].type),
                        pa.array([int(part) for part, _ in rows], pa.int32()),
                        lists([names.take(pa.array(at)).to_pylist() if alone else None for _, at in rows]),
                        pa.array([links[at] for _, at in rows], pa.list_(pa.int64())),
                        *map(lists, edges),
                    ],
                    ["coarse", "part", "items", "links", "src", "dst"],
                )

    kinds = [members.schema[c].dataType.simpleString() for c in ("coarse", "item")]
    item_type = to_arrow_type(members.schema["item"].dataType)
    found = materialize(
        in_blocks(members, "coarse", "item")
        .groupBy("coarse", "low", "high")
        .agg(F.collect_list(F.struct("item", "own", "copies", "shingles")).alias("items"))
        .mapInArrow(compare, "coarse {0}, part int, items array<{1}>, links array<long>, src array<{1}>, dst array<{1}>".format(*kinds))
    )
    edges = found.select(F.explode(F.arrays_zip("src", "dst")).alias("edge")).select("edge.src", "edge.dst")
    classes = connected_components(edges)
    add = lambda total, more: F.zip_with(total, more, lambda a, b: F.coalesce(a, F.lit(0).cast("long")) + b)
    counts = (
        found.groupBy("coarse", "part")
        .agg(F.max("items").alias("item"), F.collect_list("links").alias("all"))
        .select("item", F.aggregate("all", F.array().cast("array<long>"), add).alias("links"))
        .select(F.explode(F.arrays_zip("item", "links")).alias("row"))
        .select("row.item", "row.links")
    )
    return classes.select(F.col("node").alias("item"), F.col("component").alias("class_id")), counts


def jaccard_at_least(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix that says which two different sets have at least this Jaccard similarity."""
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)))
    width = 16_384  # columns at once
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    union = lengths[:, None] + lengths[None] - common
    similar = (common >= similarity * union - 1e-9) & (common > 0)
    np.fill_diagonal(similar, False)
    return similar


def runs_for_recall(recall: float, found_in_one: float) -> int:
    """Independent runs after which a pair is found with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - found_in_one))
