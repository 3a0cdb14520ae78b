"""Joining texts with similar sets of word n-grams, by chosen paths.

Every set is represented by a fixed number of MinHash tokens. Starting from one
group that holds all sets, a set goes into a subgroup for each of its tokens
that a hash function of the group picks; two similar sets share many tokens, so
they are likely to meet again. Groups are split in this way until they are
small and then compared member by member. Groups that stay large are mostly
near copies of one text. Two texts similar to a third share more than other
texts do, so members that share this much with the group's first one are linked
to it, and only the others are compared with all. Several runs with other hash
functions bring the recall to its target. What these comparisons link is then
checked exactly on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm import near
from varzea.llm.storage import stored, stored_alone
from varzea.llm.words import mix, text_slices
from varzea.operators.components import connected_components

TOKENS = 128
# A group of at most this many sets is compared at once, a larger one is split again.
SMALL_GROUP = 128
# Splits after which a group is compared in blocks whatever its size: near
# copies of one text share too many tokens to be split apart.
MAX_SPLITS = 4
# A subgroup that keeps this share of its group consists of sets too similar to
# be split apart. It is compared at once.
KEPT_SHARE = 0.5
RECALL = 0.99
# Common tokens that a split picks on average for two sets of the threshold's
# similarity. More in later splits, which only large groups need, make up for
# the pairs that every split loses.
FIRST_PICKS = 1.0
LATER_PICKS = 1.5
# The estimate from MinHash tokens may fall this much below the threshold.
SLACK = 0.12


def found_in_one_run(splits: int = MAX_SPLITS) -> float:
    """Chance that two sets of the threshold's similarity still share a group after this many splits."""
    chance = 1.0
    for picks in [LATER_PICKS] * (splits - 1) + [FIRST_PICKS]:  # from the last split to the first
        chance = 1 - math.exp(-picks * chance)
    return chance


def _paths(tokens: np.ndarray, parents: np.ndarray, similarity: float, picks: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and subgroups: the tokens of each row that its parent group picks."""
    places = np.arange(tokens.shape[1], dtype=np.uint64) << np.uint64(32)
    keys = mix(mix(tokens | places) + parents[:, None])
    rows, columns = np.nonzero(keys < np.uint64(2**64 * picks / (similarity * tokens.shape[1])))
    return rows, mix(keys[rows, columns] ^ np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1).astype(np.uint64)


def _equal_tokens(tokens: np.ndarray) -> np.ndarray:
    """How many tokens every two rows have in common."""
    if len(tokens) <= 64:
        return (tokens[:, None] == tokens[None]).sum(axis=2)
    common = np.zeros((len(tokens), len(tokens)), np.int32)
    for column in tokens.T:
        common += column[:, None] == column[None]
    return common


def similar_texts(docs: DataFrame, similarity: float = near.SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Classes of (doc_id, text) whose texts are linked by a Jaccard similarity of at least ``similarity``.

    Returns (doc_id, class_id, n_links) for each row: the smallest doc_id of
    its class, and the number of other rows with a similar text, copies
    included. Texts without words are in a class of their own. Rows that repeat
    a doc_id with another text count as one document.
    """
    runs = near.runs_for_recall(recall, min(map(found_in_one_run, range(1, MAX_SPLITS + 1))))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = near.shingle_sets(batch["text"])
            tokens = near.minhashes(sets, TOKENS)
            keys = pa.array([near.set_key(s) if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], keys, pa.array([t.tobytes() for t in tokens], pa.binary())], ["doc_id", "set_key", "tokens"]
            )

    described = stored(
        docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, set_key binary, tokens binary"), "sets"
    )
    # One item for each distinct set: its smallest doc_id.
    items = stored(
        described.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("item"), F.count("*").alias("copies"), F.min_by("tokens", "doc_id").alias("tokens")),
        "distinct-sets",
    )
    coarse = stored_alone(
        lambda: connected_components(_linked_items(items.select("item", "tokens"), runs, similarity)).select(
            F.col("node").alias("item"), F.col("component").alias("coarse")
        ),
        "linked-sets",
    )
    members = coarse.join(items.select("item", "copies"), "item")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = pa.array([s.tobytes() for s in near.shingle_sets(batch["text"])], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", sets)

    texts = docs.select(F.col("doc_id").alias("item"), "text")
    sets = texts.join(members, "item").select("coarse", "item", "copies", "text").mapInArrow(
        shingle, f"coarse {id_type}, item {id_type}, copies long, shingles binary"
    )
    classes, counts = near.verify_classes(sets, similarity)
    known = items.select("set_key", "item", "copies").join(classes, "item", "left").join(counts, "item", "left").select(
        "set_key",
        F.coalesce("class_id", "item").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return described.select("doc_id", "set_key").join(known, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _linked_items(items: DataFrame, runs: int, similarity: float) -> DataFrame:
    """Edges (src, dst) that connect all items found to be similar by their tokens."""
    id_type = items.schema["item"].dataType.simpleString()

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _tokens(batch["tokens"])
            for run in range(runs):
                rows, paths = _paths(tokens, np.full(len(tokens), run, np.uint64), similarity, FIRST_PICKS)
                yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(rows)), pa.array(paths)], ["item", "path"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch["path"].to_numpy().view(np.uint64)
            rows, paths = _paths(_tokens(batch["tokens"]), parents, similarity, LATER_PICKS)
            kept = batch.select(["item", "tokens", "members"]).take(pa.array(rows))
            yield kept.rename_columns(["item", "tokens", "parent"]).append_column("path", pa.array(paths))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            items, tokens = members.field("item"), _tokens(members.field("tokens")).astype(np.uint32)
            parts = members.field("own").to_numpy()
            ends = batch["members"].offsets.to_numpy() - batch["members"].offsets[0].as_py()
            src, dst = [], []
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                similar = _equal_tokens(tokens[start:end]) >= (similarity - SLACK) * TOKENS
                linked, roots = near.spanning_links(similar, parts[start:end])
                src.append(start + linked)
                dst.append(start + roots)
            edges = [items.take(pa.array(np.concatenate(x))) for x in (src, dst)]
            yield pa.RecordBatch.from_arrays(edges, ["src", "dst"])

    def link_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = (_tokens(batch["tokens"]) == _tokens(batch["first_tokens"])).sum(axis=1)
            linked = pa.array(common >= (2 * similarity - 1 - SLACK) * TOKENS)
            columns = [batch[c] for c in ("path", "item", "tokens")]
            yield pa.RecordBatch.from_arrays([*columns, linked, batch["first"]], ["path", "item", "tokens", "linked", "first"])

    paths = stored(items.mapInArrow(start, f"item {id_type}, path long"), "paths")
    shared = paths.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
    groups = paths.join(shared, "path").join(items, "item").withColumn("parent", F.lit(1 << 62))
    small, edges = (F.col("members") <= SMALL_GROUP) | (F.col("members") >= KEPT_SHARE * F.col("parent")), []
    for splits in range(1, MAX_SPLITS + 1):
        groups = stored(groups, f"groups-{splits}")
        last = splits == MAX_SPLITS or groups.where(~small).isEmpty()
        ready = groups if last else groups.where(small)
        one_block = ready.where(F.col("members") <= near.BLOCK).select("path", "item", "tokens", F.lit(False).alias("linked"))
        large = ready.where(F.col("members") > near.BLOCK).select("path", "item", "tokens")
        first = large.groupBy("path").agg(F.min(F.struct("item", "tokens")).alias("first"))
        fields = f"path long, item {id_type}, tokens binary, linked boolean, first {id_type}"
        large = stored(
            large.join(first, "path").select("path", "item", "tokens", "first.*").toDF("path", "item", "tokens", "first", "first_tokens")
            .mapInArrow(link_to_first, fields),
            f"large-groups-{splits}",
        )
        edges.append(large.where("linked AND item != first").select(F.col("item").alias("src"), F.col("first").alias("dst")).distinct())
        edges.append(
            near.in_blocks(one_block.union(large.drop("first")), "path", "item", linked="linked")
            .groupBy("path", "low", "high")
            .agg(F.collect_list(F.struct("item", "tokens", "own")).alias("members"))
            .select("members")
            .mapInArrow(compare, f"src {id_type}, dst {id_type}")
        )
        if last:
            break
        children = groups.where(~small).select("item", "tokens", "path", "members").mapInArrow(
            split, f"item {id_type}, tokens binary, parent long, path long"
        )
        children = stored(children, f"paths-{splits}")
        sizes = children.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
        groups = children.join(sizes, "path")
    union = edges[0]
    for more in edges[1:]:
        union = union.union(more)
    return union


def drop_near_copies(docs: DataFrame, similarity: float = near.SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of similar texts, that with the smallest doc_id."""
    dropped = stored_alone(
        lambda: similar_texts(docs, similarity).where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct(), "near-copies"
    )
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
