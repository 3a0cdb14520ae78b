"""Scoring texts for toxicity with a sparse linear model over word n-grams.

Features are single words, pairs of neighbouring words and pairs with one word
between them, hashed into a fixed number of slots. Logistic regression is
fitted by FTRL-proximal: every weight has its own learning rate, and an L1 term
keeps those without clear evidence at zero. Few weights remain, so the model is
small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.words import ALPHANUMERIC, hash_words, mix, split_words, text_slices

# Number of feature slots is 2 to this power; bounds the size of a model.
FEATURE_BITS = 20
# Labelled texts that a fit uses at most, chosen by a hash of their ids. One task holds their features.
SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Model:
    """Weights other than zero by feature slot, the bias, and whether there was any example to fit them on."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    fitted: bool = True


def features(texts: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature slot) pairs without repeats, ordered by text.

    ``keep`` flags the slots of interest; others are left out.
    """
    words = split_words(texts, ALPHANUMERIC)
    hashes, owner = hash_words(words.vocabulary)[words.codes], words.text_of_word()
    shift = np.uint64(64 - FEATURE_BITS)
    found = []
    for distance in (0, 1, 2):
        left, right = hashes[: len(hashes) - distance], hashes[distance:]
        same = owner[: len(left)] == owner[distance:]
        value = left if distance == 0 else left * np.uint64(3) + right * np.uint64(2 * distance + 5)
        slots = (mix(value) >> shift).astype(np.int64)
        if keep is not None:
            same &= keep[slots]
        found.append((owner[: len(left)][same] << FEATURE_BITS) | slots[same])
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    *,
    epochs: int = 4,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Weights by slot and the bias, from examples given as arrays of the slots that are set."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last slot is the bias, free of L1
    l1s = np.full(size + 1, l1)
    l1s[size] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - l1s[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    random = np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            at = np.append(examples[i], size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    w = weights(np.arange(size + 1))
    return w[:size], float(w[size])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on (doc_id, text) and (doc_id, toxic 0/1).

    At most ``sample_rows`` labelled texts are used, those whose ids have the
    smallest hashes. Rows with a NULL id, label or text are left out. Without
    any example, every text scores 0.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            owner, slots = features(batch["text"])
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), slots.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], lists], ["doc_id", "toxic", "slots"])

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("doc_id", kind="stable")
        weights, bias = fit_ftrl(list(sample["slots"]), sample["toxic"].to_numpy())
        at = np.flatnonzero(weights)
        return pd.DataFrame({"slot": np.append(at, -1), "weight": np.append(weights[at], bias)})

    fitted = (
        docs.where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", "text")
        .mapInArrow(extract, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, slots array<int>")
        .groupBy()
        .applyInPandas(fit, "slot long, weight double")
        .toPandas()
    )
    bias = fitted.loc[fitted["slot"] < 0, "weight"].sum() if len(fitted) else -np.inf
    rest = fitted[fitted["slot"] >= 0]
    return Model(rest["slot"].to_numpy(), rest["weight"].to_numpy(), float(bias), fitted=len(fitted) > 0)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to docs with a column ``text``.

    NULL and empty texts get the score of the bias alone. All other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[shared.value.slots] = shared.value.weights
        for batch in text_slices(batches, "text"):
            owner, slots = features(batch["text"], weights != 0)
            total = shared.value.bias + np.bincount(owner, weights[slots], minlength=len(batch))
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))), pa.float64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "score")
    return docs.drop("score").mapInArrow(score, f"{fields}, score double")
