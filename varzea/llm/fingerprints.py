"""Fingerprints of texts by winnowing.

A text is reduced to its letters and digits. Every run of ``GRAM`` of their
bytes has a rolling hash, and of any ``WINDOW`` neighbouring runs the smallest
hash is chosen, the rightmost one if several are equal. Texts that share
``GRAM + WINDOW - 1`` bytes in a row therefore always share a chosen hash, and
the positions kept beside the hashes tell where the shared part lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.llm.words import ALPHANUMERIC, LOWER, SPACE, mix, text_slices

GRAM = 12
WINDOW = 32

SEPARATORS = bytes(b for b in range(256) if ALPHANUMERIC[b] == SPACE)
FINGERPRINT = "struct<hashes: array<int>, positions: array<int>>"

# Odd, so that its powers can be divided out again modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def rolling_hashes(letters: np.ndarray, gram: int) -> np.ndarray:
    """A 31-bit hash of the ``gram`` bytes from each byte on: a polynomial, from differences of running sums."""
    powers, inverses = (np.full(len(letters), x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    powers[:1] = inverses[:1] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * np.cumprod(powers), dtype=np.uint64)])
    runs = sums[gram:] - sums[:-gram]
    return mix(runs * np.cumprod(inverses)[: len(runs)]) >> np.uint64(33)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes of a text in order, and the character at which each one's run starts.

    A text of fewer letters than a run has one hash, one without any has none.
    In short texts a window is at most an eighth of the runs, so that several
    are chosen; smaller windows choose all that larger ones do, and more.
    """
    raw = (text or "").encode()
    letters = np.frombuffer(raw.translate(LOWER, SEPARATORS), np.uint8)
    if not len(letters):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    hashes = rolling_hashes(letters, min(gram, len(letters)))
    last = np.uint64(0xFFFFFFFF)
    # The smallest key has the smallest hash and, of equal ones, the rightmost place.
    least = hashes << np.uint64(32) | (last - np.arange(len(hashes), dtype=np.uint64))
    covered, window = 1, min(window, len(hashes) // 8 + 1)
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    chosen = (last - (least & last)).astype(np.int64)
    chosen = chosen[np.diff(chosen, prepend=-1) > 0]
    data = np.frombuffer(raw, np.uint8)
    place = np.flatnonzero(np.frombuffer(raw.translate(ALPHANUMERIC), np.uint8) != SPACE)[chosen]
    characters = np.cumsum((data & 0xC0) != 0x80) - 1
    return hashes[chosen].astype(np.int32), characters[place].astype(np.int32)


def fingerprint_texts(texts: DataFrame, columns: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Replace each of the text ``columns`` by its fingerprint, a struct of ``hashes`` and ``positions``.

    All other columns and all rows stay. NULL, empty texts and texts without
    letters or digits have an empty fingerprint; equal texts have equal ones.
    """
    fields = [f"`{f.name}` {FINGERPRINT if f.name in columns else f.dataType.simpleString()}" for f in texts.schema]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, columns[0]):
            for name in columns:
                found = [winnow(text, gram, window) for text in batch[name].to_pylist()]
                ends = np.cumsum([0, *(len(hashes) for hashes, _ in found)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in zip(*found, strict=True)]
                both = pa.StructArray.from_arrays(lists, ["hashes", "positions"])
                batch = batch.set_column(batch.schema.get_field_index(name), name, both)
            yield batch

    return texts.mapInArrow(fingerprint, ", ".join(fields))


def likeness(one: str, other: str) -> Column:
    """Share of two fingerprint columns' distinct hashes that both have, from 0 to 1 (1 if both are empty)."""
    common = F.size(F.array_intersect(f"{one}.hashes", f"{other}.hashes"))
    either = F.size(F.array_union(f"{one}.hashes", f"{other}.hashes"))
    return F.when(either > 0, common / either).otherwise(1.0)
