"""Words of a batch of texts as arrays, so that work per word runs once per distinct word.

Texts arrive in Arrow batches. Their bytes are translated through a table of
256 entries that lowers letters and turns separators into spaces; the words
between spaces are then numbered against the batch's own vocabulary. Only
ASCII bytes are ever separators, so no UTF-8 character is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 32
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Lower-case ASCII letters, digits and all non-ASCII characters; all else separates words.
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in LOWER)
# As above without digits.
LETTERS = bytes(SPACE if 48 <= b <= 57 else b for b in ALPHANUMERIC)

# Text bytes worked on at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4_000_000


@dataclass(frozen=True)
class Words:
    """``codes[first[i]:first[i + 1]]`` are the words of text i, as positions in ``vocabulary``."""

    first: np.ndarray
    codes: np.ndarray
    vocabulary: list[bytes]

    def text_of_word(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that ``column`` holds at most ``max_bytes`` bytes, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one byte string, and where each begins (NULL counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = memoryview(data)[at[0] : at[-1]].tobytes() if data is not None else b""
    return raw, at - at[0]


def split_words(
    texts: pa.Array, table: bytes, cuts: Callable[[np.ndarray], np.ndarray] | None = None
) -> Words:
    """Number the words of ``texts``.

    ``table`` maps every byte to itself, its lower case or a space. ``cuts``
    may mark further bytes, within words, at which a new word starts.
    """
    raw, at = text_bytes(texts)
    data = np.frombuffer(raw.translate(table), np.uint8)
    if not len(data):
        return Words(np.zeros(len(at), np.int64), np.zeros(0, np.int64), [])
    inside = data != SPACE
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    if cuts is not None:
        starts |= cuts(data) & inside
    begins = at[:-1][at[:-1] < len(data)]
    starts[begins] = inside[begins]
    positions = np.flatnonzero(starts)
    first = np.searchsorted(positions, at)
    if not len(positions):
        return Words(first, np.zeros(0, np.int64), [])
    lasts = inside.copy()
    lasts[:-1] &= ~inside[1:] | starts[1:]
    lengths = np.flatnonzero(lasts) - positions + 1
    ends = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]
    ).dictionary_encode()
    return Words(first, words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist())


def word_places(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First character, and the one after the last, of each word that :func:`split_words` finds, within its text."""
    raw, at = text_bytes(texts)
    data = np.frombuffer(raw.translate(table), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = data != SPACE
    border = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    border[at] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False))) + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    before = characters[at[np.searchsorted(at, starts, side="right") - 1]]
    return characters[starts] - before, characters[ends] - before


def hash_words(vocabulary: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``starts[i], starts[i] + 1, ...`` with ``lengths[i]`` numbers each."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total < 1 << 31 and (not len(starts) or starts.max() < 1 << 31) else np.int64
    return np.repeat((starts - (ends - lengths)).astype(kind), lengths) + np.arange(total, dtype=kind)

