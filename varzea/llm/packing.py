"""Packing token sequences of documents into training sequences of a fixed length.

Harmonic packing: a document whose length lies between capacity / (k + 1) and
capacity / k belongs to class k, and k documents of a class share a sequence.
Every task fills its own sequences, so no data moves between tasks. The room
that k whole documents leave is filled with a piece of a longer document, and
what is left at the end of a task is laid end to end, the last rest in
sequences whose lengths are powers of two. No sequence needs padding then.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.tokens import load_tokenizer
from varzea.llm.words import text_slices

# Documents shorter than capacity / this share the last class.
CLASSES = 64
# Sequences that may wait for a piece that fills them before the next document is cut for them.
WAITING = 64
# Sequence numbers of a task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 40

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Tokens of a document from ``start`` on that are not placed yet."""

    doc_id: int | None
    ids: np.ndarray
    doc_tokens: int
    start: int = 0

    def __len__(self) -> int:
        return len(self.ids)


@dataclass
class Packer:
    """Places documents in sequences; ``rows`` collects the pieces placed."""

    capacity: int
    first_sequence: int = 0
    rows: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        self._next = self.first_sequence
        self._classes: dict[int, list[Piece]] = defaultdict(list)
        self._holes: deque[tuple[int, int]] = deque()  # sequence, tokens in it
        self._rest: Piece | None = None  # of a cut document, for holes to come

    def add(self, doc: Piece) -> None:
        if len(doc) > self.capacity or len(self._holes) >= WAITING:
            doc = self._fill_holes(doc)
            while len(doc) >= self.capacity:
                doc = self._place(doc, self._new_sequence(), 0, self.capacity)
            if len(doc) and self._rest is None:
                self._rest = doc
                return
        if len(doc):
            self._share(doc)

    def _share(self, doc: Piece) -> None:
        k = min(CLASSES, self.capacity // len(doc))
        group = self._classes[k]
        group.append(doc)
        if len(group) == k:
            sequence, used = self._new_sequence(), 0
            for member in group:
                self._place(member, sequence, used, len(member))
                used += len(member)
            group.clear()
            if used < self.capacity:
                self._holes.append((sequence, used))
                if self._rest is not None:
                    self._rest = self._fill_holes(self._rest)
                    if not len(self._rest):
                        self._rest = None

    def finish(self) -> None:
        """Fill what waits with the documents left over, then lay the others end to end."""
        left = [d for _, group in sorted(self._classes.items()) for d in group]
        if self._rest is not None:
            left.insert(0, self._rest)
        left = [d for d in map(self._fill_holes, left) if len(d)]
        total = sum(map(len, left))
        sizes = [self.capacity] * (total // self.capacity)
        rest = total % self.capacity
        sizes += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        docs = deque(left)
        for size in sizes:
            sequence, used = self._new_sequence(), 0
            while used < size:
                doc = docs.popleft()
                length = min(len(doc), size - used)
                doc = self._place(doc, sequence, used, length)
                used += length
                if len(doc):
                    docs.appendleft(doc)
        # Only sequences that no document could fill stay short: they are padded.
        self._holes.clear()

    def _fill_holes(self, doc: Piece) -> Piece:
        while len(doc) and self._holes:
            sequence, used = self._holes.popleft()
            length = min(len(doc), self.capacity - used)
            doc = self._place(doc, sequence, used, length)
            if used + length < self.capacity:
                self._holes.appendleft((sequence, used + length))
        return doc

    def _place(self, doc: Piece, sequence: int, offset: int, length: int) -> Piece:
        """Put the first ``length`` tokens into a sequence and return the rest."""
        crc = zlib.crc32(doc.ids[:length].astype("<u4").tobytes())
        self.rows.append((doc.doc_id, doc.start, length, crc, doc.doc_tokens, sequence, offset))
        return Piece(doc.doc_id, doc.ids[length:], doc.doc_tokens, doc.start + length)

    def _new_sequence(self) -> int:
        self._next += 1
        return self._next - 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its tokens and then ``end_id``; a NULL or empty text is
    ``end_id`` alone. Returns a row for each piece of a document: where it
    starts in the document, its length and the CRC-32 of its ids (as unsigned
    little-endian 32-bit numbers), the document's tokens, and its sequence and
    offset there. Repeated rows are packed as often as they occur. A
    sequence's pieces lie gapless from offset 0.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in text_slices(batches, "text"):
            ids, first = tokenizer.encode_texts(batch["text"])
            ends = first[1:] + np.arange(1, len(first))
            ids = np.insert(ids, first[1:], end_id)
            start = 0
            for doc_id, end in zip(batch["doc_id"].to_pylist(), ends.tolist(), strict=True):
                # Copied, so that a waiting document does not hold its whole batch.
                packer.add(Piece(doc_id, ids[start:end].copy(), end - start))
                start = end
            yield _pieces(packer)
        packer.finish()
        yield _pieces(packer)

    return docs.select("doc_id", F.col("text")).mapInArrow(pack, PIECES)


def _pieces(packer: Packer) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = list(zip(*packer.rows, strict=True)) or [()] * len(names)
    packer.rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
