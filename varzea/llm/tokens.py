"""Exact BPE encoding and decoding of texts of any length.

Long texts are cut in halves until the leaves are short, wherever the cut
falls. The leaves are encoded in parallel, and neighbours are joined again in
a tree: a window around each join is encoded anew and grown until it agrees
with the encodings of both sides. Whether two neighbouring BPE tokens may
stand together depends on these two alone, so one token on which the old and
new encoding agree on either side makes the joined sequence exact.

Within a leaf, the encoder works once per distinct word: the tokenizers served
here drop white space and never join characters across it.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varzea.llm.words import LOWER, SPACE, ranges, split_words, text_slices

# Characters of a leaf: longer texts are cut.
LEAF_CHARS = 32_768
# Characters on each side of the first window around a join; longer than any special token.
WINDOW_CHARS = 64
# Words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

WHITE = bytes(SPACE if b in b"\t\n\v\f\r" else b for b in range(256))
WHITE_LOWER = WHITE.translate(LOWER)

_LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 0
# Marks that always end a run of letters. An apostrophe may start a contraction,
# and < | > belong to special tokens.
_KINDS = np.array(
    [
        _LETTER if chr(b).isalpha() and b < 128 else _DIGIT if 48 <= b <= 57 else _MARK if 33 <= b < 127 and b not in b"'<|>" else _OTHER
        for b in range(256)
    ],
    np.uint8,
)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Bytes before which the tokenizer starts a new word: around digits, and between letters and marks."""
    kinds = _KINDS[data]
    # Two-byte letters of Latin-1: C3 80 to C3 BF without the signs C3 97 and C3 B7.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    cuts = np.zeros(len(data), bool)
    left, right = kinds[:-1], kinds[1:]
    cuts[1:] = (left == _DIGIT) | (right == _DIGIT) | ((left != right) & (left != _OTHER) & (right != _OTHER))
    return cuts


class WordTokenizer:
    """Token ids of texts, with the tokens of words seen before kept in memory.

    ``path`` names a tokenizers JSON file of a BPE model with word ends that
    drops white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._model = self._whole.model
        self._model._resize_cache(0)
        self._known: dict[bytes, bytes] = {}  # ids as 32-bit numbers
        size = self._whole.get_vocab_size(with_added_tokens=True)
        self._strings = np.array([self._whole.id_to_token(i) for i in range(size)], object)

    def encode(self, text: str) -> list[int]:
        return self._whole.encode(text, add_special_tokens=False).ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` as the tokenizer's own decoder gives it."""
        if self._whole.decoder is not None:
            return self._whole.decode(ids.tolist(), skip_special_tokens=False)
        # Without a decoder, the text is the tokens with spaces between them.
        return " ".join(self._strings[ids].tolist())

    def ids_of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words one after another, and the number of each word's ids."""
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        others = []
        for word in words:
            if word not in known:
                if word.isalpha() and word.islower():
                    known[word] = array("I", [t.id for t in self._model.tokenize(word.decode())]).tobytes()
                else:
                    others.append(word)
        if others:
            encoded = self._whole.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
            known.update(zip(others, (array("I", e.ids).tobytes() for e in encoded), strict=True))
        ids = [known[w] for w in words]
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and where those of each text begin."""
        words = split_words(texts, WHITE_LOWER, _cuts)
        if b"<|" in b" ".join(words.vocabulary):  # special tokens are told apart by case
            words = split_words(texts, WHITE, _cuts)
        ids, counts = self.ids_of_words(words.vocabulary)
        lengths = counts[words.codes]
        tokens = ids[ranges((np.cumsum(counts) - counts)[words.codes], lengths)]
        return tokens, np.concatenate([[0], np.cumsum(lengths)])[words.first]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _agreed(old: list[int], context: list[int], window: list[int]) -> int | None:
    """Position in ``context`` of a token on which all three encodings agree.

    ``old`` and ``context`` end at the same character, ``context`` and
    ``window`` start at the same one, so equal tokens counted from there lie at
    the same place in the text.
    """
    shared = _common_prefix(old[::-1], context[::-1])
    at = len(context) - shared
    return at if at < _common_prefix(context, window) else None


def _common_prefix(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def join_encodings(left: tuple[str, list[int]], right: tuple[str, list[int]], encode) -> tuple[str, list[int]]:
    """The text and exact encoding of two neighbouring pieces of a text.

    Each piece is its text and that text's own encoding.
    """
    (left_text, left_ids), (right_text, right_ids) = left, right
    size = WINDOW_CHARS
    while size < max(len(left_text), len(right_text)):
        before, after = left_text[-size:], right_text[:size]
        window = encode(before + after)
        a, b = encode(before), encode(after)
        i = _agreed(left_ids[-len(a) :], a, window)
        j = _agreed(right_ids[: len(b)][::-1], b[::-1], window[::-1]) if i is not None else None
        if j is not None and i + j < len(window):
            kept_left = left_ids[: len(left_ids) - (len(a) - i)]
            return left_text + right_text, kept_left + window[i : len(window) - j] + right_ids[len(b) - j :]
        size *= 2
    return left_text + right_text, encode(left_text + right_text)


def encode_in_tree(leaves: list[tuple[str, list[int]]], encode) -> list[int]:
    """The encoding of a whole text from its encoded leaves, joined pair by pair."""
    while len(leaves) > 1:
        pairs = [join_encodings(a, b, encode) for a, b in zip(leaves[::2], leaves[1::2], strict=False)]
        leaves = pairs + leaves[2 * len(pairs) :]
    return leaves[0][1] if leaves else []


def encode_texts(docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add ``token_ids`` (array of int) to (doc_id, text), and drop the text.

    One row comes back for each row, repeated ids included. NULL and empty
    texts have no tokens. Texts of more than ``leaf_chars`` characters are
    encoded as leaves in several tasks.
    """
    short, leaves = _rows_and_leaves(docs, leaf_chars)
    encoded = _with_ids(short, tokenizer_path).select("doc_id", "token_ids")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_path).encode
        for doc_id, ids in _joined_leaves(batches, encode):
            yield pa.RecordBatch.from_arrays([doc_id, pa.array([ids], pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return encoded.unionByName(_gathered(leaves, tokenizer_path).mapInArrow(join, encoded.schema))


def round_trip_digests(docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encode and decode each text of (doc_id, text) and keep only digests of both.

    Returns doc_id, ``n_tokens``, ``ids_sha256`` of the ids in decimal with
    spaces between them, and ``decoded_sha256`` of the text they decode to.
    Tokens never leave the task that makes them, except those of long texts'
    leaves. Rows are treated as by :func:`encode_texts`.
    """
    short, leaves = _rows_and_leaves(docs, leaf_chars)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digests(tokenizer: WordTokenizer, doc_ids: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
        sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
        columns = [list(map(len, texts)), [sha256(" ".join(map(str, t.tolist()))) for t in texts], [sha256(tokenizer.decode(t)) for t in texts]]
        kinds = [pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, columns, kinds)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in text_slices(batches, "text"):
            ids, first = tokenizer.encode_texts(batch["text"])
            yield digests(tokenizer, batch["doc_id"], np.split(ids, first[1:-1]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for doc_id, ids in _joined_leaves(batches, tokenizer.encode):
            yield digests(tokenizer, doc_id, [np.array(ids, np.int64)])

    return short.mapInArrow(whole, schema).union(_gathered(leaves, tokenizer_path).mapInArrow(join, schema))


def _rows_and_leaves(docs: DataFrame, leaf_chars: int) -> tuple[DataFrame, DataFrame]:
    """The rows with short texts, and the others' texts in leaves."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    leaves = (
        rows.where(F.length("text") > leaf_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "row", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}"), F.lit(0))).alias("leaf", "text"))
        .repartition("row", "leaf")
    )
    return rows.where(F.length("text") <= leaf_chars), leaves


def _gathered(leaves: DataFrame, tokenizer_path: str) -> DataFrame:
    """The encoded leaves of each text in order."""
    return (
        _with_ids(leaves, tokenizer_path)
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("leaf", "text", "token_ids"))).alias("leaves"))
    )


def _joined_leaves(batches: Iterator[pa.RecordBatch], encode) -> Iterator[tuple[pa.Array, list[int]]]:
    """The id and the whole encoding of each text of :func:`_gathered`."""
    for batch in batches:
        for i in range(len(batch)):
            one = batch.slice(i, 1)
            yield one["doc_id"], encode_in_tree([(leaf["text"], leaf["token_ids"]) for leaf in one["leaves"][0].as_py()], encode)


def _with_ids(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in text_slices(batches, "text"):
            ids, first = tokenizer.encode_texts(batch["text"])
            yield batch.append_column("token_ids", pa.ListArray.from_arrays(first.astype(np.int32), ids.view(np.int32)))

    return texts.mapInArrow(encode, f"{_ddl(texts)}, token_ids array<int>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def decode_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, special tokens included (NULL ids: NULL)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            texts = [None if ids is None else tokenizer.decode(ids) for ids in _lists(batch["token_ids"])]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, f"{_ddl(encoded)}, decoded string")


def _lists(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    for item in column:
        yield item.values.to_numpy() if item.is_valid else None
