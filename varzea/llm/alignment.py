"""Aligning the tokens that two tokenizers give one text.

Wherever a token of both ends at the same byte, the tokens before it form a
closed group. A stretch of text yields a fragment: tokens up to the first common
end (whose group may have begun earlier), closed groups, and tokens after the
last common end. Joining neighbouring fragments is associative, so that very
long texts are cut into parts, aligned in parallel and joined in a tree.

Both tokenizers start afresh at a single space between two characters. The
stretches between such spaces repeat often and are aligned once each.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from sentencepiece import SentencePieceProcessor

from varzea.llm.storage import stored
from varzea.llm.words import SPACE, ranges, text_bytes, text_slices
from varzea.operators import equi_join

# Texts of more characters are cut into parts of about this many.
PART_CHARS = 65_536
# Text bytes aligned at once: all their distinct stretches are in memory with the tokens of both tokenizers.
SLICE_BYTES = 1_500_000
# Neighbouring fragments that one task joins.
JOINED_PARTS = 8
# Distinct linked pairs whose counts are sent to every executor, at about 20 bytes each.
BROADCAST_PAIRS = 2_000_000

# What a byte-level BPE never joins: contractions, and letters, digits, signs and spaces among each other.
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = "doc_id {kind}, n_a long, n_b long, groups string, links array<long>"

# Places where a token of the byte-level tokenizer surely ends: after a letter, before an ASCII sign or digit.
_BYTE_CUT = re.compile(r"(?<=[A-Za-z])(?=[\x00-@\[-`{-\x7f])")
# The same for the piece tokenizer: before a single space.
_PIECE_CUT = re.compile(r"(?<=[!-~])(?= [!-~])")


@dataclass(frozen=True)
class Open:
    """Tokens of a group that is not closed: their ids, and the byte at which each ends."""

    a: list[int] = field(default_factory=list)
    a_ends: list[int] = field(default_factory=list)
    b: list[int] = field(default_factory=list)
    b_ends: list[int] = field(default_factory=list)

    def __add__(self, other: Open) -> Open:
        return Open(self.a + other.a, self.a_ends + other.a_ends, self.b + other.b, self.b_ends + other.b_ends)

    def part(self, a: slice, b: slice) -> Open:
        return Open(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])


@dataclass(frozen=True)
class Closed:
    """Groups in order: their text ``a,a|b;a|b,b``, the two ids that end together in each, and the tokens."""

    text: str = ""
    links: tuple[int, ...] = ()
    n_a: int = 0
    n_b: int = 0

    def __add__(self, other: Closed) -> Closed:
        text = f"{self.text};{other.text}" if self.text and other.text else self.text or other.text
        return Closed(text, self.links + other.links, self.n_a + other.n_a, self.n_b + other.n_b)


@dataclass(frozen=True)
class Fragment:
    """Aligned tokens of a stretch of text. Without a common end, ``head`` holds all tokens."""

    head: Open
    closed: Closed = Closed()
    tail: Open | None = None


START = Fragment(Open(), tail=Open())


def _groups(tokens: Open, ends: list[tuple[int, int]]) -> Closed:
    """The groups that end after the given numbers of tokens."""
    texts, links, i, j = [], [], 0, 0
    for a, b in ends:
        texts.append(f"{','.join(map(str, tokens.a[i:a]))}|{','.join(map(str, tokens.b[j:b]))}")
        links.append(tokens.a[a - 1] << 32 | tokens.b[b - 1])
        i, j = a, b
    return Closed(";".join(texts), tuple(links), i, j)


def align(tokens: Open) -> Fragment:
    """The fragment of a stretch of text that may begin within a group."""
    place = {end: j for j, end in enumerate(tokens.b_ends, 1)}
    ends = [(i, place[end]) for i, end in enumerate(tokens.a_ends, 1) if end in place]
    if not ends:
        return Fragment(tokens)
    (i, j), (k, m) = ends[0], ends[-1]
    inner = tokens.part(slice(i, k), slice(j, m))
    closed = _groups(inner, [(a - i, b - j) for a, b in ends[1:]])
    return Fragment(tokens.part(slice(i), slice(j)), closed, tokens.part(slice(k, None), slice(m, None)))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches. A token may end where one on the other side of the border does."""
    middle = align((left.head if left.tail is None else left.tail) + right.head)
    if middle.tail is None:  # no common end on the right either
        return middle if left.tail is None else replace(left, tail=middle.head)
    tail = middle.tail if right.tail is None else right.tail
    if left.tail is None:
        return Fragment(middle.head, middle.closed + right.closed, tail)
    first = _groups(middle.head, [(len(middle.head.a), len(middle.head.b))])
    return Fragment(left.head, left.closed + first + middle.closed + right.closed, tail)


def groups_of(fragment: Fragment | None) -> Closed | None:
    """All groups of a whole text; None unless they hold all of its tokens."""
    whole = fragment and join(START, fragment)
    return whole.closed if whole and whole.tail == Open() else None


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Groups:
    """The groups of several stretches: their text, and the numbers of links and tokens. ``links`` holds all in order."""

    texts: list[str]
    sizes: np.ndarray
    links: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


class TokenPair:
    """Two tokenizers: a byte-level BPE in a tokenizers file, and a SentencePiece model that adds a first space."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            found = json.load(file)
        alphabet, special = byte_alphabet(), {t["content"] for t in found["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in found["model"]["vocab"].items() if t not in special}
        merges = [ranks[bytes(alphabet[c] for c in "".join(m).replace(" ", ""))] for m in found["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError(f"the tokens of {byte_path} are not numbered in the order of their merges")
        # Special tokens' strings within a text are ordinary text here.
        self._a = tiktoken.Encoding("bytes", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = pieces = SentencePieceProcessor(model_file=piece_path)
        names = list(map(pieces.id_to_piece, range(len(pieces))))
        self._b_bytes = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # Whether no piece reaches over a space, so that the pieces on either side do not depend on each other.
        self.cuts = not any(re.search("[^▁]▁", p) for p in names)

        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = list(map(len, ranks))
        self._b_sizes = np.array(list(map(len, self._b_bytes)), np.int64)
        named = lambda count, ends: np.array([[f"{i}{end}" for i in range(count)] for end in ends], object)
        self._a_names, self._b_names = named(len(self._a_sizes), ",|"), named(len(names), ",;\n")

    def _pieces(self, texts: list[str]) -> list[list[int] | None]:
        """The pieces of each text; None where they do not spell it and the space before it."""
        found, data = self._b.encode(texts, num_threads=1), self._b_bytes
        return [p if b"".join([data[i] for i in p]) == (f" {t}".encode() if t else b"") else None for p, t in zip(found, texts, strict=True)]

    def tokens(self, a_text: str, b_text: str, a_start: int, b_start: int) -> Open | None:
        """The tokens of stretches of text from the given bytes on; None where they do not spell the text.

        The stretch of the piece tokenizer is given without its first space.
        """
        a, (b,) = self._a.encode_ordinary(a_text), self._pieces([b_text])
        ends = lambda sizes, ids, start: (np.cumsum(sizes[np.array(ids, int)]) + start).tolist()
        return None if b is None else Open(a, ends(self._a_sizes, a, a_start), b, ends(self._b_sizes, b, b_start))

    def groups(self, stretches: list[bytes]) -> tuple[Groups, np.ndarray]:
        """The groups of each stretch with a space before it, and whether it is spelt; if not, it has none."""
        texts = [s.decode() for s in stretches]
        pieces = self._pieces(texts)
        spelt = np.array([p is not None for p in pieces], bool)
        own = [self._a.encode_ordinary(f" {t}") if p is not None else [] for t, p in zip(texts, pieces, strict=True)]
        pieces = [p or [] for p in pieces]
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (own, pieces))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((own, n_a), (pieces, n_b)))
        del own, pieces, texts  # far larger than the arrays
        # All stretches one after another: both tokenizers' bytes run in step.
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        last = np.searchsorted(b_ends, a_ends)
        closes = b_ends[last] == a_ends if len(b) else np.zeros(0, bool)
        a_last, b_last = np.flatnonzero(closes), last[closes]
        b_closes = np.zeros(len(b), np.int64)
        b_closes[b_last] = 1
        b_closes[(np.cumsum(n_b) - 1)[n_b > 0]] = 2
        # Within a group, the tokens of a come before those of b.
        a_place = np.arange(len(a)) + np.append(0, b_last + 1)[np.cumsum(closes) - closes]
        b_place = np.arange(len(b)) + (a_last + 1)[np.searchsorted(b_last, np.arange(len(b)))]
        named = np.empty(len(a) + len(b), object)
        named[a_place], named[b_place] = self._a_names[closes.astype(int), a], self._b_names[b_closes, b]
        found = iter("".join(named.tolist()).split("\n"))
        sizes = np.diff(np.searchsorted(a_last, np.concatenate([[0], np.cumsum(n_a)])))
        return Groups([next(found) if ok else "" for ok in spelt.tolist()], sizes, a[a_last] << 32 | b[b_last], n_a, n_b), spelt


@lru_cache(maxsize=1)
def load_pair(byte_path: str, piece_path: str) -> TokenPair:
    return TokenPair(byte_path, piece_path)


def stretches(texts: pa.Array, cut: bool = True) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The texts cut at single spaces between two characters.

    Returns where each text's stretches begin, the stretches as positions in
    a vocabulary, and the vocabulary. Only spaces beside printable ASCII and
    the letters of Latin-1 count, which surely are no white space.
    """
    raw, at = text_bytes(texts)
    data = np.frombuffer(raw, np.uint8)
    if not len(data):
        return np.zeros(len(at), np.int64), np.zeros(0, np.int64), []
    solid = (data > SPACE) & (data < 127)
    before, after = solid.copy(), solid | (data == 0xC3)
    before[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 128)
    spaces = np.zeros(len(data), bool)
    if cut:
        spaces[1:-1] = (data[1:-1] == SPACE) & before[:-2] & after[2:]
        spaces[at[(at > 0) & (at < len(data))]] = False
        spaces[at[at > 0] - 1] = False
    begins = np.append(False, spaces[:-1])
    begins[at[at < len(data)]] = True
    starts = np.flatnonzero(begins)
    removed = np.concatenate([[0], np.cumsum(spaces)])
    offsets = np.append(starts - removed[starts], len(data) - removed[-1])
    found = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~spaces])]
    ).dictionary_encode()
    return np.searchsorted(starts, at), found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Align the tokens that two tokenizers give each text of (doc_id, text).

    Returns a row for each row: doc_id, the numbers of tokens ``n_a`` and
    ``n_b``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``, ids in order), and for
    each group in ``links`` the two ids that end it, a * 2**32 + b. NULL and
    empty texts, and those that either tokenizer does not spell exactly, have
    no tokens. Texts of more than ``part_chars`` characters are aligned in parts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_path, piece_path)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            first, codes, vocabulary = stretches(batch["text"], pair.cuts)
            groups, spelt = pair.groups(vocabulary)
            texts = np.array(groups.texts, object)[codes].tolist()
            good = np.diff(np.concatenate([[0], np.cumsum(~spelt[codes])])[first]) == 0
            used = np.repeat(good, np.diff(first))
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(np.where(used, values[codes], 0))])[first])
            begins = (np.cumsum(groups.sizes) - groups.sizes)[codes]
            links = groups.links[ranges(begins, np.where(used, groups.sizes[codes], 0))]
            spans = zip(first[:-1].tolist(), first[1:].tolist(), good.tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(total(groups.n_a)),
                    pa.array(total(groups.n_b)),
                    pa.array([";".join(texts[a:b]) if ok else "" for a, b, ok in spans], pa.string()),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(total(groups.sizes))]).astype(np.int32), links),
                ],
                ["doc_id", "n_a", "n_b", "groups", "links"],
            )

    short = rows.where(F.length("text") <= part_chars).mapInArrow(whole, ALIGNED.format(kind=kind))
    return short.union(_align_in_parts(rows.where(F.length("text") > part_chars), byte_path, piece_path, part_chars, kind))


def parts_of(text: str, size: int) -> Iterator[tuple[int, str, int, str, int]]:
    """Cut a text for both tokenizers: number, stretch and first byte of each, after the next safe place from every ``size``-th character on."""
    text = f" {text}"
    a = b = a_byte = b_byte = 0
    for number, start in enumerate(range(size, len(text) + size, size)):
        found = [cut.search(text, start) for cut in (_BYTE_CUT, _PIECE_CUT)] if start < len(text) else [None, None]
        a_end, b_end = (m.start() if m else len(text) for m in found)
        a_text, b_text = text[a:a_end], text[b:b_end]
        yield number, a_text, a_byte, b_text[1:], b_byte
        a, b, a_byte, b_byte = a_end, b_end, a_byte + len(a_text.encode()), b_byte + len(b_text.encode())


def _align_in_parts(long: DataFrame, byte_path: str, piece_path: str, part_chars: int, kind: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = part_chars if load_pair(byte_path, piece_path).cuts else 1 << 40
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                parts = [(row.as_py(), doc_id.as_py(), *part) for part in parts_of(text.as_py(), size)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*parts), schema, strict=True)], schema=schema)

    def align_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_path, piece_path)
        for batch in batches:
            tokens = map(pair.tokens, *(batch[c].to_pylist() for c in ("a_text", "b_text", "a_start", "b_start")))
            fragments = pa.array([pickle.dumps(t and align(t)) for t in tokens], pa.binary())
            yield batch.select(["row", "doc_id", "part"]).append_column("fragment", fragments)

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = pa.array([pickle.dumps(_joined(parts)) for parts in batch["parts"]], pa.binary())
            yield batch.drop_columns(["parts"]).append_column("fragment", fragments)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [groups_of(_joined(parts)) or Closed() for parts in batch["parts"]]
            columns = [pa.array([g.n_a for g in found]), pa.array([g.n_b for g in found]), pa.array([g.text for g in found])]
            links = pa.array([g.links for g in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, links], ["doc_id", "n_a", "n_b", "groups", "links"])

    number, text = pa.int64(), pa.string()
    ids = [("row", number), ("doc_id", to_arrow_type(long.schema["doc_id"].dataType)), ("part", number)]
    schema = pa.schema([*ids, ("a_text", text), ("a_start", number), ("b_text", text), ("b_start", number)])
    cuts = long.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, from_arrow_schema(schema))
    fragment = f"row long, doc_id {kind}, part long, fragment binary"
    fragments = cuts.repartition("row", "part").mapInArrow(align_parts, fragment)
    neighbours = lambda fragments: fragments.groupBy("row", "doc_id", F.floor(F.col("part") / JOINED_PARTS).cast("long").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("part").alias("number"), "fragment"))).alias("parts")
    )
    longest = long.agg(F.max(F.length("text"))).first()[0] or 0
    parts = longest // part_chars + 1
    while parts > JOINED_PARTS:
        fragments = neighbours(fragments).mapInArrow(join_parts, fragment)
        parts = -(-parts // JOINED_PARTS)
    return neighbours(fragments).mapInArrow(finish, ALIGNED.format(kind=kind))


def _joined(parts: pa.ListScalar) -> Fragment | None:
    fragments = [pickle.loads(p["fragment"]) for p in parts.as_py()]
    return None if None in fragments else reduce(join, fragments)


def link_statistics(aligned: DataFrame) -> DataFrame:
    """Weigh the links of each row of (links, ...) by how often the whole table links the same two ids.

    Replaces ``links`` by ``n_links``, ``n_best`` (links with the most frequent
    partner of their b id, ties included) and ``count_sum`` (sum of the links' counts).
    """
    kept = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = kept.select("row", F.explode("links").alias("pair"))
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("uses")), "link-counts")
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    most = counts.groupBy(b_id.alias("b")).agg(F.max("uses").alias("most"))
    weighed = counts.join(most, b_id == F.col("b")).select("pair", "uses", (F.col("uses") == F.col("most")).alias("best"))
    sums = (
        equi_join(links, weighed, ["pair"], max_broadcast_rows=BROADCAST_PAIRS)
        .groupBy("row")
        .agg(F.count_if("best").alias("n_best"), F.sum("uses").alias("count_sum"))
    )
    none = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    others = [c for c in aligned.columns if c != "links"]
    return kept.withColumn("n_links", F.size("links").cast("long")).drop("links").join(sums, "row", "left").select(
        *others, "n_links", none("n_best"), none("count_sum")
    )
