"""Aligned tokens against a plain comparison of both tokenizers' whole encodings."""

import os
import random
from collections import Counter
from functools import reduce
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from varzea.llm import alignment, jobs


@pytest.fixture(scope="module")
def paths():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_file(name=jobs.BYTE_TOKENIZER), jobs.tokenizer_file(name=jobs.PIECE_TOKENIZER)


def plain_groups(pair, text):
    """Groups of (a ids, b ids) from the encodings of the whole text, or none if a tokenizer does not spell it."""
    if not text:
        return []
    whole, b = Tokenizer.from_file(jobs.tokenizer_file(name=jobs.BYTE_TOKENIZER)), pair._b.encode(text)
    whole.encode_special_tokens = True
    a, alphabet = whole.encode(f" {text}", add_special_tokens=False).ids, alignment.byte_alphabet()
    spelt = [[bytes(alphabet[c] for c in whole.id_to_token(i)) for i in a], [pair._b_bytes[i] for i in b]]
    if any(b"".join(x) != f" {text}".encode() for x in spelt):
        return []
    a_ends, b_ends = (list(accumulate(map(len, x))) for x in spelt)
    groups, i, j = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def texts():
    rng = random.Random(2)
    words = ["don't", "stop-gap", "naïve", "  two", "spaces  ", "\n", "\t", "日本語", "x" * 30, "12,345.6", "<|endoftext|>", "<s>", "é", "fin.", "🙂", " ", " ", "<0x0A>"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [*made, None, "", " ", "  ", "a ", " a", "a▁b", "\x00", "a b" * 100, "wordwithoutanyspace" * 20, made[0]]


@pytest.mark.parametrize("part_chars", [40, 65_536])
def test_alignment_equals_whole_encodings(frame, paths, part_chars):
    pair = alignment.load_pair(*paths)
    rows = list(enumerate(texts()))
    found = {r.doc_id: r for r in alignment.align_texts(frame(rows), *paths, part_chars=part_chars).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        groups, got = plain_groups(pair, text), found[i]
        assert got.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), text
        assert got.links == [a[-1] << 32 | b[-1] for a, b in groups]
        assert (got.n_a, got.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))


def test_joining_fragments_is_associative(paths):
    pair = alignment.load_pair(*paths)
    text = " ".join(t for t in texts() if t and "▁" not in t and "\x00" not in t)
    parts = list(alignment.parts_of(text, 25))
    fragments = [alignment.align(pair.tokens(a, b, a_start, b_start)) for _, a, a_start, b, b_start in parts]
    assert any(f.head.a and f.tail and f.tail != alignment.Open() for f in fragments)
    whole = reduce(alignment.join, fragments)
    rng = random.Random(1)
    for _ in range(20):
        left = list(fragments)
        while len(left) > 1:
            i = rng.randrange(len(left) - 1)
            left[i : i + 2] = [alignment.join(left[i], left[i + 1])]
        assert left[0] == whole


def test_link_statistics_count_over_all_texts(frame, paths):
    pair = alignment.load_pair(*paths)
    rows = list(enumerate(texts()))
    links = {i: [(a[-1], b[-1]) for a, b in plain_groups(pair, t)] for i, t in rows}
    uses = Counter(pair for own in links.values() for pair in own)
    most = {b: max(n for (_, other), n in uses.items() if other == b) for _, b in uses}
    expected = {i: (len(own), sum(uses[x] == most[x[1]] for x in own), sum(uses[x] for x in own)) for i, own in links.items()}
    aligned = alignment.align_texts(frame(rows), *paths)
    found = alignment.link_statistics(aligned.drop("groups"))
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in found.collect()} == expected
    assert alignment.link_statistics(aligned.limit(0)).count() == 0


def test_repeated_and_missing_ids_keep_their_rows(frame, paths):
    rows = [(None, "a b"), (None, "a b"), (1, "a b"), (1, "other text " * 20)]
    assert sorted(r.n_a for r in alignment.align_texts(frame(rows), *paths, part_chars=50).collect()) == [2, 2, 2, 41]
    assert alignment.align_texts(frame([]), *paths).count() == 0
