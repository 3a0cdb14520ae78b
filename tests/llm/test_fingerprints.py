"""Winnowed fingerprints against a plain version, and the matches that they guarantee."""

import random

import numpy as np

from varzea.llm import fingerprints


def plain_winnow(text, gram, window):
    """Every run hashed on its own, and every window searched from the right."""
    places = [i for i, c in enumerate(text) for _ in c.encode() if c.isalnum() or ord(c) > 127]
    letters = "".join(c for c in text.lower() if c.isalnum() or ord(c) > 127).encode()
    if not letters:
        return []
    gram = min(gram, len(letters))
    runs = [np.frombuffer(letters[i : i + gram], np.uint8) for i in range(len(letters) - gram + 1)]
    hashes = [int(fingerprints.rolling_hashes(run, gram)[0]) for run in runs]
    window = min(window, len(hashes) // 8 + 1)
    chosen = {min(range(i, i + window), key=lambda j: (hashes[j], -j)) for i in range(len(hashes) - window + 1)}
    return [(hashes[j], places[j]) for j in sorted(chosen)]


def test_winnow_equals_a_plain_version():
    rng = random.Random(5)
    texts = ["", "...", "a", "é" * 40, "ab" * 60, "Same words. " * 9]
    texts += ["".join(rng.choice("ab é.") for _ in range(rng.randint(1, 200))) for _ in range(40)]
    for text in texts:
        for gram, window in ((4, 6), (5, 1), (12, 32)):
            assert list(zip(*map(np.ndarray.tolist, fingerprints.winnow(text, gram, window)), strict=True)) == plain_winnow(text, gram, window)


def test_texts_that_share_enough_letters_share_a_hash_at_the_shared_place():
    rng = random.Random(8)
    own = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    for _ in range(50):
        shared, (a, b) = own(11), (own(rng.randint(0, 30)) for _ in range(2))
        one, other = ({h: p - len(x) for h, p in zip(*fingerprints.winnow(x + shared + own(9), 5, 7), strict=True)} for x in (a, b))
        assert any(0 <= p <= 6 and other.get(h) == p for h, p in one.items())


def test_fingerprints_of_tables(frame):
    long = " ".join(str(i) for i in range(20_000))
    rows = [(1, "One two three four five."), (2, "one two, three FOUR five"), (3, None), (4, ""), (None, long), (5, long), (5, long + " end" * 20)]
    table = frame(rows).withColumnRenamed("text", "a").selectExpr("*", "a AS b", "'one two' AS `with space`")
    found = fingerprints.fingerprint_texts(table, ["a", "b"])
    assert found.columns == table.columns
    likeness = found.select("doc_id", "a", fingerprints.likeness("a", "b").alias("same")).collect()
    assert len(likeness) == len(rows) and all(r.same == 1.0 for r in likeness)
    hashes = [r.a.hashes for r in likeness]
    assert hashes[0] == hashes[1] and hashes[2] == hashes[3] == [] and hashes[4] == hashes[5] != hashes[6]
    assert fingerprints.fingerprint_texts(table.limit(0), ["a"]).count() == 0
