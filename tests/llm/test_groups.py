"""Operators that compare texts, pages or vectors with each other, against brute force."""

import random
import re
import tempfile
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from varzea.llm import exact_dedup, jaccard_join, near, paragraphs, topk, warc


def words_of(text):
    return re.findall(r"\w+", (text or "").lower())


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def near_copies(seed=1, groups=25):
    rng = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randint(0, 4000)}" for _ in range(rng.randint(3, 160))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 4000)}"
            texts.append(" ".join(copy))
    return [*texts, None, "", "...", texts[0], texts[0].upper()]


def test_exact_groups_compare_bytes_within_a_hash(frame):
    texts = ["a  b", "a\t\nb", "a b ", "a c", None, "", " ", "a c"]
    rows = [(10 - i, t) for i, t in enumerate(texts)]
    expected = defaultdict(list)
    for i, t in rows:
        expected[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    # A hash that is the same for every text must not merge different ones.
    for content_hash in (F.md5, lambda c: F.lit("same")):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(frame(rows), content_hash).collect()}
        assert got == {i: (min(v), len(v), i == min(v)) for v in expected.values() for i in v}
    left = exact_dedup.drop_exact_copies(frame([*rows, rows[0]]))
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(v) for v in expected.values())
    assert left.columns == frame(rows).columns
    assert exact_dedup.exact_groups(frame([])).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(frame):
    rows = [(None, "alone"), (None, "alone"), (None, "b"), (2, "b"), (1, "c"), (1, "d"), (3, "d")]
    left = exact_dedup.drop_exact_copies(frame(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=lambda r: r[1]) == [(None, "alone"), (2, "b"), (1, "c"), (1, "d")]


def test_similar_texts_equal_brute_force(frame):
    rows = list(enumerate(near_copies()))
    sets = {i: shingles(t) for i, t in rows}
    linked = {i: [j for j in sets if j != i and jaccard(sets[i], sets[j]) >= 0.8] for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in linked[i])]) for i in sets}
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_texts(frame(rows)).collect()}
    assert found == {i: (label[i], len(linked[i])) for i in sets}


def test_similar_sets_meet_after_all_splits(frame, monkeypatch):
    # No group counts as small, as with passages that very many texts share.
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 1)
    rng = random.Random(9)
    rows = []
    for i in range(0, 3000, 2):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(94)]
        changed = [*words[:30], "x", *words[31:60], "y", *words[61:]]  # 80 of 100 five-word sequences are common
        rows += [(i, " ".join(words)), (i + 1, " ".join(changed))]
    assert jaccard(shingles(rows[0][1]), shingles(rows[1][1])) == 0.8
    found = jaccard_join.similar_texts(frame(rows)).where("n_links = 1").count() / len(rows)
    assert found >= 0.985  # 0.99 is the aim; 1,500 pairs vary by 0.003


def test_similar_texts_of_odd_tables(frame):
    assert jaccard_join.similar_texts(frame([])).count() == 0
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, None), (2, "x")]
    assert {(r.doc_id, r.class_id) for r in jaccard_join.similar_texts(frame(rows)).collect()} == {(1, 1), (2, 2)}


def test_groups_of_any_size_meet_in_blocks(spark):
    members = spark.range(50).select(F.lit("g").alias("group"), F.col("id").alias("item"))
    blocks = near.in_blocks(members, "group", "item", block=8).groupBy("low", "high").agg(F.collect_list("item").alias("items"))
    met = {(a, b) for r in blocks.collect() for a in r["items"] for b in r["items"]}
    assert len(met) == 50 * 50


def test_linked_members_of_a_group_meet_only_the_others(spark):
    members = spark.range(2000).select(F.lit("g").alias("group"), F.col("id").alias("item"), (F.col("id") >= 20).alias("linked"))
    blocks = near.in_blocks(members, "group", "item", block=8, linked="linked")
    met = {(a, b) for r in blocks.groupBy("low", "high").agg(F.collect_list("item").alias("items")).collect() for a in r["items"] for b in r["items"]}
    assert {(a, b) for a in range(20) for b in range(2000)} <= met
    assert blocks.where("linked").count() == 3 * 1980  # one row for each part of the others, not for each of all 250
    assert near.in_blocks(members.where("linked"), "group", "item", block=8, linked="linked").isEmpty()


def test_a_large_group_of_near_copies_makes_few_links(frame):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(1200):
        copy = list(base)
        copy[rng.randrange(120)] = f"own{i}"
        rows.append((i, " ".join(copy)))
    found = jaccard_join.similar_texts(frame(rows)).collect()
    assert {r.class_id for r in found} == {0} and all(r.n_links == 1199 for r in found)
    # Every member is linked once in its own part of 256, and parts by one link each.
    own = np.repeat(np.arange(2), 256)
    src, dst = near.spanning_links(np.ones((512, 512), bool), own)
    assert (src.tolist(), dst.tolist()) == ([256], [0])
    assert len(near.spanning_links(np.ones((256, 256), bool), own[:256])[0]) == 255


def test_repeated_paragraphs(frame):
    rng = random.Random(3)
    passage = [f"p{rng.randint(0, 900)}" for _ in range(60)]
    changed = [*passage[:30], "other", *passage[31:]]
    own = lambda: " ".join(f"q{rng.randint(0, 10**6)}" for _ in range(70))
    rows = [
        (1, f"{own()}\n{' '.join(passage)}\n{own()}"),
        (2, f"é short line\n{' '.join(passage)}"),
        (3, f"{' '.join(changed)}\n{own()}"),
        (4, own()),
        (5, None),
        (6, ""),
        (7, "short line\nshort line"),
    ]
    found = sorted((r.doc_id, r.kept) for r in paragraphs.repeated_paragraphs(frame(rows)).collect())
    assert found == [(1, True), (2, False), (3, False)]
    left = {r.doc_id: r.text for r in paragraphs.drop_repeated_paragraphs(frame(rows)).collect()}
    texts = dict(rows)
    assert left == texts | {2: "é short line\n", 3: texts[3].split("\n")[1]}
    assert paragraphs.repeated_paragraphs(frame([])).count() == 0


def test_repeated_passages_within_and_across_lines(frame):
    rng = random.Random(6)
    own = lambda n: " ".join(f"é{rng.randint(0, 10**6)}" for _ in range(n))
    passage, short = [f"p{rng.randint(0, 900)}" for _ in range(50)], own(30)
    inside, across = " ".join(passage), "\n".join(" ".join(passage[i : i + 10]) for i in range(0, 50, 10))
    around = [(own(35), own(45)) for _ in range(4)]
    rows = [(i, f"{a} {p} {b}") for i, ((a, b), p) in enumerate(zip(around, [inside, across, inside, short], strict=True))]
    rows += [(4, f"{own(40)} {short} {own(40)}"), (5, "same " * 70)]
    texts = dict(rows)
    found = sorted((r.doc_id, r.kept, texts[r.doc_id][r.start : r.start + r.length]) for r in paragraphs.repeated_paragraphs(frame(rows)).collect())
    assert found == [(0, True, inside), (1, False, across), (2, False, inside)]
    left = {r.doc_id: r.text for r in paragraphs.drop_repeated_paragraphs(frame(rows)).collect()}
    assert left == texts | {i: " ".join(around[i]) for i in (1, 2)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(300)]  # few values, so many ties
    odd = [(1000, None), (1001, [1.0, None, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in topk.top_k(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    for i in range(0, 300, 20):
        scores = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)
        assert found[i] == [(j, -s) for s, j in scores[:7]]
    assert len(found) == 15
    assert topk.top_k(table.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0


def test_archives_store_large_payloads_once(spark):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    payloads = [page, page, page, "small", "small", None, "other" * 300]
    rows = [(f"urn:page:{i}", "response", f"http://a.example/\r\n{i}", None, None, None, p) for i, p in enumerate(payloads)]
    fields = "record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, payload string"
    source, target = (f"{tempfile.mkdtemp(prefix='archive-')}/{name}" for name in ("source", "target"))
    warc.write_archive(spark.createDataFrame(rows, fields), source)
    warc.deduplicate_archive(spark, source, target, order=F.substring_index("record_id", ":", -1).cast("long"))
    records = {int(r.record_id[9:]): r for r in warc.read_archive(spark, target).collect()}
    assert [records[i].record_type for i in range(7)] == ["revisit", "revisit", *["response"] * 5]
    assert {records[i].refers_to for i in (0, 1)} == {"urn:page:2"}
    assert [records[i].payload.decode() for i in range(2, 7)] == [p or "" for p in payloads[2:]]
    sizes = {int(r.record_id[9:]): r.payload_bytes for r in warc.resolve_revisits(warc.read_archive(spark, target, payloads=False)).collect()}
    assert sizes == {i: len((p or "").encode()) for i, p in enumerate(payloads)}
