"""Operators that work on one text at a time, against plain Python versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from varzea.llm import language, licenses, packing, tokens, toxicity
from varzea.llm.words import ALPHANUMERIC, split_words

ODD = [None, "", "  \n", "Don't 'quit's", "é, a≠b", "12é3 ½", "x<|endoftext|>Y", "<|ENDOFTEXT|>", "ΟΔΟΣ. İ", "á b", "😀ok"]


def sample_texts(seed, count):
    rng = random.Random(seed)
    parts = ["the", "ing", "É", "'s", ". ", " ", "\n", "12", "́", "<|endoftext|>", "ab", "-", ","]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(count)]


def test_words_match_a_pattern():
    texts = [*ODD, *sample_texts(1, 200)]
    words = split_words(pa.array(texts), ALPHANUMERIC)
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = [words.vocabulary[c].decode() for c in words.codes[words.first[i] : words.first[i + 1]]]
        assert own == pattern.findall(lowered)


def test_encoding_and_decoding_equal_the_tokenizer(frame, tokenizer_file):
    rng = random.Random(5)
    unsplit = "".join(rng.choices("abcdeinrst", k=3000))  # a run of letters cut into many leaves
    texts = [*ODD, *sample_texts(2, 60), unsplit, " ".join(sample_texts(3, 40)), unsplit]
    plain = Tokenizer.from_file(tokenizer_file)
    encoded = tokens.encode_texts(frame(list(enumerate(texts))), tokenizer_file, leaf_chars=250)
    rows = {r.doc_id: r for r in tokens.decode_tokens(encoded, tokenizer_file).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids
        assert rows[i].decoded == plain.decode(ids, skip_special_tokens=False)
    assert tokens.encode_texts(frame([]), tokenizer_file).count() == 0
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = tokens.round_trip_digests(frame(list(enumerate(texts))), tokenizer_file, leaf_chars=250).collect()
    assert {tuple(r) for r in digests} == {
        (i, len(r.token_ids), sha256(" ".join(map(str, r.token_ids))), sha256(r.decoded)) for i, r in rows.items()
    }
    assert len(digests) == len(texts) and tokens.round_trip_digests(frame([]), tokenizer_file).count() == 0


def test_packing_covers_every_document_without_padding(frame, tokenizer_file):
    texts = [*ODD, *sample_texts(4, 300), " ".join(sample_texts(6, 300))]
    rows = list(enumerate(texts))
    packed = packing.pack_documents(frame(rows), tokenizer_file, end_id=2, capacity=256).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
        documents[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))

    def gapless_length(pieces):
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
        return at

    assert {i: gapless_length(p) for i, p in documents.items()} == {i: len(x) for i, x in ids.items()}
    lengths = [gapless_length(p) for p in sequences.values()]
    assert max(lengths) <= 256
    padding = sum(256 - n for n in lengths if n & (n - 1))
    assert padding < 0.05 * sum(lengths)
    assert packing.pack_documents(frame([]), tokenizer_file, end_id=2).count() == 0


def test_license_templates():
    automaton = licenses.compile_template("licensed [[under {{who:2}}]] the mit license")
    match = lambda text: automaton.longest_match(iter(text.encode().split()))
    assert match("licensed the mit license now") == 4
    assert match("licensed under a b the mit license") == 7
    assert match("licensed under the mit license") == 5
    assert match("licensed under a b c the mit license") == 0
    assert match("licensed the bsd license") == 0
    with pytest.raises(ValueError):
        licenses.compile_template("[[all optional]]").first_words()


def test_license_report(frame):
    texts = ["Released under the MIT License. mit-license", None, "", "Apache; license! GENERAL public license", "mit licenses"]
    rows = {r.doc_id: r for r in licenses.license_report(frame(list(enumerate(texts)))).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 3, 5, "mit")
    assert rows[0].labels == "mit,mit-notice"
    assert (rows[3].n_words, rows[3].n_base, rows[3].base_labels) == (5, 2, "apache,gpl")
    for i in (1, 2, 4):
        assert (rows[i].n_base, rows[i].first_word, rows[i].labels, rows[i].score) == (0, None, "", 0.0)


def test_published_license_wording(frame):
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as"
        " published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and"
        " the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n{}"
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,'
        " BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
    )
    names = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission.\n"
    )
    wording = [
        ("gpl-2.0", grant.format("General Public", "2")),
        ("gpl-3.0", grant.format("General Public", "3")),
        ("lgpl-2.1", grant.format("Lesser General Public", "2.1")),
        ("lgpl-3.0", grant.format("Lesser General Public", "3")),
        ("agpl-3.0", grant.format("Affero General Public", "3")),
        ("apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
        ("bsd-2-clause", bsd.format("")),
        ("bsd-3-clause", bsd.format(names)),
        ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
        ("cc-by-sa-3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ]
    files = resources.files("varzea.llm").joinpath("license_texts").iterdir()
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8").replace("http:", "https:")) for f in files]
    rows = licenses.license_report(frame([(i, t) for i, (_, t) in enumerate(wording + whole)])).collect()
    labels = {r.doc_id: set(r.labels.split(",")) - set(licenses.PHRASES) for r in rows}
    assert labels == {i: {label} for i, (label, _) in enumerate(wording + whole)}
    assert len(whole) == 6 and all(r.score == 1 for r in rows if r.doc_id >= len(wording))


def test_toxicity_on_held_out_texts(spark, frame):
    # The words and labels are made up for the test.
    rng = random.Random(8)
    calm, rude = [f"w{i}" for i in range(300)], ["rotten", "vile", "foul"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = rng.choices(calm, k=60) + rng.choices(rude, k=4) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame([*labels[:700], (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame(rows), known)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame([*rows, (-1, None), (-2, "")]), model).collect()}
    right = [(scores[i] >= 0.3) == bool(t) for i, t in labels[700:]]
    assert sum(right) >= 0.95 * len(right)
    assert scores[-1] == scores[-2] < 0.3
    empty = toxicity.fit_toxicity(frame(rows), known.limit(0))
    assert all(r.score < 1e-9 for r in toxicity.score_toxicity(frame(rows[:3]), empty).collect())


def test_no_document_is_toxic_without_labels(spark, frame, scratch):
    docs = frame([(1, "a b"), (2, None)])
    for name, labels in (("none", []), ("others", [(7, 1)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        with pytest.warns(UserWarning, match="no document has a label"):
            assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}").count() == 2


def test_language_on_held_out_texts(frame):
    # Invented words from syllables that differ between the two languages.
    rng = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "ö"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(20)), x) for i in range(60) for x in syllables]
    schema = "doc_id long, text string, lang string"
    models = language.fit_languages(frame([*rows[:80], (1, None, "aa"), (2, "xx", None), (3, "", "bb")], schema))
    assert set(models) == {"aa", "bb"}
    odd = [(-1, None, None), (-2, "12 … —", None), (-3, "", None)]
    found = {(r.doc_id, r.lang): r for r in language.predict_language(frame([*rows[80:], *odd], schema), models).collect()}
    assert all(found[i, x].lang_pred == x for i, _, x in rows[80:])
    assert {found[i, None].lang_pred for i in (-1, -2, -3)} == {"und"}
    far = language.predict_language(frame([(1, "zzqx zqqz", None)], schema), models, reject_above=1.5)
    assert far.first().lang_pred == "und"
    probabilities = np.exp(models["aa"].log_probabilities(models["aa"].grams[-1]))
    assert ((probabilities > 0) & (probabilities <= 1)).all()


def test_rare_ngrams_count_in_full(frame, monkeypatch):
    # Invented words; with the larger share, most of their n-grams are rare.
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklabcd"}
    rows = [(i, " ".join("".join(rng.choices(letters[x], k=5)) for _ in range(12)), x) for i in range(40) for x in letters]
    rows += [(50, None, "aa"), (51, "12 …", None), rows[0]]
    docs = frame(rows, "doc_id long, text string, lang string")
    found = []
    for share in (0.0, 0.002, 1.0):
        monkeypatch.setattr(language, "COMMON_SHARE", share)
        models = language.fit_languages(docs)
        assert (models.common is None) == (share == 0)
        for limit in (None, 1.0):
            predicted = language.predict_language(docs, models, limit).collect()
            found.append(sorted((r.doc_id, r.lang or "", r.lang_pred, round(r.score, 9)) for r in predicted))
    assert len(found[0]) == len(rows) and found[0] == found[2] == found[4] and found[1] == found[3] == found[5]
    assert len({x[2] for x in found[0]}) == 4 and found[0] != found[1]


def test_probabilities_equal_a_plain_model(frame):
    words = ["abab", "abc", "cab", "bca", "é"]
    models = language.fit_languages(frame([(1, " ".join(words), "aa")], "doc_id long, text string, lang string"))
    uses = Counter(f"   {w} "[i : i + 4] for w in words for i in range(len(w) + 1))

    def probability(gram, level):
        if not gram:
            return 1 / (len({g[-1] for g in uses}) + 1)
        after = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
        shorter = probability(gram[1:], Counter(g[1:] for g in level))
        total = sum(after.values())
        return (max(level[gram] - 0.75, 0) + 0.75 * len(after) * shorter) / total if total else shorter

    for gram in [*uses, "abca", "zzzz", "abz "]:
        number = sum((0 if c == " " else ord(c)) << 16 * i for i, c in enumerate(reversed(gram)))
        assert np.isclose(np.exp(models["aa"].log_probabilities(np.array([number], np.uint64)))[0], probability(gram, uses))
