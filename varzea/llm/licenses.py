"""Finding licence wording in texts with templates.

A template is the wording of a licence as words, with two kinds of markup:

* ``[[words]]`` is an optional region, which may be left out;
* ``{{name:n}}`` is a replaceable region of up to n words of any kind, such as
  the names of copyright holders.

A template is compiled into an automaton over words. A place in a text is
accepted when all mandatory words stand there exactly, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.llm.words import ALPHANUMERIC, Words, split_words, text_slices

#: Phrases that name a licence.
PHRASES = {
    "mit": ["mit license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
}

#: Notices and licence texts; their labels are SPDX identifiers in lower case.
TEMPLATES = {
    "mit-notice": ["[[released]] [[licensed]] under the [[terms of the]] mit license"],
    "apache-2.0": ["licensed under the apache license [[version]] 2 0"],
    "gpl-3.0": [
        "licensed under the [[terms of the]] gnu general public license [[as published by the free software foundation]] [[either]] version 3",
    ],
    "cc-by-nc-4.0": ["licensed under [[the]] [[a]] [[creative commons]] cc by nc 4 0"],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "mit": [
        "[[copyright {{holders:30}}]] permission is hereby granted free of charge to any person obtaining a copy of this"
        " software and associated documentation files the software to deal in the software without restriction including"
        " without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the"
        " software and to permit persons to whom the software is furnished to do so subject to the following conditions"
        " the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all"
        " copies or substantial portions of the software"
    ],
}

_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met [[1]] [[a]] redistributions of source code must retain the above copyright notice this"
    " list of conditions and the following disclaimer [[2]] [[b]] redistributions in binary form must reproduce the above"
    " copyright notice this list of conditions and the following disclaimer in the documentation and or other materials"
    " provided with the distribution"
)
_BSD_NAMES = (
    " [[3]] [[c]] neither the name of {{holder:20}} nor the names of {{owner:10}} contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission"
)
_BSD_END = (
    " this software is provided by {{holders:20}} as is and any express or implied warranties including but not limited to"
    " the implied warranties of merchantability and fitness for a particular purpose are disclaimed [[in no event shall"
    " {{liable:20}} be liable for any direct indirect incidental special exemplary or consequential damages including but not"
    " limited to procurement of substitute goods or services loss of use data or profits or business interruption however"
    " caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise"
    " arising in any way out of the use of this software even if advised of the possibility of such damage]]"
)

TEMPLATES["apache-2.0"].append("apache license version 2 0 january 2004")
TEMPLATES["bsd-2-clause"] = [_BSD_START + _BSD_END]
TEMPLATES["bsd-3-clause"] = [_BSD_START + _BSD_NAMES + _BSD_END]
TEMPLATES["mpl-2.0"] = [
    "subject to the terms of the mozilla public license [[v]] [[version]] 2 0",
    "licensed under the [[terms of the]] mozilla public license [[v]] [[version]] 2 0",
    "mozilla public license version 2 0 1 definitions",
]

# Name, version and date of the licences of the GNU project.
for _label, _name, _version, _date in [
    ("gpl-2.0", "general", "2", "june 1991"),
    ("gpl-3.0", "general", "3", "29 june 2007"),
    ("lgpl-2.1", "lesser general", "2 1", "february 1999"),
    ("lgpl-3.0", "lesser general", "3", "29 june 2007"),
    ("agpl-3.0", "affero general", "3", "19 november 2007"),
]:
    _license = f"gnu {_name} public license"
    _grant = f"the [[terms of the]] {_license} [[as published by the free software foundation]] [[either]] version {_version}"
    TEMPLATES.setdefault(_label, []).extend(
        [
            f"licensed under {_grant}",
            f"redistribute it and or modify it under {_grant} [[of the license]] [[or at your option any later version]]",
            f"under the terms of [[the]] version {_version} of the {_license}",
            f"{_license} version {_version} {_date}",
        ]
    )

# Conditions of the Creative Commons licences, by their short and full names.
for _short, _names in {
    "by": ["attribution"],
    "by sa": ["attribution sharealike", "attribution share alike"],
    "by nd": ["attribution noderivatives", "attribution noderivs"],
    "by nc": ["attribution noncommercial", "attribution non commercial"],
    "by nc sa": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
    "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs"],
}.items():
    for _version in ("3 0", "4 0"):
        TEMPLATES.setdefault(f"cc-{_short.replace(' ', '-')}-{_version.replace(' ', '.')}", []).extend(
            [
                f"licensed under [[the]] [[a]] [[creative commons]] cc {_short} {_version}",
                *(f"creative commons {n} {_version} [[international]] [[unported]] [[public]] [[license]]" for n in _names),
                *(f"{n} {_version} {place}" for n in _names for place in ("international", "unported")),
            ]
        )


def full_texts() -> dict[str, list[str]]:
    """Templates of the long licence texts, from the first line after the title to the end of the terms."""
    found = {}
    for file in resources.files("varzea.llm").joinpath("license_texts").iterdir():
        words = " ".join(re.findall("[a-z0-9]+", file.read_text("utf-8").lower()))
        found[file.name.removesuffix(".txt")] = [re.sub(r"\bhttps?\b", "[[http]] [[https]]", words)]
    return found


_MARKUP = re.compile(r"(\[\[|\]\]|\{\{[^:}]*:\d+\}\})")


@dataclass(frozen=True)
class Automaton:
    """``steps[state]`` maps a word to the next state and ``skips[state]`` lists states reached without a word.

    In a state of ``any_word``, every word leads to the next state.
    """

    steps: tuple[tuple[bytes, int] | None, ...]
    skips: tuple[tuple[int, ...], ...]
    any_word: frozenset[int]

    @property
    def final(self) -> int:
        return len(self.steps) - 1

    def closure(self, states: set[int]) -> set[int]:
        found, open_ = set(states), list(states)
        while open_:
            new = set(self.skips[open_.pop()]) - found
            found |= new
            open_ += new
        return found

    def first_words(self) -> set[bytes]:
        starts = self.closure({0})
        if self.final in starts or starts & self.any_word:
            raise ValueError("a template must start with a word, and hold a mandatory one")
        return {self.steps[s][0] for s in starts if self.steps[s]}

    def longest_match(self, words: Iterator[bytes]) -> int:
        """Number of words of the longest accepted beginning of ``words``; 0 if there is none."""
        states, longest = self.closure({0}), 0
        for position, word in enumerate(words, 1):
            moved = {s + 1 for s in states if s in self.any_word or (self.steps[s] and self.steps[s][0] == word)}
            if not moved:
                break
            states = self.closure(moved)
            if self.final in states:
                longest = position
        return longest


def compile_template(template: str) -> Automaton:
    """The automaton of a template; see the module's description for the markup."""
    steps: list[tuple[bytes, int] | None] = []
    skips: dict[int, list[int]] = {}
    any_word, opened = set(), []
    for part in _MARKUP.split(template):
        if part == "[[":
            opened.append(len(steps))
        elif part == "]]":
            skips.setdefault(opened.pop(), []).append(len(steps))
        elif part.startswith("{{"):
            begin, length = len(steps), int(part.rstrip("}").rpartition(":")[2])
            any_word |= set(range(begin, begin + length))
            steps += [None] * length
            for state in range(begin, begin + length):
                skips.setdefault(state, []).append(begin + length)
        else:
            steps += [(w, len(steps) + i + 1) for i, w in enumerate(part.lower().encode().split())]
    if opened:
        raise ValueError("an optional region is not closed")
    steps.append(None)
    return Automaton(tuple(steps), tuple(tuple(skips.get(s, ())) for s in range(len(steps))), frozenset(any_word))


def find_licenses(docs: DataFrame, templates: Mapping[str, list[str]]) -> DataFrame:
    """Every place in (doc_id, text) at which a template is accepted.

    Words are runs of lower-cased ASCII letters, digits and non-ASCII
    characters. Returns a row for each row: its number of words and
    ``matches``, an array of (label, start, length) in words, ordered by start.
    A NULL or empty text has no words.
    """
    compiled = [(label, compile_template(t)) for label, own in templates.items() for t in own]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC)
            matches = _matches(words, compiled)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first), pa.int64()), pa.array(matches, _MATCHES)],
                ["doc_id", "n_words", "matches"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, matches array<struct<start: long, length: long, label: string>>"
    )


_MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("label", pa.string())]))


def _matches(words: Words, compiled: list[tuple[str, Automaton]]) -> list[list[dict]]:
    found: list[set[tuple]] = [set() for _ in words.first[1:]]
    number = {w: i for i, w in enumerate(words.vocabulary)}
    for label, automaton in compiled:
        starts = [number[w] for w in automaton.first_words() if w in number]
        places = np.flatnonzero(np.isin(words.codes, starts)) if starts else []
        for place, text in zip(places, np.searchsorted(words.first, places, side="right") - 1, strict=True):
            following = (words.vocabulary[c] for c in words.codes[place : words.first[text + 1]])
            if length := automaton.longest_match(following):
                found[text].add((int(place - words.first[text]), length, label))
    return [[{"start": s, "length": n, "label": x} for s, n, x in sorted(matches)] for matches in found]


def labels_of(matches: Column) -> Column:
    """The distinct labels of ``matches``, sorted and joined by commas."""
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))


def license_report(docs: DataFrame) -> DataFrame:
    """Licence names and notices in every text of (doc_id, text).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places at which a phrase that names a licence stands; ``labels`` adds the
    notices and licence texts. ``score`` is the share of the text's words that
    the longest accepted wording covers.
    """
    texts = full_texts()
    templates = {k: [*TEMPLATES.get(k, []), *texts.get(k, [])] for k in TEMPLATES.keys() | texts.keys()}
    # Labels that both sets use are told apart by a prefix until the end.
    found = find_licenses(docs, {f"={k}": v for k, v in PHRASES.items()} | templates)
    base = F.transform(
        F.filter("matches", lambda m: m["label"].startswith("=")),
        lambda m: F.struct(m["start"].alias("start"), F.substring(m["label"], 2, 99).alias("label")),
    )
    every = F.transform("matches", lambda m: F.struct(F.ltrim(m["label"], F.lit("=")).alias("label")))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["start"])).alias("last_word"),
        labels_of(F.col("base")).alias("base_labels"),
        labels_of(every).alias("labels"),
        F.when(F.size("matches") > 0, F.array_max(F.transform("matches", lambda m: m["length"])) / F.col("n_words"))
        .otherwise(0.0)
        .alias("score"),
    )
