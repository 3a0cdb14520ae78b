"""Telling the language of texts with character models.

For each language an interpolated Kneser-Ney model gives the probability of a
character after the characters before it in the same word. A text gets the
language whose model needs the least information for each of its characters.

A word's probability does not depend on its neighbours, so counting and scoring
work on distinct words. An n-gram of four characters is packed into one 64-bit
number, 16 bits for each; 0 stands for the gap between words, and characters
beyond 16 bits share a number with one below.

The models count every n-gram. Each task has what common ones need; the rare
ones of the texts are joined with the counts, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.storage import stored
from varzea.llm.words import LETTERS, ranges, split_words, text_slices
from varzea.operators import materialize, union_all_by_name
from varzea.operators.tables import row_hashes

ORDER = 4
DISCOUNT = 0.75
# An n-gram is common if it makes up this share of all characters. Each task has
# the common ones, at most 1 / COMMON_SHARE, however large the corpus.
COMMON_SHARE = 2e-6
# How much a difference in nats for each character counts towards the score.
SHARPNESS = 10.0
NO_LANGUAGE = "und"

_GAP = " " * (ORDER - 1)


def word_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each character of each word and at the gap after it, and their words' numbers."""
    text = (_GAP + _GAP.join(w.decode("utf-8") for w in words) + _GAP).encode("utf-32-le")
    points = np.frombuffer(text, np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    points[points == 32] = 0
    grams = np.zeros(len(points), np.uint64)
    for back in range(ORDER):
        grams[back:] |= points[: len(points) - back] << np.uint64(16 * back)
    inside = points != 0
    ends = np.zeros_like(inside)
    ends[1:] = inside[:-1] & ~inside[1:]
    owner = np.cumsum(ends) - ends
    wanted = inside | ends
    return grams[wanted], owner[wanted]


def _letter_words(vocabulary: list[bytes]) -> np.ndarray:
    """Flags the words that hold a letter."""
    return np.fromiter((w[0] < 128 or any(map(str.isalpha, w.decode())) for w in vocabulary), bool, len(vocabulary))


@dataclass(frozen=True)
class LanguageModel:
    """Sorted n-grams and contexts by order, of all common n-grams, with what each adds to a probability.

    For n-gram g with context h, p(g) = own(g) + rest(h) * p(g without its first character).
    """

    grams: list[np.ndarray]
    own: list[np.ndarray]
    contexts: list[np.ndarray]
    rest: list[np.ndarray]
    characters: int

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1.0 / self.characters)
        for n in range(1, ORDER + 1):
            key = grams & _mask(n)
            p = _look_up(self.grams[n - 1], self.own[n - 1], key, 0.0) + p * _look_up(
                self.contexts[n - 1], self.rest[n - 1], key >> np.uint64(16), 1.0
            )
        return np.log(p)


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << 16 * n) - 1)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class Languages(dict[str, LanguageModel]):
    """The languages' models in alphabetical order, with the counts behind them.

    ``counts`` has (lang, gram, uses) for n-grams of the longest order.
    ``statistics`` has (part, key, lang, total, kinds): part n for the n-grams of
    n characters, part -n for their contexts and how many kinds of character
    follow. ``common`` are the n-grams for which the models alone are enough;
    None stands for all.
    """

    def __init__(self, models: dict[str, LanguageModel], counts: DataFrame, statistics: DataFrame, common: np.ndarray | None):
        super().__init__(models)
        self.counts, self.statistics, self.common = counts, statistics, common

    def nats(self, grams: DataFrame) -> DataFrame:
        """(gram, lang, nats): the information of each distinct ``gram`` in every language."""
        wanted, short = _with_parts(grams), F.col("part").isin(-2, -1, 1)
        # Very many n-grams share a key of one character, and there are few such keys.
        found = wanted.where(short).join(F.broadcast(self.statistics.where(short)), ["part", "key"])
        found = found.unionByName(wanted.where(~short).join(self.statistics.where(~short), ["part", "key"]))
        orders = range(1, ORDER + 1)
        of = lambda part, column: F.max(F.when(F.col("part") == part, F.col(column)))
        rows = found.groupBy("gram", "lang").agg(
            *[of(n, "total").alias(f"uses{n}") for n in orders],
            *[of(-n, "total").alias(f"total{n}") for n in orders],
            *[of(-n, "kinds").alias(f"kinds{n}") for n in orders],
        )
        p = 1 / (F.col("kinds1") + 1)
        for n in orders:
            own = F.greatest(F.col(f"uses{n}") - DISCOUNT, F.lit(0.0)) / F.col(f"total{n}")
            p = F.coalesce(own, F.lit(0.0)) + F.coalesce(DISCOUNT * F.col(f"kinds{n}") / F.col(f"total{n}"), F.lit(1.0)) * p
        return rows.select("gram", "lang", (-F.log(p)).alias("nats"))

    def typical(self) -> np.ndarray:
        """Nats for a character of the texts that each model was fitted on."""
        nats = self.counts.join(self.nats(self.counts.select("gram").distinct()), ["lang", "gram"])
        found = nats.groupBy("lang").agg(F.sum(F.col("uses") * F.col("nats")) / F.sum("uses"))
        found = dict(map(tuple, found.collect()))
        return np.array([found[lang] for lang in self])


def _signed(mask: np.uint64) -> int:
    return int(np.array(mask).view(np.int64))


def _with_parts(grams: DataFrame) -> DataFrame:
    """(gram, part, key) for all that the probability of each ``gram`` depends on."""
    own = lambda n: F.col("gram").bitwiseAND(F.lit(_signed(_mask(n))).cast("long"))
    pair = lambda part, key: F.struct(F.lit(part).alias("part"), key.alias("key"))
    parts = [x for n in range(1, ORDER + 1) for x in (pair(n, own(n)), pair(-n, F.shiftrightunsigned(own(n), 16)))]
    return grams.select("gram", F.explode(F.array(*parts)).alias("of")).select("gram", "of.part", "of.key")


def _statistics(counts: DataFrame) -> DataFrame:
    """The table ``statistics`` of :class:`Languages`."""
    tables, level = [], counts.select("lang", F.col("gram").alias("key"), F.col("uses").alias("total"))
    for n in range(ORDER, 0, -1):
        contexts = level.groupBy("lang", F.shiftrightunsigned("key", 16).alias("key")).agg(
            F.sum("total").alias("total"), F.count("*").alias("kinds")
        )
        tables += [level.withColumn("kinds", F.lit(0).cast("long")).withColumn("part", F.lit(n)), contexts.withColumn("part", F.lit(-n))]
        # Shorter n-grams count how many different characters stand before them.
        shorter = F.col("key").bitwiseAND(F.lit(_signed(_mask(n - 1))).cast("long"))
        level = level.groupBy("lang", shorter.alias("key")).agg(F.count("*").alias("total"))
    return union_all_by_name(tables)


def _language_model(rows: pd.DataFrame) -> LanguageModel:
    """An interpolated Kneser-Ney model from one language's rows of ``statistics``."""
    columns = []
    rows = rows.assign(key=rows["key"].to_numpy().view(np.uint64)).sort_values("key")
    for n in range(1, ORDER + 1):
        level, after = rows[rows["part"] == n], rows[rows["part"] == -n]
        grams, contexts, total = level["key"].to_numpy(), after["key"].to_numpy(), after["total"].to_numpy()
        own = np.maximum(level["total"].to_numpy() - DISCOUNT, 0) / total[np.searchsorted(contexts, grams >> np.uint64(16))]
        columns.append((grams, own, contexts, DISCOUNT * after["kinds"].to_numpy() / total))
    characters = int(rows.loc[rows["part"] == -1, "kinds"].iloc[0]) + 1
    return LanguageModel(*[list(c) for c in zip(*columns, strict=True)], characters=characters)


def fit_languages(docs: DataFrame) -> Languages:
    """A model for each non-NULL ``lang`` of (text, lang), counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            langs = batch["lang"].dictionary_encode()
            words = split_words(batch["text"], LETTERS)
            if not len(words.codes):
                continue
            grams, owner = word_ngrams(words.vocabulary)
            lettered = _letter_words(words.vocabulary)
            distinct, at = np.unique(grams, return_inverse=True)
            spoken = langs.indices.to_numpy()[words.text_of_word()]
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                uses = np.bincount(words.codes[spoken == number], minlength=len(words.vocabulary)) * lettered
                totals = np.bincount(at, uses[owner]).astype(np.int64)
                seen = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(distinct[seen].view(np.int64)), pa.array(totals[seen])],
                    ["lang", "gram", "uses"],
                )

    counts = materialize(
        docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    statistics = stored(_statistics(counts), "ngram-statistics")
    characters = counts.agg(F.sum("uses")).first()[0] or 0
    uses = counts.groupBy("gram").agg(F.sum("uses").alias("uses"))
    is_common = F.col("uses") >= characters * COMMON_SHARE
    common = uses.where(is_common).select("gram")
    # The count of characters, part -1, is there for languages without a common n-gram too.
    needed = _with_parts(common).select("part", "key").distinct()
    rows = statistics.join(needed, ["part", "key"], "left_semi").where("part != -1").unionByName(statistics.where("part = -1")).toPandas()
    models = {lang: _language_model(own) for lang, own in sorted(rows.groupby("lang"), key=lambda item: item[0])}
    whole = uses.where(~is_common).isEmpty()
    return Languages(models, counts, statistics, None if whole else np.sort(common.toPandas()["gram"].to_numpy().view(np.uint64)))


def predict_language(docs: DataFrame, models: Languages, reject_above: float | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, higher: surer) to docs with a column ``text``.

    NULL texts and texts without a letter get ``und`` and score 0. With
    ``reject_above``, so do texts that need more than this many times the
    information for a character that the language's own texts need. Equal
    scores go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast((dict(models), models.common))
    names = np.array([*models, NO_LANGUAGE], object)
    typical = models.typical() if reject_above is not None else None

    def choose(nats: np.ndarray) -> list[pa.Array]:
        """Languages and scores from the nats for a character of each text (rows) in each language (columns)."""
        known = ~np.isnan(nats).any(axis=1) & (len(names) > 1)
        best, score = np.zeros(len(nats), int), np.zeros(len(nats))
        if known.any():
            best[known] = nats[known].argmin(axis=1)
            lead = nats[known].min(axis=1, keepdims=True) - nats[known]
            score[known] = 1 / np.exp(SHARPNESS * lead).sum(axis=1)
            if reject_above is not None:
                known &= np.nan_to_num(nats.min(axis=1)) <= reject_above * typical[best]
        best[~known], score[~known] = len(names) - 1, 0.0
        return [pa.array(names[best], pa.string()), pa.array(score)]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            nats, characters, _ = _nats(batch["text"], *shared.value)
            lang, score = choose(_per_character(nats, characters))
            yield batch.append_column("lang_pred", lang).append_column("score", score)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            nats, characters, rare = _nats(batch["text"], *shared.value)
            rows = pa.array(list(nats), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["_hash1"], batch["_hash2"], rows, pa.array(characters), rare], [*hashes, "nats", "characters", "rare"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nats = np.stack([batch[f"nats{i}"].to_numpy() for i in range(len(names) - 1)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["_hash1"], batch["_hash2"], *choose(_per_character(nats, batch["characters"].to_numpy()))], [*hashes, "lang_pred", "score"]
            )

    kept = docs.drop("lang_pred", "score")
    if models.common is None:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
        return kept.mapInArrow(predict, f"{fields}, lang_pred string, score double")
    hashes = ["_hash1", "_hash2"]
    texts = kept.where(F.col("text").isNotNull()).select(*row_hashes(["text"]), "text")
    fields = "_hash1 long, _hash2 long"
    texts = stored(texts.mapInArrow(add_up, f"{fields}, nats array<double>, characters long, rare array<long>").dropDuplicates(hashes), "text-nats")
    rare = texts.select(*hashes, F.explode("rare").alias("gram")).groupBy(*hashes, "gram").agg(F.count("*").alias("uses"))
    in_order = F.array_sort(F.collect_list(F.struct("lang", "nats")))
    nats = models.nats(rare.select("gram").distinct()).groupBy("gram").agg(in_order.alias("more"))
    more = rare.join(nats, "gram").groupBy(*hashes).agg(
        *[F.sum(F.col("uses") * F.col("more")[i]["nats"]).alias(f"more{i}") for i in range(len(models))]
    )
    sums = [(F.col("nats")[i] + F.coalesce(f"more{i}", F.lit(0.0))).alias(f"nats{i}") for i in range(len(models))]
    found = texts.join(more, hashes, "left").select(*hashes, "characters", *sums).mapInArrow(finish, f"{fields}, lang_pred string, score double")
    return kept.select("*", *row_hashes(["text"])).join(found, hashes, "left").select(
        *kept.columns, F.coalesce("lang_pred", F.lit(NO_LANGUAGE)).alias("lang_pred"), F.coalesce("score", F.lit(0.0)).alias("score")
    )


def _per_character(nats: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """NaN for texts without a letter."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return nats / characters[:, None]


def _nats(texts: pa.Array, models: dict[str, LanguageModel], common: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The information of each text's common n-grams (rows) under each model (columns), its characters, and its other n-grams."""
    words = split_words(texts, LETTERS)
    if not len(words.codes):
        none = pa.array([[]] * len(texts), pa.list_(pa.int64()))
        return np.zeros((len(texts), len(models))), np.zeros(len(texts), np.int64), none
    grams, owner = word_ngrams(words.vocabulary)
    lettered = _letter_words(words.vocabulary)
    distinct, at = np.unique(grams, return_inverse=True)
    known = np.ones(len(distinct), bool) if common is None else np.isin(distinct, common)
    text = words.text_of_word()
    lengths = (np.bincount(owner) * lettered)[words.codes]
    characters = np.bincount(text, lengths, minlength=len(texts)).astype(np.int64)
    nats = np.zeros((len(texts), len(models)))
    for column, model in enumerate(models.values()):
        of_words = np.bincount(owner, (-model.log_probabilities(distinct) * known)[at]) * lettered
        nats[:, column] = np.bincount(text, of_words[words.codes], minlength=len(texts))
    # The other n-grams of each word, for each place where it stands.
    rare = np.flatnonzero(~known[at] & lettered[owner])
    uses = np.bincount(owner[rare], minlength=len(words.vocabulary))
    places = ranges((np.cumsum(uses) - uses)[words.codes], uses[words.codes])
    ends = np.cumsum(np.bincount(text, uses[words.codes], minlength=len(texts))).astype(np.int32)
    return nats, characters, pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(grams[rare][places].view(np.int64)))
