"""Language identification: each word scored per language, spans found by Viterbi."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan.llm.text import LOWER, Words, mixed, word_blocks

UNKNOWN = "und"
# Ranges of the main scripts by their first code point. A word's script is that
# of its first letter; Latin letters come in three ranges, Greek ones in two.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0900: "Indic", 0x0E00: "Thai", 0x1000: "other", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other",
    0x3040: "Kana", 0x3130: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other",
}
NAMES = sorted(set(SCRIPTS.values()))
RANGE_STARTS = np.array(list(SCRIPTS))
RANGE_SCRIPTS = np.array([NAMES.index(name) for name in SCRIPTS.values()])

# Hashed letter triples. The model's size is bounded by this and the languages.
FEATURES = 1 << 18
# A language with a smaller share of its own words in a script is no candidate for it.
LEAST_SHARE = 0.001


def letters(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter triples, the word of each, and which words have letters, with their script.

    Returns (features, starts, kept, script): ``features[starts[i]:starts[i + 1]]``
    belong to word ``kept[i]``. Bytes that are no ASCII letter nor part of a
    longer character count as gaps.
    """
    data = LOWER[words.data]
    # Capital letters such as É follow the byte C3 and lie 32 before the small ones.
    capital = np.r_[False, data[:-1] == 0xC3] & (data >= 0x80) & (data < 0x9F)
    data = data + capital.astype(np.uint8) * np.uint8(32)
    letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    # A blank between neighbouring documents keeps their letters apart.
    own = np.zeros(len(data) + 2, np.uint64)
    own[1:-1] = np.where(letter, data, 0)
    triple = (own[:-2] << np.uint64(16)) | (own[1:-1] << np.uint64(8)) | own[2:]
    at = np.flatnonzero(letter)
    features = (mixed(triple[at]) & np.uint64(FEATURES - 1)).astype(np.int64)
    first, last = np.searchsorted(at, words.start), np.searchsorted(at, words.end)
    kept = np.flatnonzero(last > first)
    starts = first[kept]
    head = at[starts]
    tail = [np.r_[words.data, np.zeros(3, np.uint8)][head + i].astype(np.int64) for i in range(4)]
    low = [x & 0x3F for x in tail]
    point = np.select(
        [tail[0] < 0x80, tail[0] < 0xE0, tail[0] < 0xF0],
        [tail[0], (tail[0] & 0x1F) << 6 | low[1], (tail[0] & 0x0F) << 12 | low[1] << 6 | low[2]],
        0x20000,
    )
    script = RANGE_SCRIPTS[np.searchsorted(RANGE_STARTS, point, "right") - 1]
    return features, starts, kept, script

# A text is kept if more than this share of its words is in its main language.
LEAST_TEXT_SHARE = 0.5


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples (language, feature) and candidates (script, language)."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores (word, language) of all words with letters, and these words' numbers."""
        features, starts, kept, script = letters(words)
        if not len(kept):
            return np.zeros((0, len(self.languages)), np.float32), kept
        scores = np.stack([np.add.reduceat(row[features], starts) for row in self.weights], axis=1)
        # Only languages written in the word's script compete, if there is any.
        scores[~self.candidates[script]] -= 1000
        return scores, kept


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Count the letter triples and scripts of each language over all rows of (text, lang).

    Rows without lang are left out. The counts are summed per task first; what
    reaches the driver is bounded by languages times features.
    """
    labelled = labelled.where("lang is not null").select("lang", F.col("text").cast("binary").alias("bytes"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), object)
            for words in word_blocks(batch["bytes"]):
                features, starts, kept, script = letters(words)
                own = names[words.first : words.first + words.n_docs]
                of_word = words.doc[kept]
                of_letter = np.repeat(of_word, np.diff(np.r_[starts, len(features)]))
                for name in set(own):
                    mine = own == name
                    sums = totals.setdefault(name, np.zeros(FEATURES + len(NAMES), np.int64))
                    sums += np.bincount(features[mine[of_letter]], minlength=len(sums))
                    sums += np.bincount(FEATURES + script[mine[of_word]], minlength=len(sums))
        for name, sums in totals.items():
            at = np.flatnonzero(sums)
            columns = [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(sums[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "feature", "n"])

    counts = labelled.mapInArrow(count, "lang string, feature long, n long")
    counts = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(counts["lang"].to_pylist(), object)
    languages = sorted(set(names))
    table = np.zeros((len(languages), FEATURES + len(NAMES)))
    place = {name: i for i, name in enumerate(languages)}
    table[[place[name] for name in names], counts["feature"].to_numpy()] = counts["n"].to_numpy()
    triples, scripts = table[:, :FEATURES] + 0.5, table[:, FEATURES:].T
    seen = max(1, int((table[:, :FEATURES].sum(axis=0) > 0).sum()))
    total = table[:, :FEATURES].sum(axis=1, keepdims=True) + 0.5 * seen
    share = scripts / np.maximum(1, scripts.sum(axis=0))
    candidates = share >= LEAST_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, np.log(triples / total).astype(np.float32), candidates)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, where each change of language costs ``penalty``.

    Document d has the words ``bounds[d]`` up to ``bounds[d + 1]``. A document
    stays whole if no run of words gains more than half the penalty in another
    language: n runs need n - 1 changes at least, so one of them would have to,
    and a single run more than the whole penalty. The others are solved by Viterbi, word by word for all at once.
    """
    n_docs, out = len(bounds) - 1, np.zeros(len(scores), np.int64)
    doc = np.repeat(np.arange(n_docs), np.diff(bounds))
    sums = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores, axis=0, dtype=np.float64)])
    main = (sums[bounds[1:]] - sums[bounds[:-1]]).argmax(axis=1)
    out[:] = main[doc]
    mixed_docs = np.zeros(n_docs, bool)
    own = scores[np.arange(len(scores)), out]
    for language in range(scores.shape[1]):
        gain = scores[:, language] - own
        far = np.abs(gain).sum(dtype=np.float64) + 1  # so that each document starts lower than any before
        run = np.cumsum(gain, dtype=np.float64) - doc * 2 * far
        lowest = np.minimum.accumulate(run - gain)
        mixed_docs[doc[run - lowest > penalty / 2]] = True
    length = np.where(mixed_docs, np.diff(bounds), 0)
    order = np.argsort(-length, kind="stable")
    order = order[length[order] > 0]
    if not len(order):
        return out
    start, length = bounds[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    value = scores[start].astype(np.float64)
    stayed = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    for step in range(1, length[0]):
        n = active[step]
        at, before = start[:n] + step, value[:n]
        source[at] = before.argmax(axis=1)
        jump = before.max(axis=1, keepdims=True) - penalty
        stayed[at] = before >= jump
        value[:n] = np.maximum(before, jump) + scores[at]
    label = value.argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        n = active[step]
        at, now = start[:n] + step, label[:n]
        out[at] = now
        label[:n] = np.where(stayed[at, now], now, source[at])
    return out


SPANS = "struct<lang: string, score: double, spans: array<struct<first_word: long, n_words: long, lang: string>>>"


def language_column(model: LanguageModel, session, text: str = "text", penalty: float = 12.0) -> Column:
    """A column (lang, score, spans) that identifies the language of each whole text.

    ``spans`` are runs of words in one language, words without letters left
    out of the count; ``lang`` is the language with most of these words and
    ``score`` its share. Null texts and texts without a letter of any script
    are ``und`` with score 0, as is every text if the model knows no language.
    """
    shared = session.sparkContext.broadcast(model)

    @arrow_udf(SPANS)
    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, rows = model.languages, []
        for words in word_blocks(texts):
            scores, kept = model.word_scores(words) if names else (np.zeros((0, 1)), words.start[:0])
            bounds = np.searchsorted(words.doc[kept], np.arange(words.n_docs + 1))
            path = best_path(scores, bounds, penalty)
            turns = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])[: len(path)]
            turns = np.union1d(turns, bounds[:-1][np.diff(bounds) > 0])
            ends = np.r_[turns[1:], len(path)]
            cuts = np.searchsorted(turns, bounds)
            for doc in range(words.n_docs):
                spans = [
                    (int(a - bounds[doc]), int(b - a), names[path[a]])
                    for a, b in zip(turns[cuts[doc] : cuts[doc + 1]], ends[cuts[doc] : cuts[doc + 1]])
                ]
                sizes: dict[str, int] = {}
                for _, size, name in spans:
                    sizes[name] = sizes.get(name, 0) + size
                lang = max(sorted(sizes), key=sizes.get, default=UNKNOWN)
                rows.append((lang, sizes.get(lang, 0) / max(1, sum(sizes.values())), spans))
        span = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())])
        columns = zip(*rows) if rows else ([], [], [])
        arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.float64(), pa.list_(span)))]
        return pa.StructArray.from_arrays(arrays, ["lang", "score", "spans"])

    found = identify(F.col(text).cast("binary"))
    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast("array<struct<first_word: long, n_words: long, lang: string>>").alias("spans"))
    return F.when(has_letter, found).otherwise(none)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score and the spans of each language."""
    found = docs.select("doc_id", language_column(model, docs.sparkSession, penalty=penalty).alias("_found"))
    return found.select(
        "doc_id", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.spans"
    )


def keep_languages(docs: DataFrame, model: LanguageModel, languages: list[str] | None = None,
                   least_share: float = LEAST_TEXT_SHARE) -> DataFrame:
    """``docs`` whose text is mainly in one of ``languages``, by default all that the model knows.

    A text goes if another language has most of its words, or if no more than ``least_share`` of
    them are in its main language. Null texts and those without letters go too.
    If the model knows no language, all texts with letters stay.
    """
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    wanted = model.languages if languages is None else languages
    found = F.array(language_column(model, docs.sparkSession))
    return docs.where(F.exists(found, lambda own: own["lang"].isin(wanted) & (own["score"] > least_share)))
