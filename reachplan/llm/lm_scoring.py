"""Language-model scoring: cross-entropy of a target model against a background model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.text import mixed, word_blocks
from reachplan.session import broadcast_if_small

# Texts are dealt into blocks of about so many bytes, and the counts of their
# n-grams into ranges that serve about so many. Small corpora have LEAST_PARTS of each.
BLOCK_BYTES, RANGE_BYTES = 16 << 20, 8 << 20
LEAST_PARTS = 256
# Target ids that are sent to all tasks, about 40 MB. More are joined by a shuffle of the texts.
SENT_IDS = 1 << 20
# Occurrences in the target from which a word belongs to the vocabulary.
LEAST_TARGET = 2
# Words of the vocabulary, all words of both models, and those outside the vocabulary.
TOTALS = ("vocabulary", "target_words", "corpus_words", "target_others", "corpus_others")
# Weight of the single words when a pair is judged.
BACK_OFF = 4.0


def ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of ``texts`` in order, where each occurs, and the text of each word.

    An n-gram is a word (an even number) or a word with the one before it (an
    odd one). Of n words, the second result has the places of the words first
    and then those of the n pairs; the first word of a text follows on nothing.
    """
    singles, pairs, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin = 0
    for chunk in texts.chunks:
        for words in word_blocks(chunk, lower=True):
            hashes = words.hashes()
            before = np.r_[np.zeros(1, np.uint64), hashes[:-1]][: len(hashes)]
            before[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
            singles.append(hashes & ~np.uint64(1))
            pairs.append(mixed(before * np.uint64(3) + hashes) | np.uint64(1))
            rows.append(begin + words.first + words.doc)
        begin += len(chunk)
    found, place = np.unique(np.concatenate(singles + pairs), return_inverse=True)
    return found, place, np.concatenate(rows)


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Whole numbers as bytes, one row from each edge to the next.

    All lowest bytes come first and all highest last, so that the zeros of
    small numbers lie together and vanish when rows are compressed.
    """
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8)
    return pa.array([planes[a:b].T.tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())


def unpacked(rows: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers in each row made by ``packed``."""
    planes = [np.frombuffer(row, np.uint8).reshape(8, -1) for row in rows.to_pylist()]
    return [np.ascontiguousarray(row.T).view(np.uint64)[:, 0] for row in planes]


def own_counts(row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often the text of each n-gram occurrence has that n-gram itself."""
    if not len(place):
        return place
    _, at, count = np.unique(row * (int(place.max()) + 1) + place, return_inverse=True, return_counts=True)
    return count[at]


def losses(words: np.ndarray, pairs: np.ndarray, known: np.ndarray, other: float, first: np.ndarray,
           total: float) -> np.ndarray:
    """Negative log-probability of each word after the one before it.

    ``words`` and ``pairs`` say how often the model's texts have each word and each pair,
    ``other`` how many words they have outside the vocabulary: those count as one and the same.
    """
    alone = (np.where(known, words, other) + 1.0) / total
    history = np.where(first, 0, np.r_[0, np.where(known, words, 0)[:-1]][: len(words)])
    seen = np.where(first | ~known, 0, np.minimum(pairs, history))
    return -np.log((seen + BACK_OFF * alone) / (history + BACK_OFF))


def score_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """How much better each text fits the target texts than the corpus as a whole.

    ``docs`` are (doc_id, text), ``target`` the ids (doc_id) of model texts
    among them. Both models are word-pair models with a count of its own for
    every word and pair of the corpus. They are matched: the corpus counts are scaled down to as
    many words as the target has, and both share one vocabulary, the words that occur at least
    twice in the target. A word outside it costs what such words cost in each model, so
    gibberish, which the corpus has more of than the target, is far from the target. A text is
    judged without its own words in the counts.

    No task holds a whole model: each block of texts asks for the counts of the n-grams it has,
    once each however often they occur, from the ranges of n-grams that sum them over all blocks.
    Returns doc_id, n_words, target_loss, background_loss (mean per word) and
    score, their difference: the lower, the closer to the target. A null or empty text has losses and score 0.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_PARTS, math.ceil(size / BLOCK_BYTES))
    bits = math.ceil(math.log2(max(LEAST_PARTS, size / RANGE_BYTES)))

    def ask(texts: pa.Table) -> pa.Table:
        found, place, row = ngrams(texts["text"])
        wanted = np.tile(texts["wanted"].to_numpy()[row], 2)
        corpus = np.bincount(place, minlength=len(found))
        chosen = np.bincount(place[wanted], minlength=len(found))
        # Only ranges that hold an n-gram of the block are asked, so there are no more rows than n-grams.
        parts, heads = np.unique(found >> np.uint64(64 - bits), return_index=True)
        edges = np.r_[heads, len(found)]
        # Each n-gram is sent as its distance from the one before it, or from the start of the range.
        steps = np.diff(found, prepend=np.uint64(0))
        steps[heads] = found[heads] & np.uint64((1 << 64 - bits) - 1)
        columns = [packed(values, edges) for values in (steps, chosen, corpus)]
        block = pa.array(np.full(len(parts), texts["block"][0].as_py()))
        return pa.table([block, pa.array(parts.astype(np.int64)), *columns], ["block", "part", "ngrams", "target", "corpus"])

    def answer(asked: pa.Table) -> pa.Table:
        own = [np.cumsum(steps, dtype=np.uint64) for steps in unpacked(asked["ngrams"])]
        found, place = np.unique(np.concatenate(own), return_inverse=True)
        single = found % np.uint64(2) == 0
        edges = np.r_[0, np.cumsum([len(x) for x in own])]
        columns, sums = [], []
        for name in ("target", "corpus"):
            sums.append(np.bincount(place, np.concatenate(unpacked(asked[name])), len(found)))
            columns.append(packed(sums[-1][place], edges))
        outside = single & (sums[0] < LEAST_TARGET)
        totals = [int((single & ~outside).sum())]
        totals += [int(own[marked].sum()) for marked in (single, outside) for own in sums]
        # The first row of a range carries its share of the totals.
        columns += [pa.array(np.where(np.arange(len(asked)), 0, total)) for total in totals]
        names = ["target", "corpus", *TOTALS]
        return pa.table([asked["block"], asked["part"], *columns], ["block", "part", *names])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        _, place, row = ngrams(texts["text"])
        vocabulary, target_words, corpus_words, *others = (
            answers[name][0].as_py() if len(answers) else 0 for name in TOTALS
        )
        first = np.r_[True, row[1:] != row[:-1]][: len(row)]
        n_words, means = np.bincount(row, minlength=len(texts)), []
        own = own_counts(np.tile(row, 2), place)
        inside = np.tile(texts["wanted"].to_numpy()[row], 2)
        target, corpus = (np.concatenate([np.zeros(0), *unpacked(answers[name])])[place] for name in ("target", "corpus"))
        target, corpus = target - own * inside, corpus - own
        known = np.split(target, 2)[0] >= LEAST_TARGET
        scales = (1.0, target_words / max(1, corpus_words))
        for counts, other, scale in zip((target, corpus), others, scales):
            words, pairs = np.split(counts * scale, 2)
            own_loss = losses(words, pairs, known, other * scale, first, target_words + vocabulary + 1)
            means.append(pa.array(np.bincount(row, own_loss, len(texts)) / np.maximum(1, n_words)))
        names = ["doc_id", "n_words", "target_loss", "background_loss"]
        return pa.table([texts["doc_id"], pa.array(n_words), *means], names)

    wanted = broadcast_if_small(target.select("doc_id").distinct().withColumn("wanted", F.lit(True)), SENT_IDS)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left").select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.coalesce("wanted", F.lit(False)).alias("wanted"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    )
    counts = "block long, part long, {0} target binary, corpus binary {1}"
    asked = texts.groupBy("block").applyInArrow(ask, counts.format("ngrams binary,", ""))
    totals = "".join(f", {name} long" for name in TOTALS)
    answers = asked.groupBy("part").applyInArrow(answer, counts.format("", totals))
    sums = answers.agg(*[F.sum(name).alias(name) for name in TOTALS])
    answers = answers.drop(*TOTALS).crossJoin(F.broadcast(sums))  # a single row
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double"
    )
    return rows.withColumn("score", F.col("target_loss") - F.col("background_loss"))
