"""Benchmark decontamination: edited copies of benchmark items found inside documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan.llm.tables import saved
from reachplan.llm.text import PUNCTUATION, mixed, word_blocks

# Items of one or two words are no evidence of a leak and are left out.
LEAST_WORDS = 3
# Words of benchmark text that one pass over the documents looks for.
BLOCK_WORDS = 4_000_000
# Most repetitions for one length. Where copies edited to the limit would need more, as very long
# ones do, every window that may hold one is compared exactly instead.
MOST_REPETITIONS = 100


def allowed_edits(n_words: int) -> int:
    """Word edits that leave at least 0.8 similarity, and one word triple untouched."""
    return min(n_words // 5, (n_words - LEAST_WORDS) // 3)


def triples(words: np.ndarray) -> np.ndarray:
    """A hash of each three consecutive words."""
    if len(words) < 3:
        return words[:0]
    return mixed(mixed(words[:-2] + np.uint64(1)) * np.uint64(3) + mixed(words[1:-1]) * np.uint64(5) + words[2:])


def embed(words: np.ndarray, start: np.ndarray, width: np.ndarray, seed: int, samples: int = 2) -> np.ndarray:
    """Signatures of parts of ``words`` by a sampled random-walk embedding.

    Each part, ``width`` words from ``start``, is read for twice its length;
    whether the walk steps on or repeats a word depends on the seed, the step
    and the word alone. Parts a few edits apart soon walk in step again, so
    their embeddings differ in few places. The signature is the embedding at
    a few steps, which the seed and the width decide. Parts with the same start
    share one walk.
    """
    chosen = np.random.default_rng(seed).random(samples)
    steps = (chosen[:, None] * 2 * width).astype(np.int64)
    begin, walk = np.unique(start, return_inverse=True)
    at, signature = np.zeros(len(begin), np.int64), width.astype(np.uint64)
    order = np.argsort(steps, axis=1, kind="stable")
    last = int(steps.max(initial=-1))
    cuts = [np.searchsorted(own[by], np.arange(last + 2)) for own, by in zip(steps, order)]
    for step in range(last + 1):
        for by, cut in zip(order, cuts):
            now = by[cut[step] : cut[step + 1]]
            if len(now):
                place = at[walk[now]]
                word = np.where(place < width[now], words[np.minimum(start[now] + place, len(words) - 1)], np.uint64(0))
                signature[now] = mixed(signature[now] * np.uint64(31) + word)
        word = words[np.minimum(begin + at, len(words) - 1)]
        coin = mixed(word ^ np.uint64((seed * 1_000_003 + step) * 0x9E3779B97F4A7C15 % (1 << 64)))
        at += (coin & np.uint64(1)).astype(np.int64)
    return signature


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between ``item`` and any part of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        row = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (text != word))]
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


def edited(words: np.ndarray, edits: int, draw: np.random.Generator) -> np.ndarray:
    """``words`` after random deletions, insertions and replacements, at the old length."""
    out = list(words)
    for _ in range(edits):
        at, kind, new = int(draw.integers(len(out))), int(draw.integers(3)), np.uint64(draw.integers(1 << 62))
        out[at : at + (kind != 0)] = [] if kind == 1 else [new]
    return np.array((out + [np.uint64(0)] * len(words))[: len(words)], np.uint64)


def repetitions(items: list[np.ndarray], recall: float, trials: int) -> int:
    """Repetitions that find a share ``recall`` of copies of ``items`` at the most edits allowed.

    They are tried on ``trials`` randomly edited copies, evenly drawn from all items.
    0 if more than ``MOST_REPETITIONS`` would be needed.
    """
    draw, parts = np.random.default_rng(0), []
    for at in np.linspace(0, len(items) - 1, trials).astype(np.int64):
        parts += [items[at], edited(items[at], allowed_edits(len(items[at])), draw)]
    width = np.array([len(part) for part in parts])
    words, start, found = np.concatenate(parts), np.cumsum(width) - width, np.zeros(trials, bool)
    for seed in range(MOST_REPETITIONS):
        marks = embed(words, start, width, seed)
        found |= marks[::2] == marks[1::2]
        if found.mean() >= recall:
            return seed + 1
    return 0


@dataclass
class BenchmarkIndex:
    """Benchmark items with their signatures in each repetition.

    Item i is ``ids[i]`` and covers ``width[i]`` words from ``start[i]`` of ``words``. It takes
    part in the first ``turns[i]`` repetitions. ``known`` are word triples in order; triple j
    leads to the items ``owner[bounds[j]:bounds[j + 1]]``.
    """

    ids: list[int]
    words: np.ndarray
    start: np.ndarray
    width: np.ndarray
    turns: np.ndarray
    known: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    signatures: list[np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[int, str]], recall: float = 0.98, trials: int = 400) -> BenchmarkIndex:
        """Index ``items``; enough repetitions for ``recall`` at the most edits allowed.

        Long copies fall out of step more often than short ones, so items are
        put in bands of similar length, each with as many repetitions as it needs.
        """
        ids, own = [], []
        for block in word_blocks(pa.array([text for _, text in items], pa.string()), True, PUNCTUATION):
            hashes = block.hashes()
            for i in range(block.n_docs):
                words = hashes[block.bounds[i] : block.bounds[i + 1]]
                if len(words) >= LEAST_WORDS:
                    ids.append(items[block.first + i][0])
                    own.append(words)
        width = np.array([len(words) for words in own], np.int64)
        start, none = np.cumsum(width) - width, np.zeros(0, np.uint64)
        known, owner = rare_triples(own)
        known, first = np.unique(known, return_index=True)
        index = cls(ids, np.concatenate([none, *own]), start, width, np.zeros(len(own), np.int64), known,
                    np.r_[first, len(owner)], owner, [])
        bands = defaultdict(list)
        for i, words in enumerate(own):
            bands[int(4 * math.log2(len(words)))].append(i)
        for band in bands.values():
            index.turns[band] = repetitions([own[i] for i in sorted(band, key=lambda i: width[i])], recall, trials)
        for seed in range(index.turns.max(initial=0)):
            mine, marks = index.turns > seed, np.zeros(len(own), np.uint64)
            marks[mine] = embed(index.words, start[mine], width[mine], seed)
            index.signatures.append(marks)
        return index

    def item(self, i: int) -> np.ndarray:
        """The words of an item."""
        return self.words[self.start[i] : self.start[i] + self.width[i]]

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items that a text may contain, with the starts of the windows where they may be.

        Each edit breaks at most three word triples of a copy, so one at the most edits
        allowed still has a certain number of the item's own triples close together. Each
        of them tells where the copy begins, but for the edits before it.
        """
        marks = triples(words)
        place = np.minimum(np.searchsorted(self.known, marks), len(self.known) - 1)
        hits = np.unique(place[self.known[place] == marks])
        for i in np.unique(np.concatenate([self.owner[:0], *(self.owner[self.bounds[j] : self.bounds[j + 1]] for j in hits)])):
            own, width = triples(self.item(i)), int(self.width[i])
            order = np.argsort(own, kind="stable")
            rank = np.minimum(np.searchsorted(own[order], marks), len(own) - 1)
            at = np.flatnonzero(own[order][rank] == marks)
            need = len(own) - 3 * allowed_edits(width)
            close = np.flatnonzero(at[need - 1 :] - at[: len(at) - need + 1] < len(own)) if len(at) >= need else at[:0]
            if len(close):
                inside = np.zeros(len(at) + 1, np.int64)
                np.add.at(inside, close, 1)
                np.add.at(inside, close + need, -1)
                at = at[np.cumsum(inside)[:-1] > 0]
                yield i, np.unique(np.maximum(at - order[rank[at]], 0))

    def search(self, docs: list[tuple[int, np.ndarray]]) -> dict[int, dict[int, int]]:
        """Items that occur in ``docs`` (number, words) with at most the edits allowed: {doc: {item: edits}}."""
        found: dict[int, dict[int, int]] = defaultdict(dict)
        if not self.ids or not docs:
            return found
        # Blanks keep what is compared inside its document.
        gap = 2 * int(self.width.max())
        size = np.array([len(words) + gap for _, words in docs])
        begin = np.cumsum(size) - size
        text = np.zeros(size.sum(), np.uint64)
        windows = [np.zeros((0, 3), np.int64)]
        for place, (_, words) in enumerate(docs):
            text[begin[place] : begin[place] + len(words)] = words
            for i, starts in self.windows(words):
                windows.append(np.stack([np.full(len(starts), place), np.full(len(starts), i), begin[place] + starts], 1))
        place, item, start = np.concatenate(windows).T
        alike = self.turns[item] == 0
        for seed, marks in enumerate(self.signatures):
            mine = np.flatnonzero((self.turns[item] > seed) & ~alike)
            alike[mine] = embed(text, start[mine], self.width[item[mine]], seed) == marks[item[mine]]
        # Where the last text compared with an item ends; a window well inside needs no second look.
        seen: dict[tuple[int, int], int] = {}
        for own, i, at in zip(*(column[alike].tolist() for column in (place, item, start))):
            width, doc = int(self.width[i]), docs[own][0]
            most = allowed_edits(width)
            best = found[doc].get(self.ids[i], most + 1)
            if best and at + width + most > seen.get((own, i), 0):
                seen[own, i] = at + width + width // 2
                edits = edit_distance(self.item(i), text[max(begin[own], at - width // 2) : seen[own, i]])
                if edits < best:
                    found[doc][self.ids[i]] = edits
        return found


def rare_triples(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word triples that lead to items, and the item of each, in order of the triples.

    A copy at the most edits allowed keeps all but so many of its item's triples, so one more
    than that many are enough to find it. Those that the fewest items have are taken.
    """
    none = np.zeros(0, np.uint64)
    own = [np.unique(triples(words)) for words in items]
    every, count = np.unique(np.concatenate([none, *own]), return_counts=True)
    taken = []
    for words, marks in zip(items, own):
        # A triple that occurs twice in the item may be the only different one left.
        lost = 3 * allowed_edits(len(words)) + 1
        taken.append(marks[np.argsort(count[np.searchsorted(every, marks)], kind="stable")[:lost]])
    known = np.concatenate([none, *taken])
    owner = np.repeat(np.arange(len(items)), [len(marks) for marks in taken])
    order = np.argsort(known, kind="stable")
    return known[order], owner[order]


LEAKS = "array<struct<item_id: long, edits: int>>"
LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def leak_column(index: BenchmarkIndex, session, text: str = "text") -> Column:
    """A column with the benchmark items (item_id, edits) that each whole text contains."""
    shared = session.sparkContext.broadcast(index)

    @arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        index, docs = shared.value, []
        if not index.ids:
            return pa.nulls(len(texts), LEAKS_ARROW).fill_null([])
        # A small table of bits rules out most word triples before the exact look-up.
        bits = np.zeros(1 << 22, bool)
        bits[(index.known >> np.uint64(42)).astype(np.int64)] = True
        for block in word_blocks(texts, lower=True, apart=PUNCTUATION):
            hashes = block.hashes()
            marks = triples(hashes)
            maybe = np.flatnonzero(bits[(marks >> np.uint64(42)).astype(np.int64)])
            maybe = maybe[np.isin(marks[maybe], index.known)]
            for doc in np.unique(block.doc[maybe[block.doc[maybe] == block.doc[maybe + 2]]]):
                docs.append((block.first + int(doc), hashes[block.bounds[doc] : block.bounds[doc + 1]].copy()))
        found = index.search(docs)
        rows = [sorted(found.get(doc, {}).items()) for doc in range(len(texts))]
        return pa.array([[{"item_id": i, "edits": k} for i, k in row] for row in rows], LEAKS_ARROW)

    return search(F.col(text).cast("binary"))


def benchmark_blocks(benchmark: DataFrame, recall: float) -> Iterator[BenchmarkIndex]:
    """Indexes of about ``BLOCK_WORDS`` words of items each, made one after the other."""
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text"
    )
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(words / 5 / BLOCK_WORDS))
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        yield BenchmarkIndex.build(sorted((x.item_id, x.text) for x in mine), recall)


def find_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = 0.98) -> DataFrame:
    """One row (doc_id, item_id, edits) per document and benchmark item it contains.

    An item counts as contained when some part of the text is at most one
    edited word in five away from it. Case and punctuation do not matter. Items of
    fewer than three words, or without id or text, are never matched; a null text contains none.
    A large benchmark is searched for in blocks, one pass over the documents each, so that
    what is sent to the tasks is bounded.
    """
    found = []
    for index in benchmark_blocks(benchmark, recall):
        if found:
            found[-1] = saved(found[-1])
        leaks = docs.select("doc_id", leak_column(index, docs.sparkSession).alias("leaks"))
        found.append(leaks.select("doc_id", F.inline("leaks")))
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = 0.98) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; rows without text stay."""
    for number, index in enumerate(benchmark_blocks(benchmark, recall)):
        docs = saved(docs) if number else docs
        docs = docs.where(F.size(leak_column(index, docs.sparkSession)) == 0)
    return docs
