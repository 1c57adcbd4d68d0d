"""Removal of passages that an earlier document already has, by windows of words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.text import Words, mixed, word_blocks

WINDOW = 13
# Words whose hash decides which bucket a window travels to.
MINIMISER = 3
# Minimisers are counted in this many cells; one with more passages than this is avoided.
CELLS, MOST_PASSAGES = 1 << 18, 10_000
# Characters of text that one task holds at a time.
SLOT_CHARS = 8_000_000
# Documents without an id come last.
NO_ID = np.iinfo(np.int64).max

SENT = "bucket long, slot long, passages binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def minimisers(hashes: np.ndarray, window: int, crowded: np.ndarray | None = None) -> np.ndarray:
    """What decides the bucket of each window of words: the smallest hash of some consecutive words in it.

    ``crowded`` marks hashes (modulo its length) that too many passages share, such as
    those of a line that stands in every document. They only count where a window has no
    other; a window of nothing but crowded words is dealt by the hash of all its words.
    """
    part = min(MINIMISER, window)
    marks = hashes[: len(hashes) - part + 1].copy()
    for i in range(1, part):
        marks = mixed(marks * np.uint64(3) + hashes[i : i + len(marks)])
    width = window - part + 1
    span, least = 1, marks
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    if crowded is None or not crowded.any():
        return least
    taken = crowded[marks % np.uint64(len(crowded))]
    busy = np.flatnonzero(crowded[least % np.uint64(len(crowded))])
    least = least.copy()
    for own in np.array_split(busy, len(busy) // 100_000 + 1):
        places = own[:, None] + np.arange(width)
        other = np.where(taken[places], np.uint64(2**64 - 1), marks[places]).min(axis=1, initial=np.uint64(2**64 - 1))
        whole = np.zeros(len(own), np.uint64)
        for column in places.T:
            whole = mixed(whole * np.uint64(3) + marks[column])
        least[own] = np.where(taken[places].all(axis=1), whole, other)
    return least


def runs_of_windows(block: Words, window: int, crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of windows with one minimiser begin in a block's words, and the minimiser of each window."""
    n = len(block.start) - window + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = minimisers(block.hashes(), window, crowded)
    whole = block.doc[:n] == block.doc[window - 1 :]
    new = np.r_[True, (least[1:] != least[:-1]) | (block.doc[1:n] != block.doc[: n - 1])]
    return np.flatnonzero(new & whole), least


def windows_by_minimiser(
    texts: list[bytes], window: int, crowded: np.ndarray | None = None
) -> Iterator[tuple[int, int, int, bytes]]:
    """Runs of windows that share a minimiser: (text, first word, minimiser, their words as one string).

    Equal windows have equal minimisers, and neighbours mostly share theirs.
    Words in ``texts`` are separated by one space each.
    """
    for block in word_blocks(pa.array(texts, pa.large_binary())):
        first, least = runs_of_windows(block, window, crowded)
        if not len(first):
            continue
        # The end of a run is the next start or the last whole window of the text.
        last = np.minimum(np.r_[first[1:], len(least)] - 1, block.bounds[block.doc[first] + 1] - window)
        data, left, right = block.data.tobytes(), block.start[first], block.end[last + window - 1]
        own = block.first + block.doc[first]
        place = first - block.bounds[block.doc[first]]
        for text, at, mark, a, b in zip(own.tolist(), place.tolist(), least[first].tolist(), left.tolist(), right.tolist()):
            yield text, at, mark, data[a:b]


def crowded_minimisers(texts: DataFrame, window: int) -> np.ndarray:
    """Which minimisers (modulo ``CELLS``) begin more than ``MOST_PASSAGES`` passages of all texts.

    A task only reports the cells that have over twice its average. What it leaves out adds
    little to any cell, so no cell far above the average is missed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for block in word_blocks(batch["bytes"]):
                first, least = runs_of_windows(block, window)
                cells += np.bincount((least[first] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        full = np.flatnonzero(cells > 2 * cells.mean())
        columns = [np.r_[full, CELLS], np.r_[cells[full], cells.sum()]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["cell", "n"])

    counts = texts.select("bytes").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(CELLS + 1, np.int64)
    for row in counts.where(F.col("n") > MOST_PASSAGES).collect():  # ``CELLS`` + 1 rows at most
        found[row.cell] = row.n
    return found[:CELLS] > max(MOST_PASSAGES, 6 * found[CELLS] / CELLS)


def windows_of(passage: bytes, window: int) -> list[bytes]:
    """The windows of a passage, in order."""
    words = passage.split(b" ")
    return [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]


def squeezed(passages: list[bytes], *columns: list[int]) -> bytes:
    """Passages and columns of numbers about them as one compressed string."""
    numbers = np.array(columns, np.int64).tobytes()
    head = np.array([len(passages), len(columns)], np.int64).tobytes()
    return zstandard.compress(head + numbers + b"\n".join(passages), 3)


def spread_out(packed: bytes) -> tuple[list[bytes], np.ndarray]:
    """The inverse of :func:`squeezed`."""
    data = zstandard.decompress(packed)
    n, columns = np.frombuffer(data, np.int64, 2)
    numbers = np.frombuffer(data, np.int64, n * columns, 16).reshape(columns, n)
    return data[16 + 8 * n * columns :].split(b"\n"), numbers


def named_once(passage: bytes, windows: dict[int, int]) -> list[tuple[bytes, int, int]]:
    """A row (passage, place, smallest id) for each window of a passage; only the first row holds the text.

    A run of the same few words is one passage with thousands of windows.
    """
    return [(b"" if n else passage, *window) for n, window in enumerate(windows.items())]


def known_windows(answers: Iterable[bytes]) -> dict[bytes, list[tuple[int, int]]]:
    """The places and smallest ids of each passage, from squeezed rows of :func:`named_once`."""
    known: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for packed in answers:
        passages, (places, least) = spread_out(packed)
        for passage, at, low in zip(passages, places.tolist(), least.tolist()):
            own = known[passage] if passage else own
            own.append((at, low))
    return known


def ids_and_texts(table: pa.Table) -> tuple[list[int], list[bytes]]:
    """Document ids and texts with one space between words."""
    ids = [NO_ID if x is None else x for x in table["doc_id"].to_pylist()]
    return ids, [b" ".join((x or b"").split()) for x in table["bytes"].to_pylist()]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every text without the words that an earlier document has in the same surroundings.

    A word goes if it lies in ``window`` consecutive words that also occur in a
    document of a smaller doc_id; all windows are judged on the input. Returns
    doc_id, n_words, n_removed and kept_text, the other words joined by one
    space. Null texts have no words; a null doc_id counts as the largest.

    Documents are dealt into slots. A slot sends each passage (the windows of
    one minimiser in a row) once to the minimiser's bucket, with the smallest
    and largest id that has it there, so a passage in a third of all documents
    is one entry per slot. Buckets sort the windows of each minimiser, find the
    smallest id of each, and answer the slots for which that matters. Minimisers that
    too many passages share are found first and avoided, so buckets stay of one size.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    slots = max(1, math.ceil(size / SLOT_CHARS))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).alias("slot"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("bytes"),
    )

    crowded = crowded_minimisers(rows, window)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        ids, texts = ids_and_texts(table)
        found: dict[bytes, list[int]] = {}
        for text, _, mark, passage in windows_by_minimiser(texts, window, crowded):
            own = found.setdefault(passage, [mark, ids[text], ids[text]])
            own[1], own[2] = min(own[1], ids[text]), max(own[2], ids[text])
        buckets = defaultdict(list)
        for passage, (mark, low, high) in found.items():
            # Half of the minimiser is enough to group by: texts decide what is equal.
            # The difference wraps around where a row without id meets a negative one, and so does the sum.
            buckets[mark % slots].append((passage, mark >> 32, low, (high - low + (1 << 63)) % (1 << 64) - (1 << 63)))
        packed = [squeezed(*map(list, zip(*entries))) for entries in buckets.values()]
        slot = pa.array([key[0].as_py()] * len(packed), pa.int64())
        return pa.Table.from_arrays(
            [pa.array(buckets, pa.int64()), slot, pa.array(packed, pa.binary())], ["bucket", "slot", "passages"]
        )

    def judge(key: tuple, table: pa.Table) -> pa.Table:
        passages, numbers, origin = [], [], []
        for slot, packed in zip(table["slot"].to_pylist(), table["passages"]):
            own, columns = spread_out(packed.as_py())
            passages += own
            numbers.append(columns)
            origin.append(np.full(len(own), slot))
        (mark, low, more), origin = np.concatenate(numbers, axis=1), np.concatenate(origin)
        high = low + more
        order = np.argsort(mark, kind="stable")
        edges = np.flatnonzero(np.r_[True, np.diff(mark[order]) != 0, True])
        answers = defaultdict(list)
        for a, b in zip(edges[:-1], edges[1:]):
            group = order[a:b].tolist()
            if low[group].min() == high[group].max():
                continue  # one document only
            windows = sorted(
                (text, int(low[i]), i, at) for i in group for at, text in enumerate(windows_of(passages[i], window))
            )
            first, before = 0, None
            smallest: dict[int, dict[int, int]] = defaultdict(dict)
            for text, least, i, at in windows:
                if text != before:
                    before, first = text, least
                smallest[i][at] = first
            for i, own in smallest.items():
                earlier = {at: least for at, least in own.items() if least < high[i]}
                if earlier:
                    answers[int(origin[i])] += named_once(passages[i], earlier)
        packed = [squeezed(*map(list, zip(*entries))) for entries in answers.values()]
        bucket = pa.array([key[0].as_py()] * len(packed), pa.int64())
        return pa.Table.from_arrays(
            [bucket, pa.array(answers, pa.int64()), pa.array(packed, pa.binary())], ["bucket", "slot", "passages"]
        )

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        known = known_windows(packed.as_py() for packed in answers["passages"])
        ids, texts = ids_and_texts(table)
        repeated = defaultdict(list)
        for text, first, _, passage in windows_by_minimiser(texts, window, crowded) if known else ():
            repeated[text] += [first + at for at, low in known.get(passage, ()) if low < ids[text]]
        out = []
        for i, text in enumerate(texts):
            words = text.split()
            n = len(words)
            if repeated.get(i):
                cover = np.zeros(n + 1, np.int64)
                np.add.at(cover, repeated[i], 1)
                np.add.at(cover, np.array(repeated[i]) + window, -1)
                words = [word for word, gone in zip(words, np.cumsum(cover).tolist()) if not gone]
                text = b" ".join(words)
            out.append((n, n - len(words), text.decode()))
        columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pa.Table.from_arrays([table["doc_id"], *columns], names)

    sent = rows.groupBy("slot").applyInArrow(send, SENT)
    answers = sent.groupBy("bucket").applyInArrow(judge, SENT)
    return rows.groupBy("slot").cogroup(answers.groupBy("slot")).applyInArrow(remove, RESULT)
