"""Near-duplicate detection: SimHash fingerprints linked through shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.tables import attach, connected_components, keep_rows, row_key, saved

SEED = 42
BITS = 64


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words are split at ASCII white space, and every
    shingle counts as often as it occurs. A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = np.frombuffer(b"".join([digest(join(run), SEED) for run in runs]), np.uint8)
    counts, n = np.zeros(BITS, np.int64), len(hashes) // 8
    for at in range(0, n, 65536):
        part = hashes[at * 8 : (at + 65536) * 8].reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, row_key and fingerprint of every whole text, saved for repeated reads."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(x.as_py(), shingle) for x in batch["bytes"]], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], marks], ["doc_id", "row_key", "fingerprint"]
            )

    rows = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), F.col("text").cast("binary").alias("bytes")
    )
    return saved(rows.mapInArrow(of, "doc_id long, row_key string, fingerprint long"))


def block_masks(distance: int, shared: int = 3) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` bits agree on one of them.

    The bits are cut into ``distance + shared`` blocks; differing bits touch
    at most ``distance`` of them, so some ``shared`` blocks are equal.
    """
    parts = np.array_split(np.arange(BITS), distance + shared)
    blocks = [sum(1 << int(bit) for bit in part) for part in parts]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask for mask in masks]


def spanning_links(marks: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links (fingerprint, root) that span each component of ``marks``.

    Every fingerprint is compared with those not reached yet, so a dense
    group of near copies is used up in a few steps and never paired in full.
    """
    rest = marks.view(np.uint64)
    while len(rest) > 1:
        root, open_, rest = rest[0], [rest[0]], rest[1:]
        while open_ and len(rest):
            near = np.bitwise_count(rest ^ open_.pop()) <= distance
            reached, rest = rest[near], rest[~near]
            open_ += list(reached)
            yield from ((int(x), int(root.view(np.int64))) for x in reached.view(np.int64))


def link_fingerprints(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints of at most ``distance`` differing bits.

    Enough links to connect all that belong together, not every pair.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)

        def flush(keys: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(keys)]
            several = ends - starts > 1
            pairs = [
                pair
                for start, end in zip(starts[several], ends[several])
                for pair in spanning_links(held[start:end], distance)
            ]
            table = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.stack([np.asarray(batch["mask"], np.int64), np.asarray(batch["block"])], axis=1)
            keys, held = np.r_[keys, new], np.r_[held, np.asarray(batch["fingerprint"])]
            # The last block may go on in the next batch.
            at = len(keys) - int(np.argmax((keys[::-1] != keys[-1]).any(axis=1)) or len(keys))
            if at:
                yield flush(keys[:at], held[:at])
                keys, held = keys[at:], held[at:]
        if len(keys):
            yield flush(keys, held)

    mark = F.col("fingerprint")
    blocks = F.array(
        *(
            F.struct(F.lit(i).alias("mask"), mark.bitwiseAND(F.lit(mask)).alias("block"))
            for i, mask in enumerate(block_masks(distance))
        )
    )
    return (
        marks.select("fingerprint")
        .distinct()
        .select("fingerprint", F.inline(blocks))
        .repartition("mask", "block")
        .sortWithinPartitions("mask", "block", "fingerprint")
        .mapInArrow(link, "a long, b long")
    )


def near_components(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The group of near copies of every row: doc_id, row_key, fingerprint, keeper.

    Rows are linked when their fingerprints differ in at most ``distance``
    bits; groups are everything reachable over links. ``keeper`` is the row of
    the smallest doc_id of the group (null last) as struct (no_id, doc_id,
    row_key). Texts without words share fingerprint 0, linked like any other.
    """
    rows = fingerprints(docs, shingle)
    first = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    marks = saved(rows.groupBy("fingerprint").agg(F.min(first).alias("keeper")))
    parts = connected_components(link_fingerprints(marks, distance))
    parts = parts.select(F.col("node").alias("fingerprint"), "component")
    marks = marks.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    keepers = marks.groupBy("component").agg(F.min("keeper").alias("keeper"))
    groups = attach(marks.drop("keeper"), keepers, "component", by="fingerprint").drop("component")
    return attach(rows, groups, "fingerprint", by="row_key")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each group of near copies."""
    keepers = near_components(docs, shingle, distance).select("keeper.row_key").distinct()
    return keep_rows(docs, keepers)
