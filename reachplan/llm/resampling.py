"""Importance resampling: documents drawn by how much their words resemble target texts."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan.llm.tables import saved
from reachplan.llm.text import PUNCTUATION, Words, word_blocks

# Words are counted in this many buckets.
BUCKETS = 10_000
# Documents shorter than this are never drawn.
LEAST_WORDS = 20
# Rows that one run sorts, and runs that a small table is split into all the same.
RUN_ROWS, LEAST_RUNS = 2_000_000, 32
# Keys that a run gives to split all rows by, unless there are fewer runs.
MOST_SAMPLES = 500

CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, CRC_TABLE >> 1 ^ np.uint32(0xEDB88320), CRC_TABLE >> 1)


def word_buckets(words: Words, buckets: int) -> np.ndarray:
    """The CRC-32 of each word modulo ``buckets``, one byte of all words at a time."""
    size = words.end - words.start
    order = np.argsort(-size, kind="stable")
    start, size = words.start[order], size[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for at in range(min(32, int(size.max(initial=0)))):
        n = int(np.searchsorted(-size, -at))  # words longer than ``at`` come first
        sums[:n] = CRC_TABLE[(sums[:n] ^ words.data[start[:n] + at]) & 0xFF] ^ sums[:n] >> 8
    sums = ~sums
    for i in range(int(np.searchsorted(-size, -32))):  # the rest of the few very long words
        rest = words.data[start[i] + 32 : start[i] + size[i]]
        sums[i] = zlib.crc32(np.ascontiguousarray(rest), int(sums[i]))
    found = np.empty(len(order), np.int64)
    found[order] = sums % np.uint32(buckets)
    return found


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in word_blocks(batch["text"], lower=True, apart=PUNCTUATION):
                sums += np.bincount(word_buckets(words, buckets), minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    sums = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # ``buckets`` rows at most
        sums[row.bucket] = row.n
    return sums


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed share of the target and of the corpus, in thousandths, rounded down."""
    n = len(corpus)
    over, under = (target + 1) * (int(corpus.sum()) + n), (corpus + 1) * (int(target.sum()) + n)
    return np.array([math.floor(1000 * math.log(a / b)) for a, b in zip(over.tolist(), under.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_features and weight of each row: the mean gain of its words, rounded down; 0 without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for words in word_blocks(batch["text"], lower=True, apart=PUNCTUATION):
                own = slice(words.first, words.first + words.n_docs)
                total = np.r_[0, np.cumsum(gain[word_buckets(words, len(gain))])]
                n[own], sums[own] = np.diff(words.bounds), np.diff(total[words.bounds])
            weight = np.where(n > 0, sums // np.maximum(n, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(weight)], ["doc_id", "n_features", "weight"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(score, "doc_id long, n_features long, weight long")


def luck(seed: int) -> F.Column:
    """A repeatable draw from the Gumbel distribution for each doc_id, in thousandths, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def sort_keys(score: pa.Array, doc_id: pa.Array) -> np.ndarray:
    """16 bytes a row whose order is: higher scores first, then smaller ids, then rows without id."""
    ids = doc_id.fill_null(np.iinfo(np.int64).max)
    pairs = np.stack([~np.asarray(score, np.int64), np.asarray(ids, np.int64)], axis=1)
    return (pairs.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8").view("S16")[:, 0]


def ranked(rows: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """``rows`` (doc_id, score and others) with their exact rank by score from 1, ties to smaller ids.

    Parallel sorting by regular sampling. Each run of rows is sorted where it lies and gives
    every so-many-th key. The sorted samples cut all rows into segments of about a run's size,
    however unevenly the scores lie. The runs' parts of a segment meet in one task, which
    merges them, and the sizes of the segments before it give its first rank.
    """
    total = rows.count()
    runs = max(math.ceil(total / run_rows), min(LEAST_RUNS, math.ceil(total / 10_000)), 1)
    step = max(1, total // (runs * min(runs, MOST_SAMPLES)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    table = saved(rows.coalesce(runs).sortWithinPartitions(*order))

    place_in_run = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = table.where(place_in_run % step == step // 2).select("score", "doc_id").toArrow()
    keys = np.sort(sort_keys(samples["score"], samples["doc_id"]))
    cuts = keys[np.linspace(0, len(keys), runs + 1).astype(np.int64)[1:-1]] if len(keys) else keys

    @arrow_udf("int")
    def segment(score: pa.Array, doc_id: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, sort_keys(score, doc_id)).astype(np.int32))

    dealt = table.withColumn("segment", segment("score", "doc_id"))
    first = np.zeros(runs + 1, np.int64)
    for row in dealt.groupBy("segment").count().collect():  # one row a segment
        first[row.segment + 1] = row["count"]
    first = np.cumsum(first)

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        # A stable sort finds the sorted runs that the segment consists of, and merges them.
        rows = rows.take(np.argsort(sort_keys(rows["score"], rows["doc_id"]), kind="stable"))
        rank = np.arange(1, len(rows) + 1) + first[key[0].as_py()]
        return rows.drop_columns("segment").append_column("rank", pa.array(rank))

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return dealt.groupBy("segment").applyInArrow(merge, f"{columns}, rank long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of all documents, likelier the more their words resemble the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank of every row of ``docs``. The weight is the
    mean log-ratio of the document's words between target and corpus; with a Gumbel draw added,
    the highest scores are a sample without replacement by these weights. Drawn documents have
    a rank from 1, all others none. Those under ``least_words`` words are never drawn.
    Null and empty texts have no words and weight 0; a null doc_id comes after all others in a tie.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = saved(weigh(docs, gain).withColumn("score", F.col("weight") + luck(seed)))
    long_enough = scored.where(F.col("n_features") >= least_words)
    drawn = long_enough.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = scored.where(F.col("n_features") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(long_enough).withColumn("rank", rank).union(others)
