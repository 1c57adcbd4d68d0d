"""Importance resampling against a plain version over lists and dictionaries."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from reachplan.llm import resampling

SCHEMA = "doc_id long, text string, weight string, rank string, segment int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TARGET = ["alpha Beta gamma alpha", None, "delta, 42 ünïcode"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    vocabulary = ["alpha", "Beta", "GAMMA", "delta", "42", "ünïcode", "日本語", "x" * 70, "other", "a-b"]
    texts = [None, "", " .,\n", "alpha " * 20, "alpha " * 19, "word " * 30_000, "y" * 100_000]
    texts += [" ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(400)]
    rows = [(i - 5, text, "x", None, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[60], (None, "alpha " * 25, None, None, None)], SCHEMA)


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [zlib.crc32(word.encode()) % 50 for word in words]


def test_same_as_plain_version(spark, docs):
    rows = [(row.doc_id, features(row.text)) for row in docs.collect()]
    corpus, target = Counter(b for _, own in rows for b in own), Counter(b for text in TARGET for b in features(text))
    all_words, target_words = sum(corpus.values()), sum(target.values())
    scored = []
    for doc_id, own in rows:
        gains = [math.floor(1000 * math.log((target[b] + 1) * (all_words + 50) / ((corpus[b] + 1) * (target_words + 50))))
                 for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((row for row in scored if row[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = [(*row, rank) for rank, row in enumerate(able[: len(able) * 30 // 100], 1)]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"), 30, 7, buckets=50)
    found = [tuple(row) for row in found.collect()]
    assert sorted((r[:4] for r in found), key=str) == sorted(scored, key=str)
    assert sorted((r for r in found if r[4] is not None), key=lambda r: r[4]) == drawn


def test_ranks_are_exact_over_many_runs(spark):
    rows = spark.range(200_000).selectExpr("id doc_id", "int(pow(id % 1000, 3)) % 7000 score").repartition(16)
    found = resampling.ranked(rows, run_rows=9_000).toPandas().sort_values("rank")
    assert found["rank"].tolist() == list(range(1, 200_001))
    assert found.equals(found.sort_values(["score", "doc_id"], ascending=[False, True]))


def test_empty_tables(spark, docs):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(docs.where("false"), target).count() == 0
    assert resampling.resample(docs, target).where("rank is not null").count() > 0
