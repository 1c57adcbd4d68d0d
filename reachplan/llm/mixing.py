"""Mixing sources to target weights: whole copies drawn by pivotal rounding."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.tables import attach, row_key, saved

# Words are separated by ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# No source, and so no document, is repeated more often than this.
MOST_COPIES = 3
# Documents that one task rounds at a time; their leftovers meet in the next level.
GROUP_ROWS = 2048

LEFTOVER = "source_key string, bucket long, row_key string, doc_id long, size long, source_size long, target double, whole int, part double"


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that the mix should take of each source: source_key, n_docs, source_size, target.

    Sources in code point order, null last, share all words by their weights.
    A target stops at ``MOST_COPIES`` times its source's size; the excess is
    shared again by weight until no target is above. The number of sources may
    grow: only sums over them reach the driver.
    """
    sources = (
        rows.groupBy("source_key")
        .agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
        .orderBy(F.col("source_key") == "", "source_key")
    )
    ranked = sources.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    ranked = ranked.toDF("source_key string, n_docs long, source_size long, place long")
    by_place = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = saved(ranked.withColumn("weight", by_place))
    most = F.col("source_size") * MOST_COPIES
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, before = (total or 0) / (weight or 1), None
    while share != before:
        full = most < F.col("weight") * share
        taken, weight = sources.agg(
            F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        share, before = (total - taken) / weight if weight else share, share
    return sources.select(
        "source_key", "n_docs", "source_size",
        F.least(F.col("weight") * share, most.cast("double")).alias("target"),
    )


def settle(size: np.ndarray, part: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Round copy probabilities to 0 or 1 in pairs; at most one stays in between.

    Each step moves words from one document of a pair to the other until one
    of the two is whole or gone. The direction is drawn so that every
    document keeps its expected share, and the pair's words stay the same.
    """
    size, part, held = size.tolist(), part.tolist(), -1
    for i, luck in enumerate(draw.random(len(part)).tolist()):
        if held >= 0:
            a, b = part[held] * size[held], part[i] * size[i]
            up, down = min(size[held] - a, b), min(a, size[i] - b)
            moved = up if luck * (up + down) < down else -down
            for at, words in ((held, a + moved), (i, b - moved)):
                share = words / size[at]
                part[at] = float(round(share)) if abs(share - round(share)) < 1e-9 else share
        held = next((at for at in (held, i) if at >= 0 and 0 < part[at] < 1), -1)
    return np.array(part)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    Returns one row per row of ``docs``: doc_id, row_key, size (words),
    source_size, target (of its source, in words), copies and taken (words,
    repeats counted). A document gets the whole part of target / source_size
    as copies; the rest is rounded in pairs inside groups of a source, whose
    single leftovers are rounded in turn, level by level, up to one leftover
    per source, which goes to the nearer side. A source's words so miss
    their target by less than one document. Documents without words are taken
    0 times. Reruns over the same rows agree.
    """
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            row_key().alias("row_key"),
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = saved(source_targets(rows, weights))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = attach(rows, targets, "source_key", by="row_key").withColumn("rate", rate).select(
        "source_key",
        F.pmod(F.xxhash64("row_key"), F.ceil(F.col("n_docs") / GROUP_ROWS)).alias("bucket"),
        "row_key", "doc_id", "size", "source_size", "target",
        F.floor("rate").cast("int").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("part"),
    )
    between = (F.col("part") > 0) & (F.col("part") < 1)

    def rounded(level: int, last: bool):
        def group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "row_key"], ascending=False, ignore_index=True)
            draw = np.random.default_rng([seed, level, zlib.crc32(key[0].encode()), int(key[1])])
            part = settle(rows["size"].to_numpy(), rows["part"].to_numpy(), draw)
            return rows.assign(part=part.round() if last else part)

        return group

    done = rows.where(~between)
    rows, level = rows.where(between), 0
    groups = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP_ROWS)
    while True:
        last = groups <= 1
        rows = saved(rows.groupBy("source_key", "bucket").applyInPandas(rounded(level, last), LEFTOVER))
        done = done.union(rows.where(~between))
        if last:
            break
        rows = rows.where(between).withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))
        groups, level = -(-groups // GROUP_ROWS), level + 1
    copies = (F.col("whole") + F.col("part").cast("int")).alias("copies")
    return done.select("doc_id", "row_key", "size", "source_size", "target", copies).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    taken = mix_sources(docs, weights, seed).where("copies > 0")
    taken = taken.groupBy("row_key").agg(F.sum("copies").cast("int").alias("copies"))
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    once = keyed.join(taken, "row_key").dropDuplicates(["row_key"])
    return once.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
