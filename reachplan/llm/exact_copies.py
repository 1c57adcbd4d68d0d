"""Exact deduplication: digests merged up a tree of sorted runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.tables import attach, keep_rows, row_key, saved

# The white space that does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"


def digests(docs: DataFrame) -> DataFrame:
    """One small row per row of ``docs``: its digest, its length and a row number.

    Columns: row_id, doc_id, row_key, digest (SHA-256 of the text without
    white space), proof (length and second hash of the same), n_chars. A null
    text counts as empty. The table is saved, as the row numbers must not
    change between reads.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    return saved(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            F.unhex(F.sha2(bare, 256)).alias("digest"),
            F.struct(F.length(bare).alias("size"), F.xxhash64(bare).alias("hash")).alias("proof"),
            F.length(text).alias("n_chars"),
        ).withColumn("row_id", F.monotonically_increasing_id())
    )


def merge_runs(rows: DataFrame) -> DataFrame:
    """The row that stays of each group of equal texts: digest, proof, best, group_size.

    Every slot starts with a sorted run that holds each of its digests once.
    In each round a slot sends its run in ``fan_in`` parts to the slots that
    differ from it in one digit, and merges the parts it gets: as many rounds
    as slot numbers have digits bring all runs of a digest together, and no
    slot ever holds more than its share of the digests. A text that a third
    of the rows repeat is one entry per run from the first round on. Entries
    merge only if length and second hash agree as well as the digest.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log2(max(2, tasks)) / 3))
    fan_in = max(2, math.ceil(round(tasks ** (1 / rounds), 6)))
    slots = fan_in**rounds

    def merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy("slot", "digest", "proof").agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )

    # The upper bits of a row number are the partition that the row was read in.
    best = F.struct(
        (-F.col("n_chars")).alias("shortness"), F.isnull("doc_id").alias("no_id"), "doc_id", "row_id", "row_key"
    )
    runs = merged(
        rows.select(
            F.pmod(F.shiftright("row_id", 33), F.lit(slots)).cast("int").alias("slot"),
            "digest", "proof", best.alias("best"), F.lit(1).cast("long").alias("group_size"),
        )
    )
    home = F.pmod(F.xxhash64("digest"), F.lit(slots)).cast("int")
    for turn in range(rounds):
        step = fan_in**turn
        digit = lambda slot: F.floor(slot / step) % fan_in
        to = F.col("slot") + (digit(home) - digit(F.col("slot"))) * step
        runs = merged(runs.withColumn("slot", to.cast("int")).repartitionById(slots, F.col("slot")))
    return runs.drop("slot")


def find_copies(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they agree after white space is deleted. The longest
    original stays, then the smallest doc_id (null last). Returns one row per
    row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256. Of rows
    that repeat in id and text exactly one has ``kept``.
    """
    rows = digests(docs)
    groups = merge_runs(rows).select(
        F.struct("digest", "proof").alias("same"), "best", "group_size"
    )
    rows = rows.select(F.struct("digest", "proof").alias("same"), "doc_id", "row_id")
    return attach(rows, groups, "same", by="row_id").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.lower(F.hex("same.digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns unchanged."""
    return keep_rows(docs, merge_runs(digests(docs)).select("best.row_key"))
