"""Table steps that several text operators share: checkpoints, salted joins, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's checkpoint folder, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that only rows of the same id and the same text share; never null."""
    return F.concat_ws(
        ":", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), F.hex(F.xxhash64(text))
    )


def attach(rows: DataFrame, table: DataFrame, key: str, by: str, spread: int = 32) -> DataFrame:
    """Left join of ``rows`` to ``table`` (one row per ``key``) that no hot key can stall.

    The rows of a key are dealt over ``spread`` salts by their column ``by``.
    Only the salts that occur are joined to ``table``, so a key with a third
    of all rows is met by at most ``spread`` small rows and its own rows end
    up in as many tasks.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(spread)))
    wide = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(wide, [key, "_salt"], "left").drop("_salt")


def keep_rows(docs: DataFrame, keep: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``keep.row_key``, each once.

    All columns pass through. Rows that repeat in id and text are merged to one.
    """
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return keyed.join(keep.select("row_key"), "row_key").dropDuplicates(["row_key"]).select("row.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph of ``edges(a, b)``: one row (node, component) per node.

    The component is the smallest node in it. Alternating stars: each node
    first links its larger neighbours, then its smaller ones, to the smallest
    node it knows, until the edges no longer change. Edges stay as many or
    fewer in each step, and a hub's edges are only ever joined to one row, so
    the engine can split them over tasks. No edges: an empty table.
    """
    a, b = F.col("a"), F.col("b")

    def tidy(pairs: DataFrame) -> DataFrame:
        return (
            pairs.where(a != b)
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .distinct()
        )

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = saved(tidy(edges))
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        large = tidy(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
        edges = saved(tidy(small.union(least)))
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).union(roots)
