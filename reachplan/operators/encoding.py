"""Fixed-layout feature vectors and shuffled, stratified folds.

Layout: age, exam_count, latest_result, threshold; one indicator per district
of the vocabulary in position order; indicators for edu -1, 1..7 and for eco
-1, 0..3. No level is left out and an unknown value gives all zeros. The
district indicator is built from a join to the vocabulary and the vocabulary
size as a one-row scalar, so no list of districts is gathered on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import indicators, position_indicators, vector_features
from reachplan.operators.features import with_scalar
from reachplan.session import broadcast_if_small

NUMERIC_FEATURES = ("age", "exam_count", "latest_result", "threshold")


def _vectors(rows: DataFrame, vocabulary: DataFrame, keep: list[str]) -> DataFrame:
    width = vocabulary.agg(F.count(F.lit(1)).alias("_width"))
    positions = broadcast_if_small(
        vocabulary.withColumnRenamed("position", "_position"), config.MAX_BROADCAST_VOCABULARY
    )
    joined = rows.join(positions, "district", "left")
    features = vector_features(
        [F.col(c) for c in NUMERIC_FEATURES],
        [
            position_indicators("_position", "_width"),
            indicators("edu", config.EDU_LEVELS),
            indicators("eco", config.ECO_LEVELS),
        ],
    )
    return with_scalar(joined, width).select(*keep, features.alias("features"))


def training_feature_vectors(
    training: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...] = ("person_id", "call_year", "label")
) -> DataFrame:
    """The columns to keep and the feature array of each labelled person-year."""
    return _vectors(training, vocabulary, list(keep))


def candidate_feature_vectors(routed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Feature arrays of the persons routed to the model, in the training layout."""
    model_rows = routed.where(F.col("reason") == "model")
    return _vectors(model_rows, vocabulary, ["person_id"])


def _draw(seed: int, *cols: str) -> F.Column:
    """A repeatable pseudo-random 64-bit draw from the seed and the key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


# Rows per (label, bucket) window partition when ranking rows for folds.
ROWS_PER_BUCKET = 1_000_000


def stratified_folds(
    vectors: DataFrame, folds: int = config.DEFAULT_MODEL.folds, seed: int = config.DEFAULT_MODEL.seed,
    buckets: int | None = None,
) -> DataFrame:
    """Assign each row to one of ``folds`` shuffled folds that keep the label ratio.

    Rows are ordered within each label by a seeded hash; the i-th row of a
    label goes to fold i mod k, so fold sizes per label differ by at most one.
    A window over a label alone would put all rows on two tasks, so rows are
    first spread over hash buckets, ranked within (label, bucket), and offset
    by the sizes of the buckets before them, taken from a small count table.
    Without ``buckets``, their number follows the row count, so each ranking
    window stays around a million rows at any scale.
    """
    if buckets is None:
        buckets = max(64, math.ceil(vectors.count() / ROWS_PER_BUCKET))
    draw = _draw(seed, "person_id", "call_year")
    keyed = vectors.select("person_id", "call_year", "label", draw.alias("_draw")).withColumn(
        "_bucket", F.pmod(F.col("_draw"), F.lit(buckets)).cast("int")
    )
    local = keyed.withColumn(
        "_local",
        F.row_number().over(
            Window.partitionBy("label", "_bucket").orderBy("_draw", "person_id", "call_year")
        ),
    )
    sizes = keyed.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "label", "_bucket",
        (F.sum("_n").over(Window.partitionBy("label").orderBy("_bucket")) - F.col("_n")).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), ["label", "_bucket"])
    fold = F.pmod(F.col("_offset") + F.col("_local") - 1, F.lit(folds)).cast("int")
    return ranked.select("person_id", "call_year", "label", fold.alias("fold"))


def person_folds(vectors: DataFrame, folds: int = config.DEFAULT_MODEL.folds,
                 seed: int = config.DEFAULT_MODEL.seed) -> DataFrame:
    """One of ``folds`` shuffled folds per person, so that all of a person's years share it.

    Persons are put in order of how many rows of each label they have, shuffled among equals, and
    dealt out in turn; so the folds differ by a few rows of each label at most. Ranks are taken
    within hash buckets, as in :func:`stratified_folds`.
    """
    persons = vectors.groupBy("person_id").agg(
        F.sum("label").alias("_willing"), F.count(F.lit(1)).alias("_rows")
    ).withColumn("_draw", _draw(seed, "person_id"))
    buckets = max(64, math.ceil(persons.count() / ROWS_PER_BUCKET))
    kind = ["_willing", "_rows", "_bucket"]
    keyed = persons.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy(*kind).orderBy("_draw", "person_id"))
    sizes = keyed.groupBy(*kind).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*kind, (F.sum("_n").over(Window.orderBy(*kind)) - F.col("_n")).alias("_offset"))
    ranked = keyed.withColumn("_place", place).join(offsets, kind)
    return ranked.select("person_id", F.pmod(F.col("_offset") + F.col("_place") - 1, F.lit(folds)).cast("int").alias("fold"))
