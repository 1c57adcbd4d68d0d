"""The outreach model: oversampled gradient-boosted trees, fitted on Spark MLlib.

Training follows the bureau's procedure: five stratified folds; for each fold
the other folds are oversampled with SMOTE and a boosted-tree model is fitted
and measured on the original training rows and on the held-out fold. The model
kept for scoring is the last fold's. Fitting is MLlib's distributed
GBTClassifier; only the trees and the fold metrics reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import code_point_score
from reachplan.operators.encoding import NUMERIC_FEATURES
from reachplan.operators.sampling import between, compact_key, smote_oversample
from reachplan.session import materialize


# Training rows per partition of the boosting input.
ROWS_PER_PARTITION = 500_000
# From so many training rows on, close values are learned from as one.
MANY_ROWS = 500_000


@dataclass
class FittedModel:
    """A fitted classifier with the district vocabulary that fixes its feature layout."""

    model: GBTClassificationModel
    training_rows: int
    vocabulary: DataFrame | None = None

    def save(self, path: str) -> None:
        """Keep the model and its vocabulary at ``path``, in place of an earlier model there."""
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.model.write().overwrite().save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str, training_rows: int = 0) -> "FittedModel":
        """A kept model, ready to score without training."""
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return cls(GBTClassificationModel.load(f"{path}/trees"), training_rows, vocabulary)


def in_levels(rows: DataFrame, most: int) -> DataFrame:
    """(features, label, weight): the rows with each value rounded to the nearest level of its feature, equal ones counted.

    A number has up to ``most`` levels, spread evenly over the rows; an indicator has 0 and 1. Trees cut
    half way between levels, so a value lies on the same side of every cut as its level.
    """
    numbers = compact_key(F.col("features"))
    names = [f"n{i}" for i in range(len(NUMERIC_FEATURES))]
    shares = [i / (most - 1) for i in range(most)]
    found = rows.select(*[numbers[name].alias(name) for name in names]).approxQuantile(names, shares, 0.1 / most)

    def nearest(value: F.Column, levels: list[float]) -> F.Column:
        above = [(value > (low + high) / 2).cast("int") for low, high in zip(levels, levels[1:])]
        return F.array(*map(F.lit, levels))[sum(above, F.lit(0))]

    key = compact_key(F.col("features"), lambda block: F.array_position(F.transform(block, lambda x: x > 0.5), True))
    for name, levels in zip(names, found):
        key = key.withField(name, nearest(numbers[name], sorted(set(levels))))
    width = rows.select(F.size("features")).first()[0]
    counted = rows.groupBy(key.alias("key"), "label").agg(F.count(F.lit(1)).alias("weight"))
    return counted.select(between(F.col("key"), F.col("key"), F.lit(0.0), width).alias("features"), "label", "weight")


def fit_gbt(rows: DataFrame, settings: config.ModelSettings = config.DEFAULT_MODEL) -> FittedModel:
    """Fit log-loss boosted trees on rows with ``features`` (array) and ``label``.

    The input is checkpointed first when a checkpoint folder is set: the
    iterations re-read it many times, and a lost executor then recomputes
    from the checkpoint rather than from the whole oversampling lineage.
    Equal rows are counted first and learned from once, with their number as
    weight. The least rows per leaf are therefore given as a share of the weight.
    Trees tell no more than ``max_bins`` values of a feature apart, so in large tables
    values are rounded to such levels first; most rows then equal others.
    Node-id caching is off: for trees of depth 4 it costs more than the
    few levels it saves.
    """
    if rows.count() < MANY_ROWS:
        counted = rows.groupBy("features", "label").agg(F.count(F.lit(1)).alias("weight"))
    else:
        counted = in_levels(rows, settings.max_bins)
    data = materialize(counted.select(
        array_to_vector("features").alias("features"), *[F.col(c).cast("double").alias(c) for c in ("label", "weight")]
    ))
    distinct, n = data.agg(F.count(F.lit(1)), F.coalesce(F.sum("weight"), F.lit(0.0)).cast("long")).first()
    # Every boosting iteration runs a few jobs over the whole input, so spread
    # it over all cores (and more partitions as it grows) once, up front.
    parts = max(data.sparkSession.sparkContext.defaultParallelism, math.ceil(distinct / ROWS_PER_PARTITION))
    if data.rdd.getNumPartitions() != parts:
        data = materialize(data.repartition(parts))
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        lossType="logistic",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        # Half a row less, so that rounding never refuses a leaf of just enough rows.
        minWeightFractionPerNode=(settings.leaf_minimum(n) - 0.5) / max(1, n),
        featureSubsetStrategy=str(settings.feature_share),
        maxBins=settings.max_bins,
        seed=settings.seed,
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    model = gbt.fit(data)
    return FittedModel(model, n)


def score(fitted: FittedModel, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns and prob, the model's probability of label 1."""
    data = vectors.withColumn("features", array_to_vector("features"))
    out = fitted.model.transform(data)
    return out.select(*keep, vector_to_array("probability")[1].alias("prob"))


def accuracy(scored: DataFrame, cut: float = config.EVALUATION_CUT) -> F.Column:
    """Share of rows where (prob > cut) equals the label, as an aggregate column."""
    hit = ((F.col("prob") > F.lit(cut)).cast("int") == F.col("label")).cast("double")
    return F.avg(hit)


def holdout_accuracy(folds: DataFrame, scores: DataFrame, n_folds: int = config.DEFAULT_MODEL.folds) -> DataFrame:
    """Rows and accuracy of a score per fold; every fold present."""
    spark = folds.sparkSession
    scored = folds.join(scores, ["person_id", "call_year"], "left")
    per_fold = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), accuracy(scored).alias("accuracy"))
    all_folds = spark.range(n_folds).select(F.col("id").cast("int").alias("fold"))
    return all_folds.join(per_fold, "fold", "left").select(
        "fold", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "accuracy"
    )


def stand_in_scores(vectors: DataFrame) -> DataFrame:
    """Scores from the person key alone, for checking evaluation without a model."""
    return vectors.select("person_id", "call_year", code_point_score("person_id").alias("prob"))


def fit_fold(vectors: DataFrame, folds: DataFrame, fold: int,
             settings: config.ModelSettings = config.DEFAULT_MODEL) -> FittedModel:
    """Fit on the rows outside ``fold``, oversampled within that part only."""
    train = vectors.join(folds.where(F.col("fold") != fold).select("person_id", "call_year"), ["person_id", "call_year"])
    balanced = smote_oversample(train, settings.smote_neighbours, settings.smote_seed)
    return fit_gbt(balanced, settings)


def cross_validate(vectors: DataFrame, folds: DataFrame,
                   settings: config.ModelSettings = config.DEFAULT_MODEL,
                   parallelism: int | None = None) -> tuple[FittedModel, DataFrame]:
    """Fit once per fold; return the last fold's model and per-fold accuracies.

    For fold f the other folds are oversampled and fitted on; train_accuracy
    is measured on their original rows, valid_accuracy on fold f. Synthetic
    rows are never measured and never reach the held-out fold. The folds are
    independent, so their fits are submitted concurrently (``parallelism``,
    by default one per fold), as MLlib's CrossValidator does; each fit is
    seeded, so the results do not depend on the order they finish in.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors)
    folds = materialize(folds)
    tagged = vectors.join(folds.select("person_id", "call_year", "fold"), ["person_id", "call_year"])

    def run_fold(f: int):
        fitted = fit_fold(vectors, folds, f, settings)
        scored = score(fitted, tagged, ["fold", "label"])
        hit = ((F.col("prob") > F.lit(config.EVALUATION_CUT)).cast("int") == F.col("label")).cast("double")
        row = scored.agg(
            F.avg(F.when(F.col("fold") != f, hit)).alias("train"),
            F.avg(F.when(F.col("fold") == f, hit)).alias("valid"),
        ).first()
        return f, row["train"], row["valid"], fitted

    with ThreadPoolExecutor(max_workers=parallelism or settings.folds) as pool:
        results = sorted(pool.map(run_fold, range(settings.folds)), key=lambda r: r[0])
    table = spark.createDataFrame(
        [(f, train, valid) for f, train, valid, _ in results],
        "fold int, train_accuracy double, valid_accuracy double",
    )
    return results[-1][3], table


def feature_names(vocabulary: DataFrame) -> DataFrame:
    """(index, feature) of every position of the feature layout.

    age, exam_count, latest_result, threshold; then a_<district> per
    vocabulary entry; then e_<edu level> and eco_<eco level>.
    """
    spark = vocabulary.sparkSession
    numeric = spark.createDataFrame(list(enumerate(NUMERIC_FEATURES)), "index int, feature string")
    offset = len(NUMERIC_FEATURES)
    districts = vocabulary.select(
        (F.col("position") + offset - 1).cast("int").alias("index"),
        F.concat(F.lit("a_"), F.col("district")).alias("feature"),
    )
    levels = [f"e_{v}" for v in config.EDU_LEVELS] + [f"eco_{v}" for v in config.ECO_LEVELS]
    tail = spark.createDataFrame(list(enumerate(levels)), "slot int, feature string")
    width = vocabulary.agg(F.count(F.lit(1)).cast("int").alias("width"))
    socio = tail.crossJoin(F.broadcast(width)).select(
        (F.col("slot") + F.col("width") + offset).cast("int").alias("index"), "feature"
    )
    return numeric.unionByName(districts).unionByName(socio)


def feature_importance(fitted: FittedModel, vocabulary: DataFrame) -> DataFrame:
    """Importance of each named feature in the fitted trees (they sum to 1 when any split exists)."""
    spark = vocabulary.sparkSession
    importances = fitted.model.featureImportances.toArray()
    values = spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(importances)], "index int, importance double"
    )
    return feature_names(vocabulary).join(values, "index", "left").select(
        "index", "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )
