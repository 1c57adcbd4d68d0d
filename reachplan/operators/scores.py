"""What the outreach model's scores mean: reasons for a score, true chances, and fit to a new roster."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan import config
from reachplan.operators import encoding, model, sampling
from reachplan.session import materialize, scratch_folder

# The features that people know, in the order of the vector layout.
FEATURES = ("age", "exam_count", "latest_result", "threshold", "district", "edu", "eco")


# ----------------------------------------------------------- reasons for a score


@dataclass
class Trees:
    """The nodes of all trees of a fitted model, one after the other.

    A leaf is its own child on both sides. ``value`` is the average score, in log odds, of
    the rows that reached the node when its tree was learned; ``group`` the feature of its split.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    group: np.ndarray

    @classmethod
    def of(cls, fitted: model.FittedModel) -> Trees:
        """The trees as the model is saved: a few thousand rows, whatever it learned from."""
        trees = fitted.model
        spark = fitted.vocabulary.sparkSession
        place = scratch_folder(spark, "trees")
        trees.write().save(place)
        node = F.col("nodeData")
        rows = spark.read.parquet(f"{place}/data").select(
            "treeID", node["id"].alias("id"), node["prediction"].alias("value"), node["leftChild"].alias("left"),
            node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
            F.try_element_at(node["split"]["leftCategoriesOrThreshold"], F.lit(1)).alias("cut"),
        ).orderBy("treeID", "id").toPandas()
        tree = rows["treeID"].to_numpy()
        roots = np.searchsorted(tree, np.arange(trees.getNumTrees))
        own, begin = np.arange(len(rows)), roots[tree]
        leaf = rows["left"].to_numpy() < 0
        feature = np.where(leaf, 0, rows["feature"].to_numpy())
        # Spark's logistic trees sum up to half the log odds.
        value = 2 * np.array(trees.treeWeights)[tree] * rows["value"].to_numpy()
        blocks = np.cumsum([1, 1, 1, 1, fitted.vocabulary.count(), len(config.EDU_LEVELS)])
        return cls(
            roots, feature, np.where(leaf, np.inf, rows["cut"].to_numpy(float)),
            np.where(leaf, own, begin + rows["left"].to_numpy()), np.where(leaf, own, begin + rows["right"].to_numpy()),
            value, np.searchsorted(blocks, feature, "right"),
        )

    def contributions(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, what each of the known features adds to the average score."""
        found, rows = np.zeros((len(vectors), len(FEATURES))), np.arange(len(vectors))
        for root in self.roots:
            at = np.full(len(vectors), root)
            while True:
                right = vectors[rows, self.feature[at]] > self.cut[at]
                below = np.where(right, self.right[at], self.left[at])
                if (below == at).all():
                    break
                found[rows, self.group[at]] += self.value[below] - self.value[at]
                at = below
        return found


def explain_scores(fitted: model.FittedModel, candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """How each feature raises or lowers the score of each person.

    ``vectors`` are (person_id, features), ``candidates`` the persons with their values. Each split on
    a person's way through a tree credits its feature with the change in the average score between
    the node and the next. base, the average score of the rows the model learned from, and a
    person's contributions add up to the log odds of prob.
    """
    trees = Trees.of(fitted)
    base = float(trees.value[trees.roots].sum())

    def explain(features: pa.Array) -> pa.Array:
        if not len(features):
            return pa.array([], pa.list_(pa.float64()))
        table = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        return pa.array(list(trees.contributions(table)), pa.list_(pa.float64()))

    scored = model.score(fitted, vectors.withColumn("own", F.col("features")), ["person_id", "own"])
    scored = scored.select("person_id", "prob", arrow_udf(explain, "array<double>")("own").alias("own"))
    rows = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value"),
                 F.col("own")[number].alias("contribution"))
        for number, name in enumerate(FEATURES)
    ])
    return scored.join(candidates.select("person_id", *FEATURES), "person_id").select(
        "person_id", "prob", F.inline(rows)
    ).select("person_id", "feature", "value", "contribution", F.lit(base).alias("base"), "prob")


# ------------------------------------------------------------------ true chances


@dataclass
class CalibratedModel:
    """A fitted model with the correction that turns its scores into chances of a willing answer."""

    fitted: model.FittedModel
    slope: float
    intercept: float

    def score(self, vectors: DataFrame, keep: list[str]) -> DataFrame:
        """The kept columns and the corrected probability."""
        odds = self.slope * log_odds(F.col("prob")) + self.intercept
        return model.score(self.fitted, vectors, keep).withColumn("prob", 1 / (1 + F.exp(-odds)))

    def save(self, path: str) -> None:
        """Keep model, district vocabulary and correction together at ``path``."""
        self.fitted.save(path)
        spark = self.fitted.vocabulary.sparkSession
        correction = spark.createDataFrame([(self.slope, self.intercept)], "slope double, intercept double")
        correction.write.mode("overwrite").parquet(f"{path}/correction")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedModel:
        """A kept model, ready to score rosters."""
        return cls(model.FittedModel.load(spark, path), *spark.read.parquet(f"{path}/correction").first())


def log_odds(prob: Column) -> Column:
    """log(p / (1 - p)), for scores of 0 and 1 too."""
    inside = F.least(F.greatest(prob, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(inside / (1 - inside))


def fit_calibrated(train: DataFrame, held_out: DataFrame, vocabulary: DataFrame,
                   settings: config.ModelSettings = config.DEFAULT_MODEL) -> CalibratedModel:
    """Fit on ``train`` with oversampling, then correct the scores by the answers in ``held_out``.

    Oversampling balances the labels, so the raw scores are too high or too low on average. The
    correction is a logistic curve over them, which keeps their order.
    """
    balanced = sampling.smote_oversample(train, settings.smote_neighbours, settings.smote_seed)
    fitted = model.fit_gbt(balanced, settings)
    fitted.vocabulary = vocabulary
    scored = model.score(fitted, held_out, ["label"]).select(
        array_to_vector(F.array(log_odds(F.col("prob")))).alias("features"), F.col("label").cast("double").alias("label")
    )
    curve = LogisticRegression(regParam=0.0).fit(materialize(scored))
    return CalibratedModel(fitted, float(curve.coefficients[0]), float(curve.intercept))


# Parts of the rows by their person's fold.
PARTS = ("model", "model", "model", "calibration", "test")


def calibrated_scores(vectors: DataFrame, vocabulary: DataFrame,
                      settings: config.ModelSettings = config.DEFAULT_MODEL) -> tuple[CalibratedModel, DataFrame]:
    """A calibrated model, and every training row with its part and the model's corrected probability.

    Three fifths of the persons train the model, a fifth corrects it and a fifth takes part in neither.
    """
    folds = encoding.person_folds(vectors, len(PARTS), settings.seed)
    part = F.array(*map(F.lit, PARTS))[F.col("fold")]
    rows = materialize(vectors.join(folds, "person_id").withColumn("part", part).drop("fold"))
    calibrated = fit_calibrated(
        rows.where("part = 'model'").drop("part"), rows.where("part = 'calibration'"), vocabulary, settings
    )
    return calibrated, calibrated.score(rows, ["person_id", "call_year", "label", "part"])


# ------------------------------------------------------------- fit to a new roster


def feature_drift(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """How differently each feature is spread over the training rows and the persons to score.

    drift is half the sum of the differences between a value's two shares, new_share the share of the
    persons whose value no training row has. Null counts as a value. Both are null when a side is empty.
    """
    def values(rows: DataFrame, trained: int) -> DataFrame:
        pairs = F.array(*[
            F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in FEATURES
        ])
        return rows.select(F.inline(pairs)).withColumns({"old": F.lit(trained), "new": F.lit(1 - trained)})

    counts = values(training, 1).unionByName(values(candidates, 0)).groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    sums = counts.groupBy("feature").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    old, new = F.try_divide("old", "all_old"), F.try_divide("new", "all_new")
    found = counts.join(F.broadcast(sums), "feature").groupBy("feature").agg(
        F.sum(F.abs(old - new) / 2).alias("drift"),
        F.sum(F.when((F.col("all_old") > 0) & (F.col("all_new") > 0), F.when(F.col("old") == 0, new).otherwise(0.0))).alias("new_share"),
    )
    names = training.sparkSession.createDataFrame([(name,) for name in FEATURES], "feature string")
    return names.join(found, "feature", "left")


# --------------------------------------------------------------- the best persons

# Rows from which the last step of the selection takes its answer.
FEW_ROWS = 10_000


def ahead(row: tuple[float, str], inclusive: bool = True) -> Column:
    """True for rows that come before (or at) a (prob, person_id) in order of prob, then id."""
    prob, person = F.col("prob"), F.col("person_id")
    same = person <= F.lit(row[1]) if inclusive else person < F.lit(row[1])
    return (prob > F.lit(row[0])) | ((prob == F.lit(row[0])) & same)


def last_within(scores: DataFrame, capacity: int) -> tuple[float, str] | None:
    """The (prob, person_id) of the person who takes the last place; None if there is room for all.

    An exact selection without a global sort. A sample of the persons still in question gives two
    of them that most probably enclose the one wanted; counting how many come before each
    leaves a small part of them, until few enough are left to look at.
    """
    order = lambda row: (-row[0], row[1])
    left, place, rows, turn = scores.count(), capacity, scores, 0
    if capacity >= left:
        return None
    while left > FEW_ROWS:
        turn += 1
        draw = F.pmod(F.xxhash64(F.lit(turn), "person_id"), F.lit(1 << 40))
        sample = rows.where(draw < int((1 << 40) * min(1.0, 2000 / left))).select("prob", "person_id").collect()
        if not sample:
            continue
        sample = sorted(map(tuple, sample), key=order)
        at = place * len(sample) // left
        first, last = sample[max(0, at - 100)], sample[min(len(sample) - 1, at + 100)]
        counts = rows.agg(F.count_if(ahead(first)), F.count_if(ahead(last))).first()
        if place <= counts[0]:
            rows, left = rows.where(ahead(first)), counts[0]
        elif place <= counts[1]:
            rows, left, place = rows.where(~ahead(first) & ahead(last)), counts[1] - counts[0], place - counts[0]
        else:
            rows, left, place = rows.where(~ahead(last)), left - counts[1], place - counts[1]
    return sorted(map(tuple, rows.select("prob", "person_id").collect()), key=order)[place - 1]


def phone_list_within_capacity(scores: DataFrame, capacity: int) -> DataFrame:
    """``phone_high`` for the ``capacity`` persons with the highest prob, ``phone_low`` for all others.

    Of equal scores the smaller person_id goes first. A person without a score counts as 0.
    """
    scores = materialize(scores.select("person_id", F.coalesce("prob", F.lit(0.0)).alias("prob")))
    last = last_within(scores, capacity) if capacity > 0 else None
    high = F.lit(capacity > 0) if last is None else ahead(last)
    return scores.select("person_id", "prob", F.when(high, "phone_high").otherwise("phone_low").alias("list"))
