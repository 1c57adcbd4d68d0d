"""The outreach model on the sf0.01 tables: valid probabilities and better than chance."""

import os
import random
from dataclasses import replace

from pyspark.sql import functions as F

from reachplan import config
from reachplan.operators import model
from reachplan.plans import jobs
from tests.conftest import data_dir


def test_fit_outreach_model_quality(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    scored = jobs.fit_outreach_model(spark, folder).cache()
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1) | F.col("prob").isNull()).count() == 0
    held_out = scored.where(F.col("fold") == 4)
    acc = held_out.agg(F.avg(((F.col("prob") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert held_out.count() >= 200
    assert acc > 0.55
    assert scored.select("fold").distinct().count() == 5


def test_identical_vectors_get_identical_scores(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    scores = jobs.score_roster(spark, folder)
    vectors = jobs.candidate_feature_vectors(spark, folder)
    joined = vectors.join(scores, "person_id")
    spread = joined.groupBy("features").agg((F.max("prob") - F.min("prob")).alias("spread"))
    assert spread.where(F.col("spread") > 1e-12).count() == 0
    assert scores.count() == vectors.count()


def test_feature_importance_names_every_position(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    table = jobs.outreach_model_feature_importance(spark, folder).collect()
    vocabulary = jobs.district_vocabulary(spark, folder).count()
    assert [r["index"] for r in sorted(table, key=lambda r: r["index"])] == list(range(17 + vocabulary))
    assert len({r["feature"] for r in table}) == len(table)
    total = sum(r["importance"] for r in table)
    assert total == 0 or abs(total - 1.0) < 1e-6
    names = {r["index"]: r["feature"] for r in table}
    assert names[0] == "age" and names[3] == "threshold" and names[4].startswith("a_")
    assert names[4 + vocabulary] == "e_-1" and names[16 + vocabulary] == "eco_3"


def test_holdout_accuracy_covers_every_training_row(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    table = jobs.holdout_accuracy(spark, folder).collect()
    assert [r["fold"] for r in sorted(table, key=lambda r: r["fold"])] == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in table) == jobs.build_training_set(spark, folder).count()
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in table)


def test_cross_validation_reports_each_fold(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    table = sorted(jobs.cross_validate_outreach_model(spark, folder).collect(), key=lambda r: r["fold"])
    assert [r["fold"] for r in table] == [0, 1, 2, 3, 4]
    for r in table:
        assert 0.0 <= r["train_accuracy"] <= 1.0 and 0.0 <= r["valid_accuracy"] <= 1.0


def test_equal_rows_are_learned_from_once_with_their_weight(spark, monkeypatch):
    """Made-up rows of four kinds: trees see four rows, and a leaf needs 100 of the rows behind them."""
    seen, classifier = [], model.GBTClassifier

    class Watched(classifier):
        def fit(self, data):
            seen.append(data.count())
            return super().fit(data)

    monkeypatch.setattr(model, "GBTClassifier", Watched)
    kinds = [([0.0], 0, 300), ([1.0], 1, 100), ([2.0], 0, 99), ([0.0], 1, 1)]
    rows = [(vector, label) for vector, label, number in kinds for _ in range(number)]
    settings = replace(config.DEFAULT_MODEL, trees=1, feature_share=1.0)
    fitted = model.fit_gbt(spark.createDataFrame(rows, "features array<double>, label int"), settings)
    assert seen == [4] and fitted.training_rows == 500
    scored = model.score(fitted, spark.createDataFrame([([float(i)],) for i in range(3)], "features array<double>"),
                         ["features"])
    prob = {row.features[0]: row.prob for row in scored.collect()}
    assert prob[0.0] < prob[1.0] == prob[2.0]


def test_close_values_of_large_tables_are_learned_from_as_one(spark, monkeypatch):
    """Made-up rows with ages and indicators of any size: trees see few rows, which they score as the rows themselves."""
    monkeypatch.setattr(model, "MANY_ROWS", 0)
    seen, classifier = [], model.GBTClassifier

    class Watched(classifier):
        def fit(self, data):
            seen.append(data.agg(F.count("weight"), F.sum("weight")).first())
            return super().fit(data)

    monkeypatch.setattr(model, "GBTClassifier", Watched)
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        age, share = rng.uniform(40, 80), rng.random()
        district = [share, 1 - share]
        rows.append(([age, 1.0, 0.0, 2.0, *district, *[0.0] * 7, 1.0, 1.0, *[0.0] * 4], int(age + 20 * share > 70)))
    table = spark.createDataFrame(rows, "features array<double>, label int")
    settings = replace(config.DEFAULT_MODEL, trees=5, feature_share=1.0)
    fitted = model.fit_gbt(table, settings)
    assert seen[0][0] <= 32 * 2 * 2 and seen[0][1] == fitted.training_rows == 3000
    levels = model.in_levels(table, settings.max_bins)
    weighed = model.score(fitted, levels, ["weight"]).agg(F.sum(F.col("prob") * F.col("weight"))).first()[0]
    scored = model.score(fitted, table, ["label"])
    assert abs(scored.agg(F.sum("prob")).first()[0] - weighed) < 1e-6
    assert scored.agg(model.accuracy(scored)).first()[0] > 0.8
