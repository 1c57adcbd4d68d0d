"""Reasons for scores, true chances, drift and the phone list within capacity."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from reachplan import config
from reachplan.operators import encoding, model, scores
from reachplan.plans import jobs
from reachplan.plans.outreach import OutreachRun
from tests.conftest import data_dir

SMALL = config.ModelSettings(trees=12, min_rows_per_leaf=10, feature_share=0.6)


@pytest.fixture(scope="module")
def run(spark):
    return OutreachRun.from_folder(spark, os.path.join(data_dir(), "sf0.001")).summarised()


def test_contributions_are_those_of_every_path(spark, run):
    fitted, _, _ = jobs._fit_last_fold(run, SMALL)
    found = scores.explain_scores(fitted, run.routed, run.candidate_vectors).collect()
    prob = {r.person_id: r.prob for r in model.score(fitted, run.candidate_vectors, ["person_id"]).collect()}
    groups = {}
    for row in found:
        groups.setdefault(row.person_id, {})[row.feature] = row
    assert groups.keys() == prob.keys() and len(found) == 7 * len(groups) > 0
    for person, rows in groups.items():
        assert set(rows) == set(scores.FEATURES)
        total = rows["age"].base + sum(row.contribution for row in rows.values())
        assert 1 / (1 + math.exp(-total)) == pytest.approx(prob[person]) == pytest.approx(rows["age"].prob)
    # The same by walking the trees node by node, for a few persons.
    width = fitted.vocabulary.count()
    feature_of = lambda i: scores.FEATURES[i] if i < 4 else "district" if i < 4 + width else "edu" if i < 12 + width else "eco"
    for row in run.candidate_vectors.limit(5).collect():
        want = dict.fromkeys(scores.FEATURES, 0.0)
        for tree, weight in zip(fitted.model.trees, fitted.model.treeWeights):
            node = tree._java_obj.rootNode()
            while "Internal" in node.getClass().getSimpleName():
                index = node.split().featureIndex()
                below = node.leftChild() if row.features[index] <= node.split().threshold() else node.rightChild()
                want[feature_of(index)] += 2 * weight * (below.prediction() - node.prediction())
                node = below
        assert {name: r.contribution for name, r in groups[row.person_id].items()} == pytest.approx(want)
    district = {r.person_id: r.district for r in run.candidates.collect()}
    assert all(rows["district"].value == district[person] for person, rows in groups.items())


def test_person_folds_keep_persons_whole_and_labels_even(spark):
    draw = random.Random(1)
    rows = [(f"P{i}", 105 + year, int(draw.random() < 0.3)) for i in range(1500) for year in range(draw.randrange(1, 4))]
    folds = encoding.person_folds(spark.createDataFrame(rows, "person_id string, call_year int, label int"))
    fold = {r.person_id: r.fold for r in folds.collect()}
    assert len(fold) == 1500 == folds.count()
    share = sum(label for *_, label in rows) / len(rows)
    for part in ({0, 1, 2}, {3}, {4}):
        own = [label for person, _, label in rows if fold[person] in part]
        assert abs(sum(own) / len(own) - share) < 0.01 and abs(len(own) / len(rows) - len(part) / 5) < 0.01


def test_calibrated_scores_are_true_chances(spark):
    draw = random.Random(2)
    vector = lambda age: [float(age), 1.0, 0.0, 3.0, 1.0] + [0.0] * 8 + [1.0] + [0.0] * 4
    ages = [draw.randrange(40, 75) for _ in range(6000)]
    rows = [(f"P{i}", 110, int(draw.random() < (age - 38) / 100), vector(age)) for i, age in enumerate(ages)]
    vectors = spark.createDataFrame(rows, "person_id string, call_year int, label int, features array<double>")
    vocabulary = spark.createDataFrame([("東區", 1)], "district string, position int")
    calibrated, scored = scores.calibrated_scores(vectors, vocabulary, SMALL)
    test = scored.where("part = 'test'").toPandas()
    assert abs(test["prob"].mean() - test["label"].mean()) < 0.03
    old = test["person_id"].map(lambda p: ages[int(p[1:])] > 60)
    for group in (test[old], test[~old]):
        assert abs(group["prob"].mean() - group["label"].mean()) < 0.06
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calibrated.save(path)
    kept = scores.CalibratedModel.load(spark, path).score(vectors, ["person_id"]).toPandas()
    both = kept.merge(scored.toPandas(), on="person_id")
    assert (both["prob_x"] - both["prob_y"]).abs().max() < 1e-12


@pytest.mark.parametrize("few", [50, 10_000])
def test_capacity_takes_exactly_the_best(spark, monkeypatch, few):
    monkeypatch.setattr(scores, "FEW_ROWS", few)
    draw = random.Random(3)
    rows = [(f"P{i:05}", draw.choice([0.5, 0.5, 0.25, draw.random(), None])) for i in range(3000)]
    table = spark.createDataFrame(rows, "person_id string, prob double")
    order = sorted(((-(prob or 0.0), person) for person, prob in rows))
    for capacity in (0, 1, 700, 2999, 3000, 5000):
        found = scores.phone_list_within_capacity(table, capacity)
        high = {r.person_id for r in found.where("list = 'phone_high'").collect()}
        assert found.count() == 3000 and high == {person for _, person in order[:capacity]}
    assert scores.phone_list_within_capacity(table.where("false"), 5).count() == 0


def test_drift_without_persons_is_unknown(run):
    found = scores.feature_drift(run.training, run.routed.where("false")).collect()
    assert len(found) == 7 and all(r.drift is None and r.new_share is None for r in found)
    same = scores.feature_drift(run.training, run.training).agg(F.max("drift"), F.max("new_share")).first()
    assert tuple(same) == (0.0, 0.0)
