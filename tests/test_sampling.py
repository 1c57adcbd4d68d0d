"""Neighbour search, oversampling and folds on made-up vectors, checked by brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from reachplan.operators import encoding, sampling

VOCAB = 3
EDU = (-1, 1, 2, 3, 4, 5, 6, 7)
ECO = (-1, 0, 1, 2, 3)


def _one_hot(levels, value):
    return [1.0 if level == value else 0.0 for level in levels]


def _vector(age, count, result, threshold, district, edu, eco):
    one = _one_hot
    return [float(age), float(count), float(result), float(threshold)] + one(range(1, VOCAB + 1), district) \
        + one(EDU, edu) + one(ECO, eco)


def _made_up_rows(n=160, seed=7):
    """Invented training vectors: a hot duplicate group, junk ages, unknown socio codes."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if i % 3 == 0 else 0
        if i < 30:  # many identical vectors
            v = _vector(60, 2, 0, 4, 1, 3, 1)
        else:
            age = rng.choice([999, 0, -1]) if i % 17 == 0 else rng.randint(40, 75)
            v = _vector(age, rng.randint(0, 4), rng.choice([-1, 0, 1, 9]), rng.randint(-2, 5),
                        rng.randint(1, VOCAB), rng.choice([None, -1, 1, 4, 7]), rng.choice([None, -1, 0, 3]))
        rows.append((f"P{i:05d}", 100 + i % 13, label, v))
    return rows


def _brute_force(rows, minority, k=5):
    m = [r for r in rows if r[2] == minority]
    out = {}
    for pid, cy, _, v in m:
        cands = []
        for qid, qy, _, w in m:
            if (qid, qy) == (pid, cy):
                continue
            cands.append((math.sqrt(sum((a - b) ** 2 for a, b in zip(v, w))), qid, qy))
        cands.sort()
        out[(pid, cy)] = [(c[1], c[2], round(c[0], 9)) for c in cands[:k]]
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_made_up_rows(), "person_id string, call_year int, label int, features array<double>")


def test_exact_neighbours_match_brute_force(vectors):
    got = {}
    for r in sampling.nearest_minority_neighbours(vectors).collect():
        got.setdefault((r["person_id"], r["call_year"]), []).append(
            (r["rank"], r["neighbour_person_id"], r["neighbour_call_year"], round(r["distance"], 9)))
    expected = _brute_force(_made_up_rows(), minority=1)
    assert set(got) == set(expected)
    for key, ranked in got.items():
        assert [x[1:] for x in sorted(ranked)] == expected[key]


@pytest.mark.parametrize("seed", [7, 8])
def test_rows_that_share_their_numbers_are_searched_by_levels(spark, monkeypatch, seed):
    """Made-up rows with few different numbers: the same neighbours as by brute force, without cells of vectors."""
    monkeypatch.setattr(sampling, "near_pairs", None)
    rng = random.Random(seed)
    rows = [(f"P{i:05d}", 100 + i % 3, int(i % 3 == 0),
             _vector(rng.choice([60, 62, 63]), rng.choice([1, 1, 4]), 0, 2, rng.randint(0, VOCAB), rng.choice([None, *EDU]),
                     rng.choice([None, *ECO]))) for i in range(700)]
    table = spark.createDataFrame(rows, "person_id string, call_year int, label int, features array<double>")
    got = {}
    for r in sampling.nearest_minority_neighbours(table).orderBy("rank").collect():
        got.setdefault((r.person_id, r.call_year), []).append(
            (r.neighbour_person_id, r.neighbour_call_year, round(r.distance, 9)))
    assert got == _brute_force(rows, minority=1)


def test_cells_hold_every_vector_and_pairs_stay_few(spark, monkeypatch):
    """Made-up vectors, a third of them crowded together: exact for some, and few comparisons for all."""
    monkeypatch.setattr(sampling, "CELL_VECTORS", 8)
    monkeypatch.setattr(sampling, "CROWDED_CELL", 40)
    rng = random.Random(3)
    rows = {tuple(_vector(*([rng.gauss(60, 0.4)] if i % 3 else [rng.uniform(0, 999)]), rng.randint(0, 6),
                          rng.choice([0, 1]), rng.randint(0, 5), rng.randint(1, VOCAB), rng.choice(EDU), rng.choice(ECO)))
            for i in range(3000)}
    rows = [(list(v), 1 + i % 7) for i, v in enumerate(sorted(rows))]
    table = spark.createDataFrame(rows, "features array<double>, cnt long")
    groups = table.select(sampling.compact_key(F.col("features")).alias("key"), "cnt")
    cells, pivots = sampling.metric_partition(groups)
    assert cells.count() == len(rows) and len(pivots) > len(rows) / 40
    assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= 40
    found = {}
    for key, nb, distance in sampling.near_pairs(groups, 5).collect():
        found.setdefault(key, []).append(distance)
    keys = table.select(sampling.compact_key(F.col("features")).alias("key"), "features", "cnt").collect()
    for row in keys[::150]:
        near = sorted((math.dist(row.features, other.features), other.cnt - (other is row)) for other in keys)
        rows_near, radius = 0, 0.0
        for distance, count in near:
            if rows_near >= 5:
                break
            rows_near, radius = rows_near + count, distance
        want = [d for d, _ in near if d <= radius + 1e-9] if row.cnt <= 5 else [0.0]
        assert sorted(found[row.key]) == pytest.approx(want)


def test_few_pairs_leave_a_crowded_cell(spark):
    """Made-up vectors in a single cell: each keeps the pairs that may hold its five nearest rows, not all."""
    rows = [(_vector(40 + i * i / 100, 1, 0, 2, 1, 1, 1), 1) for i in range(400)]
    table = spark.createDataFrame(rows, "features array<double>, cnt long")
    cells = table.select(sampling.compact_key(F.col("features")).alias("key"), "cnt", F.lit(0).alias("cell"))
    pairs = sampling._met(cells.withColumn("radius", F.lit(float("inf"))), cells, 5)
    assert 5 * 400 <= pairs.count() < 5.1 * 400  # ties stay
    assert pairs.where(F.abs(F.col("d") - F.abs(F.col("key.n0") - F.col("nb.n0"))) > 1e-9).isEmpty()


def test_neighbours_of_vectors_without_nulls(spark):
    """Made-up vectors whose elements can't be null, as those that a job computes itself."""
    features = F.array(*[F.lit(x) for x in _vector(60, 1, 0, 2, 1, 1, 1)[1:]])
    rows = spark.range(30).select(
        F.col("id").cast("string").alias("person_id"), F.lit(110).alias("call_year"), (F.col("id") % 2).cast("int").alias("label"),
        F.concat(F.array(F.col("id").cast("double")), features).alias("features"),
    )
    found = sampling.nearest_minority_neighbours(rows)
    assert {r.neighbour_person_id for r in found.where("person_id = '1'").collect()} == {"3", "5", "7", "9", "11"}


def test_too_few_minority_rows_fail(spark):
    rows = [(f"P{i}", 100, 1 if i < 5 else 0, _vector(50 + i, 1, 0, 1, 1, 1, 1)) for i in range(12)]
    df = spark.createDataFrame(rows, "person_id string, call_year int, label int, features array<double>")
    with pytest.raises(sampling.TooFewMinorityRows):
        sampling.nearest_minority_neighbours(df)


def test_smote_balances_and_interpolates(vectors):
    out = sampling.smote_oversample(vectors)
    counts = dict(out.groupBy("label").count().collect())
    assert counts[0] == counts[1]
    synthetic = out.where("synthetic")
    assert synthetic.where(F.col("label") != 1).count() == 0
    assert synthetic.where(F.col("person_id").isNotNull() | F.col("call_year").isNotNull()).count() == 0
    originals = out.where(~F.col("synthetic")).select("person_id", "call_year", "label", "features")
    assert sorted(map(tuple, originals.collect())) == sorted(map(tuple, vectors.collect()))
    minority = [r[3] for r in _made_up_rows() if r[2] == 1]
    low = [min(v[i] for v in minority) for i in range(4)]
    high = [max(v[i] for v in minority) for i in range(4)]
    for row in synthetic.collect():
        f = row["features"]
        assert all(low[i] - 1e-9 <= f[i] <= high[i] + 1e-9 for i in range(4))
        assert abs(sum(f[4:4 + VOCAB]) - 1.0) < 1e-9  # the district block stays a convex mix
    again = sampling.smote_oversample(vectors).where("synthetic").select("features").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, synthetic.select("features").collect()))


def test_approximate_smote_balances(vectors):
    out = sampling.smote_oversample_approx(vectors)
    counts = dict(out.groupBy("label").count().collect())
    assert counts[0] == counts[1]


def test_approximate_search_is_near_the_exact_one_with_few_pairs(vectors):
    exact = sampling.nearest_minority_neighbours(vectors)
    approx = sampling.approximate_minority_neighbours(vectors)
    keys = ["person_id", "call_year", "rank"]
    both = exact.join(approx.select(*keys, F.col("distance").alias("found")), keys)
    assert both.count() >= 0.9 * exact.count()
    assert both.where("found < distance - 1e-9").isEmpty()
    best, found = both.agg(F.avg("distance"), F.avg("found")).first()
    assert found <= 2 * best + 0.5
    groups = vectors.select(sampling.compact_key(F.col("features")).alias("key")).distinct()
    pairs = sampling.near_vectors(groups, 5, 4, 2.0, 42)
    assert pairs.count() <= 6 * groups.count()


def test_folds_keep_label_ratio_and_repeat(vectors):
    folds = encoding.stratified_folds(vectors, buckets=4)
    sizes = {}
    for r in folds.groupBy("label", "fold").count().collect():
        sizes.setdefault(r["label"], []).append(r["count"])
    for label_sizes in sizes.values():
        assert len(label_sizes) == 5 and max(label_sizes) - min(label_sizes) <= 1
    assert folds.count() == vectors.count()
    again = encoding.stratified_folds(vectors, buckets=4)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))
    by_key = sorted(folds.collect(), key=lambda r: r["person_id"])
    assert [r["fold"] for r in by_key[:10]] != [i % 5 for i in range(10)]


def test_a_far_row_still_finds_its_neighbours(spark):
    near = [(f"P{i}", 110, 1, _vector(61, 1, 0, 2, 1, 1, 1)) for i in range(7)]
    rows = [*near, ("far", 110, 1, _vector(0, 30, 0, 2, 1, 1, 1))] + [
        (f"Q{i}", 110, 0, _vector(50, 1, 0, 2, 1, 1, 1)) for i in range(9)]
    vectors = spark.createDataFrame(rows, "person_id string, call_year int, label int, features array<double>")
    found = sampling.nearest_minority_neighbours(vectors).where("person_id = 'far'").collect()
    assert sorted(r.neighbour_person_id for r in found) == ["P0", "P1", "P2", "P3", "P4"]
