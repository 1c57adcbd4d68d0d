"""Quality scores for texts: a kernel classifier on document statistics, calibrated."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan.llm.tables import saved
from reachplan.llm.text import Words, word_blocks

# Random features of the kernel, and folds that calibrate it on unseen rows.
FEATURES = 128
FOLDS = 4
RIDGE = 1.0
# Steps of the raw score at which labels are counted for calibration.
CELLS = 4096

CLASSES = {
    "capital": [range(65, 91)], "digit": [range(48, 58)], "stop": [b".,;:"], "shout": [b"!?"],
    "symbol": [b"#$%&*+/<=>@\\^_`{}~"], "bar": [b"|"], "line": [b"\n"], "wide": [range(128, 256)],
}
STATISTICS = ("log_words", "word_length", "distinct", "repeated", "marked", *CLASSES)


def statistics(words: Words) -> np.ndarray:
    """One row of ``STATISTICS`` per document: shares of words or bytes, all near 0 to 10."""
    n, size = np.diff(words.bounds), np.diff(words.edges)
    per_word = lambda x: np.bincount(words.doc, x, words.n_docs) / np.maximum(1, n)
    hashes = words.hashes()
    order = np.lexsort((hashes, words.doc))
    known, owner = hashes[order], words.doc[order]
    first = np.r_[True, (known[1:] != known[:-1]) | (owner[1:] != owner[:-1])][: len(known)]
    distinct = np.bincount(owner, first, words.n_docs) / np.maximum(1, np.sqrt(n))
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])][: len(hashes)]
    last = words.data[words.end - 1]
    columns = [np.log1p(n), per_word(words.end - words.start), distinct, per_word(again)]
    columns.append(per_word(np.isin(last, list(b"!#$%&*+=@^_|~"))))
    for parts in CLASSES.values():
        table = np.zeros(256, np.int64)
        table[[byte for part in parts for byte in part]] = 1
        sums = np.r_[0, np.cumsum(table[words.data])]
        columns.append((sums[words.edges[1:]] - sums[words.edges[:-1]]) / np.maximum(1, size))
    return np.stack(columns, axis=1)


def text_statistics(text: str = "text") -> Column:
    """The statistics of each whole text as an array; those of an empty text for null."""

    @arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(STATISTICS))), *map(statistics, word_blocks(texts))])
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS)).cast(
            pa.list_(pa.float64())
        )

    return measure(F.col(text).cast("binary"))


@dataclass
class QualityModel:
    """Random Fourier features, ridge weights and a rising calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Features whose inner products approximate a Gaussian kernel, and a constant."""
        draw = np.random.default_rng(7)
        slopes = draw.normal(size=(rows.shape[1], FEATURES)) / np.sqrt(rows.shape[1])
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        near = np.clip((rows - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(near @ slopes + shifts)
        return np.c_[waves, np.ones(len(rows))]

    def raw(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return self.features(rows) @ (self.weights if weights is None else weights)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The calibrated probability of good quality, 0 to 1."""
        return np.interp(self.raw(rows), self.steps, self.levels)


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from normal equations: the last column holds the targets."""
    left = sums[:, :-1] + RIDGE * np.eye(len(sums))
    return np.linalg.solve(left, sums[:, -1])


def rising(weight: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The closest levels that never fall, by pooling neighbours that do."""
    blocks: list[list[float]] = []
    for w, y in zip(weight, level):
        blocks.append([w, y, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, y2, n2 = blocks.pop()
            w1, y1, n1 = blocks.pop()
            blocks.append([w1 + w2, (w1 * y1 + w2 * y2) / (w1 + w2), n1 + n2])
    return np.repeat([y for _, y, _ in blocks], [int(n) for *_, n in blocks])


def fit_quality_model(rows: DataFrame) -> QualityModel:
    """Fit on all rows of (statistics array, label 0 or 1, key); other labels are left out.

    Every task sums its part of the normal equations per fold; the sums have a
    fixed size. As they are additive, the weights without a fold come from the
    total minus that fold: these score its rows for the calibration. Without
    labelled rows every score is 0.5.
    """
    rows = rows.where("label in (0, 1)").withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(FOLDS)))
    width = len(STATISTICS)
    each = [F.col("statistics")[i] for i in range(width)]
    sums = rows.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    if sums[0] is None:
        none = np.zeros(width)
        return QualityModel(none, none + 1, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    scale = np.array(sums[width:])
    model = QualityModel(
        np.array(sums[:width]), np.where(scale > 1e-9, scale, 1), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1)
    )

    def partial(batches):
        totals = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            seen, label = model.features(matrix(batch["statistics"])), np.asarray(batch["label"], float)
            for fold in range(FOLDS):
                mine = np.asarray(batch["fold"]) == fold
                totals[fold] += seen[mine].T @ np.c_[seen[mine], label[mine]]
        fold, line = np.divmod(np.arange(FOLDS * (FEATURES + 1)), FEATURES + 1)
        sums = pa.array(list(totals.reshape(-1, FEATURES + 2)), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(fold), pa.array(line), sums], ["fold", "line", "sums"])

    def total(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fold": [key[0]], "line": [key[1]], "sums": [np.sum(np.stack(table["sums"]), axis=0)]})

    schema = "fold long, line long, sums array<double>"
    lines = rows.select("statistics", "label", "fold").mapInArrow(partial, schema)
    lines = lines.groupBy("fold", "line").applyInPandas(total, schema).collect()
    equations = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for fold, line, values in lines:
        equations[fold, line] = values
    model.weights = solve(equations.sum(axis=0))
    unseen = [solve(equations.sum(axis=0) - own) for own in equations]

    @arrow_udf("int")
    def cell(table: pa.Array, fold: pa.Array) -> pa.Array:
        rows, fold = matrix(table), np.asarray(fold)
        raw = np.select([fold == i for i in range(FOLDS)], [model.raw(rows, w) for w in unseen])
        return pa.array(np.round((np.clip(raw, -1, 2) + 1) / 3 * CELLS).astype(np.int32))

    cells = rows.select("label", cell("statistics", "fold").alias("cell")).groupBy("cell")
    cells = sorted(cells.agg(F.count("*").alias("n"), F.avg("label").alias("level")).collect())
    at, n, level = (np.array(x, float) for x in zip(*cells))
    model.steps, model.levels = at / CELLS * 3 - 1, rising(n, level)
    return model


def quality_score(model: QualityModel, statistics: str = "statistics") -> Column:
    """The model's score of each row of statistics."""

    @arrow_udf("double")
    def score(table: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(table)))

    return score(statistics)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, quality).

    Returns doc_id and score, 0 to 1. Of several labels of one document the
    lowest counts. Only statistics of the text are used. Null and empty texts
    get the score of an empty document.
    """
    rows = saved(docs.select("doc_id", text_statistics().alias("statistics")))
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = rows.join(marks, "doc_id").select("statistics", "label", F.col("doc_id").alias("key"))
    return rows.select("doc_id", quality_score(fit_quality_model(saved(known))).alias("score"))
