"""Nearest minority neighbours and SMOTE oversampling (Chawla et al., 2002).

Exact neighbour search works on *distinct* vectors with their row counts, so
identical vectors (common: the features are small integers and categories)
are compared once, whatever their multiplicity:

1. A distinct vector is known by its first six rows (by key): no other of its rows
   can be among the five nearest of any row.
2. If many rows have the same numbers, as with whole numbers in large tables,
   rows are searched in groups that agree in some of the indicator blocks.
   Vectors with the same numbers share the answer of a group, so distances are
   computed between different numbers only, however many rows there are.
3. Otherwise vectors are searched in a metric partition. Some serve as pivots,
   every vector belongs to the cell of its nearest pivot, and crowded cells get
   more pivots. Numbers and categories both count, as in the distance itself.
   The nearest rows in a vector's own cell give a radius that holds enough of
   them; by the triangle inequality only few other cells can reach into it.
   Rows are then matched to the first six rows of each distinct vector within
   the radius found, and ranked by (distance, key).

Oversampling draws the base row, the neighbour rank and the interpolation
weight from seeded hashes of the synthetic row number, so it is repeatable
and needs no driver-side random state.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan import config
from reachplan.session import materialize

_NUMERIC = 4  # age, exam_count, latest_result, threshold lead every vector


class TooFewMinorityRows(ValueError):
    """The rarer label has too few rows to have k neighbours each."""


def label_counts(vectors: DataFrame) -> tuple[int, int]:
    """Rows with label 0 and with label 1 (two numbers to the driver)."""
    row = vectors.agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n1"),
    ).first()
    return int(row["n0"]), int(row["n1"])


def minority_label(n0: int, n1: int) -> int:
    """The label with fewer rows; label 1 on a tie."""
    return 1 if n1 <= n0 else 0


# Compact form of a training vector: the four numeric values, then the
# 1-based position of the 1.0 in each indicator block (0 when the block is all
# zeros): district, edu (8 levels), eco (5 levels). Distances between
# vectors of the fixed layout are computed from it with scalar arithmetic.
_KEY_FIELDS = ("n0", "n1", "n2", "n3", "d", "e", "o")
_EDU_WIDTH, _ECO_WIDTH = 8, 5


def compact_key(features: Column, place: Callable[[Column], Column] = lambda block: F.array_position(block, 1.0)) -> Column:
    """The compact key of a feature array of the training layout; ``place`` finds the level of a block."""
    width = F.size(features) - (_NUMERIC + _EDU_WIDTH + _ECO_WIDTH)
    blocks = {
        "d": F.slice(features, _NUMERIC + 1, width),
        "e": F.slice(features, width + _NUMERIC + 1, _EDU_WIDTH),
        "o": F.slice(features, width + _NUMERIC + _EDU_WIDTH + 1, _ECO_WIDTH),
    }
    return F.struct(
        *[features[i].alias(f"n{i}") for i in range(_NUMERIC)],
        *[place(block).cast("int").alias(name) for name, block in blocks.items()],
    )


def between(x: Column, n: Column, u: Column, width: int) -> Column:
    """The feature array x + u * (n - x) of the given width, from the compact keys of x and n."""

    def block(c: str, levels: int) -> Column:
        share = F.when(x[c] == n[c], 1.0).otherwise(1 - u)
        return F.transform(
            F.array_repeat(F.lit(0.0), levels),
            lambda _, i: F.when(i + 1 == x[c], share).when(i + 1 == n[c], u).otherwise(0.0),
        )

    numbers = [x[f"n{i}"] + u * (n[f"n{i}"] - x[f"n{i}"]) for i in range(_NUMERIC)]
    districts = width - _NUMERIC - _EDU_WIDTH - _ECO_WIDTH
    return F.concat(F.array(*numbers), block("d", districts), block("e", _EDU_WIDTH), block("o", _ECO_WIDTH))


def _block_gap(a: Column, b: Column) -> Column:
    """Squared distance between two one-hot blocks given their 1-based positions (0 = none)."""
    return F.when(a == b, 0).when((a == 0) | (b == 0), 1).otherwise(2)


def _key_distance(a: str, b: str) -> Column:
    sq = sum((F.col(f"{a}.n{i}") - F.col(f"{b}.n{i}")) ** 2 for i in range(_NUMERIC))
    cats = sum(_block_gap(F.col(f"{a}.{c}"), F.col(f"{b}.{c}")) for c in ("d", "e", "o"))
    return F.sqrt(sq + cats)


def _top_rows_per_vector(rows: DataFrame, k: int, salts: int = 256) -> DataFrame:
    """The first ``k`` rows by key of each distinct vector.

    Done in two steps so that a vector shared by a large share of rows is
    never sorted in one task: top-k within (vector, salt), then top-k of
    those few per vector.
    """
    order = ["person_id", "call_year"]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("person_id", "call_year"), F.lit(salts)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("key", "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        first.withColumn("_r", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
        .where(F.col("_r") <= k)
        .select("key", "person_id", "call_year")
    )


# Distinct vectors in a cell on average, the size from which a cell is crowded, and the most pivots.
# Pivots are sent to every task, about 60 bytes each.
CELL_VECTORS, CROWDED_CELL, MOST_PIVOTS = 64, 512, 20_000


def _points(*columns: pa.Array) -> np.ndarray:
    """Compact keys as rows of seven numbers."""
    return np.stack([np.asarray(column.to_numpy(zero_copy_only=False), float) for column in columns], axis=1)


def _gaps(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances from each point to each of the others."""
    squares = np.zeros((len(points), len(others)))
    for i in range(_NUMERIC):
        step = points[:, i, None] - others[None, :, i]
        squares += np.multiply(step, step, out=step)
    # Two blocks differ by one for each that has a level, unless they have the same.
    filled = [(table[:, _NUMERIC:] > 0).sum(axis=1).astype(np.int8) for table in (points, others)]
    blocks = filled[0][:, None] + filled[1][None, :]
    for i in range(_NUMERIC, len(_KEY_FIELDS)):
        level = np.where(points[:, i] > 0, points[:, i], -1).astype(np.int32)
        blocks -= 2 * (level[:, None] == others[None, :, i].astype(np.int32)).view(np.int8)
    squares += blocks
    return np.sqrt(squares, out=squares)


def _in_slices(n: int, width: int) -> Iterator[slice]:
    """Slices of n rows that keep a table of rows by pivots small."""
    step = max(1, 100_000 // max(1, width))
    return (slice(at, at + step) for at in range(0, n, step))


def _in_cells(cells: DataFrame, pivots: np.ndarray, known: int) -> DataFrame:
    """Each vector with its cell (the number of the nearest pivot) and the distance to that pivot.

    ``cells`` has both for the first ``known`` pivots; only the others are compared.
    """
    fresh = pivots[known:]

    def nearest(*columns: pa.Array) -> pa.Array:
        *columns, cell, gap = columns
        points, cell, gap = _points(*columns), cell.to_numpy().copy(), gap.to_numpy().copy()
        for own in _in_slices(len(points), len(fresh)):
            gaps = _gaps(points[own], fresh)
            nearer = gaps.min(axis=1) < gap[own]
            cell[own] = np.where(nearer, known + gaps.argmin(axis=1), cell[own])
            gap[own] = np.where(nearer, gaps.min(axis=1), gap[own])
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(gap)], ["cell", "gap"])

    fields = [F.col(f"key.{name}") for name in _KEY_FIELDS]
    found = arrow_udf(nearest, "struct<cell: int, gap: double>")(*fields, "cell", "gap")
    return materialize(cells.select("key", "cnt", found.alias("own")).select("key", "cnt", "own.cell", "own.gap"))


def metric_partition(groups: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The distinct vectors dealt into cells around pivots, and the pivots.

    Pivots are drawn by a hash of the vectors. A cell with too many vectors gets pivots of
    its own, so dense parts of the space are cut finer than empty ones.
    """
    fields = [F.col(f"key.{name}") for name in _KEY_FIELDS]
    draw = F.pmod(F.xxhash64(F.lit(1), *fields), F.lit(1 << 32)) / float(1 << 32)
    n = groups.count()
    drawn = groups.where(draw < min(MOST_PIVOTS, n / CELL_VECTORS) / max(1, n)).select(*fields).collect()
    pivots = np.array(drawn or groups.select(*fields).limit(1).collect(), float).reshape(-1, len(_KEY_FIELDS))
    cells, known = groups.withColumns({"cell": F.lit(0), "gap": F.lit(float("inf"))}), 0
    while True:
        cells, known = _in_cells(cells, pivots, known), len(pivots)
        crowded = cells.groupBy("cell").count().where(F.col("count") > CROWDED_CELL)
        fresh = cells.where(F.col("gap") > 0).join(crowded, "cell").where(draw < CELL_VECTORS / F.col("count"))
        more = [] if len(pivots) >= MOST_PIVOTS else fresh.select(*fields).limit(MOST_PIVOTS - len(pivots)).collect()
        if not more:
            return cells, pivots
        pivots = np.concatenate([pivots, np.array(more, float)])


def _within_reach(cells: DataFrame, pivots: np.ndarray, k: int) -> Callable[..., pa.Array]:
    """A function that lists the cells which may hold one of a vector's k nearest rows.

    It takes the vector, its cell and a radius known to hold k other rows, or none.
    """
    sizes = cells.groupBy("cell").agg(F.max("gap"), F.sum("cnt")).collect()  # one row a pivot at most
    radius, rows = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for cell, reach, count in sizes:
        radius[cell], rows[cell] = reach, count

    def visit(*columns: pa.Array) -> pa.Array:
        *columns, cell, known = columns
        points, cell, bound = _points(*columns), cell.to_numpy(), known.fill_null(np.inf).to_numpy().copy()
        found = [None] * len(points)
        order = np.argsort(cell, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1) if len(order) else ():
            home = cell[part[0]]
            apart = _gaps(pivots[home : home + 1], pivots)
            for piece in _in_slices(len(part), len(pivots)):
                own = part[piece]
                gaps = _gaps(points[own], pivots)
                for i in np.flatnonzero(np.isinf(bound[own])):
                    # All rows of a cell lie within its far side; enough cells hold k rows besides the vector's own.
                    far = np.where(rows > 0, gaps[i] + radius, np.inf)
                    nearest = np.argsort(far)
                    bound[own[i]] = far[nearest[(np.cumsum(rows[nearest]) > k).argmax()]]
                limit = bound[own, None] + 1e-9
                # A cell ends half way to the next pivot, so that plane must be within the limit as well.
                beyond = gaps**2 - gaps[:, home, None] ** 2 <= 2 * apart * limit + 1e-9
                near = (gaps - radius <= limit) & beyond & (rows > 0)
                for i, row in zip(own.tolist(), near):
                    found[i] = np.flatnonzero(row).astype(np.int32)
        return pa.array(found, pa.list_(pa.int32()))

    return visit


def _keys(column: pa.ChunkedArray) -> pa.StructArray:
    """Compact keys with fields that may be null, whether or not they may be in the column."""
    return pa.StructArray.from_arrays(column.combine_chunks().flatten(), list(_KEY_FIELDS))


def _met(visitors: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Pairs (key, cnt, nb, nb_cnt, d) of visitors (key, cnt, radius) and the other vectors of the cell they visit.

    Only pairs within the visitor's radius count, and of one cell no more than hold k rows.
    """

    def compare(own: pa.Table, members: pa.Table) -> pa.Table:
        names = ["key", "cnt", "nb", "nb_cnt", "d"]
        if not own.num_rows:
            key, cnt = _keys(members["nb"]).slice(0, 0), members["nb_cnt"].slice(0, 0)
            return pa.Table.from_arrays([key, cnt, key, cnt, pa.array([], pa.float64())], names)
        key, nb = _keys(own["key"]), _keys(members["nb"])
        points, others = _points(*key.flatten()), _points(*nb.flatten())
        radius, left, right, gaps = own["radius"].to_numpy(), [], [], []
        for piece in _in_slices(len(points), len(others)):
            d = _gaps(points[piece], others)
            limit = radius[piece]
            if len(others) > k:
                limit = np.minimum(limit, np.partition(d, k, axis=1)[:, k])
            i, j = np.nonzero((d > 0) & (d <= limit[:, None]))
            left.append(i + piece.start)
            right.append(j)
            gaps.append(d[i, j])
        left, right = np.concatenate(left), np.concatenate(right)
        columns = [key.take(pa.array(left)), own["cnt"].take(pa.array(left)), nb.take(pa.array(right)),
                   members["nb_cnt"].take(pa.array(right)), pa.array(np.concatenate(gaps))]
        return pa.Table.from_arrays(columns, names)

    kind = cells.schema["key"].dataType.simpleString()
    members = cells.select(F.col("key").alias("nb"), F.col("cnt").alias("nb_cnt"), F.col("cell").alias("home"))
    return visitors.groupBy("cell").cogroup(members.groupBy("home")).applyInArrow(
        compare, f"key {kind}, cnt long, nb {kind}, nb_cnt long, d double"
    )


def _within_k(pairs: DataFrame, k: int) -> DataFrame:
    """(key, radius): how far each vector's k nearest rows lie, from pairs (key, cnt, nb_cnt, d)."""
    by_distance = pairs.groupBy("key", "cnt", "d").agg(F.sum("nb_cnt").alias("n"))
    cumulative = by_distance.withColumn(
        "cum", F.col("cnt") - 1 + F.sum("n").over(Window.partitionBy("key").orderBy("d"))
    )
    return cumulative.where(F.col("cum") >= k).groupBy("key").agg(F.min("d").alias("radius"))


def near_pairs(groups: DataFrame, k: int) -> DataFrame:
    """(key, nb, distance) of all vectors near enough to hold one of the k nearest rows of another.

    ``groups`` are distinct vectors (key) with their rows (cnt). Vectors with more than k
    rows of their own only meet themselves.
    """
    cells, pivots = metric_partition(groups)
    pending = cells.where(F.col("cnt") <= k)
    first = _within_k(_met(pending.select("key", "cnt", "cell", F.lit(float("inf")).alias("radius")), cells, k), k)
    fields = [F.col(f"key.{name}") for name in _KEY_FIELDS]
    visit = arrow_udf(_within_reach(cells, pivots, k), "array<int>")
    known = F.coalesce("radius", F.lit(float("inf")))
    visits = pending.join(first, "key", "left").select(
        "key", "cnt", known.alias("radius"), F.explode(visit(*fields, "cell", "radius")).alias("cell")
    )
    pairs = materialize(_met(visits, cells, k))
    near = pairs.join(_within_k(pairs, k), "key").where(F.col("d") <= F.col("radius"))
    itself = groups.select("key", F.col("key").alias("nb"), F.lit(0.0).alias("distance"))
    return itself.unionByName(near.select("key", "nb", F.col("d").alias("distance")))


def nearest_minority_neighbours(vectors: DataFrame, k: int = config.DEFAULT_MODEL.smote_neighbours) -> DataFrame:
    """For each row of the rarer label, its k nearest rows of that label.

    Ranked 1..k by (distance, neighbour person_id, neighbour call_year);
    identical vectors are at distance 0. Fails when the rarer label has k
    rows or fewer. Vectors must have the training layout (numeric values,
    then one-hot blocks).
    """
    vectors = materialize(vectors)
    n0, n1 = label_counts(vectors)
    minority = minority_label(n0, n1)
    if min(n0, n1) <= k:
        raise TooFewMinorityRows(f"the rarer label has {min(n0, n1)} rows; at least {k + 1} are needed")
    rows = vectors.where(F.col("label") == minority).select("person_id", "call_year", "features")
    return _neighbours_of(rows, k)


# The search by levels pays if rows share their four numbers with so many others on average. The different
# combinations of numbers are compared with each other in one task, so they must be few as well.
SHARED_NUMBERS, FEW_NUMBERS = 20, 20_000
_NUMBERS, _BLOCKS = _KEY_FIELDS[:_NUMERIC], _KEY_FIELDS[_NUMERIC:]
_GROUP = ["free", *[f"in_{c}" for c in _BLOCKS]]


def _is_free(block: int) -> Column:
    """True in groups whose vectors may differ in the indicator block."""
    return F.col("free").bitwiseAND(1 << block) != 0


def _in_groups(vectors: DataFrame) -> DataFrame:
    """Each vector (key) once for every choice of indicator blocks in which its group may differ."""
    level = {f"in_{c}": F.when(_is_free(i), -1).otherwise(F.col(f"key.{c}")) for i, c in enumerate(_BLOCKS)}
    choices = F.sequence(F.lit(0), F.lit(2 ** len(_BLOCKS) - 1))
    return vectors.withColumn("free", F.explode(choices)).withColumns(level)


def _nearest_by_numbers(k: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds, for all numbers in a group, the k + 1 rows with the nearest numbers.

    Rows that lack a level in different free blocks (``unset``) are searched apart.
    """

    def nearest(rows: pa.Table) -> pa.Table:
        keys = [("person_id", "ascending"), ("call_year", "ascending")]
        rows = rows.take(pc.sort_indices(rows, sort_keys=keys, null_placement="at_start"))
        numbers = np.stack([rows[name].to_numpy() for name in _NUMBERS], axis=1)
        points, point = np.unique(numbers, axis=0, return_inverse=True)
        unset, asked, found, gaps = rows["unset"].to_numpy(), [], [], []
        for kind in np.unique(unset):
            own = np.flatnonzero(unset == kind)
            own = own[np.argsort(point[own], kind="stable")]
            there, begin, size = np.unique(point[own], return_index=True, return_counts=True)
            for piece in _in_slices(len(points), len(there)):
                d = sum((points[piece, None, i] - points[None, there, i]) ** 2 for i in range(_NUMERIC))
                limit = np.partition(d, k, axis=1)[:, k, None] if len(there) > k else np.inf
                i, j = np.nonzero(d <= limit)
                # All rows of the points within the limit, by distance and then by key.
                ends = np.cumsum(size[j])
                row = own[np.repeat(begin[j] - ends + size[j], size[j]) + np.arange(ends[-1])]
                gap, i = np.repeat(d[i, j], size[j]), np.repeat(i, size[j])
                order = np.lexsort((row, gap, i))
                order = order[np.arange(len(order)) - np.searchsorted(i, i) <= k]
                asked.append(i[order] + piece.start)
                found.append(row[order])
                gaps.append(gap[order])
        asked, near = np.concatenate(asked), rows.take(pa.array(np.concatenate(found)))
        columns = {name: near[name] for name in _GROUP}
        columns |= {name: pa.array(points[asked, i]) for i, name in enumerate(_NUMBERS)}
        columns |= {f"nb_{c}": near[c] for c in _BLOCKS}
        return pa.table(columns | {
            "neighbour_person_id": near["person_id"], "neighbour_call_year": near["call_year"],
            "squares": pa.array(np.concatenate(gaps)),
        })

    return nearest


def _neighbours_by_levels(rows: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each row (person_id, call_year, key), found in groups that share levels.

    A neighbour differs from a vector in certain indicator blocks. In the group that may differ in just
    these, no row with nearer numbers is farther away, so the k + 1 first by numbers include it.
    """
    blocks = list(enumerate(_BLOCKS))
    unset = sum(F.when(_is_free(i) & (F.col(f"key.{c}") == 0), 1 << i).otherwise(0) for i, c in blocks)
    members = _in_groups(_top_rows_per_vector(rows, k + 1)).select(*_GROUP, "key.*", unset.alias("unset"), "person_id", "call_year")
    alike = Window.partitionBy(*_GROUP, *_NUMBERS, "unset").orderBy("person_id", "call_year")
    members = members.withColumn("_r", F.row_number().over(alike)).where(F.col("_r") <= k + 1).drop("_r")
    year = rows.schema["call_year"].dataType.simpleString()
    schema = [f"{name} int" for name in _GROUP] + [f"{name} double" for name in _NUMBERS] + [
        f"nb_{c} int" for c in _BLOCKS] + ["neighbour_person_id string", f"neighbour_call_year {year}", "squares double"]
    found = members.groupBy(*_GROUP).applyInArrow(_nearest_by_numbers(k), ", ".join(schema))

    vectors = _in_groups(rows.select("key").distinct()).select("key", *_GROUP, *[f"key.{name}" for name in _NUMBERS])
    pairs = vectors.join(found, [*_GROUP, *_NUMBERS])
    for i, c in blocks:
        pairs = pairs.where(~_is_free(i) | (F.col(f"key.{c}") != F.col(f"nb_{c}")))
    apart = sum(_block_gap(F.col(f"key.{c}"), F.col(f"nb_{c}")) for c in _BLOCKS)
    names = ["distance", "neighbour_person_id", "neighbour_call_year"]
    pairs = pairs.select("key", F.sqrt(F.col("squares") + apart).alias("distance"), *names[1:])
    first = pairs.withColumn("_r", F.row_number().over(Window.partitionBy("key").orderBy(*names))).where(F.col("_r") <= k + 1)
    near = first.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("_r", *names))).alias("near"))
    others = F.filter("near", lambda nb: ~(nb["neighbour_person_id"].eqNullSafe(F.col("person_id"))
                                           & nb["neighbour_call_year"].eqNullSafe(F.col("call_year"))))
    return rows.join(near, "key").select("person_id", "call_year", F.posexplode(F.slice(others, 1, k)).alias("at", "nb")).select(
        "person_id", "call_year", (F.col("at") + 1).alias("rank"), "nb.neighbour_person_id",
        F.col("nb.neighbour_call_year").cast("int").alias("neighbour_call_year"), "nb.distance",
    )


def _neighbours_of(rows: DataFrame, k: int) -> DataFrame:
    rows = materialize(rows.select("person_id", "call_year", compact_key(F.col("features")).alias("key")))
    numbers = rows.select(*[f"key.{name}" for name in _NUMBERS]).distinct().count()
    if numbers <= min(FEW_NUMBERS, rows.count() / SHARED_NUMBERS):
        return _neighbours_by_levels(rows, k)
    groups = materialize(rows.groupBy("key").agg(F.count(F.lit(1)).alias("cnt")))
    return _rank_neighbours(rows, near_pairs(groups, k), k)


def _rank_neighbours(rows: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each row, given the pairs (key, nb, distance) of near vectors, itself included."""
    reps = _top_rows_per_vector(rows, k + 1)
    candidates = (
        rows.join(near, "key")
        .join(
            reps.select(
                F.col("key").alias("nb"),
                F.col("person_id").alias("neighbour_person_id"),
                F.col("call_year").alias("neighbour_call_year"),
            ),
            "nb",
        )
        .where(
            ~(
                F.col("person_id").eqNullSafe(F.col("neighbour_person_id"))
                & F.col("call_year").eqNullSafe(F.col("neighbour_call_year"))
            )
        )
    )
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("person_id", "call_year").orderBy("distance", "neighbour_person_id", "neighbour_call_year")
        ),
    ).where(F.col("rank") <= k)
    return ranked.select(
        "person_id", "call_year", F.col("rank").cast("int"), "neighbour_person_id",
        F.col("neighbour_call_year").cast("int"), "distance",
    )


def _indexed(rows: DataFrame, seed: int, n: int) -> DataFrame:
    """Number the n rows 0..n-1 in a seeded pseudo-random order, without a global sort.

    Rows are ranked within hash buckets of about a million rows and offset by
    the sizes of the buckets before them.
    """
    buckets = max(64, math.ceil(n / 1_000_000))
    keyed = rows.withColumn("_draw", F.xxhash64(F.lit(seed), "person_id", "call_year")).withColumn(
        "_bucket", F.pmod(F.col("_draw"), F.lit(buckets)).cast("int")
    )
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy("_draw", "person_id", "call_year"))
    )
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    return local.join(F.broadcast(offsets), "_bucket").withColumn(
        "idx", F.col("_offset") + F.col("_local") - 1
    ).drop("_draw", "_bucket", "_local", "_offset")


def _unit_draw(seed: int, salt: str, n: Column) -> Column:
    """A repeatable uniform draw in [0, 1) per synthetic row number."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), n), F.lit(1 << 53))
    return bits.cast("double") / F.lit(float(1 << 53))


def smote_oversample(
    vectors: DataFrame,
    k: int = config.DEFAULT_MODEL.smote_neighbours,
    seed: int = config.DEFAULT_MODEL.smote_seed,
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """Add synthetic rows of the rarer label until both labels have equal counts.

    Each synthetic row is x + u * (n - x) for a minority row x, one of its k
    nearest minority neighbours n and u in [0, 1). ``neighbours`` may be
    given (for example from an approximate search); by default the exact
    neighbours are computed on ``vectors`` itself.
    """
    vectors = materialize(vectors)
    n0, n1 = label_counts(vectors)
    minority = minority_label(n0, n1)
    to_add = abs(n0 - n1)
    originals = vectors.select(
        "person_id", "call_year", "label", F.lit(False).alias("synthetic"), "features"
    )
    if to_add == 0:
        return originals
    minority_rows = vectors.where(F.col("label") == minority).select("person_id", "call_year", "features")
    exact = neighbours is None
    if exact:
        if min(n0, n1) <= k:
            raise TooFewMinorityRows(f"the rarer label has {min(n0, n1)} rows; at least {k + 1} are needed")
        neighbours = _neighbours_of(minority_rows, k)
    neighbours = materialize(neighbours)
    m = min(n0, n1)
    spark = vectors.sparkSession
    # Rows are drawn and matched as compact keys, a small part of the size of their vectors.
    keyed = minority_rows.select("person_id", "call_year", compact_key(F.col("features")).alias("key"))
    indexed = _indexed(keyed, seed, m)
    counts = neighbours.groupBy("person_id", "call_year").agg(F.max("rank").alias("_k"))
    draws = spark.range(to_add).select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("base"), "id"), F.lit(m)).alias("idx"),
        F.xxhash64(F.lit(seed), F.lit("rank"), "id").alias("_rank_draw"),
        _unit_draw(seed, "gap", F.col("id")).alias("u"),
    )
    base = draws.join(indexed, "idx").join(counts, ["person_id", "call_year"], "left")
    base = base.withColumn(
        "rank", F.when(F.col("_k").isNotNull(), F.pmod(F.col("_rank_draw"), F.col("_k")) + 1).cast("int")
    )
    with_nb = base.join(neighbours.select("person_id", "call_year", "rank", "neighbour_person_id", "neighbour_call_year"),
                        ["person_id", "call_year", "rank"], "left")
    nb_rows = keyed.select(
        F.col("person_id").alias("neighbour_person_id"), F.col("call_year").alias("neighbour_call_year"), F.col("key").alias("nb")
    )
    joined = with_nb.join(nb_rows, ["neighbour_person_id", "neighbour_call_year"], "left")
    alone = F.raise_error(F.lit("a row has no neighbour")).cast(keyed.schema["key"].dataType) if exact else F.col("key")
    drawn = materialize(joined.select("key", F.coalesce("nb", alone).alias("nb"), "u"))
    width = vectors.select(F.size("features")).first()[0]
    synthetic = drawn.select(
        F.lit(None).cast("string").alias("person_id"),
        F.lit(None).cast("int").alias("call_year"),
        F.lit(minority).cast("int").alias("label"),
        F.lit(True).alias("synthetic"),
        between(F.col("key"), F.col("nb"), F.col("u"), width).alias("features"),
    )
    return originals.unionByName(synthetic)


def _place(key: Column, line: int, seed: int) -> Column:
    """Where a random line meets a vector, from its compact key.

    A one-hot block adds the line's own random number for its level.
    """
    draw = random.Random(seed * 1000 + line)
    numeric = sum(key[f"n{i}"] * F.lit(draw.gauss(0, 1)) for i in range(_NUMERIC))
    levels = [
        F.when(key[c] == 0, 0.0).otherwise((_unit_draw(seed, f"{line}{c}", key[c]) - 0.5) * math.sqrt(12))
        for c in ("d", "e", "o")
    ]
    return sum(levels, numeric)


def near_vectors(groups: DataFrame, k: int, lines: int, stretch: float, seed: int) -> DataFrame:
    """Pairs (key, nb, distance) of distinct vectors close on random lines, and each with itself.

    Each line is cut into stretches; the vectors in one are sorted along the
    next line and paired with the ``k`` that follow. A vector so has at most
    2 * k * lines partners, however many vectors there are; the k nearest stay.
    """
    key = F.col("key")
    places = F.array(*[
        F.struct(
            F.lit(line).alias("line"),
            F.floor(_place(key, line, seed) / stretch).alias("stretch"),
            _place(key, line + 1, seed).alias("at"),
        )
        for line in range(lines)
    ])
    along = Window.partitionBy("line", "stretch").orderBy("at", "key")
    following = F.array(*[F.lead("key", i).over(along) for i in range(1, k + 1)])
    pairs = (
        groups.select("key", F.inline(places))
        .select("key", following.alias("nbs"))
        .select("key", F.explode("nbs").alias("nb"))
        .where(F.col("nb").isNotNull())
    )
    both = pairs.union(pairs.select("nb", "key")).distinct().withColumn("distance", _key_distance("key", "nb"))
    nearest = Window.partitionBy("key").orderBy("distance", "nb")
    both = both.withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= k).drop("_r")
    return both.unionByName(groups.select("key", key.alias("nb"), F.lit(0.0).alias("distance")))


def approximate_minority_neighbours(
    vectors: DataFrame,
    k: int = config.DEFAULT_MODEL.smote_neighbours,
    lines: int = 4,
    stretch: float = 2.0,
    seed: int = config.DEFAULT_MODEL.smote_seed,
) -> DataFrame:
    """Neighbours of minority rows from random projections (locality-sensitive hashing).

    Identical vectors are merged first, so a common vector fills no stretch.
    A row may miss some of its nearest neighbours, and a vector alone on every
    line finds fewer than k.
    """
    n0, n1 = label_counts(vectors)
    rows = vectors.where(F.col("label") == minority_label(n0, n1))
    rows = materialize(rows.select("person_id", "call_year", compact_key(F.col("features")).alias("key")))
    groups = materialize(rows.select("key").distinct())
    return _rank_neighbours(rows, near_vectors(groups, k, lines, stretch, seed), k)


def smote_oversample_approx(vectors: DataFrame, k: int = config.DEFAULT_MODEL.smote_neighbours,
                            seed: int = config.DEFAULT_MODEL.smote_seed) -> DataFrame:
    """SMOTE with neighbours from the approximate search."""
    vectors = materialize(vectors)
    return smote_oversample(vectors, k, seed, neighbours=approximate_minority_neighbours(vectors, k))
