"""Conversation repair: the cheapest edits that make roles alternate and remove faulty rows."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reachplan.llm.tables import saved

WHITE = " \t\n\v\f\r"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# What a repaired conversation consists of so far: nothing, a system row, or rows up to one by the
# user or the assistant. It may end after nothing or after the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
# A row of each role can only follow on these states.
FOLLOWS = {"s": ((EMPTY,), SYSTEM), "u": ((EMPTY, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
# Parts of a conversation that one agenda works through.
SPAN = 64

# From each state: the states that some rows can lead to, with cost and audit.
Readings = dict[int, list[tuple[int, int, str]]]


def readings(row: str) -> Readings:
    """What one row can become. ``row`` is a role's initial and a fault: ``.`` none, ``t`` truncated, others must go."""
    role, fault = row
    found = {state: [(state, DELETE, "D")] for state in range(4)}
    if fault in ".t":
        extra = TRUNCATED if fault == "t" else 0
        for new, edit, cost in ((role, "K", extra), ("u", "R", REROLE + extra), ("a", "R", REROLE + extra)):
            before, after = FOLLOWS.get(new, ((), None))
            for state in before:
                found[state].append((after, cost, edit))
    return found


INSERTED: Readings = {
    state: [(after, INSERT, "I") for before, after in (FOLLOWS["u"], FOLLOWS["a"]) if state in before]
    for state in range(4)
}


def lightest(parts: list[Readings], start: int, inserting: bool) -> Iterator[tuple[int, int, str]]:
    """Every state after all ``parts`` with its cheapest derivation (state, cost, audit), cheapest first.

    Knuth's generalisation of Dijkstra's algorithm. An item (parts read, state) and a
    reading of the next part derive a later item; an insertion derives one on the spot.
    Both add to the cost and append to the audit, so no conclusion comes before its premise
    in the order (cost, audit), and the least item on the agenda is final.
    """
    agenda, final = [(0, "", 0, start)], set()
    while agenda:
        cost, audit, read, state = heapq.heappop(agenda)
        if (read, state) in final:
            continue
        final.add((read, state))
        if read == len(parts):
            yield state, cost, audit
        steps = [(read + 1, *step) for step in parts[read][state]] if read < len(parts) else []
        if inserting:
            steps += [(read, *step) for step in INSERTED[state]]
        for place, after, more, edits in steps:
            if (place, after) not in final:
                heapq.heappush(agenda, (cost + more, audit + edits, place, after))


def spans(rows: str) -> tuple[list[Readings], bool]:
    """The readings of each row, or of ``SPAN`` parts of a longer conversation, where insertions are done within."""
    size = 2
    while size * SPAN < len(rows):
        size *= SPAN
    parts = [rows[at : at + size] for at in range(0, len(rows), size)]
    return ([readings(part) for part in parts], True) if size == 2 else ([derived(part) for part in parts], False)


def derived(rows: str) -> Readings:
    """What many rows together can become, from every state."""
    parts, inserting = spans(rows)
    return {state: list(lightest(parts, state, inserting)) for state in range(4)}


def cheapest(rows: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equal ones, the audit first in ASCII order."""
    parts, inserting = spans(rows)
    return next((cost, audit) for state, cost, audit in lightest(parts, EMPTY, inserting) if state in COMPLETE)


# Many short conversations have the same roles and faults.
cheapest_short = lru_cache(1 << 14)(cheapest)


def new_roles(rows: str, audit: str) -> str:
    """For each edit: ``k`` row kept, ``-`` deleted, ``u`` or ``a`` given that role, ``U`` or ``A`` inserted."""
    out, at, last = [], 0, ""
    for edit in audit:
        role = rows[at : at + 1] if edit == "K" else "a" if last == "u" else "u"
        out.append({"K": "k", "D": "-", "R": role, "I": role.upper()}[edit])
        last = last if edit == "D" else role
        at += 2 * (edit != "I")
    return "".join(out)


def with_faults(rows: DataFrame) -> DataFrame:
    """Slim rows with what decides their repair: role initial and first fault, without the texts."""
    bare = F.rtrim("text", F.lit(WHITE))
    rows = rows.select("conv_id", "turn", "role", "row", F.md5("text").alias("digest"),
                       F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(*".!?"), "t").otherwise(".").alias("fault"))
    # The first of equal rows is found by its number, so that no task has to hold all of them.
    same = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first"))
    first = same.select(F.col("first.row").alias("row"), F.lit(True).alias("first"))
    repeated = F.col("first").isNull()
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    return rows.join(first, "row", "left").select(
        "conv_id", "turn", "role", "digest", repeated.alias("repeated"), "row",
        F.concat(initial, F.when(repeated & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))).alias("code"),
    )


def in_pieces(rows: DataFrame) -> DataFrame:
    """Each conversation's rows in order: (conv_id, piece, codes, rows), a long one in many pieces.

    The table is sorted as a whole, so the rows of one conversation may lie in several tasks.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest", "repeated", "row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", F.monotonically_increasing_id().alias("piece"), "code", "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, codes, numbers = (column.to_pylist() for column in batch.columns)
            runs = [list(run) for _, run in groupby(range(len(ids)), key=ids.__getitem__)]
            columns = [
                pa.array([ids[run[0]] for run in runs], batch["conv_id"].type),
                pa.array([places[run[0]] for run in runs], pa.int64()),
                pa.array(["".join(codes[run[0] : run[-1] + 1]) for run in runs], pa.string()),
                pa.array([numbers[run[0] : run[-1] + 1] for run in runs], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "codes", "rows"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return saved(ordered.mapInArrow(cut, f"conv_id {kind}, piece long, codes string, rows array<long>"))


SOLVED = "struct<cost: long, audit: string, illegal: long, edits: array<struct<before: long, steps: string>>>"
PIECE_EDITS = pa.struct([("before", pa.int64()), ("steps", pa.string())])


def solve(pieces: pa.Array) -> pa.Array:
    """Repair of each conversation, given as a list of code strings, with the edits of each piece."""
    found = []
    for codes in pieces.to_pylist():
        rows = "".join(codes)
        cost, audit = (cheapest_short if len(rows) <= 2 * SPAN else cheapest)(rows)
        steps, at, edits = new_roles(rows, audit), 0, []
        for piece in codes:
            begin, left = at, len(piece) // 2
            while left or (piece is codes[-1] and at < len(steps)):
                left, at = left - (steps[at] not in "UA"), at + 1
            edits.append({"before": begin, "steps": steps[begin:at]})
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(rows[::2], rows[2::2]))
        found.append({"cost": cost, "audit": audit, "illegal": illegal, "edits": edits})
    kinds = [("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("edits", pa.list_(PIECE_EDITS))]
    return pa.array(found, pa.struct(kinds))


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired rows and a report per conversation, for rows (conv_id, turn, role, text).

    Rows are taken by turn, nulls first, then by role and text. A null role or text is a space;
    rows without conv_id are left out. A row is blank, a duplicate (its role and text came before)
    or truncated (it doesn't end in ``.``, ``!`` or ``?``); the first that holds counts. Blank
    and duplicate rows are deleted. Roles must read: system or not, then user and
    assistant in turns, ending with the assistant; or no row at all. To keep a row costs nothing,
    to change its role or insert an empty one 3, to delete it 4, and a truncated row that stays 3.

    The first table has conv_id, position, role, text and edit (``keep``, ``rerole`` or
    ``insert``). The second has conv_id, gaps (turns missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other), cost
    and audit, the edits' initials in order.
    """
    space = F.lit(" ")
    table = saved(rows.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"), F.monotonically_increasing_id().alias("row"),
    ))
    pieces = in_pieces(with_faults(table))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "codes"))).alias("own"))
    solved = saved(whole.select("conv_id", "own", arrow_udf(solve, SOLVED)("own.codes").alias("found")))

    edits = solved.select(F.explode(F.arrays_zip(F.col("own.piece"), F.col("found.edits"))).alias("own"))
    edits = edits.select("own.piece", "own.edits.before", "own.edits.steps").join(pieces.drop("codes"), "piece")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            columns = (batch[name].to_pylist() for name in ("before", "steps", "rows"))
            for own, (before, steps, numbers) in enumerate(zip(*columns)):
                left = iter(numbers)
                for position, step in enumerate(steps, before):
                    number = None if step in "UA" else next(left)
                    if step != "-":
                        for column, value in zip(out, (own, position, number, step)):
                            column.append(value)
            own, *columns = map(pa.array, out, (pa.int64(), pa.int64(), pa.int64(), pa.string()))
            yield pa.RecordBatch.from_arrays([batch["conv_id"].take(own), *columns], ["conv_id", "position", "row", "step"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    steps = edits.mapInArrow(apply, f"conv_id {kind}, position long, row long, step string")
    step = F.col("step")
    role = F.when(step == "k", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant")
    repaired = steps.join(table.select("row", "role", "text"), "row", "left").select(
        "conv_id", "position", role.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(step == "k", "keep").when(step.isin("U", "A"), "insert").otherwise("rerole").alias("edit"),
    )

    turns = table.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    codes = F.array_join("own.codes", "")
    count = lambda fault: F.length(F.regexp_replace(codes, f"[^{fault}]", "")).cast("long")
    report = solved.join(turns, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), count("b").alias("blank"),
        count("d").alias("duplicate"), count("t").alias("truncated"), "found.illegal", "found.cost", "found.audit",
    )
    return repaired, report


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as ``role:text`` lines, read row by row however long it is."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    ordered = ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if sums is None or conv_id != now:
                    done += [(now, sums.hexdigest())] if sums else []
                    now, sums = conv_id, hashlib.sha256(line.encode())
                else:
                    sums.update(b"\n" + line.encode())
            yield as_batch(done, batch["conv_id"].type)
            kind = batch["conv_id"].type
        if sums:
            yield as_batch([(now, sums.hexdigest())], kind)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([row[0] for row in rows], kind), pa.array([row[1] for row in rows], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "sha256"])

    return ordered.mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair` with the digest of each repaired conversation, for every id in ``conversations``.

    An id without rows has zeros, an empty audit and the digest of an empty text.
    """
    repaired, report = repair(rows)
    found = conversations.select("conv_id").where("conv_id is not null").distinct().join(report, "conv_id", "left")
    found = found.join(digests(repaired), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return found.select(
        "conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", nothing).alias("repaired_sha256"),
    )
