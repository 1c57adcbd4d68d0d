"""Conversation repair against all possible edits of short, made-up conversations."""

import hashlib
import random
import re

import pytest

from reachplan.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, row string, position int"
PATTERN = re.compile("(s?(ua)+)?")


def every_repair(codes, inserts=3):
    """(cost, audit, roles) of every way to edit rows given as (role initial, fault)."""
    if inserts:
        for cost, audit, roles in every_repair(codes, inserts - 1):
            yield from ((cost + 3, "I" + audit, role + roles) for role in "ua")
    if not codes:
        yield 0, "", ""
        return
    (role, fault), rest = codes[0], list(every_repair(codes[1:], inserts))
    for cost, audit, roles in rest:
        yield cost + 4, "D" + audit, roles
        if fault in ".t":
            extra = 3 * (fault == "t")
            yield cost + extra, "K" + audit, role + roles
            yield from ((cost + 3 + extra, "R" + audit, new + roles) for new in "ua")


def test_cheapest_and_first_of_all_repairs():
    draw = random.Random(1)
    for _ in range(150):
        codes = [(draw.choice("suax"), draw.choice("...tbd")) for _ in range(draw.randrange(5))]
        want = min((cost, audit) for cost, audit, roles in every_repair(codes) if PATTERN.fullmatch(roles))
        assert chat_repair.cheapest("".join(map("".join, codes))) == want


def test_long_conversation_in_parts_is_as_cheap(monkeypatch):
    draw = random.Random(2)
    rows = "".join(draw.choice("suaaux") + draw.choice(".....tbd") for _ in range(60))
    whole = chat_repair.cheapest(rows)
    monkeypatch.setattr(chat_repair, "SPAN", 3)
    assert chat_repair.cheapest(rows) == whole


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(4)
    said = ["Yes.", "No", "", " \n", None, "Why?", "Yes.", "a" * 50]
    made = [(conv, draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(["user", "assistant", "system", "tool", None]),
             draw.choice(said), "x", 1) for conv in range(80) for _ in range(draw.randrange(6))]
    # One turn of each kind, so that the order is certain.
    made = list({(row[0], row[1]): row for row in made}.values())
    long = [(100, i, "user" if i % 2 else "assistant", f"turn {i}.", None, None) for i in range(3000)]
    return spark.createDataFrame([*made, *made[:9], *long, (None, 1, "user", "Hi.", None, None)], SCHEMA).repartition(7)


def plain_report(rows):
    rows = sorted(((r.turn is not None, r.turn, r.role or " ", " " if r.text is None else r.text) for r in rows),
                  key=lambda r: (r[0], r[1] or 0))
    seen, codes = set(), []
    for *_, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
        codes.append((role[0] if role[0] in "sua" else "x", fault))
    cost, audit = chat_repair.cheapest("".join(map("".join, codes)))
    out, left = [], iter(rows)
    for edit in audit:
        role = "assistant" if out and out[-1][0] == "u" else "user"
        row = None if edit == "I" else next(left)
        if edit != "D":
            out.append(f"{row[2]}:{row[3]}" if edit == "K" else f"{role}:{row[3] if row else ''}")
    turns = {row[1] for row in rows} - {None}
    initials = [code[0] for code in codes]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[sum(code[1] == fault for code in codes) for fault in "bdt"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_report_is_that_of_a_plain_version(spark, rows):
    groups = {}
    for row in rows.collect():
        groups.setdefault(row.conv_id, []).append(row)
    ids = [*groups, 999]
    found = chat_repair.repair_report(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    want = {conv_id: plain_report(groups.get(conv_id, [])) for conv_id in ids if conv_id is not None}
    assert {row.conv_id: tuple(row[1:]) for row in found} == want
    assert len(found) == len(want)


def test_long_conversation_over_many_pieces(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        repaired, report = chat_repair.repair(rows.where("conv_id = 100"))
        row = report.first()
        assert (row.cost, row.audit) == (6, "I" + "K" * 3000 + "I")
        roles = [r.role[0] for r in repaired.orderBy("position").collect()]
        assert PATTERN.fullmatch("".join(roles)) and len(roles) == 3002
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark, rows):
    repaired, report = chat_repair.repair(rows.where("false"))
    assert repaired.count() == report.count() == 0
