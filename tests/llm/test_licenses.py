"""License phrases and notices against brute force over every block of every text."""

import random
import re

import pytest

from reachplan.llm import licenses

SCHEMA = "doc_id long, text string, words string, row string, known int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICES = [("x", "alpha beta gamma delta epsilon zeta"), ("y", "beta, beta! Gamma the a of"), ("z", "omega")]


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    vocabulary = "alpha beta gamma delta epsilon zeta the a of mit license licenses general public".split()
    texts = [None, "", " .\n", "MIT License", "mit-license, MIT  LICENSE mit license", "emit license", "mit licenses",
             "the General Public\nLicense (apache license)", "LİCENSE mit Kelvin", "omega " * 3,
             "word " * 30_000 + "apache license"]
    texts += [" ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(300)]
    rows = [(i, text, "mine", "mine", i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "mit license", None, None, None)], SCHEMA)


def expected(text, notices, threshold):
    words, at, base = WORD.findall(lowered(text)), [], set()
    for phrase, label in licenses.PHRASES:
        own = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        at, base = at + found, base | ({label} if found else set())
    labels, best = set(base), 1.0 if base else 0.0
    split = [(label, WORD.findall(lowered(notice))) for label, notice in notices]
    step = max(len(own) for _, own in split)
    for start in range(0, max(1, len(words)), step):
        block = set(words[start : start + 2 * step])
        for label, own in split:
            share = len(block & set(own)) / len(set(own))
            if share >= threshold:
                labels, best = labels | {label}, max(best, share)
    ends = (min(at), max(at)) if at else (None, None)
    return (len(words), len(at), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), pytest.approx(best))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_every_phrase_and_block_is_found(docs, threshold):
    found = licenses.scan_licenses(docs, notices=NOTICES, threshold=threshold).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        assert row[1:] == expected(texts[row.doc_id], NOTICES, threshold), texts[row.doc_id]


def test_reworded_notice_is_found_and_prose_is_not(spark):
    notice = "Permission is hereby granted free of charge to any person obtaining a copy of this program and its associated documentation files to deal in the software without any restriction"
    prose = "The person with a copy of the files may deal with charge and permission in this way. " * 50
    docs = spark.createDataFrame([(1, "intro " * 40 + notice + " end" * 9), (2, prose)], "doc_id long, text string")
    assert dict(licenses.scan_licenses(docs).select("doc_id", "labels").collect()) == {1: "mit", 2: ""}


def test_no_notices_and_no_rows(docs):
    assert licenses.scan_licenses(docs.where("false")).count() == 0
    row = licenses.scan_licenses(docs.where("doc_id = 3"), notices=[]).first()
    assert (row.labels, row.score) == ("mit", 1.0)


def test_plan_stays_without_python(docs):
    plan = licenses.scan_licenses(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
