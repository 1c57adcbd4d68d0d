"""Exact and near copies against brute force, with nulls, repeated rows and clashing column names."""

import re

import pytest

from reachplan.llm import exact_copies, near_copies

SCHEMA = "doc_id long, text string, slot int, digest string, _note string"


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    texts = ["a b c", "a  b\tc", "ab c\n", None, "", " \t", long, long + " ", long.replace("word7 ", "other "),
             "A b C", "x", "x", "ünïcode 🙂", "a b c"]
    rows = [(i, text, i, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "a b c", 1, "y", "z"), (None, None, 1, "y", "z")], SCHEMA)


def test_longest_then_smallest_id_stays(docs):
    groups = {}
    for row in docs.collect():
        key = re.sub("[\x20\x09-\x0d]", "", row.text or "")
        order = (-len(row.text or ""), row.doc_id is None, row.doc_id or 0)
        groups.setdefault(key, []).append((order, row.doc_id))
    want = sorted(
        (str(doc_id), str(min(group)[1]), len(group)) for group in groups.values() for _, doc_id in group
    )
    found = exact_copies.find_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_copies_keeps_rows_whole(docs):
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    bare = lambda rows: sorted(re.sub("[\x20\x09-\x0d]", "", r.text or "") for r in rows.collect())
    assert bare(kept) == sorted(set(bare(docs)))


def test_near_copies_are_all_that_links_reach(docs):
    rows = docs.select("text").distinct().collect()
    marks = {r.text: near_copies.fingerprint((r.text or "").encode()) for r in rows}
    group = {mark: {mark} for mark in marks.values()}
    for a in group:
        for b in group:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
    ids = {}
    for r in docs.collect():
        if r.doc_id is not None:
            key = frozenset(group[marks[r.text]])
            ids[key] = min(ids.get(key, r.doc_id), r.doc_id)
    for r in near_copies.near_components(docs).collect():
        assert r.keeper.doc_id == ids[frozenset(group[r.fingerprint])]
    assert near_copies.drop_near_copies(docs).count() == len(ids)


def test_close_fingerprints_share_a_block():
    masks = near_copies.block_masks(2)
    for a in range(64):
        for b in range(64):
            changed = 1 << a | 1 << b
            assert any(changed & mask & (1 << 64) - 1 == 0 for mask in masks)


def test_empty_table(docs):
    none = docs.where("false")
    assert exact_copies.find_copies(none).count() == exact_copies.drop_copies(none).count() == 0
    assert near_copies.near_components(none).count() == near_copies.drop_near_copies(none).count() == 0
