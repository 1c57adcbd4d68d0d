"""Outreach lists written as CSV folders: exact round trip, empty lists, resuming a stopped run."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachplan import config
from reachplan.operators import lists
from reachplan.plans.outreach import OutreachRun
from reachplan.sources import outputs
from tests.conftest import data_dir


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def assigned(spark):
    run = OutreachRun.from_folder(spark, os.path.join(data_dir(), "odd"))
    return lists.outreach_lists(run.assigned(run.stand_in_scores)).cache()


def _rows(df):
    return sorted(tuple("␀" if v is None else v for v in r) for r in df.collect())


def test_lists_round_trip_exactly(spark, assigned):
    out = _fresh()
    counts = dict(outputs.write_lists(assigned, out).collect())
    assert set(counts) == set(config.LISTS)
    assert sum(counts.values()) == assigned.count()
    for name in config.LISTS:
        expected = assigned.where(F.col("list") == name).select(*outputs.list_columns(assigned, name))
        back = outputs.read_list(spark, f"{out}/{name}", expected.schema)
        assert _rows(back) == _rows(expected), name


def test_odd_text_survives(spark):
    # Made-up roster rows with awkward notes.
    rows = [
        ("P1", " V", "里", 'says "call later", then\nhangs up 🙂', "sms", None),
        ("P2", "", None, "", "sms", None),
        ("P3", None, "", "x" * 5000, "sms", None),
    ]
    df = spark.createDataFrame(rows, "person_id string, first_flag string, village string, note string, "
                                     "list string, state int")
    out = _fresh()
    outputs.write_lists(df, out)
    back = outputs.read_list(spark, f"{out}/sms", df.drop("list", "state").schema)
    assert _rows(back) == _rows(df.drop("list", "state"))
    empty = [f for f in os.listdir(f"{out}/phone_high") if f.endswith(".csv")]
    text = "".join(open(os.path.join(out, "phone_high", f), encoding="utf-8").read() for f in empty)
    assert text == "person_id,first_flag,village,note\n"


def test_rewrite_replaces_earlier_output(spark, assigned):
    out = _fresh()
    outputs.write_lists(assigned, out)
    outputs.write_lists(assigned, out)
    total = sum(outputs.read_list(spark, f"{out}/{n}", assigned.select(
        *outputs.list_columns(assigned, n)).schema).count() for n in config.LISTS)
    assert total == assigned.count()


def test_new_inputs_into_the_same_folder_are_written(spark, assigned):
    out = _fresh()
    first = dict(outputs.write_lists_resumable(assigned, out).collect())
    fewer = assigned.where(F.col("list") != "sms")
    second = dict(outputs.write_lists_resumable(fewer, out).collect())
    assert second["sms"] == 0 and first["sms"] > 0
    schema = assigned.select(*outputs.list_columns(assigned, "sms")).schema
    assert outputs.read_list(spark, f"{out}/sms", schema).count() == 0


def test_resume_after_a_stop_equals_one_run(spark, assigned, monkeypatch):
    clean_out, stopped_out = _fresh(), _fresh()
    expected = dict(outputs.write_lists_resumable(assigned, clean_out).collect())

    real = outputs.write_list
    written = []

    def stop_after_three(rows, path):
        if len(written) == 3:
            raise RuntimeError("stopped")  # simulated crash between lists
        written.append(path)
        real(rows, path)

    monkeypatch.setattr(outputs, "write_list", stop_after_three)
    with pytest.raises(RuntimeError):
        outputs.write_lists_resumable(assigned, stopped_out)
    monkeypatch.setattr(outputs, "write_list", real)
    got = dict(outputs.write_lists_resumable(assigned, stopped_out).collect())
    assert got == expected
    for name in config.LISTS:
        schema = assigned.select(*outputs.list_columns(assigned, name)).schema
        assert _rows(outputs.read_list(spark, f"{stopped_out}/{name}", schema)) == _rows(
            outputs.read_list(spark, f"{clean_out}/{name}", schema)), name


def test_a_stop_inside_a_list_leaves_nothing_half_written(spark, assigned, monkeypatch):
    out = _fresh()
    real = outputs.write_list

    def stop_half_way(rows, path):
        real(rows.limit(1), path)
        raise RuntimeError("stopped")  # simulated crash while a list is written

    monkeypatch.setattr(outputs, "write_list", stop_half_way)
    with pytest.raises(RuntimeError):
        outputs.write_lists_resumable(assigned, out)
    assert not [name for name in os.listdir(out) if not name.startswith(".")]


def test_going_back_to_earlier_rows_writes_them_again(spark, assigned):
    out, other = _fresh(), assigned.where(F.col("list") == "phone_first")
    counts = [outputs.write_lists_resumable(rows, out).collect() for rows in (assigned, other, assigned)]
    assert sorted(counts[0]) == sorted(counts[2])
    schema = assigned.select(*outputs.list_columns(assigned, "sms")).schema
    written = outputs.read_list(spark, f"{out}/sms", schema)
    assert written.count() == assigned.where(F.col("list") == "sms").count() > 0


def test_roster_columns_keep_their_names(spark):
    routed = spark.createDataFrame([("P1", "unreachable", 1), ("P2", "model", None)],
                                   "person_id string, reason string, recent_state int")
    scores = spark.createDataFrame([("P2", 0.9)], "person_id string, prob double")
    names = ["person_id", "first_flag", "reason", "list", "state", "prob", "a.b"]
    roster = spark.createDataFrame([("P1", *"abcdef"), ("P2", *"ghijkl"), (None, *"mnopqr")], names)
    table = lists.assign_lists(roster, routed, scores)
    assert {r["person_id"]: r["list"] for r in table.collect()} == {
        "P1": "unreachable", "P2": "phone_high", None: "unprocessable"}
    assert outputs.list_rows(table, "phone_high").collect() == [("P2", *"ghijkl")]
    assert outputs.list_rows(table, "phone_high").columns == names
    assert outputs.list_rows(table, "unreachable").columns == [*names, "call_state"]
    with pytest.raises(Exception, match="no route"):
        lists.assign_lists(roster, routed.where("person_id = 'P1'"), scores).collect()
