"""One made-up person per routing rule, from raw rows to routes and training rows.

All rows here are invented for the test.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachplan.operators import routing
from reachplan.plans.outreach import OutreachRun
from reachplan.sources.inputs import InputError, conform, read_inputs

SCREENINGS = [
    ("A03", 55, "高雄市苓雅區", "1030110", 0),
    ("A04", 50, "臺南市東區", "1080220", 0),
    ("A05", 61, "台南市東區", "1070315", 1),
    ("A06", 58, "臺南市安南區海佃路1號", "1030401", 0),
    ("A07", 47, "台南市北區", "1010505", 1),
    ("A07", 48, "臺南市東區", "1020606", 0),
    ("A08", 66, "臺南市永康區", "1010707", None),
    ("A09", 52, "臺南市七股區", "1030808", 0),
    ("A10", 45, "臺南市東區", "1120909", 0),
    ("A11", 60, "臺南市東區", "1021010", 0),
    ("A12", 63, "台南市永康區", "1001111", 1),
]
SOCIO = [("A06", 3, 1), ("A07", None, 2), ("A12", 9, 0)]
CALLS = [
    ("A04", "東區", "3", "1110105", "12"),
    ("A05", "東區", "3", "1110106", "10"),
    ("A06", "安南區", "3", "1100107", "5"),
    ("A06", None, "3", "1120108", "2"),
    ("A07", "東區", "3", "110", "5"),
    ("A07", "東區", "1,3", "1110110", "7"),
    ("A08", "永康區", "3", "1080111", "1"),
    ("A11", "東區", "3", "1110112", "x"),
    ("A11", "東區", "3", "1.10E+11", "5"),
    ("A11", "東區", "1,2", "1110113", "5"),
    ("A12", "永康區", "3,4", "1100114", "8"),
    ("A12", "永康區", "3", "1110115", "4"),
    ("A12", "永康區", "4", "1110116", "6"),
    ("A12", "永康區", "3", "1120117", None),
]
ROSTER = [
    ("A01", "V", "flagged"),
    ("A02", None, "no screening"),
    ("A03", None, "outside the city"),
    ("A04", None, "regular beats state 12"),
    ("A05", None, "span 5 needs two screenings"),
    ("A06", None, "highest state beats latest state"),
    ("A07", None, "state 7 hides state 5"),
    ("A08", None, "bad number is too old to count"),
    ("A09", None, "district not in training"),
    ("A10", None, "span 0"),
    ("A11", None, "every call row is invalid"),
]


@pytest.fixture(scope="module")
def run(spark):
    tables = {
        "screenings": spark.createDataFrame(
            SCREENINGS, "person_id string, age int, address string, exam_date string, result int"),
        "socio_status": spark.createDataFrame(SOCIO, "person_id string, edu int, eco int"),
        "invite_calls": spark.createDataFrame(
            CALLS, "person_id string, area string, invite_items string, trace_time string, state string"),
        "invite_roster": spark.createDataFrame(ROSTER, "person_id string, first_flag string, note string"),
    }
    return OutreachRun(conform(tables))


def test_scalars(run):
    assert run.latest_year.first()["latest_year"] == 112
    assert run.call_span.first()["span"] == 5
    assert [r["district"] for r in run.vocabulary.orderBy("position").collect()] == ["安南區", "東區", "永康區"]


def test_training_rows(run):
    got = {tuple(r) for r in run.training.collect()}
    assert got == {
        ("A06", 112, 58, "安南區", 1, 0, 3, 1, 4, 1),
        ("A07", 111, 48, "東區", 2, 0, -1, 2, 4, 0),
        ("A12", 110, 63, "永康區", 1, 1, None, 0, 4, 1),
    }


def test_routes(run):
    got = dict(routing.route_roster(run.routed).select("person_id", "reason").collect())
    assert got == {
        "A01": "first_screen", "A02": "incomplete", "A03": "incomplete", "A04": "regular",
        "A05": "unreachable", "A06": "refused", "A07": "model", "A08": "model",
        "A09": "unseen_district", "A10": "regular", "A11": "model",
    }


def test_each_roster_row_on_one_list(run):
    assigned = run.assigned(run.stand_in_scores)
    assert assigned.count() == len(ROSTER)
    assert assigned.where(F.col("list").isNull()).count() == 0
    unreachable = assigned.where(F.col("list") == "unreachable").select("person_id", "state").collect()
    assert [tuple(r) for r in unreachable] == [("A05", 10)]


def test_csv_inputs_with_bureau_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "exam.csv": "ID,年齡,現住地行政區,篩檢日期,篩檢結果\nA04,50,臺南市東區,1080220,0\n",
        "socio.csv": "ID,EDUCATION,ECONMIC\nA04,3,\n",
        "calls.csv": "ID,area,invite_items,trace_time,state\nA04,東區,\"1,3\",1110105,12\n",
        "roster.csv": 'ID,未篩含首篩名單,note\nA04,,"a, ""quoted""\nnote"\n',
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    inputs = read_inputs(spark, *(os.path.join(folder, n) for n in files), fmt="csv")
    assert inputs.screenings.columns == ["person_id", "age", "address", "exam_date", "result"]
    assert inputs.screenings.first()["age"] == 50
    assert inputs.invite_calls.first()["invite_items"] == "1,3"
    assert inputs.invite_roster.first()["note"] == 'a, "quoted"\nnote'
    assert inputs.socio_status.first()["eco"] is None


def test_missing_input_or_column_is_an_error(spark):
    df = spark.createDataFrame([("A",)], "person_id string")
    with pytest.raises(InputError):
        conform({"screenings": df, "socio_status": df, "invite_calls": df, "invite_roster": None})
    with pytest.raises(InputError):
        conform({"screenings": df, "socio_status": df, "invite_calls": df, "invite_roster": df})
    with pytest.raises(InputError):
        read_inputs(spark, "", "x", "y", "z")
