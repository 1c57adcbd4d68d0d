"""New inputs in the same folder, only the tables a job needs, CSV headers, and kept models."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachplan import config
from reachplan.operators import model
from reachplan.plans import jobs
from reachplan.sources import bureau
from reachplan.sources.inputs import conform_table
from tests.conftest import data_dir

TABLES = ("screenings", "socio_status", "invite_calls", "invite_roster")
SMALL = config.ModelSettings(trees=3)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def save(spark, folder, change=lambda name, table: table, tables=TABLES):
    for name in tables:
        table = spark.read.parquet(os.path.join(data_dir(), "sf0.001", f"{name}.parquet"))
        change(name, table).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_new_round_in_the_same_folder_reads_its_own_inputs(spark, folder):
    save(spark, folder)
    first = jobs.build_outreach_lists(spark, folder).count()
    renamed = F.concat(F.lit("N"), "person_id").alias("person_id")
    save(spark, folder, lambda name, table: table.select(renamed, *table.columns[1:]))
    second = jobs.build_outreach_lists(spark, folder).collect()
    assert len(second) == first
    assert all(r.list for r in second) and all((r.person_id or "N").startswith("N") for r in second)


def test_regular_attenders_need_two_tables(spark, folder):
    save(spark, folder, tables=("screenings", "invite_roster"))
    whole = os.path.join(data_dir(), "sf0.001")
    routed = jobs.route_roster(spark, whole).where("reason = 'regular'")
    found = jobs.roster_regular_attenders(spark, folder)
    assert sorted(r.person_id for r in found.collect()) == sorted(r.person_id for r in routed.collect())


def test_both_address_headers(spark):
    rows = spark.createDataFrame([("P1", "50", None, "x", "1", "0"), ("P2", "50", "y", None, "1", "0")],
                                 ["ID", "年齡", "現住行政區", "現住地行政區", "篩檢日期", "篩檢結果"])
    assert [r.address for r in conform_table(rows, "screenings").collect()] == ["x", "y"]


def test_a_kept_model_scores_the_same(spark, folder):
    source = os.path.join(data_dir(), "sf0.001")
    first = jobs.triage_with_kept_model(spark, source, folder + "/model", SMALL).collect()
    again = jobs.triage_with_kept_model(spark, source, folder + "/model", SMALL).collect()
    assert sorted(first) == sorted(again) and any(r.prob for r in first)
    kept = model.FittedModel.load(spark, folder + "/model")
    assert kept.model.getNumTrees == 3 and kept.vocabulary.columns[0] in ("district", "position")


def test_csv_round_gives_every_roster_row_one_list(spark, folder):
    names = {"person_id": "ID", "age": "年齡", "address": "現住地行政區", "exam_date": "篩檢日期", "result": "篩檢結果",
             "edu": "EDUCATION", "eco": "ECONMIC", "first_flag": "未篩含首篩名單"}
    source = os.path.join(data_dir(), "sf0.001")
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "invite_roster":
            table = table.withColumn("reason", F.lit("as it was"))
        table.withColumnsRenamed({c: names.get(c, c) for c in table.columns}).write.csv(
            f"{folder}/{name}.csv", header=True, escape='"', emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    paths = [f"{folder}/{name}.csv" for name in TABLES]
    found = jobs.triage_csv_files(spark, *paths, f"{folder}/lists", SMALL).toPandas()
    want = jobs.triage_outreach(spark, source, f"{folder}/want", SMALL).toPandas()
    order = lambda table: sorted(zip(*(table[c].astype(object).where(table[c].notna() & (table[c] != ""), "").astype(str)
                                       for c in ("person_id", "first_flag", "note", "list"))))
    assert order(found) == order(want)
    assert set(found["reason"]) == {"as it was"} and set(os.listdir(f"{folder}/lists")) == set(config.LISTS)


def test_bureau_lists_keep_any_header(spark, folder):
    """Made-up roster headers that differ in case only, repeat, are empty or need quotes."""
    source = os.path.join(data_dir(), "sf0.001")
    for name in TABLES[:3]:
        spark.read.parquet(f"{source}/{name}.parquet").write.csv(f"{folder}/{name}.csv", header=True, escape='"')
    roster = spark.read.parquet(f"{source}/invite_roster.parquet").collect()
    header = ["note", "care.team", "ID", "State", "state", "未篩含首篩名單", "list", "LIST", "", "a`b", 'x,"y"', "note"]
    place = lambda r: [r.note, r.village, r.person_id, "1", "2", r.first_flag, "3", "4", "5", "6", "7", None]
    with open(f"{folder}/roster.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *map(place, roster)])
    paths = [*(f"{folder}/{name}.csv" for name in TABLES[:3]), f"{folder}/roster.csv"]
    found = jobs.deliver_bureau_lists(spark, *paths, f"{folder}/lists", SMALL).collect()
    assert set(os.listdir(f"{folder}/lists")) == set(config.BUREAU_LIST_NAMES.values())
    wrong_numbers = config.BUREAU_LIST_NAMES["unreachable"]
    assert all(r.header == header + ["state"] * (r.file == wrong_numbers) for r in found)
    text = lambda values: tuple(value or "" for value in values)
    assert sorted(text(r["values"][:12]) for r in found) == sorted(text(place(r)) for r in roster)
    assert {r["values"][12] for r in found if r.file == wrong_numbers} <= {"1", "10", "12"}
    for title in config.BUREAU_LIST_NAMES.values():
        assert bureau.read_header(spark, f"{folder}/lists/{title}")[:12] == header


def test_roster_columns_of_any_name_reach_the_lists(spark, folder):
    save(spark, folder, lambda name, table: table.withColumns(
        {"care.team": F.lit("a"), "State": F.lit("b"), "LIST": F.lit("c"), "x`y": F.lit("d")}
    ) if name == "invite_roster" else table)
    jobs.resume_outreach_lists(spark, folder, f"{folder}/lists")
    jobs.triage_outreach(spark, folder, f"{folder}/triage", SMALL)
    for place in ("lists", "triage"):
        rows = spark.read.csv(f"{folder}/{place}/unreachable", header=True, multiLine=True, escape='"')
        assert rows.columns[-5:] == ["care.team", "State", "LIST", "x`y", "call_state"]
        assert {tuple(r)[-5:-1] for r in rows.collect()} == {("a", "b", "c", "d")}
