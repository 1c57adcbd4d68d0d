"""Streams and keyed merges end equal to the batch jobs, also across a restart."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from reachplan.operators import cleaning, features, routing
from reachplan.plans import jobs
from reachplan.plans.outreach import OutreachRun
from reachplan.sources.inputs import CALL_COLUMNS, SCREENING_COLUMNS, FolderInputs, OutreachInputs
from reachplan.streaming import store, streams, upserts
from tests.compare import normalized
from tests.conftest import data_dir


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_table(spark, folder, table, parts):
    """Copy a table into ``parts`` Parquet files of a new folder, rows in shuffled order."""
    out = _fresh()
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    paths = []
    for i in range(parts):
        part = f"{out}/part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(part)
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        paths.append((f"{part}/{name}", f"{table}-{i}.parquet"))
    return paths


def test_call_stream_restarts_without_loss_or_double_count(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    run = OutreachRun.from_folder(spark, folder)
    expected = normalized(run.collapsed_calls.collect())
    files = _split_table(spark, folder, "invite_calls", 3)
    source, root = _fresh(), _fresh()
    for src, name in files[:2]:
        shutil.copy(src, os.path.join(source, name))
    districts = run.districts
    first = streams.stream_call_years(
        streams.read_stream(spark, source, "invite_calls", CALL_COLUMNS), districts, f"{root}/store", f"{root}/ck")
    assert first.count() > 0
    shutil.copy(files[2][0], os.path.join(source, files[2][1]))
    final = streams.stream_call_years(
        streams.read_stream(spark, source, "invite_calls", CALL_COLUMNS), districts, f"{root}/store", f"{root}/ck")
    assert normalized(final.collect()) == expected


def test_screening_stream_counts_each_row_once(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    run = OutreachRun.from_folder(spark, folder)
    expected = normalized(run.person_features.collect())
    files = _split_table(spark, folder, "screenings", 3)
    source, root = _fresh(), _fresh()
    shutil.copy(files[0][0], os.path.join(source, files[0][1]))
    socio = run.inputs.socio_status
    streams.stream_person_screening_features(
        streams.read_stream(spark, source, "screenings", SCREENING_COLUMNS), socio, f"{root}/store", f"{root}/ck")
    for src, name in files[1:]:
        shutil.copy(src, os.path.join(source, name))
    final = streams.stream_person_screening_features(
        streams.read_stream(spark, source, "screenings", SCREENING_COLUMNS), socio, f"{root}/store", f"{root}/ck")
    assert normalized(final.collect()) == expected


def test_quarantine_stream_equals_batch(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    run = OutreachRun.from_folder(spark, folder)
    expected = normalized(cleaning.quarantine_bad_calls(run.inputs.invite_calls, run.districts).collect())
    root = _fresh()
    got = streams.stream_quarantine_bad_calls(
        streams.read_stream(spark, folder, "invite_calls", CALL_COLUMNS), run.districts, f"{root}/store", f"{root}/ck")
    assert normalized(got.collect()) == expected


def test_merges_in_any_order_are_idempotent(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    run = OutreachRun.from_folder(spark, folder)
    calls = run.inputs.invite_calls
    bucket = F.pmod(F.xxhash64(*calls.columns), F.lit(2))
    table = upserts.call_year_table(spark, _fresh())
    for i in (1, 0, 1):
        upserts.upsert_call_years(table, calls.where(bucket == i), run.districts)
    got = table.read().drop("area_trace_time")
    assert normalized(got.collect()) == normalized(run.collapsed_calls.collect())

    screenings = run.inputs.screenings
    sb = F.pmod(F.xxhash64(*screenings.columns), F.lit(2))
    store = upserts.screening_table(spark, _fresh())
    assert upserts.upsert_screenings(store, screenings.where(sb == 1), "b1")
    assert not upserts.upsert_screenings(store, screenings.where(sb == 1), "b1")
    assert upserts.upsert_screenings(store, screenings.where(sb == 0), "b0")
    merged = upserts.with_socio(store.read(), run.inputs.socio_status).drop("latest_exam_date")
    assert normalized(merged.collect()) == normalized(run.person_features.collect())


def test_a_batch_that_stopped_half_way_is_not_read_and_counts_when_sent_again(spark):
    path = _fresh()
    table = upserts.socio_table(spark, path)
    rows = spark.createDataFrame([("A", 3, 1), ("A", 4, None), ("B", None, 2)], "person_id string, edu int, eco int")
    assert table.read().count() == 0
    assert table.add(rows, "first")
    [batch] = os.listdir(path)
    os.remove(f"{path}/{batch}/_SUCCESS")
    assert table.read().count() == 0
    assert table.add(rows, "first") and not table.add(rows, "first")
    assert sorted(map(tuple, table.read().collect())) == [("A", 4, -1), ("B", -1, 2)]


def test_stream_reads_a_table_of_part_files(spark):
    source, root = _fresh(), _fresh()
    table = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "invite_calls.parquet"))
    table.repartition(3).write.parquet(f"{source}/invite_calls.parquet")
    calls = streams.read_stream(spark, source, "invite_calls", CALL_COLUMNS, files_per_batch=2)
    query = calls.writeStream.format("parquet").option("checkpointLocation", f"{root}/ck").trigger(
        availableNow=True).start(f"{root}/rows")
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/rows").count() == table.count()


def test_routes_from_kept_summaries_equal_the_whole_tables(spark):
    folder = os.path.join(data_dir(), "odd")
    store = _fresh()
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("screenings", "socio_status", "invite_calls")}
    arrivals = []
    for part in (0, 1):
        out = _fresh()
        arrivals.append(out)
        for number, (name, table) in enumerate(tables.items()):
            # Calls arrive before the screenings that fill their blank areas.
            mine = F.pmod(F.xxhash64(*table.columns), F.lit(4)) < (1 if number == 0 else 3)
            table.where(mine if part == 0 else ~mine).write.parquet(f"{out}/{name}.parquet")
        spark.read.parquet(f"{folder}/invite_roster.parquet").write.parquet(f"{out}/invite_roster.parquet")
    for arrived in (arrivals[0], arrivals[0], arrivals[1]):
        routes = jobs.refresh_outreach_routes(spark, arrived, store)
    expected = routing.route_roster(OutreachRun.from_folder(spark, folder).routed)
    assert normalized(routes.collect()) == normalized(expected.collect())


def test_only_screenings_before_a_call_year_count(spark):
    screenings = spark.createDataFrame(
        [("A", 50, None, "1080301", 1), ("A", 51, None, "1080301", 2), ("A", 53, None, "1100101", 0),
         ("A", 60, None, None, 0), (None, 40, None, "1050101", 0), ("B", 30, None, "1100101", 0)],
        "person_id string, age int, address string, exam_date string, result int",
    )
    calls = spark.createDataFrame([("A", 108), ("A", 110), ("A", 111), ("B", 110), ("C", 111)],
                                  "person_id string, call_year int")
    got = features.screenings_before_calls(calls, screenings)
    rows = got.select("person_id", "call_year", "exam_count", "age", "latest_result", "first_exam_year").collect()
    assert sorted(map(tuple, rows)) == [("A", 110, 2, 51, 2, 108), ("A", 111, 3, 53, 0, 108)]


def test_many_small_batches_are_put_together_and_can_be_taken_back(spark, monkeypatch):
    monkeypatch.setattr(store, "FAN_IN", 3)
    counts = upserts.screening_table(spark, _fresh())
    row = lambda person: spark.createDataFrame([(person, 1, 50, None, None, 0, 108, 108)], upserts.SCREENING_STATE_SCHEMA)
    for i in range(14):
        assert counts.add(row("A" if i % 2 else "B"), f"b{i}")
        if i == 4:
            assert counts.withdraw("b3") and not counts.withdraw("b3")
    assert len(counts.folders()) <= 6
    people = lambda: {r.person_id: r.exam_count for r in counts.read().collect()}
    assert people() == {"A": 6, "B": 7}
    assert not counts.add(row("B"), "b2")
    assert counts.withdraw("b2") and people() == {"A": 6, "B": 6}
    # Corrected deliveries come under the old names.
    assert counts.add(row("A"), "b3") and counts.add(row("C"), "b2") and not counts.add(row("C"), "b2")
    assert people() == {"A": 7, "B": 6, "C": 1}


def test_a_stop_while_folders_are_put_together_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(store, "FAN_IN", 2)
    table = upserts.socio_table(spark, _fresh())
    row = lambda edu: spark.createDataFrame([("A", edu, 1)], upserts.SOCIO_SCHEMA)
    table.add(row(2), "first")

    def stop(*_):
        raise RuntimeError("stopped")  # simulated crash before the manifest appears

    with monkeypatch.context() as broken:
        broken.setattr(store, "write_text", stop)
        try:
            table.add(row(3), "second")
        except RuntimeError:
            pass
    assert [tuple(r) for r in table.read().collect()] == [("A", 3, 1)] and len(table.folders()) == 2
    assert not table.add(row(3), "second")
    table.join_small_folders()
    assert [tuple(r) for r in table.read().collect()] == [("A", 3, 1)] and len(table.folders()) == 1


def test_routes_without_a_withdrawn_delivery(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    inputs, place = FolderInputs(spark, folder), _fresh()
    history = upserts.StoredHistory(spark, place)
    old_exams, old_calls = "coalesce(exam_date, '') not like '111%'", "coalesce(trace_time, '') not like '111%'"
    history.add_socio(inputs.socio_status, "good")
    for name, sign in (("bad", "not "), ("good", "")):
        history.add_screenings(inputs.screenings.where(f"{sign}({old_exams})"), name)
        history.add_calls(inputs.invite_calls.where(f"{sign}({old_calls})"), name)
    routes = jobs.withdraw_delivery(spark, inputs.invite_roster, place, "bad")
    without = OutreachRun(OutreachInputs(inputs.screenings.where(old_exams), inputs.socio_status,
                                         inputs.invite_calls.where(old_calls), inputs.invite_roster))
    expected = normalized(routing.route_roster(without.routed).collect())
    assert normalized(routes.collect()) == expected
    assert normalized(jobs.withdraw_delivery(spark, inputs.invite_roster, place, "bad").collect()) == expected


def test_route_changes_equal_the_difference_of_two_routings(spark):
    folder = os.path.join(data_dir(), "odd")
    run, root, source = OutreachRun.from_folder(spark, folder), _fresh(), _fresh()
    year = run.latest_year.first()[0]
    earlier = run.recent_calls.where(F.col("call_year") < year)
    before = {r.person_id: r.reason for r in routing.route_candidates(
        run.inputs.invite_roster, run.person_features, run.latest_year,
        features.top_recent_state_per_person(earlier), run.vocabulary).collect()}
    expected = [(r.person_id, before[r.person_id], r.reason, r.recent_state)
                for r in run.routed.collect() if r.reason != before[r.person_id]]
    assert expected
    watched = routing.watched_persons(run.inputs.invite_roster, run.person_features, run.latest_year,
                                      features.top_recent_state_per_person(earlier), run.vocabulary).cache()
    for path, name in _split_table(spark, folder, "invite_calls", 3):
        shutil.copy(path, os.path.join(source, name))
        calls = streams.read_stream(spark, source, "invite_calls", CALL_COLUMNS)
        found = streams.stream_route_changes(calls, watched, run.latest_year, f"{root}/store", f"{root}/ck")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # What was reported batch by batch leads from the first reason to the last, without gaps.
    feed = spark.read.parquet(f"{root}/store/changes").orderBy("batch_id").collect()
    path = {}
    for row in feed:
        assert path.get(row.person_id, (None, row.previous_reason))[1] == row.previous_reason != row.reason
        path[row.person_id] = (path.get(row.person_id, (row.previous_reason,))[0], row.reason)
    assert {person: ends for person, ends in path.items() if ends[0] != ends[1]} == {r[0]: r[1:3] for r in expected}


def test_replayed_calls_report_nothing_twice(spark):
    watched = spark.createDataFrame([("A", "model", None), ("B", "model", 5), ("C", "unseen_district", 1)],
                                    "person_id string, otherwise string, state_before int")
    source, root = _fresh(), _fresh()
    year = spark.createDataFrame([(111,)], "latest_year int")
    calls = spark.createDataFrame([("A", "東區", "3", "1110101", "5"), ("B", None, "3", "1120101", "7"),
                                   ("C", "東區", "3", "1100101", "8"), ("D", "東區", "3", "1110101", "5")], ", ".join(
                                       f"{c} string" for c in CALL_COLUMNS))
    for name in ("one", "two"):
        calls.coalesce(1).write.parquet(f"{source}/{name}")
        [part] = [f for f in os.listdir(f"{source}/{name}") if f.endswith(".parquet")]
        shutil.copy(f"{source}/{name}/{part}", f"{source}/invite_calls-{name}.parquet")
        stream = streams.read_stream(spark, source, "invite_calls", CALL_COLUMNS)
        found = streams.stream_route_changes(stream, watched, year, f"{root}/store", f"{root}/ck").collect()
        assert sorted(map(tuple, found)) == [("A", "model", "refused", 5), ("B", "refused", "model", 7)]
        shutil.rmtree(f"{root}/ck")  # the stream's progress is lost, so it starts again
    assert spark.read.parquet(f"{root}/store/changes").count() == 2
