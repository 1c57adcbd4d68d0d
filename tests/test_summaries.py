"""Summaries of the inputs: computed once, and no dearer than the jobs that read them need."""

import os

from reachplan.operators import cleaning
from reachplan.plans.outreach import OutreachRun
from tests.compare import normalized
from tests.conftest import data_dir


def small_run(spark):
    return OutreachRun.from_folder(spark, os.path.join(data_dir(), "sf0.001"))


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_calls_are_not_sorted_for_jobs_that_need_no_area(spark):
    run = small_run(spark)
    summary = cleaning.without_area_texts(run.call_summary)
    assert "SortAggregate" in planned(run.call_summary) and "SortAggregate" not in planned(summary)
    codes = cleaning.collapsed_codes(summary, run.districts)
    assert normalized(codes.collect()) == normalized(run.collapsed_calls.drop("call_area").collect())


def test_training_rows_are_computed_once(spark):
    run = small_run(spark)
    assert run.training.inputFiles() and not run.training_vectors.inputFiles()
    assert run.training_vectors.count() == run.training.count()


def test_persons_are_sorted_by_a_hash_of_their_id(spark):
    assert "xxhash64(person_id" in planned(small_run(spark).screening_summary)
