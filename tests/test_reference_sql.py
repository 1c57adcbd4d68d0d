"""Each job equals its reference SQL on the small tables and on the odd ones."""

import os

import pytest

from reachplan.plans import jobs, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir

# Jobs whose result the reference SQL states exactly, by constant name.
CHECKED = sorted(
    n for n in dir(reference_sql)
    if n.isupper() and not n.startswith("_")
    and n not in ("CALLED_PERSONS_BY_YEAR", "STRATIFIED_FOLD_SIZES", "HOLDOUT_ACCURACY_INPUT")
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, scale, name):
    folder = os.path.join(data_dir(), scale)
    job = getattr(jobs, name.lower())
    assert_same(job(spark, folder), folder, getattr(reference_sql, name))


def test_streams_and_merges_equal_batch_results(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    pairs = [
        (jobs.stream_call_years, reference_sql.COLLAPSE_CALLS),
        (jobs.stream_quarantine_bad_calls, reference_sql.QUARANTINE_BAD_CALLS),
        (jobs.stream_person_screening_features, reference_sql.PERSON_SCREENING_FEATURES),
        (jobs.upsert_socio_per_person, reference_sql.SOCIO_PER_PERSON),
        (jobs.resume_outreach_lists, reference_sql.WRITE_OUTREACH_LISTS),
    ]
    for job, sql in pairs:
        assert_same(job(spark, folder), folder, sql)


def test_approximate_callers_within_five_percent(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    from tests.compare import duckdb_rows

    _, exact = duckdb_rows(folder, reference_sql.CALLED_PERSONS_BY_YEAR)
    got = dict(jobs.called_persons_by_year_approx(spark, folder).collect())
    assert set(got) == {year for year, _ in exact}
    for year, persons in exact:
        assert abs(got[year] - persons) <= 0.05 * persons
        assert (got[year] == 0) == (persons == 0)
