"""Features per person and per person-year, the training set and its vocabulary.

The two dataset-wide scalars (the latest screening year, which serves as the
current year, and the span of the call history) are one-row DataFrames. They
are attached with a broadcast cross join of exactly one row, so every job
stays lazy and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import (
    call_year_prefix,
    exam_year,
    outcome_label as label_of,
    regularity_threshold,
)
from reachplan.operators.cleaning import merge_screenings, screening_rows, screenings_so_far


def latest_exam_year(screenings: DataFrame) -> DataFrame:
    """One row: the greatest screening year over every screening row."""
    return screenings.agg(F.max(exam_year("exam_date")).alias("latest_year"))


def call_year_span(calls: DataFrame) -> DataFrame:
    """One row: first and last year of the raw call history and their span."""
    year = call_year_prefix("trace_time")
    return year_span(calls.select(year.alias("first_year"), year.alias("last_year")))


def year_span(years: DataFrame) -> DataFrame:
    """One row: the least first_year, the greatest last_year and their span."""
    return years.agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")).select(
        "first_year", "last_year", (F.col("last_year") - F.col("first_year") + 1).alias("span")
    )


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row."""
    return df.crossJoin(F.broadcast(scalar))


def person_year_features(collapsed: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
    """Collapsed call years of screened persons with the features ``known`` per ``keys``.

    Both sides have at most one row per person and year, so the inner join on
    the person has no hot key even where the raw calls had one.
    """
    joined = collapsed.join(known, list(keys), "inner")
    span = F.col("call_year") - F.col("first_exam_year")
    return joined.select(
        "person_id", "call_year", "state", "invite_item", "age", "district",
        "exam_count", "latest_result", "edu", "eco",
        span.alias("span"), regularity_threshold(span).alias("threshold"),
    )


def screenings_before_calls(collapsed: DataFrame, screenings: DataFrame) -> DataFrame:
    """Screening summary per person and call year, from the screenings of earlier years only.

    An as-of merge: both tables have one row per person and year, lie sorted by these, and each
    call year takes what the years before it add up to. Undated screenings do not count.
    """
    dated = screening_rows(screenings).where("person_id is not null and first_exam_year is not null")
    yearly = merge_screenings(dated.withColumn("call_year", F.col("first_exam_year")), "person_id", "call_year")
    calls = collapsed.select("person_id", "call_year", F.lit(True).alias("called"))
    merged = screenings_so_far(yearly.unionByName(calls, allowMissingColumns=True), "call_year", "called")
    return merged.where("called and exam_count is not null").drop("called")


def outcome_label(person_years: DataFrame) -> DataFrame:
    """Willing (1) or not-now (0) label of each person-year, null otherwise."""
    return person_years.select("person_id", "call_year", "state", label_of("state").alias("label"))


def build_training_set(person_years: DataFrame) -> DataFrame:
    """Labelled person-years left after the rules that send people elsewhere.

    Drops first-screening invitations, rows without district or threshold,
    regular attenders and every state that is not a willing or not-now code.
    """
    keep = (
        (F.col("invite_item") != config.FIRST_PROGRAMME)
        & F.col("district").isNotNull()
        & F.col("threshold").isNotNull()
        & (F.col("exam_count") < F.col("threshold"))
        & F.col("state").isin(*config.LABELLED_STATES)
    )
    return person_years.where(keep).select(
        "person_id", "call_year", "age", "district", "exam_count", "latest_result",
        "edu", "eco", "threshold", label_of("state").alias("label"),
    )


def district_vocabulary(training: DataFrame) -> DataFrame:
    """Sorted distinct districts of the training rows, numbered from 1.

    Distinct districts are few (the districts of one city), so the ranking
    window runs over a handful of rows after a distributed distinct.
    """
    distinct = training.where(F.col("district").isNotNull()).select("district").distinct()
    return distinct.select(
        "district", F.row_number().over(Window.orderBy("district")).cast("int").alias("position")
    )


def years_since_first_exam(person_features: DataFrame, latest_year: DataFrame) -> DataFrame:
    """Span from each person's first screening year to the latest year, and the threshold."""
    span = F.col("latest_year") - F.col("first_exam_year")
    return with_scalar(person_features, latest_year).select(
        "person_id", "first_exam_year", span.alias("span"),
        regularity_threshold(span).alias("threshold"), "exam_count",
    )


def recent_calls(collapsed: DataFrame, latest_year: DataFrame, span: DataFrame) -> DataFrame:
    """Collapsed call years recent enough to count for routing.

    With a call history of four years or more, only years from latest_year - 3
    on are kept; with a shorter history every year is.
    """
    window = config.RECENT_CALL_YEARS
    scalars = latest_year.crossJoin(span.select("span"))
    keep = F.coalesce(F.col("span") < window, F.lit(True)) | (
        F.col("call_year") >= F.col("latest_year") - (window - 1)
    )
    return with_scalar(collapsed, scalars).where(keep).select(*collapsed.columns)


def top_recent_state_per_person(recent: DataFrame) -> DataFrame:
    """Highest call outcome code of each person over the recent call years."""
    return recent.groupBy("person_id").agg(F.max("state").alias("recent_state"))
