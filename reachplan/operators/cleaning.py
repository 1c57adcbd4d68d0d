"""Cleaning of the raw inputs.

Screenings get a district and a year; socio-economic rows are reduced to one
per person; call rows are typed, filtered to the target programme, given a
year and an area, and collapsed to one row per person and call year. Rows
that cleaning drops can be set aside with the reason they fail.

Keys are compared as exact text throughout: a trailing space or a lower-case
letter makes another person, and the unidentified-caller placeholder is
treated like any key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import (
    call_state,
    call_year,
    call_year_prefix,
    district_of,
    exam_year,
    invite_item,
    is_blank,
)


def _ordered(*cols: Column) -> Column:
    """A struct that orders by the given columns with nulls below any value."""
    fields = []
    for i, c in enumerate(cols):
        fields += [c.isNotNull().alias(f"h{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


# ---------------------------------------------------------------- screenings


def extract_district(screenings: DataFrame) -> DataFrame:
    """Each screening row with the home-city district of its address."""
    return screenings.select("person_id", "address", district_of("address").alias("district"))


def screening_year(screenings: DataFrame) -> DataFrame:
    """Each screening row with the ROC year of its date."""
    return screenings.select("person_id", "exam_date", exam_year("exam_date").alias("exam_year"))


def socio_per_person(socio_status: DataFrame) -> DataFrame:
    """One (edu, eco) per person: missing values as -1, the greatest pair wins.

    A plain aggregate on the key, so repeated and conflicting rows are merged
    map-side before the shuffle.
    """
    pair = F.struct(
        F.coalesce(F.col("edu"), F.lit(-1)).alias("edu"),
        F.coalesce(F.col("eco"), F.lit(-1)).alias("eco"),
    )
    return (
        socio_status.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max(pair).alias("p"))
        .select("person_id", F.col("p.edu").alias("edu"), F.col("p.eco").alias("eco"))
    )


def socio_codes(edu: Column, eco: Column) -> list[Column]:
    """Unknown as -1, then values outside the code domains become null."""
    edu = F.coalesce(edu, F.lit(-1))
    eco = F.coalesce(eco, F.lit(-1))
    return [
        F.when(edu.isin(*config.EDU_LEVELS), edu).alias("edu"),
        F.when(eco.isin(*config.ECO_LEVELS), eco).alias("eco"),
    ]


def prepare_screenings(screenings: DataFrame, socio: DataFrame) -> DataFrame:
    """Screening rows with district, year, -1 for unknowns, and edu/eco attached.

    ``socio`` is the output of :func:`socio_per_person`.
    """
    rows = screenings.where(F.col("person_id").isNotNull()).select(
        "person_id",
        F.coalesce("age", F.lit(-1)).alias("age"),
        district_of("address").alias("district"),
        "exam_date",
        exam_year("exam_date").alias("exam_year"),
        F.coalesce("result", F.lit(-1)).alias("result"),
    )
    joined = rows.join(socio, "person_id", "left")
    return joined.select(
        "person_id", "age", "district", "exam_date", "exam_year", "result",
        *socio_codes(F.col("edu"), F.col("eco")),
    )


def screening_rows(screenings: DataFrame) -> DataFrame:
    """Each screening row as a summary of itself, ready for :func:`merge_screenings`."""
    year = exam_year("exam_date")
    return screenings.select(
        "person_id",
        F.lit(1).cast("long").alias("exam_count"),
        F.coalesce("age", F.lit(-1)).alias("age"),
        F.col("exam_date").alias("latest_exam_date"),
        district_of("address").alias("district"),
        F.coalesce("result", F.lit(-1)).alias("latest_result"),
        year.alias("first_exam_year"),
        year.alias("last_exam_year"),
    )


def merge_screenings(summaries: DataFrame, *keys: str) -> DataFrame:
    """Screening summaries merged per ``keys``: counts add up, the latest screening stays.

    The latest screening is the greatest (exam_date, district, result), nulls
    lowest; ``max`` over that ordering is a partial aggregate, so persons with
    many rows never gather them into one task. Maxima over text make Spark sort
    the rows by key; ids start alike, so a hash of them in front is sorted faster.
    """
    totals = [total.alias(name) for name, total in _merged_summary().items()]
    return _summary_columns(summaries.groupBy(F.xxhash64(*keys), *keys).agg(*totals), *keys)


def screenings_so_far(summaries: DataFrame, year: str, *more: str) -> DataFrame:
    """For each row, the screening summaries of the person's earlier years merged, in one sorted pass.

    Rows of the same ``year`` don't count for each other. Without any before it a row's summary is null.
    """
    before = Window.partitionBy("person_id").orderBy(year).rangeBetween(Window.unboundedPreceding, -1)
    totals = [total.over(before).alias(name) for name, total in _merged_summary().items()]
    return _summary_columns(summaries.select("person_id", year, *more, *totals), "person_id", year, *more)


def _merged_summary() -> dict[str, Column]:
    """The aggregates that merge screening summaries; ``k`` is the latest screening."""
    latest = _ordered(F.col("latest_exam_date"), F.col("district"), F.col("latest_result"))
    return {
        "exam_count": F.sum("exam_count"),
        "age": F.max("age"),
        "k": F.max(latest),
        "first_exam_year": F.min("first_exam_year"),
        "last_exam_year": F.max("last_exam_year"),
    }


def _summary_columns(merged: DataFrame, *keys: str) -> DataFrame:
    return merged.select(
        *keys, "exam_count", "age",
        F.col("k.v0").alias("latest_exam_date"),
        F.col("k.v1").alias("district"),
        F.col("k.v2").alias("latest_result"),
        "first_exam_year", "last_exam_year",
    )


def screening_summary(screenings: DataFrame) -> DataFrame:
    """One row per person: count, highest age, latest screening, first and last year.

    Every per-person screening feature comes from this one aggregate, so jobs
    that need several of them (the area backfill, training and routing) share
    one scan and one shuffle of the screenings. Rows without a person share
    one row, which only the latest year of the whole history reads.
    """
    return merge_screenings(screening_rows(screenings), "person_id")


def latest_screening_per_person(screenings: DataFrame) -> DataFrame:
    """Date, district and result of each person's most recent screening."""
    return screening_summary(screenings.where(F.col("person_id").isNotNull())).select(
        "person_id", F.col("latest_exam_date").alias("exam_date"), "district", F.col("latest_result").alias("result")
    )


def screening_features(summary: DataFrame, socio: DataFrame, *keys: str) -> DataFrame:
    """Screening features per ``keys`` (person_id and others) from a screening summary.

    The screenings are aggregated before they join the socio table, which is
    itself keyed by person; both sides arrive hash-partitioned on the key.
    """
    joined = summary.where(F.col("person_id").isNotNull()).join(socio, "person_id", "left")
    return joined.select(
        *keys, "exam_count", "age", "district", "latest_result", "first_exam_year",
        *socio_codes(F.col("edu"), F.col("eco")),
    )


def latest_districts(summary: DataFrame) -> DataFrame:
    """Each person's latest-screening district, for persons that have one."""
    return summary.where(F.col("person_id").isNotNull() & F.col("district").isNotNull()).select(
        "person_id", F.col("district").alias("latest_district")
    )


def quarantine_bad_screenings(screenings: DataFrame) -> DataFrame:
    """Screening rows without a person, a district or a year, with the first reason."""
    reason = (
        F.when(F.col("person_id").isNull(), "no_person")
        .when(district_of("address").isNull(), "no_district")
        .when(exam_year("exam_date").isNull(), "no_year")
    )
    return (
        screenings.select("person_id", "age", "address", "exam_date", "result", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def conflicting_screening_results(screenings: DataFrame) -> DataFrame:
    """Visits of one person on one date whose results differ, and the result kept."""
    rows = screenings.where(
        F.col("person_id").isNotNull() & F.col("exam_date").isNotNull() & (F.col("exam_date") != "")
    ).withColumn("result", F.coalesce("result", F.lit(-1)))
    return (
        rows.groupBy("person_id", "exam_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("result").alias("results"),
            F.max(_ordered(district_of("address"), F.col("result"))).alias("k"),
        )
        .where(F.col("results") >= 2)
        .select("person_id", "exam_date", "rows", "results", F.col("k.v1").alias("kept_result"))
    )


# --------------------------------------------------------------------- calls


def clean_call_state(calls: DataFrame) -> DataFrame:
    """Calls whose state reads as a code: blank is -1, numbers truncated."""
    return (
        calls.select("person_id", F.col("state").alias("state_text"), call_state("state").alias("state"))
        .where(F.col("state").isNotNull())
    )


def programme_calls(calls: DataFrame) -> DataFrame:
    """Calls of the target programme, with invite_item 3 or 4."""
    return (
        calls.select("person_id", "invite_items", invite_item("invite_items").alias("invite_item"))
        .where(F.col("invite_item").isNotNull())
    )


def call_years(calls: DataFrame) -> DataFrame:
    """Calls with a usable ROC year."""
    return (
        calls.select("person_id", "trace_time", call_year("trace_time").alias("call_year"))
        .where(F.col("call_year").isNotNull())
    )


def _typed_calls(calls: DataFrame) -> DataFrame:
    """Raw call columns plus their parsed values and the area-blank flag."""
    return calls.select(
        "*",
        call_state("state").alias("_state"),
        invite_item("invite_items").alias("_item"),
        call_year("trace_time").alias("_year"),
        is_blank("area").alias("_blank_area"),
    )


def _passes_row_rules() -> Column:
    return (
        ~is_blank("person_id")
        & F.col("_state").isNotNull()
        & F.col("_item").isNotNull()
        & F.col("_year").isNotNull()
    )


def _with_backfill(typed: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach the latest screening district to rows whose area is blank.

    Only blank-area rows (about a tenth) take part in the join; the rest pass
    by on their own branch and the two are unioned, so most call rows are
    never shuffled for it.
    """
    present = typed.where(~F.col("_blank_area")).withColumn("_fill", F.lit(None).cast("string"))
    blank = (
        typed.where(F.col("_blank_area"))
        .join(districts.withColumnRenamed("latest_district", "_fill"), "person_id", "left")
    )
    return present.unionByName(blank)


def backfill_call_area(calls: DataFrame, districts: DataFrame) -> DataFrame:
    """Calls with an area: blank areas filled from the latest screening district.

    ``districts`` is :func:`person_latest_district`. Calls that still have no
    area are dropped.
    """
    typed = calls.select("person_id", "trace_time", "area", is_blank("area").alias("_blank_area"))
    filled = _with_backfill(typed, districts)
    return (
        filled.select(
            "person_id",
            "trace_time",
            F.when(F.col("_blank_area"), F.col("_fill")).otherwise(F.col("area")).alias("area"),
            F.col("_blank_area").alias("filled"),
        )
        .where(F.col("area").isNotNull())
    )


def clean_calls(calls: DataFrame, districts: DataFrame) -> DataFrame:
    """Call rows that pass every cleaning rule, typed and with an area."""
    typed = _typed_calls(calls).where(_passes_row_rules())
    filled = _with_backfill(typed, districts)
    return (
        filled.select(
            "person_id",
            "trace_time",
            F.col("_year").alias("call_year"),
            F.col("_state").alias("state"),
            F.col("_item").alias("invite_item"),
            F.when(F.col("_blank_area"), F.col("_fill")).otherwise(F.col("area")).alias("area"),
        )
        .where(F.col("area").isNotNull())
    )


def quarantine_bad_calls(calls: DataFrame, districts: DataFrame) -> DataFrame:
    """Raw call rows that cleaning drops, each with the first check it fails."""
    typed = _typed_calls(calls)
    reason = (
        F.when(is_blank("person_id"), "no_person")
        .when(F.col("_state").isNull(), "bad_state")
        .when(F.col("_item").isNull(), "other_programme")
        .when(F.col("_year").isNull(), "bad_year")
    )
    raw = ["person_id", "area", "invite_items", "trace_time", "state"]
    early = typed.select(*raw, reason.alias("reason"), "_blank_area")
    failed = early.where(F.col("reason").isNotNull()).select(*raw, "reason")
    # Only rows that pass the row rules and have a blank area can fail on the area.
    blank = early.where(F.col("reason").isNull() & F.col("_blank_area"))
    no_area = (
        blank.join(districts, "person_id", "left_anti")
        .select(*raw, F.lit("no_area").alias("reason"))
    )
    return failed.unionByName(no_area)


def merge_calls(summaries: DataFrame) -> DataFrame:
    """Call summaries merged per person and call year: highest codes, latest area."""
    merged = summaries.groupBy("person_id", "call_year").agg(
        F.max("state").alias("state"),
        F.max("invite_item").alias("invite_item"),
        F.max(F.struct("area_time", "area")).alias("k"),
        F.max("blank_state").alias("blank_state"),
        F.max("blank_item").alias("blank_item"),
        F.max("blank_time").alias("blank_time"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return merged.select(
        "person_id", "call_year", "state", "invite_item", "k.area_time", "k.area",
        "blank_state", "blank_item", "blank_time", "first_year", "last_year",
    )


def call_summary(calls: DataFrame) -> DataFrame:
    """One row per person and call year of the raw calls that pass the row rules.

    Rows with and without an area are summarised apart: a blank area will be
    the person's one district, so only the greatest time of such rows matters.
    A hot key, such as the placeholder caller that holds a tenth of all calls,
    is merged map-side and never reaches a join as rows. first_year and
    last_year span the raw times; the calls that fail a rule share one row
    without a person, which holds nothing else.
    """
    good, blank, year = F.col("_good"), F.col("_blank_area"), call_year_prefix("trace_time")
    present, without = good & ~blank, good & blank
    typed = _typed_calls(calls).withColumn("_good", _passes_row_rules())
    return merge_calls(typed.select(
        F.when(good, F.col("person_id")).alias("person_id"),
        F.when(good, F.col("_year")).alias("call_year"),
        F.when(present, F.col("_state")).alias("state"),
        F.when(present, F.col("_item")).alias("invite_item"),
        F.when(present, F.col("trace_time")).alias("area_time"),
        F.when(present, F.col("area")).alias("area"),
        F.when(without, F.col("_state")).alias("blank_state"),
        F.when(without, F.col("_item")).alias("blank_item"),
        F.when(without, F.col("trace_time")).alias("blank_time"),
        year.alias("first_year"),
        year.alias("last_year"),
    ))


def without_area_texts(summary: DataFrame) -> DataFrame:
    """A call summary with codes and years only, for :func:`collapsed_codes`.

    No maximum over text is left in it, so Spark need not sort the calls to compute it.
    """
    return summary.select(
        "person_id", "call_year", "state", "invite_item", "blank_state", "blank_item", "first_year", "last_year"
    )


def collapsed_codes(summary: DataFrame, districts: DataFrame) -> DataFrame:
    """The rows of :func:`collapsed_calls` without their areas: person, year and highest codes."""
    return _with_areas(summary, districts).select("person_id", "call_year", *_highest_codes())


def _filled() -> Column:
    """True for rows with calls whose blank area is filled. Codes tell which kinds of calls there are."""
    return F.col("blank_state").isNotNull() & F.col("latest_district").isNotNull()


def _with_areas(summary: DataFrame, districts: DataFrame) -> DataFrame:
    """Summary rows that have a call with an area, once blank areas are filled from ``districts``."""
    joined = summary.where(F.col("person_id").isNotNull()).join(districts, "person_id", "left")
    return joined.where(F.col("state").isNotNull() | _filled())


def _highest_codes() -> list[Column]:
    return [
        F.greatest("state", F.when(_filled(), F.col("blank_state"))).alias("state"),
        F.greatest("invite_item", F.when(_filled(), F.col("blank_item"))).alias("invite_item"),
    ]


def collapsed_calls(summary: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per (person_id, call_year) of the clean calls, from a call summary.

    state and invite_item are the highest; call_area is the area of the row
    with the greatest (trace_time, area), and area_trace_time that time. Calls
    with a blank area count if ``districts`` has the person.
    """
    key = F.greatest(
        F.when(F.col("area_time").isNotNull(), F.struct(F.col("area_time").alias("t"), F.col("area").alias("a"))),
        F.when(_filled(), F.struct(F.col("blank_time").alias("t"), F.col("latest_district").alias("a"))),
    )
    return _with_areas(summary, districts).select(
        "person_id",
        "call_year",
        *_highest_codes(),
        key["a"].alias("call_area"),
        key["t"].alias("area_trace_time"),
    )
