"""Counts and review reports over the inputs, the routes and the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan import config
from reachplan.operators.features import with_scalar
from reachplan.operators.routing import flagged


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def outreach_reason_counts(roster: DataFrame, routed: DataFrame) -> DataFrame:
    """Persons and roster rows per routing reason, all seven reasons present.

    Rows without a person key count as rows under first_screen when flagged
    and incomplete otherwise, never as persons.
    """
    spark = roster.sparkSession
    rows = (
        roster.join(routed.select("person_id", "reason"), "person_id", "left")
        .select(
            F.when(F.col("person_id").isNull(), F.when(flagged(), "first_screen").otherwise("incomplete"))
            .otherwise(F.col("reason"))
            .alias("reason")
        )
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    persons = routed.groupBy("reason").agg(F.count(F.lit(1)).alias("persons"))
    reasons = _reason_frame(spark)
    return (
        reasons.join(persons, "reason", "left")
        .join(rows, "reason", "left")
        .select(
            "reason",
            F.coalesce("persons", F.lit(0)).cast("long").alias("persons"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )


def _reason_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(r,) for r in config.REASONS], "reason string")


def outreach_counts_by_district(routed: DataFrame) -> DataFrame:
    """Routed persons per district and reason, first-timers left out."""
    return (
        routed.where(F.col("reason") != "first_screen")
        .groupBy("district", "reason")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def call_outcomes_by_year(collapsed: DataFrame) -> DataFrame:
    """Per call year, the collapsed outcomes split into five groups."""
    s = F.col("state")
    return collapsed.groupBy("call_year").agg(
        F.count(F.lit(1)).alias("person_years"),
        _count_if(s.isin(*config.WILLING_STATES)).alias("willing"),
        _count_if(s.isin(*config.NOT_NOW_STATES)).alias("not_now"),
        _count_if(s.isin(*config.UNREACHABLE_STATES)).alias("unreachable"),
        _count_if(s.isin(*config.REFUSED_STATES)).alias("refused"),
        _count_if(
            ~s.isin(*(config.WILLING_STATES + config.NOT_NOW_STATES + config.UNREACHABLE_STATES + config.REFUSED_STATES))
        ).alias("other"),
    )


def screening_attendance_by_year(prepared: DataFrame) -> DataFrame:
    """Per screening year: rows, distinct persons, recalls and unknown results.

    The distinct count is exact; it is planned as a two-level aggregate
    (person-year first), so no year's persons are gathered in one task.
    """
    r = F.col("result")
    return (
        prepared.where(F.col("exam_year").isNotNull())
        .groupBy("exam_year")
        .agg(
            F.count(F.lit(1)).alias("screenings"),
            F.count_distinct("person_id").alias("persons"),
            _count_if(r == 1).alias("recalls"),
            _count_if(r.isin(9, -1)).alias("unknown_results"),
        )
    )


def district_willing_rates(training: DataFrame) -> DataFrame:
    """Share of willing answers among each district's training person-years."""
    return (
        training.groupBy("district")
        .agg(F.count(F.lit(1)).alias("person_years"), _count_if(F.col("label") == 1).alias("willing"))
        .select("district", "person_years", "willing", (F.col("willing") / F.col("person_years")).alias("willing_share"))
    )


def called_persons_by_year_approx(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct persons called per call year (HyperLogLog++).

    The sketch is merged map-side and has a fixed size per year, so it costs
    the same on any volume of calls; relative_sd 0.01 keeps each estimate
    well inside a 5% error.
    """
    return clean.groupBy("call_year").agg(
        F.approx_count_distinct("person_id", relative_sd).alias("persons")
    )


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """Persons on two or more roster rows, with how many rows carry the flag."""
    return (
        roster.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("roster_rows"), _count_if(flagged()).alias("flagged_rows"))
        .where(F.col("roster_rows") >= 2)
    )


def socio_conflicts(socio_status: DataFrame) -> DataFrame:
    """Persons whose socio rows hold two or more distinct (edu, eco) pairs."""
    pair = F.struct(
        F.coalesce(F.col("edu"), F.lit(-1)).alias("edu"),
        F.coalesce(F.col("eco"), F.lit(-1)).alias("eco"),
    )
    return (
        socio_status.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(pair).alias("pairs"),
            F.max(pair).alias("kept"),
        )
        .where(F.col("pairs") >= 2)
        .select("person_id", "rows", "pairs", F.col("kept.edu").alias("edu"), F.col("kept.eco").alias("eco"))
    )


def training_label_balance(training: DataFrame) -> DataFrame:
    """Rows per label, their share, which is the minority and how many rows balance it."""
    spark = training.sparkSession
    counts = training.agg(
        _count_if(F.col("label") == 0).alias("n0"), _count_if(F.col("label") == 1).alias("n1")
    )
    labels = spark.createDataFrame([(0,), (1,)], "label int")
    rows = F.when(F.col("label") == 0, F.col("n0")).otherwise(F.col("n1"))
    other = F.when(F.col("label") == 0, F.col("n1")).otherwise(F.col("n0"))
    total = F.col("n0") + F.col("n1")
    minority = F.when(F.col("label") == 1, rows <= other).otherwise(rows < other)
    return labels.crossJoin(F.broadcast(counts)).select(
        "label",
        rows.cast("long").alias("rows"),
        F.when(total > 0, rows / total).alias("share"),
        minority.alias("minority"),
        F.when(minority, other - rows).otherwise(F.lit(0)).cast("long").alias("to_add"),
    )


def list_changes(past_lists: DataFrame, current: DataFrame) -> DataFrame:
    """Persons whose list of the latest earlier round is not their list now: one row per such list."""
    latest = past_lists.agg(F.max("round_year").alias("_latest"))
    previous = (
        past_lists.join(F.broadcast(latest), F.col("round_year") == F.col("_latest"))
        .where(F.col("person_id").isNotNull() & F.col("list").isNotNull())
        .select("person_id", F.col("list").alias("previous_list"))
        .distinct()
    )
    joined = previous.join(current, "person_id").where(F.col("previous_list") != F.col("list"))
    return joined.select("person_id", "previous_list", "list", "reason")


def score_bands_by_district(routed: DataFrame, banded: DataFrame) -> DataFrame:
    """Model-routed persons per district, and how many have high and low calling potential."""
    persons = routed.where(F.col("reason") == "model").select("person_id", "district")
    high = F.count(F.when(F.col("band") == "high", 1))
    return persons.join(banded, "person_id").groupBy("district").agg(
        F.count(F.lit(1)).alias("persons"), high.alias("high"), (F.count(F.lit(1)) - high).alias("low")
    )


def calling_cut_tradeoff(scored: DataFrame) -> DataFrame:
    """For cuts of 0 to 100 percent: rows scored above, willing rows among them, and both shares.

    Rows are first counted by how many cuts they are above, so only a hundred
    sums are added up for the cuts.
    """
    cuts = F.array(*[F.lit(i / 100) for i in range(101)])
    above = F.size(F.filter(cuts, lambda cut: F.col("prob") > cut))
    willing = F.count(F.when(F.col("label") == 1, 1)).alias("willing")
    sums = scored.groupBy(above.alias("above")).agg(F.count(F.lit(1)).alias("called"), willing)
    passed = sums.where("above > 0").select(
        F.explode(F.sequence(F.lit(0), F.col("above") - 1)).alias("cut_percent"), "called", "willing"
    )
    none = scored.sparkSession.range(101).select(
        F.col("id").cast("int").alias("cut_percent"), F.lit(0).alias("called"), F.lit(0).alias("willing")
    )
    table = passed.unionByName(none).groupBy("cut_percent").agg(
        F.sum("called").alias("called"), F.sum("willing").alias("willing")
    )
    share = lambda total: F.when(F.col(total) > 0, F.col("willing") / F.col(total))
    return with_scalar(table, sums.agg(F.sum("willing").alias("_all"))).select(
        "cut_percent", "called", "willing", share("called").alias("willing_share"), share("_all").alias("found_share")
    )


def outreach_round_results(past_lists: DataFrame, calls: DataFrame, screenings: DataFrame) -> DataFrame:
    """What came of each earlier round and list: persons, called, willing and screened in its year."""
    listed = past_lists.dropna(subset=["person_id", "round_year", "list"]).distinct()
    year = F.col("round_year")
    answers = calls.select(
        "person_id", F.col("call_year").alias("round_year"), F.col("state").isin(*config.WILLING_STATES).alias("_willing"),
        F.lit(True).alias("_called"),
    )
    visits = screenings.select("person_id", F.col("exam_year").alias("round_year"), F.lit(True).alias("_screened"))
    joined = listed.join(answers, ["person_id", "round_year"], "left").join(
        visits.dropna().distinct(), ["person_id", "round_year"], "left"
    )
    count = lambda flag: F.count(F.when(F.col(flag), 1))
    return joined.groupBy(year, "list").agg(
        F.count(F.lit(1)).alias("persons"), count("_called").alias("called"),
        count("_willing").alias("willing"), count("_screened").alias("screened"),
    )
