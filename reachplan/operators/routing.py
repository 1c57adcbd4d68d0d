"""Routing of roster persons to exactly one outreach reason.

The rules apply in order and the first that holds wins: first-timer,
incomplete record, regular attender, unreachable, refused, district unseen in
training, and otherwise the model. They are one ``when`` chain over one row
per person, so there is no set difference and no row can be lost or listed
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan import config
from reachplan.operators.features import with_scalar
from reachplan.session import broadcast_if_small
from reachplan.functions.columns import regularity_threshold


def flagged(first_flag: Column | str = "first_flag") -> Column:
    """True only for the exact first-timer flag; null flags are false."""
    c = F.col(first_flag) if isinstance(first_flag, str) else first_flag
    return F.coalesce(c == F.lit(config.FIRST_TIMER_FLAG), F.lit(False))


def roster_persons(roster: DataFrame) -> DataFrame:
    """One row per non-null roster person: first_timer if any row is flagged."""
    return (
        roster.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max(flagged()).alias("first_timer"))
    )


def first_screen_roster(roster: DataFrame) -> DataFrame:
    """Every roster row of a first-timer, plus flagged rows without a person."""
    first = roster_persons(roster).where("first_timer").select("person_id")
    keyed = roster.join(first, "person_id", "left_semi")
    unkeyed = roster.where(F.col("person_id").isNull() & flagged())
    return keyed.unionByName(unkeyed)


def candidate_features(
    roster: DataFrame,
    person_features: DataFrame,
    latest_year: DataFrame,
    recent_state: DataFrame,
) -> DataFrame:
    """Screening features and recent call state of each non-first-timer on the roster."""
    persons = roster_persons(roster).where(~F.col("first_timer")).select("person_id")
    joined = persons.join(person_features, "person_id", "left").join(recent_state, "person_id", "left")
    span = F.col("latest_year") - F.col("first_exam_year")
    return with_scalar(joined, latest_year).select(
        "person_id",
        F.coalesce("exam_count", F.lit(0)).cast("long").alias("exam_count"),
        "age", "district", "latest_result", "first_exam_year", "edu", "eco",
        span.alias("span"), regularity_threshold(span).alias("threshold"), "recent_state",
    )


def _reason(in_vocabulary: Column) -> Column:
    state = F.col("recent_state")
    return (
        F.when(F.col("first_timer"), "first_screen")
        .when(
            (F.col("exam_count") == 0) | F.col("district").isNull() | F.col("first_exam_year").isNull(),
            "incomplete",
        )
        .when(F.col("exam_count") >= F.col("threshold"), "regular")
        .when(state.isin(*config.UNREACHABLE_STATES), "unreachable")
        .when(state.isin(*config.REFUSED_STATES), "refused")
        .when(~in_vocabulary, "unseen_district")
        .otherwise("model")
    )


def route_candidates(
    roster: DataFrame,
    person_features: DataFrame,
    latest_year: DataFrame,
    recent_state: DataFrame,
    vocabulary: DataFrame,
) -> DataFrame:
    """Every distinct roster person with its features, recent state and reason.

    The vocabulary is broadcast after a check of its size: joining by
    district with a shuffle would put each district's persons in one task.
    """
    persons = roster_persons(roster)
    known = broadcast_if_small(
        vocabulary.select("district", F.lit(True).alias("_known")), config.MAX_BROADCAST_VOCABULARY
    )
    joined = (
        persons.join(person_features, "person_id", "left")
        .join(recent_state, "person_id", "left")
        .join(known, "district", "left")
    )
    span = F.col("latest_year") - F.col("first_exam_year")
    enriched = with_scalar(joined, latest_year).select(
        "person_id", "first_timer",
        F.coalesce("exam_count", F.lit(0)).cast("long").alias("exam_count"),
        "age", "district", "latest_result", "first_exam_year", "edu", "eco",
        span.alias("span"), regularity_threshold(span).alias("threshold"),
        "recent_state", F.coalesce("_known", F.lit(False)).alias("_known"),
    )
    return enriched.withColumn("reason", _reason(F.col("_known"))).drop("_known")


def route_roster(routed: DataFrame) -> DataFrame:
    """person_id, reason and recent_state of each routed person."""
    return routed.select("person_id", "reason", "recent_state")


def incomplete_candidates(routed: DataFrame) -> DataFrame:
    """Incomplete persons and the first missing piece of their record."""
    missing = (
        F.when(F.col("exam_count") == 0, "no_screening")
        .when(F.col("district").isNull(), "no_district")
        .otherwise("no_year")
    )
    return routed.where(F.col("reason") == "incomplete").select("person_id", missing.alias("missing"))


def roster_regular_attenders(routed: DataFrame) -> DataFrame:
    """Persons routed as regular attenders, with their count and threshold."""
    return routed.where(F.col("reason") == "regular").select("person_id", "exam_count", "threshold")


def unreachable_candidates(routed: DataFrame) -> DataFrame:
    """Persons routed as unreachable, with the recent call code."""
    return routed.where(F.col("reason") == "unreachable").select("person_id", "recent_state")


def refused_candidates(routed: DataFrame) -> DataFrame:
    """Persons routed as refused, with the recent call code."""
    return routed.where(F.col("reason") == "refused").select("person_id", "recent_state")


def unseen_district_candidates(routed: DataFrame) -> DataFrame:
    """Persons left for the model whose district the training rows never saw."""
    return routed.where(F.col("reason") == "unseen_district").select("person_id", "district")


def reason_by_calls(state: Column, otherwise: Column) -> Column:
    """The reason of a person whom no earlier rule takes: by the highest recent call code, else ``otherwise``."""
    return (
        F.when(state.isin(*config.UNREACHABLE_STATES), "unreachable")
        .when(state.isin(*config.REFUSED_STATES), "refused")
        .otherwise(otherwise)
    )


def watched_persons(
    roster: DataFrame, person_features: DataFrame, latest_year: DataFrame, recent_state: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Roster persons whose reason new calls can change: their call code so far, and the reason without any."""
    no_calls = recent_state.where("false")
    routed = route_candidates(roster, person_features, latest_year, no_calls, vocabulary)
    return routed.where(F.col("reason").isin("unseen_district", "model")).select(
        "person_id", F.col("reason").alias("otherwise")
    ).join(recent_state.withColumnRenamed("recent_state", "state_before"), "person_id", "left")
