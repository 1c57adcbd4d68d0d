"""The six outreach lists, built from routes and scores by one join.

Every roster row appears on exactly one list, with all of its columns
unchanged, and all rows of one person share the list. Rows without a person
key go to the first-screen list when flagged and are unprocessable otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import quoted
from reachplan.operators.routing import flagged

# Columns that the assignment adds, and the mark of roster columns of the same name.
RESULT_COLUMNS = ("list", "state", "reason")
ROSTER = "roster:"


def band_scores(scores: DataFrame, cut: float = config.HIGH_POTENTIAL_CUT) -> DataFrame:
    """High calling potential when prob > cut, low otherwise (a null prob is low)."""
    band = F.when(F.col("prob") > F.lit(cut), "high").otherwise("low")
    return scores.select("person_id", "prob", band.alias("band"))


def list_of(reason: Column, prob: Column, cut: float = config.HIGH_POTENTIAL_CUT) -> Column:
    """The list of a person with this reason and, for the reason model, this probability."""
    chosen = F.when(reason == "model", F.when(prob > F.lit(cut), "phone_high").otherwise("phone_low"))
    for name, target in config.REASON_LIST.items():
        chosen = chosen.when(reason == name, target)
    # A person without a route would be on no list and reach nobody.
    return chosen.otherwise(F.raise_error(F.lit("a roster person has no route")).cast("string"))


def assign_lists(
    roster: DataFrame,
    routed: DataFrame,
    scores: DataFrame,
    cut: float = config.HIGH_POTENTIAL_CUT,
) -> DataFrame:
    """Each roster row with its list and, on the unreachable list, the state.

    ``routed`` has person_id, reason and recent_state; ``scores`` has
    person_id and prob for the persons routed to the model. A roster column
    named list, state or reason is called ``roster:list`` and so on here; the
    written lists carry its own name. Rows without a person stay out of the join.
    """
    columns = [ROSTER + c if c.lower() in RESULT_COLUMNS else c for c in roster.columns]
    roster = roster.toDF(*columns)
    routes = routed.select("person_id", F.struct("reason", "recent_state").alias("_route")).join(
        scores.select("person_id", F.col("prob").alias("_prob")), "person_id", "left"
    )
    by_reason = F.col("_route.reason")
    chosen = list_of(by_reason, F.col("_prob"), cut)
    state = F.when(chosen == "unreachable", F.col("_route.recent_state")).cast("int")
    own = [F.col(quoted(c)) for c in columns]
    keyed = roster.where(F.col("person_id").isNotNull()).join(routes, "person_id", "left")
    unkeyed = roster.where(F.col("person_id").isNull())
    return keyed.select(*own, chosen.alias("list"), state.alias("state"), by_reason.alias("reason")).unionByName(
        unkeyed.select(
            *own,
            F.when(flagged(), "phone_first").otherwise("unprocessable").alias("list"),
            F.lit(None).cast("int").alias("state"),
            F.when(flagged(), "first_screen").otherwise("no_person").alias("reason"),
        )
    )


def person_lists(routed: DataFrame, scores: DataFrame, cut: float = config.HIGH_POTENTIAL_CUT) -> DataFrame:
    """Reason, list and probability of every routed person."""
    scored = routed.select("person_id", "reason").join(scores.select("person_id", "prob"), "person_id", "left")
    return scored.select("person_id", "reason", list_of(F.col("reason"), F.col("prob"), cut).alias("list"), "prob")


def outreach_lists(assigned: DataFrame) -> DataFrame:
    """The assigned roster rows as list rows: roster columns, list and state."""
    return assigned.drop("reason")


def sms_list(assigned: DataFrame) -> DataFrame:
    """Roster rows to text: regular attenders and strong refusals."""
    return assigned.where(F.col("list") == "sms").drop("list", "state")


def unprocessable_list(assigned: DataFrame) -> DataFrame:
    """Roster rows that the rules and the model cannot handle, with the reason."""
    return assigned.where(F.col("list") == "unprocessable").drop("list", "state")


def unreachable_list(assigned: DataFrame) -> DataFrame:
    """Roster rows whose numbers failed, with the recent call code that shows it."""
    return assigned.where(F.col("list") == "unreachable").drop("list", "reason")
