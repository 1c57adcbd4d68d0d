"""Column expressions shared by the outreach jobs; all run inside the JVM."""

from reachplan.functions.columns import (
    call_state,
    call_year,
    code_point_score,
    district_of,
    exam_year,
    invite_item,
    is_blank,
    outcome_label,
    regularity_threshold,
)

__all__ = [
    "call_state",
    "call_year",
    "code_point_score",
    "district_of",
    "exam_year",
    "invite_item",
    "is_blank",
    "outcome_label",
    "regularity_threshold",
]
