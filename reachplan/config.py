"""Codes, rules and model settings of the outreach planning jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Call outcome codes (``state``) grouped by what they mean for outreach.
WILLING_STATES = (2, 3, 8, 9, 11)
NOT_NOW_STATES = (4, 6, 7)
UNREACHABLE_STATES = (1, 10, 12)  # wrong number, dead line, deceased
REFUSED_STATES = (5,)  # strong refusal
LABELLED_STATES = tuple(sorted(WILLING_STATES + NOT_NOW_STATES))

# Programme codes of the target screening: 3 repeat screening, 4 first screening.
REPEAT_PROGRAMME = 3
FIRST_PROGRAMME = 4

# The home city, written with either form of its first character.
HOME_CITY_NAMES = ("臺南市", "台南市")

# Closed domains of the socio-economic codes, -1 meaning unknown.
EDU_LEVELS = (-1, 1, 2, 3, 4, 5, 6, 7)
ECO_LEVELS = (-1, 0, 1, 2, 3)

# Roster flag that marks a person as never screened.
FIRST_TIMER_FLAG = "V"

# Calls older than this many years before the latest screening year do not
# count for routing, provided the call history covers at least as many years.
RECENT_CALL_YEARS = 4

# Years below this value are spreadsheet junk, not ROC years.
MIN_ROC_YEAR = 100

# Routing reasons in rule order; the first rule that holds wins.
REASONS = (
    "first_screen",
    "incomplete",
    "regular",
    "unreachable",
    "refused",
    "unseen_district",
    "model",
)

# The six outreach lists, and the list each routing reason feeds.
LISTS = ("phone_first", "unprocessable", "sms", "unreachable", "phone_high", "phone_low")
# The names under which the bureau keeps the lists.
BUREAU_LIST_NAMES = {
    "phone_first": "首篩_電訪名單",
    "phone_high": "高潛力_電訪名單",
    "phone_low": "低潛力_電訪名單",
    "sms": "簡訊名單",
    "unreachable": "電話錯誤、空號、死亡名單",
    "unprocessable": "模型無法處理名單",
}
REASON_LIST = {
    "first_screen": "phone_first",
    "incomplete": "unprocessable",
    "unseen_district": "unprocessable",
    "regular": "sms",
    "refused": "sms",
    "unreachable": "unreachable",
}

# A district vocabulary up to this many entries is broadcast to the joins
# that use it; a city has a few dozen districts.
MAX_BROADCAST_VOCABULARY = 100_000

# Probability above which a model-routed person is a high-potential call.
HIGH_POTENTIAL_CUT = 0.41
# Probability above which a score counts as predicting a willing answer.
EVALUATION_CUT = 0.5


@dataclass(frozen=True)
class ModelSettings:
    """Gradient-boosted tree settings and the resampling around them."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    min_rows_per_leaf: int = 100
    feature_share: float = 0.1
    seed: int = 1012
    folds: int = 5
    smote_neighbours: int = 5
    smote_seed: int = 42
    max_bins: int = 32

    def leaf_minimum(self, training_rows: int) -> int:
        """Rows per leaf, lowered only when the training rows are too few to split once."""
        if training_rows >= 2 * self.min_rows_per_leaf:
            return self.min_rows_per_leaf
        return max(1, training_rows // 10)


DEFAULT_MODEL = ModelSettings()
