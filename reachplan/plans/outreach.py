"""One outreach round as a set of lazily built, shared DataFrames.

:class:`OutreachRun` derives every intermediate table once from the four
inputs. Each attribute is a lazy plan; nothing runs until an action. Plans
that reuse a table (training and routing both read the per-person features)
share identical subplans, which Spark plans once per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import code_point_score
from reachplan.operators import cleaning, encoding, features, lists, routing
from reachplan.session import materialize
from reachplan.sources.inputs import FolderInputs, OutreachInputs


class OutreachRun:
    """Every derived table of one outreach round."""

    def __init__(self, inputs: OutreachInputs | FolderInputs):
        self.inputs = inputs

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "OutreachRun":
        """A run over the four Parquet inputs of one folder."""
        return cls(FolderInputs(spark, folder))

    @property
    def spark(self) -> SparkSession:
        """The session the inputs belong to."""
        return self.inputs.invite_roster.sparkSession

    @classmethod
    def from_summaries(cls, roster: DataFrame, screenings: DataFrame, socio: DataFrame,
                       calls: DataFrame) -> "OutreachRun":
        """A run over kept summaries: it can route and score, but has no raw rows."""
        run = cls(OutreachInputs(None, None, None, roster))
        run.screening_summary, run.socio, run.call_summary = screenings, socio, calls
        return run

    def summarised(self) -> "OutreachRun":
        """Compute the summaries now, once, for jobs that read them again and again.

        These jobs route and train by call codes alone, so the texts of call areas are left out.
        """
        self.screening_summary = materialize(self.screening_summary)
        self.person_features = materialize(self.person_features)
        self.call_summary = materialize(cleaning.without_area_texts(self.call_summary))
        return self

    # summaries of the raw inputs: all later tables but the row-level ones come from these
    @cached_property
    def socio(self) -> DataFrame:
        """One (edu, eco) per person."""
        return cleaning.socio_per_person(self.inputs.socio_status)

    @cached_property
    def screening_summary(self) -> DataFrame:
        """One row per person of the screenings."""
        return cleaning.screening_summary(self.inputs.screenings)

    @cached_property
    def call_summary(self) -> DataFrame:
        """One row per person and call year of the calls, before areas are filled."""
        return cleaning.call_summary(self.inputs.invite_calls)

    # cleaning
    @cached_property
    def prepared_screenings(self) -> DataFrame:
        """Screening rows with district, year and socio codes."""
        return cleaning.prepare_screenings(self.inputs.screenings, self.socio)

    @cached_property
    def person_features(self) -> DataFrame:
        """Per-person screening features."""
        return cleaning.screening_features(self.screening_summary, self.socio, "person_id")

    @cached_property
    def districts(self) -> DataFrame:
        """Each person's latest-screening district, for the call-area backfill."""
        return cleaning.latest_districts(self.screening_summary)

    @cached_property
    def clean_calls(self) -> DataFrame:
        """Call rows that pass every cleaning rule."""
        return cleaning.clean_calls(self.inputs.invite_calls, self.districts)

    @cached_property
    def collapsed_calls(self) -> DataFrame:
        """Clean calls collapsed per person and call year."""
        return cleaning.collapsed_calls(self.call_summary, self.districts).drop("area_trace_time")

    @cached_property
    def call_codes(self) -> DataFrame:
        """The collapsed calls without their areas."""
        return cleaning.collapsed_codes(self.call_summary, self.districts)

    # scalars
    @cached_property
    def latest_year(self) -> DataFrame:
        """One row: the latest screening year."""
        return self.screening_summary.agg(F.max("last_exam_year").alias("latest_year"))

    @cached_property
    def call_span(self) -> DataFrame:
        """One row: the span of the raw call history."""
        return features.year_span(self.call_summary)

    # training
    @cached_property
    def person_years(self) -> DataFrame:
        """Collapsed call years of screened persons with their features."""
        return features.person_year_features(self.call_codes, self.person_features, "person_id")

    @cached_property
    def person_years_as_known(self) -> DataFrame:
        """The same with only what was known of the person before each call year."""
        keys = ("person_id", "call_year")
        earlier = features.screenings_before_calls(self.call_codes, self.inputs.screenings)
        known = cleaning.screening_features(earlier, self.socio, *keys)
        return features.person_year_features(self.call_codes, known, *keys)

    @cached_property
    def training(self) -> DataFrame:
        """Labelled training person-years."""
        return features.build_training_set(self.person_years)

    @cached_property
    def training_rows(self) -> DataFrame:
        """The training person-years, computed once per run: the vocabulary and the vectors both read them."""
        return materialize(self.training)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Computed once per run: it fixes the feature layout and which districts can be scored."""
        return materialize(features.district_vocabulary(self.training_rows))

    @cached_property
    def training_vectors(self) -> DataFrame:
        """Feature arrays of the training rows."""
        return encoding.training_feature_vectors(self.training_rows, self.vocabulary)

    @cached_property
    def folds(self) -> DataFrame:
        """Stratified, shuffled folds of the training rows."""
        return encoding.stratified_folds(self.training_vectors)

    # routing
    @cached_property
    def recent_calls(self) -> DataFrame:
        """Collapsed call years that count for routing."""
        return features.recent_calls(self.collapsed_calls, self.latest_year, self.call_span)

    @cached_property
    def recent_state(self) -> DataFrame:
        """Highest recent call outcome per person."""
        return features.top_recent_state_per_person(
            features.recent_calls(self.call_codes, self.latest_year, self.call_span)
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Features of the roster persons who are not first-timers."""
        return routing.candidate_features(
            self.inputs.invite_roster, self.person_features, self.latest_year, self.recent_state
        )

    @cached_property
    def routed(self) -> DataFrame:
        """Computed once per run: the lists, the scores and the reports all read it."""
        return materialize(routing.route_candidates(
            self.inputs.invite_roster, self.person_features, self.latest_year,
            self.recent_state, self.vocabulary,
        ))

    @cached_property
    def regular_attenders(self) -> DataFrame:
        """Regular attenders, who come before any rule on calls: screenings and roster decide."""
        none = self.spark.createDataFrame([], "person_id string, edu int, eco int")
        return routing.roster_regular_attenders(routing.route_candidates(
            self.inputs.invite_roster,
            cleaning.screening_features(self.screening_summary, none, "person_id"),
            self.latest_year,
            self.spark.createDataFrame([], "person_id string, recent_state int"),
            self.spark.createDataFrame([], "district string"),
        ))

    @cached_property
    def candidate_vectors(self) -> DataFrame:
        """Feature arrays of the model-routed persons."""
        return encoding.candidate_feature_vectors(self.routed, self.vocabulary)

    # lists
    @cached_property
    def stand_in_scores(self) -> DataFrame:
        """Scores from the person key alone, to exercise the lists without a model."""
        return self.routed.where(F.col("reason") == "model").select(
            "person_id", code_point_score("person_id").alias("prob")
        )

    def assigned(self, scores: DataFrame, cut: float = config.HIGH_POTENTIAL_CUT) -> DataFrame:
        """Every roster row with its list, state and reason, given model scores."""
        return lists.assign_lists(self.inputs.invite_roster, self.routed, scores, cut)
