"""Runnable jobs: each takes a session and the folder holding the four input
tables, and returns the job's result as a DataFrame.

The jobs read ``screenings``, ``socio_status``, ``invite_calls`` and
``invite_roster`` Parquet tables from the folder. Jobs that write (the lists,
the stored summaries, the streams) write under the session's checkpoint
folder unless an output folder is given.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan import config
from reachplan.functions.columns import quoted
from reachplan.operators import cleaning, encoding, features, lists, model, reports, routing, sampling, scores
from reachplan.plans.outreach import OutreachRun
from reachplan.session import broadcast_if_small, checkpoint_root, materialize, scratch_folder
from reachplan.sources import bureau, outputs
from reachplan.sources.inputs import (
    CALL_COLUMNS,
    SCREENING_COLUMNS,
    FolderInputs,
    input_row_counts,
    load_inputs,
    read_inputs,
)
from reachplan.streaming import streams, upserts


def _run(spark: SparkSession, folder: str) -> OutreachRun:
    return OutreachRun.from_folder(spark, folder)


def _round(spark: SparkSession, folder: str) -> OutreachRun:
    """A run for jobs that route or train: each input is summarised once, up front."""
    return _run(spark, folder).summarised()


# ------------------------------------------------------------ inputs, cleaning


def read_outreach_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four inputs (each must exist with its required columns) and count the rows of each."""
    return input_row_counts(load_inputs(spark, folder))


def prepare_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Screening rows with district, ROC year, -1 for unknown age and result, and the person's edu/eco."""
    return _run(spark, folder).prepared_screenings


def socio_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """One (edu, eco) per person, missing values as -1; the greatest pair wins among conflicting rows."""
    return _run(spark, folder).socio


def extract_district(spark: SparkSession, folder: str) -> DataFrame:
    """The home-city district of each screening address."""
    return cleaning.extract_district(FolderInputs(spark, folder).screenings)


def screening_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ROC screening year of each screening row."""
    return cleaning.screening_year(FolderInputs(spark, folder).screenings)


def latest_screening_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Date, district and result of each person's most recent screening."""
    return cleaning.latest_screening_per_person(FolderInputs(spark, folder).screenings)


def person_screening_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-person screening count, age, latest district and result, first year, edu and eco."""
    return _run(spark, folder).person_features


def quarantine_bad_screenings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Screening rows without a person, a district or a year, with the first reason."""
    return outputs.write_table(cleaning.quarantine_bad_screenings(FolderInputs(spark, folder).screenings),
                               out_dir or scratch_folder(spark, "quarantine"))


def conflicting_screening_results(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day visits of one person with different results, and the result the tie rule keeps."""
    return cleaning.conflicting_screening_results(FolderInputs(spark, folder).screenings)


def clean_call_state(spark: SparkSession, folder: str) -> DataFrame:
    """Call outcome codes read as integers: blank is -1, non-numeric rows are dropped."""
    return cleaning.clean_call_state(FolderInputs(spark, folder).invite_calls)


def programme_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls of the target programme (repeat 3 or first 4 screening invitations)."""
    return cleaning.programme_calls(FolderInputs(spark, folder).invite_calls)


def call_years(spark: SparkSession, folder: str) -> DataFrame:
    """The ROC year of each call from its free-form time text; unusable times are dropped."""
    return cleaning.call_years(FolderInputs(spark, folder).invite_calls)


def backfill_call_area(spark: SparkSession, folder: str) -> DataFrame:
    """Call areas with blanks filled from the latest screening district; calls still without one dropped."""
    run = _run(spark, folder)
    return cleaning.backfill_call_area(run.inputs.invite_calls, run.districts)


def clean_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call rows that pass every cleaning rule, typed and with an area."""
    return _run(spark, folder).clean_calls


def quarantine_bad_calls(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw call rows that cleaning drops, each with the first check it fails."""
    run = _run(spark, folder)
    return outputs.write_table(cleaning.quarantine_bad_calls(run.inputs.invite_calls, run.districts),
                               out_dir or scratch_folder(spark, "quarantine"))


def collapse_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The clean calls as one row per person and call year: highest state and item, latest area."""
    return _run(spark, folder).collapsed_calls


# ------------------------------------------------------------------ features


def latest_exam_year(spark: SparkSession, folder: str) -> DataFrame:
    """The latest screening year in the history, used as the current year."""
    return features.latest_exam_year(FolderInputs(spark, folder).screenings)


def call_year_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last year of the raw call history and how many years it spans."""
    return features.call_year_span(FolderInputs(spark, folder).invite_calls)


def person_year_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every collapsed call year of a screened person with the person's features and threshold."""
    return _run(spark, folder).person_years


def outcome_label(spark: SparkSession, folder: str) -> DataFrame:
    """The willing (1) or not-now (0) label of each person-year, null for other outcomes."""
    return features.outcome_label(_run(spark, folder).person_years)


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled person-years for the model, minus those the routing rules send elsewhere."""
    return _run(spark, folder).training


def district_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted districts of the training rows, which fix the district indicators."""
    return _round(spark, folder).vocabulary


def years_since_first_exam(spark: SparkSession, folder: str) -> DataFrame:
    """Years from each person's first screening to the latest year, and the regularity threshold."""
    run = _run(spark, folder)
    return features.years_since_first_exam(run.person_features, run.latest_year)


def recent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed call years recent enough (last four years) to count for routing."""
    return _run(spark, folder).recent_calls


def top_recent_state_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's highest call outcome over the recent call years."""
    return _run(spark, folder).recent_state


# ------------------------------------------------------------------- routing


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features and recent call state of every roster person who is not a first-timer."""
    return _run(spark, folder).candidates


def route_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster person's single outreach reason by the ordered rules."""
    return routing.route_roster(_round(spark, folder).routed)


def first_screen_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows to phone for a first screening."""
    return routing.first_screen_roster(FolderInputs(spark, folder).invite_roster)


def incomplete_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster persons whose record is too thin for the later rules, with what is missing."""
    return routing.incomplete_candidates(_round(spark, folder).routed)


def roster_regular_attenders(spark: SparkSession, folder: str) -> DataFrame:
    """Roster persons who screen regularly enough that a text message will do."""
    return _run(spark, folder).regular_attenders


def unreachable_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster persons whose recent calls show a wrong number, a dead line or a death."""
    return routing.unreachable_candidates(_round(spark, folder).routed)


def refused_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster persons whose highest recent call outcome is a strong refusal."""
    return routing.refused_candidates(_round(spark, folder).routed)


def unseen_district_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster persons left for the model whose district never occurs in training."""
    return routing.unseen_district_candidates(_round(spark, folder).routed)


# --------------------------------------------------------------------- lists


def _stand_in_assigned(run: OutreachRun) -> DataFrame:
    return run.assigned(run.stand_in_scores)


def build_outreach_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster row with its list, using a key-derived stand-in score for the model split."""
    return lists.outreach_lists(_stand_in_assigned(_round(spark, folder)))


def band_scores(spark: SparkSession, folder: str) -> DataFrame:
    """High or low calling potential of model-routed persons at the 0.41 cut (stand-in score)."""
    return lists.band_scores(_round(spark, folder).stand_in_scores)


def sms_list(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows to reach by text message, with the reason (regular or refused)."""
    return lists.sms_list(_stand_in_assigned(_round(spark, folder)))


def unprocessable_list(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows the rules and the model cannot handle, with the reason."""
    return lists.unprocessable_list(_stand_in_assigned(_round(spark, folder)))


def unreachable_list(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose numbers failed, with the call code that shows it."""
    return lists.unreachable_list(_stand_in_assigned(_round(spark, folder)))


def write_outreach_lists(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the six lists (stand-in score) and return rows written per list."""
    out_dir = out_dir or scratch_folder(spark, "outreach-lists")
    assigned = lists.outreach_lists(_stand_in_assigned(_round(spark, folder)))
    return outputs.write_lists(assigned, out_dir)


def resume_outreach_lists(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the six lists so that a stopped run, started again, ends as one clean run.

    Without ``out_dir`` the lists have a lasting place of their own for each input folder.
    """
    place = hashlib.sha256(folder.encode("utf-8")).hexdigest()[:16]
    out_dir = out_dir or f"{checkpoint_root(spark)}/outreach-lists-of-{place}"
    assigned = lists.outreach_lists(_stand_in_assigned(_round(spark, folder)))
    return outputs.write_lists_resumable(assigned, out_dir)


# ------------------------------------------------------------------- reports


def outreach_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and roster rows per routing reason, for checking a round before lists go out."""
    run = _round(spark, folder)
    return reports.outreach_reason_counts(run.inputs.invite_roster, run.routed)


def outreach_counts_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Routed persons per district and reason, for planning by area."""
    return reports.outreach_counts_by_district(_round(spark, folder).routed)


def call_outcomes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per call year, collapsed outcomes split into willing, not now, unreachable, refused, other."""
    return reports.call_outcomes_by_year(_run(spark, folder).collapsed_calls)


def screening_attendance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per screening year: rows, distinct persons, recalls and unknown results."""
    return reports.screening_attendance_by_year(_run(spark, folder).prepared_screenings)


def district_willing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of willing answers among each district's training person-years."""
    return reports.district_willing_rates(_run(spark, folder).training)


def called_persons_by_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct persons called per year (HyperLogLog), cheap on any volume."""
    return reports.called_persons_by_year_approx(_run(spark, folder).clean_calls)


def roster_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Persons on several roster rows, with how many rows carry the first-timer flag."""
    return reports.roster_duplicates(FolderInputs(spark, folder).invite_roster)


def socio_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose socio rows disagree, with the values kept."""
    return reports.socio_conflicts(FolderInputs(spark, folder).socio_status)


def training_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per label, their share, and how many synthetic rows balance them."""
    return reports.training_label_balance(_run(spark, folder).training)


# --------------------------------------------------------------------- model


def training_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The feature array and label of each training person-year."""
    return _round(spark, folder).training_vectors


def candidate_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays of the model-routed roster persons, in the training layout."""
    return _round(spark, folder).candidate_vectors


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's fold (0-4), shuffled and keeping the label ratio."""
    return _round(spark, folder).folds


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold accuracy of a key-derived stand-in score at the 0.5 cut."""
    run = _round(spark, folder)
    return model.holdout_accuracy(run.folds, model.stand_in_scores(run.training_vectors))


def nearest_minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each rarer-label training row, its five nearest rows of that label."""
    return sampling.nearest_minority_neighbours(_round(spark, folder).training_vectors)


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows plus synthetic rarer-label rows that balance the labels."""
    return sampling.smote_oversample(_round(spark, folder).training_vectors)


def smote_oversample_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same oversampling with neighbours from an approximate (LSH) search."""
    return sampling.smote_oversample_approx(_round(spark, folder).training_vectors)


def _vectors_and_folds(run: OutreachRun, settings: config.ModelSettings) -> tuple[DataFrame, DataFrame]:
    """Training vectors and their folds, each computed once."""
    vectors = materialize(run.training_vectors)
    folds = materialize(encoding.stratified_folds(vectors, settings.folds, settings.seed))
    return vectors, folds


def _fit_last_fold(run: OutreachRun, settings: config.ModelSettings) -> tuple[model.FittedModel, DataFrame, DataFrame]:
    vectors, folds = _vectors_and_folds(run, settings)
    fitted = model.fit_fold(vectors, folds, settings.folds - 1, settings)
    fitted.vocabulary = run.vocabulary
    return fitted, vectors, folds


def fit_outreach_model(spark: SparkSession, folder: str,
                       settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Fit on folds 0-3 (oversampled) and return every training row's fold and prob."""
    fitted, vectors, folds = _fit_last_fold(_round(spark, folder), settings)
    tagged = vectors.join(folds.select("person_id", "call_year", "fold"), ["person_id", "call_year"])
    return model.score(fitted, tagged, ["person_id", "call_year", "fold", "label"])


def cross_validate_outreach_model(spark: SparkSession, folder: str,
                                  settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Training and held-out accuracy of the oversampled boosted-tree model for each of five folds."""
    vectors, folds = _vectors_and_folds(_round(spark, folder), settings)
    _, metrics = model.cross_validate(vectors, folds, settings)
    return metrics


def score_roster(spark: SparkSession, folder: str,
                 settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """The fitted model's probability of a willing answer for each model-routed roster person."""
    run = _round(spark, folder)
    fitted, _, _ = _fit_last_fold(run, settings)
    return model.score(fitted, run.candidate_vectors, ["person_id"])


def phone_list_within_capacity(spark: SparkSession, folder: str, capacity: int | None = None,
                               settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """The high-potential phone list filled with the ``capacity`` most promising persons.

    Without ``capacity``, a fifth of the persons scored can be called.
    """
    scored = materialize(score_roster(spark, folder, settings))
    return scores.phone_list_within_capacity(scored, scored.count() // 5 if capacity is None else capacity)


def calibrated_willing_scores(spark: SparkSession, folder: str, model_dir: str | None = None,
                              settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Training rows with true chances of a willing answer, a fifth of the persons unseen by the model.

    The model is kept at ``model_dir`` with its district vocabulary and correction.
    """
    run = _round(spark, folder)
    calibrated, rows = scores.calibrated_scores(materialize(run.training_vectors), run.vocabulary, settings)
    calibrated.save(model_dir or scratch_folder(spark, "calibrated-model"))
    return rows


def explain_roster_scores(spark: SparkSession, folder: str,
                          settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """For each scored roster person, how each feature raises or lowers the score."""
    run = _round(spark, folder)
    fitted, _, _ = _fit_last_fold(run, settings)
    return scores.explain_scores(fitted, run.routed, run.candidate_vectors)


def kept_model_fit_to_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature, how far the persons to score differ from the rows a model learned from."""
    run = _round(spark, folder)
    return scores.feature_drift(run.training, run.routed.where(F.col("reason").isin("model", "unseen_district")))


def outreach_model_feature_importance(spark: SparkSession, folder: str,
                                      settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Importance of each named feature in the outreach model, to explain the phone split."""
    run = _round(spark, folder)
    fitted, _, _ = _fit_last_fold(run, settings)
    return model.feature_importance(fitted, run.vocabulary)


def triage_round(run: OutreachRun, out_dir: str,
                 settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Fit, score the model-routed persons, write the six lists and return every row with its reason."""
    fitted, _, _ = _fit_last_fold(run, settings)
    prob = model.score(fitted, run.candidate_vectors, ["person_id"])
    assigned = materialize(run.assigned(prob))
    outputs.publish_lists(assigned, out_dir)
    return assigned


def triage_outreach(spark: SparkSession, folder: str, out_dir: str | None = None,
                    settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """The whole round: fit, score the model-routed persons, write and return the six lists."""
    run = OutreachRun(load_inputs(spark, folder)).summarised()
    return lists.outreach_lists(triage_round(run, out_dir or scratch_folder(spark, "outreach-lists"), settings))


def triage_csv_files(spark: SparkSession, screenings: str, socio_status: str, invite_calls: str,
                     invite_roster: str, out_dir: str,
                     settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """A whole round from the bureau's four CSV files: write six CSV lists and read them back.

    Returns every list row with its list and, on the unreachable list, the call code.
    """
    inputs = read_inputs(spark, screenings, socio_status, invite_calls, invite_roster, fmt="csv")
    run = OutreachRun(inputs).summarised()
    assigned = triage_round(run, out_dir, settings)
    read = []
    for name in config.LISTS:
        rows = outputs.read_list(spark, f"{out_dir}/{name}", outputs.list_rows(assigned, name).schema)
        state = F.col(rows.columns[-1]) if name == "unreachable" else F.lit(None)
        own = rows.drop(rows.columns[-1]) if name == "unreachable" else rows
        marks = {"list": F.lit(name), "state": state.cast("int")}
        read.append(rows.select(*[F.col(quoted(c)) for c in own.columns if c not in marks],
                                *[column.alias(c) for c, column in marks.items()]))
    return reduce(DataFrame.unionByName, read)


def deliver_bureau_lists(spark: SparkSession, screenings: str, socio_status: str, invite_calls: str,
                         invite_roster: str, out_dir: str,
                         settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """A whole round from four CSV files to lists with the bureau's names and the roster's own headers.

    Returns every delivered row, read back: file, header and values.
    """
    inputs = read_inputs(spark, screenings, socio_status, invite_calls, invite_roster, fmt="csv")
    roster, header = bureau.read_roster(spark, invite_roster)
    run = OutreachRun(replace(inputs, invite_roster=roster)).summarised()
    fitted, _, _ = _fit_last_fold(run, settings)
    prob = model.score(fitted, run.candidate_vectors, ["person_id"])
    bureau.write_named_lists(materialize(run.assigned(prob)), header, out_dir)
    return bureau.read_named_lists(spark, out_dir)


def triage_with_kept_model(spark: SparkSession, folder: str, model_dir: str | None = None,
                           settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Triage the roster with the model kept at ``model_dir``; fit and keep one there first if none is.

    Returns each roster person's reason, list and, for the reason model, probability.
    """
    run = _round(spark, folder)
    model_dir = model_dir or scratch_folder(spark, "outreach-model")
    if not outputs.exists(spark, f"{model_dir}/trees/metadata/_SUCCESS"):
        _fit_last_fold(run, settings)[0].save(model_dir)
    kept = model.FittedModel.load(spark, model_dir)
    routed = materialize(routing.route_candidates(
        run.inputs.invite_roster, run.person_features, run.latest_year, run.recent_state, kept.vocabulary
    ))
    prob = model.score(kept, encoding.candidate_feature_vectors(routed, kept.vocabulary), ["person_id"])
    return lists.person_lists(routed, prob)


def list_changes_between_rounds(spark: SparkSession, folder: str,
                                settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Roster persons whose list differs from that of the latest earlier round, with the reason."""
    run = _round(spark, folder)
    fitted, _, _ = _fit_last_fold(run, settings)
    prob = model.score(fitted, run.candidate_vectors, ["person_id"])
    past = spark.read.parquet(f"{folder}/past_lists.parquet")
    return reports.list_changes(past, lists.person_lists(run.routed, prob))


def score_bands_by_district(spark: SparkSession, folder: str, cut: float = config.HIGH_POTENTIAL_CUT,
                            settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """High and low calling-potential persons per district, to plan phone capacity by area."""
    run = _round(spark, folder)
    fitted, _, _ = _fit_last_fold(run, settings)
    prob = model.score(fitted, run.candidate_vectors, ["person_id"])
    return reports.score_bands_by_district(run.routed, lists.band_scores(prob, cut))


def backtest_outreach_model(spark: SparkSession, folder: str,
                            settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """How a model of the earlier years scores the latest year's calls, from what was known then.

    Returns each labelled person of the latest year whose district the earlier years have.
    """
    run = _round(spark, folder)
    rows = materialize(features.with_scalar(features.build_training_set(run.person_years_as_known), run.latest_year))
    earlier, latest = rows.where("call_year < latest_year"), rows.where("call_year = latest_year")
    vocabulary = materialize(features.district_vocabulary(earlier))
    vectors = encoding.training_feature_vectors(earlier, vocabulary)
    fitted = model.fit_gbt(
        sampling.smote_oversample(vectors, settings.smote_neighbours, settings.smote_seed), settings
    )
    known = broadcast_if_small(vocabulary.select("district"), config.MAX_BROADCAST_VOCABULARY)
    keep = ("person_id", "exam_count", "label")
    vectors = encoding.training_feature_vectors(latest.join(known, "district", "left_semi"), vocabulary, keep)
    return model.score(fitted, vectors, list(keep))


def calling_cut_tradeoff(spark: SparkSession, folder: str,
                         settings: config.ModelSettings = config.DEFAULT_MODEL) -> DataFrame:
    """Calls made and willing persons found at each score cut, on the fold the model never saw."""
    scored = fit_outreach_model(spark, folder, settings).where(F.col("fold") == settings.folds - 1)
    # Each score is compared with all cuts: it must be a stored value, or the trees run again for every cut.
    return reports.calling_cut_tradeoff(materialize(scored.select("label", "prob")))


def outreach_round_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per earlier round and list: persons, and how many were called, willing and screened that year."""
    run = _run(spark, folder)
    past = spark.read.parquet(f"{folder}/past_lists.parquet")
    return reports.outreach_round_results(
        past, run.collapsed_calls, cleaning.screening_year(run.inputs.screenings)
    )


# ------------------------------------------------------- upserts and streams


def _batches(df: DataFrame, parts: int = 3) -> list[DataFrame]:
    """Split every row of a table into ``parts`` batches by a hash of the row."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def upsert_socio_per_person(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the socio table in three batches, in reverse order, one sent twice."""
    socio = FolderInputs(spark, folder).socio_status
    table = upserts.socio_table(spark, store or scratch_folder(spark, "socio-store"))
    batches = _batches(socio)
    for batch in [batches[2], batches[0], batches[0], batches[1]]:
        upserts.upsert_socio(table, batch)
    return table.read()


def upsert_call_years(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the call table in three batches, in reverse order, one sent twice."""
    run = _run(spark, folder)
    table = upserts.call_year_table(spark, store or scratch_folder(spark, "call-year-store"))
    batches = _batches(run.inputs.invite_calls)
    districts = materialize(run.districts)
    for batch in [batches[1], batches[2], batches[1], batches[0]]:
        upserts.upsert_call_years(table, batch, districts)
    return table.read()


def upsert_person_screening_features(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the screening table in three batches, one sent again, each applied once."""
    inputs = FolderInputs(spark, folder)
    table = upserts.screening_table(spark, store or scratch_folder(spark, "screening-store"))
    batches = _batches(inputs.screenings)
    for token, batch in [("b2", batches[2]), ("b0", batches[0]), ("b0", batches[0]), ("b1", batches[1])]:
        upserts.upsert_screenings(table, batch, token)
    return upserts.with_socio(table.read(), inputs.socio_status)


def refresh_outreach_routes(spark: SparkSession, folder: str, store: str | None = None,
                            batch: str | None = None) -> DataFrame:
    """Take the folder's new rows into the summaries kept at ``store``, then route its roster from those.

    Call it for each folder of new rows with the same ``store``; earlier folders are not read again.
    ``batch`` names the folder's rows: sent again under that name, they count once. By default the
    name changes with the folder's files, so new files in the same place count as new rows.
    """
    inputs = FolderInputs(spark, folder)
    history = upserts.StoredHistory(spark, store or scratch_folder(spark, "history"))
    name = lambda table: batch or f"{folder} {outputs.stamp(spark, f'{folder}/{table}.parquet')}"
    history.add_screenings(inputs.screenings, name("screenings"))
    history.add_socio(inputs.socio_status, name("socio_status"))
    history.add_calls(inputs.invite_calls, name("invite_calls"))
    return routes_from_history(history, inputs.invite_roster)


def routes_from_history(history: upserts.StoredHistory, roster: DataFrame) -> DataFrame:
    """Each roster person's reason by the kept summaries alone."""
    run = OutreachRun.from_summaries(roster, history.screenings.read(), history.socio.read(), history.calls.read())
    return routing.route_roster(run.routed)


def withdraw_delivery(spark: SparkSession, roster: DataFrame, store: str, name: str) -> DataFrame:
    """Take the delivery called ``name`` out of the summaries at ``store`` and route the roster without it."""
    history = upserts.StoredHistory(spark, store)
    history.withdraw(name)
    return routes_from_history(history, roster)


def stream_call_years(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The call table read as a stream and merged into a stored per-person-year summary."""
    run = _run(spark, folder)
    root = store or scratch_folder(spark, "stream-call-years")
    calls = streams.read_stream(spark, folder, "invite_calls", CALL_COLUMNS)
    return streams.stream_call_years(calls, materialize(run.districts), f"{root}/store", f"{root}/checkpoint")


def stream_quarantine_bad_calls(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The call table read as a stream, unusable rows appended to a quarantine table."""
    run = _run(spark, folder)
    root = store or scratch_folder(spark, "stream-quarantine")
    calls = streams.read_stream(spark, folder, "invite_calls", CALL_COLUMNS)
    return streams.stream_quarantine_bad_calls(calls, materialize(run.districts), f"{root}/store", f"{root}/checkpoint")


def stream_person_screening_features(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The screening table read as a stream and merged into stored per-person features."""
    inputs = FolderInputs(spark, folder)
    root = store or scratch_folder(spark, "stream-screenings")
    rows = streams.read_stream(spark, folder, "screenings", SCREENING_COLUMNS)
    return streams.stream_person_screening_features(rows, inputs.socio_status, f"{root}/store", f"{root}/checkpoint")


def stream_route_changes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Roster persons whom this round's calls, read as a stream, move to another list.

    The calls of the latest screening year on arrive as a stream; everything else is there beforehand.
    """
    run = _round(spark, folder)
    root = store or scratch_folder(spark, "stream-route-changes")
    latest_year = materialize(run.latest_year)
    recent = features.recent_calls(run.call_codes, latest_year, run.call_span)
    earlier = features.with_scalar(recent, latest_year).where("call_year < latest_year")
    watched = materialize(routing.watched_persons(
        run.inputs.invite_roster, run.person_features, latest_year,
        features.top_recent_state_per_person(earlier), run.vocabulary,
    ))
    calls = streams.read_stream(spark, folder, "invite_calls", CALL_COLUMNS)
    return streams.stream_route_changes(calls, watched, latest_year, f"{root}/store", f"{root}/checkpoint")
