"""End-to-end runs: train and rank, restart from a stored model, import and
re-rank, exports and reports.  Side outputs go to a fresh run folder under
the cluster's shared folder (spark.checkpoint.dir) unless a folder is given."""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.config import DEFAULT_AS_OF, DEFAULT_TOP_K, DEFAULT_WEIGHTS, Weights
from talentrank.functions.numbers import rank_key
from talentrank.operators import insights, intake, latent, ranking, scoring
from talentrank.operators import requests as req
from talentrank.operators.cleaning import CLEAN_COLUMNS, clean_candidates
from talentrank.operators.job_choice import best_jobs
from talentrank.operators.jobs import JOB_COLUMNS, job_texts, upsert_jobs
from talentrank.operators.people import group_people
from talentrank.operators.updates import UPDATED_COLUMNS
from talentrank.plans import inputs, job_table
from talentrank.plans.model import Model, fit_model, fit_to_score, newcomer_model
from talentrank.plans.model_jobs import ranked_rows
from talentrank.plans.pool import ImportRun, add_to_pool, create_pool, update_pool
from talentrank.plans.shortlist_jobs import merge_shortlists, renew_shortlists
from talentrank.plans.sizing import broadcast_if_small
from talentrank.session import cut_lineage, run_folder
from talentrank.sources import exports, model_store
from talentrank.sources.upload_csv import read_uploads

RESULT_COLUMNS = (
    "job_id", "rank", "candidate_id", "name", "email", "matched_required_skills", "matched_preferred_skills",
    "skills_match_score", "content_similarity_score", "collaborative_score", "feature_score", "final_score",
)


def model_summary_frame(model: Model, n_jobs: int) -> DataFrame:
    """One row describing a fitted model."""
    spark = model.candidates.sparkSession
    freq = latent.skill_frequency(model.interactions, model.n_candidates)
    ev = latent.explained_variance(model.latent, freq).first()
    row = (
        model.version, model.trained_at, model.n_candidates, n_jobs,
        model.skills.vocabulary.count(), model.content.vocabulary.count(), model.latent.n_skills,
        ev["k"], ev["ratio"],
    )
    return spark.createDataFrame(
        [row],
        "version string, trained_at timestamp, candidates bigint, jobs bigint, skills_terms bigint, "
        "content_terms bigint, dictionary_skills bigint, k int, explained_variance double",
    )


class UnknownJobError(LookupError):
    """Raised when a job to rank is not in the stored model."""


def rank_stored_job(spark: SparkSession, model_dir: str, job_id: str, k: int = DEFAULT_TOP_K,
                    weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Top k candidates of one job, dressed, from the tables of a stored model alone."""
    model, jobs, aliases = model_store.load_model(spark, model_dir)
    chosen = jobs.where(F.col("job_id") == job_id)
    if chosen.isEmpty():
        raise UnknownJobError(f"no job {job_id!r} in the model at {model_dir}")
    return ranked_rows(model, chosen, aliases, k, weights)


def recommend_job(spark: SparkSession, data_dir: str, job_id: str = "data_analyst", k: int = DEFAULT_TOP_K) -> DataFrame:
    """Store a model of the tables, then rank one job from the stored model alone."""
    folder = run_folder(spark, "model")
    model_store.save_model(fit_model(inputs.candidates(spark, data_dir)), inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir), folder)
    return rank_stored_job(spark, folder, job_id, k)


def rank_edited_jobs(spark: SparkSession, model_dir: str, edits: DataFrame, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top k candidates of every job after job-form edits, by a stored model that is not refitted.

    The merged job table is stored with its text queries in the new folder `folder`.
    """
    model, jobs, aliases = model_store.load_model(spark, model_dir)
    upsert_jobs(jobs, edits).withColumns(job_texts()).write.parquet(folder)
    current = spark.read.parquet(folder)
    scored = scoring.component_scores(model, current.select(*JOB_COLUMNS), aliases, places=scoring.first_places(k, DEFAULT_WEIGHTS))
    top = ranking.top_k(scoring.hybrid_scores(scored.components, DEFAULT_WEIGHTS), ["job_id"], "final_score", k)
    return top.join(current.select("job_id", "edit_id").distinct(), "job_id").select(
        "job_id", "edit_id", F.col("rank").cast("int"), "candidate_id", "final_score")


def rank_current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a model, apply all job-form edits to its job table, and rank every current job."""
    folder = run_folder(spark, "current-jobs")
    model_dir = model_store.save_model(fit_model(inputs.candidates(spark, data_dir)), inputs.jobs(spark, data_dir),
                                       inputs.aliases(spark, data_dir), os.path.join(folder, "model"))
    return rank_edited_jobs(spark, model_dir, inputs.table(spark, data_dir, "job_edits"), os.path.join(folder, "jobs"))


def jobs_for_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five current jobs that suit each candidate best, and the required skills that the candidate lacks for each."""
    current = cut_lineage(upsert_jobs(inputs.jobs(spark, data_dir), inputs.table(spark, data_dir, "job_edits")).select(*JOB_COLUMNS))
    return best_jobs(fit_to_score(inputs.candidates(spark, data_dir)), current, inputs.aliases(spark, data_dir))


def place_newcomers(spark: SparkSession, model_dir: str, newcomers: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Jobs for which newcomers would be among the top k of a stored model's candidates, which is not refitted.

    `newcomers` are rows of the cleaned candidate table.  A newcomer's place is 1 plus the number of the model's
    candidates with a higher score for the job; newcomers don't compete with each other.
    """
    model, jobs, aliases = model_store.load_model(spark, model_dir)
    first = scoring.component_scores(model, jobs, aliases, places=scoring.first_places(k, DEFAULT_WEIGHTS))
    ranked = scoring.hybrid_scores(first.components, DEFAULT_WEIGHTS)
    listed = ranking.top_k(ranked, ["job_id"], "final_score", k).groupBy("job_id").agg(
        F.collect_list(rank_key(F.col("final_score"))).alias("listed"))
    scores = scoring.component_scores(model, jobs, aliases, newcomer_model(model, newcomers)).components
    place = 1 + F.size(F.filter(F.coalesce("listed", F.array()), lambda s: s > rank_key(F.col("final_score"))))
    return scoring.hybrid_scores(scores, DEFAULT_WEIGHTS).join(broadcast_if_small(listed), "job_id", "left").select(
        "job_id", "candidate_id", place.alias("place"), "final_score").where(F.col("place") <= k)


def place_new_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a model of the applicants, then place the accepted rows of the intake batch on the jobs' top fives."""
    applicants, folder = inputs.applicants(spark, data_dir), run_folder(spark, "model")
    model_store.save_model(fit_model(clean_candidates(applicants)), inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir), folder)
    newcomers = cut_lineage(intake.accepted_candidates(inputs.table(spark, data_dir, "intake_rows"), applicants))
    placed = place_newcomers(spark, folder, newcomers.drop("submitted_at", *intake.ROW_KEY))
    return placed.join(newcomers.select("candidate_id", *intake.ROW_KEY), "candidate_id").select("job_id", *intake.ROW_KEY, "place", "final_score")


def shortlist_people(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top k persons of every job: repeat applications count as one person, judged by the latest one.

    Earlier applications take no part in fitting either.
    """
    applicants = inputs.applicants(spark, data_dir)
    latest = cut_lineage(group_people(applicants).where("is_latest"))
    pool = cut_lineage(clean_candidates(applicants.join(latest, "candidate_id", "left_semi")))
    scored = scoring.component_scores(fit_to_score(pool), inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir),
                                      places=scoring.first_places(k, DEFAULT_WEIGHTS))
    top = ranking.top_k(scoring.hybrid_scores(scored.components, DEFAULT_WEIGHTS), ["job_id"], "final_score", k)
    return top.join(latest, "candidate_id").select(
        "job_id", F.col("rank").cast("int"), "person_id", "candidate_id", "applications", "final_score")


@dataclass
class TrainRun:
    folder: str
    model: Model
    shortlists: DataFrame


def train(spark: SparkSession, data_dir: str, folder: str | None = None, k: int = DEFAULT_TOP_K,
          as_of: _dt.date = DEFAULT_AS_OF) -> TrainRun:
    """Clean, fit, store, evaluate and rank; every step's table is written under `folder`."""
    folder = folder or run_folder(spark, "train")
    cleaned = clean_candidates(inputs.applicants(spark, data_dir), as_of)
    cleaned.write.parquet(os.path.join(folder, "cleaned_candidates"))
    cands = spark.read.parquet(os.path.join(folder, "cleaned_candidates"))
    jobs = inputs.jobs(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    model = fit_to_score(cands)
    model_dir = model_store.save_model(model, jobs, aliases, os.path.join(folder, "model"))
    model, jobs, aliases = model_store.load_model(spark, model_dir)
    reports = os.path.join(folder, "reports")
    insights.pool_stats(model.candidates).write.parquet(os.path.join(reports, "pool_stats"))
    model_summary_frame(model, jobs.count()).write.parquet(os.path.join(reports, "model_summary"))
    insights.skill_coverage(model.candidates, jobs).write.parquet(os.path.join(reports, "skill_coverage"))
    ranked = ranked_rows(model, jobs, aliases, k)
    ranked.write.parquet(os.path.join(folder, "shortlists"))
    shortlists = spark.read.parquet(os.path.join(folder, "shortlists"))
    gaps = shortlisted_gaps(shortlists, model.candidates, jobs, aliases)
    gaps.write.parquet(os.path.join(reports, "skill_gaps"))
    return TrainRun(folder, model, shortlists)


def shortlisted_gaps(shortlists: DataFrame, candidates: DataFrame, jobs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Skill gaps of every shortlisted candidate for its job."""
    asked = shortlists.select("job_id", "rank", "candidate_id")
    return insights.gaps_for_pairs(candidates, jobs, aliases, asked)


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch run; returns the top 5 of every job with cut labels and percentages."""
    run = train(spark, data_dir)
    return run.shortlists.select(*RESULT_COLUMNS)


def load_and_recommend(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Rank every job from a stored model only (no refit).

    Without `model_dir`, a model is first trained and stored in a new run
    folder, then read back and ranked from the stored tables.
    """
    if model_dir is None:
        model_dir = train(spark, data_dir).folder + "/model"
    model, jobs, aliases = model_store.load_model(spark, model_dir)
    ranked = ranked_rows(model, jobs, aliases)
    return ranked.select("job_id", "rank", "candidate_id", "final_score")


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model; returns the stored tables and their row counts."""
    folder = run_folder(spark, "model")
    model = fit_model(inputs.candidates(spark, data_dir))
    model_store.save_model(model, inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir), folder)
    return model_store.stored_table_sizes(spark, folder)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a model, restore it, and report the restored tables and row counts."""
    folder = run_folder(spark, "model")
    model_store.save_model(fit_model(inputs.candidates(spark, data_dir)), inputs.jobs(spark, data_dir),
                           inputs.aliases(spark, data_dir), folder)
    model, jobs, aliases = model_store.load_model(spark, folder)
    rows = [
        ("candidates", model.candidates.count()), ("skills_vocabulary", model.skills.vocabulary.count()),
        ("content_vocabulary", model.content.vocabulary.count()), ("skill_factors", model.latent.skill_factors.count()),
        ("jobs", jobs.count()), ("aliases", aliases.count()),
    ]
    return spark.createDataFrame(rows, "table string, rows bigint")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, training time, pool and vocabulary sizes, rank and explained variance."""
    model = fit_to_score(inputs.candidates(spark, data_dir))
    return model_summary_frame(model, inputs.jobs(spark, data_dir).count())


def import_batch(spark: SparkSession, applicants: DataFrame, intake_rows: DataFrame, folder: str,
                 as_of: _dt.date = DEFAULT_AS_OF) -> ImportRun:
    """Store the applicants as a new pool below `folder` and add a batch of intake rows to it."""
    create_pool(applicants, folder, as_of)
    return add_to_pool(spark, intake_rows, folder, as_of)


def refit_after_import(run: ImportRun, jobs: DataFrame, aliases: DataFrame, folder: str) -> Model:
    """Refit every model once on the grown pool and store it."""
    model = fit_to_score(run.pool.drop("submitted_at", *intake.ROW_KEY))
    model_store.save_model(model, jobs, aliases, os.path.join(folder, "model"))
    return model_store.load_model(run.pool.sparkSession, os.path.join(folder, "model"))[0]


def import_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the intake batch: append accepted rows, quarantine failed ones,
    refit the models once, and report accepted and failed rows per upload."""
    folder = run_folder(spark, "import")
    run = import_batch(spark, inputs.applicants(spark, data_dir), inputs.table(spark, data_dir, "intake_rows"), folder)
    refit_after_import(run, inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir), folder)
    return run.counts


def import_upload_files(spark: SparkSession, data_dir: str, uploads: str) -> DataFrame:
    """Import the CSV files below `uploads` into a new pool of the applicants; accepted and failed rows of every file."""
    run = import_batch(spark, inputs.applicants(spark, data_dir), read_uploads(spark, uploads), run_folder(spark, "import-files"))
    return run.counts


def grow_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored candidate pool after all uploads; imported rows name their upload and row."""
    run = import_batch(spark, inputs.applicants(spark, data_dir), inputs.table(spark, data_dir, "intake_rows"), run_folder(spark, "pool"))
    return run.pool.select("candidate_id", *intake.ROW_KEY, *[c for c in CLEAN_COLUMNS[1:] if c not in ("birth_date", "expected_salary")])


def update_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the applicants as a pool and update the profiles for which the intake batch has newer values."""
    folder = run_folder(spark, "pool")
    create_pool(inputs.applicants(spark, data_dir), folder)
    return update_pool(spark, inputs.table(spark, data_dir, "intake_rows"), folder).select(
        "candidate_id", *UPDATED_COLUMNS, "skills_list", "skills_count", "experience_years", "expected_salary_normalized")


def apply_job_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the postings as a job table, apply the job-form edits to it, and tell what each one did."""
    folder = run_folder(spark, "job-table")
    job_table.create_job_table(inputs.jobs(spark, data_dir), folder)
    return job_table.apply_edits(spark, inputs.table(spark, data_dir, "job_edits"), folder)


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit both vocabularies and the latent model on the pool grown by the intake batch;
    returns the refreshed model's summary."""
    folder = run_folder(spark, "refresh")
    run = import_batch(spark, inputs.applicants(spark, data_dir), inputs.table(spark, data_dir, "intake_rows"), folder)
    jobs = inputs.jobs(spark, data_dir)
    model = refit_after_import(run, jobs, inputs.aliases(spark, data_dir), folder)
    return model_summary_frame(model, jobs.count())


def import_and_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the intake batch, refit once on the grown pool, and rank every job afresh."""
    folder = run_folder(spark, "import-rerank")
    run = import_batch(spark, inputs.applicants(spark, data_dir), inputs.table(spark, data_dir, "intake_rows"), folder)
    jobs = inputs.jobs(spark, data_dir)
    aliases = inputs.aliases(spark, data_dir)
    model = refit_after_import(run, jobs, aliases, folder)
    return ranked_rows(model, jobs, aliases).select(*RESULT_COLUMNS)


def refresh_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shortlists of today's requests, import the intake batch, apply the job-form edits, refit, and answer the stored requests again."""
    folder = run_folder(spark, "refresh-shortlists")
    merge_shortlists(spark, data_dir, os.path.join(folder, "earlier"))
    run = import_batch(spark, inputs.applicants(spark, data_dir), inputs.table(spark, data_dir, "intake_rows"), folder)
    aliases = inputs.aliases(spark, data_dir)
    jobs = cut_lineage(upsert_jobs(inputs.jobs(spark, data_dir), inputs.table(spark, data_dir, "job_edits")).select(*JOB_COLUMNS))
    model = refit_after_import(run, jobs, aliases, folder)
    requests = spark.read.parquet(os.path.join(folder, "earlier", "requests"))
    asked = jobs.join(requests.select("job_id"), "job_id", "left_semi")
    renewed = renew_shortlists(scoring.component_scores(model, asked, aliases, places=req.asked_places(requests)), model.candidates,
                               os.path.join(folder, "earlier"), os.path.join(folder, "renewed"))
    return renewed.select("job_id", "request_id", "rank", "candidate_id", "previous_rank", "final_score")


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Model]:
    model = fit_to_score(inputs.candidates(spark, data_dir))
    jobs = inputs.jobs(spark, data_dir)
    valid = req.latest_valid_requests(req.check_requests(inputs.table(spark, data_dir, "shortlist_requests"), jobs))
    scored = scoring.component_scores(model, jobs, inputs.aliases(spark, data_dir), places=req.asked_places(valid))
    return cut_lineage(req.dressed_answers(scored, model.profiles, valid)), model


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shortlist history as CSV (twelve columns) and JSON Lines; return the CSV frame."""
    history, _ = _history(spark, data_dir)
    return exports.export_recommendations(history, run_folder(spark, "export"))


def export_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned candidate table as CSV and JSON Lines; return the exported frame."""
    return exports.export_candidates(inputs.candidates(spark, data_dir), run_folder(spark, "export"))


def shortlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per shortlisted job: requirements, a block per candidate, summary figures."""
    from talentrank.operators.reports import shortlist_reports

    history, model = _history(spark, data_dir)
    return shortlist_reports(history, inputs.jobs(spark, data_dir), model.profiles)
