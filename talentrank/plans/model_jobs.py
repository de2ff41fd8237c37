"""Jobs that fit or use the text and latent models and rank candidates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentrank.config import DEFAULT_TOP_K, DEFAULT_WEIGHTS, SKILLS_FIELD, Weights, content_field
from talentrank.operators import assignment, latent, ranking, scoring, similar, suggestions
from talentrank.operators.jobs import job_documents
from talentrank.operators import text_model as tm
from talentrank.operators.pair_scores import job_blocks, job_score, score_arrays
from talentrank.operators.text_model import document_terms
from talentrank.plans import inputs
from talentrank.plans.model import Model, fit_text, fit_text_fields, fit_to_score
from talentrank.session import cut_lineage, stored


def _docs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The texts of all candidates, made where they are read, and their number."""
    cands = inputs.candidates(spark, data_dir).select("candidate_id", "skills_list", "skills_cleaned", "combined_text")
    return cands, inputs.table(spark, data_dir, "applicants").count()


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """1- to 3-word term counts of every candidate's skills document."""
    return document_terms(inputs.candidates(spark, data_dir), "candidate_id", "skills_cleaned", SKILLS_FIELD).select(
        "candidate_id", "term", F.col("count").cast("bigint")
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the skills field: pruned, capped at 3,000 terms, with idf."""
    docs, n = _docs(spark, data_dir)
    return stored(tm.fit_vocabulary(docs, "skills_cleaned", n, SKILLS_FIELD), "skills-vocabulary")


def content_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the content field: stop words removed, 1-2 words, 5,000 terms."""
    docs, n = _docs(spark, data_dir)
    params = content_field()
    return stored(tm.fit_vocabulary(docs, "combined_text", n, params), "content-vocabulary")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of each candidate's skills document."""
    docs, n = _docs(spark, data_dir)
    return fit_text(stored(docs.select("candidate_id", "skills_cleaned"), "documents"), "skills_cleaned", n, SKILLS_FIELD).vectors


def job_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's skills query weighted under the candidates' skills vocabulary."""
    docs, n = _docs(spark, data_dir)
    vocab = tm.fit_vocabulary(docs, "skills_cleaned", n, SKILLS_FIELD)
    jd = job_documents(inputs.jobs(spark, data_dir))
    return tm.tfidf_vectors(jd, "job_id", "processed_skills_text", vocab, SKILLS_FIELD)


def _cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, n = _docs(spark, data_dir)
    docs = stored(docs, "documents")
    fields, jobs = fit_text_fields(docs, n), inputs.jobs(spark, data_dir)
    # Pairs expand in place against the broadcast jobs and read their candidate's arrays, so they never shuffle.
    parts = [score_arrays(docs, block, fields).crossJoin(F.broadcast(block.jobs)).select(
        "job_id", "candidate_id", job_score("cos_skills").alias("cos_skills"), job_score("cos_content").alias("cos_content"))
        for block in job_blocks(jobs, docs, inputs.aliases(spark, data_dir), fields)]
    return reduce(DataFrame.unionByName, parts)


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills-field and content-field cosine of every job with every candidate."""
    return _cosines(spark, data_dir)


def content_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """max(0.01, 0.7 x cos_skills + 0.3 x cos_content) for every pair."""
    c = _cosines(spark, data_dir)
    return c.select(
        "job_id", "candidate_id",
        F.greatest(F.lit(scoring.CONTENT_FLOOR), F.lit(0.7) * F.col("cos_skills") + F.lit(0.3) * F.col("cos_content")).alias("content_score"),
    )


def similar_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten other candidates most like each looked-up one, by skills and profile text."""
    cands = inputs.candidates(spark, data_dir).select("candidate_id", "full_name", "email", "skills_cleaned", "combined_text").persist()
    n = cands.count()
    fields = fit_text_fields(cands, n)
    vectors = similar.blended_vectors(cut_lineage(fields.skills.vectors), cut_lineage(fields.content.vectors))
    return similar.similar_candidates(cands, vectors, inputs.table(spark, data_dir, "profile_lookups"))


def _latent(spark: SparkSession, data_dir: str):
    cands = inputs.candidates(spark, data_dir).select("candidate_id", "skills_list").persist()
    n = cands.count()
    inter = latent.skill_interactions(cands).persist()
    return inter, n


def skill_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate-by-skill pairs of the latent skill model."""
    cands = inputs.candidates(spark, data_dir).select("candidate_id", "skills_list")
    return latent.skill_interactions(cands)


def skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates holding each dictionary skill and their share of the pool."""
    inter, n = _latent(spark, data_dir)
    return latent.skill_frequency(inter, n)


def approx_skill_reach(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct candidates per dictionary skill (HyperLogLog++ sketch).

    Each skill's estimate is merged from per-partition sketches, so a skill
    held by a third of the pool costs a fixed-size sketch per partition.
    """
    cands = inputs.candidates(spark, data_dir).select("candidate_id", "skills_list")
    inter = latent.skill_interactions(cands)
    return inter.groupBy("skill").agg(
        F.approx_count_distinct("candidate_id", rsd=relative_error).cast("bigint").alias("estimate")
    )


def skill_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k largest singular values of the candidate-by-skill matrix; its skill and candidate factors are stored."""
    inter, n = _latent(spark, data_dir)
    model = latent.fit_skill_model(inter, n)
    stored(model.skill_factors, "skill-factors")
    stored(model.candidate_factors, "candidate-factors")
    rows = [(j + 1, float(s)) for j, s in enumerate(model.singular_values)]
    return spark.createDataFrame(rows, "component int, singular_value double")


def predicted_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstructed affinity A V V^T of each candidate to each of its own skills."""
    inter, n = _latent(spark, data_dir)
    return latent.predicted_affinity(inter, latent.fit_skill_model(inter, n))


def suggest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five skills that every candidate lacks and the latent model predicts most strongly."""
    inter, n = _latent(spark, data_dir)
    return suggestions.suggest_skills(inter, latent.fit_skill_model(inter, n))


def evaluate_skill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the latent model suggests a skill that was hidden from it, beside suggesting popular skills."""
    cands = inputs.candidates(spark, data_dir).select("candidate_id", "skills_list").persist()
    return suggestions.evaluate_skill_model(cands, cands.count())


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the skill matrix's variance kept by the latent factors."""
    inter, n = _latent(spark, data_dir)
    model = latent.fit_skill_model(inter, n)
    return latent.explained_variance(model, latent.skill_frequency(inter, n))


def fitted(spark: SparkSession, data_dir: str) -> Model:
    return fit_to_score(inputs.candidates(spark, data_dir))


def collaborative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent-space affinity of every candidate to every job's skills, scaled per job."""
    model = fitted(spark, data_dir)
    scored = scoring.component_scores(model, inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir))
    return scored.components.select("job_id", "candidate_id", "collaborative_score")


def hybrid_score(spark: SparkSession, data_dir: str, weights: Weights = DEFAULT_WEIGHTS, first: int | None = None) -> DataFrame:
    """Weighted blend of the four component scores for every pair, or at least for those in the `first` places of their job."""
    model = fitted(spark, data_dir)
    scored = scoring.component_scores(model, inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir),
                                      places=scoring.first_places(first, weights) if first else None)
    return scoring.hybrid_scores(scored.components, weights)


def recommend(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Top k candidates of every job by the hybrid score."""
    hybrid = hybrid_score(spark, data_dir, weights, first=k)
    return ranking.top_k(hybrid, ["job_id"], "final_score", k).select(
        "job_id", F.col("rank").cast("int"), "candidate_id", "final_score"
    )


def assign_candidates(spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_K) -> DataFrame:
    """A shortlist for every job with no candidate on two of them, best matches first."""
    n_jobs = inputs.jobs(spark, data_dir).count()
    return assignment.assign_candidates(hybrid_score(spark, data_dir, first=places * n_jobs), n_jobs, places)


def ranked_rows(model: Model, jobs: DataFrame, aliases: DataFrame, k: int = DEFAULT_TOP_K,
                weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Top k per job, dressed for display (profile, cut labels, percentages)."""
    scored = scoring.component_scores(model, jobs, aliases, places=scoring.first_places(k, weights))
    hybrid = scoring.hybrid_scores(scored.components, weights)
    top = ranking.top_k(hybrid, ["job_id"], "final_score", k).withColumn("rank", F.col("rank").cast("int"))
    return scoring.dress(top, model.profiles, scored)


def recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended candidates of every job with profile fields and percentages."""
    model = fitted(spark, data_dir)
    return ranked_rows(model, inputs.jobs(spark, data_dir), inputs.aliases(spark, data_dir))
