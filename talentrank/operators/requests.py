"""Shortlist requests: validation, answers under per-request weights, and the
shortlist history that keeps each job's latest valid shortlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.operators import ranking, scoring
from talentrank.operators.leaders import Places
from talentrank.plans.sizing import broadcast_if_small

WEIGHT_COLUMNS = ("w_skills", "w_content", "w_collaborative", "w_feature")
MIN_TOP_K, MAX_TOP_K = 1, 10
WEIGHT_TOLERANCE = 0.01


def check_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Requests with `valid` and the first reason a request is refused.

    Reasons: unknown_job (no job with exactly this id), bad_top_k (outside
    1..10 or null), missing_weight, bad_weight_sum (not within 0.01 of 1).
    """
    known = jobs.select("job_id", F.lit(True).alias("_known")).distinct()
    w = [F.col(c) for c in WEIGHT_COLUMNS]
    total = w[0] + w[1] + w[2] + w[3]
    reason = (
        F.when(F.col("_known").isNull(), "unknown_job")
        .when(F.col("top_k").isNull() | ~F.col("top_k").between(MIN_TOP_K, MAX_TOP_K), "bad_top_k")
        .when(F.greatest(*[c.isNull() for c in w]), "missing_weight")
        .when(F.abs(total - F.lit(1.0)) > F.lit(WEIGHT_TOLERANCE), "bad_weight_sum")
    )
    checked = requests.join(F.broadcast(known), "job_id", "left").withColumn("reject_reason", reason)
    return checked.withColumn("valid", F.col("reject_reason").isNull()).drop("_known")


def refused_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """request_id, job_id and reason of every refused request."""
    return check_requests(requests, jobs).where(~F.col("valid")).select(
        "request_id", "job_id", F.col("reject_reason").alias("reason")
    )


def asked_places(valid: DataFrame) -> Places:
    """The places that valid requests can ask for, by their own weights; only the different weights of each job are read."""
    found = valid.select("job_id", *WEIGHT_COLUMNS).distinct().toPandas()
    return Places(MAX_TOP_K, {job_id: own[list(WEIGHT_COLUMNS)].to_numpy() for job_id, own in found.groupby("job_id")})


def answer_requests(components: DataFrame, valid: DataFrame) -> DataFrame:
    """Ranked answers of valid requests: (request_id, job_id, rank, candidate_id, final_score, components).

    Requests that share a job and weight set are answered once, with the
    largest size asked, and each takes its own prefix (a top k is a prefix of
    the top k + 1).  Candidates stream past the broadcast weight sets, and
    each partition keeps only its local top 10 per set before the shuffle.
    """
    key = ["job_id", *WEIGHT_COLUMNS]
    combos = broadcast_if_small(valid.groupBy(*key).agg(F.max("top_k").alias("max_k")), 200_000)
    scored = components.join(combos, "job_id").withColumn("final_score", scoring.weighted_score())
    top = ranking.top_k(scored, key, "final_score", MAX_TOP_K)
    top = top.where(F.col("rank") <= F.col("max_k"))
    asked = valid.select("request_id", "top_k", *key)
    return asked.join(top, key).where(F.col("rank") <= F.col("top_k")).select(
        "request_id", "job_id", F.col("rank").cast("int").alias("rank"), "candidate_id", "final_score",
        *scoring.COMPONENTS, "cos_skills", "cos_content",
    )


def latest_valid_requests(checked: DataFrame) -> DataFrame:
    """Each job's latest valid request (requested_at, ties to the larger request_id)."""
    valid = checked.where(F.col("valid"))
    payload = [c for c in valid.columns if c != "job_id"]
    return (
        valid.groupBy("job_id")
        .agg(F.max_by(F.struct(*payload), F.struct("requested_at", "request_id")).alias("r"))
        .select("job_id", "r.*")
    )


HISTORY_COLUMNS = (
    "job_id", "request_id", "rank", "candidate_id", "name", "email", "phone", "education", "experience_years",
    "expected_salary", "matched_required_skills", "matched_preferred_skills", "skills_match_score",
    "content_similarity_score", "collaborative_score", "feature_score", "final_score",
)


def dressed_answers(scored: scoring.Scored, candidates: DataFrame, valid: DataFrame) -> DataFrame:
    """Ranked answers of valid requests with the columns of the history."""
    answers = answer_requests(scored.components, valid)
    return scoring.dress(answers, candidates, scored).select(*HISTORY_COLUMNS)
