"""Component scores of every (job, candidate) pair and their weighted blend.

A pair reads its skills, text and latent scores from its candidate's arrays (see
pair_scores) by the job's number, and grades experience, education and salary in
place.  So candidates stream past the broadcast job table, and the N x J pair
table itself is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.config import Weights
from talentrank.functions.numbers import percent_1dp
from talentrank.operators import features, matching
from talentrank.operators.leaders import CONTENT_FLOOR, Places, leaders
from talentrank.operators.pair_scores import ARRAYS, job_blocks, job_score, score_arrays
from talentrank.plans.sizing import broadcast_if_small
from talentrank.session import cut_lineage

COMPONENTS = ("skills_score", "content_score", "collaborative_score", "feature_score")
FIT_COLUMNS = ("experience_years", "education", "expected_salary_normalized")
RANGE_COLUMNS = ("min_experience", "max_experience", "preferred_education", "salary_min", "salary_max")

MAX_FILTER_IDS = 2_000


@dataclass
class Scored:
    """Component scores of pairs, with the jobs and aliases that they were matched by."""

    components: DataFrame
    jobs: DataFrame
    aliases: DataFrame


def content_score(cos_skills: Column, cos_content: Column) -> Column:
    return F.greatest(F.lit(CONTENT_FLOOR), F.lit(0.7) * cos_skills + F.lit(0.3) * cos_content)


def first_places(k: int, weights: Weights) -> Places:
    """The first k places of every job by the same weights."""
    w = weights.check()
    return Places(k, np.array([[w.skills, w.content, w.collaborative, w.feature]]))


def component_scores(model, jobs: DataFrame, aliases: DataFrame, newcomers=None, places: Places | None = None) -> Scored:
    """skills, content (with both cosines), collaborative and feature score of every pair.

    With `places`, pairs that cannot take one of them are left out, so that only few are ranked.

    With `newcomers` (see plans.model.newcomer_model) their candidates are scored instead of the model's own, by its
    vocabularies, its skill factors and its own candidates' largest affinity for each job.
    """
    scored_by = newcomers or model
    content = content_score(F.col("cos_skills"), F.col("cos_content"))
    parts = []
    for block in job_blocks(jobs, scored_by.candidates, aliases, model):
        offers = jobs.select("job_id", *RANGE_COLUMNS).join(F.broadcast(block.jobs), "job_id")
        if places is None:
            pairs = score_arrays(scored_by.candidates, block, scored_by, FIT_COLUMNS).crossJoin(F.broadcast(offers))
            own = [job_score(name).alias(name) for name in ARRAYS]
        else:
            pairs = score_arrays(scored_by.candidates, block, scored_by, FIT_COLUMNS, leaders(offers, places)).join(F.broadcast(offers), "job_ix")
            own = ARRAYS
        scored = pairs.select("job_id", "candidate_id", *own, features.feature_columns()[3])
        parts.append(scored.select("job_id", "candidate_id", "skills_score", "cos_skills", "cos_content", content.alias("content_score"),
                                   "collaborative_score", "feature_score"))
    return Scored(reduce(DataFrame.unionByName, parts), jobs, aliases)


def blend(weights: Weights, skills: Column, content: Column, collaborative: Column, feature: Column) -> Column:
    w = weights.check()
    return F.lit(w.skills) * skills + F.lit(w.content) * content + F.lit(w.collaborative) * collaborative + F.lit(w.feature) * feature


def final_score(weights: Weights) -> Column:
    return blend(weights, *[F.col(name) for name in COMPONENTS])


def weighted_score() -> F.Column:
    """Final score with per-row weights w_skills, w_content, w_collaborative, w_feature."""
    return (
        F.col("w_skills") * F.col("skills_score") + F.col("w_content") * F.col("content_score")
        + F.col("w_collaborative") * F.col("collaborative_score") + F.col("w_feature") * F.col("feature_score")
    )


def hybrid_scores(components: DataFrame, weights: Weights) -> DataFrame:
    return components.select(
        "job_id", "candidate_id", *COMPONENTS[:1], "content_score", "collaborative_score", "feature_score",
        final_score(weights).alias("final_score"),
    )


def only_listed(candidates: DataFrame, ids: DataFrame) -> DataFrame:
    """The candidates with these ids.  A few ids become a filter, which acts before the candidates are cleaned; a join would act after it."""
    few = [r.candidate_id for r in ids.limit(MAX_FILTER_IDS + 1).collect()]
    if len(few) <= MAX_FILTER_IDS:
        return candidates.where(F.col("candidate_id").isin(few))
    return candidates.join(broadcast_if_small(ids), "candidate_id", "left_semi")


def dress(ranked: DataFrame, candidates: DataFrame, scored: Scored) -> DataFrame:
    """Profile fields, cut matched labels and one-decimal percentages for ranked rows.

    Only the short ranked list is dressed: it and its candidates are stored
    first, so that the ranking and the table behind them are read once, and
    skills are matched again, with their labels, for its candidates alone.
    """
    ranked = cut_lineage(ranked)
    keys = ranked.select("job_id", "candidate_id").distinct()
    listed = cut_lineage(only_listed(candidates, ranked.select("candidate_id").distinct()))
    matches = matching.skills_scores(matching.match_skills(listed, scored.jobs, scored.aliases), scored.jobs)
    profile = listed.select(
        "candidate_id", F.col("full_name").alias("name"), "email", "phone", "desired_position", "education", "major",
        "experience_years", F.col("expected_salary_normalized").alias("expected_salary"),
        F.col("status").alias("current_status"), "address", "skills", "skills_list", "skills_count",
    )
    labels = matches.join(keys, ["job_id", "candidate_id"]).select(
        "job_id", "candidate_id", "matched_required", "matched_preferred"
    )
    cut = lambda c: F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), lambda l: F.substring_index(l, " (", 1))
    out = ranked.join(profile, "candidate_id", "left").join(labels, ["job_id", "candidate_id"], "left")
    return out.select(
        *[c for c in ranked.columns if c not in COMPONENTS and c not in ("final_score", "cos_skills", "cos_content")],
        "name", "email", "phone", "desired_position", "education", "major", "experience_years", "expected_salary",
        "current_status", "address", "skills", "skills_list", "skills_count",
        cut("matched_required").alias("matched_required_skills"),
        cut("matched_preferred").alias("matched_preferred_skills"),
        percent_1dp(F.col("skills_score")).alias("skills_match_score"),
        percent_1dp(F.col("content_score")).alias("content_similarity_score"),
        percent_1dp(F.col("collaborative_score")).alias("collaborative_score"),
        percent_1dp(F.col("feature_score")).alias("feature_score"),
        percent_1dp(F.col("final_score")).alias("final_score"),
    )
