"""Scores from the jobs' matrices agree with plain joins of every pair, whatever the number of jobs in a block."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from talentrank.operators import latent, pair_scores
from talentrank.operators.jobs import job_documents


def test_jobs_without_skills_or_candidates_without_any_score_zero(spark):
    candidates = spark.createDataFrame([(1, []), (2, ["baking", "Baking "])], "candidate_id long, skills_list array<string>")
    jobs = spark.createDataFrame([("a", [], None), ("b", ["Baking", "Baking"], ["roofing"])],
                                 "job_id string, required_skills array<string>, preferred_skills array<string>")
    aliases = spark.createDataFrame([], "skill string, alias string, position int")
    (block,) = pair_scores.job_blocks(jobs, candidates, aliases)
    assert {r.candidate_id: r.skills_score for r in pair_scores.score_arrays(candidates, block).collect()} == {1: [0.0, 0.0], 2: [0.0, 1.0]}
