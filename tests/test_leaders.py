"""Pairs that are left out before the ranking could not have taken a place, whatever the weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from talentrank.operators import features, scoring
from talentrank.operators import requests as req
from talentrank.operators.leaders import Contest, Places
from talentrank.plans import inputs
from talentrank.plans.model import fit_model


def test_contest_keeps_the_first_of_all_batches_and_their_ties():
    scores, weights = np.random.default_rng(1).random((3_000, 4)).round(2), np.array([[0.4, 0.25, 0.2, 0.15], [0, 0, 0, 1.0], [1.5, -0.5, 0, 0]])
    contest = Contest(weights, 7)
    kept = np.concatenate([contest.pick(part) for part in np.array_split(scores, 30)])
    total = scores @ weights.T
    assert all(kept[total[:, w] >= np.sort(total[:, w])[-7]].all() for w in range(3))
    assert kept.sum() < 600


def test_feature_scores_of_a_batch_equal_those_of_its_pairs(spark):
    own = spark.createDataFrame([(i, y, e, s) for i, (y, e, s) in enumerate(
        [(0, "Bachelor (S1)", 0), (3, "MASTER", 5), (40, None, 10), (None, "SMA", None), (7, "s2", 10**9)])],
        "candidate_id int, experience_years int, education string, expected_salary_normalized long")
    jobs = spark.createDataFrame([("a", 0, 2, 5, "master", 4, 8), ("b", 1, None, None, None, None, None), ("c", 2, 5, 3, "S1", 9, 3)],
                                 "job_id string, job_ix int, min_experience int, max_experience int, preferred_education string, salary_min long, salary_max long")
    want = own.crossJoin(jobs).where("not (job_id = 'c' and expected_salary_normalized <=> 0)").select("candidate_id", "job_ix", features.feature_columns()[3])
    got = features.feature_scores(own.withColumn("education_lower", F.lower("education")).toPandas(), jobs.select(*features.range_columns()).toPandas())
    rows = want.collect()
    assert len(rows) == 14 and all(abs(got[r.candidate_id, r.job_ix] - r.feature_score) < 1e-12 for r in rows)


def test_requests_are_answered_as_from_all_pairs(spark, small_dir):
    model, jobs, aliases = fit_model(inputs.candidates(spark, small_dir)), inputs.jobs(spark, small_dir), inputs.aliases(spark, small_dir)
    checked = req.check_requests(inputs.table(spark, small_dir, "shortlist_requests"), jobs)
    valid = checked.where("valid")
    pairs = scoring.component_scores(model, jobs, aliases).components
    few = scoring.component_scores(model, jobs, aliases, places=req.asked_places(valid)).components
    assert 0 < few.count() < pairs.count() / 3
    got, want = (sorted(map(tuple, req.answer_requests(df, valid).select("request_id", "rank", "candidate_id", F.round("final_score", 9)).collect()))
                 for df in (few, pairs))
    assert got and got == want
    assert Places(5, {}).of_job("none").shape == (0, 4)
