"""Which pairs can be among the first places of their job.

A task compares the scores of its candidates before they become rows.  It lets a pair through unless enough others of
its own have a higher score, so few pairs are left to be ranked, and the final ranking among them is that of all pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.operators import features
from talentrank.operators.pair_scores import Pick

# Scores are ranked after rounding to 9 decimals; pairs this close to the last place stay in.
MARGIN = 4e-9
CONTENT_FLOOR = 0.01


@dataclass(frozen=True)
class Places:
    """The first `k` places of each job, by every row of `weights` (for skills, content, collaborative and feature score).

    With a mapping each job has rows of its own, and a job without any has no places.
    """

    k: int
    weights: np.ndarray | Mapping[str, np.ndarray]

    def of_job(self, job_id: str) -> np.ndarray:
        own = self.weights.get(job_id, ()) if isinstance(self.weights, Mapping) else self.weights
        return np.array(own, float).reshape(-1, 4)


class Contest:
    """The k best scores that a task has seen for a job, by each of its weights."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights.T, k
        self.best = np.full((k, len(weights)), -np.inf)

    def pick(self, scores: np.ndarray) -> np.ndarray:
        """Which of these candidates (rows of four scores) can be among the first k."""
        total = scores @ self.weights
        total[np.isnan(total)] = -np.inf
        near = np.flatnonzero((total >= self.best[0] - MARGIN).any(1))
        if len(near):
            self.best = np.partition(np.vstack([self.best, total[near]]), -self.k, axis=0)[-self.k:]
            near = near[(total[near] >= self.best[0] - MARGIN).any(1)]
        out = np.zeros(len(scores), bool)
        out[near] = True
        return out


def leaders(offers: DataFrame, places: Places) -> Pick:
    """Picks the pairs that can take one of the places; `offers` has the jobs' ranges and numbers (job_ix).

    The batches need the candidates' experience_years, education and expected_salary_normalized.
    """
    jobs = offers.select("job_id", "job_ix", *features.range_columns()).toPandas()
    weights = [places.of_job(job_id) for job_id in jobs["job_id"]]

    def start():
        contests = [Contest(own, places.k) for own in weights]

        def pick(batch: pd.DataFrame, scores: dict[str, np.ndarray]) -> np.ndarray:
            fit, skills = features.feature_scores(batch, jobs), scores["skills_score"]
            none = np.zeros_like(skills)
            content = np.maximum(CONTENT_FLOOR, 0.7 * scores.get("cos_skills", none) + 0.3 * scores.get("cos_content", none))
            parts = np.stack([skills, content, scores.get("collaborative_score", none)], axis=2)
            out = np.zeros(skills.shape, bool)
            for at, (job, contest) in enumerate(zip(jobs["job_ix"], contests, strict=True)):
                out[:, job] |= contest.pick(np.column_stack([parts[:, job], fit[:, at]]))
            return out

        return pick

    return start
