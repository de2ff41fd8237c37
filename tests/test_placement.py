"""Best jobs per candidate, places of newcomers and shortlists of persons, against all scored pairs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from talentrank.config import DEFAULT_WEIGHTS
from talentrank.operators import scoring
from talentrank.operators.insights import gaps_for_pairs
from talentrank.plans import inputs, model_jobs, pipeline
from talentrank.plans.model import fit_model


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    """The fitted model, the jobs, the aliases and {(job, candidate): score} of all pairs."""
    model, jobs, aliases = fit_model(inputs.candidates(spark, small_dir)), inputs.jobs(spark, small_dir), inputs.aliases(spark, small_dir)
    pairs = scoring.hybrid_scores(scoring.component_scores(model, jobs, aliases).components, DEFAULT_WEIGHTS)
    return model, jobs, aliases, {(r.job_id, r.candidate_id): r.final_score for r in pairs.select("job_id", "candidate_id", "final_score").collect()}


def test_older_applications_change_no_shortlist_of_persons(spark, small_dir, scratch_dir):
    applicants = inputs.table(spark, small_dir, "applicants")
    # Made up for the test: everybody has an address of its own, and every third person applied before, as somebody unskilled.
    single = applicants.withColumns({"email": F.concat("candidate_id", F.lit("@x.org")), "whatsapp": F.lit(None).cast("string")})
    older = single.where("candidate_id % 3 = 0").withColumns({
        "candidate_id": F.col("candidate_id") + 10_000_000, "skills": F.lit("Knitting"), "submitted_at": F.lit(dt.datetime(1999, 1, 1))})
    for name, rows in (("once", single), ("repeated", single.unionByName(older))):
        rows.write.parquet(f"{scratch_dir}/{name}/applicants.parquet")
        for table in ("job_postings", "skill_aliases"):
            os.symlink(f"{small_dir}/{table}.parquet", f"{scratch_dir}/{name}/{table}.parquet")
    ranks = lambda df: {(r.job_id, r["rank"]): (r.candidate_id, round(r.final_score, 9)) for r in df.collect()}
    repeated = pipeline.shortlist_people(spark, f"{scratch_dir}/repeated")
    assert ranks(repeated) == ranks(model_jobs.recommend(spark, f"{scratch_dir}/once"))
    assert all(r.person_id == r.candidate_id and r.applications == 1 + (r.candidate_id % 3 == 0) for r in repeated.collect())
