"""Matching tiers and a worked four-candidate example scored end to end."""

import pytest
from pyspark.sql import functions as F

from talentrank.config import DEFAULT_WEIGHTS
from talentrank.operators import cleaning, matching, ranking, scoring
from talentrank.plans.model import fit_model

JOB_SCHEMA = (
    "job_id string, title string, description string, required_skills array<string>, "
    "preferred_skills array<string>, keywords array<string>, min_experience int, max_experience int, "
    "preferred_education string, salary_min bigint, salary_max bigint"
)

# Invented trades, made up for these tests.
ALIASES = [
    ("carpentry", "woodwork", 0), ("carpentry", "joiner", 1), ("bookkeeping", "ledgers", 0), ("glazing", "window fitting", 0),
]


def aliases(spark):
    return spark.createDataFrame(ALIASES, "skill string, alias string, position int")


def job(spark, required, preferred=(), job_id="j"):
    row = (job_id, "T", "", list(required), list(preferred), [], 0, 4, "Bachelor", 1, 2)
    return spark.createDataFrame([row], JOB_SCHEMA)


def cands(spark, *skill_lists):
    rows = [(i, list(s)) for i, s in enumerate(skill_lists)]
    return spark.createDataFrame(rows, "candidate_id bigint, skills_list array<string>")


@pytest.mark.parametrize("req,cand,credit", [
    ("Plating", "plating", 1.0), ("Baking", "Bread Baking", 0.7), ("Woodturning", "Wood", 0.7),
    ("Carpentry", "Woodwork", 0.5), ("Glazing", "Window Fitting", 0.5), ("Carpentry", "Masonry", None),
])
def test_match_tiers(spark, req, cand, credit):
    got = matching.match_skills(cands(spark, [cand]), job(spark, [req]), aliases(spark)).collect()
    if credit is None:
        assert got == []
    else:
        assert [r.credit for r in got] == [credit]


def test_first_evidence_and_alias(spark):
    got = matching.match_skills(cands(spark, ["Ship Joiner", "Woodwork", "carpentry"]), job(spark, ["Carpentry"]), aliases(spark)).first()
    assert (got.tier, got.evidence, got.label) == ("exact", "carpentry", "Carpentry")
    got = matching.match_skills(cands(spark, ["Ship Joiner", "Woodwork"]), job(spark, ["Carpentry"]), aliases(spark)).first()
    assert (got.tier, got.evidence, got.alias, got.label) == ("variation", "Ship Joiner", "joiner", "Carpentry (variation)")


def test_skills_score_with_repeats(spark):
    jobs = job(spark, ["Glazing", "Glazing", "Masonry"], ["Upholstery"])
    m = matching.match_skills(cands(spark, ["glazing", "upholster"]), jobs, aliases(spark))
    s = matching.skills_scores(m, jobs).first()
    assert s.required_score == pytest.approx(2 / 3)
    assert s.preferred_score == pytest.approx(0.7)
    assert s.skills_score == pytest.approx(2 / 3 + 0.21)
    assert s.matched_required == ["Glazing", "Glazing"]
    assert s.matched_preferred == ["Upholstery (partial)"]


# Invented bakery applicants: one names the job's own skills, one shares a skill, one shares nothing, one lists none.
WORKED = [
    (0, "Baking, Plating, Hygiene", "3 years", "Bachelor (S1)", "6.000.000", "Night Baker", "Nutrition"),
    (1, "Plating, Bookkeeping", "3 years", "Bachelor (S1)", "6.000.000", "Waiter", "Tourism"),
    (2, "Welding", "3 years", "Bachelor (S1)", "6.000.000", "Welder", "Mechanics"),
    (3, None, "Fresh Graduate", "High School", "6.000.000", None, None),
]


@pytest.fixture(scope="module")
def worked(spark):
    raw = spark.createDataFrame(
        [(i, None, f"Candidate {i}", f"c{i}@example.com", None, "1995-01-01", pos, exp, edu, major, sk, sal, None, None)
         for i, sk, exp, edu, sal, pos, major in WORKED],
        "candidate_id bigint, submitted_at timestamp, full_name string, email string, whatsapp string, "
        "birth_date string, desired_position string, experience string, education string, major string, "
        "skills string, expected_salary string, address string, status string",
    )
    cands = cleaning.clean_candidates(cleaning.scan_candidates(raw))
    jobs = spark.createDataFrame([(
        "night_baker", "Night Baker", "Bakes bread and cakes before dawn", ["Baking", "Plating"], ["Hygiene"], ["bread"],
        2, 5, "Bachelor", 4_000_000, 9_000_000,
    )], JOB_SCHEMA)
    model = fit_model(cands, stop_words=frozenset())
    scored = scoring.component_scores(model, jobs, aliases(spark))
    return model, scored


def test_worked_example_scores(worked):
    _, scored = worked
    hybrid = scoring.hybrid_scores(scored.components, DEFAULT_WEIGHTS)
    joined = scored.components.join(hybrid.select("job_id", "candidate_id", "final_score"), ["job_id", "candidate_id"])
    rows = {r.candidate_id: r for r in joined.collect()}
    # All required skills plus 0.3 for all preferred ones; one of two required; none.
    assert [rows[i].skills_score for i in range(4)] == pytest.approx([1.3, 0.5, 0.0, 0.0])
    # The first skills text is the job's own query; the last two share no word with it.
    assert rows[0].cos_skills == pytest.approx(1.0) and 0 < rows[1].cos_skills < 1
    assert [rows[i].cos_skills for i in (2, 3)] == [0.0, 0.0] and rows[3].content_score == pytest.approx(0.01)
    # Scaled by the job's best candidate.
    assert max(r.collaborative_score for r in rows.values()) == pytest.approx(1.0)
    # Experience, education and salary all fit.
    assert [rows[i].feature_score for i in range(3)] == pytest.approx([1.0] * 3) and rows[3].feature_score < 1
    for r in rows.values():
        assert r.content_score == pytest.approx(max(0.01, 0.7 * r.cos_skills + 0.3 * r.cos_content))
        parts = 0.4 * r.skills_score + 0.25 * r.content_score + 0.2 * r.collaborative_score + 0.15 * r.feature_score
        assert r.final_score == pytest.approx(parts)
    ranked = ranking.top_k(hybrid, ["job_id"], "final_score", 4).orderBy("rank").collect()
    assert [r.candidate_id for r in ranked] == [0, 1, 2, 3]


def test_top_k_is_prefix(worked):
    _, scored = worked
    hybrid = scoring.hybrid_scores(scored.components, DEFAULT_WEIGHTS)
    top = lambda k: [(r.job_id, r.rank, r.candidate_id) for r in ranking.top_k(hybrid, ["job_id"], "final_score", k).orderBy("rank").collect()]
    assert top(2) == top(3)[:2]


def test_scoring_plan_has_no_row_udf_or_cartesian(worked):
    _, scored = worked
    plan = scored.components._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
