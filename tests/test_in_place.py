"""Candidates are matched and their texts weighed where they are: no row of theirs is shuffled."""

from __future__ import annotations

import pyarrow as pa
import pytest

from talentrank.config import SKILLS_FIELD
from talentrank.operators import matching, scoring
from talentrank.operators.text_model import Vocabulary, document_terms, fit_vocabulary, tfidf_vectors
from talentrank.plans import inputs


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def tables(spark):
    candidates = spark.createDataFrame([(1, ["Python", "SQL Server"]), (2, []), (3, ["js", "postgresql", "SQL"])],
                                       "candidate_id long, skills_list array<string>")
    jobs = spark.createDataFrame([("a", ["SQL", "MySQL"], ["JavaScript", "javascript "]), ("b", ["python"], None)],
                                 "job_id string, required_skills array<string>, preferred_skills array<string>")
    return candidates, jobs, spark.createDataFrame([("javascript", "js", 0)], "skill string, alias string, position int")


def test_matches_are_found_in_place(tables):
    found = matching.match_skills(*tables)
    assert shuffles(found) == 0
    assert {(r.job_id, r.candidate_id, r.list, r.position): (r.tier, r.label, r.evidence, r.alias) for r in found.collect()} == {
        ("b", 1, "required", 0): ("exact", "python", "Python", None),
        ("a", 3, "required", 0): ("exact", "SQL", "SQL", None),
        ("a", 3, "required", 1): ("partial", "MySQL (partial)", "SQL", None),
        ("a", 3, "preferred", 0): ("variation", "JavaScript (variation)", "js", "js"),
        ("a", 3, "preferred", 1): ("variation", "javascript  (variation)", "js", "js"),
    }


def test_all_pairs_are_scored_in_place(tables):
    candidates, jobs, aliases = tables
    found = matching.all_skills_scores(candidates, jobs, aliases)
    assert "Exchange hashpartitioning(candidate_id" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.job_id, r.candidate_id): (r.skills_score, r.matched_required, r.matched_preferred) for r in found.collect()}
    want = {(r.job_id, r.candidate_id): (pytest.approx(r.skills_score), r.matched_required, r.matched_preferred)
            for r in matching.skills_scores(matching.match_skills(candidates, jobs, aliases), jobs).collect()}
    assert len(want) == 2 and got == {(j, c): want.get((j, c), (0.0, [], [])) for j in "ab" for c in (1, 2, 3)}


def test_terms_are_counted_and_weighed_in_place(spark):
    docs = spark.createDataFrame([(1, "sql excel c plus plus"), (2, ""), (3, "sql")], "candidate_id long, text string")
    counts = document_terms(docs, "candidate_id", "text", SKILLS_FIELD)
    vectors = tfidf_vectors(docs, "candidate_id", "text", fit_vocabulary(docs, "text", 3, SKILLS_FIELD), SKILLS_FIELD)
    assert shuffles(counts) == shuffles(vectors) == 0
    assert {(r.candidate_id, r.term): r["count"] for r in counts.collect()} == {
        (3, "sql"): 1, **{(1, t): 1 for t in ("sql", "excel", "sql excel", "excel plus", "plus plus", "sql excel plus", "excel plus plus")}, (1, "plus"): 2}
    assert {c: sum(r.weight ** 2 for r in vectors.collect() if r.candidate_id == c) for c in (1, 3)} == pytest.approx({1: 1.0, 3: 1.0})


def test_many_documents_are_weighed_at_once():
    docs = pa.array([["sql"], ["sql", "excel", "sql", "excel"], None, [], ["rust", "sql"], ["excel"]]).slice(1)
    vocabulary = Vocabulary({"sql": 1.0, "sql excel": 2.0, "excel sql excel": 3.0}, SKILLS_FIELD)
    doc, term, weight = vocabulary.weights(docs)
    assert dict(zip(zip(doc.tolist(), vocabulary.names.take(pa.array(term)).to_pylist()), weight.tolist())) == pytest.approx(
        {(0, "sql"): 2 / 29 ** 0.5, (0, "sql excel"): 4 / 29 ** 0.5, (0, "excel sql excel"): 3 / 29 ** 0.5, (3, "sql"): 1.0})
    assert [len(found) for found in Vocabulary({}, SKILLS_FIELD).weights(docs)] == [0, 0, 0]


@pytest.mark.parametrize("most", [2, 1])
def test_listed_candidates_are_found_before_all_are_cleaned(spark, small_dir, monkeypatch, most):
    monkeypatch.setattr(scoring, "MAX_FILTER_IDS", most)
    found = scoring.only_listed(inputs.candidates(spark, small_dir), spark.createDataFrame([(3,), (5,)], "candidate_id long"))
    if most == 2:
        cleaned, read = found._jdf.queryExecution().optimizedPlan().toString().rsplit("Project", 1)
        assert "Filter" in read and "Filter" not in cleaned
    assert sorted(r.candidate_id for r in found.collect()) == [3, 5]
