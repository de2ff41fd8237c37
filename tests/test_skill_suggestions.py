"""Suggested skills, their evaluation, similar candidates and assignments, against plain versions over all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from talentrank.operators import latent
from talentrank.operators.assignment import assign_candidates
from talentrank.operators.latent import fit_skill_model, skill_interactions

# Invented skills; some candidates list none, one, or the same as others.
SKILLS = ["baking", "plating", "hygiene", "welding", "glazing", "masonry", "roofing", "joinery", "gilding", "Étude"]


@pytest.fixture(scope="module")
def lists():
    rng = random.Random(3)
    own = [rng.sample(SKILLS[:5] if i % 2 else SKILLS[4:], rng.randint(1, 4)) for i in range(60)]
    return {i: [*s, s[0].upper() + " "] for i, s in enumerate(own)} | {100: [], 101: ["baking"], 102: own[0], 103: own[0][::-1]}


@pytest.fixture(scope="module")
def candidates(spark, lists):
    return spark.createDataFrame(list(lists.items()), "candidate_id long, skills_list array<string>").persist()


def predictions(own, dictionary, rank):
    """Rounded P = A V V' for lists of skills."""
    a = np.array([[float(s in skills) for s in dictionary] for skills in own.values()])
    _, vectors = np.linalg.eigh(a.T @ a)
    v = vectors[:, ::-1][:, :rank]
    return dict(zip(own, np.round(a @ v @ v.T, 9), strict=True))


def keys(skills):
    return list(dict.fromkeys(s.strip().lower() for s in skills))


def test_both_decompositions_agree(spark, candidates, lists, monkeypatch):
    interactions = skill_interactions(candidates)
    models = [fit_skill_model(interactions, len(lists), 3)]
    monkeypatch.setattr(latent, "MAX_GRAM_SKILLS", 0)
    monkeypatch.setattr(latent, "MAX_GRAM_COUNTS", 0)
    models.append(fit_skill_model(interactions, len(lists), 3))
    assert models[0].singular_values == pytest.approx(models[1].singular_values)
    one, other = ({(r.candidate_id, r.skill): r.affinity for r in latent.predicted_affinity(interactions, m).collect()} for m in models)
    assert one == pytest.approx(other, abs=1e-9) and any(one.values())


def test_large_dictionaries_are_decomposed_from_their_counts(spark, monkeypatch):
    rng = random.Random(8)
    pairs = {(c, f"s{int(150 * rng.random() ** 3)}") for c in range(2_000) for _ in range(6)}
    interactions = spark.createDataFrame(sorted(pairs), "candidate_id long, skill string").persist()
    full = fit_skill_model(interactions, 2_000, 3)
    monkeypatch.setattr(latent, "MAX_GRAM_SKILLS", 0)
    monkeypatch.setattr(latent, "_decompose_rows", None)  # no pass over the candidates for every vector
    sparse = fit_skill_model(interactions, 2_000, 3)
    assert sparse.singular_values == pytest.approx(full.singular_values, rel=1e-12)
    one, other = ({(r.candidate_id, r.skill): r.affinity for r in latent.predicted_affinity(interactions, m).collect()} for m in (full, sparse))
    assert one == pytest.approx(other, abs=1e-9)


@pytest.mark.parametrize("pool", [40, 7])
def test_assignments_equal_going_through_all_pairs(spark, pool):
    rng = random.Random(pool)
    # Few different scores, so ties decide often; with 7 candidates the pool runs out.
    pairs = [(f"job{j}", c, rng.randrange(6) / 7) for j in range(6) for c in range(pool)]
    taken, room, free = [], Counter({f"job{j}": 3 for j in range(6)}), set(range(pool))
    for job, c, score in sorted(pairs, key=lambda p: (-p[2], -p[1], p[0])):
        if room[job] and c in free:
            room[job] -= 1
            free.remove(c)
            taken.append((job, 3 - room[job], c, score))
    got = assign_candidates(spark.createDataFrame(pairs, "job_id string, candidate_id long, final_score double"), 6, 3)
    assert sorted(map(tuple, got.collect())) == sorted(taken)
