"""Fitting the whole model (text fields and latent skills) on a candidate table."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from talentrank.config import MAX_RANK, MODEL_VERSION, SKILLS_FIELD, content_field
from talentrank.operators import latent
from talentrank.operators.text_model import TextField, fit_vocabulary, tfidf_vectors
from talentrank.plans.sizing import broadcast_if_small
from talentrank.session import cut_lineage, stored


# What fitting and scoring read of a candidate.  Everything else is only shown, for the few who are listed.
SCORED_COLUMNS = ("candidate_id", "skills_list", "skills_cleaned", "combined_text", "experience_years", "education", "expected_salary_normalized")


@dataclass
class TextFields:
    """The two fitted text fields alone, for scores that need no latent model."""

    skills: TextField
    content: TextField
    latent: None = None


@dataclass
class Model:
    """A fitted model.  All tables are DataFrames; only counts live on the driver.

    `profiles` has all columns of the candidates, by default `candidates` itself.
    """

    candidates: DataFrame
    n_candidates: int
    skills: TextField
    content: TextField
    interactions: DataFrame
    latent: latent.SkillModel
    version: str = MODEL_VERSION
    trained_at: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    profiles: DataFrame | None = None

    def __post_init__(self) -> None:
        self.profiles = self.candidates if self.profiles is None else self.profiles


def fit_text(docs: DataFrame, text_col: str, n_docs: int, params) -> TextField:
    """Fit one TF-IDF field.

    The vocabulary is stored in the shared folder.  The vectors are made from the documents wherever they are read;
    scoring weighs the texts itself and doesn't need them.
    """
    vocabulary = cut_lineage(fit_vocabulary(docs, text_col, n_docs, params))
    return TextField(params, vocabulary, tfidf_vectors(docs, "candidate_id", text_col, vocabulary, params))


def fit_model(candidates: DataFrame, stop_words: frozenset | None = None, max_rank: int = MAX_RANK) -> Model:
    """Fit both TF-IDF fields and the latent skill model on cleaned candidates.

    The candidates and every fitted table are stored once, so the many reads of one ranking
    run (pairs, per-job maxima, dressing) do not refit anything, and a lost
    executor costs the read of a stored table rather than a refit.  Only the
    candidates' factors are summed where they are read: ranking needs none.
    """
    cands = stored(candidates, "candidates")
    n = cands.count()
    docs = cands.select("candidate_id", "skills_cleaned", "combined_text")
    skills = fit_text(docs, "skills_cleaned", n, SKILLS_FIELD)
    content = fit_text(docs, "combined_text", n, content_field(stop_words))
    interactions = stored(latent.skill_interactions(cands.select("candidate_id", "skills_list")), "interactions")
    skill_model = latent.fit_skill_model(interactions, n, max_rank)
    skill_model.skill_factors = cut_lineage(skill_model.skill_factors)
    return Model(cands, n, skills, content, interactions, skill_model)


def fit_to_score(candidates: DataFrame) -> Model:
    """The same, but only what scoring reads is stored; the rest is read from `candidates` again, for those who are listed.

    For models that rank at once, and for candidates who are stored already.
    """
    return replace(fit_model(candidates.select(*SCORED_COLUMNS)), profiles=candidates)


def fit_text_fields(docs: DataFrame, n_docs: int) -> TextFields:
    """Both text fields of cleaned candidates."""
    return TextFields(fit_text(docs, "skills_cleaned", n_docs, SKILLS_FIELD), fit_text(docs, "combined_text", n_docs, content_field()))


def newcomer_model(model: Model, newcomers: DataFrame) -> Model:
    """The fitted model over other cleaned candidates; nothing is refitted.

    Their texts are weighted under the model's vocabularies and their latent factors summed from its skill factors, so
    terms and skills that it doesn't know add nothing.
    """
    texts = {name: replace(field, vectors=field.vectorise(newcomers, "candidate_id", text))
             for name, field, text in (("skills", model.skills, "skills_cleaned"), ("content", model.content, "combined_text"))}
    held = latent.skill_interactions(newcomers)
    known = model.latent
    if known.k > 0:
        factors = broadcast_if_small(known.skill_factors, latent.MAX_BROADCAST_FACTORS)
        known = replace(known, candidate_factors=latent.summed_factors(held.join(factors, "skill"), "candidate_id", "factor", known.k))
    return replace(model, candidates=newcomers, profiles=newcomers, interactions=held, latent=known, **texts)
