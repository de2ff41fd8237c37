"""Scores of every candidate for every job, as arrays with a place per job.

What the jobs of a block ask for becomes a few matrices of bounded size: credits
by candidate skill and job skill, term weights, latent affinities by skill.  Every task
multiplies its candidates with them, so no pair of a job and a candidate is ever
shuffled, and a pair finds its score by the job's number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.functions.skills import skill_key
from talentrank.operators import latent, matching, text_model
from talentrank.operators.jobs import job_documents, job_skill_elements
from talentrank.operators.latent import own_skills, per_candidate

MAX_BLOCK_JOBS = 2_000  # jobs scored together, and
MAX_CELLS = 20_000_000  # numbers of one of their matrices
BATCH_CELLS = 2_000_000  # numbers of one of a batch's matrices
PREFERRED_SHARE = 0.3
LABEL_SUFFIX = {credit: suffix for _, credit, suffix in matching.TIERS.values()}
CREDITS = np.array([0.0, *sorted(LABEL_SUFFIX)])  # from no match to the best tier

TEXTS = {"cos_skills": "skills_cleaned", "cos_content": "combined_text"}  # what the candidates' vectors are made of
ARRAYS = ("skills_score", "cos_skills", "cos_content", "collaborative_score")

# Made anew by each task: which pairs (candidates x jobs) of a batch to keep, from its rows and their scores.
Pick = Callable[[], Callable[[pd.DataFrame, dict[str, np.ndarray]], np.ndarray]]


@dataclass
class SkillCredits:
    """What each candidate skill earns for each job skill.

    `reached` has a row per candidate skill and a column per different job skill, with places in CREDITS.  The jobs' skills
    (`asked`, as written, with their columns in `key`) stand together by list; `lists` are (job number, is preferred, first
    job skill, number of job skills)."""

    row: dict[str, int]
    reached: np.ndarray
    key: np.ndarray
    lists: np.ndarray
    asked: list[str]

    def scores(self, own: pa.ListArray, jobs: int) -> np.ndarray:
        """Required plus 0.3 x preferred credit of each candidate's skills for each job."""
        out = np.zeros((len(own), jobs))
        if len(self.lists):
            best = CREDITS[per_candidate(np.maximum, self.row, self.reached, own)][:, self.key]
            job, preferred, first, size = self.lists.T
            share = np.minimum(1.0, np.add.reduceat(best, first, axis=1) / size)
            for kind, factor in ((0, 1.0), (1, PREFERRED_SHARE)):
                at = preferred == kind
                out[:, job[at]] += factor * share[:, at]
        return out

    def missing(self, own: Iterable[str], first: int, size: int) -> list[str]:
        """The job skills of one list that no label of a skill matched by `own` names, in the job's order."""
        asked = self.asked[first:first + size]
        known = np.array([self.row[s] for s in own if s in self.row], int)
        best = CREDITS[self.reached[np.ix_(known, self.key[first:first + size])].max(0, initial=0)]
        labels = [(skill + LABEL_SUFFIX[credit]).lower() for skill, credit in zip(asked, best, strict=True) if credit > 0]
        return [skill for skill in asked if skill is not None and not any(skill.lower() in label for label in labels)]


@dataclass
class Affinities:
    """What each candidate skill adds to the latent affinity for each job.  A candidate's factor is the sum of its skills'
    factors, so its product with a job's query is the sum of theirs, and factors need not meet their candidates."""

    row: dict[str, int]
    value: np.ndarray

    def products(self, own: pa.ListArray) -> np.ndarray:
        return per_candidate(np.add, self.row, self.value, own)


@dataclass
class TermWeights:
    """Term weights of the jobs: a row for each term that they use, a column per job; `row` finds it by the term's number in
    the vocabulary and is -1 for terms that no job uses."""

    row: np.ndarray
    weight: np.ndarray
    vocabulary: text_model.Vocabulary

    def products(self, texts: pa.ListArray) -> np.ndarray:
        """Product of the vector of each candidate's tokens with each job's."""
        dense = np.zeros((len(texts), len(self.weight)))
        candidate, term, weight = self.vocabulary.weights(texts)
        row = self.row[term]
        dense[candidate[row >= 0], row[row >= 0]] = weight[row >= 0]
        return dense @ self.weight


@dataclass
class JobBlock:
    """The matrices of some jobs; `jobs` has their job_id and job_ix, the number that finds their place in an array."""

    jobs: DataFrame
    size: int
    skills: SkillCredits
    terms: dict[str, TermWeights] = field(default_factory=dict)
    affinities: Affinities | None = None  # in shares of the largest affinity for each job, if that is positive


def skill_credits(jobs: DataFrame, number: dict[str, int], dictionary: DataFrame, aliases: DataFrame) -> SkillCredits:
    """Credits between the skills of the jobs and those of the dictionary (ckey)."""
    elements = job_skill_elements(jobs).toPandas()
    elements["job"] = elements["job_id"].map(number)
    elements = elements.sort_values(["job", "list", "position"], kind="stable").reset_index(drop=True)
    matches = matching.key_matches(job_skill_elements(jobs).select(F.col("skill_key").alias("rkey")).distinct(), dictionary, aliases).toPandas()
    row = {skill: i for i, skill in enumerate(matches["ckey"].unique())}
    key, keys = pd.factorize(elements["skill_key"])  # a missing skill has the last column, which stays empty
    reached = np.zeros((len(row), len(keys) + 1), np.uint8)
    credit = matches["tier"].map({tier: credit for tier, (_, credit, _) in matching.TIERS.items()})
    reached[matches["ckey"].map(row).to_numpy(int), pd.Index(keys).get_indexer(matches["rkey"])] = np.searchsorted(CREDITS, credit)
    lists = [(job, kind == "preferred", own.index[0], len(own)) for (job, kind), own in elements.groupby(["job", "list"])]
    return SkillCredits(row, reached, key, np.array(lists, int).reshape(-1, 4), elements["skill"].tolist())


def term_weights(docs: DataFrame, text_col: str, number: dict[str, int], fitted: text_model.TextField) -> TermWeights:
    """The term vectors of the jobs' texts as one matrix."""
    found = fitted.vectorise(docs, "job_id", text_col).toPandas()
    row = {term: i for i, term in enumerate(found["term"].unique())}
    weight = np.zeros((len(row), len(number)))
    weight[found["term"].map(row).to_numpy(int), found["job_id"].map(number).to_numpy(int)] = found["weight"]
    idf = text_model.idf_of(fitted.vocabulary)
    return TermWeights(np.array([row.get(term, -1) for term in idf], int), weight, text_model.Vocabulary(idf, fitted.params))


def job_blocks(jobs: DataFrame, candidates: DataFrame, aliases: DataFrame, model=None) -> Iterator[JobBlock]:
    """The jobs in blocks of bounded size, with the matrices of the skills and, with a model, of all its scores."""
    spark = jobs.sparkSession
    dictionary = candidates.select(F.explode("skills_list").alias("s")).select(skill_key(F.col("s")).alias("ckey")).distinct().persist()
    asked = jobs.select(F.size(F.concat(*[F.coalesce(f"{name}_skills", F.array()) for name in ("required", "preferred")])).alias("n"))
    count, elements = asked.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # A job takes 8 bytes for each skill of the dictionary, a job skill one.
    blocks = 1 + count // MAX_BLOCK_JOBS + max(count, elements // 8) * dictionary.count() // MAX_CELLS
    for block in range(blocks):
        part = jobs.where(F.pmod(F.xxhash64("job_id"), F.lit(blocks)) == block) if blocks > 1 else jobs
        ids = sorted(r.job_id for r in part.select("job_id").distinct().collect())
        number = {job_id: i for i, job_id in enumerate(ids)}
        made = JobBlock(spark.createDataFrame(list(number.items()), "job_id string, job_ix int"), len(ids),
                        skill_credits(part, number, dictionary, aliases))
        if model is not None:
            docs = job_documents(part)
            made.terms = {"cos_skills": term_weights(docs, "processed_skills_text", number, model.skills),
                          "cos_content": term_weights(docs, "processed_full_text", number, model.content)}
            if model.latent is not None and model.latent.k > 0:
                queries = np.zeros((len(ids), model.latent.k))
                for r in latent.job_skill_factors(job_skill_elements(part), model.latent, model.interactions.select("skill").distinct()).collect():
                    queries[number[r.job_id]] = r.q
                made.affinities = affinities(model, queries)
        yield made


def affinities(model, queries: np.ndarray) -> Affinities:
    """The affinities of the model's skills for jobs with these latent queries."""
    context = model.candidates.sparkSession.sparkContext
    asked = context.broadcast(queries)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"skill": batch["skill"], "value": list(np.vstack(batch["factor"]) @ asked.value.T)})

    found = model.latent.skill_factors.mapInPandas(multiply, "skill string, value array<double>").toPandas()
    made = Affinities({skill: i for i, skill in enumerate(found["skill"])}, np.vstack([*found["value"], np.empty((0, len(queries)))]))
    shared = context.broadcast(made)

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(queries))
        step = max(1, BATCH_CELLS // max(1, 8 * len(most)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                most = np.maximum(most, shared.value.products(batch.column(0).slice(start, step)).max(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(most), dtype=np.int32)), pa.array(most)], names=["job_ix", "most"])

    scale = np.ones(len(queries))
    for r in model.candidates.select(own_skills().alias("own")).mapInArrow(largest, "job_ix int, most double").groupBy("job_ix").agg(
            F.max("most").alias("most")).where("most > 0").collect():
        scale[r.job_ix] = r.most
    return Affinities(made.row, made.value / scale)


def job_score(name: str) -> Column:
    """A pair's score of this name, from its candidate's array and its job's job_ix."""
    return F.get(name, F.col("job_ix"))


def score_arrays(candidates: DataFrame, block: JobBlock, model=None, keep: tuple[str, ...] = (), pick: Pick | None = None) -> DataFrame:
    """candidate_id, the columns in `keep`, and for each of ARRAYS the candidate's scores by job_ix.

    Without a model there are only skills scores.  With `pick` there is a row for each pair that it picks instead, with
    job_ix and the pair's own scores.
    """
    texts = [text_model.tokens(F.col(TEXTS[name]), terms.vocabulary.params).alias(name) for name, terms in block.terms.items()]
    rows = candidates.select("candidate_id", *keep, own_skills().alias("own"), *texts, *([F.lower("education").alias("education_lower")] if pick else []))
    names = ARRAYS if model is not None else ARRAYS[:1]
    shared = candidates.sparkSession.sparkContext.broadcast((block.size, block.skills, block.terms, block.affinities))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        jobs, skills, terms, affinities = shared.value
        step = max(1, BATCH_CELLS // max([1, 8 * jobs, len(skills.asked), *(len(t.weight) for t in terms.values())]))
        picked = pick() if pick else None
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                own = batch.column("own")
                scores = {"skills_score": skills.scores(own, jobs), **{name: known.products(batch.column(name)) for name, known in terms.items()}}
                if len(names) > 1:
                    scores["collaborative_score"] = affinities.products(own) if affinities else np.zeros((len(own), jobs))
                out = batch.select(["candidate_id", *keep])
                if picked:
                    row, job = np.nonzero(picked(batch.select([*keep, "education_lower"]).to_pandas(), scores))
                    made = {"job_ix": pa.array(job.astype(np.int32)), **{name: pa.array(scores[name][row, job]) for name in names}}
                    out = out.take(pa.array(row))
                else:
                    ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * jobs)
                    made = {name: pa.ListArray.from_arrays(ends, pa.array(scores[name].ravel())) for name in names}
                yield pa.RecordBatch.from_arrays([*out.columns, *made.values()], names=[*out.schema.names, *made])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in candidates.select("candidate_id", *keep).schema]
    made = ["job_ix int", *(f"{name} double" for name in names)] if pick else [f"{name} array<double>" for name in names]
    return rows.mapInArrow(run, ", ".join(kept + made))
