"""Tiered fuzzy skill matching of job skills against candidate skills.

Substring tests are never run per candidate.  They run once between the
distinct job-skill keys (a small table bounded by the job catalogue, which
is broadcast) and the distinct candidate-skill keys (the skill dictionary),
as a broadcast nested-loop join.  Every task knows the matches, so the work
per candidate is a lookup per listed skill, its best matches are found in its
own row, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.functions.skills import skill_key
from talentrank.operators.jobs import job_skill_elements
from talentrank.operators.ranking import pair_with_jobs

# Tier -> (name, credit, label suffix)
TIERS = {1: ("exact", 1.0, ""), 2: ("partial", 0.7, " (partial)"), 3: ("variation", 0.5, " (variation)")}
PARTIAL_MIN_LENGTH = 3
BATCH_CANDIDATES = 1_000  # candidates whose matches a task holds at a time


def alias_lists(aliases: DataFrame) -> DataFrame:
    """skill -> aliases in position order (verbatim copies of a row count once)."""
    return (
        aliases.dropDuplicates(["skill", "position"])
        .groupBy("skill")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("position", "alias"))), lambda s: s["alias"]).alias("aliases"))
    )


def key_matches(job_keys: DataFrame, dictionary: DataFrame, aliases: DataFrame) -> DataFrame:
    """Best tier of every (job-skill key, candidate-skill key) pair that matches.

    job_keys: distinct `rkey`; dictionary: distinct `ckey`.  Returns rkey,
    ckey, tier (1 exact, 2 partial, 3 variation) and, for variation, the first
    alias (by position) found inside the candidate skill.
    """
    keyed = job_keys.join(F.broadcast(alias_lists(aliases)), job_keys["rkey"] == F.col("skill"), "left").select(
        "rkey", F.coalesce(F.col("aliases"), F.array().cast("array<string>")).alias("aliases")
    )
    r, c = F.col("rkey"), F.col("ckey")
    exact = c == r
    partial = (F.length(r) > PARTIAL_MIN_LENGTH) & (c.contains(r) | r.contains(c))
    variation = F.exists(F.col("aliases"), lambda a: c.contains(a))
    pairs = dictionary.join(F.broadcast(keyed), exact | partial | variation)
    tier = F.when(exact, 1).when(partial, 2).otherwise(3)
    first_alias = F.filter(F.col("aliases"), lambda a: c.contains(a))[0]
    return pairs.select(
        "rkey", "ckey", tier.alias("tier"), F.when(tier == 3, first_alias).alias("alias")
    )


def _with_keys(candidates: DataFrame) -> DataFrame:
    return candidates.select("candidate_id", "skills_list", F.transform("skills_list", lambda s: skill_key(s)).alias("keys"))


def _known_matches(candidates: DataFrame, elements: DataFrame, aliases: DataFrame) -> dict[str, list[tuple]]:
    """ckey -> its matches (rkey, tier, alias) for every skill of the candidates that matches a job skill."""
    dictionary = candidates.select(F.explode("skills_list").alias("s")).select(skill_key(F.col("s")).alias("ckey")).distinct()
    matches = {}
    for r in key_matches(elements.select("rkey").distinct(), dictionary, aliases).toLocalIterator():
        matches.setdefault(r.ckey, []).append((r.rkey, r.tier, r.alias))
    return matches


def _best_matches(keys: Iterable[str], matches: dict[str, list[tuple]]) -> dict[str, tuple]:
    """rkey -> (tier, place, alias) of the first of a candidate's skills that reaches the best tier."""
    best = {}
    for at, key in enumerate(keys):
        for rkey, tier, alias in matches.get(key, ()):
            if rkey not in best or tier < best[rkey][0]:
                best[rkey] = (tier, at, alias)
    return best


def match_skills(candidates: DataFrame, jobs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every job element's best match against every candidate with one.

    Columns: job_id, candidate_id, list, position, tier, credit, label,
    evidence (first qualifying candidate skill, as written) and alias.
    """
    elements = job_skill_elements(jobs).withColumnRenamed("skill_key", "rkey")
    matches = _known_matches(candidates, elements, aliases)
    shared = candidates.sparkSession.sparkContext.broadcast(matches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_CANDIDATES):
                batch = whole.slice(start, BATCH_CANDIDATES)
                rows = [(i, rkey, tier, skills[at], alias)
                        for i, (skills, keys) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True))
                        for rkey, (tier, at, alias) in _best_matches(keys or (), shared.value).items()]
                at, rkey, tier, skill, alias = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at, pa.int64())), pa.array(rkey, pa.string()), pa.array(tier, pa.int32()),
                    pa.array(skill, pa.string()), pa.array(alias, pa.string())], names=["candidate_id", "rkey", "tier", "cskill", "alias"])

    kind = candidates.schema["candidate_id"].dataType.simpleString()
    found = _with_keys(candidates).mapInArrow(run, f"candidate_id {kind}, rkey string, tier int, cskill string, alias string")
    # Elements with the same key have the same best match.
    best = found.join(F.broadcast(elements), "rkey")
    tier = F.col("tier")
    name = F.when(tier == 1, "exact").when(tier == 2, "partial").otherwise("variation")
    credit = F.when(tier == 1, 1.0).when(tier == 2, 0.7).otherwise(0.5)
    suffix = F.when(tier == 1, "").when(tier == 2, " (partial)").otherwise(" (variation)")
    return best.select(
        "job_id", "candidate_id", "list", F.col("position").cast("int").alias("position"),
        name.alias("tier"), credit.alias("credit"),
        F.concat(F.col("skill"), suffix).alias("label"),
        F.col("cskill").alias("evidence"), "alias",
    )


def all_skills_scores(candidates: DataFrame, jobs: DataFrame, aliases: DataFrame) -> DataFrame:
    """The columns of `skills_scores` for every pair, with scores of 0 and empty lists where nothing matches.

    Each candidate carries the tier that it reaches for every job skill, so its pairs are made and scored in place.
    """
    elements = job_skill_elements(jobs).withColumnRenamed("skill_key", "rkey")
    number = {r.rkey: i for i, r in enumerate(elements.select("rkey").distinct().where("rkey is not null").collect())}
    shared = candidates.sparkSession.sparkContext.broadcast((number, _known_matches(candidates, elements, aliases)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, matches = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_CANDIDATES):
                batch = whole.slice(start, BATCH_CANDIDATES)
                tiers = np.zeros((batch.num_rows, len(number)), np.int32)
                for i, keys in enumerate(batch.column(2).to_pylist()):
                    for rkey, (tier, _, _) in _best_matches(keys or (), matches).items():
                        tiers[i, number[rkey]] = tier
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(tiers), pa.list_(pa.int32()))], names=["candidate_id", "tiers"])

    numbers = candidates.sparkSession.createDataFrame(list(number.items()), "rkey string, key int")
    asked = elements.join(F.broadcast(numbers), "rkey", "left").groupBy("job_id").agg(*[
        F.transform(F.sort_array(F.collect_list(F.when(F.col("list") == name, F.struct("position", "skill", "key")))),
                    lambda s: F.struct(s["skill"].alias("skill"), s["key"].alias("key"))).alias(name) for name in ("required", "preferred")])
    lists = jobs.select("job_id").join(asked, "job_id", "left")
    kind = candidates.schema["candidate_id"].dataType.simpleString()
    pairs = pair_with_jobs(_with_keys(candidates).mapInArrow(run, f"candidate_id {kind}, tiers array<int>"), lists)

    def matched(name: str) -> Column:
        reached = F.transform(F.coalesce(name, F.array()), lambda s: F.struct(s["skill"].alias("skill"), F.get("tiers", s["key"]).alias("tier")))
        return F.filter(reached, lambda s: s["tier"] > 0)

    def by_tier(tier: Column, at: int) -> Column:
        return F.when(tier == 1, TIERS[1][at]).when(tier == 2, TIERS[2][at]).otherwise(TIERS[3][at])

    def score(name: str) -> Column:
        credit = F.aggregate(f"matched_{name}", F.lit(0.0), lambda total, s: total + by_tier(s["tier"], 1))
        return F.when(F.size(name) > 0, F.least(F.lit(1.0), credit / F.size(name))).otherwise(0.0)

    scored = pairs.select("job_id", "candidate_id", "required", "preferred", *[matched(n).alias(f"matched_{n}") for n in ("required", "preferred")])
    labels = [F.transform(f"matched_{n}", lambda s: F.concat(s["skill"], by_tier(s["tier"], 2))).alias(f"matched_{n}") for n in ("required", "preferred")]
    return scored.select("job_id", "candidate_id", score("required").alias("required_score"), score("preferred").alias("preferred_score"), *labels).select(
        "job_id", "candidate_id", "required_score", "preferred_score",
        (F.col("required_score") + F.lit(0.3) * F.col("preferred_score")).alias("skills_score"), "matched_required", "matched_preferred")


def skills_scores(matches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per matched (job, candidate): required and preferred scores, skills score, labels.

    Pairs with no match are absent here; their scores are 0 and their label
    lists empty.
    """
    sizes = jobs.select(
        "job_id",
        F.size(F.coalesce("required_skills", F.array())).alias("n_req"),
        F.size(F.coalesce("preferred_skills", F.array())).alias("n_pref"),
    )
    req, pref = F.col("list") == "required", F.col("list") == "preferred"
    agg = matches.groupBy("job_id", "candidate_id").agg(
        F.sum(F.when(req, F.col("credit")).otherwise(0.0)).alias("req_credit"),
        F.sum(F.when(pref, F.col("credit")).otherwise(0.0)).alias("pref_credit"),
        F.sort_array(F.collect_list(F.when(req, F.struct("position", "label")))).alias("req_labels"),
        F.sort_array(F.collect_list(F.when(pref, F.struct("position", "label")))).alias("pref_labels"),
    )
    joined = agg.join(F.broadcast(sizes), "job_id")
    required = F.when(F.col("n_req") > 0, F.least(F.lit(1.0), F.col("req_credit") / F.col("n_req"))).otherwise(0.0)
    preferred = F.when(F.col("n_pref") > 0, F.least(F.lit(1.0), F.col("pref_credit") / F.col("n_pref"))).otherwise(0.0)
    return joined.select(
        "job_id", "candidate_id",
        required.alias("required_score"), preferred.alias("preferred_score"),
        (required + F.lit(0.3) * preferred).alias("skills_score"),
        F.transform("req_labels", lambda s: s["label"]).alias("matched_required"),
        F.transform("pref_labels", lambda s: s["label"]).alias("matched_preferred"),
    )
