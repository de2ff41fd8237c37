"""Pool statistics, filters, look-ups and skill coverage over the candidate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentrank.functions.numbers import salary_label
from talentrank.functions.text import strip_ws
from talentrank.operators.jobs import job_skill_elements
from talentrank.operators import matching
from talentrank.plans.sizing import broadcast_if_small


def pool_stats(candidates: DataFrame) -> DataFrame:
    """One row: size; mean, min and max of skills, experience and salary; distinct positions."""
    return candidates.agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"),
        F.avg("skills_count").alias("avg_skills"),
        F.min("skills_count").cast("int").alias("min_skills"),
        F.max("skills_count").cast("int").alias("max_skills"),
        F.avg("experience_years").alias("avg_experience"),
        F.min("experience_years").cast("int").alias("min_experience"),
        F.max("experience_years").cast("int").alias("max_experience"),
        F.avg("expected_salary_normalized").alias("avg_salary"),
        F.min("expected_salary_normalized").cast("bigint").alias("min_salary"),
        F.max("expected_salary_normalized").cast("bigint").alias("max_salary"),
        F.countDistinct("desired_position").cast("bigint").alias("distinct_positions"),
    )


def pool_headline(stats: DataFrame) -> DataFrame:
    """The four headline figures of pool_stats as Metric / Value rows."""
    picked = stats.select(
        F.col("candidates").cast("double").alias("Total candidates"),
        F.col("avg_skills").alias("Average skills"),
        F.col("avg_experience").alias("Average experience (years)"),
        F.col("distinct_positions").cast("double").alias("Distinct positions"),
    )
    return picked.unpivot([], picked.columns, "Metric", "Value")


def filter_facets(candidates: DataFrame) -> DataFrame:
    """Education choices in first-seen order, with the pool's experience range and largest skill count."""
    bounds = candidates.agg(
        F.min("experience_years").alias("lo"), F.max("experience_years").alias("hi"), F.max("skills_count").alias("top")
    ).first()
    firsts = candidates.groupBy("education").agg(F.min("candidate_id").alias("first_id"))
    # One row per distinct education value: a small table, numbered in one task.
    order = F.row_number().over(Window.orderBy("first_id"))
    return firsts.select(
        "education", order.cast("int").alias("facet_order"),
        F.lit(bounds["lo"]).cast("int").alias("min_experience"),
        F.lit(bounds["hi"]).cast("int").alias("max_experience"),
        F.lit(bounds["top"]).cast("int").alias("max_skills"),
    )


def filter_candidates(candidates: DataFrame, min_years: int = 1, max_years: int = 5, min_skills: int = 3,
                      education: str | None = "Bachelor (S1)") -> DataFrame:
    """Candidates within an experience range, with enough skills and (optionally) one exact education."""
    cond = F.col("experience_years").between(min_years, max_years) & (F.col("skills_count") >= min_skills)
    if education is not None:
        cond = cond & (F.col("education") == education)
    return candidates.where(cond).select(
        "candidate_id", F.col("full_name").alias("name"), "email", "desired_position", "education",
        "experience_years", salary_label(F.col("expected_salary_normalized")).alias("expected_salary"), "skills_count",
    )


def filter_counts(candidates: DataFrame, min_years: int = 1, max_years: int = 5, min_skills: int = 3,
                  education: str | None = "Bachelor (S1)") -> DataFrame:
    """Rows shown by filter_candidates and the pool total, in one pass."""
    cond = F.col("experience_years").between(min_years, max_years) & (F.col("skills_count") >= min_skills)
    if education is not None:
        cond = cond & (F.col("education") == education)
    return candidates.agg(F.count_if(cond).alias("shown"), F.count(F.lit(1)).alias("total"))


def recent_candidates(candidates: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently added candidates (largest ids), oldest first."""
    latest = candidates.orderBy(F.col("candidate_id").desc()).limit(n)
    return latest.select(
        "candidate_id", F.col("full_name").alias("name"), F.col("desired_position").alias("position"),
        "education", F.col("skills_count").alias("skills"),
        salary_label(F.col("expected_salary_normalized")).alias("expected_salary"),
    ).orderBy("candidate_id")


def duplicate_applicants(scanned: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by more than one applicant row."""
    key = F.lower(strip_ws(F.col("email")))
    keyed = scanned.select(key.alias("email_key"), "candidate_id").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != "")
    )
    return keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("candidate_id").alias("first_candidate_id"),
        F.max("candidate_id").alias("last_candidate_id"),
    ).where(F.col("rows") >= 2)


def first_by_name(candidates: DataFrame, names: DataFrame) -> DataFrame:
    """For each looked-up name (column `candidate_name`), the candidate id of its
    first row by load order.  Candidates are first cut to the looked-up names
    with a semi-join, so only those rows are aggregated."""
    wanted = broadcast_if_small(names.select(F.col("candidate_name").alias("full_name")).distinct())
    hits = candidates.select("candidate_id", "full_name").join(wanted, "full_name", "left_semi")
    return hits.groupBy("full_name").agg(F.min("candidate_id").alias("candidate_id"))


def lookup_candidate(candidates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Profile of the first candidate whose exact name was looked up."""
    firsts = first_by_name(candidates, lookups)
    hit = lookups.join(firsts, lookups["candidate_name"] == firsts["full_name"]).select("lookup_id", "candidate_id")
    profile = candidates.join(F.broadcast(hit.select("candidate_id").distinct()), "candidate_id")
    return hit.join(profile, "candidate_id").select(
        "lookup_id", "candidate_id", "full_name", "email", "phone", "address", "age", "desired_position",
        "experience_years", "education", "major",
        salary_label(F.col("expected_salary_normalized")).alias("expected_salary"), "skills_list",
    )


def salary_quantiles(candidates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of expected salary per desired position (trimmed, lower-cased).

    percentile_approx merges fixed-size quantile summaries built per
    partition, so a position held by a third of the pool is summarised
    without sorting its rows in one task.
    """
    key = F.lower(strip_ws(F.col("desired_position")))
    q = F.percentile_approx("expected_salary_normalized", [0.25, 0.5, 0.75], accuracy)
    return candidates.groupBy(key.alias("position")).agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"), q.alias("q")
    ).select(
        "position", "candidates",
        F.col("q")[0].cast("bigint").alias("p25"), F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def skill_coverage(candidates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Candidates overlapping each distinct job skill (two-way substring on lower-cased text).

    The substring test runs between distinct element keys and the distinct
    lower-cased candidate skills; candidates join on the key, and each
    (key, candidate) pair is de-duplicated before the count, so the count per
    key combines map-side even for a skill most candidates hold.
    """
    elements = job_skill_elements(jobs).select("job_id", "skill").distinct().withColumn("ekey", F.lower("skill"))
    cand = candidates.select("candidate_id", F.explode("skills_list").alias("c")).select(
        "candidate_id", F.lower("c").alias("ckey")
    )
    keys = elements.select("ekey").distinct()
    dictionary = cand.select("ckey").distinct()
    links = broadcast_if_small(
        dictionary.join(F.broadcast(keys), F.col("ckey").contains(F.col("ekey")) | F.col("ekey").contains(F.col("ckey")))
    )
    covered = cand.join(links, "ckey").select("ekey", "candidate_id").distinct()
    counts = covered.groupBy("ekey").agg(F.count(F.lit(1)).cast("bigint").alias("coverage"))
    return elements.join(counts, "ekey", "left").select(
        "job_id", "skill", F.coalesce("coverage", F.lit(0)).cast("bigint").alias("coverage")
    )


def coverage_summary(coverage: DataFrame, jobs: DataFrame, pool_size: int) -> DataFrame:
    """Per job: mean required coverage, and the best and worst covered required skill (ties to the earliest)."""
    req = job_skill_elements(jobs).where(F.col("list") == "required").select("job_id", "position", "skill")
    joined = req.join(coverage, ["job_id", "skill"], "left").withColumn("coverage", F.coalesce("coverage", F.lit(0)))
    per_job = joined.groupBy("job_id").agg(
        F.avg("coverage").alias("mean_required_coverage"),
        F.min(F.struct((-F.col("coverage")).alias("k"), "position", "skill", "coverage")).alias("best"),
        F.min(F.struct(F.col("coverage").alias("k"), "position", "skill", "coverage")).alias("worst"),
    )
    return jobs.select("job_id").join(per_job, "job_id", "left").select(
        "job_id",
        F.coalesce("mean_required_coverage", F.lit(0.0)).alias("mean_required_coverage"),
        F.col("best.skill").alias("best_required"), F.col("best.coverage").cast("bigint").alias("best_coverage"),
        F.col("worst.skill").alias("worst_required"), F.col("worst.coverage").cast("bigint").alias("worst_coverage"),
        F.lit(pool_size).cast("bigint").alias("pool_size"),
    )


def gaps_for_pairs(candidates: DataFrame, jobs: DataFrame, aliases: DataFrame, asked: DataFrame) -> DataFrame:
    """Matched and missing skills for given (job_id, candidate_id) pairs (extra columns are kept).

    Only the asked candidates and jobs are matched: both are cut with
    semi-joins against the (broadcast, size-checked) asked pairs first.
    """
    asked_b = broadcast_if_small(asked)
    cands = candidates.join(asked_b.select("candidate_id").distinct(), "candidate_id", "left_semi").select(
        "candidate_id", "skills_list"
    )
    wanted_jobs = jobs.join(asked_b.select("job_id").distinct(), "job_id", "left_semi")
    scores = matching.skills_scores(matching.match_skills(cands, wanted_jobs, aliases), wanted_jobs)
    empty = F.array().cast("array<string>")
    out = asked.join(scores, ["job_id", "candidate_id"], "left").join(
        wanted_jobs.select("job_id", "required_skills", "preferred_skills"), "job_id"
    )
    req_labels = F.coalesce("matched_required", empty)
    pref_labels = F.coalesce("matched_preferred", empty)

    def missing(elements: str, labels: F.Column) -> F.Column:
        return F.filter(
            F.coalesce(F.col(elements), empty),
            lambda e: ~F.exists(labels, lambda l: F.lower(l).contains(F.lower(e))),
        )

    keep = [c for c in asked.columns if c not in ("job_id", "candidate_id")]
    return out.select(
        *keep, "job_id", "candidate_id",
        F.coalesce("required_score", F.lit(0.0)).alias("required_score"),
        F.coalesce("preferred_score", F.lit(0.0)).alias("preferred_score"),
        req_labels.alias("matched_required"), pref_labels.alias("matched_preferred"),
        missing("required_skills", req_labels).alias("missing_required"),
        F.slice(missing("preferred_skills", pref_labels), 1, 3).alias("missing_preferred"),
    )


def skill_gaps(candidates: DataFrame, jobs: DataFrame, aliases: DataFrame, lookups: DataFrame) -> DataFrame:
    """Matched skills and missing required / preferred skills for each looked-up (candidate, job).

    A lookup counts when its job id names a job exactly and its name equals
    some candidate's full name; the candidate is the first such row.
    """
    valid = lookups.join(jobs.select("job_id"), "job_id", "left_semi")
    firsts = first_by_name(candidates, valid)
    asked = valid.join(firsts, valid["candidate_name"] == firsts["full_name"]).select("lookup_id", "job_id", "candidate_id")
    return gaps_for_pairs(candidates, jobs, aliases, asked)
