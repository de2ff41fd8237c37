"""Plain-text shortlist reports, one per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.functions.numbers import salary_label


def _pct(c: str) -> F.Column:
    return F.format_number(F.col(c), 1)


def shortlist_reports(history: DataFrame, jobs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(job_id, report): the job's requirements, one block per ranked candidate
    and summary figures.  A shortlist has at most ten rows, so each job's
    blocks are gathered in one group and the list is broadcast to the candidates."""
    listed = F.broadcast(history.select("candidate_id").distinct())
    profile = candidates.join(listed, "candidate_id").select("candidate_id", "desired_position", "major", "address")
    block = F.concat_ws(
        "\n",
        F.concat(F.lit("#"), F.col("rank").cast("string"), F.lit(" "), F.coalesce("name", F.lit("(no name)")),
                 F.lit(" - final score "), _pct("final_score"), F.lit("%")),
        F.concat(F.lit("   skills "), _pct("skills_match_score"), F.lit("%, content "), _pct("content_similarity_score"),
                 F.lit("%, collaborative "), _pct("collaborative_score"), F.lit("%, fit "), _pct("feature_score"), F.lit("%")),
        F.concat(F.lit("   matched required: "), F.array_join("matched_required_skills", ", ")),
        F.concat(F.lit("   matched preferred: "), F.array_join("matched_preferred_skills", ", ")),
        F.concat(F.lit("   experience "), F.col("experience_years").cast("string"), F.lit(" years, education "),
                 F.coalesce("education", F.lit("-")), F.lit(", expected salary "),
                 F.coalesce(salary_label(F.col("expected_salary")), F.lit("-"))),
        F.concat(F.lit("   wants "), F.coalesce("desired_position", F.lit("-")), F.lit(", studied "), F.coalesce("major", F.lit("-"))),
        F.concat(F.lit("   contact "), F.coalesce("email", F.lit("-")), F.lit(" / "), F.coalesce("phone", F.lit("-")),
                 F.lit(" / "), F.coalesce("address", F.lit("-"))),
    )
    per_job = history.drop(*profile.columns[1:]).join(profile, "candidate_id", "left").groupBy("job_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", block.alias("b")))), lambda s: s["b"]).alias("blocks"),
        F.count(F.lit(1)).alias("n"), F.avg("final_score").alias("avg"), F.max("final_score").alias("top"),
        F.avg(F.size("matched_required_skills") + F.size("matched_preferred_skills")).alias("matched"),
    )
    head = jobs.select(
        "job_id",
        F.concat_ws(
            "\n",
            F.concat(F.lit("Shortlist report: "), F.coalesce("title", F.col("job_id"))),
            F.col("description"),
            F.concat(F.lit("Required skills: "), F.array_join(F.coalesce("required_skills", F.array()), ", ")),
            F.concat(F.lit("Preferred skills: "), F.array_join(F.coalesce("preferred_skills", F.array()), ", ")),
            F.concat(F.lit("Experience: "), F.coalesce(F.col("min_experience").cast("string"), F.lit("0")), F.lit("-"),
                     F.coalesce(F.col("max_experience").cast("string"), F.lit("any")), F.lit(" years")),
            F.concat(F.lit("Preferred education: "), F.coalesce("preferred_education", F.lit("any"))),
            F.concat(F.lit("Salary: "), F.coalesce(salary_label(F.col("salary_min")), F.lit("any")), F.lit(" to "),
                     F.coalesce(salary_label(F.col("salary_max")), F.lit("any"))),
        ).alias("head"),
    )
    summary = F.concat(
        F.lit("Summary: "), F.col("n").cast("string"), F.lit(" candidates, average final score "),
        F.format_number("avg", 1), F.lit("%, top "), F.format_number("top", 1), F.lit("%, average matched skills "),
        F.format_number("matched", 1),
    )
    return per_job.join(F.broadcast(head), "job_id").select(
        "job_id", F.concat_ws("\n\n", "head", F.array_join("blocks", "\n\n"), summary).alias("report")
    )
