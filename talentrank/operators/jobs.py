"""Job profiles: skill elements, text queries and the job-form upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from talentrank.functions.skills import skill_key
from talentrank.functions.text import normalize_text, strip_ws
from talentrank.plans.sizing import broadcast_if_small

JOB_COLUMNS = (
    "job_id", "title", "description", "required_skills", "preferred_skills", "keywords",
    "min_experience", "max_experience", "preferred_education", "salary_min", "salary_max",
)

# Edit ids per block when edits are applied in their order of arrival.
EDIT_BLOCK = 50_000


def _skills(col_name: str) -> F.Column:
    return F.coalesce(F.col(col_name), F.array().cast("array<string>"))


def job_skill_elements(jobs: DataFrame) -> DataFrame:
    """One row per element of each job's required and preferred lists.

    Columns: job_id, list ('required' or 'preferred'), position (from 0),
    skill (as written) and skill_key (lower-cased, stripped).  Order and
    repeats are kept.
    """
    parts = [
        jobs.select("job_id", F.lit(name).alias("list"), F.posexplode(_skills(f"{name}_skills")).alias("position", "skill"))
        for name in ("required", "preferred")
    ]
    return parts[0].unionByName(parts[1]).withColumn("skill_key", skill_key(F.col("skill")))


def job_texts() -> dict[str, F.Column]:
    """A job row's normalised skills query and full-text query."""
    skills_text = F.array_join(F.concat(_skills("required_skills"), _skills("preferred_skills")), " ")
    full = F.concat_ws(
        " ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("description"), F.lit("")),
        skills_text, skills_text, F.array_join(_skills("keywords"), " "),
    )
    return {"processed_skills_text": normalize_text(skills_text), "processed_full_text": normalize_text(full)}


def job_documents(jobs: DataFrame) -> DataFrame:
    """Each job's normalised skills query and full-text query."""
    return jobs.select("job_id", *[text.alias(name) for name, text in job_texts().items()])


def skill_lines(col: F.Column) -> F.Column:
    """One skill per line: split at line feeds, strip each line, drop empty lines."""
    lines = F.transform(F.split(F.coalesce(col, F.lit("")), "\n"), lambda s: strip_ws(s))
    return F.filter(lines, lambda s: F.length(s) > 0)


def is_valid_edit() -> Column:
    """Whether an edit names a job and a title; never null."""
    return (F.coalesce("job_id", F.lit("")) != "") & (F.coalesce("title", F.lit("")) != "")


def latest_valid_edits(edits: DataFrame) -> DataFrame:
    """The winning edit per job id: valid (non-empty id and title), latest
    edited_at, ties to the larger edit_id.  Reduced with a partial aggregate,
    so a job edited very often does not load one task."""
    valid = edits.where(is_valid_edit())
    payload = [c for c in edits.columns if c != "job_id"]
    return (
        valid.groupBy("job_id")
        .agg(F.max_by(F.struct(*payload), F.struct("edited_at", "edit_id")).alias("e"))
        .select("job_id", "e.*")
    )


def edits_as_jobs(latest: DataFrame) -> DataFrame:
    """Job rows built from winning edits."""
    return latest.select(
        "job_id", "title", "description",
        skill_lines(F.col("required_text")).alias("required_skills"),
        skill_lines(F.col("preferred_text")).alias("preferred_skills"),
        F.array(F.lower(F.col("title")), F.lit("job"), F.lit("position")).alias("keywords"),
        "min_experience", "max_experience", "preferred_education", "salary_min", "salary_max",
        F.lit("edit").alias("source"), "edit_id", "edited_at",
    )


def upsert_jobs(postings: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply job-form submissions: add new jobs and replace existing ones by id.

    The latest valid edit wins; postings without one keep their row (source
    'posting', edit_id null).
    """
    edited = edits_as_jobs(latest_valid_edits(edits))
    kept = postings.join(edited.select("job_id"), "job_id", "left_anti").select(
        *JOB_COLUMNS, F.lit("posting").alias("source"), F.lit(None).cast("bigint").alias("edit_id")
    )
    return kept.unionByName(edited.select(*JOB_COLUMNS, "source", "edit_id"))


def edit_outcomes(table: DataFrame, edits: DataFrame, block: int = EDIT_BLOCK) -> DataFrame:
    """What each edit does when the edits reach a job table one by one, in edit_id order.

    `table` has job_id, edited_at and edit_id of each job's current row, the last two null for a row that no edit wrote.
    outcome is 'invalid' (no job id or title), 'added', 'late' (the row there comes from an edit made later) or
    'replaced'; previous_edit_id is the edit behind the row that a late or replacing edit met.

    The row that an edit meets comes from the newest edit before it.  That is a running maximum within blocks of edit
    ids, after the maxima of the earlier blocks, so a job with very many edits is spread over many tasks.
    """
    stamp = F.when(is_valid_edit(), F.struct("edited_at", "edit_id"))
    rows = edits.select("edit_id", "job_id", "edited_at", stamp.alias("stamp"), F.floor(F.col("edit_id") / block).alias("block"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("job_id", "block").agg(F.max("stamp").alias("newest")).select(
        "job_id", "block", F.max("newest").over(earlier.partitionBy("job_id").orderBy("block")).alias("before"))
    met = rows.withColumn("within", F.max("stamp").over(earlier.partitionBy("job_id", "block").orderBy("edit_id")))
    stored = table.select("job_id", F.struct("edited_at", "edit_id").alias("stored"))
    met = met.join(blocks, ["job_id", "block"], "left").join(broadcast_if_small(stored), "job_id", "left").withColumn(
        "held", F.greatest("stored", "before", "within"))
    outcome = (F.when(F.col("stamp").isNull(), "invalid").when(F.col("held").isNull(), "added")
               .when(F.col("held.edited_at") > F.col("edited_at"), "late").otherwise("replaced"))
    return met.select("edit_id", "job_id", outcome.alias("outcome"),
                      F.when(F.col("stamp").isNotNull(), F.col("held.edit_id")).alias("previous_edit_id"))
