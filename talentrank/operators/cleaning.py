"""Cleaning of the raw applicant table into the candidate table.

Everything is one projection over the applicants, so it runs inside a single
whole-stage-codegen stage with no shuffle, whatever the number of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.config import CANDIDATE_DEFAULTS, DEFAULT_AS_OF, NULL_TOKENS
from talentrank.functions.dates import candidate_age
from talentrank.functions.numbers import experience_years, normalize_salary
from talentrank.functions.skills import parse_skills
from talentrank.functions.text import normalize_text

TEXT_COLUMNS = (
    "full_name", "email", "phone", "birth_date", "desired_position", "experience",
    "education", "major", "skills", "expected_salary", "address", "status",
)

CLEAN_COLUMNS = (
    "candidate_id", *TEXT_COLUMNS, "skills_list", "skills_count", "experience_years", "age",
    "expected_salary_normalized", "skills_text", "skills_cleaned", "combined_text",
)


def null_token(col_name: str) -> F.Column:
    """The column with exact null tokens ('N/A', 'nan', '' ...) turned into null."""
    c = F.col(col_name)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def scan_candidates(applicants: DataFrame) -> DataFrame:
    """Raw applicants with null tokens as nulls; 'whatsapp' becomes 'phone'."""
    renamed = {"whatsapp": "phone"}
    text = [c for c in applicants.columns if c not in ("candidate_id", "submitted_at")]
    return applicants.select(
        "candidate_id", "submitted_at",
        *[null_token(c).alias(renamed.get(c, c)) for c in text],
    )


def fill_defaults(candidates: DataFrame, defaults: dict[str, str] = CANDIDATE_DEFAULTS) -> DataFrame:
    """Replace nulls in the scored columns by their defaults; other values are copied."""
    return candidates.na.fill(dict(defaults))


def with_candidate_features(raw: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add the derived columns to a scanned candidate table.

    They read the values before defaults, except that the combined document
    uses the filled position and major ('general' when missing).  The columns
    are built in stages so that each expensive value (the parsed skill list,
    the normalised skills text) is computed once per row.
    """
    position = F.coalesce(F.col("desired_position"), F.lit(CANDIDATE_DEFAULTS["desired_position"]))
    major = F.coalesce(F.col("major"), F.lit(CANDIDATE_DEFAULTS["major"]))
    staged = raw.withColumns({
        "skills_list": parse_skills(F.col("skills")),
        "experience_years": experience_years(F.col("experience")),
        "age": candidate_age(F.col("birth_date"), as_of),
        "expected_salary_normalized": normalize_salary(F.col("expected_salary")),
        "_position_norm": normalize_text(position),
        "_major_norm": normalize_text(major),
    })
    staged = staged.withColumns({
        "skills_count": F.size("skills_list").cast("int"),
        "skills_text": F.array_join("skills_list", " "),
    })
    staged = staged.withColumn("skills_cleaned", normalize_text(F.col("skills_text")))
    staged = staged.withColumn(
        "combined_text", F.concat_ws(" ", "skills_cleaned", "skills_cleaned", "_position_norm", "_major_norm")
    )
    return staged.drop("_position_norm", "_major_norm")


def clean_candidates(scanned: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned candidate table: filled text columns plus every derived feature, and the columns in `keep` as they are."""
    derived = with_candidate_features(scanned.select("candidate_id", *TEXT_COLUMNS, *keep), as_of)
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in CANDIDATE_DEFAULTS.items()}
    return derived.withColumns(filled).select(*CLEAN_COLUMNS, *keep)


def candidate_documents(scanned: DataFrame) -> DataFrame:
    """Each candidate's skills document and combined document."""
    return clean_candidates(scanned).select("candidate_id", "skills_text", "skills_cleaned", "combined_text")
