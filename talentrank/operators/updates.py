"""Newer profile values for known candidates, from bulk-import rows that carry their email address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentrank.functions.text import strip_ws
from talentrank.operators.cleaning import null_token, with_candidate_features
from talentrank.operators.intake import ROW_KEY, scan_intake, validate_intake

UPDATED_COLUMNS = ("full_name", "phone", "desired_position", "experience", "education", "major", "skills",
                   "expected_salary", "address", "status")
# Each derived column and the text columns that it is made from.
DERIVED = {
    "skills_list": ("skills",), "skills_count": ("skills",), "skills_text": ("skills",), "skills_cleaned": ("skills",),
    "combined_text": ("skills", "desired_position", "major"), "experience_years": ("experience",),
    "expected_salary_normalized": ("expected_salary",),
}


def _usable(name: str) -> Column:
    """Whether a cell has a value: not null, not only white space and no null token."""
    return F.coalesce(strip_ws(null_token(name)) != "", F.lit(False))


def newest_cells(rows: DataFrame) -> DataFrame:
    """(email_key, one column per updated field): the last usable cell of each field in (upload_id, row_no) order.

    Only valid rows count.  A missing name or position column falls back to its other header; other missing columns
    change nothing.  A field without a usable cell is null.
    """
    valid = validate_intake(scan_intake(rows)).where("valid").select(*ROW_KEY, "email", "full_name", "desired_position", "skills")
    typed = [F.col("salary").alias("expected_salary") if c == "expected_salary" else F.col(c)
             for c in UPDATED_COLUMNS if c not in valid.columns]
    cells = valid.join(rows.dropDuplicates(ROW_KEY).select(*ROW_KEY, *typed), ROW_KEY)
    last = [F.max(F.when(_usable(c), F.struct(*ROW_KEY, F.col(c).alias("cell"))))["cell"].alias(c) for c in UPDATED_COLUMNS]
    return cells.groupBy(F.lower("email").alias("email_key")).agg(*last)


def updated_profiles(pool: DataFrame, cells: DataFrame) -> DataFrame:
    """The pool's rows that `cells` (see newest_cells) has an update for, with its values, in the pool's columns.

    An email address updates one row: of several that hold it, ignoring case, the one submitted last, ties to the
    larger candidate_id.  Derived columns follow the cleaning rules where a column behind them has a new cell and stay
    as they are elsewhere.
    """
    keyed = pool.select("candidate_id", "submitted_at", F.lower(null_token("email")).alias("email_key")).join(
        cells.select("email_key"), "email_key", "left_semi")
    target = keyed.groupBy("email_key").agg(F.max(F.struct("submitted_at", "candidate_id"))["candidate_id"].alias("candidate_id"))
    new = target.join(cells, "email_key").select("candidate_id", *[F.col(c).alias(f"new_{c}") for c in UPDATED_COLUMNS])
    rows = pool.join(new, "candidate_id")
    rows = rows.withColumns({c: F.coalesce(f"new_{c}", c) for c in UPDATED_COLUMNS} | {f"old_{c}": F.col(c) for c in DERIVED})
    rows = with_candidate_features(rows.withColumn("age_before", F.col("age"))).withColumn("age", F.col("age_before"))
    changed = {name: F.coalesce(*[f"new_{c}" for c in sources]).isNotNull() for name, sources in DERIVED.items()}
    return rows.withColumns({c: F.when(new_cell, F.col(c)).otherwise(F.col(f"old_{c}")) for c, new_cell in changed.items()}).select(*pool.columns)
