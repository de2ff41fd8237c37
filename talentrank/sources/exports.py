"""CSV and JSON Lines exports of shortlists and candidates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortlist export columns (after job_id), in file order.
SHORTLIST_EXPORT = (
    ("rank", "Rank"), ("name", "Name"), ("email", "Email"), ("phone", "Phone"), ("education", "Education"),
    ("experience_years", "Experience"), ("expected_salary", "Expected_Salary"), ("final_score", "Final_Score"),
    ("skills_match_score", "Skills_Match"), ("content_similarity_score", "Content_Score"),
    ("collaborative_score", "Collaborative_Score"), ("feature_score", "Feature_Score"),
)


def shortlist_export_frame(history: DataFrame) -> DataFrame:
    return history.select("job_id", *[F.col(src).alias(dst) for src, dst in SHORTLIST_EXPORT])


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Standard CSV: quotes are doubled, and padding inside values is kept."""
    df.write.csv(path, header=True, compression=compression, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    df.write.option("ignoreNullFields", False).json(path, compression=compression)


def export_recommendations(history: DataFrame, out_dir: str) -> DataFrame:
    """Write the twelve-column shortlist CSV and full JSON Lines records; return the CSV frame."""
    frame = shortlist_export_frame(history)
    write_csv(frame, os.path.join(out_dir, "recommendations_csv"))
    write_json_lines(history, os.path.join(out_dir, "recommendations_json"))
    return frame


def candidate_export_frame(candidates: DataFrame) -> DataFrame:
    """Cleaned candidates with skills_list as a JSON array string, so the table fits in CSV."""
    return candidates.withColumn("skills_list", F.to_json("skills_list"))


def export_candidates(candidates: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole candidate table as CSV and JSON Lines, both gzipped, as it repeats every text in several columns."""
    frame = candidate_export_frame(candidates)
    write_csv(frame, os.path.join(out_dir, "candidates_csv"), "gzip")
    write_json_lines(frame, os.path.join(out_dir, "candidates_json"), "gzip")
    return frame
