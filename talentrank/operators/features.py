"""Experience, education and salary fit of candidates against job ranges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds assumed when a job leaves one open.
OPEN_MIN_EXPERIENCE, OPEN_MAX_EXPERIENCE = 0, 100
OPEN_SALARY_MIN, OPEN_SALARY_MAX = 0, 999_999_999


def experience_part(years: Column, min_exp: Column, max_exp: Column) -> Column:
    lo = F.coalesce(min_exp, F.lit(OPEN_MIN_EXPERIENCE))
    hi = F.coalesce(max_exp, F.lit(OPEN_MAX_EXPERIENCE))
    below = F.greatest(F.lit(0.0), F.lit(0.4) - F.lit(0.1) * (lo - years))
    above = F.greatest(F.lit(0.0), F.lit(0.4) - F.lit(0.05) * (years - hi))
    return F.when((years >= lo) & (years <= hi), F.lit(0.4)).when(years < lo, below).otherwise(above)


def education_part(education: Column, preferred: Column) -> Column:
    e = F.lower(education)
    p = F.lower(F.coalesce(preferred, F.lit("")))
    return (
        F.when(e.contains(p), F.lit(0.3))
        .when(e.contains("master") | e.contains("s2"), F.lit(0.25))
        .when(e.contains("bachelor") | e.contains("s1"), F.lit(0.2))
        .otherwise(F.lit(0.0))
    )


def salary_part(salary: Column, sal_min: Column, sal_max: Column) -> Column:
    lo = F.coalesce(sal_min, F.lit(OPEN_SALARY_MIN)).cast("double")
    hi = F.coalesce(sal_max, F.lit(OPEN_SALARY_MAX)).cast("double")
    s = salary.cast("double")
    raw = F.when((s >= lo) & (s <= hi), F.lit(0.3)).when(s < lo, F.try_divide(s, lo)).otherwise(lo / s)
    return F.least(F.greatest(raw, F.lit(0.1)), F.lit(0.3))


def feature_columns() -> list[Column]:
    """The three parts and their sum, over a row holding candidate and job columns."""
    exp = experience_part(F.col("experience_years"), F.col("min_experience"), F.col("max_experience"))
    edu = education_part(F.col("education"), F.col("preferred_education"))
    sal = salary_part(F.col("expected_salary_normalized"), F.col("salary_min"), F.col("salary_max"))
    return [
        exp.alias("experience_part"), edu.alias("education_part"), sal.alias("salary_part"),
        (exp + edu + sal).alias("feature_score"),
    ]


def range_columns() -> list[Column]:
    """A job's bounds with the assumed ones filled in, as `feature_scores` reads them."""
    return [
        F.coalesce("min_experience", F.lit(OPEN_MIN_EXPERIENCE)).alias("min_experience"),
        F.coalesce("max_experience", F.lit(OPEN_MAX_EXPERIENCE)).alias("max_experience"),
        F.lower(F.coalesce("preferred_education", F.lit(""))).alias("preferred_education"),
        F.coalesce("salary_min", F.lit(OPEN_SALARY_MIN)).cast("double").alias("salary_min"),
        F.coalesce("salary_max", F.lit(OPEN_SALARY_MAX)).cast("double").alias("salary_max"),
    ]


def feature_scores(own: pd.DataFrame, jobs: pd.DataFrame) -> np.ndarray:
    """The feature_score of `feature_columns` for each candidate (row) and job (column) of a batch, up to rounding.

    `own` has experience_years, education_lower and expected_salary_normalized; `jobs` has `range_columns`.
    """
    years, salary = (own[name].to_numpy(float, na_value=np.nan)[:, None] for name in ("experience_years", "expected_salary_normalized"))
    lo, hi, least, most = (jobs[name].to_numpy(float) for name in ("min_experience", "max_experience", "salary_min", "salary_max"))
    outside = np.where(years < lo, 0.4 - 0.1 * (lo - years), 0.4 - 0.05 * (years - hi))
    experience = np.where((years >= lo) & (years <= hi), 0.4, np.fmax(0.0, outside))

    code, levels = pd.factorize(own["education_lower"])
    graded = [0.25 if "master" in e or "s2" in e else 0.2 if "bachelor" in e or "s1" in e else 0.0 for e in levels]
    education = np.array([[0.3 if wanted in e else grade for wanted in jobs["preferred_education"]]
                          for e, grade in zip(levels, graded, strict=True)] + [[0.0] * len(jobs)])[code]

    with np.errstate(divide="ignore", invalid="ignore"):
        near = np.where((salary >= least) & (salary <= most), 0.3, np.where(salary < least, salary / least, least / salary))
    return experience + education + np.fmin(np.fmax(near, 0.1), 0.3)
