"""Unit cases for the column expressions, with values worked out from the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentrank.functions import dates, numbers, skills, text
from talentrank.operators import features


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("cell,expected", [
    (None, []),
    ("['SQL', 'Excel']", ["SQL", "Excel"]),
    ("SQL; Excel, PHP", ["SQL; Excel", "PHP"]),
    ("C, R, Go", ["Go"]),
    ("SQL, sql", ["SQL", "sql"]),
    ("  SQL|Excel|  Power BI ", ["SQL", "Excel", "Power BI"]),
    ("Python\nSQL", ["Python", "SQL"]),
    ("[ ]", []),
    ("a,[ b ],cc", [" b ", "cc"]),
    (" Tableau ", ["Tableau"]),
])
def test_parse_skills(spark, cell, expected):
    assert one(spark, skills.parse_skills, cell) == expected


@pytest.mark.parametrize("raw,expected", [
    ("C++", "c plus plus"), ("C#", "csharp"), ("R&D", "r and d"), ("Node.js", "node js"),
    ("UI/UX", "ui ux"), (None, ""), ("  Análisis\tde  DATOS ", "análisis de datos"), ("a_b-c", "a_b c"),
])
def test_normalize_text(spark, raw, expected):
    assert one(spark, text.normalize_text, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2 Tahun", 2), ("1 year, then 4 years", 1), ("2-3 years", 3), ("1.5 years", 5), ("5+ years", 0),
    ("6 bulan", 0), ("Fresh Graduate", 0), ("9years", 9), (None, 0), ("12  YEARS", 12),
])
def test_experience_years(spark, raw, expected):
    assert one(spark, numbers.experience_years, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2000-02-29", 24), ("01/03/1990", 34), ("12/25/1990", 34), ("5-1-1990", 35), ("2020-01-01", 16),
    ("1940-01-01", 65), ("31/02/1990", 25), (None, 25), (" 1990-01-01", 25), ("1990-01-01 00:00:00", 25),
    ("21 Nov 1996", 25),
])
def test_candidate_age(spark, raw, expected):
    assert one(spark, lambda c: dates.candidate_age(c, dt.date(2025, 2, 28)), raw) == expected


def test_leap_birthday_counts_from_29_february(spark):
    assert one(spark, lambda c: dates.candidate_age(c, dt.date(2024, 2, 29)), "2000-02-29") == 24
    assert one(spark, lambda c: dates.candidate_age(c, dt.date(2024, 2, 28)), "2000-02-29") == 23


@pytest.mark.parametrize("raw,expected", [
    ("Rp 8.000.000", 8_000_000), ("5-7 juta", 5_000_000), ("7500", 7_500_000), ("1,5 juta", 15_000_000),
    ("500", 100_000_000), ("500.000", 2_000_000), ("nego", 5_000_000), (None, 5_000_000),
    ("9" * 40, 100_000_000), ("0", 2_000_000),
])
def test_normalize_salary(spark, raw, expected):
    assert one(spark, numbers.normalize_salary, raw) == expected


@pytest.mark.parametrize("value,expected", [
    (7_250_000, "Rp 7.2M"), (8_000_000, "Rp 8.0M"), (950_000, "Rp 950,000"), (8_050_000, "Rp 8.1M"),
    (8_350_000, "Rp 8.3M"), (7_750_000, "Rp 7.8M"), (100_000_000, "Rp 100.0M"),
])
def test_salary_label(spark, value, expected):
    assert one(spark, numbers.salary_label, value, "bigint") == expected
    assert expected == f"Rp {value / 1e6:.1f}M" or value < 1_000_000


def test_salary_label_matches_float_formatting_on_every_tie(spark):
    df = spark.range(1_000_000, 120_000_001, 50_000).select("id", numbers.salary_label(F.col("id")).alias("l"))
    for row in df.collect():
        assert row.l == f"Rp {row.id / 1e6:.1f}M"


@pytest.mark.parametrize("score,band", [(80.0, "excellent"), (112.0, "excellent"), (79.9, "good"), (40.0, "average"), (39.9, "poor")])
def test_score_band(spark, score, band):
    assert one(spark, numbers.score_band, score, "double") == band


def feature_parts(spark, years, edu, salary, lo=2, hi=8, pref="Bachelor", smin=12_000_000, smax=25_000_000):
    df = spark.createDataFrame(
        [(years, edu, salary, lo, hi, pref, smin, smax)],
        "experience_years int, education string, expected_salary_normalized bigint, min_experience int, "
        "max_experience int, preferred_education string, salary_min bigint, salary_max bigint",
    )
    return df.select(*features.feature_columns()).first()


@pytest.mark.parametrize("years,expected", [(0, 0.2), (2, 0.4), (10, 0.3), (20, 0.0)])
def test_experience_part(spark, years, expected):
    assert feature_parts(spark, years, "Bachelor", 15_000_000).experience_part == pytest.approx(expected)


@pytest.mark.parametrize("edu,expected", [("Bachelor (S1)", 0.3), ("Master (S2)", 0.25), ("S1", 0.2), ("Doctorate (S3)", 0.0)])
def test_education_part(spark, edu, expected):
    assert feature_parts(spark, 3, edu, 15_000_000).education_part == pytest.approx(expected)


@pytest.mark.parametrize("salary,expected", [(2_000_000, 1 / 6), (5_000_000, 0.3), (30_000_000, 0.3), (60_000_000, 0.2), (100_000_000, 0.12)])
def test_salary_part(spark, salary, expected):
    assert feature_parts(spark, 3, "Bachelor", salary).salary_part == pytest.approx(expected)


def test_open_bounds_default(spark):
    row = feature_parts(spark, 50, "High School", 5_000_000, lo=None, hi=None, pref=None, smin=None, smax=None)
    assert (row.experience_part, row.education_part, row.salary_part) == (0.4, 0.3, 0.3)


def test_all_unicode_white_space_is_stripped(spark):
    assert one(spark, text.strip_ws, "\u3000\x85 \u2003a\u00a0b\u2028\x1f\t\r\n") == "a\u00a0b\u2028\x1f"
