"""Numeric parsers and display labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentrank.functions.text import let

SALARY_FLOOR = 2_000_000
SALARY_CEILING = 100_000_000
SALARY_UNKNOWN = 5_000_000


def experience_years(col: Column) -> Column:
    """First integer directly followed (after optional blanks) by 'tahun', 'year' or 'years'.

    The text is lower-cased first; no match or null gives 0.
    """
    digits = F.regexp_extract(F.lower(F.coalesce(col, F.lit(""))), r"(?U)([0-9]+)\s*(?:tahun|years?)", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def normalize_salary(col: Column) -> Column:
    """Free-text salary in rupiah, guessing millions or thousands from the size.

    Commas and full stops are deleted and the first digit run taken as v.
    v < 1,000 is millions, v < 100,000 thousands; the result is clamped to
    2,000,000..100,000,000.  Null or no digits gives 5,000,000.
    """
    def in_rupiah(v: Column) -> Column:
        scaled = F.when(v < 1_000, v * 1_000_000).when(v < 100_000, v * 1_000).otherwise(v)
        return F.when(v.isNull(), F.lit(SALARY_UNKNOWN)).otherwise(F.least(F.greatest(scaled, F.lit(SALARY_FLOOR)), F.lit(SALARY_CEILING)))

    digits = F.regexp_extract(F.translate(F.coalesce(col, F.lit("")), ",.", ""), "0*([0-9]+)", 1)
    value = let(digits, lambda d: F.when(F.length(d) > 15, F.lit(10 ** 15)).otherwise(d.try_cast("bigint")))
    return let(value, in_rupiah).cast("bigint")


def _tenths_of_million(v: Column) -> Column:
    """v / 1,000,000 rounded to one decimal the way the nearest double rounds, in tenths.

    Away from a decimal tie this is integer arithmetic.  At a tie (x.x5 million)
    the answer depends on whether the double nearest to (2q + 1) / 20 lies below,
    on or above it, which the remainder of (2q + 1) * 2^(52 - e) modulo 20 tells
    exactly in 64-bit integers (e is the binary exponent); an exact tie goes to
    the even tenth.
    """
    q = F.floor(v / F.lit(100_000)).cast("bigint")
    r = v - q * F.lit(100_000)
    odd = q * F.lit(2) + F.lit(1)
    exponent = F.floor(F.log2(odd.cast("double") / F.lit(20.0))).cast("int")
    rem = F.pmod(F.call_function("shiftleft", odd, F.lit(52) - exponent), F.lit(20))
    at_tie = (
        F.when(rem == 0, F.when(q % 2 == 0, q).otherwise(q + 1))
        .when(rem < 10, q)
        .when(rem > 10, q + 1)
        .otherwise(q)
    )
    return F.when(r < 50_000, q).when(r > 50_000, q + 1).otherwise(at_tie)


def salary_label(col: Column) -> Column:
    """'Rp 7.2M' from one million up, otherwise 'Rp 950,000' with comma separators.

    The decimal is the exact double quotient v / 1,000,000 rounded to nearest,
    ties to even, so 7,250,000 gives 'Rp 7.2M' and 8,050,000 'Rp 8.1M'.
    """
    return let(col.cast("bigint"), _label)


def _label(v: Column) -> Column:
    big = let(_tenths_of_million(v), lambda tenths: F.concat(
        F.lit("Rp "), F.floor(tenths / 10).cast("bigint").cast("string"),
        F.lit("."), (tenths % 10).cast("string"), F.lit("M"),
    ))
    small = F.concat(F.lit("Rp "), F.format_number(v, 0))
    return F.when(v.isNull(), F.lit(None)).when(v >= 1_000_000, big).otherwise(small)


def score_band(col: Column) -> Column:
    """Display band of a percentage score."""
    return (
        F.when(col >= 80, "excellent")
        .when(col >= 60, "good")
        .when(col >= 40, "average")
        .otherwise("poor")
    )


def percent_1dp(col: Column) -> Column:
    """100 x score, first rounded to 9 decimals, then to one decimal with ties to even."""
    return F.bround(F.round(col * F.lit(100.0), 9), 1)


def rank_key(col: Column) -> Column:
    """Score rounded to 9 decimals, so that float noise never decides a rank."""
    return F.round(col, 9)
