"""Birth-date parsing and age."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentrank.functions.text import let

DEFAULT_AGE = 25
MIN_AGE, MAX_AGE = 16, 65

# Accepted layouts in priority order: (regex, group of year, month, day).
_DATE_LAYOUTS = (
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", 1, 2, 3),  # year-month-day
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 3, 2, 1),  # day/month/year
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 3, 1, 2),  # month/day/year
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", 3, 2, 1),  # day-month-year
)


def _layout_date(col: Column, pattern: str, gy: int, gm: int, gd: int) -> Column:
    y = F.regexp_extract(col, pattern, gy)
    m = F.regexp_extract(col, pattern, gm)
    d = F.regexp_extract(col, pattern, gd)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(col.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_birth_date(col: Column) -> Column:
    """First layout that yields a real calendar date, else null."""
    return F.coalesce(*[_layout_date(col, *layout) for layout in _DATE_LAYOUTS])


def age_at(birth: Column, as_of: _dt.date) -> Column:
    """Whole years from `birth` to `as_of`; a 29 February birthday counts from 29 February."""
    before_birthday = (F.lit(as_of.month) < F.month(birth)) | (
        (F.lit(as_of.month) == F.month(birth)) & (F.lit(as_of.day) < F.dayofmonth(birth))
    )
    return F.lit(as_of.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def candidate_age(col: Column, as_of: _dt.date) -> Column:
    """Age clamped to 16..65; null or unparseable birth dates give 25."""
    def clamp(birth: Column) -> Column:
        age = F.least(F.greatest(age_at(birth, as_of), F.lit(MIN_AGE)), F.lit(MAX_AGE))
        return F.when(birth.isNull(), F.lit(DEFAULT_AGE)).otherwise(age)

    return let(parse_birth_date(col), clamp).cast("int")
