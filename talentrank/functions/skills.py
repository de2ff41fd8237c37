"""Parsing of free-text skill cells into skill arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentrank.functions.text import let, strip_ws

# Delimiters tried in this order; the first one present splits the whole cell.
SKILL_DELIMITERS = (",", ";", "|", "\n", "\t")

_DELIMITER_PATTERNS = {",": ",", ";": ";", "|": r"\|", "\n": "\n", "\t": "\t"}


def parse_skills(col: Column) -> Column:
    """Form-export skill cell to an ordered array of skills.

    Null gives [].  The cell is stripped, one enclosing pair of square brackets
    and all quotes are removed, and it is split on the first delimiter present
    (comma, semicolon, pipe, newline, tab, in that priority).  Each piece is
    stripped, loses its square brackets, and is kept when longer than one
    character, so 'C' and 'R' are lost.  Case, order and repeats are kept.
    """
    def unbracket(t: Column) -> Column:
        inner = F.substr(t, F.lit(2), F.length(t) - F.lit(2))
        whole = F.when(t.startswith("[") & t.endswith("]") & (F.length(t) >= 2), inner).otherwise(t)
        return F.translate(whole, "'\"", "")

    def split_first(t: Column) -> Column:
        first, *rest = SKILL_DELIMITERS
        pieces = F.when(t.contains(first), F.split(t, _DELIMITER_PATTERNS[first]))
        for d in rest:
            pieces = pieces.when(t.contains(d), F.split(t, _DELIMITER_PATTERNS[d]))
        return pieces.otherwise(F.array(t))

    text = let(let(strip_ws(col), unbracket), split_first)
    cleaned = F.transform(text, lambda p: F.translate(strip_ws(p), "[]", ""))
    kept = F.filter(cleaned, lambda p: F.length(p) > 1)
    return F.when(col.isNull(), F.array().cast("array<string>")).otherwise(kept)


def intake_skills(col: Column) -> Column:
    """Bulk-import skill cell: split on commas only, strip pieces, drop empty ones.

    One-letter skills, case, order and repeats are kept.  Null gives [].
    """
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: F.length(p) > 0)


def skill_key(col: Column) -> Column:
    """Matching key of one skill: lower-cased and stripped of white space."""
    return strip_ws(F.lower(col))
