"""Text normalisation and tokenisation as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is a Unicode letter, a Unicode number or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"

# Every character that Unicode calls white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a Column -> Column function).

    Catalyst inlines a column that is referenced several times; binding it to
    a lambda variable keeps an expensive value (a regex result, say) from
    being recomputed for every reference.
    """
    return F.transform(F.array(value), body)[0]


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space (tabs, non-breaking spaces...) at both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalize_text(col: Column) -> Column:
    """Lower-case, spell out '&', '+' and '#', and keep word runs joined by one space.

    Null gives ''.  'C++' becomes 'c plus plus', 'C#' 'csharp', 'R&D' 'r and d'.
    """
    s = F.lower(F.coalesce(col, F.lit("")))
    for sign, word in (("&", " and "), ("+", " plus "), ("#", "sharp ")):
        s = F.replace(s, F.lit(sign), F.lit(word))
    s = F.regexp_replace(s, NON_WORD_RUN, " ")
    return F.trim(s)


def raw_tokens(text: Column) -> Column:
    """Runs of two or more word characters of any text (no normalisation first)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_CHAR + "{2,}"), 0)


def remove_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop the tokens that are in `words` (an exact, case-sensitive set test)."""
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*words))


def ngrams(tokens: Column, n: int) -> Column:
    """All runs of n consecutive tokens joined by a space; [] when there are fewer than n."""
    size = F.size(tokens)
    grams = F.transform(
        F.sequence(F.lit(0), size - F.lit(n)),
        lambda i: F.array_join(F.slice(tokens, i + 1, F.lit(n)), " "),
    )
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_range(tokens: Column, min_n: int, max_n: int) -> Column:
    """Concatenation of the n-grams for n = min_n .. max_n.

    The token array is bound once: inside the n-gram lambdas it would
    otherwise be recomputed for every position of every document.
    """

    def grams(t: Column) -> Column:
        parts = [ngrams(t, n) for n in range(min_n, max_n + 1)]
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    return let(tokens, grams)
