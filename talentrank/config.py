"""Defaults shared by the operators.

Values that decide rankings (weights, limits, default fills) live here so a
caller can override them per run.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from importlib import resources

# Cells a form export writes for "no value"; an exact match becomes null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Null fills applied before scoring (column -> default).
CANDIDATE_DEFAULTS = {
    "desired_position": "General",
    "experience": "Fresh Graduate",
    "education": "Bachelor",
    "major": "General",
    "skills": "",
    "address": "Unknown",
    "status": "Available",
}

# Defaults for optional columns that a bulk-import file lacks entirely.
INTAKE_DEFAULTS = {
    "phone": "",
    "address": "Not specified",
    "status": "Available",
    "experience": "Fresh Graduate",
    "education": "Bachelor",
    "major": "General",
    "salary_text": "8000000",
}

# Birth date given to every imported row, and the well-formed email rule.
INTAKE_BIRTH_DATE = _dt.date(1995, 1, 1)
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Reference date for ages, so that results do not drift with the clock.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)

MODEL_VERSION = "1.0"


@dataclass(frozen=True)
class Weights:
    """Weights of the four score components; they must sum to 1 within 0.01."""

    skills: float = 0.40
    content: float = 0.25
    collaborative: float = 0.20
    feature: float = 0.15

    def check(self) -> "Weights":
        total = self.skills + self.content + self.collaborative + self.feature
        if abs(total - 1.0) > 0.01:
            raise ValueError(f"score weights must sum to 1 (within 0.01), got {total:.4f}")
        return self


DEFAULT_WEIGHTS = Weights()


@dataclass(frozen=True)
class TextModelParams:
    """Vocabulary settings of one TF-IDF field."""

    min_n: int = 1
    max_n: int = 3
    max_terms: int = 3000
    max_doc_share: float = 0.95
    stop_words: frozenset = field(default_factory=frozenset)


def english_stop_words() -> frozenset:
    """The 318-word English stop list used for the content field."""
    text = resources.files("talentrank.resources").joinpath("english_stop_words.txt").read_text("utf-8")
    words = (w for line in text.splitlines() if not line.startswith("#") for w in line.split())
    return frozenset(words)


SKILLS_FIELD = TextModelParams(min_n=1, max_n=3, max_terms=3000)


def content_field(stop_words: frozenset | None = None) -> TextModelParams:
    return TextModelParams(
        min_n=1, max_n=2, max_terms=5000,
        stop_words=english_stop_words() if stop_words is None else frozenset(stop_words),
    )


# Latent skill model: the rank is min(MAX_RANK, min(N, S) - 1).
MAX_RANK = 50

# Shortlist size of a plain recommendation run.
DEFAULT_TOP_K = 5
