"""Size checks that decide whether a derived table may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A derived table is broadcast only below this many rows; above it the join
# shuffles (and AQE may still pick a broadcast from runtime statistics).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise `df` and mark it for broadcast when it has at most `max_rows` rows.

    The table is computed once (cached), counted, and either hinted for
    broadcast or returned for a shuffled join.  Used for tables whose size
    follows the data, such as the matches between job skills and the skill
    dictionary.
    """
    cached = df.persist()
    n = cached.count()
    return F.broadcast(cached) if n <= max_rows else cached
