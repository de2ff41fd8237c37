"""Tables whose rows can be told apart whatever they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentrank.session import stored


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` as (row, doc): a number of its own for every row, and all its columns in one struct.

    The table is stored, so a row keeps its number however often it is read.
    Rows without an id and repeated rows stay apart, and no column of `docs`
    can clash with one that an operator adds.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
