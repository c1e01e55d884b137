"""Joins against dimension tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on, how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, broadcasting the dimension when it is small.

    The dimension's row count is measured first. Under the limit it is broadcast, so a
    key that covers a third of the facts (one franchise, say) never lands in one task.
    Above it, the join is left to the planner, whose adaptive skew handling splits hot
    partitions of the fact side.
    """
    if dimension.limit(limit + 1).count() <= limit:
        return facts.join(F.broadcast(dimension), on, how)
    return facts.join(dimension, on, how)
