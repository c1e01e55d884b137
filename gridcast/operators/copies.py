"""Collapsed tables: distinct rows with a multiplicity.

Season workbooks repeat some rows verbatim. Jobs collapse such copies into one row with a
``_copies`` count as early as possible, so that a group of copies, however large, is one
row in every shuffle, window and sort. The count travels along and weights the split and
the fits; rows are expanded back only where a result lists one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"


def collapse(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Group identical rows (null equal to null, NaN equal to NaN) and count them.

    The aggregation combines on the map side, so copies shrink before they are shuffled.
    """
    columns = list(columns or df.columns)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand(df: DataFrame, weight_col: str = COPIES, keep_weight: bool = False) -> DataFrame:
    """One row per unit of ``weight_col``; rows of weight 0 disappear.

    The rows are generated by a streaming generator inside each task, so even a very
    large count never has to fit in memory.
    """
    out = df.where(F.col(weight_col) > 0).withColumn(
        "_unit", F.explode(F.sequence(F.lit(1).cast("long"), F.col(weight_col).cast("long")))
    ).drop("_unit")
    return out if keep_weight else out.drop(weight_col)
