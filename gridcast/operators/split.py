"""An exact, repeatable train/holdout split that does not depend on partitioning.

Rows are ordered by the lowercase hex MD5 digest of ``'<seed>|<Name>|<Year>'``, then by
Name and Year (and, for a fixed total order, by the workbook position and the
first/repeat flag); the first ``floor(fraction * n)`` rows of each split group train.

A global ``row_number`` would sort everything in one task. Here rows are range-partitioned
on the whole order, so even one name and year with very many rows is cut into chunks.
Per-chunk weights form a small table whose running totals give each chunk's offset, and a
window inside each chunk adds the local running weight. The input is a collapsed table, so
a weighted row can straddle the boundary: its first ``train`` copies train and the rest are held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.copies import COPIES
from gridcast.operators.sequence import chunk_count
from gridcast.positions import SPLIT_SEED, TRAIN_FRACTION
from gridcast.session import pin

TRAIN_N = "_train_n"
TEST_N = "_test_n"


def split_digest(seed: int, name_col: str = "Name", year_col: str = "Year"):
    """The digest that orders rows; a null name or year counts as empty, so no row is lost."""
    text = F.concat(
        F.lit(f"{seed}|"), F.coalesce(name_col, F.lit("")), F.lit("|"), F.coalesce(F.col(year_col).cast("string"), F.lit(""))
    )
    return F.md5(F.encode(text, "UTF-8"))


def train_size(n):
    """Training rows for ``n`` rows: ``floor(0.75 n)`` for the default fraction."""
    return F.floor(n * F.lit(TRAIN_FRACTION)).cast("long")


def exact_split(
    df: DataFrame,
    split_by: list[str],
    tiebreak: list[str],
    seed: int = SPLIT_SEED,
    fraction: float = TRAIN_FRACTION,
    weight_col: str = COPIES,
) -> DataFrame:
    """Add ``_train_n`` and ``_test_n``: how many copies of each row train or hold out."""
    order = ["_digest", "Name", "Year", *tiebreak]
    # Kept, because chunk numbers must be the same wherever the rows are read.
    chunked = pin(
        df.withColumn("_digest", split_digest(seed))
        .repartitionByRange(chunk_count(df), *split_by, *order)
        .withColumn("_chunk", F.spark_partition_id()),
        durable=False,
    )
    by_group = Window.partitionBy(*split_by)
    earlier = by_group.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunked.groupBy(*split_by, "_chunk").agg(F.sum(weight_col).alias("_chunk_n")).select(
        *[F.col(c).alias(f"_of_{c}") for c in split_by],
        F.col("_chunk").alias("_of_chunk"),
        F.coalesce(F.sum("_chunk_n").over(earlier), F.lit(0)).alias("_offset"),
        F.floor(F.sum("_chunk_n").over(by_group) * F.lit(fraction)).cast("long").alias("_train_total"),
    )
    within = (
        Window.partitionBy(*split_by, "_chunk").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = F.col("_chunk") == F.col("_of_chunk")
    for c in split_by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    # One row per chunk, and one more per border between split groups.
    placed = chunked.join(F.broadcast(offsets), same).withColumn(
        "_before", F.col("_offset") + F.sum(weight_col).over(within) - F.col(weight_col)
    )
    train = F.least(
        F.greatest(F.col("_train_total") - F.col("_before"), F.lit(0)), F.col(weight_col)
    ).cast("long")
    return (
        placed.withColumn(TRAIN_N, train)
        .withColumn(TEST_N, (F.col(weight_col) - F.col(TRAIN_N)).cast("long"))
        .drop("_digest", "_chunk", "_of_chunk", "_offset", "_train_total", "_before", *[f"_of_{c}" for c in split_by])
    )


def split_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """Expand a split collapsed table into one row per input row with ``is_train``."""
    parts = F.array(
        F.struct(F.lit(True).alias("is_train"), F.col(TRAIN_N).alias("_n")),
        F.struct(F.lit(False).alias("is_train"), F.col(TEST_N).alias("_n")),
    )
    return (
        df.select(*keep, F.inline(parts))
        .where(F.col("_n") > 0)
        .withColumn("_unit", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
        .drop("_unit", "_n")
    )
