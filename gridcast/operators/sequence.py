"""Previous-row values within ordered groups, without routing a whole group to one task.

The features of a season are the statistics of the same player's preceding qualifying
season. A plain ``Window.partitionBy(player).orderBy(year)`` would send every row of a
player to one task; if one name carries a third of the table, that task does a third of
the work. Instead the rows are range-partitioned on the full sort key, so a large group is
cut into balanced chunks, and the lag is taken within each chunk. The first row of a chunk
takes its predecessor from the last row of the nearest earlier non-empty chunk. Those
chunk tails form a table with one row per chunk, small by construction, which is
broadcast back.

Input rows must be distinct on (group, order) columns: collapse copies first
(``gridcast.operators.copies``). Every input row then yields a *first* row, whose
predecessor is the preceding distinct row, and, when it stands for several copies, a
*repeat* row of weight ``copies - 1`` whose predecessor is the row itself, because each
copy follows an identical one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.copies import COPIES
from gridcast.session import pin

REPEAT = "_repeat"


def chunk_count(df: DataFrame, chunks: int | None = None) -> int:
    """How many range partitions to cut an ordered table into."""
    if chunks:
        return chunks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def lag_in_sequence(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    lagged: dict[str, str],
    chunks: int | None = None,
) -> DataFrame:
    """Add, for each ``source -> target`` in ``lagged``, the predecessor's ``source``.

    The predecessor is the previous row of the same group in ascending order of
    ``order_cols``; the first row of a group, and every row whose group has a null
    key, gets nulls. Returns first and repeat rows as described in the module docstring,
    with ``_copies`` holding each row's weight and ``_repeat`` telling them apart.
    """
    keys = group_cols + order_cols
    sources = list(lagged)
    n_chunks = chunk_count(df, chunks)

    ranged = pin(
        df.repartitionByRange(n_chunks, *[F.col(k).asc() for k in keys])
        .withColumn("_chunk", F.spark_partition_id()),
        durable=False,
    )

    carried = F.struct(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)],
        *[F.col(s).alias(f"_v{i}") for i, s in enumerate(sources)],
    )
    within = Window.partitionBy("_chunk").orderBy(*[F.col(k).asc() for k in keys])

    tails = ranged.groupBy("_chunk").agg(
        F.max_by(carried, F.struct(*keys)).alias("_tail")
    )
    # One row per non-empty chunk: the earlier chunk's tail is this chunk's carry-in.
    carry = tails.select(
        "_chunk", F.lag("_tail").over(Window.orderBy("_chunk")).alias("_carry")
    )

    with_prev = (
        ranged.withColumn("_prev", F.lag(carried).over(within))
        .withColumn("_pos", F.row_number().over(within))
        .join(F.broadcast(carry), "_chunk", "left")
        .withColumn("_pred", F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev")))
    )

    same_group: Column = F.lit(True)
    for i, g in enumerate(group_cols):
        same_group = same_group & (F.col(f"_pred._g{i}") == F.col(g))
    same_group = F.coalesce(same_group, F.lit(False))

    base_cols = [c for c in df.columns if c != COPIES]
    first = F.struct(
        *[F.when(same_group, F.col(f"_pred._v{i}")).alias(lagged[s]) for i, s in enumerate(sources)],
        F.lit(1).cast("long").alias(COPIES),
        F.lit(0).alias(REPEAT),
    )
    repeat = F.struct(
        *[F.col(s).alias(lagged[s]) for s in sources],
        (F.col(COPIES) - 1).cast("long").alias(COPIES),
        F.lit(1).alias(REPEAT),
    )
    return (
        with_prev.select(*base_cols, F.inline(F.array(first, repeat)))
        .where(F.col(COPIES) > 0)
    )
