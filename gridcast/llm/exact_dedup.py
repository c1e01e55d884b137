"""Exact duplicates by progressive refinement.

Texts can only be equal when their lengths are, then their first characters, then the
whole. Each round keeps the rows whose key still repeats, so the full digest is computed
for the texts that are left after two rounds over narrow rows. Groups are found by
aggregation with partial sums; a text held by a third of all rows is never gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import keep, text_or_empty

#: White-space runs that are not already one blank.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_ROW = ["doc_id", "length", "prefix_hash"]


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space replaced by one blank; null is empty."""
    return F.regexp_replace(text_or_empty(text), _UNEVEN_SPACE, " ")


def _repeating(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` occur more than once."""
    repeated = keep(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys), "repeated")
    return rows.join(repeated, keys, "left_semi")


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", prefix_chars: int = 256) -> DataFrame:
    """Each distinct id and text: ``doc_id``, ``length``, ``prefix_hash`` and ``digest``, the SHA-256 of the normalised text."""
    text = docs.select(F.col(id_column).alias("doc_id"), normalised(text_column).alias("text"))
    return text.select(
        "doc_id", F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash"),
        F.sha2("text", 256).alias("digest"),
    ).distinct()


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", prefix_chars: int = 256
) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``length``, ``prefix_hash``.

    Texts are equal when they agree after white-space normalisation; null counts as empty.
    Of equal texts the smallest id stays; a null id stays only when its group has no other.
    Rows that repeat both id and text give one result row and count singly in
    ``group_size``. Other columns are ignored. No rows give no rows.
    """
    text = normalised(text_column)
    source = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    marks = keep(
        source.select(
            "doc_id",
            F.length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash"),
        ),
        "text-marks",
    )
    same_length = keep(_repeating(marks, ["length"]), "same-length")
    suspects = keep(_repeating(same_length, ["length", "prefix_hash"]).select("doc_id").distinct(), "same-prefix")

    members = keep(
        source.join(suspects, source["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
        .select(
            "doc_id",
            F.length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash"),
            F.sha2("text", 256).alias("digest"),
        )
        .groupBy(*_ROW, "digest")
        .agg(F.count(F.lit(1)).alias("copies")),
        "digests",
    )
    groups = keep(
        members.groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .where("group_size > 1"),
        "equal-texts",
    )
    found = members.join(groups, "digest").select(*_ROW, "keep_id", "group_size")
    rows = marks.select(*_ROW).distinct()
    alone = found["group_size"].isNull()
    return rows.join(found, _same(rows, found, _ROW), "left").select(
        rows["doc_id"],
        F.when(alone, rows["doc_id"]).otherwise(found["keep_id"]).alias("keep_id"),
        F.coalesce(found["group_size"], F.lit(1)).cast("long").alias("group_size"),
        (alone | rows["doc_id"].eqNullSafe(found["keep_id"])).alias("kept"), rows["length"], rows["prefix_hash"],
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns kept; repeated rows stay once."""
    verdicts = keep(exact_duplicates(docs, id_column, text_column), "exact-verdicts")
    gone = keep(
        verdicts.groupBy("doc_id").agg(F.max("kept").alias("stays")).where("NOT stays").select(F.col("doc_id").alias("_gone")),
        "exact-copies",
    )
    left = docs.join(gone, docs[id_column].eqNullSafe(gone["_gone"]), "left_anti")
    ids = docs.groupBy(id_column).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return left if ids.isEmpty() else left.dropDuplicates()
