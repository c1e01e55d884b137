"""From raw documents to packed training sequences.

``run(spark, folder)`` filters, deduplicates, mixes and packs the ``documents`` table. Each
stage's result is written below ``spark.checkpoint.dir`` before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm.exact_dedup import drop_exact_duplicates
from gridcast.llm.near_dedup import drop_near_duplicates
from gridcast.llm.packing import default_vocabulary, pack
from gridcast.llm.quality_rules import keep_good
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.tables import keep, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A shuffled mixture in which all sources weigh the same; documents may repeat."""
    return mix_sources(docs).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in token sequences."""
    return pack(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's ``documents``; gives the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
