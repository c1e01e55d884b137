"""Readers for the Parquet tables the jobs consume.

Each reader returns a lazy DataFrame; Spark prunes unused columns and pushes filters into
the Parquet scan, so callers should select and filter instead of reading everything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("plays", "season_totals", "games", "teams")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "plays")


def read_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "season_totals")


def read_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "games")


def read_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "teams")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Write ``df`` as Parquet and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
