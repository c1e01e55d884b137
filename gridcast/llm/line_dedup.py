"""Dropping boilerplate lines by how common they are within their site.

A line's share is the number of the site's pages that hold it over the number of its
pages. The lines above the limit are few by nature: a site whose pages hold k distinct
lines on average has at most k / ratio of them, so each site's list fits in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import bind, keep, text_or_empty


def _hash(line: Column) -> Column:
    """A line's hash without the ASCII white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\n\v\f\r")))


def boilerplate_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``whole`` (the site), ``lines``: hashes of the lines on over ``ratio`` of the site's pages."""
    lines = pages.select(
        "site",
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _hash))).alias("line"),
    )
    blank = F.xxhash64(F.lit(""))
    common = (
        lines.where(F.col("line") != blank)
        .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_pages)
    )
    totals = pages.groupBy(F.col("site").alias("whole")).agg(F.count(F.lit(1)).alias("total"))
    return (
        common.join(totals, F.col("site").eqNullSafe(F.col("whole")))
        .where(F.col("n") > ratio * F.col("total"))
        .groupBy("whole").agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    ratio: float = 0.05,
    least_pages: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Per page: ``doc_id``, ``site``, ``text`` without boilerplate, ``n_lines``, ``n_dropped``.

    Lines are compared without surrounding white space; blank lines stay. A line needs
    ``least_pages`` pages besides the ratio, so small sites keep theirs. Pages without a
    site form one site. A null text counts as empty. Repeated rows count as pages of their
    own and each give a row. Other columns are ignored. No rows give no rows.
    """
    read = pages.select(
        F.col(id_column).alias("doc_id"), F.col(site_column).alias("site"), text_or_empty(text_column).alias("text")
    )
    found = keep(boilerplate_lines(read, ratio, least_pages), "boilerplate")
    split = F.split("text", "\n")
    # The site's list is searched once a page; only the lines found in it are compared again.
    own = F.array_intersect(F.transform(split, _hash), found["lines"])
    left = F.when(found["lines"].isNull(), split).otherwise(
        bind(own, lambda gone: F.filter(split, lambda line: ~F.array_contains(gone, _hash(line))))
    )
    return (
        read.join(found, read["site"].eqNullSafe(found["whole"]), "left")
        .select("doc_id", "site", left.alias("left"), F.size(split).alias("n_lines"))
        .select(
            "doc_id", "site", F.array_join("left", "\n").alias("text"),
            "n_lines", (F.col("n_lines") - F.size("left")).alias("n_dropped"),
        )
    )
