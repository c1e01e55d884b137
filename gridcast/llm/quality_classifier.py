"""Document quality from text, site and section by hierarchical empirical Bayes.

A logistic model reads each text's byte pairs. Sites and their sections then get quality
rates that shrink toward the level above, the more so the fewer documents they have, and
the rate of a document's section replaces the corpus rate as its prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.tables import keep
from gridcast.llm.word_arrays import text_blocks

PAIR_BINS = 1024
#: Most labelled documents the model is fitted on.
MOST_LABELLED = 4000


def text_features(column: pa.Array) -> np.ndarray:
    """Root shares of hashed byte pairs, how concentrated they are, and a constant."""
    out = np.zeros((len(column), PAIR_BINS + 2), np.float32)
    for row, data, bounds in text_blocks(column):
        n = len(bounds) - 1
        text = np.repeat(np.arange(n), np.diff(bounds))
        pairs = (data[:-1].astype(np.int64) * 31 + data[1:]) % PAIR_BINS
        inside = text[1:] == text[:-1]
        counts = np.bincount((text[1:] * PAIR_BINS + pairs)[inside], minlength=n * PAIR_BINS).reshape(n, PAIR_BINS)
        shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        out[row : row + n, :PAIR_BINS] = np.sqrt(shares)
        out[row : row + n, PAIR_BINS] = np.sqrt((shares**2).sum(axis=1))
    out[:, -1] = 1
    return out


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, penalty: float = 0.05, steps: int = 12) -> np.ndarray:
    """Weights of a logistic model, from at most ``most`` labelled documents.

    The sample follows a hash of the ids. ``docs`` has ``doc_id`` and ``text``, ``labels``
    ``doc_id`` and ``quality`` (1 good, 0 bad). Without labels of both kinds every weight
    is 0, so scores say nothing.
    """
    sample = keep(
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("quality"))
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most),
        "labelled-sample",
    )
    schema = T.StructType([T.StructField("quality", T.DoubleType()), T.StructField("features", T.BinaryType())])

    def features(batches):
        for batch in batches:
            rows = [x.tobytes() for x in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], names=schema.names)

    rows = docs.join(sample, "doc_id").select("text", "quality").mapInArrow(features, schema).collect()
    weights = np.zeros(PAIR_BINS + 2)
    y = np.array([r["quality"] for r in rows])
    if len(set(y)) < 2:
        return weights
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in rows]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        weights += np.linalg.solve(curve, slope)
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``site``, ``section`` and the text's ``log_odds`` of being good."""
    schema = T.StructType([docs.schema[c] for c in ("doc_id", "site", "section")] + [T.StructField("log_odds", T.DoubleType())])

    def scored(batches):
        for batch in batches:
            odds = np.clip(text_features(batch.column("text")) @ weights, -30, 30)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:3]), pa.array(odds)], names=schema.names)

    return docs.mapInArrow(scored, schema)


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the level above counts for, from how far the groups' rates differ."""
    n, rate = F.col("n"), F.col("good") / F.col("n")
    row = groups.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"), F.sum(n * (rate - mean) ** 2).alias("spread")
    ).first()
    noise = mean * (1 - mean)
    if not row["k"] or row["k"] < 2 or noise <= 0:
        return 1.0
    between = max((row["spread"] - (row["k"] - 1) * noise) / row["n"], noise / 1e4)
    return min(1e4, max(1.0, noise / between - 1))


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(bounded / (1 - bounded))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = MOST_LABELLED,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    section_column: str = "lang",
) -> DataFrame:
    """Per row: ``doc_id``, ``text_quality``, ``site_quality``, ``section_quality``,
    ``quality`` (all from 0 to 1) and ``kept`` (quality of 0.5 or more).

    A section's rate leaves out the document it is used for. Null sites and sections are
    groups like others; a null text counts as empty. Repeated rows each give a row. Other
    columns are ignored. No rows give no rows.
    """
    read = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
        F.col(site_column).alias("site"), F.col(section_column).alias("section"),
    )
    scores = keep(score(read, fit(read, labels, most_labelled)), "quality-scores")
    chance = 1 / (1 + F.exp(-F.col("log_odds")))
    sections = keep(
        scores.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good")), "section-sums"
    )
    sites = keep(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "site-sums")
    total = sites.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = total["good"] / total["n"] if total["n"] else 0.5
    by_site, by_section = _strength(sites, mean), _strength(sections, mean)

    site_rates = sites.select("site", ((F.col("good") + by_site * mean) / (F.col("n") + by_site)).alias("site_quality"))
    priors = keep(
        sections.join(site_rates, sections["site"].eqNullSafe(site_rates["site"]))
        .select(sections["site"].alias("_site"), sections["section"].alias("_section"), "n", "good", "site_quality"),
        "section-priors",
    )
    rest = (F.col("good") - chance + by_section * F.col("site_quality")) / (F.col("n") - 1 + by_section)
    joined = scores.join(priors, scores["site"].eqNullSafe(priors["_site"]) & scores["section"].eqNullSafe(priors["_section"]))
    evidence = F.col("log_odds") + _logit(F.col("section_quality")) - _logit(F.lit(mean))
    return (
        joined.select("doc_id", "log_odds", chance.alias("text_quality"), "site_quality", rest.alias("section_quality"))
        .withColumn("quality", 1 / (1 + F.exp(-evidence)))
        .select("doc_id", "text_quality", "site_quality", "section_quality", "quality", (F.col("quality") >= 0.5).alias("kept"))
    )
