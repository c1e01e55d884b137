"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.exact_dedup import exact_duplicates, text_digests
from gridcast.llm.lexical_search import search
from gridcast.llm.license_scan import scan_licences
from gridcast.llm.line_dedup import drop_boilerplate
from gridcast.llm.near_dedup import near_duplicates
from gridcast.llm.packing import default_vocabulary, pack
from gridcast.llm.piece_encoding import decode_ids, encode_texts
from gridcast.llm.piece_encoding import default_vocabulary as default_pieces
from gridcast.llm.quality_classifier import classify
from gridcast.llm.quality_rules import judge
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.tables import read_table
from gridcast.llm.token_counts import count_tokens, default_scores
from gridcast.llm.url_rules import judge_urls
from gridcast.llm.whitening import whiten


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, with the SHA-256 digest of its normalised text."""
    docs = read_table(spark, folder, "documents")
    found, digests = exact_duplicates(docs), text_digests(docs)
    same = reduce(lambda a, b: a & b, (found[c].eqNullSafe(digests[c]) for c in ("doc_id", "length", "prefix_hash")))
    return found.join(digests, same).select(found["doc_id"], "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in packed sequences, with a checksum of their tokens."""
    return pack(read_table(spark, folder, "documents"), default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its text, source and language."""
    return classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that are common within their source."""
    return drop_boilerplate(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in documents."""
    return scan_licences(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it passes the rules."""
    return judge(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram-model tokens of each document."""
    return count_tokens(read_table(spark, folder, "documents"), default_scores())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled mixture, as large as the corpus, in which all sources weigh the same."""
    return mix_sources(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's 16 main components, scaled to equal variance."""
    return whiten(read_table(spark, folder, "embeddings"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    pieces = default_pieces()
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), pieces), pieces)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
