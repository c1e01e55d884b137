"""Ranked search of many documents for many items by dense matrix products.

Each item is a column of term weights and each document a row of term impacts, cut into tiles
small enough for one product. Weights and impacts are whole numbers and a tile's partial sums
stay below 2**53, so double precision adds them exactly in any order. Of every tile only the
documents that can still be among an item's best are kept, equal scores included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.tables import keep
from gridcast.llm.word_arrays import LOWER, find_words, hash_words, text_blocks

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Different terms of the items that are searched for together, as sent to every task.
TERMS_PER_BLOCK = 1_000_000
DOCUMENTS_PER_TILE, TERMS_PER_TILE, ITEMS_PER_TILE = 1024, 2048, 256
#: An impact is below this, whatever the counts.
_IMPACT_LIMIT = 1_000_000


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashes of all terms and each text's first term (n + 1), by blocks of rows."""
    for row, data, bounds in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = find_words(data, bounds, _SEPARATORS)
        yield row, hash_words(data, starts, ends).view(np.int64), first


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` (its hash), each pair once."""
    schema = T.StructType([items.schema["item_id"], T.StructField("term", T.LongType())])

    def read(batches):
        for batch in batches:
            for row, terms, first in _terms(batch.column("text")):
                rows = pa.array(row + np.repeat(np.arange(len(first) - 1), np.diff(first)))
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(rows), pa.array(terms)], names=schema.names)

    return items.mapInArrow(read, schema).distinct()


def _item_blocks(terms: DataFrame) -> Iterator[DataFrame]:
    """``terms`` in blocks of whole items; a block of several items is within the limit."""
    blocks = terms.count() // TERMS_PER_BLOCK + 1
    while True:
        block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
        sizes = terms.groupBy(block.alias("block")).agg(F.count("*").alias("n"), F.countDistinct("item_id").alias("items")).collect()
        if all(s["n"] <= TERMS_PER_BLOCK or s["items"] <= 1 for s in sizes):
            break
        blocks *= 2
    for s in sizes:
        yield terms.where(block == s["block"])


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` terms in all, and ``terms`` (places in the vocabulary) with ``counts``."""
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("terms", numbers), T.StructField("counts", numbers)])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in batches:
            for row, terms, first in _terms(batch.column("text")):
                n = len(first) - 1
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hits = np.flatnonzero(known[place] == terms)
                owner = np.searchsorted(first, hits, "right") - 1
                pairs, counts = np.unique(owner * len(known) + place[hits], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(n + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs % len(known), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), pa.array(np.diff(first)), *lists], names=schema.names)

    return docs.mapInArrow(count, schema)


def _statistics(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents with each known term."""
    schema = T.StructType([T.StructField("term", T.IntegerType()), T.StructField("n", T.LongType())])

    def add(batches):
        # The last two places hold the totals.
        sums = np.zeros(size + 2, np.int64)
        for batch in batches:
            sums[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            n = batch.column("n").to_numpy()
            sums[size:] += (n > 0).sum(), n.sum()
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(sums[found])], names=schema.names)

    out = np.zeros(size + 2, np.int64)
    for term, n in counted.select("n", "terms").mapInArrow(add, schema).groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return int(out[size]), int(out[size + 1]), out[:size]


class _Best:
    """The ``limit`` best documents of each item so far, with equal scores by rising id."""

    def __init__(self, items: int, limit: int):
        self.limit = limit
        #: The score that a document must reach; every one above 0 until an item has enough.
        self.least = np.ones(items, np.int64)
        self.items, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, first_item: int, scores: np.ndarray) -> None:
        """Take in a tile's scores, one row per document."""
        least = self.least[first_item : first_item + scores.shape[1]]
        if len(scores) > self.limit:
            least = np.maximum(least, np.partition(scores, -self.limit, axis=0)[-self.limit])
        document, item = np.nonzero(scores >= least)
        items = np.concatenate([self.items, item + first_item])
        ids = np.concatenate([self.ids, ids[document]])
        scores = np.concatenate([self.scores, scores[document, item]])
        order = np.lexsort((ids, -scores, items))
        items, ids, scores = items[order], ids[order], scores[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        last = rank == self.limit - 1
        self.least[items[last]] = scores[last]
        good = rank < self.limit
        self.items, self.ids, self.scores = items[good], ids[good], scores[good]


class _ItemTiles:
    """Term weights of tiles of items, each over the terms that its items hold."""

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(items, kind="stable")
        self.items, self.terms, self.weights = items[order], terms[order], weights
        self.count = int(items.max(initial=-1)) + 1
        self.terms_per_tile = int(min(TERMS_PER_TILE, 2**53 // (_IMPACT_LIMIT * max(1, weights.max(initial=1)))))

    def __iter__(self) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
        """First item, number of items, and (terms, weights by term and item) of each tile."""
        for first in range(0, self.count, ITEMS_PER_TILE):
            a, b = np.searchsorted(self.items, [first, first + ITEMS_PER_TILE])
            width = min(ITEMS_PER_TILE, self.count - first)
            present, row = np.unique(self.terms[a:b], return_inverse=True)
            yield first, width, self._parts(present, row, self.items[a:b] - first, width)

    def _parts(self, present, row, item, width):
        for start in range(0, len(present), self.terms_per_tile):
            part = present[start : start + self.terms_per_tile]
            inside = (row >= start) & (row < start + len(part))
            tile = np.zeros((len(part), width))
            tile[row[inside] - start, item[inside]] = self.weights[part[row[inside] - start]]
            yield part, tile


def _score(counted: DataFrame, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, total: int, length: int, limit: int) -> DataFrame:
    """The best documents of each partition: ``item`` (its place), ``doc_id``, ``score``."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("item", "doc_id", "score")])
    shared = counted.sparkSession.sparkContext.broadcast((items, terms, weights))

    def score(batches):
        tiles = _ItemTiles(*shared.value)
        best = _Best(tiles.count, limit)
        # Where each known term stands in a tile; -1 for terms outside it.
        column = np.full(len(weights), -1)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_PER_TILE):
                part = batch.slice(start, DOCUMENTS_PER_TILE)
                held = part.column("terms").flatten().to_numpy()
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                m = 50 + (50 * part.column("n").to_numpy() * total) // length
                impact = (1_000_000_000 * counts) // (1000 * counts + 20 * m[owner])
                for first, width, weight_tiles in tiles:
                    scores = np.zeros((part.num_rows, width), np.int64)
                    for present, weight in weight_tiles:
                        column[present] = np.arange(len(present))
                        at = column[held]
                        inside = at >= 0
                        tile = np.zeros((part.num_rows, len(present)))
                        tile[owner[inside], at[inside]] = impact[inside]
                        scores += (tile @ weight).astype(np.int64)
                        column[present] = -1
                    best.add(part.column("doc_id").to_numpy(), first, scores)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.items, best.ids, best.scores)], names=schema.names)

    return counted.mapInArrow(score, schema)


def search(docs: DataFrame, items: DataFrame, limit: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per item its best documents: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``items`` holds ``item_id`` and ``text``; ``docs`` has whole-number ids. Terms are runs of
    ASCII letters and digits and characters beyond ASCII, with only A-Z in lower case. A term's
    weight falls with the documents that hold it, its impact rises with its count in the
    document and falls with the document's length. Equal scores rank by rising id. Items
    share no term with most documents; only scores above 0 count, so an item may have fewer
    than ``limit`` documents or none. A null or empty text has no term. Items of the same id
    are one item with the terms of all; a null item id is dropped. Documents without an id
    count in the statistics but are not listed; rows that repeat an id are listed each. Other
    columns are ignored. No rows on either side give no rows.

    Terms are compared by 64-bit hashes. Documents are read once for every million item terms.
    """
    read = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    wanted = items.select("item_id", F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL")
    found = None
    for block in _item_blocks(keep(_item_terms(wanted), "item-terms")):
        pairs = block.select("item_id", "term").toArrow()
        ids, item = np.unique(pairs.column("item_id").to_numpy(), return_inverse=True)
        vocabulary, term = np.unique(pairs.column("term").to_numpy(), return_inverse=True)
        counted = keep(_count_terms(read, vocabulary), "term-counts")
        total, length, holders = _statistics(counted, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        best = keep(
            _score(counted.where("doc_id IS NOT NULL AND size(terms) > 0"), item, term, weights, total, length, limit), "best-documents"
        )
        names = docs.sparkSession.createDataFrame(pa.table({"item_id": pa.array(ids), "item": pa.array(np.arange(len(ids)))}))
        ranked = _ranked(best, limit).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    if found is None:
        return wanted.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def _ranked(best: DataFrame, limit: int) -> DataFrame:
    """The best of all partitions, found in two steps so that no item is a hot task."""
    order = [F.col("score").desc(), F.col("doc_id")]
    group = F.pmod(F.spark_partition_id(), F.lit(64))
    first = best.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("item", "group").orderBy(*order)))
    last = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    return first.where(F.col("rank") <= limit).withColumn("rank", last).where(F.col("rank") <= limit)
