"""Near duplicates by one-permutation MinHash.

Each document's set of word shingles is hashed once; the smallest hash in each of 256 bins
is its sketch, and empty bins borrow from a bin drawn at random (optimal densification).
Hashes of sketch rows put similar documents in the same buckets. In a bucket, a document
is first paired with the bucket's centre and with its neighbour only, so pairs grow with the
documents and not with the square of a group. Where that leaves a bucket in several classes,
the document that was alike to most of its partners is compared with the rest: copies that are
alike only to the text they were made from meet it there. Then those alike to the fewest are
compared with their whole bucket. Pairs are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.components import connected_components
from gridcast.llm.tables import keep
from gridcast.llm.word_arrays import LOWER, WHITE_SPACE, find_words, hash_words, mix, small_batches, text_blocks

BINS = 256
BANDS = 96
#: Documents alike to this share of their partners may hold a group together.
HUB_SHARE = 0.25
#: Turns after which large buckets of several classes are left, unless all pairs are wanted.
TURNS = 3
#: Chance that one band of two documents at the threshold agrees.
_BAND_CHANCE = 0.14

_random = np.random.default_rng(20)
#: For each bin, the order in which it asks the others for a value.
_DONORS = np.argsort(_random.random((BINS, BINS)), axis=1)


def _shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; none for a text without words."""
    order = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = find_words(data, bounds, WHITE_SPACE)
        hashes = hash_words(data, starts, ends)
        n = max(0, len(hashes) - words + 1)
        shingles = np.zeros(n, np.uint64)
        for k in range(words):
            shingles += hashes[k : k + n] * order[k]
        shingles = mix(shingles)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(shingles[a : b - words + 1])
            elif b > a:
                whole = (hashes[a:b] * order[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin. The hashes are in order, so each bin's first is it."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, values = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    filled[bins[first]], values[bins[first]] = True, shingles[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = _DONORS[empty]
        values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return values


def _band_layout(similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Bins of each band and their weights; bands hold more bins the higher the similarity."""
    rows = max(1, min(BINS, round(math.log(_BAND_CHANCE) / math.log(similarity)))) if similarity < 1 else 32
    random = np.random.default_rng(rows)
    bins = np.stack([random.choice(BINS, rows, replace=False) for _ in range(BANDS)])
    return bins, mix(np.arange(1, bins.size + 1, dtype=np.uint64)).reshape(bins.shape) | np.uint64(1)


def _sketch_table(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's 128-bit hash (``set_a``, ``set_b``) and ``bands``."""
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()),
         T.StructField("set_b", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    )
    bins, weights = _band_layout(similarity)

    def sketch(batches):
        for batch in small_batches(batches):
            sizes, digests, keys = [], [], []
            for shingles in _shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    keys.append(mix((_sketch(shingles)[bins] * weights).sum(axis=1, dtype=np.uint64)))
            sizes = np.array(sizes, np.int64)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=schema.names,
            )

    return docs.mapInArrow(sketch, schema)


def _bucket_pairs(batches):
    """Pairs within runs of equal keys: each row with its run's first and with the row before.

    ``centre`` tells the first kind from the second. A run may go on in the next partition,
    so the first rows of a partition's first and last run are also given with their key and
    without a partner.
    """
    last_key = centre = before = None
    opening = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("doc_id")
        n = len(keys)
        starts = np.diff(keys, prepend=keys[0]) != 0
        starts[0] = last_key is None or keys[0] != last_key
        if last_key is None:
            centre = before = ids.slice(0, 1)
            opening = (int(keys[0]), centre)
        # Places 0 and 1 hold the centre and the last row carried over.
        known = pa.concat_arrays([centre, before, ids])
        at = np.arange(n) + 2
        centres = np.maximum.accumulate(np.where(starts, at, 0))
        previous = np.where(at == 2, 1, at - 1)
        rest = np.flatnonzero(~starts)
        a = pa.array(np.concatenate([at[rest], at[rest]]))
        b = pa.array(np.concatenate([centres[rest], previous[rest]]))
        yield _pairs(known.take(a), known.take(b), pa.nulls(len(a), pa.int64()), np.arange(len(a)) < len(rest))
        centre, before, last_key = known.slice(int(centres[-1]), 1), ids.slice(n - 1, 1), int(keys[-1])
    if opening:
        ids = pa.concat_arrays([opening[1], centre])
        yield _pairs(ids, pa.nulls(2, ids.type), pa.array([opening[0], last_key]), np.ones(2, bool))


def _pairs(a: pa.Array, b: pa.Array, key: pa.Array, centre: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([a, b, key, pa.array(centre)], names=["a", "b", "key", "centre"])


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that share a bucket, each once, and whether one was its ``centre``."""
    id_type = sets.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("key", T.LongType()),
                           T.StructField("centre", T.BooleanType())])
    found = keep(
        sets.select("doc_id", F.explode("bands").alias("key"))
        .repartitionByRange("key", F.xxhash64("key", "doc_id"))
        .sortWithinPartitions("key", F.xxhash64("key", "doc_id"))
        .mapInArrow(_bucket_pairs, schema),
        "bucket-pairs",
    )
    edges = found.where("key IS NOT NULL").select("key", "a")
    joints = edges.join(edges.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b", F.lit(True))
    return (
        found.where("b IS NOT NULL").select("a", "b", "centre").union(joints)
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "centre")
        .groupBy("a", "b").agg(F.max("centre").alias("centre"))
    )


def _paired_sets(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The full shingle set of every document in a pair."""
    wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.BinaryType())])

    def to_sets(batches):
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in _shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=schema.names)

    return keep(docs.join(wanted, "doc_id", "left_semi").mapInArrow(to_sets, schema), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    columns = pairs.columns

    def similar(batches):
        for batch in small_batches(batches):
            fits = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                fits.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(columns).filter(pa.array(fits, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select(*columns, "x", "y").mapInArrow(similar, pairs.schema)


def _merged(classes: DataFrame, moves: DataFrame) -> DataFrame:
    """``classes`` after each class ``old`` became ``new``; ids without a class were their own."""
    moved = classes.join(moves, classes["component"] == moves["old"], "left").select(
        "id", F.coalesce("new", "component").alias("component")
    )
    return keep(moved.union(moves.join(classes, moves["old"] == classes["id"], "left_anti")), "classes")


def _moves(links: DataFrame) -> DataFrame:
    """The class ``new`` that each class ``old`` joins by links ``class_a``, ``class_b``."""
    found = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    return keep(found.select(F.col("id").alias("old"), F.col("component").alias("new")), "class-moves")


def _classes(pairs: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``component`` of every linked document, and the links ``a``, ``b`` with centres.

    Pairs with a bucket's centre are compared first. They join most of a group, so of the
    other pairs only those between different classes are left to compare.
    """
    to_centres = keep(_confirmed(pairs.where("centre").select("a", "b"), sets, percent), "centre-links")
    first = keep(connected_components(to_centres), "classes")
    a, b = (first.select(F.col("id").alias(x), F.col("component").alias(f"class_{x}")) for x in "ab")
    apart = keep(
        pairs.where("NOT centre").join(a, "a", "left").join(b, "b", "left")
        .select("a", "b", F.coalesce("class_a", "a").alias("class_a"), F.coalesce("class_b", "b").alias("class_b"))
        .where("class_a <> class_b"),
        "pairs-apart",
    )
    return _merged(first, _moves(keep(_confirmed(apart, sets, percent), "neighbour-links"))), to_centres


def _shares(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id`` and the ``share`` of its pairs with centres that are links, lower where pairs are few."""
    compared = pairs.where("centre").select("a", "b", F.lit(0).alias("link")).union(links.select("a", "b", F.lit(1)))
    return compared.select(F.explode(F.array("a", "b")).alias("doc_id"), "link").groupBy("doc_id").agg(
        (F.sum("link") / (F.sum(1 - F.col("link")) + 4)).alias("share")
    )


def _finish_buckets(
    classes: DataFrame, shares: DataFrame, tried: DataFrame, owners: DataFrame, sets: DataFrame, percent: int, all_pairs: bool
) -> DataFrame:
    """``classes`` after comparing pairs of a bucket that are not in one class.

    Each turn gives every bucket of several classes new centres and compares them with the
    bucket's rows of other classes. The first turn takes the row with the highest of ``shares``.
    Later ones take those with the lowest, four times as many as the turn before: few rows are
    left outside a group, and once they are compared with all others the bucket is done. A
    centre then leaves the bucket, so with ``all_pairs`` every bucket ends as one class or with
    every row compared; otherwise it ends after ``TURNS``, or one without links. Pairs in
    ``tried``, and those whose sizes alone rule out enough overlap, are not compared.
    """
    rows = (
        owners.join(sets.select("doc_id"), "doc_id", "left_semi").join(shares, "doc_id", "left")
        .join(classes, owners["doc_id"] == classes["id"], "left")
        .select(F.explode("bands").alias("key"), "doc_id", "n_shingles", F.coalesce("share", F.lit(0.0)).alias("share"),
                F.coalesce("component", "doc_id").alias("class"))
    )
    turn = 0
    while all_pairs or turn < TURNS:
        # The two rows of a pair have been compared before the first turn.
        mixed = keep(
            rows.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("key").alias("n"))
            .where("low <> high").where(F.col("n") > (1 if turn else 2)).select("key"),
            "mixed-buckets",
        )
        if mixed.isEmpty():
            return classes
        rows = keep(rows.join(mixed, "key", "left_semi"), "mixed-rows")
        slot = F.pmod(F.xxhash64("key", "doc_id"), F.lit(4 ** max(0, turn - 1)))
        order = F.struct((F.col("share") if turn else -F.col("share")).alias("share"), F.xxhash64("doc_id").alias("hash"))
        chosen = keep(
            rows.where(F.col("share") >= (0 if turn else HUB_SHARE)).groupBy("key", slot.alias("slot"))
            .agg(F.min(F.struct(order.alias("order"), "doc_id", "class", "n_shingles")).alias("centre"))
            .select("key", "centre"),
            "centres",
        )
        row, centre = F.struct("doc_id", "class"), F.struct("centre.doc_id", "centre.class")
        fewer, more = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
        pairs = keep(
            rows.join(chosen, "key").where((F.col("class") != F.col("centre.class")) & (100 * fewer >= percent * more))
            .select(F.least(row, centre).alias("x"), F.greatest(row, centre).alias("y"))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
                    F.col("x.class").alias("class_a"), F.col("y.class").alias("class_b"))
            .distinct().join(tried, ["a", "b"], "left_anti"),
            "star-pairs",
        )
        tried = tried.union(pairs.select("a", "b"))
        rows = rows.join(chosen.select("key", "centre.doc_id"), ["key", "doc_id"], "left_anti")
        found = keep(_confirmed(pairs, sets, percent), "star-links")
        if not found.isEmpty():
            moves = _moves(found)
            classes = _merged(classes, moves)
            rows = rows.join(moves, rows["class"] == moves["old"], "left").select(
                "key", "doc_id", "n_shingles", "share", F.coalesce("new", "class").alias("class")
            )
        elif turn and not all_pairs:
            break
        turn += 1
    return classes


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", all_pairs: bool = False
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``words``-word shingles overlap by ``percent``
    of their union or more. Words are runs without ASCII white space, A-Z in lower case. A
    text of fewer words is one shingle; a text without words, or null, is linked with
    nothing. ``component_id`` is the smallest id reachable over links, and that document
    is kept. Rows that repeat id and set give one row; a null id is linked with nothing.
    Other columns are ignored. No rows give no rows.

    Equal sets are always linked. About one in a thousand links at the threshold, and fewer
    above it, share no bucket and are missed. A bucket in which many documents stay apart is
    left after some turns, which may miss a link between two of them. ``all_pairs`` finds those
    too: such buckets are then compared until no pair is left, which takes time with the
    square of their size.
    """
    read = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = keep(_sketch_table(read, words, percent / 100), "sketches")
    in_sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = keep(
        in_sets.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("set_a", "set_b", "first.*"),
        "shingle-set-owners",
    )
    pairs = keep(_candidates(sets), "candidate-pairs")
    owners = sets.select("set_a", "set_b", "doc_id")
    full = _paired_sets(read, pairs, words)
    found, links = _classes(pairs, full, percent)
    found = _finish_buckets(found, _shares(pairs, links), pairs.select("a", "b"), sets, full, percent, all_pairs)
    classes = owners.join(found, owners["doc_id"] == found["id"], "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("class")
    )
    rows = sketches.select("doc_id", "n_shingles", "set_a", "set_b").distinct()
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("class")).otherwise(F.col("doc_id"))
    return rows.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One document of each group of near duplicates, all columns kept.

    An id with several texts stays when any of them does; rows are otherwise as given.
    """
    verdicts = near_duplicates(docs, words, percent, id_column, text_column)
    gone = keep(
        verdicts.groupBy("doc_id").agg(F.max("kept").alias("stays")).where("NOT stays").select(F.col("doc_id").alias("_gone")),
        "near-duplicates",
    )
    return docs.join(gone, docs[id_column] == gone["_gone"], "left_anti")
