"""Packing documents into token sequences whose sources keep target proportions.

Each source's documents form a queue. Deficit round-robin serves the queues in windows of
many sequences: a source's turn places the whole documents that its share of the windows so
far covers, and what is left over is carried to its next turn. So a document's window follows
from its place in the queue alone, and windows and partitions carry the same deficits as one
long run would without waiting for one another.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.tables import keep
from gridcast.llm.word_arrays import WHITE_SPACE, find_words, hash_words, small_batches, text_blocks

#: The vocabulary's rule for cutting text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = np.arange(256) == 32
#: Windows whose running total one task takes.
WINDOWS_PER_GROUP = 4096
#: Distinct words whose ids are remembered between blocks.
REMEMBERED_WORDS = 2_000_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    opens = np.zeros(max(merges.values()) + 1, bool)
    opens[[rank for token, rank in merges.items() if token.startswith(b" ")]] = True
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}), opens


def _needs_whole(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts that can't be cut before each blank: ones where white space meets a blank."""
    blanks = np.flatnonzero(data == 32)
    ends = np.zeros(len(data) + 1, bool)
    ends[bounds] = True
    after = np.where(ends[blanks + 1], 32, data[np.minimum(blanks + 1, len(data) - 1)])
    before = np.where(ends[blanks], 0, data[np.maximum(blanks - 1, 0)])
    # C2, E1, E2 and E3 open the other white-space characters; 80 and up may end one.
    wide = np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3]) & (WHITE_SPACE[before] | (before >= 0x80))
    odd = blanks[WHITE_SPACE[after] | wide]
    whole = np.zeros(len(bounds) - 1, bool)
    whole[np.searchsorted(bounds, odd, "right") - 1] = True
    return whole


class WordTokens:
    """Token ids of the words met so far, each with a blank before it.

    Beyond ``REMEMBERED_WORDS`` the memory starts anew; results do not depend on it.
    """

    def __init__(self, ranks: bytes):
        self.encoding, self.opens = _encoding(ranks)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids begin in ``self.ids``, and how many there are."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        distinct, at, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        begin, count = self._encode(data, starts[at[new]], ends[at[new]])
        self.hashes = np.insert(self.hashes, place[new], distinct[new])
        self.begin = np.insert(self.begin, place[new], begin)
        self.count = np.insert(self.count, place[new], count)
        found = np.searchsorted(self.hashes, distinct)[which]
        return self.begin[found], self.count[found]

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call; a blank opens a token, which tells the words apart."""
        sizes = ends - starts + 1
        first = np.cumsum(sizes) - sizes
        text = data[np.maximum(np.arange(sizes.sum()) - np.repeat(first - starts + 1, sizes), 0)]
        text[first] = 32
        ids = np.array(self.encoding.encode_ordinary(_decode(text)), np.uint32)
        opening = np.flatnonzero(self.opens[ids])
        if len(opening) != len(starts):
            raise ValueError("the vocabulary joins words across blanks")
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        begin = opening + self.used
        self.used += len(ids)
        return begin, np.diff(opening, append=len(ids))


@lru_cache(maxsize=1)
def _word_tokens(ranks: bytes) -> WordTokens:
    return WordTokens(ranks)


def encode_texts(column: pa.Array, ranks: bytes) -> list[np.ndarray]:
    """Token ids of each text.

    A blank before a word always opens a token, so each distinct word is encoded once and
    texts are put together from their words' ids by index.
    """
    known = _word_tokens(ranks)
    encode = known.encoding.encode_ordinary
    out = []
    for _, data, bounds in text_blocks(column):
        whole = _needs_whole(data, bounds)
        starts, ends, first = find_words(data, bounds, _BLANK)
        # A text's first word has no blank before it and is encoded by itself.
        led = np.ones(len(starts), bool)
        led[first[:-1][first[:-1] < first[1:]]] = False
        begin, count = known.look_up(data, starts[led], ends[led])
        reach = np.concatenate([[0], np.cumsum(count)])
        flat = known.ids[np.arange(reach[-1]) + np.repeat(begin - reach[:-1], count)]
        skipped = np.concatenate([[0], np.cumsum(~led)])
        for k in range(len(bounds) - 1):
            a, b = first[k], first[k + 1]
            if whole[k] or a == b:
                out.append(np.array(encode(_decode(data[bounds[k] : bounds[k + 1]])), np.uint32))
                continue
            head = encode(_decode(data[bounds[k] : ends[a]]))
            rest = flat[reach[a + 1 - skipped[a + 1]] : reach[b - skipped[b]]]
            out.append(np.concatenate([np.array(head, np.uint32), rest]))
    return out


def _decode(data: np.ndarray) -> str:
    return data.tobytes().decode("utf-8", "replace")


def _token_table(docs: DataFrame, ranks: bytes, end_id: int) -> DataFrame:
    """Documents with their tokens and place in their partition's part of the source queue."""
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("source", T.StringType()), T.StructField("part", T.IntegerType()),
         T.StructField("offset_in_part", T.LongType()), T.StructField("doc_tokens", T.LongType()),
         T.StructField("tokens", T.BinaryType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        part, placed = TaskContext.get().partitionId(), {}
        for batch in small_batches(batches):
            sources = batch.column("source").to_pylist()
            tokens, offsets, sizes = [], [], []
            for source, ids in zip(sources, encode_texts(batch.column("text"), shared.value)):
                ids = np.append(ids, np.uint32(end_id))
                offsets.append(placed.get(source, 0))
                placed[source] = offsets[-1] + len(ids)
                sizes.append(len(ids))
                tokens.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(sizes), pa.int32()),
                 pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())],
                names=schema.names,
            )

    return docs.mapInArrow(encode, schema)


def _queues(table: DataFrame, shares: dict[str, float] | None, window: int) -> DataFrame:
    """Per source and partition the tokens ``before`` it in the queue, and the source's ``quota`` of a window."""
    parts = keep(table.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")), "queue-parts")
    totals = parts.groupBy(F.col("source").alias("queue")).agg(F.sum("n").alias("total"))
    share = F.col("total") / F.lit(parts.agg(F.sum("n")).first()[0] or 1)
    for source, value in (shares or {}).items():
        if value <= 0:
            raise ValueError("every source needs a share above 0")
        share = F.when(F.col("queue").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(share)
    totals = keep(totals.withColumn("share", share), "queue-shares")
    quota = F.col("share") * F.lit(window / (totals.agg(F.sum("share")).first()[0] or 1.0))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return keep(
        parts.join(totals, parts["source"].eqNullSafe(totals["queue"]))
        .select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), quota.alias("quota")),
        "queues",
    )


def _turns(placed: DataFrame) -> DataFrame:
    """Where each source's turn in a window starts: in its queue and in the packed stream.

    The running total over all turns is taken within groups of windows and over the groups.
    """
    turns = keep(
        placed.groupBy("source", "window").agg(F.sum("doc_tokens").alias("n"), F.min("begin").alias("turn_begin"))
        .withColumn("group", F.floor(F.col("window") / WINDOWS_PER_GROUP)),
        "turns",
    )
    earlier = (Window.unboundedPreceding, -1)
    groups = turns.groupBy("group").agg(F.sum("n").alias("n")).select(
        "group", F.coalesce(F.sum("n").over(Window.orderBy("group").rowsBetween(*earlier)), F.lit(0)).alias("group_place")
    )
    within = F.coalesce(F.sum("n").over(Window.partitionBy("group").orderBy("window", "source").rowsBetween(*earlier)), F.lit(0))
    return keep(
        turns.withColumn("within", within).join(groups, "group").select(
            F.col("source").alias("turn_source"), F.col("window").alias("turn_window"), "turn_begin",
            (F.col("group_place") + F.col("within")).alias("turn_place"),
        ),
        "turn-places",
    )


def pack(
    docs: DataFrame,
    vocabulary: str,
    shares: dict[str, float] | None = None,
    sequence_tokens: int = 2048,
    window_sequences: int = 256,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per piece: ``doc_id``, ``source``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``tokens`` (little-endian unsigned 32-bit ids).

    ``vocabulary`` names a file of byte-pair ranks. A document is its tokens and
    ``end_id``; a null or empty text is ``end_id`` alone. Every token lies in exactly one
    piece, documents are cut only where a sequence ends, and only the last sequence can be
    shorter than ``sequence_tokens``. ``shares`` gives the sources' target proportions in a
    window of ``window_sequences``; by default, and for sources it does not name, the
    proportions are those of the corpus. A source whose share does not yet cover its next
    document waits and carries the share on, so proportions hold over a run of windows. A
    null source is a queue like others. Rows that repeat an id are packed each. Other
    columns are ignored. No rows give no rows.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    read = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
        F.col(source_column).cast("string").alias("source"),
    )
    table = keep(_token_table(read, ranks, end_id), "tokens")
    queues = _queues(table, shares, sequence_tokens * window_sequences)
    begin = F.col("before") + F.col("offset_in_part")
    placed = (
        table.join(queues, table["source"].eqNullSafe(queues["source"]) & (table["part"] == queues["part"]))
        .select("doc_id", table["source"], "doc_tokens", "tokens", begin.alias("begin"),
                # A document's window is the one whose end brings the share for its last token.
                F.ceil((begin + F.col("doc_tokens")) / F.col("quota") - 1e-9).alias("window"))
    )
    turns = _turns(placed)

    def piece(sequence):
        start = F.greatest(sequence * sequence_tokens - F.col("place"), F.lit(0))
        end = F.least((sequence + 1) * sequence_tokens - F.col("place"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"), sequence.alias("sequence_id"),
            (F.col("place") + start - sequence * sequence_tokens).alias("offset"),
            F.substring("tokens", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("tokens"),
        )

    first = F.floor(F.col("place") / sequence_tokens)
    last = F.floor((F.col("place") + F.col("doc_tokens") - 1) / sequence_tokens)
    return (
        placed.join(turns, placed["source"].eqNullSafe(turns["turn_source"]) & (placed["window"] == turns["turn_window"]))
        .withColumn("place", F.col("turn_place") + F.col("begin") - F.col("turn_begin"))
        .select("doc_id", "source", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
        .select("doc_id", "source", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.tokens")
    )


def default_vocabulary() -> str:
    """The byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
