"""Exact SentencePiece byte-pair encoding by backtracking, and its decoding.

Merging pairs by rank gives the only sequence of pieces in which every two neighbours would
be merged to themselves again. So a text is encoded from left to right: take the longest
piece that fits its predecessor, else a shorter one, and step back where none is left. Places
that failed are marked and never tried again, which keeps the work in proportion to the text.
No piece continues past the end of a word, so each distinct word is encoded once per task.
"""

from __future__ import annotations

import codecs
import math
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.word_arrays import hash_words, text_blocks

#: Distinct words, and pairs of pieces, remembered by a task; beyond it the memory starts anew.
REMEMBERED = 2_000_000
_MARK = "▁"
_NO_TEXT = np.zeros(0, np.uint8)

codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))


class Vocabulary:
    """Pieces of a SentencePiece model file, with blanks in place of its word mark.

    The model must be of the byte-pair kind with bytes for unknown characters, leave texts as
    they are but for a blank put before them, and have no piece that joins two words.
    """

    def __init__(self, model: str):
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_file=model)
        if loaded.normalize("ﬁ  Ａ ") != "▁ﬁ▁▁Ａ▁":
            raise ValueError("the model changes texts before encoding them")
        self.end_id = loaded.eos_id()
        #: What each id stands for in a decoded text, and whether it opens with the word mark.
        self.texts: list[bytes] = []
        self.opens: list[bool] = []
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.byte_ids = [loaded.unk_id()] * 256
        for i in range(loaded.vocab_size()):
            piece = loaded.id_to_piece(i)
            self.opens.append(piece.startswith(_MARK))
            if loaded.is_byte(i):
                self.texts.append(bytes([int(piece[1:-1], 16)]))
                self.byte_ids[self.texts[i][0]] = i
            elif loaded.is_control(i) or loaded.is_unknown(i):
                self.texts.append(loaded.decode([i]).encode())
            else:
                piece = piece.replace(_MARK, " ")
                if " " in piece.lstrip(" ") or loaded.is_unused(i):
                    raise ValueError(f"piece {i} joins words or is unused")
                self.texts.append(piece.encode())
                self.ids[piece], self.ranks[piece] = i, -loaded.get_score(i)


class Encoder:
    """Encodes single words."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.fitting: dict[tuple[str, str], bool] = {}
        # Pieces that merging never yields are left out. The automaton runs over the reversed
        # text, so that a match ends where its piece starts.
        usable = {p for p in vocabulary.ids if len(self.merge(p)) == 1}
        self.matches = ahocorasick.Automaton()
        for piece in usable:
            self.matches.add_word(piece[::-1], piece)
        self.matches.make_automaton()
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 1, -1) if p[:k] in usable), p[0]) for p in usable if len(p) > 1}

    def merge(self, text: str) -> list[str]:
        """Merge the pair of the best rank, the first of equals, until none is left."""
        parts, ranks = list(text), self.vocabulary.ranks
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, math.inf), k) for k, (a, b) in enumerate(pairwise(parts)))
            if rank == math.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging the two pieces' text gives them again."""
        pair = before, piece
        if pair not in self.fitting:
            if len(self.fitting) > REMEMBERED:
                self.fitting.clear()
            self.fitting[pair] = self.merge(before + piece) == [before, piece]
        return self.fitting[pair]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; characters without a piece stand for themselves."""
        longest = list(text)
        for end, piece in self.matches.iter(text[::-1]):
            start = len(text) - 1 - end
            if len(piece) > len(longest[start]):
                longest[start] = piece
        failed = bytearray(len(text) // 8 + 1)
        found: list[str] = []
        at, piece = 0, longest[0] if text else None
        while at < len(text):
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not found or self.fits(found[-1], piece)):
                    break
                piece = self.shorter.get(piece)
            if piece:
                found.append(piece)
                at = end
                piece = longest[at] if at < len(text) else None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found

    def encode(self, text: str) -> list[int]:
        ids, byte_ids, out = self.vocabulary.ids, self.vocabulary.byte_ids, []
        for piece in self.pieces(text):
            if piece in ids:
                out.append(ids[piece])
            else:
                out.extend(byte_ids[b] for b in piece.encode())
        return out


class WordIds:
    """Ids of the words met so far, found by the words' hashes."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each word has."""
        if max(len(self.hashes), len(self.ids) // 8) > REMEMBERED:
            self.forget()
        distinct, at, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        text = data.tobytes()
        found = [self.encoder.encode(text[a:b].decode("utf-8", "replace")) for a, b in zip(starts[at[new]], ends[at[new]])]
        count = np.array([len(f) for f in found], np.int64)
        begin = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, *[np.array(f, np.int32) for f in found]])
        place = np.searchsorted(self.hashes, distinct[new])
        self.hashes = np.insert(self.hashes, place, distinct[new])
        self.begin, self.count = np.insert(self.begin, place, begin), np.insert(self.count, place, count)
        known = np.searchsorted(self.hashes, distinct)[which]
        return self.ids[_runs(self.begin[known], self.count[known])], self.count[known]


def _runs(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``begin`` to ``begin + count`` of each run, one run after another."""
    reach = np.cumsum(count)
    return np.arange(reach[-1] if len(reach) else 0) + np.repeat(begin - reach + count, count)


def _encode_block(data: np.ndarray, bounds: np.ndarray, words: WordIds, end_id: int) -> pa.Array:
    """Ids of each text. Every text but an empty one opens with a blank."""
    blank = data == 32
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(opens)
    ids, count = words.look_up(data, starts, np.append(starts[1:], len(data))[: len(starts)])
    reach = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, bounds)]
    ids = np.insert(ids, reach[1:], end_id)
    return pa.ListArray.from_arrays(pa.array(reach + np.arange(len(reach)), pa.int32()), pa.array(ids, pa.int32()))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: ``doc_id`` and ``ids``, the whole text's ids and an end id.

    The ids are those of the SentencePiece library. A null or empty text is the end id alone.
    Rows that repeat an id each give a row. Other columns are ignored. No rows give no rows.
    """
    read = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([read.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        words = WordIds(Encoder(shared.value))
        blank, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        for batch in batches:
            texts = pc.replace_substring(pc.fill_null(batch.column("text"), "").cast(pa.large_string()), _MARK, " ")
            texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(blank, texts, empty))
            for row, data, bounds in text_blocks(texts):
                ids = _encode_block(data, bounds, words, shared.value.end_id)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(ids)), ids], names=schema.names)

    return read.mapInArrow(encode, schema)


class Decoder:
    """Puts texts together from ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.texts), np.uint8)
        self.size = np.array([len(t) for t in vocabulary.texts])
        self.begin = np.cumsum(self.size) - self.size
        self.opens = np.array(vocabulary.opens)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ``ids`` between ``bounds``; bytes that form no character are replaced."""
        size, begin = self.size[ids], self.begin[ids]
        # The first piece with a text loses the blank that encoding put before it.
        visible = np.append(np.flatnonzero(size), len(ids))
        first = visible[np.searchsorted(visible, bounds[:-1])]
        first = first[first < bounds[1:]]
        first = first[self.opens[ids[first]]]
        size[first] -= 1
        begin[first] += 1
        data = self.data[_runs(begin, size)] if len(ids) else _NO_TEXT
        ends = np.concatenate([[0], np.cumsum(size)])[bounds]
        texts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes()))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            return pa.array([data[a:b].tobytes().decode("utf-8", "replace-each-byte") for a, b in pairwise(ends)], pa.string())
        return texts


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """All columns of ``encoded`` and the text of its ids.

    Null ids, whole or single, stand for no text. An existing column of the name
    ``text_column`` is replaced.
    """
    table = encoded.drop(text_column)
    schema = T.StructType([*table.schema.fields, T.StructField(text_column, T.StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            lists = batch.column(ids_column)
            count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            reach = np.concatenate([[0], np.cumsum(count)])
            ids = pc.fill_null(lists.flatten(), shared.value.end_id).to_numpy()
            # Blocks of rows bound the memory that the texts take.
            start = 0
            while start < len(count):
                stop = max(start + 1, int(np.searchsorted(reach, reach[start] + (1 << 20), "right")) - 1)
                texts = decoder.decode(ids[reach[start] : reach[stop]], reach[start : stop + 1] - reach[start])
                yield pa.RecordBatch.from_arrays([*batch.slice(start, stop - start).columns, texts], names=schema.names)
                start = stop

    return table.mapInArrow(decode, schema)


def default_vocabulary() -> Vocabulary:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
