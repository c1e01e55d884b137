"""Counting unigram-model tokens with a trie of distinct words.

The best segmentation of a word under a unigram model is found by scores of its prefixes.
Words share prefixes, so each block's distinct words form a trie whose nodes are scored
once, a level at a time; a word's count is stored at its last node. Very long words share
little and would make a deep trie, so each is scored alone, from its start to its end.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.word_arrays import WHITE_SPACE, _BASE, find_words, hash_words, powers, text_blocks

#: Words of more bytes are scored alone.
LONGEST_IN_TRIE = 256
#: Counts remembered between blocks; beyond it the memory starts anew.
REMEMBERED_WORDS = 2_000_000
_WORD_MARK = "▁"


def zipf_scores(pieces: list[str]) -> dict[bytes, float]:
    """Log-probabilities of a vocabulary ordered by frequency, by Zipf's law.

    The word mark becomes a blank. Pieces with an inner mark can't occur in a word. Every
    byte is a piece too, ten nats below the rarest piece.
    """
    norm = np.log(np.sum(1 / np.arange(1, len(pieces) + 1)))
    scores: dict[bytes, float] = {}
    for rank, piece in enumerate(pieces, 1):
        if piece and _WORD_MARK not in piece[1:]:
            scores.setdefault(piece.replace(_WORD_MARK, " ").encode(), float(-np.log(rank) - norm))
    least = min(scores.values(), default=0.0) - 10
    return {bytes([b]): least for b in range(256)} | scores


def read_pieces(model: str) -> list[str]:
    """Ordinary pieces of a SentencePiece model file, most frequent first."""
    import sentencepiece

    loaded = sentencepiece.SentencePieceProcessor(model_file=model)
    return [
        loaded.id_to_piece(i) for i in range(loaded.vocab_size())
        if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))
    ]


class PieceTable:
    """Scores by length and hash of a piece's bytes."""

    def __init__(self, scores: dict[bytes, float]):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({len(p) for p in scores}):
            same = [p for p in scores if len(p) == length]
            hashes = np.zeros(len(same), np.uint64)
            letters = np.frombuffer(b"".join(same), np.uint8).reshape(-1, length)
            for k in range(length):
                hashes = hashes * np.uint64(_BASE) + letters[:, k] + np.uint64(1)
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], np.array([scores[p] for p in same])[order]

    def score(self, length: int, hashes: np.ndarray) -> np.ndarray:
        known, scores = self.by_length[length]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, scores[at], -np.inf)


def count_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PieceTable) -> np.ndarray:
    """Tokens of each distinct word; a blank stands before every word.

    Of equally likely segmentations the one with the shorter last piece counts.
    """
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    counts = np.zeros(len(order), np.int64)
    # Level 0 is the root, level 1 the blank. levels: hash, parent, score and count of each node.
    levels = [(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64))]
    prefix, node = np.zeros(len(order), np.uint64), np.zeros(len(order), np.int64)
    longest = max(table.by_length)
    for depth in range(1, int(lengths.max(initial=0)) + 2):
        live = int(np.searchsorted(-lengths, -(depth - 1), "right"))
        letter = data[starts[:live] + depth - 2] if depth > 1 else np.full(live, 32, np.uint8)
        prefix = prefix[:live] * np.uint64(_BASE) + letter + np.uint64(1)
        hashes, first, which = np.unique(prefix, return_index=True, return_inverse=True)
        parent = node[first]
        best, tokens = np.full(len(hashes), -np.inf), np.zeros(len(hashes), np.int64)
        above = parent
        for size in range(1, min(depth, longest) + 1):
            start = levels[depth - size]
            if size in table.by_length:
                piece = hashes - start[0][above] * powers(size + 1)[size]
                score = start[2][above] + table.score(size, piece)
                better = score > best
                best[better], tokens[better] = score[better], start[3][above][better] + 1
            above = start[1][above]
        levels.append((hashes, parent, best, tokens))
        if depth > longest:
            levels[depth - longest - 1] = None
        node = which
        done = lengths[:live] == depth - 1
        counts[:live][done] = tokens[which[done]]
    out = np.empty_like(counts)
    out[order] = counts
    return out


class LongWords:
    """Counts single words of any length, by the same rule as ``count_words``."""

    def __init__(self, scores: dict[bytes, float]):
        self.longest = max(map(len, scores))
        #: Every beginning of a piece, with the piece's score where it is whole.
        self.beginnings: dict[bytes, float | None] = {p[:k]: None for p in scores for k in range(1, len(p))} | scores

    def count(self, word: bytes) -> int:
        data, size = b" " + word, self.longest + 1
        # Only places that a piece can still reach are held, in a ring.
        best, tokens = [-np.inf] * size, [0] * size
        best[0] = 0.0
        for start in range(len(data)):
            at = start % size
            score, count = best[at], tokens[at] + 1
            best[at] = -np.inf
            for end in range(start + 1, min(start + self.longest, len(data)) + 1):
                piece = data[start:end]
                if piece not in self.beginnings:
                    break
                own = self.beginnings[piece]
                # Later starts give shorter last pieces, which count among equals.
                if own is not None and score + own >= best[end % size]:
                    best[end % size], tokens[end % size] = score + own, count
        return tokens[len(data) % size]


def count_tokens(
    docs: DataFrame, scores: dict[bytes, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_tokens`` of the whole text.

    Words are runs without ASCII white space. A null, empty or blank text has none of
    either. Repeated rows each give a row. Other columns are ignored. There is no shuffle.
    """
    read = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([read.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches):
        table, long_words = PieceTable(shared.value), None
        known, known_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            words, tokens = [], []
            for _, data, bounds in text_blocks(batch.column("text")):
                starts, ends, first = find_words(data, bounds, WHITE_SPACE)
                words.append(np.diff(first))
                distinct, at, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
                place = np.searchsorted(known, distinct)
                new = np.ones(len(distinct), bool)
                inside = place < len(known)
                new[inside] = known[place[inside]] != distinct[inside]
                counts = np.empty(len(distinct), np.int64)
                counts[~new] = known_counts[place[~new]]
                is_long = (ends - starts)[at] > LONGEST_IN_TRIE
                short = new & ~is_long
                counts[short] = count_words(data, starts[at[short]], ends[at[short]], table)
                for k in np.flatnonzero(new & is_long):
                    long_words = long_words or LongWords(shared.value)
                    counts[k] = long_words.count(data[starts[at[k]] : ends[at[k]]].tobytes())
                if len(known) > REMEMBERED_WORDS:
                    known, known_counts = distinct, counts
                else:
                    known = np.insert(known, place[new], distinct[new])
                    known_counts = np.insert(known_counts, place[new], counts[new])
                total = np.concatenate([[0], np.cumsum(counts[which])])
                tokens.append(total[first[1:]] - total[first[:-1]])
            joined = [pa.array(np.concatenate(x or [np.zeros(0, np.int64)]).astype(np.int64)) for x in (words, tokens)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *joined], names=schema.names)

    return read.mapInArrow(count, schema)


def default_scores() -> dict[bytes, float]:
    """Scores from the piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return zipf_scores(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
