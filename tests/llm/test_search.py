import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import lexical_search
from gridcast.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(docs, items, limit):
    """Score every document for every item, one after another."""
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + (50 * sum(c.values()) * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in terms if t in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


def _rows(found):
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


@pytest.fixture()
def corpus():
    random = np.random.default_rng(3)
    words = ["alpha", "Beta", "gamma", "Ünïcode", "x9", "the", "the", "the", "of", "ÉTÉ", "été", "日本", "a-b"]
    docs = [(i, " ".join(random.choice(words, random.integers(1, 40)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "?!"), (None, "alpha beta"), (5, docs[5][1]), (203, "alpha " * 3000)]
    docs += [(300 + i, "same text with gamma") for i in range(40)]
    items = [(1, "alpha, BETA; été"), (2, "gamma"), (2, "alpha gamma"), (3, None), (4, "nowhere"), (None, "alpha"), (5, "the the of x9")]
    return docs, items


def test_ranks_match_a_plain_search(spark, documents, corpus):
    docs, items = corpus
    table = spark.createDataFrame(items, "item_id long, text string")
    assert _rows(search(documents(docs), table, limit=10)) == _plain(docs, items, 10)


def test_small_tiles_and_blocks_give_the_same(spark, documents, corpus, monkeypatch):
    docs, items = corpus
    # Functions defined in a module are sent to tasks by name, so tiles are tried here.
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", 3)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert _rows(search(documents(docs), table, limit=10)) == _plain(docs, items, 10)


def test_term_tiles_cover_all_weights(monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_PER_TILE", 3)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_TILE", 4)
    random = np.random.default_rng(1)
    pairs = np.array(sorted({(int(a), int(b)) for a, b in random.integers(0, [10, 17], (60, 2))}))
    weights = random.integers(1, 9, 17)
    whole = np.zeros((17, pairs[:, 0].max() + 1))
    whole[pairs[:, 1], pairs[:, 0]] = weights[pairs[:, 1]]
    seen = np.zeros_like(whole)
    for first, width, parts in lexical_search._ItemTiles(pairs[:, 0], pairs[:, 1], weights):
        for terms, tile in parts:
            assert len(terms) <= 3 and width <= 4
            seen[terms, first : first + width] += tile
    assert (seen == whole).all()


def test_best_keeps_ties_across_tiles():
    best = lexical_search._Best(1, 3)
    for ids in ([9, 8, 7, 6], [5, 4, 3, 2, 1]):
        best.add(np.array(ids), 0, np.full((len(ids), 1), 7))
    assert best.ids.tolist() == [1, 2, 3]


def test_no_rows(spark, documents):
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    docs = documents([(1, "alpha")])
    assert search(docs.where(F.lit(False)), items).count() == 0
    assert search(docs, items.where(F.lit(False))).count() == 0
