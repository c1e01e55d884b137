"""Document operators against plain Python over small made-up texts."""

import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import near_dedup
from gridcast.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gridcast.llm.license_scan import SENTENCES, scan_licences
from gridcast.llm.line_dedup import drop_boilerplate
from gridcast.llm.near_dedup import drop_near_duplicates, near_duplicates
from gridcast.llm.packing import default_vocabulary, encode_texts, pack
from gridcast.llm.quality_classifier import classify
from gridcast.llm.quality_rules import judge, keep_good
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.token_counts import count_tokens, default_scores

WORD = re.compile("[^\x20\x09-\x0D]+")
SPACE = re.compile("[\x20\x09-\x0D]+")


def made_up_text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts():
    """Empty, blank, spaced, repeated and non-ASCII texts; made up for these tests."""
    return [
        None, "", " ", "\n\n", "a", "a b", "a b c", "a b c d", "a  b\tc", " a b c ", "A B C", "é à ü", "a\u00a0b c",
        "x\ny\nx\n\nx", "a b a b a b a b", "one # two $$ |", "日本語 テキスト です。", "a b c d e f a b c",
        "a \n b", "a   b", "word " * 300, "z" * 5000,
    ]


@pytest.fixture()
def texts():
    rng = random.Random(4)
    found = odd_texts()
    for _ in range(25):
        base = made_up_text(rng, rng.randrange(20, 300)).split(" ")
        found.append(" ".join(base))
        for edits in (1, 2, 6):
            other = list(base)
            for _ in range(edits):
                other[rng.randrange(len(other))] = f"new{rng.randrange(10**6)}"
            found.append(rng.choice([" ", "\n", "  "]).join(other))
    found += [found[30]] * 5
    return list(enumerate(found))


def test_exact_duplicates_match_normalised_texts(documents, texts, by_id):
    got = by_id(exact_duplicates(documents(texts)))
    groups = {}
    for i, t in texts:
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    assert len(got) == len(texts)
    for ids in groups.values():
        for i in ids:
            assert tuple(got[i])[1:4] == (min(ids), len(ids), i == min(ids))


def test_exact_duplicates_with_null_ids_and_repeated_rows(documents):
    docs = documents([(None, "a"), (2, "a"), (2, "a"), (3, "b"), (None, "c")])
    got = sorted((tuple(r)[:4] for r in exact_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (None, None, 1, True)], key=str)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.where("text <> 'c'").where("doc_id IS NOT NULL").collect()) == [2, 3]


def shingle_set(text, words):
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1)))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, texts, by_id, words, percent):
    sets = {i: shingle_set(t, words) for i, t in texts}
    class_of = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if union and 100 * shared >= percent * union and class_of[a] > class_of[b]:
                    class_of[a], changed = class_of[b], True
    got = by_id(near_duplicates(documents(texts), words, percent))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), class_of[i], class_of[i] == i) for i, s in sets.items()
    }


def test_every_pair_of_a_dense_bucket_is_compared(documents, by_id, monkeypatch):
    """Edited copies of one text, alike only in pairs, in a single bucket."""
    rng = random.Random(8)
    base = made_up_text(rng, 400, 10**6).split(" ")

    def edited(words, n):
        return [f"new{rng.randrange(10**9)}" if k in places else w for places in [rng.sample(range(400), n)] for k, w in enumerate(words)]

    copies = [edited(base, 12) for _ in range(20)]
    rows = [(i, " ".join(t)) for i, t in enumerate(copies + [edited(t, 5) for t in copies])]
    bins, weights = near_dedup._band_layout(0.85)
    monkeypatch.setattr(near_dedup, "_band_layout", lambda similarity: (bins, weights * np.uint64(0)))
    got = by_id(near_duplicates(documents(rows), 3, 85, all_pairs=True))
    assert {i: r["component_id"] for i, r in got.items()} == {i: i % 20 for i in range(40)}


def test_pairs_grow_with_the_rows_of_a_dense_group(documents, by_id, monkeypatch):
    """Edited copies of one text: few pairs a row whatever the group's size, and nearly all links found."""
    counts = []
    candidates = near_dedup._candidates
    monkeypatch.setattr(near_dedup, "_candidates", lambda sets: counts.append(candidates(sets)) or counts[-1])
    rng = random.Random(9)
    base = made_up_text(rng, 300, 10**6).split(" ")
    for size in (100, 500):
        rows = []
        for i in range(size):
            places = set(rng.sample(range(300), rng.randrange(2, 12)))
            rows.append((i, " ".join(f"new{rng.randrange(10**9)}" if k in places else w for k, w in enumerate(base))))
        got = by_id(near_duplicates(documents(rows), 3, 85))
        assert counts[-1].count() <= 2 * near_dedup.BANDS * size
        sets = [shingle_set(t, 3) for _, t in rows]
        links = [(a, b) for a in range(size) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
        joined = sum(got[a]["component_id"] == got[b]["component_id"] for a, b in links)
        assert joined >= 0.99 * len(links) > 0
    assert counts[1].count() / 500 < 2 * counts[0].count() / 100


def test_copies_alike_only_to_their_original_are_found(documents, by_id):
    """Made-up copies of one text, edited in different places, so that few are alike to one another."""
    rng = np.random.default_rng(8)
    original = [f"w{n}" for n in rng.integers(0, 5000, 300)]
    rows = {0: " ".join(original)}
    for i in range(1, 600):
        copy = list(original)
        for place in 3 * rng.choice(np.arange(1, 99), 7, replace=False):
            copy[place] = f"x{i}_{place}"
        rows[i] = " ".join(copy)
    got = by_id(near_duplicates(documents(list(rows.items())), 3, 85))
    assert {row["component_id"] for row in got.values()} == {0}


def test_dropping_near_duplicates_keeps_columns_and_unlinked_rows(documents):
    docs = documents([(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (None, "a b c d e f"), (4, "other words")])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 3, 4]


def test_quality_measures_match_plain_counts(documents, texts, by_id):
    got = by_id(judge(documents(texts)))
    for i, text in texts:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        ), text[:50]
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_rules_keep_prose_and_drop_junk(documents):
    rng = random.Random(2)
    prose = " ".join(rng.choice(["the", "of", "and"]) if k % 4 == 0 else f"w{rng.randrange(10**5)}" for k in range(200))
    junk = " ".join(f"w{k}%%%" for k in range(200))
    docs = documents([(1, prose), (2, junk), (3, None), (4, "short text"), (None, prose)])
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in good.collect()) == [0, 1]


def test_tokens_match_the_tokenizer():
    from pathlib import Path

    from tokenizers import Tokenizer

    vocabulary = Path(default_vocabulary())
    tokenizer = Tokenizer.from_file(str(vocabulary.with_suffix(".json")))
    rng = random.Random(1)
    strange = ["".join(rng.choice(" \n\t\u00a0\u3000abé¿“1's,") for _ in range(rng.randrange(1, 40))) for _ in range(2000)]
    texts = [t or "" for t in odd_texts()] + strange
    got = encode_texts(pa.array(texts), vocabulary.read_bytes())
    assert [g.tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("shares", [None, {"a": 3.0, "b": 1.0}])
def test_packing_is_an_exact_round_trip(documents, texts, shares):
    rows = [(i, t, [None, "a", "b"][i % 3]) for i, t in texts]
    pieces = pack(documents(rows), default_vocabulary(), shares, sequence_tokens=64, window_sequences=8).collect()
    ids = encode_texts(pa.array([t for _, t in texts]), open(default_vocabulary(), "rb").read())
    expected = {i: np.append(x, 1).astype("<u4").tobytes() for (i, _), x in zip(texts, ids)}
    whole = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] * 4 == len(whole.setdefault(p["doc_id"], b"")) and p["length"] * 4 == len(p["tokens"])
        whole[p["doc_id"]] += bytes(p["tokens"])
    assert whole == expected
    at = 0
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["sequence_id"] * 64 + p["offset"] == at and p["offset"] + p["length"] <= 64
        at += p["length"]
    assert at * 4 == sum(map(len, expected.values()))


def test_packing_places_documents_like_a_round_robin_loop(documents):
    rng = random.Random(11)
    rows = [(i, made_up_text(rng, rng.randrange(1, 90)), rng.choice("aaab")) for i in range(300)] + [(900, made_up_text(rng, 60), "rare")]
    shares = {"a": 2.0, "b": 1.0, "rare": 0.015625}
    pieces = pack(documents(rows), default_vocabulary(), shares, 64, 8).collect()
    place = {p["doc_id"]: p["sequence_id"] * 64 + p["offset"] for p in pieces if not p["start"]}
    sizes = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    sources = {i: s for i, _, s in rows}
    queues = {s: [i for i in sorted(place, key=place.get) if sources[i] == s] for s in sorted(shares)}
    deficit, order = dict.fromkeys(queues, 0.0), []
    while any(queues.values()):
        for source, queue in queues.items():
            deficit[source] += 512 * shares[source] / sum(shares.values())
            while queue and sizes[queue[0]] <= deficit[source] + 1e-6:
                deficit[source] -= sizes[queue[0]]
                order.append(queue.pop(0))
    at = 0
    for i in order:
        assert place[i] == at
        at += sizes[i]
    # A document is only cut where a sequence ends.
    assert all(p["start"] + p["length"] == p["doc_tokens"] or p["offset"] + p["length"] == 64 for p in pieces)


def test_token_counts_match_the_best_segmentation(documents, texts, by_id):
    scores = default_scores()

    def count(word):
        data = b" " + word
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            options = [
                (best[end - n][0] + scores[data[end - n : end]], -n, best[end - n][1] + 1)
                for n in range(1, min(end, 60) + 1) if data[end - n : end] in scores
            ]
            top = max(options)
            best.append((top[0], top[2]))
        return best[-1][1]

    rng = random.Random(6)
    texts = texts + [(1000 + k, "".join(rng.choice(["the", "ing", "日本語", "のテキスト", "ab1", "/"]) for _ in range(400))) for k in range(5)]
    got = by_id(count_tokens(documents(texts), scores))
    for i, text in texts:
        words = [w.encode() for w in WORD.findall(text or "")]
        assert (got[i]["n_words"], got[i]["n_tokens"]) == (len(words), sum(map(count, words)))


def test_mixture_follows_the_weights_and_repeats_itself(documents):
    docs = documents([(i, f"t{i}", "big" if i % 10 else None) for i in range(4000)])
    mixed = mix_sources(docs, {"big": 1.0}, size=2.0)
    counts = Counter(r["source"] for r in mixed.collect())
    assert abs(counts["big"] - 4000) < 300 and abs(counts[None] - 4000) < 300
    assert set(mixed.columns) == set(docs.columns)
    again = mix_sources(docs.repartition(7), {"big": 1.0}, size=2.0)
    assert Counter((r["doc_id"], r["copy"]) for r in again.collect()) == Counter((r["doc_id"], r["copy"]) for r in mixed.collect())


def test_mixture_repeats_rare_documents_in_full_and_keeps_any_column(documents):
    docs = documents([(i, f"t{i}", "big") for i in range(1500)] + [(9000, "rare", "small"), (9001, "rare too", "small")])
    docs = docs.withColumn("_count", F.lit(5)).withColumn("order", F.lit("kept")).withColumn("row", F.lit(1))
    mixed = mix_sources(docs).collect()
    rare = Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    assert all(300 < n < 450 for n in rare.values()) and len(rare) == 2
    assert all(sorted(r["copy"] for r in mixed if r["doc_id"] == i) == list(range(1, n + 1)) for i, n in rare.items())
    assert {(r["_count"], r["order"], r["row"]) for r in mixed} == {(5, "kept", 1)}


def test_boilerplate_matches_a_plain_count(documents, by_id):
    rng = random.Random(12)
    lines = ["menu", " menu\t", "foot\r", "", "\r", " \t", "news", "é"] + [f"own {k}" for k in range(60)]
    rows = [(i, "\n".join(rng.choices(lines, [5, 5, 5, 2, 2, 2, 2, 2] + [0.3] * 60, k=6)), rng.choice(["s", "t", None])) for i in range(120)]
    pages, shared = Counter(s for *_, s in rows), Counter()
    for _, text, site in rows:
        shared.update({(site, line.strip(" \t\r")) for line in text.split("\n")})
    got = by_id(drop_boilerplate(documents(rows), ratio=0.3, least_pages=5))
    for i, text, site in rows:
        left = [x for x in text.split("\n") if not x.strip(" \t\r") or shared[site, x.strip(" \t\r")] <= max(4, 0.3 * pages[site])]
        assert got[i]["text"] == "\n".join(left)


def test_boilerplate_lines_go_by_their_share_of_the_site(documents, by_id):
    rows = [(i, f"menu\nown {i}\n\nfoot", "s") for i in range(20)] + [(90, "menu\nfoot", "small"), (91, None, None)]
    got = by_id(drop_boilerplate(documents(rows), ratio=0.5))
    assert all((got[i]["text"], got[i]["n_dropped"], got[i]["n_lines"]) == (f"own {i}\n", 2, 4) for i in range(20))
    assert got[90]["text"] == "menu\nfoot" and got[91]["text"] == ""


def test_licences_are_found_by_their_sentences_in_order(documents):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
    )
    rows = [
        (1, "Intro.\nReleased under the MIT License.\nMore text. All rights reserved."), (2, "the mit license"), (3, None),
        (4, "LICENSED under the Apache License, Version 2.0."), (5, grant),
    ]
    got = {(r["doc_id"], r["licence"]) for r in scan_licences(documents(rows)).collect()}
    assert got == {(1, "MIT"), (1, "proprietary"), (4, "Apache-2.0")}


def test_whole_wrapped_licences_are_found(documents):
    mit = " ".join(SENTENCES["mit-grant"] + SENTENCES["mit-condition"])
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at"
    )
    gpl = SENTENCES["gpl-redistribute"][0] + " This program is distributed in the hope that it will be useful."
    rows = []
    for i, text in enumerate([mit, apache, gpl]):
        for k, width in enumerate((30, 72, 10_000)):
            lines = ["Copyright (c) 2020 A. Person", *textwrap.wrap(text, width)]
            rows += [(100 * i + k, "\n".join(lines)), (100 * i + k + 10, "\n".join(f" * {line}" for line in lines))]
    got = sorted((r["doc_id"], r["licence"]) for r in scan_licences(documents(rows)).collect())
    assert got == sorted((i, ["MIT", "Apache-2.0", "GPL-3.0-or-later"][i // 100]) for i, _ in rows)


def test_many_licences_are_recognised(documents):
    bsd = ["bsd-grant", "bsd-source", "bsd-binary"]

    def whole(*names):
        return " ".join(f"{k}. {SENTENCES[n][0]}" for k, n in enumerate(names))

    texts = {
        "BSD-2-Clause": whole(*bsd), "BSD-3-Clause": whole(*bsd, "bsd-endorsement"), "ISC": whole("isc-grant"), "MPL-2.0": whole("mpl2-header"),
        "GPL-2.0": whole("gpl2-only"), "GPL-2.0-or-later": whole("gpl2-later").replace("software:", "software;").replace("Foundation,", "Foundation;"),
        "LGPL-2.1-or-later": whole("lgpl21-later"), "AGPL-3.0-or-later": whole("agpl3-later"), "Unlicense": whole("unlicense"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0", "CC-BY-SA-3.0": "Photo by A. Person. Licensed under CC BY-SA 3.0.",
        "GPL-3.0": "# SPDX-License-Identifier: GPL-3.0-or-later",
    }
    rows = [(100 * i + width, "\n".join(textwrap.wrap("Some words first. " + text, width))) for i, text in enumerate(texts.values()) for width in (40, 90)]
    rows += [(9000, "We were licensed under the old rules, and the MIT License was not among them."), (9001, "Redistribution and use of wood.")]
    got = sorted((r["doc_id"], r["licence"]) for r in scan_licences(documents(rows)).collect())
    assert got == sorted((i, list(texts)[i // 100]) for i, _ in rows if i < 9000)


def test_classifier_is_right_on_held_out_documents(spark, data_root, by_id):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held_out = {r["doc_id"]: r["quality"] for r in labels.where("doc_id % 3 = 0").collect()}
    got = by_id(classify(docs, labels.where("doc_id % 3 <> 0")))
    right = sum(got[i]["kept"] == bool(q) for i, q in held_out.items())
    assert len(got) == docs.count() and right >= 0.95 * len(held_out)


def test_classifier_shrinks_small_sites_toward_the_corpus(documents, spark):
    rows = [(i, "good words here" if i % 4 else "%%% ###", "large") for i in range(200)] + [(900, None, "tiny"), (None, "x", None)]
    labels = spark.createDataFrame([(i, int(bool(i % 4))) for i in range(100)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in classify(documents(rows), labels).collect()}
    assert got[1]["kept"] and not got[4]["kept"]
    assert abs(got[900]["site_quality"] - 0.75) < 0.3 and got[900]["quality"] is not None


def test_empty_tables_give_no_rows(documents, spark):
    none = documents([(1, "a")]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        exact_duplicates(none), drop_exact_duplicates(none), near_duplicates(none), judge(none), keep_good(none),
        pack(none, default_vocabulary()), count_tokens(none, default_scores()), mix_sources(none), drop_boilerplate(none),
        scan_licences(none), classify(none, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_and_checksum_helpers_agree_with_python(spark):
    from pyspark.sql import functions as F

    from gridcast.llm.exact_dedup import normalised

    row = spark.createDataFrame([(" a \n\tb",)], "text string").select(
        F.sha2(normalised("text"), 256).alias("sha"), F.crc32(F.lit(b"\x01\x00\x00\x00")).alias("crc")
    ).first()
    assert row["sha"] == hashlib.sha256(b" a b").hexdigest() and row["crc"] == zlib.crc32(b"\x01\0\0\0")
