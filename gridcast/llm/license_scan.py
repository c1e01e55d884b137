"""Finding licences by the sentences they are made of.

Texts are normalised to lower-case words, with marks where a line or sentence ends. Known
licence sentences are found from one mark to another, over any marks in between, so it
does not matter how a licence is wrapped or where its sentences hold semicolons. Only texts
with the opening words of a known sentence after some mark, which a hash set tells, are
searched for whole sentences, so the number of known sentences hardly matters. What a
document holds, in order, is then a sequence of identifiers, and a licence is recognised
where its rule's identifiers follow one another in it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import bind, text_or_empty

#: Names that notices use, by licence.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal License"],
}
#: What the letters of a Creative Commons licence stand for.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _letters, _words in CREATIVE_COMMONS.items():
    for _version, _place in (("4.0", "International"), ("3.0", "Unported")):
        LICENCE_NAMES[f"CC-{_letters}-{_version}"] = [
            f"CC {_letters} {_version}", f"Creative Commons {_words} {_version} {_place} License", f"Creative Commons {_words} {_version} License",
        ]
NOTICE_OPENINGS = (
    "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "This project is licensed under",
    "This software is licensed under", "This project is released under", "This content is licensed under",
)

_GNU_NOTICE = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

#: Sentences of licence texts by identifier; wording differences beyond case and punctuation
#: need an entry of their own.
SENTENCES = {
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "apache2-header": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorsement": [
        f"Neither the name of {who} nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission."
        for who in ("the copyright holder", "the author", "the project", "the organization")
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {also} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
        for also in ("and/or", "and")
    ],
    "mpl2-header": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "gpl2-only": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation."
    ],
    "gpl2-later": [_GNU_NOTICE.format(what="program", name="General", version="2")],
    "gpl-redistribute": [_GNU_NOTICE.format(what="program", name="General", version="3")],
    "lgpl21-later": [_GNU_NOTICE.format(what=w, name="Lesser General", version="2.1") for w in ("library", "program")],
    "lgpl3-later": [_GNU_NOTICE.format(what=w, name="Lesser General", version="3") for w in ("library", "program")],
    "agpl3-later": [_GNU_NOTICE.format(what="program", name="Affero General", version="3")],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "all-rights-reserved": ["All rights reserved"],
} | {
    f"notice-{licence}": [
        *(f"{opening} {article}{name}" for opening in NOTICE_OPENINGS for article in ("", "the ", "a ") for name in names),
        *(f"SPDX-License-Identifier: {licence}{ending}" for ending in ("", "-only", "-or-later")),
    ]
    for licence, names in LICENCE_NAMES.items()
}
#: Words of a sentence by which it is looked up.
_OPENING_WORDS = 3


@dataclass(frozen=True)
class LicenceRule:
    """``licence`` is present where ``sentences`` follow one another."""

    licence: str
    sentences: tuple[str, ...]


#: In order: the first rule of a licence that fits names the evidence. A rule whose sentences
#: are part of a longer rule's gives way where that one fits too.
RULES = (
    LicenceRule("MIT", ("mit-grant", "mit-condition")),
    LicenceRule("Apache-2.0", ("apache2-header",)),
    LicenceRule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    LicenceRule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    LicenceRule("ISC", ("isc-grant",)),
    LicenceRule("MPL-2.0", ("mpl2-header",)),
    LicenceRule("GPL-2.0", ("gpl2-only",)),
    LicenceRule("GPL-2.0-or-later", ("gpl2-later",)),
    LicenceRule("GPL-3.0-or-later", ("gpl-redistribute",)),
    LicenceRule("LGPL-2.1-or-later", ("lgpl21-later",)),
    LicenceRule("LGPL-3.0-or-later", ("lgpl3-later",)),
    LicenceRule("AGPL-3.0-or-later", ("agpl3-later",)),
    LicenceRule("Unlicense", ("unlicense",)),
    *(LicenceRule(licence, (f"notice-{licence}",)) for licence in LICENCE_NAMES),
    LicenceRule("proprietary", ("all-rights-reserved",)),
)


def normalise_sentence(sentence: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def _marked_words(text: Column) -> Column:
    """Lower-case words between blanks, or line feeds where a line or sentence ends."""
    lines = F.regexp_replace(F.lower(F.concat(F.lit("\n"), text, F.lit("\n"))), r"(?<=[.!?;:])[\x20\x09]+", "\n")
    return F.regexp_replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " "), r"[ \n]*\n[ \n]*", "\n")


def scan_licences(
    docs: DataFrame, sentences=None, rules=RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``licence``, ``rule`` (from 1),
    ``evidence`` (the rule's sentence identifiers) and ``found`` (all of the document's).

    Documents without a known sentence have no row, among them null and empty texts. Rows
    that repeat an id are read as one document. Other columns are ignored.
    """
    known: dict[str, set[str]] = {}
    for name, texts in (sentences or SENTENCES).items():
        for text in texts:
            known.setdefault(normalise_sentence(text), set()).add(name)
    # Longer sentences first, as a shorter one may be their beginning.
    choice = "|".join(s.replace(" ", "[ \n]") for s in sorted(known, key=len, reverse=True))
    names = F.create_map(*[F.lit(x) for s, ids in known.items() for x in (s, " ".join(sorted(ids)))])
    ordered = [(n, r.licence, " ".join(r.sentences)) for n, r in enumerate(rules, 1)]
    table = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(l).alias("licence"), F.lit(e).alias("evidence")) for n, l, e in ordered])

    openings = sorted({" ".join(s.split(" ")[:_OPENING_WORDS]) for s in known})

    def quotes(text: Column) -> Column:
        word = "[^ \n]+"
        starts = F.regexp_extract_all(text, F.lit(f"\n(?=({word}(?:[ \n]{word}){{0,{_OPENING_WORDS - 1}}}))"), F.lit(1))
        known_start = F.exists(starts, lambda s: F.translate(s, "\n", " ").isin(openings))
        return F.when(known_start, F.regexp_extract_all(text, F.lit(f"\n({choice})(?=\n)"), F.lit(1)))

    quoted = bind(_marked_words(text_or_empty(text_column)), quotes)
    hits = (
        docs.select(F.col(id_column).alias("doc_id"), quoted.alias("quoted"))
        .where(F.size("quoted") > 0)
        .select("doc_id", F.transform("quoted", lambda q: F.element_at(names, F.translate(q, "\n", " "))).alias("ids"))
        .groupBy("doc_id")
        .agg(F.array_join(F.flatten(F.sort_array(F.collect_list("ids"))), " ").alias("found"))
    )
    fits = F.filter(table, lambda r: F.contains(F.concat(F.lit(" "), "found", F.lit(" ")), F.concat(F.lit(" "), r["evidence"], F.lit(" "))))
    longest = bind(fits, lambda found: F.filter(found, lambda r: ~F.exists(
        found, lambda s: (s["evidence"] != r["evidence"]) & F.contains(F.concat(F.lit(" "), s["evidence"], F.lit(" ")), F.concat(F.lit(" "), r["evidence"], F.lit(" ")))
    )))
    return (
        hits.select("doc_id", "found", F.explode(longest).alias("r"))
        .groupBy("doc_id", "r.licence")
        .agg(F.min(F.struct("r.rule", "r.evidence", "found")).alias("first"))
        .select("doc_id", "licence", "first.rule", "first.evidence", "first.found")
    )
