"""Finds licence notices: passages whose word bigrams match a licence template.

Passages and templates are normalised to lower-case words and compared by the
Dice coefficient of their sets of word bigrams. The size of a passage's set
bounds its best possible coefficient with a template, so only templates of a
fitting size are compared. Within running text, windows that start like a
template and are as long are compared too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.sources.tables import read_table

#: What the BSD licences have in common.
_BSD = [
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
]
#: Short notices and opening paragraphs of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": [
        *_BSD,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                     "License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def _pairs(text: str) -> list[str]:
    words = re.findall("[0-9a-z]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _bigrams(text: str) -> list[str]:
    return sorted(set(_pairs(text)))


def _telling_words(templates: Mapping[str, Sequence[str]], threshold: float) -> list[str]:
    """Words of which every passage that reaches the threshold has at least one.

    It shares at least threshold / (2 - threshold) of a template's bigrams, so
    words that occur in more than the rest of them can't all be missing.
    """
    chosen: set[str] = set()
    for grams in (_bigrams(t) for texts in templates.values() for t in texts):
        spare = len(grams) * (2 - 2 * threshold) / (2 - threshold)
        for word in sorted({w for g in grams for w in g.split()}, key=lambda w: (w not in chosen, -len(w), w)):
            if sum(not chosen.isdisjoint(g.split()) for g in grams) > spare + 1e-9:
                break
            chosen.add(word)
    return sorted(chosen)


def _openings(templates: Mapping[str, Sequence[str]], threshold: float) -> dict[str, list[int]]:
    """The bigrams that a notice can start with, and how many words follow from there to a template's end.

    A notice may lack so many of the template's first words that the others still reach the threshold.
    """
    found: dict[str, set[int]] = {}
    for pairs in (_pairs(t) for texts in templates.values() for t in texts):
        for j in range(int(len(pairs) * (2 - 2 * threshold) / (2 - threshold) + 1e-9) + 1):
            found.setdefault(pairs[j], set()).add(len(pairs) + 1 - j)
    return {pair: sorted(lengths) for pair, lengths in sorted(found.items())}


def _by_size(templates: Mapping[str, Sequence[str]], threshold: float) -> dict[int, list[tuple[str, list[str]]]]:
    """For each size of a passage's bigram set, the templates that can reach the threshold with it.

    At most min(a, b) bigrams are shared, so 2 * min(a, b) / (a + b) bounds the coefficient.
    """
    sets = [(name, _bigrams(t)) for name, texts in templates.items() for t in texts]
    fits: dict[int, list[tuple[str, list[str]]]] = {}
    for name, grams in sets:
        for n in range(1, int(len(grams) * (2 - threshold) / threshold) + 1):
            if 2 * min(n, len(grams)) >= threshold * (n + len(grams)):
                fits.setdefault(n, []).append((name, grams))
    return fits


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def licence_matches(text: Column, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    threshold: float = 0.8) -> Column:
    """Array of (passage, license, similarity) for the passages of ``text`` that match a template.

    Passages are the text's lines and its paragraphs, which blank lines end,
    and, where a paragraph as a whole doesn't match, the most similar windows
    in it that don't overlap; equal ones count once. ``passage`` is the
    normalised text. The most similar template names the licence; licences
    that are equally similar are all named, joined by " OR ". A null or empty
    text has no matches.
    """
    sizes = _by_size(templates, threshold)
    kinds = sorted({(name, tuple(grams)) for fits in sizes.values() for name, grams in fits})
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, grams)).alias("grams"))
                      for name, grams in kinds])
    fitting = F.create_map(*[x for n, fits in sizes.items() for x in (
        F.lit(n), F.array(*[F.lit(kinds.index((name, tuple(grams)))) for name, grams in fits]))])
    openings = _openings(templates, threshold)
    lengths = F.create_map(*[x for pair, ns in openings.items() for x in (F.lit(pair), F.array(*map(F.lit, ns)))])
    telling = rf"\b(?:{'|'.join(_telling_words(templates, threshold))})\b"

    def passages(plain: Column, end: str) -> Column:
        return F.filter(F.array_distinct(F.transform(F.split(plain, end), lambda p: F.btrim(F.regexp_replace(
            p, r"[ \n]+", " ")))), lambda p: F.contains(p, F.lit(" ")) & p.rlike(telling))

    def pairs(words: Column) -> Column:
        return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                          lambda a, b: F.concat_ws(" ", a, b))

    def most_alike(grams: Column) -> Column:
        scores = F.transform(fitting[F.size(grams)], lambda k: _let(table[k], lambda t: F.struct(
            (2 * F.size(F.array_intersect(grams, t["grams"])) / (F.size(grams) + F.size(t["grams"])))
            .alias("similarity"), t["license"].alias("license"))))
        return _let(scores, lambda all_: _let(F.array_max(all_)["similarity"], lambda best: F.struct(
            best.alias("similarity"), F.when(best >= threshold, F.array_join(F.array_sort(F.array_distinct(F.transform(
                F.filter(all_, lambda s: s["similarity"] == best), lambda s: s["license"]))), " OR "))
            .alias("license"))))

    def compare(passage: Column) -> Column:
        return _let(_let(F.array_distinct(pairs(F.split(passage, " "))), most_alike), lambda best: F.struct(
            passage.alias("passage"), best["license"].alias("license"), best["similarity"].alias("similarity")))

    def matching(found: Column) -> Column:
        return F.filter(found, lambda m: m["similarity"] >= threshold)

    def windows(passage: Column) -> Column:
        """The matches within a passage, the most similar and longest first, without those that overlap a better one."""
        def at(words: Column) -> Column:
            starts = F.filter(F.transform(pairs(words), lambda pair, i: F.struct(pair.alias("pair"), i.alias("i"))),
                              lambda s: s["pair"].isin(list(openings)))
            found = F.flatten(F.transform(starts, lambda s: F.transform(lengths[s["pair"]], lambda n: _let(
                compare(F.array_join(F.slice(words, s["i"] + 1, n), " ")), lambda m: F.struct(
                    (-m["similarity"]).alias("rank"), (-n).alias("longest"), s["i"].alias("start"),
                    F.least(s["i"] + n, F.size(words)).alias("end"), m["similarity"].alias("similarity"),
                    m.alias("match"))))))
            ranked = F.array_sort(matching(found))
            return F.aggregate(ranked, F.slice(ranked, 1, 0), lambda kept, w: F.when(
                F.exists(kept, lambda k: (k["start"] < w["end"]) & (w["start"] < k["end"])), kept)
                .otherwise(F.concat(kept, F.array(w))))

        return F.transform(_let(F.split(passage, " "), at), lambda w: w["match"])

    def matches(plain: Column) -> Column:
        return _let(passages(plain, r"\n(?: *\n)+"), lambda paragraphs: _let(
            matching(F.transform(F.array_union(passages(plain, "\n"), paragraphs), compare)), lambda whole: F.concat(
                whole, F.array_distinct(F.filter(
                    F.flatten(F.transform(F.filter(paragraphs, lambda p: ~F.exists(whole, lambda m: m["passage"] == p)),
                                          windows)),
                    lambda w: ~F.exists(whole, lambda m: F.contains(m["passage"], w["passage"])))))))

    plain = F.regexp_replace(F.lower(text), r"[^0-9a-z\n]+", " ")
    return _let(plain, lambda t: F.when(t.rlike(telling), matches(t)))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """(id, passage, license, similarity): one row for each passage of a document that matches a licence."""
    return (docs.select(id_col, F.explode(licence_matches(F.col(text_col), templates, threshold)).alias("_m"))
            .select(id_col, "_m.passage", "_m.license", "_m.similarity"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licences(read_table(spark, folder, "documents"))
