"""Licence notices in documents, found with DataFrame functions only.

A template is a notice's wording.  Each document is cut into overlapping windows of word
shingles, sized so that a notice lies whole in one of them; a window and a template that
share the MinHash value of any band are a candidate pair, and the share of the template's
shingles inside the window decides.

Notices of one family differ in a few words only, such as the version.  A template has those
words in brackets.  The shingles that hold them must be in the same window, so a licence that is
only mentioned elsewhere does not count.  A template that ends in dots is the opening of several
notices; it yields to a whole one that begins the same.  Identifiers after
``SPDX-License-Identifier:`` count as they are written.

Nothing is computed for text that cannot match.  A notice counts from four fifths of its
shingles on, so a document must hold at least one of any fifth of them (plus one), or all words
in brackets: a search for the longest of these words passes over most documents.  Likewise a
window can share a MinHash value with a template only if it holds one of its shingles.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_SHINGLE = 5
#: With windows of at most four times a template's shingles, four fifths of it present, a pair
#: shares a band with a probability of at least 1 - (1 - 0.2)^48, or 0.99998.
BANDS = 48
CONTAINMENT = 0.8
# Words of this length are rare enough to look for on their own.
RARE_LENGTH = 7

_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}] as published by the "
    "Free Software Foundation, either [version {version}] of the License, or",
    "is free software; you can redistribute it and/or modify it under the terms of the [GNU {name} version {version}] as "
    "published by the Free Software Foundation",
    "licensed under the [GNU {name}, version {version}]",
    "licensed under the [GNU {name} v{version}]",
)
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    "licensed under a Creative [Commons {name} {version}] {area} License",
    "licensed under the Creative [Commons {name} {version}] {area} License",
    "licensed under CC {code} {version}",
)
_CREATIVE_COMMONS_KINDS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: {0} Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. {1} Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided ")
_BSD_ENDS = (
    ("BSD-2-Clause", "with [the distribution. This software is] provided by"),
    ("BSD-3-Clause", "with the [distribution. {2} Neither the] name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software"),
    ("BSD-4-Clause", "with the [distribution. {2} All advertising] materials mentioning features or use of this software must "
                     "display the following acknowledgement"),
)
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to ")
_MIT_RIGHTS = ("without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
               "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to ")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "

#: Common wordings of licence notices, by SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files..."),
    ("MIT", _MIT + "deal in the Software " + _MIT_RIGHTS + "[do so, subject to the] following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("MIT-0", _MIT + "deal in the Software " + _MIT_RIGHTS + "[do so. THE SOFTWARE IS] PROVIDED"),
    ("NCSA", _MIT + "[deal with the Software] " + _MIT_RIGHTS + "do so, subject to the following conditions: Redistributions of "
             "source code must retain the above copyright notice, this list of conditions and the following disclaimers"),
    ("ISC", _ISC + "[granted, provided that the above] copyright notice and this permission notice appear in all copies"),
    ("0BSD", _ISC + "[granted. THE SOFTWARE IS PROVIDED]"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    *((license, (_BSD + end).format(*points)) for license, end in _BSD_ENDS for points in (("1.", "2.", "3."), ("", "", ""))),
    *((license, text.format(name=name, version=version)) for license, name, version in _GNU_LICENSES for text in _GNU),
    *((f"CC-{code}-{version}", text.format(code=code, name=name, version=version, area=area))
      for code, name in _CREATIVE_COMMONS_KINDS for version, area in (
          ("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
      for text in _CREATIVE_COMMONS),
)
# An SPDX expression after its marker: identifiers joined by operators, perhaps in parentheses.
_NAME = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
IDENTIFIERS = rf"(?i:SPDX-License-Identifier):[ \t]*\(*({_NAME}(?:\)* +(?:AND|OR|WITH) +\(*{_NAME})*)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the optimiser merges steps."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: str | Column) -> Column:
    """Hashes of all runs of five words of a text; none for fewer words."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (WORDS_PER_SHINGLE - 1))
        hashed = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(WORDS_PER_SHINGLE)]))
        return F.when(F.size(words) >= WORDS_PER_SHINGLE, hashed).otherwise(F.array().cast("array<bigint>"))

    return _let(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), ""), runs)


def _windows(shingles: Column, wanted: list[int], strides: list[int]) -> Column:
    """Windows of each stride that hold a wanted shingle: structs of ``stride`` and ``window``.

    A shingle lies in the window that starts at its multiple of the stride and in the one before.
    """
    def around(hits: Column) -> Column:
        found = []
        for stride in strides:
            own = F.transform(hits, lambda i: F.floor(i / stride).cast("int"))
            starts = F.array_distinct(F.concat(own, F.transform(own, lambda k: F.greatest(k - 1, F.lit(0)))))
            found.append(F.transform(starts, lambda k: F.struct(
                F.lit(stride).alias("stride"), F.slice(shingles, k * stride + 1, F.lit(2 * stride)).alias("window"))))
        return F.concat(*found)

    places = F.transform(shingles, lambda x, i: F.when(x.isin(wanted), i))
    return _let(F.filter(places, lambda i: i.isNotNull()), around)


def _band_values(shingles: str) -> Column:
    return F.expr(f"transform(sequence(1, {BANDS}), b -> array_min(transform({shingles}, x -> xxhash64(x, b))))")


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _marks(notice: str) -> list[tuple[list[int], int]]:
    """For each bracketed part of a notice: the places of its shingles, and how many of them must be there.

    Half of the shingles that hold all of a short part will do, since the words around it may differ.
    A part longer than a shingle needs all shingles inside it and those that reach one word out, which
    tie it to the rest of the notice.
    """
    marks, at, last = [], 0, len(_words(notice)) - WORDS_PER_SHINGLE
    for i, part in enumerate(re.split(r"[\[\]]", notice)):
        end = at + len(_words(part))
        if i % 2:
            long = end - at > WORDS_PER_SHINGLE
            first, final = (at - 1, end - WORDS_PER_SHINGLE + 1) if long else (end - WORDS_PER_SHINGLE, at)
            places = list(range(max(0, first), min(last, final) + 1))
            marks.append((places, len(places) if long else -(-len(places) // 2)))
        at = end
    return marks


def _anchor_words(notice: str) -> set[str]:
    """The longest word in brackets, or of each of the shingles that cannot all be missing from a match."""
    marked = max(_words(" ".join(re.findall(r"\[(.*?)\]", notice))), key=len, default="")
    if len(marked) >= RARE_LENGTH:
        return {marked}
    words = _words(notice)
    longest = [max(words[i:i + WORDS_PER_SHINGLE], key=len) for i in range(len(words) - WORDS_PER_SHINGLE + 1)]
    needed = int((1 - CONTAINMENT) * len(longest) + 1e-9) + 1
    return set(sorted(longest, key=len, reverse=True)[:needed])


def _whole_notices(notice: str, notices: tuple[tuple[str, str], ...]) -> list[int]:
    """Numbers of the notices that an opening yields to."""
    if not notice.endswith("..."):
        return []
    start = _words(notice)[:WORDS_PER_SHINGLE]
    return [i for i, (_, other) in enumerate(notices) if other != notice and _words(other)[:WORDS_PER_SHINGLE] == start]


def _identifiers(text: Column) -> Column:
    """The licences that SPDX markers name, without exceptions and without "only" or "or later"."""
    def names(expression: Column) -> Column:
        plain = F.regexp_replace(expression, rf" +WITH +\(*{_NAME}", "")
        return F.transform(F.split(plain, r"\)* +(?:AND|OR) +\(*"),
                           lambda name: F.regexp_replace(name, r"(?:-only|-or-later|\+)?[.-]*\z", ""))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(IDENTIFIERS), 1), names)))


def license_notices(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Documents with licence notices: ``doc_id``, ``license``, ``containment``.

    One row for each document and licence, with the largest share of a notice's shingles that
    one window holds, from 0.8 up to 1, or 1 for an SPDX identifier.  Case, punctuation and spacing
    do not count.  Null and empty texts have no notices; repeated ids count as one document.
    A notice needs at least five words.
    """
    if short := [text for _, text in notices if len(_words(text)) < WORDS_PER_SHINGLE]:
        raise ValueError(f"notices of fewer than {WORDS_PER_SHINGLE} words: {short}")
    if not notices:
        return documents.select("doc_id", F.lit("").alias("license"), F.lit(1.0).alias("containment")).limit(0)
    spark = documents.sparkSession
    rows = [(i, name, text, _marks(text), _whole_notices(text, notices)) for i, (name, text) in enumerate(notices)]
    templates = (spark.createDataFrame(rows, "number int, license string, notice string, "
                                             "marks array<struct<places: array<int>, least: int>>, wholes array<int>")
                 .withColumn("all", _shingles("notice")).withColumn("template", F.array_distinct("all"))
                 .withColumn("marks", F.transform("marks", lambda m: F.struct(
                     F.transform(m["places"], lambda i: F.get("all", i)).alias("shingles"), m["least"].alias("least"))))
                 # Windows start every ``stride`` shingles; powers of two keep the sizes few.
                 .withColumn("stride", F.expr("cast(pow(2, ceil(log2(size(template)))) AS int)")).drop("all", "notice"))
    known = templates.select("template", "stride").collect()
    shingles = sorted({x for row in known for x in row["template"]})
    strides = sorted({row["stride"] for row in known})
    anchors = "|".join(sorted({"spdx"}.union(*[_anchor_words(text) for _, text in notices])))

    # Identifiers pass through the join as windows of stride 0 that match one template without shingles.
    named = F.transform(_identifiers(F.col("text")), lambda name: F.struct(
        F.lit(0).alias("stride"), F.array().cast("array<bigint>").alias("window"), name.alias("named")))
    texts = _let(_shingles("text"), lambda s: F.transform(_windows(s, shingles, strides), lambda w: F.struct(
        w["stride"].alias("stride"), w["window"].alias("window"), F.lit(None).cast("string").alias("named"))))
    windows = (documents.filter(F.lower("text").rlike(anchors))
               .select("doc_id", F.explode(F.concat(named, texts)).alias("w")).select("doc_id", "w.*"))
    values = F.when(F.col("stride") > 0, _band_values("window")).otherwise(F.array(F.lit(0).cast("long")))
    keyed = windows.select("doc_id", "stride", "window", "named", F.posexplode(values).alias("band", "value"))
    identified = spark.range(1).selectExpr(
        "-1 AS number", "'' AS license", "cast(array() AS array<struct<shingles: array<bigint>, least: int>>) AS marks",
        "cast(array() AS array<int>) AS wholes", "cast(array() AS array<bigint>) AS template", "0 AS stride", "0 AS band", "0L AS value")
    wanted = templates.select("*", F.posexplode(_band_values("template")).alias("band", "value")).unionByName(identified)
    share = F.when(F.col("stride") > 0, F.size(F.array_intersect("template", "window")) / F.size("template")).otherwise(1.0)
    marked = F.forall("marks", lambda m: F.size(F.array_intersect(m["shingles"], F.col("window"))) >= m["least"])
    # At most one row for each notice and identifier of a document is left to compare.
    found = (keyed.join(F.broadcast(wanted), ["stride", "band", "value"])
             .select("doc_id", "number", F.coalesce("named", "license").alias("license"), "wholes", share.alias("containment"), marked.alias("marked"))
             .filter((F.col("containment") >= CONTAINMENT) & F.col("marked"))
             .groupBy("doc_id", "number", "license").agg(F.max("containment").alias("containment"), F.first("wholes").alias("wholes")))
    together = found.groupBy("doc_id").agg(F.collect_list(F.struct("number", "license", "containment", "wholes")).alias("all"))
    whole = F.filter("all", lambda n: ~F.arrays_overlap(n["wholes"], F.transform("all", lambda other: other["number"])))
    return (together.select("doc_id", F.explode(whole).alias("n"))
            .groupBy("doc_id", "n.license").agg(F.max("n.containment").alias("containment")))
