"""License notices in texts, found with native functions only.

Texts and notice templates are read as word triples. Every window of ``WINDOW`` triples,
one starting at each word, is summarised by the first triple hash in two orders (rising and
falling). A window that shares a value with a template's windows retrieves the template. An
unchanged run of a notice gives the same window, so it collides for certain; a window of
which a share j is common collides with probability 1 - (1 - j) ** 2.

A retrieved template counts when the text holds at least ``CONTAINMENT`` of its triples. The
notices of the GNU licenses differ in a word or a number only, so the text must also hold the
name and version in one phrase. An SPDX tag names its licenses itself, so it is read as it is.
A null or empty text has no notices. Repeated notices count once. A column named ``licenses``
is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.quality_rules import bind

WINDOW = 3
CONTAINMENT = 0.8

# License name, and the name and version by which its notices differ from their relatives'.
GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# An SPDX tag with its licenses, as in "SPDX-License-Identifier: MIT OR (Apache-2.0 AND BSD-3-Clause)".
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([(]*[A-Za-z0-9.+-]+[)]*(?:[ \t]+(?:OR|AND|WITH)[ \t]+[(]*[A-Za-z0-9.+-]+[)]*)*)"

# License name and the notice by which texts declare it.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(license, notice.format(name=name, version=version)) for license, name, version in GNU_LICENSES for notice in (
        "This work is licensed under the {name}, version {version}.",
        "licensed under the {name}, version {version}.",
        "under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License")],
]


def gnu_phrase(name: str, version: str) -> str:
    """Pattern of a name with its version, in lower-case words with one space between them.

    Up to 12 words may stand between the two, and another version ("version 2 or version 3").
    """
    number = version.replace(".", " ")
    other = r"(?:v(?:ersion)? ?)?[0-9]+(?: [0-9]+)? (?:or|and) "
    return (rf"\b{name.lower()}(?: (?!version\b|license\b|v?[0-9])[a-z0-9]+){{0,12}} (?:{other})?(?:v(?:ersion)? ?)?v?{number}"
            + (r"\b" if "." in version else r"\b(?! [1-9]\b)"))


def _pairs(left: Column, right: Column, shift: int, combine) -> Column:
    """``combine`` of each element of left with the one of right ``shift`` places later, while both last."""
    n = F.greatest(F.least(F.size(left), F.size(right) - shift), F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, shift + 1, n), combine)


def triples(text: Column) -> Column:
    """Hashes of all runs of three words, letters in lower case and punctuation left out."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")
    def joined(w: Column) -> Column:
        two = _pairs(w, w, 1, lambda a, b: F.xxhash64(a, b))
        return _pairs(two, w, 2, lambda a, b: F.xxhash64(a, b))
    return bind(words, joined)


def window_keys(shingles: Column) -> Column:
    """The smallest and the largest hash of every window of triples: two orders, one band each."""
    def first(pick) -> Column:
        return reduce(lambda found, k: _pairs(found, shingles, k, lambda a, b: pick(a, b)), range(1, WINDOW), shingles)
    return F.concat(first(F.least), first(F.greatest))


def template_table(spark: SparkSession, notices=tuple(NOTICES)) -> tuple[Column, list[int]]:
    """The templates as an array literal, and all their window keys."""
    rows = (spark.createDataFrame(list(notices), "license string, notice string")
            .select("license", F.array_distinct(triples(F.col("notice"))).alias("triples"), triples(F.col("notice")).alias("all"))
            .select("license", "triples", F.array_distinct(window_keys(F.col("all"))).alias("keys")).collect())
    numbers = lambda values: F.lit(values).cast("array<bigint>")
    table = F.array(*[F.struct(F.lit(r.license).alias("license"), numbers(r.triples).alias("triples"),
                               numbers(r["keys"]).alias("keys")) for r in rows])
    return table, sorted({k for r in rows for k in r["keys"]})


def tagged_licenses(text: Column) -> Column:
    """The licenses named in SPDX tags, without what is said of later versions or exceptions."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), " AND ")
    plain = F.regexp_replace(F.regexp_replace(tags, r"[ \t]+WITH[ \t]+[^ \t]+", ""), "[()]", "")
    names = F.transform(F.split(plain, r"[ \t]+(?:OR|AND)[ \t]+"),
                        lambda name: F.regexp_replace(name, r"(?:-only|-or-later|\+)?\.?$", ""))
    return F.when(text.contains("SPDX-License-Identifier:"), F.array_remove(names, "")).otherwise(
        F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col`` and with ``licenses``: the distinct names of the notices found."""
    templates, known = template_table(docs.sparkSession)
    # Window keys are triple hashes, so a text without any of them has no window to compare.
    may_match = lambda shingles: F.arrays_overlap(shingles, F.lit(known).cast("array<bigint>"))

    plain = F.regexp_replace(F.lower(docs[text_col]), "[^a-z0-9]+", " ")
    unnamed = bind(plain, lambda p: F.array(*[F.when(~p.rlike(gnu_phrase(name, version)), F.lit(license))
                                              for license, name, version in GNU_LICENSES]))

    def verified(shingles: Column) -> Column:
        hits = F.filter(window_keys(shingles), lambda key: key.isin(known))
        held = lambda t: F.size(F.array_intersect(t.triples, shingles)) >= CONTAINMENT * F.size(t.triples)
        found = lambda h: F.filter(templates, lambda t: F.arrays_overlap(t["keys"], h) & held(t))
        return bind(hits, lambda h: F.when(F.size(h) == 0, F.array().cast("array<string>")).otherwise(
            F.array_sort(F.array_except(F.transform(found(h), lambda t: t.license), unnamed))))

    others = [docs[c] for c in docs.columns if c not in (text_col, "licenses")]
    noticed = bind(triples(docs[text_col]), lambda s: F.when(may_match(s), verified(s)).otherwise(
        F.array().cast("array<string>")))
    return docs.select(*others, F.array_sort(F.array_union(noticed, tagged_licenses(docs[text_col]))).alias("licenses"))
