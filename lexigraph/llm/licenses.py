"""Find licence notices in texts by MinHash bands over word windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.scratch import let, row_key, stored

_FREE = ("This {work} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU "
         "{kind}General Public License as published by the Free Software Foundation{tail}")
_LATER = "{sign} either version {version} of the License, or (at your option) any later version."


def _gnu_headers(name: str, kind: str, version: str, work: str = "program") -> list[tuple[str, str]]:
    """The headers that the GNU licences ask for, and the usual short forms."""
    full = f"GNU {kind}General Public License"
    return [
        (name, _FREE.format(work=work, sign=":", kind=kind, tail=_LATER.format(sign=",", version=version))),
        (name, _FREE.format(work=work, sign=":", kind=kind, tail=f", version {version}.")),
        (name, f"under the terms of the {full} version {version} as published by the Free Software Foundation"),
        (name, f"This work is licensed under the {full}, version {version}."),
        (name, f"Licensed under the {full} v{version}"),
    ]


def _creative_commons(name: str, terms: str, version: str) -> list[tuple[str, str]]:
    """The notices that Creative Commons offers for pages."""
    short = name.removesuffix(f"-{version}").replace("CC-", "CC ")
    kind = "International" if version == "4.0" else "Unported"
    return [
        (name, f"Licensed under {short} {version}."),
        (name, f"This work is licensed under a Creative Commons {terms} {version} {kind} License."),
        (name, f"licensed under the Creative Commons {terms} {version} {kind} License"),
        (name, f"available under the Creative Commons {terms} License {version}"),
    ]


_CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

_TEXTS = (
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD", "Licensed under the BSD License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide "
                "under copyright law"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("ISC", "Licensed under the ISC License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
)

#: Notices by licence: the headers of files and pages, and passages that open the licence texts.
NOTICES = (
    *_TEXTS,
    *_gnu_headers("GPL-2.0", "", "2"), *_gnu_headers("GPL-3.0", "", "3"),
    *_gnu_headers("LGPL-2.1", "Lesser ", "2.1", "library"), *_gnu_headers("LGPL-3.0", "Lesser ", "3", "library"),
    *_gnu_headers("AGPL-3.0", "Affero ", "3"),
    *[notice for version in ("3.0", "4.0") for short, terms in _CC_TERMS.items()
      for notice in _creative_commons(f"CC-{short}-{version}", terms, version)],
    *[(name, f"SPDX-License-Identifier: {name}") for name in (
        "AGPL-3.0", "Apache-2.0", "BSD", "BSL-1.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1",
        "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib")],
)

#: Word pairs in a window, and how far apart windows start.
WINDOW, STRIDE = 8, 4
#: One hash function each; a window that shares half its pairs with a notice is
#: retrieved with probability 1 - 0.5 ** 10, over 99.9 percent.
BANDS = 10
#: Notices of up to so many pairs fill too little of a window for that; their last pair retrieves them.
SHORT = 3


def pair_hashes(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words: letters and digits, lower-cased."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return let(words, lambda w: F.when(F.size(w) > 1, F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.xxhash64(a, b)))
        .otherwise(F.array().cast("array<bigint>")))


def band_keys(pairs: Column, starts: Column, marks: Sequence[int] = ()) -> Column:
    """For each window start, the start and the smallest pair under each hash function.

    Pairs of the window that are among ``marks`` follow as they are.
    """
    # Flipping a fixed set of bits reorders random hashes, one order per band.
    def reorder(band: int) -> Column:
        return F.transform(pairs, lambda h: h.bitwiseXOR(F.xxhash64(F.lit(band))))

    orders = F.array(*map(reorder, range(BANDS)))
    def keys(rows: Column, at: Column) -> Column:
        least = F.transform(rows, lambda row: F.array_min(F.slice(row, at + 1, WINDOW)))
        return F.concat(least, F.filter(F.slice(pairs, at + 1, WINDOW), lambda p: p.isin(list(marks)))) if marks else least

    return let(orders, lambda rows: F.transform(starts, lambda at: F.struct(
        at.alias("at"), keys(rows, at).alias("keys"))))


def notice_table(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """Licence, distinct pairs, and the band keys of windows at every offset."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in notices])
    table = spark.range(1).select(F.inline(rows)).withColumn("pairs", pair_hashes(F.col("notice")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("pairs") - WINDOW, F.lit(0)))
    windows = band_keys(F.col("pairs"), starts)
    short = F.size("pairs") <= SHORT
    return table.select("license", F.array_distinct("pairs").alias("notice_pairs"), F.when(
        short, F.slice("pairs", -1, 1)).otherwise(F.array_distinct(
            F.flatten(F.transform(windows, lambda w: w["keys"])))).alias("keys"), short.alias("short"))


def _room(n: Column) -> Column:
    """Pairs in the stretch of text that may hold a notice of ``n`` pairs.

    It leaves room for some added words, but not for parts of other notices.
    """
    return n + F.floor(n / 4).cast("int") + 2


def best_match(notice: Column, near: Column) -> Column:
    """The pairs of a notice in the stretch of text that has most of them."""
    length = _room(F.size(notice))
    starts = F.sequence(F.lit(1), F.greatest(F.size(near) - length + 1, F.lit(1)))
    found = F.transform(starts, lambda at: let(
        F.array_intersect(notice, F.slice(near, at, length)),
        lambda pairs: F.struct(F.size(pairs).alias("n"), pairs.alias("pairs"))))
    return F.array_max(found)["pairs"]


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.85,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the licences whose notices each document contains.

    Windows of eight word pairs cover every text and overlap by half.  Those
    that share a band key with a notice are checked exactly: ``containment``
    of the notice's pairs must stand together around the window.  Every notice
    that is there in full counts; one that is not gives way to a fuller match
    that has the same words.  ``notices`` is a short list of at most some
    hundred; each needs two words or more.

    Returns the id, ``licenses`` (sorted, without repeats) and ``places``, the
    numbers of the word pairs where matching windows start.  Null and empty
    texts have none; every row is scanned, also with a null or repeated id.
    """
    spark = docs.sparkSession
    table = stored(notice_table(spark, notices), "notices")
    keys = table.select(F.explode("keys").alias("key"), "short").distinct().collect()
    known, marks = list({r["key"] for r in keys}), [r["key"] for r in keys if r["short"]]
    reach = table.agg(F.max(_room(F.size("notice_pairs")))).first()[0]

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    starts = lambda pairs: F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0)), F.lit(STRIDE))
    found = let(pair_hashes(F.col("_text")), lambda pairs: F.transform(
        F.filter(band_keys(pairs, starts(pairs), marks), lambda w: F.exists(w["keys"], lambda key: key.isin(known))),
        lambda w: F.struct(w["at"].alias("at"), w["keys"].alias("keys"), F.slice(
            pairs, F.greatest(w["at"] - reach, F.lit(0)) + 1, 2 * reach + WINDOW).alias("near"))))
    rows = stored(rows.select("_id", *row_key("_id", "_text"), found.alias("found")), "license-windows")

    near = rows.where(F.size("found") > 0).select("_key", "_key2", F.inline("found")).distinct()
    hits = near.select("*", F.explode("keys").alias("key")).join(
        table.select("license", "notice_pairs", F.explode("keys").alias("key")), "key")
    share = lambda pairs: F.size(pairs) / F.size("notice_pairs")
    first = lambda before: F.greatest(F.col("at") - before, F.lit(0))
    own = _room(F.size("notice_pairs"))
    around = F.slice("near", first(own) - first(F.lit(reach)) + 1, 2 * own + WINDOW)
    passed = (hits.drop("key", "keys").distinct().withColumn("near", around)
              .where(share(F.array_intersect("notice_pairs", "near")) >= containment)
              .withColumn("pairs", best_match(F.col("notice_pairs"), F.col("near")))
              .withColumn("share", share(F.col("pairs"))).where(F.col("share") >= containment)
              .groupBy("_key", "_key2", "share", "license", "pairs").agg(F.collect_set("at").alias("at"))
              .groupBy("_key", "_key2").agg(F.collect_list(F.struct("share", "license", "pairs", "at")).alias("all")))

    def stands(one: Column) -> Column:
        fuller = lambda other: (F.struct(other["share"], other["license"]) > F.struct(one["share"], one["license"])) & (
            F.size(F.array_except(one["pairs"], other["pairs"])) == 0)
        return (one["share"] == 1) | ~F.exists("all", fuller)

    best = passed.select("_key", "_key2", let(F.filter("all", stands), lambda kept: F.struct(
        F.array_sort(F.array_distinct(kept["license"])).alias("licenses"),
        F.array_sort(F.array_distinct(F.flatten(kept["at"]))).alias("places"))).alias("best")
        ).select("_key", "_key2", "best.*")
    return rows.join(best, ["_key", "_key2"], "left").select(
        F.col("_id").alias(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("places", F.array().cast("array<int>")).alias("places"))
