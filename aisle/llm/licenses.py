"""Licence notices in texts: retrieved by MinHash, verified by shingle containment.

Every licence has templates: its notice or permission text, and the names by
which texts refer to it.  Texts are cut into overlapping windows a little longer
than the templates sought.  A window's MinHash bands retrieve the templates that
may be in it; a template counts if the window holds at least a given share of its
shingles of five words.  The number of bands follows from the least similarity
that a window with such a share can have to the template, so that a match is
missed with at most a given probability.  Names of fewer than five words have no
shingles and are looked up as whole word sequences.

Templates of related licences differ in few words, so several may match at one
place.  Every word then counts for the template that fits best there, the longer
of equally good ones, and a match stands if at least half of its words count for
its licence.

Only windows that hold a telling word are hashed.  The telling words of a template
are so many that a window without any of them lacks too many shingles to match,
so this loses nothing.  All of it runs as DataFrame expressions.

Defined cases: words are runs of letters and digits in lower case; a null text
has none; rows with equal id and text give one result; of several places of a
licence in a text the best counts, and of equally good ones the first; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.tables import let, row_key

SHINGLE_WORDS = 5
MAX_MISS = 1e-4
WORD = r"[\p{L}\p{N}]+"

# Words that are rare outside licences, the rarest first; they tell windows worth a look.
LICENCE_WORDS = (
    "creativecommons", "gnu", "gpl", "lgpl", "agpl", "mozilla", "mpl", "bsd", "apache", "mit", "cc", "cc0",
    "redistributions", "redistribution", "redistribute", "license", "licensed", "copyright", "permission",
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: "
)
_BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _gnu(kind: str, short: str, version: str) -> tuple[str, ...]:
    """The notice that these licences ask for, and their names."""
    name = f"GNU {kind}General Public License"
    published = f"{name} as published by the Free Software Foundation"
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{published}, either version {version} of the License, or (at your option) any later version.",
        f"{published}, either version {version} of the License",
        f"{published}, version {version}",
        f"{name} version {version}",
        f"{name}, version {version}.0",
        f"{name} v{version}",
        f"{short} version {version}",
        f"{short}v{version}",
        f"{short} v{version}",
        f"{short}-{version}",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    """Names of every licence of the family in every version."""
    names = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    return {
        f"CC-{short}-{version}": (
            f"Creative Commons {name} {version}",
            f"CC {short} {version}",
            f"creativecommons.org/licenses/{short}/{version}",
        )
        for short, name in names.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    }


TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
        "MIT License",
        "MIT Licence",
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License v2.0",
        "Apache-2.0",
    ),
    "BSD": (_BSD_CONDITIONS, "BSD License"),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_CLAUSES, "BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_CLAUSES + _BSD_ENDORSEMENT, "BSD 3-Clause", "3-Clause BSD", "New BSD License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "ISC License",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
    "GPL-2.0": _gnu("", "GPL", "2"),
    "GPL-3.0": _gnu("", "GPL", "3"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3"),
    **_creative_commons(),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero", "creativecommons.org/publicdomain/zero/1.0"),
    "All rights reserved": ("All rights reserved.",),
}


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def telling_words(words: list[str], containment: float) -> set[str]:
    """Words of a template that touch more shingles than a match may lack, the rarest ones first."""
    shingles = len(words) - SHINGLE_WORDS + 1
    rarity = {word: i for i, word in enumerate(LICENCE_WORDS)}
    touched: set[int] = set()
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (rarity.get(w, len(rarity)), -len(w), w)):
        if len(touched) > (1 - containment) * shingles:
            break
        chosen.add(word)
        for at in (i for i, w in enumerate(words) if w == word):
            touched |= {s for s in range(at - SHINGLE_WORDS + 1, at + 1) if 0 <= s < shingles}
    return chosen


def bands_needed(words: int, window: int, containment: float) -> int:
    """Single-hash bands that retrieve a match with a probability of 1 - MAX_MISS."""
    shingles = words - SHINGLE_WORDS + 1
    shared = math.ceil(containment * shingles - 1e-9)
    similarity = shared / (window - SHINGLE_WORDS + 1 + shingles - shared)
    return 1 if similarity >= 1 else math.ceil(math.log(MAX_MISS) / math.log(1 - similarity))


@dataclass(frozen=True)
class WindowSize:
    """Windows of ``length + step`` words, one at every step: any run of ``length`` words lies in one of them."""

    length: int
    step: int
    bands: int


def window_sizes(lengths: list[int], containment: float) -> dict[int, WindowSize]:
    """The windows in which templates of each length are sought; similar lengths share theirs."""
    sizes: dict[int, WindowSize] = {}
    left = sorted(set(lengths), reverse=True)
    while left:
        longest, step = left[0], max(left[0] // 2, 1)
        group = [n for n in left if 5 * n >= 4 * longest]
        size = WindowSize(longest, step, max(bands_needed(n, longest + step, containment) for n in group))
        sizes |= dict.fromkeys(group, size)
        left = left[len(group) :]
    return sizes


def _runs(words: Column, joined) -> Column:
    """``joined`` of every five consecutive words."""
    runs = F.transform(words, lambda w, i: joined(w, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0)))


def _shingles(words: Column) -> Column:
    return _runs(words, lambda *five: F.concat_ws(" ", *five))


def _bands(hashes: Column, number: Column) -> Column:
    """The smallest hash of the shingles under each of ``number`` seeds, with its seed."""
    return F.transform(
        F.sequence(F.lit(1), number),
        lambda seed: F.struct(
            seed.alias("band"), F.array_min(F.transform(hashes, lambda h: F.xxhash64(seed, h))).alias("least")
        ),
    )


def _by_bands(read: DataFrame, sought: list[tuple[str, list[str]]], containment: float) -> DataFrame:
    """Matches of templates of five words or more."""
    telling = sorted(set().union(*[telling_words(words, containment) for _, words in sought]))
    sizes = window_sizes([len(words) for _, words in sought], containment)
    marked = read.withColumn(
        "at",
        F.filter(F.transform("words", lambda w, i: F.when(w.isin(telling), i)), lambda i: i.isNotNull()),
    )

    def starts(size: WindowSize) -> Column:
        """Windows of one size that hold a telling word."""
        first = lambda at: F.greatest(F.ceil((at - size.length - size.step + 1) / size.step), F.lit(0)).cast("int")
        held = F.transform("at", lambda at: F.sequence(first(at), F.floor(at / size.step).cast("int")))
        return F.transform(
            F.array_distinct(F.flatten(held)),
            lambda i: F.struct(
                F.lit(size.length).alias("length"),
                (i * size.step).alias("first"),
                F.lit(size.length + size.step).alias("words"),
                F.lit(size.bands).alias("bands"),
            ),
        )

    every = [starts(size) for size in dict.fromkeys(sizes.values())]
    placed = marked.select("doc_id", "row_key", "words", F.explode(F.concat(*every)).alias("window"))
    windows = placed.select(
        "doc_id", "row_key", "window.length", "window.first", "window.bands",
        F.slice("words", F.col("window.first") + 1, F.col("window.words")).alias("words"),
    ).filter(F.size("words") >= SHINGLE_WORDS)
    windows = windows.withColumn("hashes", _runs(F.col("words"), F.xxhash64))
    windows = windows.withColumn("entry", F.explode(_bands(F.col("hashes"), F.col("bands")))).drop("hashes", "bands")

    rows = [(name, sizes[len(words)].length, sizes[len(words)].bands, words) for name, words in sought]
    templates = read.sparkSession.createDataFrame(rows, "license string, length int, bands int, template array<string>")
    templates = templates.select(
        "license", "length", F.size("template").alias("size"),
        F.array_distinct(_shingles(F.col("template"))).alias("sought"),
        F.explode(_bands(_runs(F.col("template"), F.xxhash64), F.col("bands"))).alias("entry"),
    )
    # The templates are a fixed list.
    met = windows.join(F.broadcast(templates), ["length", "entry"]).withColumn("shingles", _shingles(F.col("words")))
    met = met.filter(F.size(F.array_intersect("sought", "shingles")) >= containment * F.size("sought"))
    found = met.select("doc_id", "row_key", "license", "size", "first", _fit(F.col("words")).alias("fit"))
    return found.filter(F.col("fit.containment") >= containment).select(
        "doc_id", "row_key", "license", "fit.containment", "size",
        F.transform("fit.covered", lambda i: i + F.col("first")).alias("covered"),
    )


def _fit(words: Column) -> Column:
    """Containment and words of the run, as long as the template, that holds most of its shingles.

    The rest of a window may hold shingles of the template that belong to other notices.
    """
    last = F.col("size") - SHINGLE_WORDS

    def placed(shingles: Column) -> Column:
        held = F.filter(
            F.transform(shingles, lambda s, i: F.when(F.array_contains("sought", s), i)), lambda i: i.isNotNull()
        )
        return let(held, lambda held: let(longest(held), lambda run: fitted(shingles, run)))

    def longest(held: Column) -> Column:
        within = lambda start: F.filter(held, lambda i: (i >= start) & (i <= start + last))
        start = F.array_max(F.transform(held, lambda i: F.struct(F.size(within(i)).alias("n"), (-i).alias("back"))))
        return let(-start["back"], within)

    def fitted(shingles: Column, run: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(run, lambda i: F.get(shingles, i))))
        covered = F.flatten(F.transform(run, lambda i: F.sequence(i, i + SHINGLE_WORDS - 1)))
        return F.struct((distinct / F.size("sought")).alias("containment"), F.array_distinct(covered).alias("covered"))

    return let(_shingles(words), placed)


def _by_name(read: DataFrame, sought: list[tuple[str, list[str]]]) -> DataFrame:
    """Every place of the names of fewer than five words."""
    firsts = sorted({words[0] for _, words in sought})
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(firsts), i)), lambda i: i.isNotNull())
    phrases = F.flatten(
        F.transform(
            at,
            lambda i: F.array(
                *[
                    F.struct(i.alias("at"), F.lit(n).alias("size"), F.array_join(F.slice("words", i + 1, n), " ").alias("name"))
                    for n in sorted({len(words) for _, words in sought})
                ]
            ),
        )
    )
    placed = read.select("doc_id", "row_key", F.inline(phrases))
    names = read.sparkSession.createDataFrame(
        [(name, len(words), " ".join(words)) for name, words in sought], "license string, size int, name string"
    )
    # The names are a fixed list.
    return placed.join(F.broadcast(names), ["size", "name"]).select(
        "doc_id", "row_key", "license", F.lit(1.0).alias("containment"), "size",
        F.sequence("at", F.col("at") + F.col("size") - 1).alias("covered"),
    )


def _standing(matches: DataFrame) -> DataFrame:
    """The best place of each licence in each text, without matches that another licence fits better."""
    match = ["doc_id", "row_key", "license", "containment", "size", "first_word"]
    words = matches.withColumn("first_word", F.array_min("covered")).select(*match, F.explode("covered").alias("word"))
    fit = F.struct("containment", "size", "license")
    best = F.max(fit).over(Window.partitionBy("doc_id", "row_key", "word"))
    counted = words.distinct().withColumn("counts", (best["license"] == F.col("license")).cast("int"))
    standing = counted.groupBy(*match).agg(F.avg("counts").alias("share")).filter("share >= 0.5")
    return (
        standing.groupBy("doc_id", "row_key", "license")
        .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("back"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("first_word"))
    )


def scan(
    docs: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, license, containment, first_word)`` for every licence found in a text.

    ``templates`` gives the texts and names of each licence.  ``first_word``
    counts the words before the match.
    """
    sought = [(name, _plain_words(text)) for name, texts in templates.items() for text in texts]
    long = [(name, words) for name, words in sought if len(words) >= SHINGLE_WORDS]
    short = [(name, words) for name, words in sought if 0 < len(words) < SHINGLE_WORDS]
    if not long and not short:
        raise ValueError("no template to look for")
    # The first two words of a name, or a telling word, are in every text that has a match.
    signs = {r"[^\p{L}\p{N}]+".join(words[:2]) for _, words in short}
    signs |= set().union(*[telling_words(words, containment) for _, words in long])
    text = F.lower(F.col(text_col).cast("string"))
    read = docs.filter(text.rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(signs))})(?![\p{{L}}\p{{N}}])")).select(
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    parts = [_by_bands(read, long, containment)] if long else []
    parts += [_by_name(read, short)] if short else []
    return _standing(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


def document_licenses(spark, base_dir: str) -> DataFrame:
    """Licences named or granted in every row of ``documents``."""
    return scan(spark.read.parquet(f"{base_dir}/documents.parquet"))
