"""Find licence notices by their likeness to templates.

Each line of a text, each run of consecutive lines, and the text as a whole is a
passage; so a notice is found on one line or wrapped over several, also between
other paragraphs. Passages and templates are normalised (lower case, runs of
letters and digits) and compared by the Dice coefficient of their sets of word
pairs. The best template wins, ties go to the one first in code-point order.

Lines and whole texts are each reported by themselves. Of the runs from a line
the best counts, and of runs that overlap the best is reported, unless a line in
it or the whole text is at least as alike. Ties go to the shorter run, then to
the earlier one.

A passage can only be alike if its document has two thirds of a template's pairs
(at the usual threshold), so most documents are read once and left. Runs end
where they have twice as many pairs, repeated ones included, as a set alike to
the template can have.

Defined cases: null texts, empty ones and passages of a single word match
nothing. Repeated rows are found as often as they are there. An empty table
gives an empty result. Other columns of the documents do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.words import with_value

LEAST_DICE = 0.8

#: Notices and opening paragraphs of public licences, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Released under the 2-clause BSD License."],
    "BSD-3-Clause": ["Released under the 3-clause BSD License."],
    # Both licences open with the same paragraph.
    "BSD-2-Clause OR BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template, normalised."""
    found = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(found, found[1:], strict=False)})


def _words(text: Column) -> Column:
    """The normalised words; one empty word if there are none."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(passage_words: Column) -> Column:
    """The distinct pairs of consecutive words."""

    def pairs(found: Column) -> Column:
        return F.zip_with(F.slice(found, 1, F.size(found) - 1), F.slice(found, 2, F.size(found)), lambda a, b: F.concat_ws(" ", a, b))

    return F.array_distinct(with_value(passage_words, pairs))


def placed_pairs(text: Column) -> Column:
    """All pairs of consecutive words in order, with the lines (from 0) of their two words: first, last, pair."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.transform(_words(x), lambda w: F.struct(i.alias("line"), w.alias("word"))))

    def pairs(found: Column) -> Column:
        return F.zip_with(
            F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))),
            F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))),
            lambda a, b: F.struct(a["line"].alias("first"), b["line"].alias("last"), F.concat_ws(" ", a["word"], b["word"]).alias("pair")),
        )

    return with_value(F.filter(F.flatten(lines), lambda w: w["word"] != ""), pairs)


def _best(pairs: Column, templates: Column) -> Column:
    """The template most like a set of pairs: unlike (the negative Dice coefficient), license."""

    def compared(found: Column) -> Column:
        def unlike(template: Column) -> Column:
            return -2 * F.size(F.array_intersect(found, template)) / (F.size(found) + F.size(template))

        return F.array_min(F.transform(templates, lambda t: F.struct(unlike(t["pairs"]).alias("unlike"), t["license"].alias("license"))))

    return with_value(pairs, compared)


def _passage(first: Column, last: Column, best: Column) -> Column:
    return F.struct(best["unlike"].alias("unlike"), (last - first).alias("more"), first.alias("first"), last.alias("last"), best["license"].alias("license"))


def _runs(placed: Column, templates: Column, least: float) -> Column:
    """For each line, the run of lines from it that is most like a template, if it is longer than the line."""
    longest = 2 * F.array_max(templates["most"])

    def from_line(window: Column) -> Column:
        first = window[0]["first"]
        # The last line may go on after a full window.
        ends = with_value(F.array_distinct(window["last"]), lambda e: F.when(F.size(window) > longest, F.slice(e, 1, F.size(e) - 1)).otherwise(e))

        def run(last: Column) -> Column:
            pairs = F.array_distinct(F.filter(window, lambda p: p["last"] <= last)["pair"])
            return with_value(_best(pairs, templates), lambda b: _passage(first, last, b))

        near = F.exists(templates, lambda t: F.size(F.array_intersect(t["pairs"], window["pair"])) >= t["needed"])
        return F.when(near, F.array_min(F.transform(ends, run)))

    starts = F.filter(F.sequence(F.lit(1), F.size(placed)), lambda k: (k == 1) | (F.get(placed, k - 1)["first"] != F.get(placed, k - 2)["first"]))
    found = F.transform(starts, lambda k: with_value(F.slice(placed, k, longest + 1), from_line))
    return F.when(F.size(placed) > 0, F.filter(found, lambda r: (r["more"] > 0) & (r["unlike"] <= -least))).otherwise(F.filter(found, lambda r: F.lit(False)))


def _apart(runs: Column, others: Column) -> Column:
    """The best of runs that overlap, without those that overlap a passage of ``others`` at least as alike."""

    def meets(a: Column, b: Column) -> Column:
        return (a["first"] <= b["last"]) & (b["first"] <= a["last"])

    better = F.filter(runs, lambda r: ~F.exists(others, lambda o: meets(o, r) & (o["unlike"] <= r["unlike"])))
    none = F.filter(runs, lambda r: F.lit(False))
    return F.aggregate(F.array_sort(better), none, lambda taken, r: F.when(F.exists(taken, lambda t: meets(t, r)), taken).otherwise(F.concat(taken, F.array(r))))


def _notices(text: Column, templates: Column, least: float) -> Column:
    """All passages of a text that are like one of the templates: line, last_line, license, dice."""

    def alike(passages: Column) -> Column:
        return F.filter(passages, lambda p: p["unlike"] <= -least)

    def reported(passages: Column, whole: bool = False) -> Column:
        def row(p: Column) -> Column:
            line, last = (F.lit(None).cast("int") if whole else p[c] for c in ("first", "last"))
            return F.struct(line.alias("line"), last.alias("last_line"), p["license"].alias("license"), (-p["unlike"]).alias("dice"))

        return F.transform(passages, row)

    def found(near: Column) -> Column:
        lines = F.split(text, "\n")
        single = alike(F.transform(lines, lambda x, i: with_value(_best(word_pairs(_words(x)), near), lambda b: _passage(i, i, b))))
        every = alike(F.array(with_value(_best(word_pairs(_words(text)), near), lambda b: _passage(F.lit(0), F.size(lines) - 1, b))))

        def joined(s: Column, w: Column) -> Column:
            runs = with_value(with_value(placed_pairs(text), lambda p: _runs(p, near, least)), lambda r: _apart(r, F.concat(s, w)))
            return F.concat(reported(s), reported(w, whole=True), reported(runs))

        several = with_value(single, lambda s: with_value(every, lambda w: joined(s, w)))
        return F.when(F.contains(text, F.lit("\n")), several).otherwise(reported(single))

    return with_value(templates, found)


def license_notices(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Passages of the documents (doc_id, text) that are like a template: doc_id, line, last_line, license, dice.

    Both lines are null for a text of several lines as a whole.
    """
    sets = [(name, template_pairs(text)) for name, texts in templates.items() for text in texts]
    # The templates come with the code, so this literal is small whatever the documents are.
    known = F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(pairs).alias("pairs"), F.lit(min(sizes)).alias("needed"), F.lit(max(sizes)).alias("most"))
        for name, pairs in sets
        for sizes in [_sizes(len(pairs), least)]
    ])
    every_pair = F.lit(sorted({pair for _, pairs in sets for pair in pairs}))

    # A set that is alike shares at least as many pairs with the template as the smallest such set has.
    def near(shared: Column) -> Column:
        return F.filter(known, lambda t: F.size(F.array_intersect(t["pairs"], shared)) >= t["needed"])

    fewest = min(min(_sizes(len(pairs), least)) for _, pairs in sets)
    shared = F.array_intersect(with_value(_words(F.col("text")), word_pairs), every_pair)
    fitting = with_value(shared, lambda s: F.when(F.size(s) >= fewest, near(s)))
    return (
        docs.select("doc_id", "text", fitting.alias("near"))
        .where(F.size("near") > 0)
        .select("doc_id", F.explode(_notices(F.col("text"), F.col("near"), least)).alias("n"))
        .select("doc_id", "n.*")
    )


def _sizes(pairs: int, least: float) -> list[int]:
    """Sizes of sets that can reach a Dice coefficient of ``least`` with a set of ``pairs``."""
    return [n for n in range(1, int(pairs * 2 / least) + 2) if 2 * min(n, pairs) >= least * (n + pairs)]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
