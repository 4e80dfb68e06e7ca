import re
import textwrap

from cardlens.llm.licenses import TEMPLATES, license_notices


def pairs(text):
    found = re.findall(r"[^\W_]+", text.lower())
    return set(zip(found, found[1:], strict=False))


def by_hand(doc_id, text):
    lines = (text or "").split("\n")
    for line, passage in [*enumerate(lines), *([(None, text)] if len(lines) > 1 else [])]:
        own = pairs(passage)
        scores = [(-2 * len(own & t) / (len(own) + len(t)), name) for name, texts in TEMPLATES.items() for t in map(pairs, texts)]
        best, name = min(scores)
        if -best >= 0.8:
            yield doc_id, line, name, round(-best, 9)


def test_equals_every_passage_against_every_template(spark):
    # Made-up texts around real notices.
    mit = TEMPLATES["MIT"][-1]
    texts = [
        None, "", "word", "no notice here\nat all", "Intro text.\nReleased under the MIT License.\nMore text", "LICENSED under CC BY-NC 4.0",
        "Licensed under CC BY 4.0.", "This work is licensed under the GNU General Public License, version 2!", "licensed under the Apache License",
        mit, mit.replace("free of charge", "at no charge"), mit[:250], mit.replace(", ", ",\n"), "Released under the MIT License.\n" * 3,
        "the the the the the", "under the MIT License", "Released under the ISC License, é",
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, license string, line int")
    found = [(r.doc_id, r.line, r.license, round(r.dice, 9)) for r in license_notices(docs).collect()]
    expected = [row for i, t in enumerate(texts) for row in by_hand(i, t)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert len(expected) > 8


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")] * 2, "doc_id long, text string")
    assert license_notices(docs).count() == 2
    assert license_notices(docs.where("false")).count() == 0


def test_notice_wrapped_between_other_paragraphs(spark):
    # Made-up source files around real notices.
    mit, bsd = TEMPLATES["MIT"][-1], TEMPLATES["BSD-2-Clause OR BSD-3-Clause"][-1]
    wrapped = [" * " + x for x in textwrap.wrap(mit, 70)]
    other = ["Some words of this file that no licence has.", "", "They tell what its functions are for."] * 20
    texts = ["\n".join([*other, *wrapped, "", *other, *textwrap.wrap(bsd, 40), *other]), "\n".join(other)]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    second = 2 * len(other) + len(wrapped) + 1
    assert sorted((r.doc_id, r.line, r.last_line, r.license, r.dice) for r in found) == [
        (0, len(other), len(other) + len(wrapped) - 1, "MIT", 1.0),
        (0, second, second + len(textwrap.wrap(bsd, 40)) - 1, "BSD-2-Clause OR BSD-3-Clause", 1.0),
    ]


def test_neighbouring_licences_keep_their_own_names(spark):
    notices = {
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "LGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "BSD-2-Clause": "Released under the 2-clause BSD license.",
        "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    }
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    assert [r.license for r in license_notices(docs).orderBy("doc_id").collect()] == list(notices)
