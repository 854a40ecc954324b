"""Licence lookup over texts the test builds."""

from __future__ import annotations

import textwrap

from tablefit.llm import licenses
from tablefit.llm.license_texts import ISC, LICENSE_TEXTS, LONG_TEXTS, MIT


def test_spelling_case_and_copyright_lines_do_not_matter(spark):
    # Made-up documents around real licence wording.
    respelled = "The MIT Licence (MIT)\n\nCopyright (c) 2024 Someone\n\n" + MIT.upper().replace("SUBLICENSE", "SUB-LICENCE")
    rows = [
        (1, respelled, "x"),
        (2, "Some prose.\n  released under the M.I.T. licence!".replace("M.I.T.", "MIT"), "x"),
        (3, "It was released under the MIT License. And more.", "x"),
        (4, None, None),
        (5, "", "x"),
        (6, MIT + "\nwith a further condition", "x"),
        (6, "Licensed under CC BY-NC 4.0.", "x"),
        (None, "Licensed under CC BY-NC 4.0.", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license_id string")
    got = {r.doc_id: (r.license_ids, r.whole_text) for r in licenses.find_licenses(docs).collect()}
    assert got == {
        1: (["MIT"], True),
        2: (["MIT"], False),
        3: ([], False),
        4: ([], False),
        5: ([], False),
        6: (["CC-BY-NC-4.0"], True),
        None: (["CC-BY-NC-4.0"], True),
    }
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_only_built_in_functions_run(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert "Python" not in licenses.find_licenses(docs)._jdf.queryExecution().toString()


def test_full_texts_of_common_licenses_are_known(spark):
    docs = spark.createDataFrame(list(enumerate(t for _, t in LONG_TEXTS)), "doc_id long, text string")
    got = {r.doc_id: (r.license_ids, r.whole_text) for r in licenses.find_licenses(docs).collect()}
    assert got == {i: ([name], True) for i, (name, _) in enumerate(LONG_TEXTS)}
    families = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0")
    assert set(families) <= {name for name, _ in LICENSE_TEXTS}


def test_line_breaks_do_not_matter(spark):
    # Made-up copyright holders before real licence wording.
    claims = ["", "Copyright (c) 2024 Some One <one@example.org>\n", "© 2019-2024 A, Inc.\nCopyright 2025 B. All rights reserved.\n"]
    texts = [(name, claim + text) for name, text in LICENSE_TEXTS for claim in claims]
    wrapped = [(name, textwrap.fill(text, width, break_long_words=False)) for name, text in texts for width in (40, 72, 100, 10**6)]
    # A line of its own that starts with the word, but states no copyright.
    wrapped.append(("ISC", ISC.replace("above copyright notice", "above\ncopyright notice")))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(wrapped)], "doc_id long, text string")
    got = {r.doc_id: r.whole_text and r.license_ids for r in licenses.find_licenses(docs).collect()}
    missed = [(name, text[:80]) for i, (name, text) in enumerate(wrapped) if not got[i] or name not in got[i]]
    assert missed == []


# Made-up copyright holders and conditions, each put before the text of a licence.
HOLDERS = [
    "Copyright (c) 1998-2004 The Regents of the University of California, Lawrence Livermore National Laboratory and contributors",
    "Copyright (c) 2019 Ann Example <ann@example.org>, Bob van der Example <bob@example.org>,\n  and Cy Q. Example (cy@example.org)",
    "Copyright 2020 Example, Inc. and its affiliates.\n© 2021-present Example Labs Ltd. All Rights Reserved.",
    "Copyright (c) 2024 " + "Example Name, " * 20_000,
    "COPYRIGHT (C) 2024 EXAMPLE",
]
CONDITIONS = [
    "Copyright notice: pay first.",
    "Copyright (c) 2024 Acme. Commercial use and resale are forbidden.",
    "Copyright (c) 2024 Acme\nCommercial Use Prohibited",
    "Copyright (c) 2024 Acme. Patents Excluded.",
    "Copyright (c) 2024 Acme, who keeps the patents",
    "COPYRIGHT (C) 2024 ACME\nRESALE IS FORBIDDEN",
]


def found_after(spark, heads: list[str], name: str, text: str) -> list[bool]:
    docs = spark.createDataFrame([(i, f"{h}\n\n{text}") for i, h in enumerate(heads)], "doc_id long, text string")
    got = licenses.find_licenses(docs).orderBy("doc_id").collect()
    return [r.license_ids == [name] and r.whole_text for r in got]


def test_holders_of_any_length(spark):
    bsd = next(t for name, t in LICENSE_TEXTS if name == "BSD-3-Clause" and "copyright holder nor" in t)
    bsd = bsd[bsd.index("Redistribution") :]
    assert found_after(spark, HOLDERS, "MIT", MIT) == [True] * len(HOLDERS)
    assert found_after(spark, HOLDERS, "BSD-3-Clause", bsd) == [True] * len(HOLDERS)
    assert found_after(spark, ["copyright (c) 2024 some example"], "MIT", MIT.lower()) == [True]


def test_further_conditions_are_not_taken_for_a_name(spark):
    assert found_after(spark, CONDITIONS, "MIT", MIT) == [False] * len(CONDITIONS)
