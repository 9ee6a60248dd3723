"""Tests for licence sentence patterns and rules. The notices are synthetic, based on public licence texts."""

import textwrap

from restock.llm.licence_rules import OTHER_GRANT, SENTENCE_PATTERNS, LicenceRule
from restock.llm.licence_scan import document_licences, scan_licences
from tests.llm.corpora import make_doc, make_documents_df, prose, read_rows

BSD = [
    "Copyright (c) 2020 Nobody. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice and this list of conditions.",
    "2. Redistributions in binary form must reproduce the above copyright notice and this list of conditions.",
    "3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by Nobody.",
    "4. Neither the name of Nobody nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to the "
    "following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
LGPL = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License."
)


def format_block_comment(*paragraphs: str) -> str:
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(paragraph, 50), " * ") for paragraph in paragraphs
    )


CASES = {
    format_block_comment(*BSD): ["BSD-4-Clause"],
    format_block_comment(*BSD[:4], BSD[5]): ["BSD-3-Clause"],
    " ".join(BSD[:4]): ["BSD-2-Clause"],
    " ".join([BSD[1], BSD[3], BSD[2]]): ["Unknown"],
    format_block_comment(*MIT): ["MIT"],
    format_block_comment(MIT[0], MIT[2]): ["MIT-0"],
    format_block_comment(LGPL): ["LGPL-2.1"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "Licence: GPLv2": ["GPL-2.0"],
    "Released under the GPL in 2020.": ["GPL"],
    "Distributed under the GNU Affero General Public Licence v3.": ["AGPL-3.0"],
    "Text is under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": [
        "CC-BY-NC-SA-3.0"
    ],
    "See https://creativecommons.org/licenses/by/4.0/ for more.": ["CC-BY-4.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Licensed under the Moon Base License.": ["Unknown"],
    "This is not licensed under the MIT License. It is not in the public domain.": [],
    "They studied at MIT and hold a driving licence.": [],
    f"All rights reserved. {prose(1, 100_000)}. Released under the MIT License.": [
        "All-Rights-Reserved",
        "MIT",
    ],
    "": [],
    None: [],
}


def test_detects_licence_notices(spark):
    rows = (
        scan_licences(
            make_documents_df(spark, [make_doc(*pair) for pair in enumerate(CASES)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in rows] == list(CASES.values())
    assert rows[1].sentence_ids == [
        "reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorsement",
    ]
    assert [row[1:3] for row in rows[-3:]] == [
        ("All-Rights-Reserved", "proprietary"),
        (None, "none"),
        (None, "none"),
    ]


def test_sample_licences_match_notice_lines(spark, sample_dir):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    texts = {
        doc["doc_id"]: " ".join(doc["text"].lower().split())
        for doc in read_rows(sample_dir)
    }
    expected = {
        doc_id: {name for line, name in notices.items() if line.lower() in text}
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: set(row.licences)
        for row in document_licences(spark, sample_dir).collect()
    } == expected


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    document_licences(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (
        not any(node in plan for node in ("Python", "Arrow", "Exchange"))
        and plan.count("lower(text") == 1
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = scan_licences(
        make_documents_df(spark, [make_doc(None, "CC0", None)] * 2)
    ).collect()
    assert [row.licence for row in rows] == ["CC0-1.0"] * 2
    assert scan_licences(make_documents_df(spark, [])).isEmpty()


def test_detects_short_notices_and_whitespace_variants(spark):
    notices = {
        "Released under MIT.": "MIT",
        "Distributed under Apache 2.0.": "Apache-2.0",
        "Available under MPL 2.0.": "MPL-2.0",
        "Released under BSD 3-Clause.": "BSD-3-Clause",
        "Text is available under the GFDL.": "GFDL",
        "Available under CC\nBY-NC 4.0": "CC-BY-NC-4.0",
        "Available under CC\u00a0BY-NC 4.0": "CC-BY-NC-4.0",
    }
    rows = scan_licences(
        make_documents_df(spark, [make_doc(*pair) for pair in enumerate(notices)])
    ).collect()
    assert [row.licence for row in sorted(rows)] == list(notices.values())


def test_keyword_prefilter_has_no_false_negatives(spark):
    licence_names = {
        name: name
        for name in (
            "mit",
            "isc",
            "apache",
            "mpl",
            "epl",
            "agpl",
            "lgpl",
            "gpl",
            "gfdl",
        )
    }
    licence_names |= {
        "bsd_2": "simplified bsd",
        "bsd_3": "new bsd",
        OTHER_GRANT[0]: "the moon licence",
    }
    grant_phrases = [
        "released under",
        "modify it under",
        "governed by",
        "subject to the terms of",
        "licence",
    ]
    cc_prefixes = [
        "cc by",
        "creative commons attribution",
        "creativecommons org licenses by",
    ]
    examples = [
        *(
            (name, pattern)
            for name, pattern in SENTENCE_PATTERNS.items()
            if pattern.replace(" ", "").isalpha()
        ),
        *(
            (name, f"{grant} {licence}")
            for name, licence in licence_names.items()
            for grant in grant_phrases
        ),
        *(
            (name, name.replace("cc_by", prefix))
            for name in SENTENCE_PATTERNS
            if "cc_by" in name
            for prefix in cc_prefixes
        ),
        *(("cc0", phrase) for phrase in ("cc0", "creative commons zero")),
        ("mit_notice", "this permission notice shall be included in all copies"),
        (
            "isc_grant",
            "permission to use copy modify and distribute this software for any purpose",
        ),
        (
            "isc_as_is",
            "the software is provided as is and nobody disclaims all warranties",
        ),
        (
            "bsd_as_is",
            "this software is provided by nobody as is and any express or implied warranties",
        ),
        ("public_domain", "placed in the public domain"),
    ]
    assert {name for name, _ in examples} == {*SENTENCE_PATTERNS, OTHER_GRANT[0]}
    separator_variants = [
        (name, text.upper().replace(" ", separator))
        for name, text in examples
        for separator in (*" \n\u00a0-_", "\n * ")
    ]
    docs = make_documents_df(
        spark, [make_doc(n, text) for n, (_, text) in enumerate(separator_variants)]
    )
    with_prefilter, without_prefilter = (
        sorted(df.collect())
        for df in (scan_licences(docs), scan_licences(docs, cues=[""]))
    )
    assert with_prefilter == without_prefilter
    assert all(
        name in row.sentence_ids
        for (name, _), row in zip(separator_variants, with_prefilter, strict=True)
    )


def test_custom_patterns_do_not_require_prefilter_keywords(spark):
    docs = make_documents_df(spark, [make_doc(1, "Buy me a beer.")])
    result = scan_licences(
        docs, {"beer": "buy me a beer"}, [LicenceRule("Beerware", "permissive", "beer")]
    )
    assert result.first().licence == "Beerware"
