"""Test license scanning on labeled notices. The notices quote public licenses; the copyright holders are fictional."""

import os
from pathlib import Path

import pytest
import regex

from railtide.llm.license_rules import (
    CONTEXT_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from railtide.llm.license_scan import scan_licenses
from railtide.scratch import materialize
from railtide.sources.tables import read_table
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    get_executed_plan,
)

BSD = """/* Copyright (c) 2011 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source
 *    code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
ENDORSEMENT_CLAUSE = " * 4. Neither the name of Example nor others may be used to endorse or promote products.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted"
GNU_NOTICE_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the GNU {} Public License
# as published by the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
LGPL_TEXT = """GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n
You may convey a copy of the modified version under the GNU GPL."""
MPL_TEXT = "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nPortions are Copyright (C) ______. All Rights Reserved."
GFDL_TEXT = """GNU Free Documentation License\nVersion 1.3, 3 November 2008\n
The operator may republish it under CC-BY-SA, provided it is eligible for relicensing."""
ALL_RIGHTS_RESERVED = ["All-Rights-Reserved"]

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (MIT_PERMISSION + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_PERMISSION + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_PERMISSION, [], "unknown"),
    (f"{ISC}. {WARRANTY_DISCLAIMER}", ["0BSD"], "permissive"),
    (GNU_NOTICE_TEMPLATE.format("General", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under the GPL", ["GPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"], "permissive"),
    (
        "some | junk |\nLicensed under the Apache License, Version 2.0.\nmore",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0. If not,",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    ("Shared under CC BY 4.0", ["CC-BY-4.0"], "permissive"),
    (
        "Under a Creative Commons Attribution-NonCommercial-ShareAlike licence.",
        ["CC-BY-NC-SA"],
        "noncommercial",
    ),
    (
        "Code: License: MIT\nText: License: CC BY-ND 3.0",
        ["MIT", "CC-BY-ND-3.0"],
        "no_derivatives",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    ("© 2024 Example. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("This file isn't licensed under the MIT License.", [], "unknown"),
    ("The images are not under the Apache License 2.0.", [], "unknown"),
    ("The logo may not be used under the CC BY 4.0 license.", [], "unknown"),
    ("The data is not subject to the terms of the MIT License.", [], "unknown"),
    (
        "It has not been released into the public domain. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("It is no longer under the GPL but under the MIT License.", ["MIT"], "permissive"),
    ("This work is in the public domain.", ["Public-Domain"], "public_domain"),
    ("Licensed under the Example Public License.", [], "unknown"),
    (
        "She studied at MIT under a professor who provided all the right answers.",
        [],
        "none",
    ),
    (
        "A plain sentence. " * 50_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("Released under MIT.", ["MIT"], "permissive"),
    ("License\n\nDistributed under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Available under BSD-3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Under Expat. Under ISC. Under BSL-1.0.", ["MIT", "ISC", "BSL-1.0"], "permissive"),
    ("Subject to the terms of the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("# Governed\n# by EPL-2.0.", ["EPL-2.0"], "copyleft"),
    ("All rights reserved. Released under MIT.", ["MIT"], "permissive"),
    ("Shared under CC_BY_NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    ("Photo: CC BY 4.0", ["CC-BY-4.0"], "permissive"),
    ("Photo: CC Attribution 4.0", ["CC-BY-4.0"], "permissive"),
    (
        "This is free and unencumbered software released to all.",
        ["Unlicense"],
        "public_domain",
    ),
    ("It is not released under MIT.", [], "none"),
    ("Sooner or later it rains under the bridge.", [], "none"),
    ("Released under GPL v2. Needs Python 3.8 or later.", ["GPL-2.0-only"], "copyleft"),
    (
        "Released under GPL v2. Or, at your option, any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "She studied under MIT professors. Copyright 2024 Acme. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    (
        "The paper was published under MIT professors. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    (
        "You cannot use this under the MIT License. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    ("You may not use this except under the MIT License.", ["MIT"], "permissive"),
    ("The site runs under Apache 2.0.", [], "none"),
    ("Licensed under MIT by Example.", ["MIT"], "permissive"),
    ("Licensed under GPLv3.", ["GPL-3.0-only"], "copyleft"),
    ("Licensed under LGPLv2.1+, for Python 3.8+", ["LGPL-2.1-or-later"], "copyleft"),
    ("Licensed under GPLv2, for Python 3.8+", ["GPL-2.0-only"], "copyleft"),
    (
        "Released under version 3 of the GNU Affero General Public License.",
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    ("Photo: CC BY-NC 4.0", ["CC-BY-NC-4.0"], "noncommercial"),
    ("The logo is not CC BY 4.0.", [], "unknown"),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    ("This project is not MIT licensed.", [], "unknown"),
    ("MIT licensed the patent to Example.", [], "unknown"),
    (LGPL_TEXT, ["LGPL-3.0"], "copyleft"),
    (MPL_TEXT, ["MPL-1.1"], "copyleft"),
    (GFDL_TEXT, ["GFDL-1.3"], "copyleft"),
    (
        f"License: GPL-2.0\n\n{LGPL_TEXT} CC BY-NC 4.0",
        ["LGPL-3.0", "GPL-2.0-only", "CC-BY-NC-4.0"],
        "noncommercial",
    ),
]

# Full license texts shipped with Debian, and the expected license for each file name.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
}
PATTERNS = {
    name: regex.compile(rf"\b(?:{pattern})\b")
    for name, pattern in SENTENCE_PATTERNS.items()
}


def reference_evidence(text):
    """Yield (sentence index, pattern name) by matching each sentence against all patterns, without cue prefiltering."""
    sentences = regex.split(
        r"(?<!\bv(?=\.))[.!?][ \t-\r]|\n[^\p{L}\p{N}\n]*\n", (text or "").lower()
    )
    for sentence_index, sentence in enumerate(sentences):
        sentence = regex.sub(
            r"(?<=(?:gpl|gfdl)[^a-z0-9]*v?[0-9][0-9.]*)\+", " or later ", sentence
        )
        normalized = " ".join(
            regex.findall(
                "[a-z0-9]+",
                sentence.replace("licence", "license").replace("©", " copyright "),
            )
        )
        missing_contexts = {
            context
            for context in set(CONTEXT_PATTERNS.values())
            if not regex.search(context, normalized)
        }
        matches = {
            name: pattern.search(normalized)
            for name, pattern in PATTERNS.items()
            if CONTEXT_PATTERNS.get(name) not in missing_contexts
        }
        yield from (
            (sentence_index, name)
            for _, name in sorted(
                (match.start(), name) for name, match in matches.items() if match
            )
        )


def reference_licenses(pattern_ids):
    licenses = []
    for rule in RULES:
        required_ids = rule.sentences.split()
        for start in range(len(pattern_ids)):
            if pattern_ids[start : start + len(required_ids)] == required_ids and not (
                rule.fallback and licenses
            ):
                licenses.append(rule.name)
                remaining_ids = (
                    "-" if regex.fullmatch(rule.quotes, name) else name
                    for name in pattern_ids[start + len(required_ids) :]
                )
                pattern_ids = [
                    *pattern_ids[:start],
                    *"-" * len(required_ids),
                    *remaining_ids,
                ]
    return list(dict.fromkeys(licenses))


@pytest.fixture(scope="module")
def findings(spark):
    docs = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    )
    return scan_licenses(docs).orderBy("doc_id").collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_classifies_known_notices(findings, number):
    assert (findings[number].licenses, findings[number].category) == CASES[number][1:]


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES_DIR / name).exists() for name in FULL_TEXT_LICENSES),
    reason="no licence texts here",
)
def test_full_license_text_matches_only_its_own_license(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            (SYSTEM_LICENSES_DIR / name).read_text() for name in FULL_TEXT_LICENSES
        ),
    )
    assert [row[1] for row in collect_sorted(scan_licenses(docs))] == [
        [name] for name in FULL_TEXT_LICENSES.values()
    ]


def test_matches_reference_on_notices_and_corpus(spark):
    corpus = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"
    )
    texts = [text for text, *_ in CASES if len(text) < 1000] + [
        text for (text,) in collect_sorted(corpus, "text")
    ]
    for row in scan_licenses(make_documents_df(spark, enumerate(texts))).collect():
        evidence = list(reference_evidence(texts[row.doc_id]))
        assert (row.evidence, row.licenses) == (
            evidence,
            reference_licenses([name for _, name in evidence]),
        )


def test_cue_prefilter_preserves_results_across_word_separators(spark):
    texts = [
        text.replace(" ", separator)
        for text, *_ in CASES
        if len(text) < 1000
        for separator in (" ", "_", "\u00a0", "\n * ")
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    assert collect_sorted(scan_licenses(docs)) == collect_sorted(
        scan_licenses(docs, cues=[""])
    )


def test_custom_patterns_match_without_cues(spark):
    docs = make_documents_df(spark, [(1, "Buy me a beer.")])
    rule = LicenseRule("Beerware", "permissive", "beer")
    assert scan_licenses(docs, {"beer": "buy me a beer"}, [rule]).first().licenses == [
        "Beerware"
    ]


def test_evidence_includes_sentence_indices(spark):
    text = "Hello. Copyright 2020 Example, all rights reserved! Plain prose. See the license file."
    row = scan_licenses(make_documents_df(spark, [(1, text)]), carry=True).first()
    assert [tuple(entry) for entry in row.evidence] == [
        (1, "copyright"),
        (1, "rights_reserved"),
    ]
    assert row.unknown_sentences == [3] and row.doc.text == text


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    result = scan_licenses(
        materialize(make_documents_df(spark, make_edge_case_documents()), "test")
    )
    assert collect_sorted(result) == sort_rows(
        (doc_id, [], "none", [], []) for doc_id, _ in make_edge_case_documents()
    )
    assert not any(
        name in get_executed_plan(result) for name in ("Python", "Arrow", "Exchange")
    )


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
