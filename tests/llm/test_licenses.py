"""Tests for license detection, using synthetic notices based on public license texts."""

import pytest

from tablewright.errors import ConfigError
from tablewright.llm.license_rules import SENTENCE_PATTERNS
from tablewright.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, final_plan

BSD_GRANT = """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_NON_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining\r
# a copy of this software, to deal in it subject to the following conditions:\r
#\r
# The above copyright notice and this permission notice shall be\r
# included in all copies."""
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {}General
Public License as published by the Free Software Foundation; {}."""
OR_LATER = "either version 2.1 of the License, or (at your option) any later version"

NOTICES = {
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NON_ENDORSEMENT: (["BSD-3-Clause"], False),
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], False),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ([], True),
    BSD_GRANT
    + BSD_SOURCE
    + "Redistributions for sale must be paid for. "
    + BSD_BINARY: ([], True),
    MIT: (["MIT"], False),
    "Released under the MIT Licence.": (["MIT"], False),
    "This file is not licensed under the MIT License.": ([], True),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], False),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (["MIT", "Apache-2.0"], False),
    "# SPDX-License-Identifier: MIT\nimport os": (["MIT"], False),
    "SPDX-License-Identifier: GPL-3.0-or-later": (["GPL-3.0-or-later"], False),
    GPL.format("", "version 2 of the License"): (["GPL-2.0-only"], False),
    GPL.format("Lesser ", OR_LATER): (["LGPL-2.1-or-later"], False),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        False,
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        False,
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], False),
    "Available under a Creative Commons Attribution-ShareAlike License": (
        ["CC-BY-SA"],
        False,
    ),
    "Licensed under CC-BY-NC-ND-3.0.": (["CC-BY-NC-ND-3.0"], False),
    "(c) Example. ALL RIGHTS\nRESERVED. Released under the MIT License.": (
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        False,
    ),
    "Licensed under the Example Corporation Licence.": ([], True),
    "Released under MIT.": (["MIT"], False),
    "Available under Apache 2.0.": (["Apache-2.0"], False),
    "Distributed under the terms of BSD-3-Clause.": (["BSD-3-Clause"], False),
    "Released under Creative Commons Zero.": (["CC0-1.0"], False),
    "Released under GPL 2. It needs Python 3 or later.": (["GPL-2.0-only"], False),
    "Books are subject to zero tax. Come at 5 or later.": ([], False),
    "The licensed pilot studied software at MIT and flew an Apache 2 times.": (
        [],
        False,
    ),
    generate_text(1, 50_000)
    + "\nAll rights reserved.": (["LicenseRef-All-Rights-Reserved"], False),
}

GRANT_VERBS = "Licensed, Released, Distributed, Available, Published, Provided, Covered, Modify it"
GRANT_PREFIXES = [f"{verb} under" for verb in GRANT_VERBS.split(", ")]
GRANT_PREFIXES += ["Subject to", "Governed by", "SPDX-License-Identifier:", "Licence:"]
LICENSE_NAMES = {
    "MIT_NAMED": "MIT",
    "ISC_NAMED": "ISC",
    "BSD_2_NAMED": "BSD-2-Clause",
    "BSD_3_NAMED": "BSD-3-Clause",
    "APACHE_2": "Apache-2",
    "MPL_2": "MPL-2",
    "EPL_2": "EPL-2",
    "BOOST_1": "BSL-1.0",
    "GPL": "GPL",
    "GPL_2": "GPLv2",
    "GPL_3": "GPLv3",
    "LGPL_2_1": "LGPL-2.1",
    "LGPL_3": "LGPLv3",
    "AGPL_3": "AGPLv3",
    "CC_BY": "CC-BY",
    "CC_ZERO": "CC0",
    "UNLICENSE_NAMED": "Unlicense",
}
MINIMAL_NOTICES = [
    *(
        (name, f"{prefix} {text}")
        for name, text in LICENSE_NAMES.items()
        for prefix in GRANT_PREFIXES
    ),
    *(
        (name, text)
        for name, text in SENTENCE_PATTERNS.items()
        if text.replace(" ", "").isalpha()
    ),
    ("ALL_RIGHTS", "All rights reserved"),
    (
        "MIT_NOTICE",
        "Copyright notice and this permission notice shall be included in all",
    ),
    (
        "ISC_GRANT",
        "Permission to use, copy, modify and distribute this software for any",
    ),
    ("APACHE_2_TITLE", "Apache License, Version 2.0, January 2004"),
    ("OR_LATER", "GPL 2 or later"),
    ("OR_LATER", "2 or any later version"),
    ("CC_NC", "CC BY-NC"),
    *(
        (name, f"BY {nc_term} {suffix}")
        for nc_term in ("NC", "NonCommercial", "Non-Commercial")
        for name, suffixes in [
            ("CC_SA", ("SA", "ShareAlike")),
            ("CC_ND", ("ND", "NoDerivs")),
        ]
        for suffix in suffixes
    ),
    ("CC_3", "CC BY 3.0"),
    ("CC_4", "Creative Commons Attribution 4.0"),
    ("PUBLIC_DOMAIN", "Is in the public domain"),
    ("UNKNOWN", "Licensed under"),
    ("UNKNOWN", "Under a licence"),
    ("UNKNOWN", "SPDX-License-Identifier"),
    ("UNKNOWN", "Permission is granted"),
    ("UNKNOWN", "Redistribution must"),
]


def test_detects_licenses_from_ordered_sentences(spark):
    scanned_rows = scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    assert {
        row.text: (row.licenses, row.license_unknown) for row in scanned_rows
    } == NOTICES
    assert all(row.license == (row.licenses or [None])[0] for row in scanned_rows)


def test_keyword_prefilter_has_no_false_negatives(spark):
    assert {name for name, _ in MINIMAL_NOTICES} == {*SENTENCE_PATTERNS, "UNKNOWN"}
    texts = [
        text.replace(" ", sep) for _, text in MINIMAL_NOTICES for sep in (" ", "\n * ")
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    def collect_matches(**options):
        return {
            row.text: row.license_sentences
            for row in scan_licenses(docs_df, **options).collect()
        }

    matches = collect_matches()
    assert [text for name, text in MINIMAL_NOTICES if name not in matches[text]] == []
    assert matches == collect_matches(keywords=())


@pytest.mark.parametrize("options", [{}, {"keywords": ["lend", "house license"]}])
def test_keyword_prefilter_keeps_custom_pattern_matches(spark, options):
    docs_df = documents(spark, [(1, "You may lend it."), (2, "House Licence.")])
    scanned_df = scan_licenses(
        docs_df, {"OWN": "may lend|house license"}, [("House", "OWN")], **options
    )
    assert_rows(scanned_df.select("doc_id", "license"), [(1, "House"), (2, "House")])


def test_detects_no_license_in_edge_cases_or_empty_input(spark):
    scanned_df = scan_licenses(documents(spark, make_edge_case_documents()))
    expected = [(doc_id, None, False, 0) for doc_id, _ in make_edge_case_documents()]
    actual_df = scanned_df.selectExpr(
        "doc_id", "license", "license_unknown", "size(license_sentences)"
    )
    assert_rows(actual_df, expected)
    assert_extra_columns_preserved(scanned_df)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_applies_custom_rules_without_udfs_or_shuffle(spark):
    patterns = {"USE": "may use", "SELL": "may not sell"}
    rules = [("House", "USE SELL")]
    docs_df = spark.range(1).selectExpr(
        "'You may use it. Enjoy. You may NOT sell it. ' || id AS text"
    )
    scanned_df = scan_licenses(docs_df, patterns, rules, keywords=["may"])
    assert scanned_df.first()[1:] == ("House", ["House"], False, ["USE", "SELL"])
    assert not any(
        name in final_plan(scanned_df) for name in ("Exchange", "Python", "Arrow")
    )
    with pytest.raises(ConfigError):
        scan_licenses(docs_df, patterns, [("House", "LEND")])
