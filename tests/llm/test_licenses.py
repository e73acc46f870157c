"""Tests for detecting license notices anywhere in a file and inheriting licenses from parent directories."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tacitrec.llm.license_notices import NOTICE_TEMPLATES, ALL_RIGHTS_RESERVED
from tacitrec.llm.licenses import scan_licenses
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import prose, with_conflicting_columns


def files(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return with_conflicting_columns(
        table(spark, rows_with_ids, "doc_id bigint, path string, text string")
    )


def format_as_comment(text):
    return textwrap.indent(textwrap.fill(text, 60), "# ")


def test_file_uses_own_license_or_inherits_from_nearest_directory(spark, any_limits):
    header = f"# Copyright 2020 Some One.\n# All rights reserved.\n#\n{format_as_comment(NOTICE_TEMPLATES['Apache-2.0'][1])}\nimport os"
    cases = [
        (
            "a/LICENSE",
            f"Copyright (c) 2020 Some One\n\n{textwrap.fill(NOTICE_TEMPLATES['MIT'][2])}",
            "MIT",
            "a/LICENSE",
        ),
        ("a/src/deep/x.py", prose(0), "MIT", "a/LICENSE"),
        ("a/src/deep/x.py", prose(0), "MIT", "a/LICENSE"),
        ("a/src/y.py", header, "Apache-2.0", "a/src/y.py"),
        (
            "a/src/LICENSE.md",
            "Ask us about a license for your company.",
            "MIT",
            "a/LICENSE",
        ),
        (
            "a/lib/COPYING",
            textwrap.fill(NOTICE_TEMPLATES["BSD-3-Clause"][1]),
            "BSD-3-Clause",
            "a/lib/COPYING",
        ),
        ("./a//lib\\z.c", None, "BSD-3-Clause", "a/lib/COPYING"),
        ("a/library/z.c", "", "MIT", "a/LICENSE"),
        (
            "ab/x.txt",
            f"{prose(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "ab/x.txt",
        ),
        ("ab/y.c", "// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0", "ab/y.c"),
        ("ab/z.txt", "He lost his driving licence under the bridge.", None, None),
        ("c/LICENSE-MIT", NOTICE_TEMPLATES["MIT"][0], "MIT", "c/LICENSE-MIT"),
        ("c/LICENSE-ISC", NOTICE_TEMPLATES["ISC"][0], "ISC", "c/LICENSE-ISC"),
        ("c/tied", "x", "ISC", "c/LICENSE-ISC"),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, None),
        (None, None, None, None),
    ]
    actual = scan_licenses(files(spark, [case[:2] for case in cases]))
    assert [
        row[1:]
        for row in collect_sorted_rows(actual, "doc_id", "license", "license_path")
    ] == [case[2:] for case in cases]


def test_distinguishes_license_variants_by_terms_and_version(spark):
    format_cc_notice = (
        "This work is licensed under a Creative Commons Attribution-{} License.".format
    )
    format_lgpl_notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version {} of the License."
    ).format
    cases = [
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        (
            format_cc_notice("NonCommercial-NoDerivatives 4.0 International"),
            "CC-BY-NC-ND-4.0",
        ),
        (
            format_cc_notice("NonCommercial-ShareAlike 4.0 International"),
            "CC-BY-NC-SA-4.0",
        ),
        (format_cc_notice("ShareAlike 3.0 Unported"), "CC-BY-SA-3.0"),
        (format_as_comment(format_lgpl_notice("2.1")), "LGPL-2.1"),
        (format_as_comment(format_lgpl_notice("3")), "LGPL-3.0"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        (
            "Copyright (c) 2019-2024 Example Widgets Incorporated. All rights reserved.",
            ALL_RIGHTS_RESERVED,
        ),
        (f"{prose(2)}. Released under the MIT License. {prose(3)}", "MIT"),
        *(
            (format_as_comment(text), name)
            for name, texts in NOTICE_TEMPLATES.items()
            for text in texts
        ),
        *((f"// SPDX-License-Identifier: {name}", name) for name in NOTICE_TEMPLATES),
    ]
    actual = scan_licenses(files(spark, [("file", text) for text, _ in cases]))
    assert collect_sorted_rows(actual, "doc_id", "license") == [
        (n, name) for n, (_, name) in enumerate(cases)
    ]


def test_detects_notice_inside_longer_sentence(spark, any_limits):
    format_header = "This source code is licensed under the {} license found in the LICENSE file in the root directory.".format
    format_readme = "This project is licensed under the {} License - see the LICENSE.md file for details".format
    cases = [
        (format_as_comment(format_header("MIT")), "MIT"),
        (
            format_as_comment(
                f"Copyright (c) Example Widgets. All rights reserved. {format_header('MIT')}"
            ),
            "MIT",
        ),
        (format_readme("MIT"), "MIT"),
        (format_readme("Apache 2.0"), "Apache-2.0"),
        (format_readme("BSD 3-Clause"), "BSD-3-Clause"),
        (
            "Our little widget gets distributed under the terms of the MIT license, so feel welcome",
            "MIT",
        ),
        (
            f"{prose(4, 5_000)} licensed under CC BY-NC-SA 4.0 {prose(5, 5_000)}",
            "CC-BY-NC-SA-4.0",
        ),
        ("The company sold a license to MIT for the patent last year", None),
        (
            "Our little widget falls under the GNU General Public License, so please read about it",
            None,
        ),
        (format_header("BSD-style"), None),
        (format_readme("Example Widgets"), None),
    ]
    actual = scan_licenses(
        files(
            spark,
            [
                *(("a/x.js", text) for text, _ in cases),
                ("a/LICENSE", NOTICE_TEMPLATES["ISC"][0]),
            ],
        )
    )
    expected = [(name, "own") if name else ("ISC", "inherited") for _, name in cases]
    assert [
        row[1:] for row in collect_sorted_rows(actual, "doc_id", "license", "origin")
    ] == [*expected, ("ISC", "own")]


def test_similarity_is_tf_idf_cosine_and_root_license_is_inherited(spark):
    notices = {"a": ["free free license text"], "b": ["other license"]}
    text = "free license text text new"
    doc_freq = {"license": 2, "spdx": 2, "identifier": 2}

    def compute_tf_idf(passage):
        counts = Counter(re.findall(r"\w+", passage))
        return {
            term: (1 + math.log(count)) * math.log(1 + 2 / doc_freq.get(term, 1))
            for term, count in counts.items()
        }

    text_vector = compute_tf_idf(text)
    notice_vector = compute_tf_idf(notices["a"][0])
    dot_product = sum(
        text_vector.get(term, 0) * notice_vector[term] for term in notice_vector
    )
    cosine = pytest.approx(
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*notice_vector.values())
    )
    actual = scan_licenses(
        files(spark, [("LICENSE", text), ("d/e", "")]), notices=notices
    )
    assert collect_sorted_rows(actual, "origin", "similarity") == [
        ("inherited", cosine),
        ("own", cosine),
    ]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(files(spark, [])).collect() == []
