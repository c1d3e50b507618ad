"""Tests for license detection and inheritance. All files and authors are fictional."""

import math
import re
from collections import Counter

from tallyhouse.llm.license_templates import (
    RIGHTS_RESERVED,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.llm.licenses import UNRECOGNIZED_LICENSE, scan_licenses
from tallyhouse.session import temporary_settings
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.comparison import assert_same_rows
from tests.support.plans import NO_AUTO_BROADCAST

FILES_SCHEMA = "doc_id long, path string, text string"

COMMENTED_HEADER = """\
# Copyright (C) 2020 Kalo Minu. All rights reserved.
#
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.

import os
"""


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, table):
    mit = "Released under the MIT Licence."
    apache = "LICENSED UNDER THE APACHE LICENSE V2.0"
    cases = [
        ("a/LICENSE", mit, "MIT", "license_file", "a/LICENSE"),
        ("a/x.py", generate_text(1), "MIT", "inherited", "a/LICENSE"),
        ("a/b/c/d/null.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/b/license.py", "", "MIT", "inherited", "a/LICENSE"),
        ("a/b/own.py", COMMENTED_HEADER, "LGPL-2.1", "header", "a/b/own.py"),
        ("a/v/copying.txt", apache, "Apache-2.0", "license_file", "a/v/copying.txt"),
        (
            "a/v/LICENSE.md",
            None,
            UNRECOGNIZED_LICENSE,
            "license_file",
            "a/v/LICENSE.md",
        ),
        ("a/v/w/x.py", generate_text(2), "Apache-2.0", "inherited", "a/v/copying.txt"),
        ("a/vw/x.py", generate_text(2), "MIT", "inherited", "a/LICENSE"),
        (
            "a/u/LICENSE",
            generate_text(3),
            UNRECOGNIZED_LICENSE,
            "license_file",
            "a/u/LICENSE",
        ),
        (
            "a/u/x.py",
            generate_text(4),
            UNRECOGNIZED_LICENSE,
            "inherited",
            "a/u/LICENSE",
        ),
        ("ab/x.py", "She lost her driving license under the bridge.", None, None, None),
        ("ab/y.py", "Released under the Kalomi License.", None, None, None),
        (
            "long",
            f"{generate_text(5, 69_993)} {mit} {generate_text(6)}",
            "MIT",
            "header",
            "long",
        ),
        (None, "All rights reserved.", RIGHTS_RESERVED, "header", None),
        (None, None, None, None, None),
    ]
    cases_with_ids = [(n, *case) for n, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    files_df = with_conflicting_columns(
        table(FILES_SCHEMA, [row[:3] for row in cases_with_ids])
    )
    with temporary_settings(spark, NO_AUTO_BROADCAST):
        actual_df = scan_licenses(files_df).drop("similarity", "stated")
        assert_same_rows(
            actual_df,
            [(n, path, *expected) for n, path, _, *expected in cases_with_ids],
        )


def test_every_template_matches_its_own_license(table):
    files_df = table(
        FILES_SCHEMA,
        [(n, f"{n}/LICENSE", text) for n, (_, text) in enumerate(LICENSE_TEMPLATES)],
    )
    expected = [(n, name, 1.0) for n, (name, _) in enumerate(LICENSE_TEMPLATES)]
    assert_same_rows(
        scan_licenses(files_df).select("doc_id", "license", "similarity"), expected
    )


def test_similarity_matches_dense_cosine_and_breaks_ties_by_name_descending(table):
    templates = [
        LicenseTemplate("A", "license red red fox"),
        LicenseTemplate("B", "license blue blue fox"),
    ]
    texts = ["license red fox fox", "license blue owl", "license fox"]

    def compute_tfidf(text):
        doc_freq = Counter(
            word
            for _, template_text in templates
            for word in set(template_text.split())
        )
        weights = {
            word: (1 + math.log(count))
            * (math.log(1 + 2 / doc_freq[word]) if doc_freq[word] else 1)
            for word, count in Counter(re.findall(r"\w+", text)).items()
        }
        return Counter(
            {word: w / math.hypot(*weights.values()) for word, w in weights.items()}
        )

    def find_best_match(text):
        return max(
            (
                round(
                    sum(
                        w * compute_tfidf(template_text)[word]
                        for word, w in compute_tfidf(text).items()
                    ),
                    9,
                ),
                name,
            )
            for name, template_text in templates
        )

    files_df = table(FILES_SCHEMA, [(n, "file", text) for n, text in enumerate(texts)])
    actual_df = scan_licenses(files_df, templates, min_similarity=0.1).select(
        "doc_id", "similarity", "license"
    )
    assert_same_rows(
        actual_df, [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    )


def test_empty_input_returns_no_licenses(table):
    assert scan_licenses(table(FILES_SCHEMA, [])).collect() == []
