"""Tests for licence detection on notices not seen in training. Copyright holders are fictional."""

import random

import pytest

from loamline.llm.licenses import UNKNOWN, LicenseScanner
from tests.llm.corpora import make_documents, generate_random_text

NOTICES = {
    "This project is made available under the terms of the MIT license.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not': [
        "apache"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl"],
    "You should have received a copy of the GNU Lesser General Public License": [
        "lgpl"
    ],
    "Our server is published under the GNU Affero General Public License v3.": ["agpl"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": [
        "cc-by-sa"
    ],
    "Photo by A. Example, CC BY-NC 2.0": ["cc-by-nc"],
    "These data are licensed under CC BY 4.0.": ["cc-by"],
    "© 2031 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "© Example. All rights reserved. Licensed under the MIT License.": [
        "mit",
        "proprietary",
    ],
    "Licensed under the Frobnitz Community License.": [],
    "Wir fahren mit dem Zug, und sie kommt mit.": [],
    "The general public may renew a driving license under the new terms.": [],
    "All the rights of tenants are listed, and two seats are reserved.": [],
}


def families(row):
    return sorted(notice.family for notice in row.notices if notice.family != UNKNOWN)


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(0)
    texts = [generate_random_text(rng, 40) for _ in range(200)] + [
        "Released under the MIT License."
    ] * 100
    return LicenseScanner.fit(
        make_documents(spark, [*enumerate(texts), (None, None), (0, "")])
    )


def test_classifies_unseen_notices_without_false_positives(spark, scanner):
    results = scanner.scan(make_documents(spark, list(enumerate(NOTICES)))).collect()
    assert dict(zip(NOTICES, map(families, results))) == NOTICES


def test_scan_handles_edge_cases_and_notice_at_end_of_long_text(spark, scanner):
    notice = "Released under the ISC License"
    long_text = "\n".join(
        ["😀", *[generate_random_text(random.Random(1), 50)] * 3000, notice, ""]
    )
    rows = [(1, None), (2, ""), (3, long_text), (None, notice), (None, notice)]
    results = scanner.scan(make_documents(spark, rows)).collect()
    assert [*map(families, results)] == [[], [], ["isc"], ["isc"], ["isc"]]
    [span] = results[2].notices
    assert (
        long_text[span.start : span.end] == notice
        and span.similarity == 1
        and span.probability > 0.9
    )


def test_fit_on_empty_corpus_with_custom_families(spark):
    custom_notices = {
        "house": ["For use within the house only"],
        "guild": ["Shared by the guild charter"],
    }
    scanner = LicenseScanner.fit(make_documents(spark, []), custom_notices)
    assert scanner.scan(make_documents(spark, [])).collect() == []
    assert families(
        scanner.scan(make_documents(spark, [(1, *custom_notices["guild"])])).first()
    ) == ["guild"]
