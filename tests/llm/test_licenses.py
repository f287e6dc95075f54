import re
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs, licenses
from tickloom.llm.license_rules import LICENSE_PATTERNS

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "CC BY-NC-SA and CC BY": ["cc-by-nc-sa", "cc-by"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public\nLicense v3": ["gpl-3.0"],
    "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Licensed under the MIT License": ["mit"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "the Modified BSD License": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Copyright (c) 2020. Tous droits réservés.": ["copyright", "reserved"],
    "It is in the Public Domain Mark": ["public-domain"],
    "under the GPL.\n2. Install it": ["gpl"],
    "under the GPL\n  2) Install it": ["gpl"],
    "CC BY. 3 people": ["cc-by"],
    "(GPL 2). 5 people. 3-clause BSD": ["gpl-2.0", "bsd-3-clause"],
    "Mozilla Public License, v. 2.0; Apache License\n   2.0": ["mpl-2.0", "apache-2.0"],
    "Copyright ©2020 Acme, ©1999 Acme, Copyright© 2001": ["copyright"] * 3,
    "GNU General Public License as published by\n# the Free Software Foundation, either version 3 of": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": [
        "lgpl-2.1"
    ],
    "Er kam mit general Soccer by; acc by all rights reservedé": [],
}


def reference_findings(doc_id, text, *_):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("text", NOTICES)
def test_most_specific_pattern_takes_precedence(text):
    _, detections = licenses.LicenseScanner(LICENSE_PATTERNS).detect(text.encode())
    assert [
        detection.label for detection in detections if not detection.suppressed
    ] == NOTICES[text]


def test_every_pattern_compiles_and_contains_its_keyword():
    assert len(LICENSE_PATTERNS) > 300
    for rule in LICENSE_PATTERNS:
        assert not rule.regex.search(b"plain words")
        assert re.search(rf"(?<!\w){rule.keyword}(?![\w?])", rule.pattern), rule


@pytest.mark.parametrize("some", list(batched(LICENSE_PATTERNS, 20)))
@settings(deadline=None, derandomize=True, max_examples=3)
@given(data=st.data())
def test_patterns_match_generated_examples_and_prefilter_drops_no_matches(some, data):
    examples = [
        data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
        for rule in some
    ]
    for expected_rule, example in zip(some, examples):
        text = f"ka ({example.replace(' ', ' - ')}) lo".encode()
        actual = sorted(
            (detection.start, detection.end, detection.priority)
            for detection in licenses.LicenseScanner(LICENSE_PATTERNS).detect(text)[1]
        )
        assert (4, len(text) - 4, expected_rule.evidence) in actual
        normalized = licenses.fold(text)
        assert actual == sorted(
            (*match.span(), rule.evidence)
            for rule in LICENSE_PATTERNS
            for match in rule.regex.finditer(normalized)
        )


def test_phrase_findings_match_reference(spark, tmp_path):
    texts = [
        *NOTICES,
        "cc cc_by by ALL--RIGHTS\x00reserved cc by",
        generate_text(0, 20_000) + " cc by (cc-by)",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    findings = jobs.license_findings(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()
    assert sort_rows(row[:6] for row in findings) == sort_rows(
        reference_findings(*row) for row in rows
    )
    for row in findings:
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_handles_conflicting_columns_and_empty_input(spark):
    (row,) = licenses.detect_licenses(
        with_conflicting_columns(
            create_docs_df(spark, [(1, "é MIT license")]), "score", "detections"
        )
    ).collect()
    assert (row.licenses, row.score, row.detections[0].start, row["a.`b"]) == (
        ["mit"],
        0.7,
        3,
        "mine",
    )
    assert licenses.detect_licenses(create_docs_df(spark, [])).isEmpty()
