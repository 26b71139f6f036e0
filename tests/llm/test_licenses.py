import textwrap
from collections import Counter

import pytest

from tapcast.llm import queries
from tapcast.llm.license_templates import TEMPLATES
from tapcast.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import edge_case_rows, generate_text, table

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Shared under the GNU Lesser General Public Licence v2.1": "LGPL-2.1",
}
MIT = next(template for name, template in TEMPLATES if name == "MIT")


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_identifies_every_template_inside_comment(scanner):
    for seed, (name, template) in enumerate(TEMPLATES * 3):
        comment = textwrap.indent(
            textwrap.fill(" ".join(template.upper().split()), 50), " * "
        )
        text = f"{generate_text(seed, seed)}\n{comment}\n{generate_text(-seed)}"
        (finding,) = scanner.scan(text)
        assert (finding.license, finding.modified, finding.differences) == (
            name,
            False,
            [],
        )
        assert text[finding.start : finding.end] == comment.strip(" *.")


def test_compression_alone_ranks_correct_template_first(scanner):
    (template_index, savings), *_ = scanner.rank(
        f"{generate_text(0, 30)} {MIT}".lower().replace(",", "").split()
    )
    assert TEMPLATES[template_index] == ("MIT", MIT) and savings > 200


def test_reports_differences_and_flags_substantive_changes_as_modified(scanner):
    (variant,) = scanner.scan(MIT.replace("any person", "any individual"))
    assert (variant.license, variant.modified, variant.differences) == (
        "MIT",
        False,
        [("person", "individual")],
    )
    (negated,) = scanner.scan(MIT.replace("hereby granted", "hereby not granted"))
    assert (negated.license, negated.modified, negated.differences) == (
        "MIT",
        True,
        [("", "not")],
    )
    assert all(
        finding.modified
        for finding in scanner.scan("Under the GNU General Public License, version 9.")
    )
    assert not scanner.scan(
        "She got her driving licence and, with permission, reserved all the rooms."
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Distributed under the terms of the MIT License.", ["MIT"]),
        (
            "# You may copy it under the terms\n# of the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        (
            "Shared under the GNU Library General Public License, version 2.",
            ["LGPL-2.0"],
        ),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("// SPDX-License-Identifier: EPL-2.0", []),
        (
            "The talk compares the GNU General Public License, version 2, with its successor.",
            [],
        ),
    ],
)
def test_distinguishes_grants_from_mentions_and_related_licenses(
    scanner, text, expected
):
    assert [
        finding.license for finding in scanner.scan(text) if not finding.modified
    ] == expected


@pytest.mark.parametrize("notice", ["Code under the MIT License.", *NOTICES])
def test_detects_notice_after_ambiguous_mention(scanner, notice):
    # The text is synthetic test data.
    findings = scanner.scan(
        f"Docs: Creative Commons Attribution-NonCommercial-ShareAlike. {notice}"
    )
    assert [finding.license for finding in findings if not finding.modified] == [
        NOTICES.get(notice, "MIT")
    ]


def test_finds_all_closely_spaced_notices_in_order(scanner):
    notices = list(NOTICES) * 40
    text = " ".join(
        f"{notice} {generate_text(seed, seed % 9)}"
        for seed, notice in enumerate(notices)
    )
    assert [(finding.license, finding.modified) for finding in scanner.scan(text)] == [
        (NOTICES[notice], False) for notice in notices
    ]


def test_scans_edge_case_rows_without_truncation(spark):
    rows = (
        edge_case_rows()
        + [(1, f"😀 {generate_text(1, 30_000)} {MIT} All rights reserved.")] * 2
    )
    actual = scan_licenses(table(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row.licenses for row in actual if row.findings] == [
        ["LicenseRef-All-Rights-Reserved", "MIT"]
    ] * 2
    with pytest.raises(ValueError):
        scan_licenses(table(spark, rows), [("Own", "Do as you please with this.")])


def test_job_findings_match_substring_search(spark, small_data, documents):
    texts = documents.select("doc_id", "text").collect()
    expected = {
        doc_id: sorted(name for notice, name in NOTICES.items() if notice in text)
        for doc_id, text in texts
    }
    assert (
        dict(
            queries.license_findings(spark, small_data)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
