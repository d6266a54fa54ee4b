import textwrap
from importlib import resources
from pydoc_data.topics import topics

import pytest

from tallyloom.llm import licenses
from tallyloom.llm.license_notices import create_license_templates, build_template_rows
from tallyloom.llm.licenses import BandingConfig, scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, edited, prose, uses_python_udf, table

TEMPLATE_SCHEMA = "license string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
FULL_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text()
    for file in (resources.files("tallyloom.llm") / "license_texts").iterdir()
}

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {}General Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""

# Hand-written (text, expected licenses) pairs. The company name is fictional.
LICENSE_CASES = [
    *((text, [name]) for name, text in FULL_LICENSE_TEXTS.items()),
    (GNU_HEADER.format("", 3), ["GPL-3.0"]),
    (GNU_HEADER.format("", 2), ["GPL-2.0"]),
    (GNU_HEADER.format("Affero ", 3), ["AGPL-3.0"]),
    (GNU_HEADER.format("Lesser ", 2.1), ["LGPL-2.1"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    (
        "All rights reserved. Licensed under the MIT License.",
        ["MIT", ALL_RIGHTS_RESERVED],
    ),
    ("Photo: Acme, CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
    (
        FULL_LICENSE_TEXTS["MIT"] + FULL_LICENSE_TEXTS["Apache-2.0"],
        ["Apache-2.0", "MIT"],
    ),
    (
        FULL_LICENSE_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Acme Inc."),
        ["BSD-3-Clause"],
    ),
    (
        FULL_LICENSE_TEXTS["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* "),
        ["BSD-2-Clause"],
    ),
    (FULL_LICENSE_TEXTS["GPL-2.0"].partition("END OF TERMS")[0], ["GPL-2.0"]),
    (FULL_LICENSE_TEXTS["MIT"][:300], []),
]


def expected_rows(documents, templates):
    doc_matches = [
        (doc_id, brute_force.match_licenses(text, templates))
        for doc_id, text in documents
    ]
    return [
        (doc_id, matches[0][0] if matches else None, matches)
        for doc_id, matches in doc_matches
    ]


def test_detects_licenses_standalone_and_in_embedded_comments(spark):
    def embed_as_comment(text):
        comment = textwrap.indent(
            textwrap.fill(text, 50, break_long_words=False), " * "
        )
        return f"{prose(2000, 1)}\n/*\n{comment}\n */\n{prose(500, 2)}"

    cases = [
        *LICENSE_CASES,
        *((embed_as_comment(text), names) for text, names in LICENSE_CASES),
    ]
    documents_df = table(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result_df = scan_licenses(documents_df, create_license_templates(spark))
    expected = [
        (i, names[0] if names else None, names) for i, (_, names) in enumerate(cases)
    ]
    assert_rows(result_df.select("doc_id", "license", "matches.license"), expected)


def test_unrelated_text_yields_few_full_license_candidates(spark, monkeypatch):
    candidate_counts = []
    original_held_shingles = licenses.held_shingles

    def record_candidate_count(rows, candidates, targets):
        candidate_counts.append(candidates.count())
        return original_held_shingles(rows, candidates, targets)

    monkeypatch.setattr(licenses, "held_shingles", record_candidate_count)
    documents_df = table(
        spark, [*enumerate(topics.values()), (-1, FULL_LICENSE_TEXTS["Zlib"])]
    )
    result_df = scan_licenses(
        documents_df, table(spark, FULL_LICENSE_TEXTS.items(), TEMPLATE_SCHEMA)
    )
    assert_rows(result_df.dropna().select("doc_id", "license"), [(-1, "Zlib")])
    assert candidate_counts[0] < 0.01 * len(topics) * len(FULL_LICENSE_TEXTS)


def test_detects_every_notice_at_every_offset(spark):
    templates = build_template_rows()
    texts = [None, "", "rights reserved", prose(30_000, 0) + "\nALL RIGHTS, reserved."]
    for notice in (text for _, text in templates if len(text) < 2000):
        texts += [
            f"{prose(offset, offset)} {notice} {prose(offset % 3, 9)}"
            for offset in range(5)
        ]
        texts += [notice[: len(notice) // 2], edited(notice, 1, 0)]
    documents = [*enumerate(texts), (4, texts[4]), (4, "clean"), (None, texts[4])]
    result_df = scan_licenses(table(spark, documents), create_license_templates(spark))
    assert_rows(result_df, expected_rows(documents, templates))
    assert not uses_python_udf(result_df)


def test_long_edited_templates_with_wide_windows(spark, no_broadcasts):
    templates = [(f"made-up-{i}", prose(200, i)) for i in range(4)]
    documents = [
        (
            seed,
            f"{prose(seed, 100)} {edited(templates[seed % 4][1], seed, seed)} {prose(90, 101)}",
        )
        for seed in range(30)
    ]
    banding = BandingConfig(window=16, fragment=8, rows=2)
    result_df = scan_licenses(
        table(spark, documents),
        table(spark, templates, TEMPLATE_SCHEMA),
        banding=banding,
    )
    assert_rows(result_df, expected_rows(documents, templates))


def test_null_punctuation_only_and_duplicate_templates(spark):
    templates = [
        ("a", None),
        ("b", "..."),
        ("c", "copyleft"),
        ("d", "copyleft"),
        ("c", "copyleft"),
    ]
    documents = [(1, "Some Copyleft text"), (2, "none")]
    result_df = scan_licenses(
        table(spark, documents), table(spark, templates, TEMPLATE_SCHEMA)
    )
    assert_rows(result_df, [(1, "c", [("c", 1.0), ("d", 1.0)]), (2, None, [])])


def test_empty_tables(spark):
    assert_rows(scan_licenses(table(spark, []), create_license_templates(spark)), [])
    empty_templates_df = table(spark, [], TEMPLATE_SCHEMA)
    assert_rows(
        scan_licenses(table(spark, [(1, "a")]), empty_templates_df), [(1, None, [])]
    )


@pytest.mark.parametrize("banding", [BandingConfig(), BandingConfig(32, 12, 3, 1e-6)])
def test_band_count_is_minimal_for_target_miss_probability(banding):
    for size in range(1, banding.fragment + 1):
        band_miss_prob = 1 - (size / banding.window) ** banding.rows
        n_bands = banding.bands(band_miss_prob)
        assert (
            band_miss_prob**n_bands
            <= banding.miss_probability
            < band_miss_prob ** (n_bands - 1)
        )
