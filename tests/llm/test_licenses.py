"""Tests for the license classifier, using synthetic statements it was not trained on."""

import re

import pytest

from coldaisle.llm import licenses
from coldaisle.llm.license_notices import NOTICES
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import index_by_id, make_documents_df, make_edge_case_rows, prose

LICENSE_STATEMENTS = {
    "Copyright 2021 Kim Doe. Licensed under the Apache License, Version 2.0.": "Apache",
    "The tool is released under the MIT licence, see the repository.": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our plugin is licensed under the GNU General\nPublic License, version 3 or later.": "GPL",
    "Released under the GPLv2": "GPL",
    "It is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL",
    "Photo licensed under CC BY 2.0.": "CC-BY",
    "Contributions are licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "LICENSED UNDER CC BY-NC 4.0": "CC-BY-NC",
    "I have released this work into the public domain. Dedicated to the public domain.": (
        "public-domain"
    ),
    "© 2024 Example Ltd. All rights reserved.": "proprietary",
}
NON_LICENSE_TEXTS = [
    "He lost his license and was released under supervision.",
    "The MIT campus is open to the general public.",
    "All rights matter, and two seats are reserved.",
    "Apache helicopters flew under the bridge.",
    prose(1),
]


@pytest.fixture(scope="module")
def model(spark):
    words = (
        "the",
        "of",
        "and",
        "this",
        "is",
        "a",
        "kalo",
        "miter",
        "under",
        "to",
        "by",
    )
    corpus = [
        " ".join(prose(seed, 1, words) for seed in range(n, n + 30)) for n in range(150)
    ]
    return licenses.train_license_model(
        make_documents_df(spark, *make_edge_case_rows(*corpus, *LICENSE_STATEMENTS))
    )


def test_detects_families_in_unseen_statements_without_false_positives(spark, model):
    results_by_id = index_by_id(
        licenses.scan_licenses(
            make_documents_df(spark, [*LICENSE_STATEMENTS, *NON_LICENSE_TEXTS]), model
        )
    )
    expected = [[family] for family in LICENSE_STATEMENTS.values()] + [[]] * len(
        NON_LICENSE_TEXTS
    )
    assert [results_by_id[doc_id][0] for doc_id in sorted(results_by_id)] == expected


def test_every_reference_notice_matches_its_own_family(spark, model):
    family_by_notice = {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    classified_df = model.classify(
        make_documents_df(spark, list(family_by_notice))
    ).select("text", "family", "similarity")
    assert_same_rows(classified_df, [(*pair, 1.0) for pair in family_by_notice.items()])


def test_non_license_text_is_unknown_and_keywords_alone_are_unconfirmed(spark, model):
    non_license_row, keywords_row = model.classify(
        make_documents_df(spark, [prose(2), "GNU Affero AGPL"])
    ).collect()
    assert (
        non_license_row.family == licenses.UNKNOWN and non_license_row.probability > 0.8
    )
    assert keywords_row.family == "AGPL" and not keywords_row.confirmed


def test_scan_handles_edge_cases_and_trailing_paragraphs_without_python_udfs(
    spark, model, capsys
):
    prefix = f"{prose(3)}.\nAll rights reserved.\r\n{prose(4, 50_000)}"
    texts, ids = make_edge_case_rows(f"{prefix}\n\nReleased under the MIT License")
    scanned_df = licenses.scan_licenses(make_documents_df(spark, texts, ids), model)
    expected_licenses = (["MIT", "proprietary"], [1, 3])
    assert_same_rows(
        scanned_df.select("doc_id", "families", "statements.paragraph"),
        [
            (doc_id, *(expected_licenses if doc_id in (0, None) else ([], [])))
            for doc_id in ids
        ],
    )
    scanned_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_documents_with_duplicate_ids_are_scanned_independently(spark, model):
    texts = [
        "All rights reserved.",
        "Released under the MIT License.",
        "All rights reserved.",
        "",
    ]
    scanned_df = licenses.scan_licenses(
        make_documents_df(spark, texts, [1, 1, None, None]), model
    )
    expected = [(1, ["proprietary"]), (1, ["MIT"]), (None, ["proprietary"]), (None, [])]
    assert_same_rows(scanned_df.select("doc_id", "families"), expected)


def test_trains_usable_model_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    model = licenses.train_license_model(empty_df, {"MIT": NOTICES["MIT"]})
    assert licenses.scan_licenses(empty_df, model).isEmpty()
    classified_df = model.classify(
        make_documents_df(spark, ["Released under the MIT License."])
    )
    assert to_tuples(classified_df.select("family", "confirmed")) == [("MIT", True)]
