"""Tests for patience alignment and license detection."""

import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from finecast.llm import queries
from finecast.llm.alignment import longest_increasing_subsequence, patience_align
from finecast.llm.corpus import read_table
from finecast.llm.license_templates import TEMPLATES, LicenseTemplate
from finecast.llm.licenses import scan_licenses
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame


def render_license_text(template: LicenseTemplate) -> str:
    return re.sub(r"[\[\]]", "", template.text)


def detect_licenses(*texts: str) -> list[str]:
    return [row.licenses for row in sorted(scan_licenses(documents(texts)).collect())]


@given(st.lists(st.integers(0, 20), max_size=8, unique=True))
def test_finds_longest_increasing_subsequence(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(subsequence))
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcde", max_size=15), st.text("abcde", max_size=15))
def test_alignment_pairs_equal_words_in_order(text, template):
    alignment = patience_align(text, template)
    assert all(text[i] == template[j] for i, j in alignment)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(alignment))
    assert len(patience_align(text, text)) == len(text)


def test_aligns_repeated_words_between_unique_anchors():
    text = "the cat and the old dog moved".split()
    template = "moved the cat and the dog".split()
    assert patience_align(text, template) == [(0, 1), (1, 2), (2, 3), (3, 4), (5, 5)]


def test_each_embedded_license_matches_only_its_own_template():
    texts = [
        f"é {generate_text(n, 80)}\n{render_license_text(template)}\n{generate_text(-n, 80)}"
        for n, template in enumerate(TEMPLATES)
    ]
    results = collect_by_id(scan_licenses(documents(texts)))
    for doc_id, template in enumerate(TEMPLATES):
        [match] = results[doc_id].matches
        assert (match.license, match.terms, match.coverage) == (
            template.license,
            template.terms,
            1.0,
        )
        assert texts[doc_id][match.start : match.end] == render_license_text(
            template
        ).rstrip("./")


def test_detects_edited_license_only_above_coverage_threshold():
    mit_text = render_license_text(TEMPLATES[0])
    lightly_edited, heavily_edited = (
        edited(mit_text, range(3, 75, step)).upper() for step in (12, 3)
    )
    results = collect_by_id(scan_licenses(documents([lightly_edited, heavily_edited])))
    assert results[0].licenses == "MIT" and 0.9 < results[0].coverage < 0.95
    assert results[1].licenses == ""


def test_ignores_scattered_reordered_or_substituted_words():
    scattered_text = f" {generate_text(1, 20)} ".join(
        "Released under the MIT License".split()
    )
    reversed_text = " ".join(reversed(render_license_text(TEMPLATES[0]).split()))
    assert (
        detect_licenses(
            scattered_text,
            reversed_text,
            "Released under the Acme License",
            "all seats reserved",
        )
        == [""] * 4
    )


def test_reports_strictest_terms_for_multiple_notices():
    text = (
        "Released under the MIT License. " * 3
        + "All rights reserved. All rights reserved."
    )
    [result] = scan_licenses(documents([text])).collect()
    assert (result.licenses, result.terms, result.n_matches) == (
        "LicenseRef-all-rights-reserved,MIT",
        "reserved",
        5,
    )


def test_detects_notice_at_end_of_long_text():
    assert detect_licenses(
        f"{generate_text(3, 400_000)} {'the license ' * 5_000} Licensed under CC BY-SA 4.0"
    ) == ["CC-BY-SA-4.0"]


def test_accepts_custom_templates_and_min_coverage():
    custom_templates = [
        LicenseTemplate("LicenseRef-house", "internal", "for [staff] eyes only please")
    ]
    for min_coverage, expected_terms in ((0.6, "internal"), (0.8, None)):
        assert (
            scan_licenses(documents(["For staff only"]), custom_templates, min_coverage)
            .first()
            .terms
            == expected_terms
        )


def test_detects_no_license_in_edge_case_rows():
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "word")]
    results = scan_licenses(with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *rows)))
    assert_rows_equal(results, [(doc_id, "", None, 0.0, 0, []) for doc_id, _ in rows])
    assert scan_licenses(documents([])).isEmpty()


@pytest.mark.parametrize(
    "phrase, name",
    [("MIT License", "MIT"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0")],
)
def test_detects_all_notices_in_sample(spark, medium_source, phrase, name):
    df = queries.document_licenses(spark, medium_source).join(
        read_table(spark, medium_source, "documents"), "doc_id"
    )
    assert {(phrase in row.text, name in row.licenses) for row in df.collect()} == {
        (True, True),
        (False, False),
    }
