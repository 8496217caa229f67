"""Tests for near-duplicate clustering, validated against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from finecast.llm import queries
from finecast.llm.components import EDGES_SCHEMA, connected_components
from finecast.llm.corpus import read_table
from finecast.llm.minhash import CirculantMinHash
from finecast.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from finecast.llm.query_sql import DUPLICATE_GROUPS_SQL
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, column, frame


def test_duplicate_groups_match_reference_sql(spark, small_source):
    corpus = read_table(spark, small_source, "documents")
    assert_matches_reference_sql(
        queries.duplicate_groups(spark, small_source),
        DUPLICATE_GROUPS_SQL,
        documents=corpus,
    )


def test_skewed_buckets_chains_and_edge_cases_match_reference_sql():
    rng = random.Random(2)
    original = generate_text(1, 120)
    passage = generate_text(2, 100)
    variants = [
        edited(original, rng.sample(range(0, 120, 6), rng.randint(2, 8)))
        for _ in range(120)
    ]
    boilerplate = [
        f"{passage} {generate_text(100 + n, rng.randint(5, 60))}" for n in range(60)
    ]
    chain = [
        " ".join(generate_text(3, 500).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    at_threshold = [
        " ".join(generate_text(4, 104).split()[:n_words]) for n_words in (104, 79)
    ]
    below_threshold = [
        " ".join(generate_text(5, 104).split()[:n_words]) for n_words in (104, 78)
    ]
    texts = [
        *variants,
        *boilerplate,
        *chain,
        *at_threshold,
        *below_threshold,
        *EDGE_CASE_TEXTS * 2,
        *[variants[0]] * 30,
    ]
    rng.shuffle(texts)
    small_block_settings = NearDuplicateSettings(block_weight=9_000)
    components_df = near_duplicate_components(
        with_conflicting_columns(documents(texts)), small_block_settings
    )
    assert_matches_reference_sql(
        components_df, DUPLICATE_GROUPS_SQL, documents=documents(texts)
    )


def test_long_texts_are_compared_without_truncation():
    text = generate_text(1, 150_000)
    shared_prefix_text = f"{text[: len(text) // 2]} {generate_text(2, 75_000)}"
    components_df = near_duplicate_components(
        documents([text, shared_prefix_text, edited(text, range(5_000))])
    )
    assert column(components_df, "component_id", by="doc_id") == {0: 0, 1: 1, 2: 0}


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.75])
def test_minhash_collision_rate_matches_jaccard_similarity(similarity):
    hasher = CirculantMinHash(40, 5, seed=0)
    rng = np.random.default_rng(0)
    n_exclusive = round(200 * (1 - similarity) / 2)
    unions = rng.integers(-(2**63), 2**63, (300, 200))
    matches = np.array(
        [
            hasher.signature(union[n_exclusive:])
            == hasher.signature(union[:-n_exclusive])
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.01)
    assert matches.reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        similarity**5, abs=0.015
    )


def test_connected_components_merge_across_tasks():
    path = random.Random(1).sample(range(100, 400), 300)
    star = [(999, leaf) for leaf in range(500, 700)]
    edges_df = frame(EDGES_SCHEMA, *zip(path, path[1:]), *star, *star[:5], (7, 7))
    expected = [
        *((node, 100) for node in range(101, 400)),
        *((node, 500) for node in [*range(501, 700), 999]),
    ]
    assert_rows_equal(connected_components(edges_df, links_per_task=150), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    text = generate_text(1, 100)
    retained_rows = [
        (1, text),
        (3, None),
        (4, None),
        (5, "a"),
        (6, generate_text(2, 100)),
    ]
    dropped_rows = [
        (1, text),
        (2, edited(text, [50])),
        (5, "b"),
        (7, "B"),
        (None, generate_text(3, 100)),
    ]
    input_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *retained_rows, *dropped_rows)
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(deduplicated_df, input_df.collect()[: len(retained_rows)])


def test_rows_with_duplicate_id_are_linked_by_any_matching_text():
    shared_text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    passage = generate_text(3, 100)
    linked_rows = [
        (1, shared_text),
        (2, shared_text),
        (2, other_text),
        (2, None),
        (3, other_text),
    ]
    # These documents share LSH buckets and each has an empty text; neither makes them near duplicates.
    unlinked_rows = [
        (n, text)
        for n in range(10, 14)
        for text in ("", f"{passage} {generate_text(n, 20)}")
    ]
    components_df = near_duplicate_components(
        frame(
            DOCUMENTS_SCHEMA,
            *linked_rows,
            *unlinked_rows,
            *[(20, generate_text(4, 100))] * 50,
        )
    )
    expected = [
        *((n, 1) for n, _ in linked_rows),
        *((n, n) for n, _ in unlinked_rows),
        *[(20, 20)] * 50,
    ]
    assert_rows_equal(components_df.select("doc_id", "component_id"), expected)


def test_handles_null_id_and_empty_input():
    assert_rows_equal(
        near_duplicate_components(frame(DOCUMENTS_SCHEMA, (None, "a b"))),
        [(None, 1, None, False)],
    )
    assert near_duplicate_components(documents([])).isEmpty()
