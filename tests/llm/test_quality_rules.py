"""Tests for exact text quality signals and unsupervised estimation of rule accuracies."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from finecast.llm import queries
from finecast.llm.corpus import read_table
from finecast.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    apply_quality_rules,
)
from finecast.llm.query_sql import TEXT_SIGNALS_SQL
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame


def test_rule_verdicts_match_reference_sql_and_ground_truth(spark, small_source):
    verdicts_df = queries.rule_verdicts(spark, small_source)
    assert_matches_reference_sql(
        verdicts_df,
        TEXT_SIGNALS_SQL,
        documents=read_table(spark, small_source, "documents"),
    )
    rows = verdicts_df.join(
        read_table(spark, small_source, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    for label in (0, 1):
        assert (
            fmean(
                row.kept == label
                for row in rows
                if row.quality == label and not row.base_failed
            )
            > 0.95
        )


def test_edge_cases_and_base_rule_thresholds_match_reference_sql():
    def make_text_with_repeats(n_unique):
        return " ".join(
            [
                *map(str, range(25)),
                *(f"w{n}" for n in range(n_unique)),
                *map(str, range(25)),
            ]
        )

    corpus = documents(
        [
            generate_text(1, 49),
            generate_text(1, 50),
            make_text_with_repeats(49),
            make_text_with_repeats(50),
            "a b c A b c",
            *EDGE_CASE_TEXTS,
        ]
    )
    verdicts_df = apply_quality_rules(with_conflicting_columns(corpus))
    assert_matches_reference_sql(verdicts_df, TEXT_SIGNALS_SQL, documents=corpus)
    assert [row.base_failed for row in sorted(verdicts_df.collect())[:4]] == [
        True,
        False,
        True,
        False,
    ]


def test_counts_repeated_ngram_across_long_text():
    text = " ".join(["x y z", *(f"w{n}" for n in range(200_000)), "x y z"])
    assert_rows_equal(
        apply_quality_rules(documents([text])).select("n_words", "n_repeat_words"),
        [(200_006, 6)],
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.9, 0.85, 0.75, 0.6)

    def sample_votes(true_label, wrong_label):
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < p else wrong_label
            )
            for p in accuracies
        ]

    rows = [
        (sample_votes(GOOD, BAD) if rng.random() < 0.7 else sample_votes(BAD, GOOD),)
        for _ in range(10_000)
    ]
    model = fit_label_model(frame("votes array<int>", *rows), len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.06)


def test_posterior_follows_bayes_and_ignores_rules_worse_than_chance():
    model = LabelModel(0.5, right_on_good=(0.9, 0.6, 0.3), right_on_bad=(0.8, 0.6, 0.4))
    votes_df = frame("votes array<int>", ([GOOD, BAD, BAD],), ([ABSTAIN] * 3,))
    good_likelihood = 0.9 * 0.4
    bad_likelihood = 0.2 * 0.6
    assert_rows_equal(
        votes_df.select(model.probability(col("votes"))),
        [(good_likelihood / (good_likelihood + bad_likelihood),), (0.5,)],
    )


def test_tolerates_one_rule_violation_but_rejects_multiple():
    clean_texts = [generate_text(seed, 100) for seed in range(60)]
    without_full_stops = [text.replace(".", "") for text in clean_texts[:6]]
    low_quality_texts = [text.replace(" ", "### ") for text in clean_texts[:10]]
    verdicts_by_id = collect_by_id(
        apply_quality_rules(
            documents([*without_full_stops, *low_quality_texts, *clean_texts])
        )
    )
    assert verdicts_by_id[0].objections == ["sentence_ends"]
    assert [
        doc_id for doc_id, row in sorted(verdicts_by_id.items()) if not row.kept
    ] == list(range(6, 16))


def test_keeps_all_documents_in_clean_corpus():
    assert all(
        row.kept
        for row in apply_quality_rules(
            documents(generate_text(n, 60 + 20 * n) for n in range(40))
        ).collect()
    )


def test_handles_null_ids_duplicate_rows_and_empty_input():
    text = generate_text(1, 100)
    verdicts_df = apply_quality_rules(
        frame(DOCUMENTS_SCHEMA, (1, text), (1, text), (None, text), (1, None))
    )
    assert_rows_equal(
        verdicts_df.select("doc_id", "kept"),
        [(1, True), (1, True), (None, True), (1, False)],
    )
    assert apply_quality_rules(documents([])).isEmpty()
