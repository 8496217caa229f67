"""Tests for the subword classifier: held-out accuracy, training data selection and edge cases."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from finecast.llm import queries
from finecast.llm.corpus import read_table
from finecast.llm.quality_classifier import (
    ClassifierSettings,
    _char_ngrams,
    _Features,
    filter_by_quality,
    quality_score,
    train_classifier,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    is_held_out,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, label int"
SMALL_MODEL_SETTINGS = ClassifierSettings(
    buckets=1 << 14, steps_per_round=1200, shard_examples=40
)


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    return (
        " ".join(f"{word}###" for word in words)
        if seed % 4
        else " ".join(sorted(words[:6] * 10))
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_text(seed, 60) if seed % 2 else generate_low_quality_text(seed)
        for seed in range(120)
    ]
    return documents(texts), frame(
        LABELS_SCHEMA, *((seed, seed % 2) for seed in range(120))
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_classifier(*examples, SMALL_MODEL_SETTINGS)


def scores(model, texts):
    return [
        score
        for _, score in sorted(
            documents(texts).select("doc_id", quality_score(model)).collect()
        )
    ]


def test_classifies_held_out_documents_accurately(spark, medium_source):
    scored_df = queries.quality_scores(spark, medium_source)
    rows = scored_df.join(
        read_table(spark, medium_source, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, medium_source, "documents").count()
    assert all(
        row.held_out == is_held_out(row.doc_id, 3)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        assert (
            fmean(
                row.predicted == label
                for row in rows
                if row.held_out and row.quality == label
            )
            > 0.9
        )


def test_training_excludes_held_out_labels(examples):
    labels_df = frame(
        "doc_id long, quality int",
        *((n, n % 2) for n in range(120) if is_held_out(n, 3)),
    )
    assert not queries.train_quality_model(examples[0], labels_df).embeddings.any()


def test_shard_averaged_model_generalizes_to_unseen_words(model):
    assert (
        min(scores(model, [generate_text(seed, 60) for seed in range(500, 520)])) > 0.5
    )
    assert (
        max(
            scores(model, [generate_low_quality_text(seed) for seed in range(500, 520)])
        )
        < 0.5
    )


def test_long_text_is_scored_without_truncation(model):
    low_quality_text = " ".join(
        generate_low_quality_text(seed) for seed in range(1, 6000, 2)
    )
    low_quality_score, high_quality_score = scores(
        model,
        [
            f"{generate_text(1, 5_000)} {low_quality_text}",
            f"{low_quality_text[:40_000]} {generate_text(1, 400_000)}",
        ],
    )
    assert low_quality_score < 0.5 < high_quality_score


def test_training_ignores_partitioning_duplicates_and_invalid_labels(examples, model):
    documents_df, labels_df = examples
    documents_df = documents_df.union(documents_df).union(
        frame(DOCUMENTS_SCHEMA, (None, "no id"), (500, "odd label"), (501, "no label"))
    )
    labels_df = labels_df.union(labels_df).union(
        frame(LABELS_SCHEMA, (None, 1), (500, 7), (501, None), (502, 1))
    )
    retrained_model = train_classifier(
        with_conflicting_columns(documents_df).repartition(5),
        labels_df,
        SMALL_MODEL_SETTINGS,
    )
    np.testing.assert_allclose(retrained_model.embeddings, model.embeddings, atol=1e-5)


def test_training_respects_max_examples(examples, model):
    capped_model = train_classifier(
        *examples,
        SMALL_MODEL_SETTINGS._replace(max_examples=2, rounds=1, steps_per_round=10),
    )
    assert (
        0
        < capped_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 4
    )


def test_gradient_descent_does_not_diverge_on_random_labels(examples):
    rng = random.Random(1)
    noisy_model = train_classifier(
        examples[0],
        frame(LABELS_SCHEMA, *((n, rng.randrange(2)) for n in range(120))),
        SMALL_MODEL_SETTINGS,
    )
    assert all(
        0 <= score <= 1
        for score in scores(noisy_model, [generate_text(700, 60), *EDGE_CASE_TEXTS])
    )


def test_null_and_blank_texts_are_scored_by_bias_only(model):
    null_score, empty_score, blank_score, *other_scores = scores(model, EDGE_CASE_TEXTS)
    assert (
        null_score
        == empty_score
        == blank_score
        == pytest.approx(1 / (1 + np.exp(model.bias[0] - model.bias[1])))
    )
    assert all(0 <= score <= 1 for score in other_scores)


def test_trains_on_edge_case_texts():
    labels_df = frame(
        LABELS_SCHEMA,
        *((doc_id, int(doc_id >= 3)) for doc_id in range(len(EDGE_CASE_TEXTS))),
    )
    training_scores = scores(
        train_classifier(documents(EDGE_CASE_TEXTS), labels_df, SMALL_MODEL_SETTINGS),
        EDGE_CASE_TEXTS,
    )
    assert max(training_scores[:3]) < 0.5 < min(training_scores[3:])


def test_empty_training_set_yields_neutral_scores():
    untrained_model = train_classifier(
        documents([]), frame(LABELS_SCHEMA), SMALL_MODEL_SETTINGS
    )
    assert (
        scores(untrained_model, ["any text", None]) == [0.5, 0.5]
        and scores(untrained_model, []) == []
    )


def test_filter_preserves_columns_and_duplicate_rows(model):
    high_quality_row = (None, generate_text(601, 60))
    input_df = with_conflicting_columns(
        frame(
            DOCUMENTS_SCHEMA,
            high_quality_row,
            high_quality_row,
            (1, generate_low_quality_text(602)),
        )
    )
    assert filter_by_quality(input_df, model).collect() == input_df.collect()[:2]


def test_scoring_features_match_training_features():
    features = _Features(
        pa.array([*EDGE_CASE_TEXTS, generate_text(1, 200)]), SMALL_MODEL_SETTINGS
    )
    values = np.random.default_rng(0).normal(size=SMALL_MODEL_SETTINGS.buckets)
    training_averages = [
        weights @ values[buckets] for buckets, weights in features.bags()
    ]
    np.testing.assert_allclose(features.averages(values), training_averages, atol=1e-6)


def test_char_ngrams_respect_character_and_word_boundaries():
    words = ["né𝒜", "é𝒜", "x"]
    word_indices, hashes = _char_ngrams(
        pa.array([word.encode() for word in words]), (2, 3)
    )
    padded_words = [f"<{word}>" for word in words]
    expected = [
        (i, word[k : k + n])
        for n in (2, 3)
        for i, word in enumerate(padded_words)
        for k in range(len(word) + 1 - n)
    ]
    assert word_indices.tolist() == [i for i, _ in expected]
    pairs = set(zip(hashes.tolist(), (ngram for _, ngram in expected)))
    assert (
        len(pairs) == len(set(hashes.tolist())) == len({ngram for _, ngram in expected})
    )
