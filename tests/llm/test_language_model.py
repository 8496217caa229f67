"""Tests for the language model: exact counts, normalised probabilities, and held-out scores above the unigram baseline."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from finecast.llm import queries, token_lookup, tokens
from finecast.llm.corpus import read_table
from finecast.llm.language_model import (
    LanguageModelSettings,
    score_texts,
    train_language_model,
)
from finecast.llm.query_sql import UNIGRAM_SCORES_SQL
from finecast.sources import scratch
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    collect_by_id,
    documents,
    is_held_out,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

FOLDS_SCHEMA = "doc_id long, held_out boolean"
SMALL_MODEL_SETTINGS = LanguageModelSettings(
    classes=6, table_rows=1 << 13, rounds=3, broadcast_tokens=5
)


def patterned(seed: int) -> str:
    """Generate three-word phrases in which the first word determines the third, regardless of the second."""
    rng = random.Random(seed)
    phrases = (
        rng.choice(["if {} then", "either {} or"]).format(rng.choice("abcdef"))
        for _ in range(20)
    )
    return " ".join(phrases)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(map(patterned, range(150))), SMALL_MODEL_SETTINGS
    )


def test_sample_matches_reference_sql_and_beats_unigram_on_held_out_texts(
    spark, small_source
):
    corpus = read_table(spark, small_source, "documents")
    folds = frame(
        FOLDS_SCHEMA,
        *((doc_id, is_held_out(doc_id, 5)) for doc_id in collect_by_id(corpus)),
    )
    scores = queries.language_model_scores(spark, small_source)
    assert_matches_reference_sql(
        scores, UNIGRAM_SCORES_SQL, documents=corpus, folds=folds
    )
    assert_rows_equal(scores.select("doc_id", "held_out"), folds.collect())
    assert (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


def test_edge_case_and_long_texts_match_reference_sql_with_few_broadcast_tokens():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 120_000), generate_text(2, 200)]
    corpus = documents(texts)
    folds = frame(
        FOLDS_SCHEMA, *((n, n in (4, len(texts) - 1)) for n in range(len(texts)))
    )
    trained_model = train_language_model(
        with_conflicting_columns(corpus.join(folds, "doc_id").filter("NOT held_out")),
        SMALL_MODEL_SETTINGS,
    )
    scores = score_texts(with_conflicting_columns(corpus), trained_model).withColumn(
        "train_tokens", lit(trained_model.n_tokens)
    )
    assert_matches_reference_sql(
        scores, UNIGRAM_SCORES_SQL, documents=corpus, folds=folds
    )
    assert all(-math.inf < row.score < 0 for row in scores.collect())

    broadcast_scores = score_texts(
        corpus,
        trained_model._replace(
            settings=SMALL_MODEL_SETTINGS._replace(broadcast_tokens=10**6)
        ),
    )
    assert_rows_equal(broadcast_scores, scores.drop("train_tokens").collect())


def test_score_depends_on_word_order_and_skip_grams(model):
    correct = "if a then either b or"
    mismatched = "if a or either b then"
    shuffled = "then if or a b either"
    scores = collect_by_id(
        score_texts(documents([correct, mismatched, shuffled]), model)
    )
    assert (
        scores[0].base_score
        == pytest.approx(scores[1].base_score)
        == pytest.approx(scores[2].base_score)
    )
    assert scores[0].score > scores[1].score + 0.5 > scores[2].score + 1


@pytest.mark.parametrize("broadcast_tokens", [5, 1000])
def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(
    broadcast_tokens,
):
    # Synthetic word pairs that share a suffix and are rarer than the other 200 words.
    common_text = " ".join(f"common{i}" for i in range(200))
    texts = [
        f"{pair}{' ' * padding}"
        for pair in ("lemon melon", "baron wagon")
        for padding in range(20)
    ] + [common_text] * 30
    trained_model = train_language_model(
        documents(texts), LanguageModelSettings(broadcast_tokens=broadcast_tokens)
    )
    scores = collect_by_id(
        score_texts(
            documents(["lemon melon", "baron melon", "lemon wagon"]), trained_model
        )
    )
    assert scores[0].score > max(scores[1].score, scores[2].score) + 0.5


def test_text_probabilities_sum_to_one():
    trained_model = train_language_model(
        documents(["", "a", "b", "a b", " ", " a", " b", "a  b"] * 200),
        SMALL_MODEL_SETTINGS,
    )
    texts = longest_texts = [""]
    for _ in range(8):
        longest_texts = [f"{text} {word}" for text in longest_texts for word in "ab"]
        texts = texts + longest_texts
    assert (
        0.98
        < sum(
            10**row.score
            for row in score_texts(documents(texts), trained_model).collect()
        )
        <= 1
    )


def test_model_is_independent_of_partitioning(model):
    retrained_model = train_language_model(
        documents(map(patterned, range(150))).repartition(7), SMALL_MODEL_SETTINGS
    )
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-4)


def test_scores_rows_with_null_or_duplicate_ids_independently(model):
    df = frame(
        DOCUMENTS_SCHEMA,
        (1, "if f then"),
        (1, "if f then"),
        (None, "if f then"),
        (1, "unseen"),
    )
    *same_text_rows, unseen_row = sorted(
        score_texts(df, model).collect(), key=lambda row: -row.n_tokens
    )
    assert (
        len({row[1:] for row in same_text_rows}) == 1 and same_text_rows[0].n_known == 4
    )
    assert (unseen_row.n_tokens, unseen_row.n_known) == (2, 1)


def test_does_not_materialise_one_row_per_rare_token_occurrence(monkeypatch):
    row_counts, original_store = [], scratch._store

    def store_spy(df, directory):
        row_counts.append((stored_df := original_store(df, directory)).count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    corpus = documents(map(patterned, range(150)))
    scores = score_texts(corpus, train_language_model(corpus, SMALL_MODEL_SETTINGS))
    assert_rows_equal(scores.groupBy("n_tokens", "n_known").count(), [(61, 61, 150)])
    assert max(row_counts) < 2 * 150


def test_splitting_skewed_unseen_token_across_groups_preserves_scores(
    model, monkeypatch
):
    corpus = documents(f"{patterned(n)}{' unseen' * 500}" for n in range(20))
    expected = score_texts(corpus, model).collect()
    monkeypatch.setattr(token_lookup, "_TOKENS_PER_BUCKET", 1)
    monkeypatch.setattr(token_lookup, "_ROWS_PER_GROUP", 100)
    assert_rows_equal(score_texts(corpus, model), expected)


def test_handles_empty_input(model):
    assert score_texts(documents([]), model).isEmpty()
    [row] = score_texts(
        documents(["a b"]), train_language_model(documents([]), SMALL_MODEL_SETTINGS)
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -math.inf < row.score < 0


def test_limits_text_bytes_per_arrow_batch(spark, monkeypatch):
    corpus = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "repeat(concat('word', id, ' '), 200) AS text"
    )
    chunk_bytes = 20_000
    original_map_in_arrow = type(corpus).mapInArrow
    original_settings = spark.conf.getAll

    def check_batch_sizes(batches):
        for batch in batches:
            assert (
                "text" not in batch.schema.names
                or batch["text"].nbytes < 2 * chunk_bytes
            )
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(tokens, "PIECE_BYTES", chunk_bytes)
    monkeypatch.setattr(type(corpus), "mapInArrow", map_in_arrow_spy)
    scores = score_texts(corpus, train_language_model(corpus, SMALL_MODEL_SETTINGS))
    assert_rows_equal(scores.groupBy("n_tokens", "n_known").count(), [(201, 201, 400)])
    assert spark.conf.getAll == original_settings
