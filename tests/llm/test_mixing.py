"""Tests that each source meets its token target and is interleaved evenly throughout the data mix."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from finecast.llm import queries
from finecast.llm.mixing import MixSettings, cyclic_weights, plan_mix
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, column, frame

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    sources = ["big"] * 1500 + ["small"] * 40 + ["middle"] * 200 + [None] * 260
    return frame(
        SOURCED_DOCUMENTS_SCHEMA,
        *((n, source, "w " * rng.randint(1, 19)) for n, source in enumerate(sources)),
    )


@pytest.fixture(scope="module")
def weights(spark):
    return frame(
        WEIGHTS_SCHEMA, ("big", 1.0), ("small", 5.0), ("middle", 2.0), (None, 1.0)
    )


@pytest.fixture(scope="module")
def mix(corpus, weights):
    return plan_mix(corpus, weights)


def aggregate_by_source(allocations):
    aggregates = [F.sum(name).alias(name) for name in ("size", "taken")]
    aggregates += map(
        expr,
        ["max(target) AS target", "max(size) AS largest", "max(source_size) AS stated"],
    )
    return {
        row.source: row
        for row in allocations.groupBy("source").agg(*aggregates).collect()
    }


def test_sample_allocations_are_close_to_source_targets(spark, medium_source):
    allocations = queries.mix_takings(spark, medium_source)
    source_stats = aggregate_by_source(allocations).values()
    assert all(
        abs(row.taken - row.target) < row.largest and row.stated == row.size
        for row in source_stats
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.size for row in source_stats)
    )
    assert allocations.filter("taken != n_copies * size OR n_copies > 3").isEmpty()


def test_redistributes_excess_budget_until_no_source_exceeds_epoch_cap(mix):
    source_stats = aggregate_by_source(mix.takings())
    budget = sum(row.size for row in source_stats.values())
    capped_sources = ("small", "middle")
    uncapped_target = (
        budget - 3 * sum(source_stats[name].size for name in capped_sources)
    ) / 2
    for name, stats in source_stats.items():
        assert stats.target == pytest.approx(
            3 * stats.size if name in capped_sources else uncapped_target
        )
        assert abs(stats.taken - stats.target) <= stats.largest
    assert budget - 19 < sum(row.taken for row in source_stats.values()) <= budget


def test_every_prefix_of_mix_matches_target_proportions(corpus, mix):
    targets = column(mix.documents, "target", by="source")
    rows = mix.arrange(corpus).collect()
    token_counts = Counter()
    epochs = Counter()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    for row in rows:
        token_counts[row.source] += len(row.text.split())
        progress = token_counts[row.source] / targets[row.source]
        assert all(
            0 <= round(progress * target - token_counts[name], 6) <= 19
            for name, target in targets.items()
        )
        assert row.epoch == epochs[row.doc_id]
        epochs[row.doc_id] += 1


def test_mix_depends_on_seed_but_not_partitioning(corpus, weights, mix):
    baseline = set(mix.copies.collect())
    assert set(plan_mix(corpus.repartition(7), weights).copies.collect()) == baseline
    assert (
        set(plan_mix(corpus, weights, MixSettings(seed=1)).copies.collect()) != baseline
    )


def test_weights_cycle_in_code_point_order_with_nulls_last():
    names = ["", "B", "a", "src10", "src2", "ｚ", "𝒜", None]
    df = frame("source string", *((name,) for name in reversed(names * 2)))
    assert_rows_equal(cyclic_weights(df, (5, 2, 1)), zip(names, [5.0, 2.0, 1.0] * 3))


def test_handles_edge_case_rows_and_invalid_weights():
    rows = [
        (None, "a", "one two"),
        (1, "a", "w " * 100_000),
        (2, "a", "copy"),
        (2, "a", "copy"),
        (2, "a", "other"),
    ]
    rows += [(3, "a", text) for text in EDGE_CASE_TEXTS[:3]] + [
        (4, name, "left out") for name in ("b", "c", "d")
    ]
    corpus = with_conflicting_columns(frame(SOURCED_DOCUMENTS_SCHEMA, *rows))
    weights = frame(
        WEIGHTS_SCHEMA,
        ("a", 1.0),
        ("a", None),
        ("b", -1.0),
        ("c", float("nan")),
        ("absent", 9.0),
    )
    mix = plan_mix(corpus, weights, MixSettings(budget=10**6, max_epochs=2))
    assert sorted(row.taken for row in mix.takings().collect()) == [0] * 6 + [
        2,
        2,
        4,
        200_000,
    ]
    arranged_df = mix.arrange(corpus)
    assert arranged_df.columns == ["position", "epoch", *corpus.drop("epoch").columns]
    assert [row.epoch for row in arranged_df.collect()] == [0] * 4 + [1] * 4


def test_handles_empty_corpus_and_null_text(weights):
    assert plan_mix(frame(SOURCED_DOCUMENTS_SCHEMA), weights).takings().isEmpty()
    assert_rows_equal(
        queries.plan_standard_mix(frame(SOURCED_DOCUMENTS_SCHEMA, (1, None, None)))
        .takings()
        .select("target", "taken"),
        [(0.0, 0)],
    )
