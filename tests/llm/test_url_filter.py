"""Tests for URL filter rules and the fallback logistic regression model. All URLs are synthetic."""

import random
from statistics import fmean

import numpy as np
import pytest

from finecast.llm import url_filter
from finecast.llm.url_filter import RegressionSettings, classify_urls, train_url_model
from tests.llm.samples import collect_by_id, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, frame, get_physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"

URL_CASES = {
    "https://a.org/x?q=/es/": ("a.org", "/x", "org/", "allow"),
    "HTTP://Casino.EXAMPLE.org/ES/1": ("casino.example.org", "/ES/1", "org/", "allow"),
    "x://example.org/es/#top": ("example.org", "/es/", "example.org/es/", "block"),
    "https://m.example.org/es/open/1": (
        "m.example.org",
        "/es/open/1",
        "example.org/es/open",
        "allow",
    ),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://tie.net/a://b.org/": ("tie.net", "/a://b.org/", "tie.net", "block"),
    "https://É.tie.net?x": ("É.tie.net", "", "tie.net", "block"),
    "https://news.org#/": ("news.org", "", None, "allow"),
    "https://casino.org:80/": ("casino.org:80", "/", None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def generate_labelled_urls(seeds):
    for seed in seeds:
        rng, (name, page, benign_topic) = (
            random.Random(seed),
            generate_text(seed, 3).split(),
        )
        topic = rng.choice(
            ["casino", "pills", "news", "science", benign_topic, benign_topic]
        )
        url = rng.choice(
            [
                f"https://{topic}-{name}.example/{page}",
                f"http://{name}.example/{topic}/{page}",
            ]
        )
        yield url, topic in ("casino", "pills")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, True), ("https://unlabelled.example/", None), ("", False)]
    return train_url_model(
        with_conflicting_columns(
            frame(
                LABELLED_URLS_SCHEMA,
                *generate_labelled_urls(range(300)),
                *edge_case_rows,
            )
        )
    )


@pytest.fixture
def rules():
    return frame(
        RULES_SCHEMA,
        *[("org", "/", "allow")] * 2,
        ("Example.org", "/es/", "block"),
        ("example.org", "/es/open", "allow"),
        *(("tie.net", None, verdict) for verdict in ("allow", "block")),
        (None, "/", "block"),
        ("", "", "block"),
        ("a.org", "/", "maybe"),
    )


def test_classifies_unseen_urls_by_host_and_path(model):
    urls, labels = zip(*generate_labelled_urls(range(1000, 1200)))
    results_by_id = collect_by_id(
        classify_urls(
            frame(PAGES_SCHEMA, *enumerate(urls)), model, frame(RULES_SCHEMA)
        ),
        "page_id",
    )
    assert (
        fmean(
            (results_by_id[page_id].verdict == "block") == blocked
            for page_id, blocked in enumerate(labels)
        )
        > 0.95
    )


def test_training_converges_to_newtons_method_optimum():
    settings = RegressionSettings(buckets=64, ngrams=(3,), penalty=1.0)
    labelled_df = frame(LABELLED_URLS_SCHEMA, *generate_labelled_urls(range(40)))
    rows = url_filter._with_ngram_features(
        url_filter._with_host_and_path(labelled_df), settings
    ).collect()
    x = np.array(
        [
            [*np.bincount(row.features, minlength=64) / len(row.features) ** 0.5, 1]
            for row in rows
        ]
    )
    y = np.array([row.blocked for row in rows])
    weights = np.zeros(65)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + np.eye(65), x.T @ (p - y) + weights
        )
    assert train_url_model(labelled_df, settings).weights == pytest.approx(
        weights.tolist(), abs=0.02
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0], ids=["broadcast", "salted"])
def test_longest_matching_rule_overrides_shorter_rules_and_model(
    model, rules, max_broadcast_bytes
):
    classified_df = classify_urls(
        with_conflicting_columns(frame(PAGES_SCHEMA, *enumerate(URL_CASES))),
        model,
        rules,
        max_broadcast_bytes,
    )
    assert_rows_equal(
        classified_df.drop("block_probability"),
        [(n, *expected) for n, expected in enumerate(URL_CASES.values())],
    )


def test_classification_avoids_sort_merge_joins_nested_loops_and_python_udfs(
    model, rules
):
    plan = get_physical_plan(
        classify_urls(frame(PAGES_SCHEMA, *enumerate(URL_CASES)), model, rules)
    )
    assert (
        "SortMergeJoin" not in plan
        and "NestedLoop" not in plan
        and "Python" not in plan
    )


def test_handles_long_urls_duplicate_rows_and_empty_input(model, rules):
    long_url_row = (None, "https://a.example/" + "é" * 200_000 + "/casino" * 100_000)
    assert_rows_equal(
        classify_urls(
            frame(PAGES_SCHEMA, long_url_row, long_url_row), model, rules
        ).select("verdict"),
        [("block",)] * 2,
    )
    assert classify_urls(frame(PAGES_SCHEMA), model, rules).isEmpty()
    untrained_model = train_url_model(frame(LABELLED_URLS_SCHEMA))
    assert classify_urls(
        frame(PAGES_SCHEMA, (1, "https://casino.example/")), untrained_model, rules
    ).first()[-2:] == ("allow", 0.5)
