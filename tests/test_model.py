"""Tests for model training, evaluation, persistence and explanations on a small dataset with a known signal."""

import math
import random
import subprocess
import sys
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from finecast.model.catalog import LINE_FEATURES
from finecast.model.metrics import compute_classification_metrics
from tests.support import compute_roc_auc, assert_rows_equal, column, frame

TRAINING_SCHEMA = (
    "shipment_id string, line_id bigint, order_id string, sku string, retailer_id string, ship_date date, "
    "gtin14_missing boolean, units_ordered double, days_late int, chargeback int"
)


def make_training_df(
    label_fn=lambda line_id, gtin14_missing, sample: sample
    < (0.85 if gtin14_missing else 0.03)
):
    rng = random.Random(0)
    rows = []
    for line_id in range(300):
        gtin14_missing = rng.random() < 0.35
        retailer = rng.choice(["R-1", "R-2", None])
        features = (gtin14_missing, rng.choice([-1.0, 6.0, 1e9]), rng.randrange(3))
        ship_date = date(2024, 1, 1) + timedelta(line_id)
        rows.append(
            (
                "S",
                line_id,
                "O",
                "A",
                retailer,
                ship_date,
                *features,
                int(label_fn(line_id, gtin14_missing, rng.random())),
            )
        )
    base_df = frame(TRAINING_SCHEMA, *rows)
    return base_df.withColumns(
        {name: lit(1.0) for name in LINE_FEATURES if name not in base_df.columns}
    )


def compute_expected_output(nodes, row, coalition, node_id=0):
    node = nodes[node_id]
    if node.left < 0:
        return node.value
    if node.feature in coalition:
        return compute_expected_output(
            nodes,
            row,
            coalition,
            node.left if row[node.feature] <= node.threshold else node.right,
        )
    children = (node.left, node.right)
    return sum(
        nodes[child].weight
        / node.weight
        * compute_expected_output(nodes, row, coalition, child)
        for child in children
    )


def brute_force_shapley_value(nodes, row, feature):
    other_features = [index for index in range(len(row)) if index != feature]
    return sum(
        (
            compute_expected_output(nodes, row, {*coalition, feature})
            - compute_expected_output(nodes, row, coalition)
        )
        / (len(row) * math.comb(len(other_features), size))
        for size in range(len(row))
        for coalition in combinations(other_features, size)
    )


def test_metrics_match_brute_force_reference():
    rng = random.Random(4)
    rows = [
        (score / 400, int(rng.random() < score / 500))
        for score in rng.choices(range(400), k=1_500)
    ]
    true_positives = sum(label for score, label in rows if score >= 0.5)
    expected = (
        compute_roc_auc(rows),
        true_positives / sum(score >= 0.5 for score, _ in rows),
        true_positives / sum(label for _, label in rows),
    )
    actual = compute_classification_metrics(
        frame("score double, chargeback int", *rows), "score"
    ).first()
    assert actual == pytest.approx(expected, abs=5e-5)


@pytest.mark.parametrize("rows", [[], [(0.1, 0), (0.2, 0)]])
def test_undefined_metrics_are_zero(rows):
    assert_rows_equal(
        compute_classification_metrics(
            frame("score double, chargeback int", *rows), "score"
        ),
        [(0.0, 0.0, 0.0)],
    )
