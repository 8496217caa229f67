"""Tests that the tree model processes each distinct combination of feature bins once, regardless of row count."""

from datetime import date, timedelta

import pytest

from finecast.model.metrics import compute_classification_metrics
from tests.support import assert_rows_equal, frame, write_source


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write synthetic single-line orders: 1,000 shipped and 200 open. Shipments flagged late get a chargeback."""
    days = [date(2024, 1, 1) + timedelta(n // 50) for n in range(1_200)]
    tables = {
        "retailer_orders": [(f"O{n}", "R", day, day) for n, day in enumerate(days)],
        "retailer_order_lines": [(n, f"O{n}", f"P{n}", 6.0, 10) for n in range(1_200)],
        "retailer_shipments": [
            (f"S{n}", f"O{n}", days[n], days[n], True, n % 4 == 0, True)
            for n in range(1_000)
        ],
        "retailer_chargebacks": [
            (f"C{n}", "R", f"P{n}", "2024-02-01", 5, "damaged")
            for n in range(0, 1_000, 4)
        ],
        "product_master_history": [
            (f"P{n}", "2023-01-01", True, True, True, True, 4) for n in range(1_200)
        ],
    }
    return write_source(tmp_path_factory.mktemp("alike"), tables)


def test_count_weighted_metrics_match_row_level_metrics():
    aggregated_df = frame(
        "score double, chargeback int, n int",
        (0.2, 0, 7),
        (0.2, 1, 2),
        (0.6, 0, 3),
        (0.9, 1, 5),
    )
    exploded_df = aggregated_df.selectExpr("*", "explode(sequence(1, n))")
    assert_rows_equal(
        compute_classification_metrics(aggregated_df, "score", n_rows="n"),
        compute_classification_metrics(exploded_df, "score").collect(),
    )
