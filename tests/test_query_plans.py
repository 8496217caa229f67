"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from finecast.cli import discover_jobs
from finecast.operators import ordering
from finecast.operators.features import with_label_and_prior_rate
from finecast.sources.scratch import materialize
from tests.support import frame, get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        "chargeback_shipment_links",
        "data_gap_episodes",
        "data_gap_lift",
        "join_match_rates",
        "ledger_summary_cards",
        "prior_rate_known_at_shipment",
        "quality_at_shipment",
        "stores_authorized_at_shipment",
        "window_labels",
    ],
)
def test_range_and_grid_jobs_avoid_cartesian_products_broadcasts_and_python_udfs(
    spark, small_source, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|Broadcast|Python",
        get_physical_plan(discover_jobs()[job](spark, small_source)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_source):
    plan = get_physical_plan(discover_jobs()["approx_split_date"](spark, small_source))
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "order_id:string",
        "order_id:string,ship_date:date",
    }
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(ship_date\)", plan)


def test_lines_and_labels_share_one_order_lines_scan(spark, small_source):
    result_df = discover_jobs()["masked_data_gaps"](spark, small_source)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [line_id") == 1


def test_label_and_prior_rate_share_one_sort(monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", capture_plan_and_materialize)
    key_schema = "sku string, retailer_id string"
    lines_df = frame(
        f"{key_schema}, ship_date date, shipment_id string, line_id bigint",
        ("A", "R", "2024-01-01", "S", 1),
    )
    with_label_and_prior_rate(
        lines_df, frame(f"{key_schema}, month date", ("A", "R", "2024-02-01"))
    )
    [plan] = plans
    assert plan.count("Window [") == 2 and plan.count("Sort [") == 1
