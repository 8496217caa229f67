"""Tests for the ledger, its views, what-if projections, fix planning and publishing."""

import json
from collections import defaultdict
from decimal import Decimal
from math import prod
from pathlib import Path

import pytest

from finecast.errors import ConfigurationError
from finecast.operators import ledger, whatif
from finecast.plans import open_orders
from tests.support import assert_rows_equal, column, frame, select_from, table

SCORED_LINES_SCHEMA = (
    "line_id bigint, order_id string, retailer_id string, sku string, order_date date, order_value decimal(18,2), "
    "chargeback_probability double, dollar_exposure double, risk_tier string, attribution string, "
    "shap_gtin14_missing double, shap_asn_sent_late double"
)


@pytest.fixture
def explained():
    return frame(
        SCORED_LINES_SCHEMA,
        (1, "O1", None, None, None, None, 0.2, None, "LOW", None, -0.05, 0.02),
        (
            2,
            "O1",
            "R",
            "A",
            "2027-02-01",
            500,
            0.55555,
            275.005,
            "HIGH",
            "x → y",
            0.1,
            -0.0100004,
        ),
        (3, "O2", "R", "A", "2027-02-01", 1000, 0.75, 750.0, "HIGH", "z", 0.42, 0.05),
    )


def read_published_lines(workspace, output):
    part_files = sorted(Path(workspace.require(output.name).uri).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def publish_text(workspace, output, text):
    with workspace.new_version(output.name) as version_dir:
        (version_dir / "part-0.json").create_text(text)


def test_ledger_uses_line_ship_date_when_present(explained):
    lines_df = explained.selectExpr(
        "*", "if(line_id = 2, date'2027-03-04', NULL) AS ship_date"
    )
    records_df = ledger.build_ledger_records(lines_df)
    assert column(records_df, "ship_date", by="line_id") == {
        1: None,
        2: "2027-03-04",
        3: "2027-02-01",
    }


def test_work_queue_tier_filter_is_optional_and_validated(explained):
    records_df = ledger.build_ledger_records(explained)
    assert column(
        ledger.build_work_queue(records_df), "queue_position", by="line_id"
    ) == {3: 1, 2: 2, 1: 3}
    assert column(
        ledger.build_work_queue(records_df, tiers=["LOW"]),
        "queue_position",
        by="line_id",
    ) == {1: 1}
    with pytest.raises(ConfigurationError):
        ledger.build_work_queue(records_df, tiers=["high"])


def test_fetch_entry_matches_exact_key(explained):
    records_df = ledger.build_ledger_records(explained)
    assert_rows_equal(
        ledger.fetch_entry(records_df, "A__R__2027-02-01"),
        [("A__R__2027-02-01", 2, 3, 750, "HIGH", "z")],
    )
    assert ledger.fetch_entry(records_df, "a__R__2027-02-01").isEmpty()


def test_fix_removes_only_positive_contributions(explained):
    savings_df = whatif.compute_line_savings(
        ledger.build_payload_records(explained), ["gtin14_missing", "no_such_feature"]
    )
    assert_rows_equal(
        savings_df.filter("line_id != 2").select(
            "line_id", "plain_probability", "plain_savings"
        ),
        [(1, 0.2, None), (3, 0.33, 420.0)],
    )


def brute_force_greedy_plan(source, budget):
    factors = {
        "gtin14": Decimal(4),
        "upc": Decimal("2.5"),
        "case_dims": Decimal(2),
        "case_weight": Decimal("1.8"),
    }
    value_by_sku = defaultdict(Decimal)
    missing_fields_by_sku = {}
    for sku, order_value, missing_flags in select_from(
        source, "open_lines", "sku, order_value, gaps"
    ):
        value_by_sku[sku] += max(order_value or 0, 0)
        missing_fields_by_sku[sku] = {
            field for field, is_missing in zip(factors, missing_flags) if is_missing
        }

    def compute_exposure(sku, fields):
        risk = (
            Decimal("0.014")
            * prod(factors[field] for field in fields)
            * [1, Decimal("1.4"), 2, 3, 3][len(fields)]
        )
        return value_by_sku[sku] * min(risk, Decimal("0.85"))

    for step in range(1, budget + 1):
        candidates = [
            (
                compute_exposure(sku, fields - {field}) - compute_exposure(sku, fields),
                sku,
                field,
            )
            for sku, fields in missing_fields_by_sku.items()
            for field in fields
            if sku is not None
        ]
        exposure_delta, sku, field = min(candidates, default=(0, None, None))
        if exposure_delta == 0:
            return
        missing_fields_by_sku[sku].remove(field)
        yield step, sku, field, -exposure_delta, sum(
            compute_exposure(*item) for item in missing_fields_by_sku.items()
        )


@pytest.mark.parametrize(
    "tables, budget", [("small_source", 25), ("awkward_source", 1_000)]
)
def test_greedy_fix_plan_matches_brute_force_at_each_step(
    spark, request, tables, budget
):
    source = request.getfixturevalue(tables)
    assert_rows_equal(
        open_orders.greedy_fix_plan(spark, source, budget),
        brute_force_greedy_plan(source, budget),
    )
