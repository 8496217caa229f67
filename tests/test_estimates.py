"""Tests for estimation, inference and forecasting jobs against exact values or holdout data."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc, when

from finecast.errors import ConfigurationError
from finecast.functions.product_fields import MISSING_FLAGS, missing_flags
from finecast.operators.forecast import forecast_next_quarter, forecast_quarter_total
from finecast.operators.periods import resolve_last_month
from finecast.operators.product_history import infer_missing_months
from finecast.operators.product_quality import with_current_quality, with_quality_as_of
from finecast.plans import diagnostics, product_data
from finecast.plans.inputs import load_shipment_lines
from finecast.sources.tables import open_tables
from tests.support import assert_rows_equal, column, frame, select_from, table

PARAMETRIZE_SOURCES = pytest.mark.parametrize(
    "tables", ["small_source", "awkward_source"]
)


@pytest.fixture
def source(request, tables):
    return request.getfixturevalue(tables)


@pytest.mark.parametrize("tables", ["medium_source", "awkward_source"])
def test_approx_distinct_counts_are_within_five_percent(spark, source):
    groups = defaultdict(list)
    columns = "coalesce(retailer_id, 'unknown'), date_trunc('month', ship_date)::DATE, sku, order_id"
    for retailer, month, *line in select_from(
        source, "charged_lines", columns, "list_bool_or(gaps)"
    ):
        for group_key in ((retailer, month), (retailer, None), (None, None)):
            groups[group_key].append(line)
    results = product_data.approx_distinct_reach(spark, source).collect()
    assert len(results) == len(groups)
    for retailer, month, n_lines, *estimates in results:
        lines = groups[retailer, month]
        assert n_lines == len(lines)
        assert estimates == pytest.approx(
            [len(set(values) - {None}) for values in zip(*lines)], rel=0.05
        )


def test_rejects_prevalence_above_cap(spark, empty_source):
    with pytest.raises(ConfigurationError, match="capped"):
        diagnostics.base_rate_calibration(spark, empty_source, [900])


def test_resolve_last_month_keeps_sparse_month_and_ignores_outlier_year(caplog):
    dates_df = frame(
        "day date",
        *[("2024-01-31",), ("2024-02-10",), (None,)] * 100,
        ("2024-03-09",),
        ("2204-02-01",),
    )
    assert resolve_last_month(dates_df, "day", "rows") == date(2024, 3, 1)
    assert "1 rows are dated after the month of 2024-03-01" in caplog.text
    assert resolve_last_month(dates_df, "day", "rows", as_of=date(2024, 1, 15)) == date(
        2024, 1, 1
    )
    assert "102 rows are dated after" in caplog.text
    assert resolve_last_month(dates_df.limit(0), "day", "rows") is None


def test_infers_missing_months_from_each_evidence_type():
    incomplete = (False, True, True, True, 3)
    complete = (True, True, True, True, 4)
    history_df = table(
        "product_master_history",
        ("A", "2024-02-15", *incomplete),
        ("A", "2024-04-01", *incomplete),
        ("A", "2024-07-01", *complete),
    )
    products_df = table(
        "product_master",
        ("A", None, None, "1", 1, 1.0, 1.0, 1.0, 1.0, 1.0, "2024-08-05T12:00:00"),
    )
    products_df = products_df.union(
        products_df.withColumns(
            {"sku": lit("B"), "last_updated": lit(date(2025, 1, 1))}
        )
    )
    distribution_log_df = table(
        "distribution_log",
        ("A", "S1", "2024-01-20", "2024-10-01"),
        ("A", "S2", "2024-04-10", "2024-05-01"),
        ("never seen", "S1", "2024-01-01", None),
    )
    assert_rows_equal(
        infer_missing_months(history_df, products_df, distribution_log_df).select(
            "snapshot_date", "gtin14_missing", "evidence"
        ),
        [
            ("2024-01-01", True, "carried_back"),
            ("2024-03-01", True, "both_sides"),
            ("2024-05-01", False, "after_store_setup"),
            ("2024-06-01", False, "after_store_setup"),
            ("2024-08-01", False, "before_last_edit"),
            ("2024-09-01", True, "carried_forward"),
        ],
    )


def test_inference_beats_current_data_baseline_on_holdout_snapshots(
    spark, medium_source
):
    tables = open_tables(spark, medium_source)
    is_holdout = F.quarter("snapshot_date") == 2
    state = struct(*MISSING_FLAGS).alias("state")
    key = struct("sku", "snapshot_date").alias("key")
    expected = column(
        tables.history.filter(is_holdout)
        .withColumns(missing_flags())
        .select(key, state),
        "state",
        "key",
    )
    inferred_df = infer_missing_months(
        tables.history.filter(~is_holdout), tables.products, tables.distribution_log
    )
    baseline_df = with_current_quality(
        inferred_df.select("sku", "snapshot_date"), tables.products
    )

    def get_match_flags(df):
        return [
            expected[row_key] == predicted
            for row_key, predicted in df.select(key, state).collect()
            if row_key in expected
        ]

    assert len(get_match_flags(inferred_df)) > 0.85 * len(expected)
    assert fmean(get_match_flags(inferred_df)) > max(
        0.9, fmean(get_match_flags(baseline_df)) + 0.1
    )


def test_quarter_total_follows_seasonality_and_trend():
    # The next quarter gets half of each year's 180 chargebacks, and a quarter of those in the one-year uniform prior.
    seasonal_year = [(10, 20.0)] * 9 + [(30, 60.0)] * 3
    assert forecast_quarter_total(seasonal_year * 3) == pytest.approx(
        180 * 2 * (3 * 0.5 + 0.25) / 4
    )
    doubling_series = [(2**month, 2.0**month) for month in reversed(range(24))]
    assert forecast_quarter_total(doubling_series) == pytest.approx(
        2**24 + 2**25 + 2**26
    )
    assert [
        forecast_quarter_total(months)
        for months in ([(1, 10.0), (3, 20.0)], [(1, -5.0)] * 30, [])
    ] == [45, 0, 0]


@pytest.mark.parametrize(
    "quarter", [date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1)], ids=str
)
def test_forecast_beats_naive_baseline_and_meets_interval_coverage(
    spark, medium_source, quarter
):
    tables = open_tables(spark, medium_source)
    last_month = (quarter - timedelta(1)).replace(day=1)
    snapshot_df = with_quality_as_of(
        tables.products.select("sku", lit(last_month).alias("day")),
        tables.history,
        "day",
    )
    field_by_column = {
        "gtin14": "gtin14",
        "upc": "upc",
        "case_weight_lbs": "case_weight",
    }
    field_by_column |= dict.fromkeys(
        ("case_length_in", "case_width_in", "case_height_in"), "case_dims"
    )
    forecast_df = forecast_next_quarter(
        load_shipment_lines(tables).filter(col("ship_date") < last_month),
        tables.chargebacks.filter(col("month") < quarter),
        tables.history.filter(col("snapshot_date") <= last_month),
        snapshot_df.withColumns(
            {
                name: when(~col(f"{field}_missing"), 1.0)
                for name, field in field_by_column.items()
            }
        ),
        last_month,
    )
    chargebacks_df = tables.chargebacks.filter(trunc("month", "quarter") == quarter)
    actuals_df = chargebacks_df.groupBy("sku", "retailer_id").agg(
        F.sum("amount").alias("actual")
    )
    rows = (
        forecast_df.join(actuals_df, ["sku", "retailer_id"], "left")
        .fillna(0, "actual")
        .collect()
    )

    def compute_mse(column_name):
        return fmean((row[column_name] - row.actual) ** 2 for row in rows)

    assert {row.period_start for row in rows} == {quarter}
    assert compute_mse("forecast_amount") < compute_mse("last_quarter_amount")
    assert fmean(row.forecast_amount for row in rows) == pytest.approx(
        fmean(row.actual for row in rows), rel=0.2
    )
    assert fmean(row.low_amount <= row.actual <= row.high_amount for row in rows) >= 0.8
    large_forecasts = [row for row in rows if row.forecast_amount > 50]
    assert (
        0.75
        <= fmean(
            row.low_amount <= row.actual <= row.high_amount for row in large_forecasts
        )
        <= 0.9
    )
