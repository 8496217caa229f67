"""Tests for training features, synthetic labels and the feature catalog."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import coalesce, col, expr, lit

from finecast.errors import DataQualityError, MissingInputError
from finecast.model.catalog import LINE_FEATURES, FeatureCatalog, build_catalog_frame
from finecast.operators import features
from finecast.operators.labels import with_labels
from finecast.operators.product_quality import with_current_quality
from finecast.operators.shipments import with_compliance
from finecast.plans import frames, training_data
from finecast.sources.files import Location
from finecast.sources.workspace import Workspace
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    column,
    frame,
    select_from,
    table,
    write_source,
)

LINES_SCHEMA = "line_id bigint, retailer_id string, sku string, ship_date date"


def lines(*rows):
    lines_df = frame(LINES_SCHEMA, *rows).selectExpr(
        "*", "'S' AS shipment_id", "'O' AS order_id", "1D AS units_ordered"
    )
    return with_compliance(lines_df)


def charges(*days):
    return table(
        "retailer_chargebacks",
        *((day, "R1", "A", day, 100, "label_fine") for day in days),
    )


def test_training_features_match_hand_computed_values():
    lines_df = lines(
        (1, "R1", "A", "2024-01-15"),
        (2, "R1", "A", "2024-03-01"),
        (3, "R1", "B", "2024-04-01"),
        (4, "R2", "A", "2024-04-01"),
        (5, "R2", "C", "2024-07-01"),
    )
    history_df = table(
        "product_master_history",
        ("A", "2024-01-01", False, True, True, True, 3),
        ("A", "2024-04-01", True, True, True, True, 4),
        ("B", "2024-01-01", True, True, True, True, 4),
    )
    features_df = features.build_training_features(
        lines_df, charges("2024-02-01"), history_df
    ).rows
    assert_rows_equal(
        features_df.select(
            "line_id",
            "chargeback",
            "gtin14_missing",
            "data_quality_score",
            "sku_prior_chargeback_rate",
        ),
        [
            (1, 1, True, 3.0, 0.2),
            (2, 0, True, 3.0, 1.0),
            (3, 0, False, 4.0, 0.2),
            (4, 0, False, 4.0, 0.2),
            (5, 0, True, 3.5, 0.2),
        ],
    )


@pytest.mark.parametrize(
    "charged, label",
    [("2024-01-01", 0), ("2024-01-02", 1), ("2024-03-31", 1), ("2024-04-01", 0)],
)
def test_label_window_spans_one_to_ninety_days(charged, label):
    assert (
        with_labels(lines((1, "R1", "A", "2024-01-01")), charges(charged))
        .first()
        .chargeback
        == label
    )


def test_mean_imputation_can_be_fitted_on_subset():
    df = frame(
        "id int, x double", (1, 1.0), (2, 3.0), (3, 50.0), (4, None), (5, math.nan)
    )
    imputed_df = features.impute_with_means(df, ["x"], learn_from=col("id") < 3)
    assert column(imputed_df, "x", by="id") == {1: 1.0, 2: 3.0, 3: 50.0, 4: 2.0, 5: 2.0}


def test_all_null_feature_fails_job_without_saving_output(
    spark, tmp_path, output, workspace
):
    source = write_source(
        tmp_path / "source",
        generate_edge_case_tables() | {"product_master_history": []},
    )
    with pytest.raises(DataQualityError, match="data_quality_score"):
        training_data.training_features(spark, source, output)
    with pytest.raises(MissingInputError, match="training_features"):
        training_data.synthetic_step(workspace)


def test_absent_product_columns_are_flagged_as_missing():
    quality_df = with_current_quality(
        frame("sku string", ("A",)), frame("sku string, upc string", ("A", ""))
    )
    assert_rows_equal(quality_df, [("A", True, False, True, True, 1.0)])


def test_unseen_sku_retailer_pair_uses_default_rate():
    rates_df = frame(
        "sku string, retailer_id string, sku_prior_chargeback_rate double",
        ("A", "R1", 0.3),
    )
    orders_df = frame(LINES_SCHEMA, (1, "R1", "A", None), (2, "R2", "A", None))
    result_df = features.with_pair_rate(orders_df, rates_df, default_rate=0.07)
    assert column(result_df, "sku_prior_chargeback_rate", by="line_id") == {
        1: 0.3,
        2: 0.07,
    }


@pytest.fixture(scope="module")
def synthetic(spark, small_source):
    workspace = Workspace(spark)
    return (
        workspace,
        training_data.synthetic_training_labels(
            spark, small_source, workspace.root.uri
        ).collect(),
    )


def test_prior_rate_is_recomputed_from_synthetic_labels(synthetic):
    rows = (
        synthetic[0]
        .read(frames.SYNTHETIC_TRAINING)
        .orderBy("ship_date", "shipment_id", "line_id")
        .collect()
    )
    base_rate = fmean(row.chargeback for row in rows)
    labels_by_pair = defaultdict(list)
    expected = []
    for row in rows:
        prior_labels = labels_by_pair[row.sku, row.retailer_id]
        expected.append(None if row.sku is None else fmean(prior_labels or [base_rate]))
        prior_labels.append(row.chargeback)
    imputed_rate = fmean(rate for rate in expected if rate is not None)
    assert [row.sku_prior_chargeback_rate for row in rows] == pytest.approx(
        [imputed_rate if rate is None else rate for rate in expected]
    )


def test_synthetic_labels_preserve_other_columns_and_ignore_partitioning(synthetic):
    observed_df = synthetic[0].read(frames.TRAINING)
    synthetic_df = synthetic[0].read(frames.SYNTHETIC_TRAINING)
    changed_columns = ("chargeback", "sku_prior_chargeback_rate")
    assert (
        synthetic_df.drop(*changed_columns)
        .exceptAll(observed_df.drop(*changed_columns))
        .isEmpty()
    )
    assert_rows_equal(
        features.with_synthetic_labels(observed_df.repartition(3)),
        synthetic_df.collect(),
    )


def test_saved_training_data_has_one_indicator_per_retailer(synthetic):
    training_df = synthetic[0].read(frames.TRAINING)
    decoded_retailer = FeatureCatalog.discover(training_df).retailer_from_indicators()
    assert training_df.filter(
        decoded_retailer != coalesce("retailer_id", lit("UNKNOWN"))
    ).isEmpty()


def test_indicator_name_collisions_are_logged_and_disambiguated(caplog):
    retailer_ids = ["A-1", "A_1", "a 1", "id", None]
    retailers_df = frame(
        "retailer_id string", *((retailer_id,) for retailer_id in retailer_ids)
    )
    catalog = FeatureCatalog.discover(retailers_df)
    assert catalog.collisions() == {"retailer_a_1": ["A-1", "A_1", "a 1"]}
    assert "share the indicator name" in caplog.text
    decoded_df = catalog.with_indicators(retailers_df).select(
        "retailer_id", catalog.retailer_from_indicators()
    )
    assert_rows_equal(
        decoded_df,
        [(retailer_id, retailer_id or "UNKNOWN") for retailer_id in retailer_ids],
    )


def test_model_inputs_are_ordered_numeric_and_zero_filled():
    df = frame(
        "extra string, days_late int, retailer_id string, id int",
        ("x", 3, "B", 1),
        ("x", 0, "new", 2),
    )
    inputs_df = FeatureCatalog(["B", "A"]).model_inputs(df, "id")
    assert inputs_df.columns == ["id", *LINE_FEATURES, "retailer_A", "retailer_B"]
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in inputs_df.collect()
    ] == [
        {"id": 1, "days_late": 3.0, "retailer_B": 1.0},
        {"id": 2},
    ]


@pytest.mark.parametrize(
    "options, rates, filled_units",
    [
        ({}, [0.2, 0.0, 0.5, 1 / 3, 0.25], 3.0),
        ({"strict_dates": True}, [0.2, 0.2, 0.5, 0.5, 0.25], 3.0),
        ({"train_means": True}, [0.25, 0.0, 0.5, 1 / 3, 0.25], 1.0),
    ],
)
def test_data_leakage_options_apply_independently(options, rates, filled_units):
    ship_dates = ["2024-01-15", "2024-01-15", "2024-03-01", "2024-03-01", "2024-04-01"]
    units = expr("CASE line_id WHEN 3 THEN NULL WHEN 4 THEN 9D ELSE 1D END")
    lines_df = lines(
        *((n, "R1", "A", day) for n, day in enumerate(ship_dates))
    ).withColumn("units_ordered", units)
    result = features.build_training_features(
        lines_df, charges("2024-02-01"), table("product_master_history"), **options
    )
    rows = sorted(result.rows.collect())
    assert [row.sku_prior_chargeback_rate for row in rows] == pytest.approx(rates)
    assert rows[3].units_ordered == filled_units


def test_training_step_saves_catalog_and_cleans_up_scratch_tables(
    spark, small_source, output, monkeypatch
):
    temp_dirs = []
    original_create = Location.create_temporary_folder
    monkeypatch.setattr(
        Location,
        "create_temporary_folder",
        lambda folder: temp_dirs.append(folder) or original_create(folder),
    )
    training_data.training_features(spark, small_source, output)
    assert temp_dirs and not any(folder.exists() for folder in temp_dirs)
    catalog_df = Workspace(spark, output).read(frames.FEATURE_CATALOG)
    assert_rows_equal(
        catalog_df, select_from(small_source, "model_feature_catalog", "*")
    )


def test_catalog_limits_retailer_count_only_when_configured(spark):
    retailers_df = spark.range(5_001).selectExpr("concat('R-', id) AS retailer_id")
    catalog = FeatureCatalog.discover(retailers_df)
    assert len(catalog.indicators) == 5_001
    assert_rows_equal(
        build_catalog_frame(retailers_df), catalog.to_frame(spark).collect()
    )
    with pytest.raises(DataQualityError, match="5001 retailers"):
        FeatureCatalog.checked(catalog.retailer_ids, max_retailers=5_000)
