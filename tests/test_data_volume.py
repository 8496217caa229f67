"""Tests that shipment line jobs minimize shuffles and materialization while matching unoptimized results."""

import random
import re
from contextlib import redirect_stdout
from datetime import date, timedelta
from io import StringIO

import pytest
from pyspark.sql.functions import expr

from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.operators import features, joins, labels, shipments, splits
from finecast.operators.keys import PRIOR_RATE
from finecast.operators.product_quality import (
    filter_changed_snapshots,
    with_quality_as_of,
)
from finecast.operators.shipments import with_compliance
from finecast.plans import diagnostics, training_data
from finecast.sources import scratch
from tests.support import assert_rows_equal, frame, get_physical_plan, table

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(0, 900, 7)]
SKUS = ["hot"] * 30 + [None, *"abcdefghijklmnopqrstuvwxyz"]
RETAILERS = ["R1", "R1", "R2", None]


@pytest.fixture(scope="module")
def lines():
    choice = random.Random(1).choice
    rows = (
        (
            n,
            choice(SKUS),
            choice(RETAILERS),
            choice([DAYS[40], choice(DAYS)]),
            choice("xy"),
            "O",
            1.0,
        )
        for n in range(3_000)
    )
    schema = "line_id bigint, sku string, retailer_id string, ship_date date, shipment_id string, order_id string"
    return with_compliance(frame(f"{schema}, units_ordered double", *rows))


@pytest.fixture(scope="module")
def chargebacks():
    choice = random.Random(2).choice
    rows = (
        (
            str(n),
            choice(RETAILERS),
            choice(SKUS),
            choice(DAYS),
            choice([None, n]),
            "damaged",
        )
        for n in range(400)
    )
    return table("retailer_chargebacks", *rows)


@pytest.fixture(scope="module")
def history():
    choice = random.Random(3).choice
    rows = [
        (sku, day, choice([True, None]), True, False, True, 3)
        for sku in ["hot", *"abcdef"]
        for day in DAYS[9::9]
    ]
    return table("product_master_history", *rows, *rows[:5])


@pytest.fixture
def stored_plans(monkeypatch):
    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: plans.append(get_physical_plan(df))
        or original_store(df, target),
    )
    return plans


def test_leakage_audit_materializes_lines_once(spark, awkward_source, stored_plans):
    audit_df = training_data.feature_leakage_audit(spark, awkward_source)
    assert sum("delivery_date" in plan for plan in stored_plans) == 1
    assert get_physical_plan(audit_df).count("FileScan") == 1


def test_strict_rates_and_product_flags_are_exact_when_skewed_date_spans_partitions(
    lines, chargebacks, history
):
    features_df = features.build_training_features(
        lines, chargebacks, history, strict_dates=True
    ).rows
    columns = ("line_id", *MISSING_FLAGS)
    assert_rows_equal(
        features_df.select(*columns),
        with_quality_as_of(lines, history).select(*columns).collect(),
    )
    window = "PARTITION BY sku, retailer_id ORDER BY ship_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    rates = (
        features_df.withColumn("plain", expr(f"avg(chargeback) OVER ({window})"))
        .dropna()
        .collect()
    )
    assert len(rates) > 1_000 and [row[PRIOR_RATE] for row in rates] == pytest.approx(
        [row.plain for row in rates]
    )


def test_splittable_join_does_not_shuffle_hash_column(lines, history):
    assert not re.search(
        r"xxhash64\(.*\) AS ",
        get_physical_plan(joins.splittable_join(lines, history, ["sku"])),
    )


def test_labels_match_linked_charges_without_join(lines, chargebacks):
    lines_with_duplicates = lines.union(lines.filter("line_id % 3 = 0"))
    labelled_df = labels.with_labels(lines_with_duplicates, chargebacks)
    linked_df = labels.with_linked_charges(lines_with_duplicates, chargebacks)
    assert "Join" not in get_physical_plan(labelled_df)
    assert_rows_equal(labelled_df, linked_df.select(*labelled_df.columns).collect())


@pytest.mark.parametrize("n_words, most", [(1, 3_000), (joins._BITMAP_WORDS, 31)])
def test_bloom_filter_split_preserves_rows_and_matches_at_any_saturation(
    lines, monkeypatch, n_words, most
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", n_words)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        lines, lines.filter("line_id % 100 = 0"), ["shipment_id", "line_id"]
    )
    assert_rows_equal(candidates_df.union(unmatched_df), lines.collect())
    assert (
        unmatched_df.filter("line_id % 100 = 0").isEmpty()
        and candidates_df.count() <= most
    )


def test_observed_lines_match_linked_charges_with_single_join(
    lines, chargebacks, history
):
    lines_with_duplicates = lines.union(lines.filter("line_id % 3 = 0"))
    observed_df = features.build_observed_lines(
        lines_with_duplicates, chargebacks, history
    )
    expected_df = with_quality_as_of(
        labels.with_linked_charges(lines_with_duplicates, chargebacks), history
    )
    assert get_physical_plan(observed_df).count("Join") == 1
    assert_rows_equal(observed_df, expected_df.select(*observed_df.columns).collect())


def test_relabelling_does_not_materialize_old_rate_or_unpacked_flags(
    lines, chargebacks, history, monkeypatch
):
    extra_flags = {
        f"extra_{n}": expr(f"boolean(nullif(pmod(hash(line_id, {n}), 3), 2))")
        for n in range(30)
    }
    training_df = features.build_training_features(
        lines, chargebacks, history
    ).rows.withColumns(extra_flags)
    stored_dtypes, original_store = {}, scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: stored_dtypes.update(df.dtypes)
        or original_store(df, target),
    )
    relabelled_df = features.with_synthetic_labels(training_df)
    assert PRIOR_RATE not in stored_dtypes and "boolean" not in stored_dtypes.values()
    assert relabelled_df.dtypes == training_df.dtypes
    assert_rows_equal(
        relabelled_df.drop("chargeback", PRIOR_RATE),
        training_df.drop("chargeback", PRIOR_RATE).collect(),
    )


def test_lines_are_filtered_to_open_orders_before_join(monkeypatch):
    orders_df = table(
        "retailer_orders", *((str(n), "R", None, None) for n in range(100))
    )
    order_lines_df = table(
        "retailer_order_lines",
        *((n, str(n // 3) if n else None, "A", 1.0, 1) for n in range(330)),
    )
    shipped_df = frame("order_id string", (None,), *((str(n),) for n in range(98)))
    left_row_counts = []
    original_join = joins.splittable_join
    monkeypatch.setattr(
        shipments,
        "splittable_join",
        lambda left, *args: left_row_counts.append(left.count())
        or original_join(left, *args),
    )
    open_lines_df = shipments.get_open_order_lines(
        orders_df, order_lines_df, shipped_df
    )
    assert_rows_equal(open_lines_df.select("line_id"), [(n,) for n in range(294, 300)])
    assert left_row_counts == [6]


def test_as_of_join_on_changed_snapshots_matches_full_history(lines, history):
    changes_df = filter_changed_snapshots(history)
    actual_df, expected_df = (
        with_quality_as_of(lines, snapshots_df).drop("snapshot_date")
        for snapshots_df in (changes_df, history)
    )
    assert_rows_equal(actual_df, expected_df.collect())
    assert changes_df.count() < 0.7 * history.count()


@pytest.mark.parametrize(
    "job", [diagnostics.feature_label_correlations, diagnostics.approx_feature_auc]
)
def test_feature_screening_prunes_order_id_before_materializing(
    spark, awkward_source, monkeypatch, job
):
    stored_columns = set()
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: stored_columns.update(df.columns)
        or original_store(df, target),
    )
    assert job(spark, awkward_source).count() == 13
    assert "line_id" in stored_columns and "order_id" not in stored_columns


def get_shuffled_columns(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", buffer.getvalue())
    return [" ".join(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_training_lines_are_shuffled_with_packed_flags_and_adjacent_numeric_columns(
    spark, awkward_source, monkeypatch
):
    shuffled_columns = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: shuffled_columns.extend(get_shuffled_columns(df))
        or original_store(df, target),
    )
    assert training_data.training_features(spark, awkward_source).columns == list(
        features.TRAINING_COLUMNS
    )
    order_shuffle, product_shuffle = (
        columns for columns in shuffled_columns if "line_id" in columns
    )
    assert order_shuffle.endswith("units_ordered line_id")
    assert (
        "sku retailer_id units_ordered" in product_shuffle
        and "asn_sent" not in product_shuffle
    )


def test_features_built_for_test_split_match_full_dataset_features(
    lines, chargebacks, history
):
    split = splits.split_by_time(
        scratch.materialize(lines.union(lines.filter("line_id % 3 = 0")))
    )
    history = history.withColumn(
        QUALITY_SCORE, expr("nullif(month(snapshot_date) % 5, 2)")
    )
    actual_df = features.build_test_features(split, chargebacks, history)
    all_features_df = features.impute_with_means(
        with_quality_as_of(split.rows, history), [QUALITY_SCORE]
    )
    expected_df = labels.with_linked_charges(all_features_df, chargebacks).filter(
        ~split.is_train
    )
    assert_rows_equal(actual_df, expected_df.select(*actual_df.columns).collect())


def test_rule_score_metrics_do_not_materialize_product_columns_per_line(
    spark, awkward_source, monkeypatch
):
    stored_columns = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: stored_columns.append(df.columns)
        or original_store(df, target),
    )
    assert diagnostics.rule_score_metrics(spark, awkward_source).first().n_test > 0
    [line_columns] = (columns for columns in stored_columns if "line_id" in columns)
    assert not {QUALITY_SCORE, *MISSING_FLAGS} & set(line_columns)


@pytest.mark.parametrize(
    "job", [diagnostics.feature_label_correlations, diagnostics.approx_feature_auc]
)
def test_feature_screening_materializes_sorted_lines_without_ids(
    spark, awkward_source, monkeypatch, job
):
    stored_columns = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: stored_columns.append(df.columns)
        or original_store(df, target),
    )
    assert len(job(spark, awkward_source).collect()) == 13
    [labelled_columns] = (
        columns for columns in stored_columns if "chargeback" in columns
    )
    assert not {"shipment_id", "line_id"} & set(labelled_columns)
