"""Jobs that measure predictive signal and evaluate the fixed risk rule without training a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.functions.risk import RULE_FEATURES
from finecast.model import metrics
from finecast.model.catalog import LINE_FEATURES
from finecast.operators import signal
from finecast.operators.features import (
    MEAN_IMPUTED_FEATURES,
    build_test_features,
    impute_with_means,
)
from finecast.operators.join_health import compute_label_coverage
from finecast.operators.keys import LABEL, PAIR_KEY, SHIPMENT_SORT_KEY
from finecast.operators.labels import with_labels, with_linked_charges
from finecast.operators.product_quality import (
    filter_changed_snapshots,
    with_quality_as_of,
)
from finecast.operators.shipments import get_shipped_order_lines
from finecast.operators.splits import TrainTestSplit, split_by_time
from finecast.plans.inputs import load_shipment_lines, load_observed_lines
from finecast.plans.training_data import build_training_rows
from finecast.sources.scratch import materialize
from finecast.sources.tables import Source, TableSource, open_tables

DRIFT_MEASURES = (
    *MISSING_FLAGS,
    QUALITY_SCORE,
    "asn_sent_late",
    "days_late",
    "all_labels_scannable",
    LABEL,
)


def build_unlabelled_split(tables: TableSource) -> TrainTestSplit:
    """Materialize shipment lines with their compliance and product data quality features, and split by time.

    Prior rates and labels are omitted so that each job only incurs the cost of labelling the rows it uses.
    """
    enriched = with_quality_as_of(
        load_shipment_lines(tables), filter_changed_snapshots(tables.history)
    )
    lines = materialize(
        enriched.select(
            *PAIR_KEY, *SHIPMENT_SORT_KEY, *RULE_FEATURES, "all_labels_scannable"
        )
    )
    return split_by_time(impute_with_means(lines, [QUALITY_SCORE]))


def evaluate_rule(tables: TableSource) -> DataFrame:
    """Return a single row with the risk rule's test metrics and the train and test set sizes."""
    split = split_by_time(
        materialize(
            load_shipment_lines(tables).select(
                *PAIR_KEY, *SHIPMENT_SORT_KEY, "asn_sent_late", "days_late"
            )
        )
    )
    return split.with_sizes(
        metrics.compute_rule_metrics(
            build_test_features(split, tables.chargebacks, tables.history)
        )
    )


def rule_score_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the fixed risk rule on held-out shipments to set the baseline a model must meet."""
    return evaluate_rule(open_tables(spark, source))


def threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Report the held-out lines flagged and chargeback dollars captured at each alert threshold."""
    tables = open_tables(spark, source)
    return signal.sweep_rule_thresholds(
        with_linked_charges(build_unlabelled_split(tables).test, tables.chargebacks)
    )


def base_rate_calibration(
    spark: SparkSession,
    source: Source,
    targets_per_mille: Sequence[int] = (15, 70, 100),
) -> DataFrame:
    """Calibrate the risk rule's base rate to each target prevalence of positive synthetic labels."""
    tables = open_tables(spark, source)
    return signal.calibrate_base_rate(
        with_quality_as_of(load_shipment_lines(tables), tables.history),
        targets_per_mille,
    )


def label_statistics(
    spark: SparkSession, source: Source, windows: Sequence[int] = (30, 60, 90, 120)
) -> DataFrame:
    """Compute the match rate and positive label rate for each window length."""
    tables = open_tables(spark, source)
    return compute_label_coverage(
        load_shipment_lines(tables), tables.chargebacks, windows
    )


def feature_label_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate each feature with the observed label to assess whether a model is worth training."""
    return signal.compute_label_correlations(
        build_training_rows(open_tables(spark, source), keyed=False), LINE_FEATURES
    )


def approx_feature_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each feature's univariate AUC against the chargeback label."""
    training_rows = build_training_rows(open_tables(spark, source), keyed=False)
    return metrics.estimate_single_feature_aucs(
        training_rows, LINE_FEATURES, continuous=[*MEAN_IMPUTED_FEATURES, "days_late"]
    )


def label_rate_by_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the chargeback rate across the values of each feature."""
    return signal.compute_label_rates(load_observed_lines(open_tables(spark, source)))


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Track monthly feature and label drift to detect predictors that weaken before the test period."""
    tables = open_tables(spark, source)
    split = build_unlabelled_split(tables)
    labelled = with_labels(split.rows, tables.chargebacks)
    return signal.compute_monthly_drift(
        labelled.withColumn("split", split.name), DRIFT_MEASURES
    )


def pair_chargeback_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute chargebacks per line and penalties as a share of sales for each product-retailer pair."""
    tables = open_tables(spark, source)
    shipped_lines = get_shipped_order_lines(
        tables.shipments, tables.orders, tables.order_lines
    )
    return signal.compute_pair_loss_rates(shipped_lines, tables.chargebacks)
