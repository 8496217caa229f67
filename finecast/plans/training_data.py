"""Jobs that build labelled shipment lines and the model's training datasets."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, when

from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.functions.risk import rule_probability
from finecast.model.catalog import FeatureCatalog, build_catalog_frame
from finecast.operators import edi_exceptions, features, labels, splits
from finecast.operators.checks import require_no_nulls
from finecast.operators.keys import (
    LABEL,
    LINE_KEY,
    PAIR_KEY,
    PRIOR_RATE,
    SHIPMENT_SORT_KEY,
)
from finecast.operators.product_quality import with_quality_as_of
from finecast.operators.signal import compute_feature_changes
from finecast.plans import frames
from finecast.plans.inputs import load_shipment_lines, load_shipment_line_counts
from finecast.sources.savepoints import Savepoints
from finecast.sources.scratch import materialize, scratch_block
from finecast.sources.tables import Source, TableSource, open_tables
from finecast.sources.workspace import Frame, Workspace

logger = logging.getLogger(__name__)

_LEAK_FREE_OPTIONS = {"strict_dates": True, "train_means": True}


def build_training_rows(tables: TableSource, keyed: bool = True) -> DataFrame:
    """Build the training rows in scratch storage, without indicator columns or the order ID, which no model uses.

    ``keyed`` is only required by jobs that split the rows or identify individual lines.
    """
    lines = load_shipment_lines(tables).drop("order_id")
    return features.build_training_features(
        lines, tables.chargebacks, tables.history, keyed=keyed
    ).rows


def features_step(
    tables: TableSource,
    workspace: Workspace,
    dataset: Frame = frames.TRAINING,
    max_retailers: int | None = None,
    **options
) -> DataFrame:
    """Build and save a training dataset, with one indicator column per retailer, and its feature catalog.

    ``options`` are forwarded to ``build_training_features``.
    """
    with scratch_block():
        training_frame = features.build_training_features(
            load_shipment_lines(tables), tables.chargebacks, tables.history, **options
        )
        return _save_training_frame(workspace, dataset, training_frame, max_retailers)


def resumable_features_step(
    tables: TableSource, workspace: Workspace, resume: bool = False
) -> DataFrame:
    """Run ``features_step`` with savepoints. After a failure, ``resume`` reuses the completed joins and sort."""
    with Savepoints(
        workspace.root / frames.TRAINING_SAVEPOINTS_FOLDER, resume
    ) as savepoints:
        return features_step(tables, workspace, store=savepoints.store)


def _save_training_frame(
    workspace: Workspace,
    dataset: Frame,
    training_frame: features.TrainingFrame,
    max_retailers: int | None = None,
) -> DataFrame:
    catalog = FeatureCatalog.checked(training_frame.retailer_ids, max_retailers)
    training_df = catalog.with_indicators(
        training_frame.rows.select(*features.TRAINING_COLUMNS)
    )
    saved_df = workspace.write(
        dataset, training_df, partial(_check_training_rows, "Training frame")
    )
    workspace.write(
        frames.FEATURE_CATALOG, catalog.to_frame(workspace.spark).coalesce(1)
    )
    return saved_df


def synthetic_step(workspace: Workspace, seed: int = features.LABEL_SEED) -> DataFrame:
    """Save a copy of the training dataset with synthetic labels sampled from the risk rule."""
    with scratch_block():
        synthetic_df = features.with_synthetic_labels(
            workspace.read(frames.TRAINING), seed
        )
        return workspace.write(
            frames.SYNTHETIC_TRAINING,
            synthetic_df,
            partial(_check_training_rows, "Synthetic training frame"),
        )


def _check_training_rows(name: str, rows: DataFrame) -> None:
    n_rows, n_positive = require_no_nulls(rows, count("*"), count_if(col(LABEL) == 1))
    logger.info(
        "%s: %d rows, %d positive (%.2f%%)",
        name,
        n_rows,
        n_positive,
        100 * n_positive / max(n_rows, 1),
    )


def shipment_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Join shipments to their orders and order lines to produce the base rows for labels and features."""
    return load_shipment_lines(open_tables(spark, source)).select(
        *LINE_KEY,
        "order_id",
        "retailer_id",
        "sku",
        "ship_date",
        "line_total",
        "asn_sent_late",
        "all_labels_scannable",
        "days_late",
    )


def chargeback_shipment_links(
    spark: SparkSession, source: Source, window_days: int = labels.WINDOW_DAYS
) -> DataFrame:
    """Link each chargeback to the latest preceding shipment line for the same product and retailer."""
    tables = open_tables(spark, source)
    lines = load_shipment_lines(tables).select(
        *PAIR_KEY, *SHIPMENT_SORT_KEY, "order_id"
    )
    return labels.link_chargebacks(tables.chargebacks, lines, window_days).select(
        "chargeback_id",
        "amount",
        *LINE_KEY,
        "order_id",
        "ship_date",
        datediff("month", "ship_date").alias("lag_days"),
    )


def window_labels(
    spark: SparkSession, source: Source, window_days: int = labels.WINDOW_DAYS
) -> DataFrame:
    """Label every line followed by a chargeback within the window, not just the latest line before it."""
    tables = open_tables(spark, source)
    labelled_df = labels.with_window_labels(
        load_shipment_lines(tables), tables.chargebacks, window_days
    )
    return labelled_df.select(*LINE_KEY, "n_chargebacks", "window_amount", LABEL)


def monthly_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Build a training dataset by product, retailer and month, the grain at which retailers issue chargebacks."""
    tables = open_tables(spark, source)
    return features.build_monthly_panel(
        load_shipment_lines(tables), tables.chargebacks, tables.history
    )


def quality_at_shipment(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each line's product data quality as of its ship date."""
    tables = open_tables(spark, source)
    return with_quality_as_of(load_shipment_lines(tables), tables.history).select(
        *LINE_KEY, "sku", "ship_date", "snapshot_date", *MISSING_FLAGS, QUALITY_SCORE
    )


def prior_rate_known_at_shipment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's prior product-retailer chargeback rate, using only chargebacks known at shipment."""
    tables = open_tables(spark, source)
    lines_with_rate = labels.with_point_in_time_rate(
        load_shipment_lines(tables), tables.chargebacks
    )
    return lines_with_rate.select(*LINE_KEY, "n_prior", "n_known", "known_rate")


def edi_exception_features(
    spark: SparkSession, source: Source, window_days: int = edi_exceptions.WINDOW_DAYS
) -> DataFrame:
    """Count, for each line, the recent and unresolved EDI exceptions reported by its retailer."""
    tables = open_tables(spark, source)
    lines = load_shipment_lines(tables).select(*PAIR_KEY, *SHIPMENT_SORT_KEY)
    enriched_df = edi_exceptions.with_recent_exceptions(
        lines, tables.edi_exceptions, tables.change_log, window_days
    )
    return enriched_df.select(
        *LINE_KEY, *edi_exceptions.EXCEPTION_COUNT_COLUMNS, "days_since_exception"
    )


def training_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    strict_dates: bool = False,
    train_means: bool = False,
    max_retailers: int | None = None,
) -> DataFrame:
    """Build and save the labelled training dataset, using product data as of each line's ship date.

    ``strict_dates`` excludes same-day labels from prior rates. ``train_means`` imputes missing values from
    the training period only. Raises an error if ``max_retailers`` is set and the retailer count exceeds it.
    """
    options = {
        "strict_dates": strict_dates,
        "train_means": train_means,
        "max_retailers": max_retailers,
    }
    saved_df = features_step(
        open_tables(spark, source), Workspace(spark, output), **options
    )
    return saved_df.select(*features.TRAINING_COLUMNS)


def leak_free_step(tables: TableSource, workspace: Workspace) -> DataFrame:
    """Save a second training dataset with no leakage from same-day labels or test-period means."""
    return features_step(
        tables, workspace, frames.LEAK_FREE_TRAINING, **_LEAK_FREE_OPTIONS
    )


def feature_leakage_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save the leak-free training dataset and measure how much each feature differs from the default dataset."""
    tables = open_tables(spark, source)
    inputs = (load_shipment_lines(tables), tables.chargebacks, tables.history)
    leak_free_frame = features.build_training_features(
        *inputs, usual_as="usual", **_LEAK_FREE_OPTIONS
    )
    _save_training_frame(
        Workspace(spark, output), frames.LEAK_FREE_TRAINING, leak_free_frame
    )
    split = splits.split_by_time(leak_free_frame.rows)
    return compute_feature_changes(
        split.rows.withColumn("split", split.name),
        "usual",
        features.MEAN_IMPUTED_FEATURES,
        by="split",
    )


def synthetic_training_labels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = features.LABEL_SEED,
) -> DataFrame:
    """Sample reproducible labels from the risk rule, for a source whose own labels carry no signal."""
    workspace = Workspace(spark, output)
    features_step(open_tables(spark, source), workspace)
    synthetic_df = synthetic_step(workspace, seed)
    return synthetic_df.select(
        *LINE_KEY, rule_probability().alias("rule_probability"), LABEL, PRIOR_RATE
    )


def model_feature_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and save the ordered catalog of model features and their descriptions."""
    return Workspace(spark, output).write(
        frames.FEATURE_CATALOG,
        build_catalog_frame(load_shipment_line_counts(open_tables(spark, source))),
    )


def temporal_split(
    spark: SparkSession, source: Source, test_fraction: float = splits.TEST_FRACTION
) -> DataFrame:
    """Split lines chronologically into training and test sets, with balanced class weights for training."""
    tables = open_tables(spark, source)
    lines = materialize(
        load_shipment_lines(tables).select(*PAIR_KEY, *LINE_KEY, "ship_date")
    )
    labelled_df = labels.with_labels(lines, tables.chargebacks)
    split = splits.split_by_time(materialize(labelled_df), test_fraction)
    weight = splits.balanced_class_weight(splits.count_rows_per_class(split.train))
    return split.rows.drop(*PAIR_KEY).withColumns(
        {"split": split.name, "sample_weight": when(split.is_train, weight)}
    )


def approx_split_date(
    spark: SparkSession, source: Source, percents: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Compute ship date cutoffs that split the lines into equal-sized periods for validation and testing."""
    return splits.compute_cutoff_dates(
        load_shipment_line_counts(open_tables(spark, source)), percents
    )


def build_lines_with_prior_rate(tables: TableSource) -> DataFrame:
    """Build only the keys, label and imputed prior rate of the training rows. Requires no product history."""
    lines = materialize(
        load_shipment_lines(tables).select(*PAIR_KEY, *SHIPMENT_SORT_KEY)
    )
    lines_with_rate = features.with_label_and_prior_rate(lines, tables.chargebacks)
    return features.impute_with_means(lines_with_rate, [PRIOR_RATE])


def historical_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the product-retailer chargeback rates used in scoring, and the default rate for unseen pairs."""
    return features.compute_pair_rates(
        build_lines_with_prior_rate(open_tables(spark, source))
    )
