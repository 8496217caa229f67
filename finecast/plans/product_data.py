"""Jobs that analyze product data quality over time and the cost of data gaps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finecast.operators import data_gaps, product_history
from finecast.operators.checks import report_check_result
from finecast.operators.distribution import count_stores_on_ship_dates
from finecast.operators.harmonize import harmonize_reasons
from finecast.operators.product_quality import with_quality_as_of
from finecast.plans.inputs import load_shipment_lines, load_observed_lines
from finecast.sources.scratch import materialize
from finecast.sources.tables import Source, open_tables


def history_audit(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check that each product's snapshots are unique, consistent, and cover its first shipment.

    If ``strict``, any failed check raises an error.
    """
    tables = open_tables(spark, source)
    audit = materialize(
        product_history.audit_history(tables.history, load_shipment_lines(tables))
    )
    n_failed = audit.filter("NOT passed").count()
    report_check_result(
        "History audit", n_failed == 0, f"{n_failed} products have findings", strict
    )
    return audit


def data_gap_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Report the start and end of each product data gap and the shipments in that interval."""
    tables = open_tables(spark, source)
    return product_history.find_gap_episodes(
        tables.history, load_shipment_lines(tables)
    )


def masked_data_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the historical data gaps and related chargebacks that a join to current product data would hide."""
    tables = open_tables(spark, source)
    return data_gaps.compare_shipped_and_current_gaps(
        load_observed_lines(tables), tables.products
    )


def data_gap_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lift in chargeback rate and dollars for each data gap and chargeback type."""
    tables = open_tables(spark, source)
    return data_gaps.compute_gap_lift(
        load_shipment_lines(tables),
        harmonize_reasons(tables.chargebacks),
        tables.history,
    )


def approx_distinct_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of products and orders shipped with a data gap, by retailer and month."""
    tables = open_tables(spark, source)
    return data_gaps.estimate_gap_reach(
        with_quality_as_of(load_shipment_lines(tables), tables.history)
    )


def stores_authorized_at_shipment(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stores authorized to sell a product on each ship date; zero means it was not set up."""
    tables = open_tables(spark, source)
    return count_stores_on_ship_dates(
        load_shipment_lines(tables), tables.distribution_log
    )


def history_reconstruction_from_logs(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Infer data quality for months up to ``as_of`` in which a product was in distribution but has no snapshot."""
    tables = open_tables(spark, source)
    return product_history.infer_missing_months(
        tables.history, tables.products, tables.distribution_log, as_of
    )
