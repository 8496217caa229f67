"""Risk app views built on the rule-scored ledger.

For a published ledger, pass the result of ``read_ledger`` or ``read_payload`` to the same operators.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from finecast.operators import ledger, whatif
from finecast.plans.open_orders import build_rule_explained_lines, rule_scored_orders
from finecast.sources.tables import Source, open_tables


def _build_payload(spark: SparkSession, source: Source) -> DataFrame:
    return ledger.build_payload_records(
        build_rule_explained_lines(open_tables(spark, source))
    )


def _build_ledger(spark: SparkSession, source: Source) -> DataFrame:
    return ledger.build_ledger_records(
        build_rule_explained_lines(open_tables(spark, source))
    )


def ledger_filtered_view(
    spark: SparkSession,
    source: Source,
    retailer: str = "",
    tiers: Collection[str] = ("HIGH", "MEDIUM"),
) -> DataFrame:
    """Return a work queue of open lines filtered by retailer and risk tier, ranked by descending exposure.

    An empty ``retailer`` or ``tiers`` disables that filter.
    """
    return ledger.build_work_queue(
        _build_ledger(spark, source), retailer, tiers
    ).select(
        "line_id",
        "queue_position",
        "sku",
        "ship_date",
        "probability",
        "dollar_exposure",
        "risk_tier",
        "attribution_string",
    )


def ledger_summary_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute the app's summary cards for every combination of retailer and tier filters."""
    return ledger.build_summary_cards(
        ledger.build_ledger_records(rule_scored_orders(spark, source))
    )


def risk_tier_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize open lines and exposure by risk tier, formatted for display in the app."""
    return ledger.summarize_tiers(
        ledger.build_ledger_records(rule_scored_orders(spark, source))
    )


def ledger_entry_lookup(
    spark: SparkSession, source: Source, entry_key: str | None = None
) -> DataFrame:
    """Index the ledger by product, retailer and date, or fetch a single entry if ``entry_key`` is given."""
    records = _build_ledger(spark, source)
    return (
        ledger.build_entry_index(records)
        if entry_key is None
        else ledger.fetch_entry(records, entry_key)
    )


def whatif_scenarios(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the chargebacks prevented and dollars saved by every combination of the five upstream fixes."""
    return whatif.compute_scenario_totals(_build_payload(spark, source))


def whatif_line_savings(
    spark: SparkSession,
    source: Source,
    fixes: Collection[str] = ("gtin14_missing", "case_dims_missing"),
) -> DataFrame:
    """Estimate each open line's risk and savings after the given fixes."""
    return whatif.compute_line_savings(_build_payload(spark, source), fixes)
