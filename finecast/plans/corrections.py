"""Jobs that update stored tables with late-arriving or corrected records.

Each maintains its table in the output directory, initialized from a copy of the source. The source
is never modified, and reruns against the same directory are idempotent.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finecast.operators import losses, remittances
from finecast.operators.checks import require_unique
from finecast.operators.harmonize import harmonize_reasons, filter_known_archetypes
from finecast.operators.keys import LINE_KEY
from finecast.operators.labels import with_labels
from finecast.operators.product_quality import SNAPSHOT_KEY, upsert_snapshot
from finecast.plans import frames
from finecast.plans.inputs import load_shipment_lines
from finecast.sources.scratch import materialize
from finecast.sources.tables import Source, TableSource, open_tables
from finecast.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def _count_rows_by(df: DataFrame, group_column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(group_column).count().collect()))


def intake_step(tables: TableSource, workspace: Workspace) -> DataFrame:
    """Parse the remittance lines, writing the valid records and quarantining the rest."""
    parsed = materialize(
        remittances.parse_remittance_lines(tables.remittance_lines.distinct())
    )
    accepted = remittances.filter_accepted_records(parsed)
    rejected = remittances.filter_rejected_lines(parsed)
    workspace.write_all(
        {frames.ACCEPTED_REMITTANCES: accepted, frames.QUARANTINE: rejected}
    )
    logger.info("Remittance lines by status: %s", _count_rows_by(parsed, "status"))
    return parsed


def _load_chargeback_table(tables: TableSource, workspace: Workspace) -> DataFrame:
    return workspace.read_or_start(
        frames.CHARGEBACK_TABLE, remittances.as_chargeback_table(tables.chargebacks)
    )


def upsert_step(tables: TableSource, workspace: Workspace) -> DataFrame:
    """Ingest the remittance lines and upsert the valid records into the stored chargeback table."""
    existing = _load_chargeback_table(tables, workspace)
    updates = remittances.filter_accepted_records(intake_step(tables, workspace))
    merged = workspace.write(
        frames.CHARGEBACK_TABLE, remittances.upsert_chargebacks(existing, updates)
    )
    logger.info("Chargebacks by origin: %s", _count_rows_by(merged, "origin"))
    return merged


def remittance_intake(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the retailers' CSV penalty files, quarantining invalid lines without failing the job."""
    parsed = intake_step(open_tables(spark, source), Workspace(spark, output))
    return parsed.select("record_id", "status", *remittances.RECORD_FIELDS)


def chargeback_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected penalty records into the chargeback table, keeping the most recently sent version."""
    return upsert_step(open_tables(spark, source), Workspace(spark, output)).drop(
        *remittances.RECENCY_COLUMNS
    )


def roadmap_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update the stored monthly losses after corrections and return the totals that changed."""
    tables = open_tables(spark, source)
    workspace = Workspace(spark, output)

    def sum_by_month(chargebacks: DataFrame) -> DataFrame:
        return losses.monthly_losses(
            filter_known_archetypes(harmonize_reasons(chargebacks))
        )

    previous = workspace.read_or_start(
        frames.MONTHLY_LOSSES, sum_by_month(_load_chargeback_table(tables, workspace))
    )
    # Re-aggregating three columns is cheaper than detecting changed rows, and cannot drift.
    updated = workspace.write(
        frames.MONTHLY_LOSSES, sum_by_month(upsert_step(tables, workspace))
    )
    return losses.restated_losses(previous, updated)


def label_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the stored training labels after corrections and return the lines whose label changed."""
    tables = open_tables(spark, source)
    workspace = Workspace(spark, output)
    if not workspace.has(frames.LABELS):
        lines = materialize(
            load_shipment_lines(tables).select(
                *LINE_KEY, "retailer_id", "sku", "ship_date"
            )
        )
        labelled = with_labels(lines, _load_chargeback_table(tables, workspace))
        workspace.write(frames.LABELS, labelled, built_from=frames.CHARGEBACK_TABLE)

    labels = workspace.read(frames.LABELS)
    previous_chargebacks = workspace.read_origin(frames.LABELS.name)
    changes = materialize(
        remittances.find_label_changes(
            labels, previous_chargebacks, upsert_step(tables, workspace)
        )
    )
    refreshed = remittances.apply_label_changes(labels, changes)
    workspace.write(frames.LABELS, refreshed, built_from=frames.CHARGEBACK_TABLE)
    return changes


def history_snapshot_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Upsert current product data quality into the history as the ``snapshot_date`` snapshot (default: today)."""
    tables = open_tables(spark, source)
    workspace = Workspace(spark, output)
    existing = workspace.read_or_start(frames.PRODUCT_HISTORY, tables.history)
    return workspace.write(
        frames.PRODUCT_HISTORY,
        upsert_snapshot(existing, tables.products, snapshot_date or date.today()),
        check=lambda merged: require_unique(merged, SNAPSHOT_KEY, "The merged history"),
    )
