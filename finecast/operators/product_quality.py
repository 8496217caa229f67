"""Point-in-time and current product data quality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, lag, lit, sort_array, struct

from finecast.functions.basics import count_true
from finecast.functions.product_fields import (
    FIELDS,
    PRESENT_FLAGS,
    QUALITY_SCORE,
    field_is_present,
    missing_flags,
)
from finecast.functions.windows import in_order
from finecast.operators.joins import as_of_join, splittable_join
from finecast.operators.ordering import RangeSlicer

SNAPSHOT_KEY = ("sku", "snapshot_date")


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Drop duplicate snapshots. Rows with the same sku and date are assumed to be identical."""
    return history.select(*SNAPSHOT_KEY, *PRESENT_FLAGS, QUALITY_SCORE).distinct()


def filter_changed_snapshots(history: DataFrame) -> DataFrame:
    """Keep each sku's first snapshot and those that differ from the previous one. As-of quality is unaffected."""
    state = struct(*PRESENT_FLAGS, QUALITY_SCORE)
    return (
        history.dropna(subset=SNAPSHOT_KEY)
        .repartition("sku")
        .withColumn(
            "_unchanged",
            state.eqNullSafe(lag(state).over(in_order(["sku"], "snapshot_date"))),
        )
        .filter(~col("_unchanged"))
        .drop("_unchanged")
    )


def with_quality_as_of(
    df: DataFrame, history: DataFrame, date_col: str = "ship_date"
) -> DataFrame:
    """Add the missing flags, score and ``snapshot_date`` of the sku's latest snapshot as of ``date_col``.

    Current product data would hide every gap that has since been repaired. If no snapshot matches,
    all fields count as missing and the score is null.
    """
    joined = as_of_join(
        df,
        deduplicate_snapshots(history.repartition("sku")),
        ["sku"],
        date_col,
        "snapshot_date",
    )
    return joined.withColumns(missing_flags()).drop(*PRESENT_FLAGS)


def with_quality_within_slices(
    slicer: RangeSlicer, lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the flags and score of ``with_quality_as_of`` to lines already partitioned into slices by sku.

    The lines are not reshuffled. Each sku's changes are joined as one array, bounded in size by the date range.
    """
    enriched = slicer.look_up(lines, _aggregate_changes_per_sku(history)).withColumn(
        "_state", _state_on_ship_date()
    )
    return (
        enriched.select(*lines.columns, "_state.*")
        .withColumns(missing_flags())
        .drop(*PRESENT_FLAGS)
    )


def get_scores_on_ship_date(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``with_quality_as_of`` score for each line whose sku has history, shuffling only its sku and date."""
    changes = _aggregate_changes_per_sku(history).hint("shuffle_hash")
    enriched = splittable_join(lines.select("sku", "ship_date"), changes, ["sku"])
    return enriched.select(_state_on_ship_date()[QUALITY_SCORE].alias(QUALITY_SCORE))


def _aggregate_changes_per_sku(history: DataFrame) -> DataFrame:
    state = struct(*PRESENT_FLAGS, QUALITY_SCORE)
    return (
        filter_changed_snapshots(history)
        .groupBy("sku")
        .agg(
            sort_array(
                collect_list(struct("snapshot_date", state.alias("state"))), asc=False
            ).alias("_changes")
        )
    )


def _state_on_ship_date() -> Column:
    return get(
        F.filter(
            "_changes", lambda change: change["snapshot_date"] <= col("ship_date")
        ),
        0,
    )["state"]


def compute_field_presence(products: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the sku, any ``extra_cols`` and a presence flag per field for each product master row."""
    flags = (
        field_is_present(products, field).alias(f"{field}_present") for field in FIELDS
    )
    return products.select("sku", *extra_cols, *flags)


def with_current_quality(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current missing flags and score. All fields count as missing for a sku not in the product master."""
    return with_quality_from_presence(df, compute_field_presence(products))


def with_quality_from_presence(df: DataFrame, field_presence: DataFrame) -> DataFrame:
    """Add the columns of ``with_current_quality`` from a precomputed ``compute_field_presence`` result."""
    return (
        splittable_join(df, field_presence, ["sku"], "left")
        .withColumns(
            {**missing_flags(), QUALITY_SCORE: count_true(PRESENT_FLAGS).cast("double")}
        )
        .drop(*PRESENT_FLAGS)
    )


def upsert_snapshot(
    history: DataFrame, products: DataFrame, snapshot_date: date
) -> DataFrame:
    """Upsert the current product data into the history, keyed on sku and ``snapshot_date``."""
    incoming = compute_field_presence(products).withColumns(
        {"snapshot_date": lit(snapshot_date), QUALITY_SCORE: count_true(PRESENT_FLAGS)}
    )
    existing = deduplicate_snapshots(history)
    is_same_date = col("snapshot_date") == snapshot_date
    unmatched = existing.filter(is_same_date).join(incoming, "sku", "left_anti")
    return existing.filter(~is_same_date).unionByName(unmatched).unionByName(incoming)
