"""Measure the cost and extent of missing product data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from finecast.functions.basics import (
    any_of,
    sum_dollars,
    month_start,
    safe_divide,
    sum_or_zero,
)
from finecast.functions.product_fields import FIELDS, MISSING_FLAGS, missing_field_list
from finecast.functions.root_causes import ARCHETYPE, CHARGEBACK_ARCHETYPES
from finecast.operators.keys import LINE_KEY, PAIR_KEY, SHIPMENT_SORT_KEY
from finecast.operators.labels import link_charge_days, link_chargebacks
from finecast.operators.product_quality import with_current_quality, with_quality_as_of
from finecast.sources.literals import with_null_row

_SETUP_GAP_ARCHETYPE = "item_setup_gap"
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def attribute_setup_gaps(
    harmonized: DataFrame, lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Reclassify a chargeback as an item setup gap if its linked line shipped with a missing product field.

    Reason codes do not identify this root cause. The original archetype is kept in ``coded_archetype``.
    ``missing_fields`` lists the gaps and is null for unlinked chargebacks. History is joined only to linked lines.
    """
    linked = with_quality_as_of(
        link_chargebacks(harmonized, lines.select(*PAIR_KEY, *SHIPMENT_SORT_KEY)),
        history,
    )
    missing = when(isnotnull("ship_date"), missing_field_list())
    root_cause = when(missing != "", _SETUP_GAP_ARCHETYPE).otherwise(col(ARCHETYPE))
    return linked.withColumns(
        {
            "coded_archetype": col(ARCHETYPE),
            "missing_fields": missing,
            ARCHETYPE: root_cause,
        }
    )


def compare_shipped_and_current_gaps(
    observed_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines and linked chargebacks per field, by whether it was missing at shipment and is missing now."""
    ship_date_flags = {flag: f"then_{flag}" for flag in MISSING_FLAGS}
    measures = (
        sum_or_zero("n_lines").alias("n_lines"),
        sum_or_zero("n_chargebacks").alias("n_chargebacks"),
        sum_dollars("linked_amount").alias("linked_amount"),
    )
    per_product = (
        observed_lines.withColumnsRenamed(ship_date_flags)
        .withColumn("n_lines", lit(1))
        .groupBy("sku", *ship_date_flags.values())
        .agg(*measures)
    )
    comparisons = (
        struct(
            lit(field).alias("field"),
            col(shipped).alias("missing_then"),
            col(current).alias("missing_now"),
        )
        for field, (current, shipped) in zip(FIELDS, ship_date_flags.items())
    )
    return (
        with_current_quality(per_product, products)
        .select("*", inline(array(*comparisons)))
        .groupBy("field", "missing_then", "missing_now")
        .agg(*measures)
    )


def compute_gap_lift(
    lines: DataFrame, harmonized: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute chargeback rate lift per field and archetype: lines missing the field versus lines with no gaps."""
    # Pivot amounts into one column per archetype, null where there is no chargeback of that archetype.
    charge_days = harmonized.groupBy(*PAIR_KEY, "month").agg(
        *(
            F.sum(when(col(ARCHETYPE) == archetype, coalesce("amount", lit(0)))).alias(
                archetype
            )
            for archetype in CHARGEBACK_ARCHETYPES
        )
    )
    charged_lines = (
        link_charge_days(charge_days, lines.select(*PAIR_KEY, *SHIPMENT_SORT_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            *(F.sum(archetype).alias(archetype) for archetype in CHARGEBACK_ARCHETYPES)
        )
    )
    archetype_aggs = (
        struct(
            lit(name).alias(ARCHETYPE),
            count(name).alias("n_hit"),
            F.sum(name).alias("amount"),
        )
        for name in CHARGEBACK_ARCHETYPES
    )
    gap_patterns = (
        with_quality_as_of(lines, history)
        .join(charged_lines, list(LINE_KEY), "left")
        .transform(with_null_row)
        .groupBy(*MISSING_FLAGS)
        .agg(count("line_id").alias("n_lines"), array(*archetype_aggs).alias("charges"))
    )
    missing_by_field = map_from_arrays(lit(list(FIELDS)), array(*MISSING_FLAGS))
    has_gap = col("has_gap")
    is_clean = ~any_of(map(col, MISSING_FLAGS))

    def sum_if(condition: Column, measure: str) -> Column:
        return sum_or_zero(when(condition, col(measure)))

    gap_rate = safe_divide(sum_if(has_gap, "n_hit"), sum_if(has_gap, "n_lines"))
    clean_rate = safe_divide(sum_if(is_clean, "n_hit"), sum_if(is_clean, "n_lines"))
    return (
        gap_patterns.select("*", inline("charges"))
        .select("*", explode(missing_by_field).alias("field", "has_gap"))
        .groupBy("field", ARCHETYPE)
        .agg(
            sum_if(has_gap, "n_lines").alias("n_gap_lines"),
            sum_if(is_clean, "n_lines").alias("n_clean_lines"),
            gap_rate.alias("gap_rate"),
            clean_rate.alias("clean_rate"),
            safe_divide(gap_rate, clean_rate).alias("lift"),
            sum_dollars(when(has_gap, col("amount"))).alias("gap_amount"),
        )
    )


def estimate_gap_reach(lines_with_quality: DataFrame) -> DataFrame:
    """Estimate distinct products and orders shipped with missing data, per retailer and month and in total.

    HyperLogLog sketches are built once per retailer and month, then merged for the rollup totals.
    """

    def build_hll_sketch(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), _SKETCH_BITS
        ).alias(name)

    return (
        lines_with_quality.filter(any_of(map(col, MISSING_FLAGS)))
        .groupBy(
            coalesce("retailer_id", lit("unknown")).alias("retailer_id"),
            month_start("ship_date").alias("period"),
        )
        .agg(
            count("*").alias("n_lines"),
            build_hll_sketch("sku"),
            build_hll_sketch("order_id"),
        )
        .rollup("retailer_id", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("sku")).alias("n_skus"),
            hll_sketch_estimate(hll_union_agg("order_id")).alias("n_orders"),
        )
    )
