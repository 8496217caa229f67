"""Join quality metrics for the source tables: match rates, fan-out and orphaned foreign keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from finecast.functions.basics import all_not_null, safe_divide, sum_or_zero
from finecast.functions.windows import in_order
from finecast.operators.keys import PAIR_KEY
from finecast.operators.labels import WINDOW_DAYS, build_pair_timeline

# Minimum fraction of penalties that must match a shipment for a join to be usable for modelling.
MIN_MATCH_RATE = 0.5


def _count_rows_per_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Count rows per join key in both tables, which gives the join cardinality without running the join."""
    tagged_keys = child.select(key, lit(True).alias("is_child")).union(
        parent.select(key, lit(False))
    )
    return tagged_keys.groupBy(key).agg(
        count_if("is_child").alias("n_events"),
        count_if(~col("is_child") & col(key).isNotNull()).alias("n_partners"),
    )


def _aggregate_match_stats(key_counts: DataFrame) -> DataFrame:
    return (
        key_counts.agg(
            sum_or_zero("n_events").alias("n_events"),
            sum_or_zero(col("n_events") * col("n_partners")).alias("n_pairs"),
            sum_or_zero(when(col("n_partners") > 0, col("n_events"))).alias(
                "n_matched"
            ),
        )
        .withColumns(
            {
                "pair_rate": safe_divide("n_pairs", "n_events", 0),
                "match_rate": safe_divide("n_matched", "n_events", 0),
            }
        )
        .withColumn("usable", col("match_rate") >= MIN_MATCH_RATE)
    )


def compute_key_match_stats(
    events: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of how many events match on ``key`` and how many rows the join would produce."""
    return _aggregate_match_stats(_count_rows_per_key(events, candidates, key))


def window_match(
    chargebacks: DataFrame, lines: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute match stats for chargebacks against their SKU-retailer pair's lines shipped 0 to ``window_days`` days earlier."""
    window = in_order(PAIR_KEY, unix_date("day")).rangeBetween(-window_days, 0)
    daily_counts = build_pair_timeline(lines, chargebacks).select(
        col("n_chargebacks").alias("n_events"),
        when(all_not_null(*PAIR_KEY, "day"), F.sum("n_lines").over(window)).alias(
            "n_partners"
        ),
    )
    return _aggregate_match_stats(daily_counts)


def compute_key_integrity_stats(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row counting child rows whose foreign key is null, is orphaned or matches multiple parent rows."""
    is_null = col(key).isNull()
    row_count = col("n_events")
    return _count_rows_per_key(child, parent, key).agg(
        sum_or_zero(row_count).alias("n_rows"),
        sum_or_zero(when(is_null, row_count)).alias("n_null"),
        sum_or_zero(when(~is_null & (col("n_partners") == 0), row_count)).alias(
            "n_dangling"
        ),
        sum_or_zero(when(col("n_partners") > 1, row_count)).alias("n_ambiguous"),
    )


def compute_label_coverage(
    lines: DataFrame, chargebacks: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Count linked chargebacks and positively labelled lines for each window length in a single pass."""

    def build_coverage_struct(window_days: int) -> Column:
        is_linked = col("lag_days") <= window_days
        return struct(
            lit(window_days).alias("window_days"),
            sum_or_zero("n_chargebacks").alias("n_chargebacks"),
            sum_or_zero(when(is_linked, col("n_chargebacks"))).alias("n_linked"),
            sum_or_zero("n_lines").alias("n_lines"),
            count_if(is_linked & col("first_link")).alias("n_positive"),
        )

    return (
        build_pair_timeline(lines, chargebacks)
        .agg(array(*map(build_coverage_struct, window_lengths)).alias("windows"))
        .select(inline("windows"))
        .withColumns(
            {
                "match_rate": safe_divide("n_positive", "n_chargebacks", 0),
                "prevalence": safe_divide("n_positive", "n_lines", 0),
            }
        )
    )
