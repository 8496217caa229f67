"""Chargeback pattern analysis: duplicate billing, monthly spikes and amount quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from finecast.functions.basics import (
    DOLLAR_TYPE,
    sum_dollars,
    month_number,
    month_start,
    all_not_null,
)
from finecast.functions.root_causes import ARCHETYPE
from finecast.functions.windows import in_order

# The quantile sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2_000


def find_repeated_chargebacks(chargebacks: DataFrame) -> DataFrame:
    """Retailer, product and date combinations charged more than once, which collapse into one label.

    Charges among them that also agree in reason and amount look billed twice and count as copies.
    """
    event_key = ("retailer_id", "sku", "month")
    n_duplicates = col("count") - 1
    return (
        chargebacks.filter(all_not_null(*event_key))
        .groupBy(*event_key, "reason", "amount")
        .count()
        .groupBy(*event_key)
        .agg(
            F.sum("count").alias("n_chargebacks"),
            sum_dollars(col("amount") * col("count")).alias("total_amount"),
            F.sum(n_duplicates).alias("n_copies"),
            sum_dollars(col("amount") * n_duplicates).alias("copied_amount"),
        )
        .filter(col("n_chargebacks") > 1)
    )


def detect_monthly_spikes(
    chargebacks: DataFrame,
    baseline_months: int = 6,
    min_chargebacks: int = 3,
    factor: float = 2,
) -> DataFrame:
    """Find months with at least ``factor`` times the baseline chargeback count, per retailer, product and reason.

    The baseline is the mean count over the preceding calendar months, including those with no chargebacks.
    The first months of the data have no full baseline and are never flagged.
    """
    series_key = ("retailer_id", "sku", "reason")
    valid_chargebacks = chargebacks.filter(all_not_null(*series_key, "month"))
    first_month = valid_chargebacks.agg(month_number(F.min("month"))).scalar()
    baseline_window = in_order(series_key, month_number("charge_month")).rangeBetween(
        -baseline_months, -1
    )
    return (
        valid_chargebacks.groupBy(
            *series_key, month_start("month").alias("charge_month")
        )
        .agg(
            count("*").alias("n_chargebacks"),
            sum_dollars("amount").alias("total_amount"),
        )
        .withColumn(
            "n_preceding",
            coalesce(F.sum("n_chargebacks").over(baseline_window), lit(0)),
        )
        .filter(
            (col("n_chargebacks") >= min_chargebacks)
            & (col("n_chargebacks") * baseline_months >= col("n_preceding") * factor)
            & (month_number("charge_month") - baseline_months >= first_month)
        )
        .select(
            *series_key,
            "charge_month",
            "n_chargebacks",
            (col("n_preceding") / baseline_months).alias("baseline"),
            "total_amount",
        )
    )


def estimate_amount_quantiles(
    harmonized: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per retailer and archetype, using one mergeable sketch per group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    # Clamp to the observed range: the sketch uses doubles, which can round the maximum decimal into overflow.
    estimate = col("estimate")
    clamped_amount = (
        when(estimate >= col("largest"), col("largest"))
        .when(estimate <= col("smallest"), col("smallest"))
        .otherwise(estimate.cast(DOLLAR_TYPE))
    )
    return (
        harmonized.filter(all_not_null(ARCHETYPE, "amount"))
        .groupBy("retailer_id", ARCHETYPE)
        .agg(
            count("*").alias("n_amounts"),
            F.min("amount").alias("smallest"),
            F.max("amount").alias("largest"),
            percentile_approx(
                col("amount").cast("double"), probabilities, _SKETCH_ACCURACY
            ).alias("estimates"),
        )
        .select("*", explode(by_percentile).alias("percentile", "estimate"))
        .select(
            "retailer_id",
            ARCHETYPE,
            "percentile",
            "n_amounts",
            clamped_amount.alias("amount_estimate"),
        )
    )
