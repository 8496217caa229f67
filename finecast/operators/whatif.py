"""Estimate savings from upstream fixes using ledger records and their feature contributions.

A fix removes a feature's positive contribution. Contributions are in log space, so subtracting
them from a probability (the "plain" estimates) is only directional; the "odds" estimates subtract
them from the log-odds.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exp,
    explode,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    try_element_at,
    when,
)

from finecast.functions.basics import safe_divide, sum_or_zero
from finecast.functions.product_fields import MISSING_FLAGS
from finecast.sources.literals import with_null_row

FIXABLE_FEATURES = (*MISSING_FLAGS, "asn_sent_late")


def _removable_risk(feature: str) -> Column:
    return greatest(try_element_at("shap_values", lit(feature)), lit(0.0))


def _savings(probability_drop: Column, exposure_column: str) -> Column:
    return safe_divide(probability_drop, "probability", 0) * col(exposure_column).cast(
        "double"
    )


def compute_line_savings(payload: DataFrame, fixes: Collection[str]) -> DataFrame:
    """Compute each record's probability and savings after fixing the given features."""
    baseline = col("probability")
    reduction = col("reduction")
    scaled = baseline * exp(-reduction)
    return (
        payload.withColumn(
            "reduction", sum(map(_removable_risk, dict.fromkeys(fixes)), lit(0.0))
        )
        .withColumns(
            {
                "plain_probability": greatest(baseline - reduction, lit(0.0)),
                "odds_probability": when(reduction == 0, baseline).otherwise(
                    safe_divide(scaled, 1 - baseline + scaled)
                ),
            }
        )
        .select(
            "line_id",
            "reduction",
            "plain_probability",
            "odds_probability",
            _savings(baseline - col("plain_probability"), "dollar_exposure").alias(
                "plain_savings"
            ),
            _savings(baseline - col("odds_probability"), "dollar_exposure").alias(
                "odds_savings"
            ),
        )
    )


def compute_scenario_totals(
    payload: DataFrame, fixes: Sequence[str] = FIXABLE_FEATURES
) -> DataFrame:
    """Compute chargebacks prevented and dollars saved for every subset of fixes, using plain subtraction.

    Records with the same risk profile are pre-aggregated. Each subset is a bitmask over ``fixes``.
    """
    risk_profiles = payload.groupBy(
        "probability",
        (col("risk_tier") == "HIGH").alias("is_high"),
        *(_removable_risk(feature).alias(feature) for feature in fixes),
    ).agg(count("*").alias("n_records"), F.sum("dollar_exposure").alias("exposure"))

    fix_flags = {
        feature: getbit("subset", lit(bit)) == 1 for bit, feature in enumerate(fixes)
    }
    reduction = sum(
        (
            when(is_fixed, col(feature)).otherwise(0.0)
            for feature, is_fixed in fix_flags.items()
        ),
        lit(0.0),
    )
    probability_drop = least(reduction, "probability")
    scenario_name = concat_ws(
        "+", *(when(is_fixed, feature) for feature, is_fixed in fix_flags.items())
    )
    return (
        with_null_row(risk_profiles)
        .withColumn("subset", explode(sequence(lit(0), lit(2 ** len(fixes) - 1))))
        .groupBy("subset")
        .agg(
            sum_or_zero(probability_drop * col("n_records"), "double").alias(
                "prevented"
            ),
            sum_or_zero(_savings(probability_drop, "exposure"), "double").alias(
                "savings"
            ),
            sum_or_zero(when(col("is_high") & (reduction > 0), col("n_records"))).alias(
                "n_high_affected"
            ),
            F.sum("exposure").alias("all_exposure"),
        )
        .select(
            when(col("subset") == 0, "none").otherwise(scenario_name).alias("scenario"),
            "prevented",
            "savings",
            "n_high_affected",
            least(safe_divide("savings", "all_exposure", 0), lit(1.0)).alias(
                "exposure_share"
            ),
        )
    )
