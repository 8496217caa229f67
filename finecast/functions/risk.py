"""Rule-based risk scoring, risk tiers and dollar exposure.

The rule multiplies a base rate by one factor for each issue with a shipment or its product data.
It scores orders when no model is available, serves as a baseline for the model, and provides a
known signal for synthetic labels.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, rint, when

from finecast.functions.basics import ColumnLike, as_column

# The rule's base rate, probability cap and multiplicative factors.
BASE_RATE = 0.014
PROBABILITY_CAP = 0.85
FLAG_FACTORS = {
    "asn_sent_late": 9.0,
    "gtin14_missing": 4.0,
    "upc_missing": 2.5,
    "case_dims_missing": 2.0,
    "case_weight_missing": 1.8,
}
FACTOR_IF_DAYS_LATE_ABOVE = {5: 3.0, 2: 1.8}
FACTOR_IF_SCORE_AT_MOST = {1: 3.0, 2: 2.0, 3: 1.4}

# The rule's input features, in tie-breaking order for equal contributions.
RULE_FEATURES = (
    "asn_sent_late",
    "data_quality_score",
    "gtin14_missing",
    "upc_missing",
    "case_dims_missing",
    "case_weight_missing",
    "days_late",
)

# Minimum probabilities for the HIGH and MEDIUM risk tiers.
HIGH_RISK_THRESHOLD = 0.50
MEDIUM_RISK_THRESHOLD = 0.25
TIERS = ("HIGH", "MEDIUM", "LOW")

EXPOSURE_TYPE = "decimal(38,8)"
_MILLION = 1_000_000


def rule_factors(overrides: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Return the factor for each rule feature. ``overrides`` replace the corresponding input columns."""
    inputs = {name: col(name) for name in RULE_FEATURES} | dict(overrides or {})
    cases = {
        name: [when(inputs[name], factor)] for name, factor in FLAG_FACTORS.items()
    }
    cases["days_late"] = [
        when(inputs["days_late"] > days, factor)
        for days, factor in FACTOR_IF_DAYS_LATE_ABOVE.items()
    ]
    cases["data_quality_score"] = [
        when(inputs["data_quality_score"] <= score, factor)
        for score, factor in FACTOR_IF_SCORE_AT_MOST.items()
    ]
    return {name: coalesce(*cases[name], lit(1.0)) for name in RULE_FEATURES}


def rule_multiplier(overrides: Mapping[str, Column] | None = None) -> Column:
    """Return the product of a row's factors, before applying the base rate and cap."""
    return reduce(mul, rule_factors(overrides).values())


def rule_ppm(overrides: Mapping[str, Column] | None = None) -> Column:
    """Return the rule-based probability in parts per million, which is exact for every combination of factors."""
    capped = least(rule_multiplier(overrides) * BASE_RATE, lit(PROBABILITY_CAP))
    return rint(capped * _MILLION).cast("int")


def rule_probability() -> Column:
    """Return the rule-based chargeback probability."""
    return rule_ppm() / float(_MILLION)


def apply_prior_correction(probability: ColumnLike, positive_rate: float) -> Column:
    """Adjust a probability learned with balanced class weights to the class prior ``positive_rate``."""
    prob = as_column(probability)
    return (
        prob * positive_rate / (prob * positive_rate + (1 - prob) * (1 - positive_rate))
    )


def clip_at_zero(value: ColumnLike) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return when(as_column(value) < 0, 0).otherwise(as_column(value))


def dollar_exposure(order_value: ColumnLike, probability: ColumnLike) -> Column:
    """Return the non-negative expected penalty for an order line, or null if its value is null."""
    return clip_at_zero(order_value) * as_column(probability)


def rule_exposure(
    order_value: ColumnLike, overrides: Mapping[str, Column] | None = None
) -> Column:
    """Return the rule-based dollar exposure as an exact decimal."""
    probability = (rule_ppm(overrides) * lit(Decimal(1) / _MILLION)).cast(
        "decimal(7,6)"
    )
    return dollar_exposure(order_value, probability).cast(EXPOSURE_TYPE)


def risk_tier(probability: ColumnLike) -> Column:
    """Bucket a probability into HIGH, MEDIUM or LOW. Null maps to LOW."""
    prob = as_column(probability)
    return (
        when(prob >= HIGH_RISK_THRESHOLD, "HIGH")
        .when(prob >= MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )
