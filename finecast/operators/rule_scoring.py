"""Score and explain open order lines with the fixed risk rule, and estimate savings from product data fixes.

The inputs are open order lines with current product data (see ``with_current_quality``).
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    element_at,
    inline,
    lit,
    log,
    row_number,
    struct,
)

from finecast.functions.basics import count_true, sum_dollars, sum_or_zero
from finecast.functions.explanations import (
    CONTRIBUTION_PREFIX,
    format_attribution,
    top_contribution_position,
)
from finecast.functions.product_fields import FIELDS, QUALITY_SCORE, missing_field_list
from finecast.functions.risk import (
    EXPOSURE_TYPE,
    FLAG_FACTORS,
    RULE_FEATURES,
    clip_at_zero,
    risk_tier,
    rule_exposure,
    rule_factors,
    rule_probability,
)
from finecast.functions.windows import cumulative_window
from finecast.operators.keys import PROBABILITY
from finecast.operators.ordering import descending_sort_keys, with_row_number
from finecast.sources.scratch import materialize

# One digit below the maximum decimal precision, so subtracting two such values preserves the scale.
_EXPOSURE_DECIMAL_TYPE = "decimal(37,8)"


def with_rule_scores(lines: DataFrame) -> DataFrame:
    """Add the rule's probability, the exact dollar exposure and the risk tier. Supports streaming."""
    return lines.withColumns(
        {
            PROBABILITY: rule_probability(),
            "dollar_exposure": rule_exposure("order_value"),
        }
    ).withColumn("risk_tier", risk_tier(PROBABILITY))


def with_rule_explanations(scored: DataFrame) -> DataFrame:
    """Add a contribution column per rule feature, ``top_feature`` and the ``attribution`` sentence.

    The rule is multiplicative, so its log factors are additive. A contribution is the log factor
    minus its mean over all lines. The input is scanned twice, so pass a materialized DataFrame.
    """
    log_factors = {
        CONTRIBUTION_PREFIX + name: log(factor)
        for name, factor in rule_factors().items()
    }
    means = scored.agg(
        *(avg(value).alias(name) for name, value in log_factors.items())
    ).first()
    top_position = top_contribution_position(array(*log_factors))
    return scored.withColumns(
        {name: F.round(value - means[name], 6) for name, value in log_factors.items()}
    ).withColumns(
        {
            "top_feature": element_at(lit(list(RULE_FEATURES)), top_position),
            "attribution": format_attribution(RULE_FEATURES, top_position, PROBABILITY),
        }
    )


def build_risk_alerts(scored: DataFrame) -> DataFrame:
    """Return the lines in the top two risk tiers, each with its product's missing fields."""
    return scored.filter(col("risk_tier") != "LOW").select(
        "line_id",
        "order_id",
        "retailer_id",
        "sku",
        PROBABILITY,
        "dollar_exposure",
        "risk_tier",
        missing_field_list().alias("missing_fields"),
    )


def _sum_open_value_per_product(lines: DataFrame) -> DataFrame:
    """Pre-aggregate open order value per product, since all of its open lines share one probability."""
    return lines.groupBy("sku", *RULE_FEATURES).agg(
        count("*").alias("n_lines"),
        sum_dollars(clip_at_zero("order_value")).alias("open_value"),
    )


def _exposure_after_fixes(fields: Iterable[str]) -> Column:
    cleared_flags = [f"{field}_missing" for field in fields]
    overrides = {flag: lit(False) for flag in cleared_flags}
    if cleared_flags:
        overrides[QUALITY_SCORE] = col(QUALITY_SCORE) + count_true(cleared_flags)
    return rule_exposure("open_value", overrides).cast(_EXPOSURE_DECIMAL_TYPE)


def _explode_fixes(
    products: DataFrame, exposures: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per product and missing field, given each field's exposure before and after its fix."""
    fix_structs = (
        struct(
            lit(field).alias("field"),
            col(f"{field}_missing").alias("is_missing"),
            before.alias("exposure_now"),
            after.alias("exposure_after"),
        )
        for field, (before, after) in exposures.items()
    )
    return (
        products.filter(col("sku").isNotNull())
        .select("sku", "n_lines", inline(array(*fix_structs)))
        .filter("is_missing")
        .withColumn("savings", col("exposure_now") - col("exposure_after"))
    )


def rank_fixes(lines: DataFrame) -> DataFrame:
    """Rank every missing product field by the exposure reduction from fixing that field alone."""
    current_exposure = _exposure_after_fixes([])
    exposures = {
        field: (current_exposure, _exposure_after_fixes([field])) for field in FIELDS
    }
    fixes = _explode_fixes(_sum_open_value_per_product(lines), exposures).select(
        "sku",
        "field",
        "n_lines",
        *(
            col(name).cast(EXPOSURE_TYPE)
            for name in ("exposure_now", "exposure_after", "savings")
        ),
    )
    return with_row_number(
        materialize(fixes),
        [*descending_sort_keys("savings"), "sku", "field"],
        "priority",
    )


def plan_fixes(lines: DataFrame, max_fixes: int) -> DataFrame:
    """Greedily select up to ``max_fixes`` fixes in order of marginal savings.

    No iteration is needed: a fix affects only its own product, a product's best next fix is always its
    missing field with the largest factor, and each of its fixes saves less than the previous one.
    The greedy plan is therefore the top-k over all products' fix sequences.
    """
    products = materialize(_sum_open_value_per_product(lines))
    fix_order = sorted(FIELDS, key=lambda field: -FLAG_FACTORS[f"{field}_missing"])
    exposures = [
        _exposure_after_fixes(fix_order[:n_fixed])
        for n_fixed in range(len(fix_order) + 1)
    ]
    fixes = _explode_fixes(
        products, dict(zip(fix_order, zip(exposures, exposures[1:])))
    )

    sort_keys = (desc("savings"), "sku", "field")
    window = cumulative_window([], *sort_keys)
    total_exposure = products.agg(
        sum_or_zero(exposures[0], _EXPOSURE_DECIMAL_TYPE)
    ).scalar()
    return (
        fixes.filter(col("savings") > 0)
        .orderBy(*sort_keys)
        .limit(max_fixes)
        .select(
            row_number().over(window).alias("fix_no"),
            "sku",
            "field",
            "savings",
            (
                total_exposure
                - F.sum("savings").over(window).cast(_EXPOSURE_DECIMAL_TYPE)
            ).alias("remaining_exposure"),
        )
    )
