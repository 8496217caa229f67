"""Forecast chargeback amounts for the next three months per retailer-product pair.

Most pairs have too few chargebacks to forecast individually, so the forecast is top-down. The total is
projected from seasonality and trend, then allocated in proportion to each pair's expected risk times
its cost per unit of risk:

* Risk is the risk rule's probability summed over lines. Shipment volume and timeliness are assumed
  to match the past year, while product data is taken from its current state.
* Cost per unit of risk is estimated per pair and shrunk towards the global cost, more so for low-volume pairs.

Prediction intervals come from a backtest: the same forecast is run as of three months earlier and
compared with actual chargebacks, grouping pairs by forecast size.
"""

from datetime import date
from itertools import count, takewhile
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    struct,
    trunc,
    when,
)

from finecast.functions.basics import (
    DOLLAR_TOTAL_TYPE,
    date_literal,
    month_number,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from finecast.functions.product_fields import complete_product_defaults
from finecast.functions.risk import (
    BASE_RATE,
    PROBABILITY_CAP,
    rule_multiplier,
    rule_probability,
)
from finecast.operators.keys import PAIR_KEY
from finecast.operators.product_quality import with_current_quality, with_quality_as_of
from finecast.operators.shipments import UNSHIPPED_COMPLIANCE
from finecast.sources.scratch import materialize

HORIZON_MONTHS = 3
LOOKBACK_MONTHS = 12
# Total risk at which a pair's own unit cost and the global unit cost are weighted equally.
_CREDIBILITY_CONSTANT = 5.0
# Forecast amounts are bucketed on a log2 scale, capped at this size class.
_MAX_SIZE_CLASS = 10


def forecast_quarter_total(monthly_totals: list[tuple[int, float]]) -> float:
    """Forecast the next three months' total amount from monthly (count, amount) tuples, ordered newest first.

    Seasonality and trend are estimated from chargeback counts, which are robust to outlier amounts. The annual
    forecast is the last year scaled by the mean annual growth. Its first three months get the average share of
    those calendar months across past years and one synthetic year with no seasonality.
    """
    counts = [n_chargebacks for n_chargebacks, _ in monthly_totals]
    mean_amount = max(sum(amount for _, amount in monthly_totals), 0) / max(
        sum(counts), 1
    )
    years = [counts[start : start + 12] for start in range(0, len(counts) - 11, 12)]
    if not years:
        return HORIZON_MONTHS * fmean(counts or [0]) * mean_amount
    trend = (sum(years[0]) / sum(years[-1])) ** (1 / max(len(years) - 1, 1))
    trend_only_year = [trend ** (-lag / 12) for lag in range(12)]
    seasonal_share = fmean(
        sum(year[-HORIZON_MONTHS:]) / sum(year) for year in (*years, trend_only_year)
    )
    return sum(years[0]) * trend * seasonal_share * mean_amount


def _collect_monthly_totals(
    chargebacks: DataFrame, last_month: date
) -> list[tuple[int, float]]:
    """Collect monthly (count, amount) totals from ``last_month`` backwards, stopping at the first empty month."""
    lag = month_number(date_literal(last_month)) - month_number("month")
    measures = struct(F.count("*"), sum_or_zero("amount", "double"))
    totals = dict(
        chargebacks.filter(all_not_null(*PAIR_KEY)).groupBy(lag).agg(measures).collect()
    )
    return [totals[lag] for lag in takewhile(totals.__contains__, count())]


def _aggregate_pair_history(
    lines: DataFrame,
    chargebacks: DataFrame,
    history: DataFrame,
    last_month: date,
    lookback_months: int,
) -> DataFrame:
    """Aggregate each pair over the current lookback window, the window a quarter earlier, and the last quarter."""
    # Lines are charged in the month after they ship, so assign them to that month.
    shipped = with_quality_as_of(lines, history).select(
        *PAIR_KEY,
        (month_number("ship_date") + 1).alias("charge_month"),
        rule_probability().alias("risk"),
        rule_multiplier(complete_product_defaults()).alias("shipping_factor"),
    )
    charged = chargebacks.select(
        *PAIR_KEY, month_number("month").alias("charge_month"), "amount"
    )
    lag = month_number(date_literal(last_month)) - col("charge_month")

    def aggregate_lookback(min_lag: int) -> Column:
        in_window = lag.between(min_lag, min_lag + lookback_months - 1)
        values = {
            name: when(in_window, col(name))
            for name in ("risk", "shipping_factor", "amount")
        }
        sums = (
            sum_or_zero(value, "double").alias(name) for name, value in values.items()
        )
        return struct(F.count(values["risk"]).alias("n_lines"), *sums)

    return (
        shipped.unionByName(charged, allowMissingColumns=True)
        .filter(
            all_not_null(*PAIR_KEY)
            & lag.between(0, lookback_months + HORIZON_MONTHS - 1)
        )
        .groupBy(*PAIR_KEY)
        .agg(
            aggregate_lookback(0).alias("current"),
            aggregate_lookback(HORIZON_MONTHS).alias("earlier"),
            sum_or_zero(
                when(lag < HORIZON_MONTHS, col("amount")), DOLLAR_TOTAL_TYPE
            ).alias("last_quarter_amount"),
            F.count(when(lag < HORIZON_MONTHS, col("amount"))).alias(
                "last_quarter_charges"
            ),
        )
    )


def _with_forecast(
    pairs_with_quality: DataFrame,
    pair_stats: DataFrame,
    period: str,
    total_amount: float,
) -> DataFrame:
    """Allocate ``total_amount`` across pairs that shipped in ``period``, adding ``forecast`` and ``size_class``."""
    n_lines, risk, amount = (
        col(f"{period}.{name}") for name in ("n_lines", "risk", "amount")
    )
    global_cost = pair_stats.agg(safe_divide(F.sum(amount), F.sum(risk), 0)).first()[0]
    unit_cost = greatest(
        (amount + _CREDIBILITY_CONSTANT * global_cost) / (risk + _CREDIBILITY_CONSTANT),
        lit(0.0),
    )

    data_factor = rule_multiplier(
        {name: lit(value) for name, value in UNSHIPPED_COMPLIANCE.items()}
    )
    expected_risk = least(
        col(f"{period}.shipping_factor") * data_factor * BASE_RATE,
        n_lines * PROBABILITY_CAP,
    )
    weighted = materialize(
        pairs_with_quality.filter(n_lines > 0).withColumn(
            "weight", expected_risk * unit_cost
        )
    )
    amount_per_weight = weighted.agg(
        safe_divide(lit(total_amount), F.sum("weight"), 0)
    ).first()[0]
    size_class = least(floor(log2(col("forecast") + 1)), lit(_MAX_SIZE_CLASS))
    return weighted.withColumn(
        "forecast", col("weight") * amount_per_weight
    ).withColumn("size_class", size_class)


def forecast_next_quarter(
    lines: DataFrame,
    chargebacks: DataFrame,
    history: DataFrame,
    products: DataFrame,
    last_month: date,
    lookback_months: int = LOOKBACK_MONTHS,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast amounts for the three months after ``last_month``, for each pair that shipped in the lookback window.

    The prediction interval from ``low_amount`` to ``high_amount`` should contain the actual amount for a
    ``coverage`` fraction of pairs, or more if a larger fraction has no chargebacks. It is null if there is
    too little history to backtest.
    """
    pair_stats = materialize(
        _aggregate_pair_history(
            lines, chargebacks, history, last_month, lookback_months
        )
    )
    period_start = add_months(trunc(date_literal(last_month), "month"), 1)
    # Exclude the share of the total expected from pairs that have not shipped yet, based on the last quarter.
    known_pair_charges = F.sum(
        when(col("earlier.n_lines") > 0, col("last_quarter_charges"))
    )
    known_share = pair_stats.agg(
        safe_divide(known_pair_charges, F.sum("last_quarter_charges"), 1)
    ).first()[0]
    monthly_totals = _collect_monthly_totals(chargebacks, last_month)
    current_total, backtest_total = (
        known_share * forecast_quarter_total(monthly_totals[lag:])
        for lag in (0, HORIZON_MONTHS)
    )

    backtest_pairs = pair_stats.withColumn(
        "day", add_months(period_start, -HORIZON_MONTHS - 1)
    )
    backtest = _with_forecast(
        with_quality_as_of(backtest_pairs, history, "day"),
        pair_stats,
        "earlier",
        backtest_total,
    )
    probabilities = [(1 - coverage) / 2, coverage, (1 + coverage) / 2]
    ratio_quantiles = percentile_approx(
        safe_divide("last_quarter_amount", "forecast"), probabilities
    )
    ratios_by_class = dict(backtest.rollup("size_class").agg(ratio_quantiles).collect())
    ratio_lookup = [
        ratios_by_class.get(size) or ratios_by_class.get(None) or [None] * 3
        for size in range(_MAX_SIZE_CLASS + 1)
    ]

    ratios = lit(ratio_lookup).cast("array<array<double>>")[
        col("size_class").cast("int")
    ]
    # Actuals rarely fall below zero, so use a one-sided interval when the lower bound is zero.
    low = ratios[0]
    high = when(ratios[0] == 0, ratios[1]).otherwise(ratios[2])
    forecast = col("forecast")
    return _with_forecast(
        with_current_quality(pair_stats, products), pair_stats, "current", current_total
    ).select(
        *PAIR_KEY,
        period_start.alias("period_start"),
        (col("current.n_lines") * HORIZON_MONTHS / lookback_months).alias(
            "expected_lines"
        ),
        "last_quarter_amount",
        forecast.cast(DOLLAR_TOTAL_TYPE).alias("forecast_amount"),
        (forecast * when(low > 1, 1.0).otherwise(low))
        .cast(DOLLAR_TOTAL_TYPE)
        .alias("low_amount"),
        (forecast * when(high < 1, 1.0).otherwise(high))
        .cast(DOLLAR_TOTAL_TYPE)
        .alias("high_amount"),
    )
