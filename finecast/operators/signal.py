"""Exploratory, model-independent analysis of predictive signal in labelled data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    stddev_pop,
    when,
)

from finecast.errors import ConfigurationError
from finecast.functions.basics import (
    DOLLAR_TOTAL_TYPE,
    ColumnLike,
    sum_dollars,
    month_start,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.functions.risk import (
    PROBABILITY_CAP,
    RULE_FEATURES,
    rule_multiplier,
    rule_ppm,
)
from finecast.functions.windows import cumulative_window
from finecast.operators.keys import LABEL, PAIR_KEY
from finecast.sources.literals import with_null_row
from finecast.sources.scratch import materialize

_FLOAT_TOLERANCE = 1e-9


def unpivot_features(
    df: DataFrame, id_cols: Sequence[ColumnLike], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with ``value`` cast to double (true becomes 1)."""
    numeric_cols = [col(name).cast("double").alias(name) for name in features]
    return df.unpivot(list(id_cols), numeric_cols, "feature", "value")


def _correlation_with_label(value_col: str) -> Column:
    both_vary = (F.min(value_col) < F.max(value_col)) & (F.min(LABEL) < F.max(LABEL))
    pearson = safe_divide(
        covar_pop(value_col, LABEL), stddev_pop(value_col) * stddev_pop(LABEL)
    )
    return when(both_vary, greatest(least(pearson, lit(1.0)), lit(-1.0)))


def compute_feature_changes(
    df: DataFrame, before_col: str, features: Sequence[str], by: str
) -> DataFrame:
    """Measure how each feature differs from its previous value in the struct ``before_col``, grouped by ``by``."""

    def to_array(name: str, prefix: str = "") -> Column:
        return array(
            *(col(prefix + feature).cast("double") for feature in features)
        ).alias(name)

    abs_change = F.abs(col("after") - col("before"))
    return (
        df.select(
            by,
            LABEL,
            to_array("before", f"{before_col}."),
            to_array("after"),
            lit(list(features)).alias("feature"),
        )
        .select(by, LABEL, inline(arrays_zip("feature", "before", "after")))
        .groupBy("feature", by)
        .agg(
            count("*").alias("n_rows"),
            count_if(abs_change > _FLOAT_TOLERANCE).alias("n_changed"),
            avg(abs_change).alias("mean_abs_change"),
            *(
                _correlation_with_label(version).alias(f"correlation_{version}")
                for version in ("before", "after")
            ),
        )
    )


def compute_label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and its Pearson correlation with the label (null if either is constant)."""
    return (
        unpivot_features(with_null_row(df), [LABEL], features)
        .groupBy("feature")
        .agg(
            count(LABEL).alias("n_rows"),
            avg("value").alias("mean_value"),
            _correlation_with_label("value").alias("correlation"),
        )
    )


def compute_label_rates(observed: DataFrame) -> DataFrame:
    """Compute the chargeback rate per feature bucket and its lift over the overall rate."""
    late_bucket = (
        when(col("days_late") <= 2, "0-2")
        .when(col("days_late") <= 5, "3-5")
        .otherwise("6+")
    )
    features = (
        "asn_sent_late",
        "all_labels_scannable",
        *MISSING_FLAGS,
        "days_late",
        QUALITY_SCORE,
        "retailer_id",
    )
    buckets = [
        coalesce(col(name).cast("string"), lit("unknown")).alias(name)
        for name in features
    ]
    window = Window.partitionBy("feature")
    return (
        observed.withColumn("days_late", late_bucket)
        .groupBy(*features)
        .agg(count("*").alias("n_lines"), F.sum(LABEL).alias("n_positive"))
        .unpivot(["n_lines", "n_positive"], buckets, "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_positive").alias("n_positive"))
        .withColumn("label_rate", safe_divide("n_positive", "n_lines"))
        .withColumn(
            "lift",
            safe_divide(
                "label_rate",
                F.sum("n_positive").over(window) / F.sum("n_lines").over(window),
            ),
        )
    )


def compute_monthly_drift(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's mean per ship month, alongside its train and test means."""
    monthly_sums = df.groupBy(month_start("ship_date").alias("period"), "split").agg(
        count("*").alias("n_rows"),
        *(F.sum(col(name).cast("double")).alias(name) for name in measures),
    )
    measure_window = Window.partitionBy("feature")

    def compute_split_mean(split: str) -> Column:
        total, n_rows = (
            F.sum(when(col("split") == split, col(name)))
            for name in ("value", "n_rows")
        )
        return safe_divide(total.over(measure_window), n_rows.over(measure_window))

    return (
        unpivot_features(monthly_sums, ["period", "split", "n_rows"], measures)
        .withColumns(
            {
                "train_mean": compute_split_mean("train"),
                "test_mean": compute_split_mean("test"),
            }
        )
        .groupBy("feature", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            safe_divide(F.sum("value"), F.sum("n_rows")).alias("period_mean"),
            F.max("train_mean").alias("train_mean"),
            F.max("test_mean").alias("test_mean"),
        )
        .withColumnRenamed("feature", "measure")
    )


def compute_pair_loss_rates(
    shipped_order_lines: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Compute chargebacks per shipment line and their share of shipped value for each product-retailer pair."""
    return (
        shipped_order_lines.select(*PAIR_KEY, "n_shipments", "line_total")
        .unionByName(chargebacks.select(*PAIR_KEY, "amount"), allowMissingColumns=True)
        .filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            sum_or_zero("n_shipments").alias("n_lines"),
            sum_dollars("line_total").alias("shipped_value"),
            count_if(isnull("n_shipments")).alias("n_chargebacks"),
            sum_dollars("amount").alias("chargeback_amount"),
        )
        .withColumns(
            {
                "chargebacks_per_line": safe_divide("n_chargebacks", "n_lines"),
                "loss_share": when(
                    col("shipped_value") > 0,
                    safe_divide("chargeback_amount", "shipped_value"),
                ),
            }
        )
    )


def sweep_rule_thresholds(observed: DataFrame) -> DataFrame:
    """Compute alert counts, precision, recall and chargeback amount detected at each risk rule threshold.

    The windows run over the rule's distinct values, of which there are at most 384.
    """
    threshold_window = cumulative_window([], desc("threshold_ppm"))
    n_flagged = F.sum("n_lines").over(threshold_window)
    n_true_positives = F.sum("n_positive").over(threshold_window)
    return (
        observed.groupBy(rule_ppm().alias("threshold_ppm"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(LABEL).alias("n_positive"),
            sum_dollars("linked_amount").alias("amount"),
        )
        .select(
            "threshold_ppm",
            n_flagged.alias("n_flagged"),
            n_true_positives.alias("n_caught"),
            safe_divide(n_true_positives, n_flagged).alias("precision"),
            safe_divide(
                n_true_positives, F.sum("n_positive").over(Window.partitionBy()), 0
            ).alias("recall"),
            F.sum("amount")
            .over(threshold_window)
            .cast(DOLLAR_TOTAL_TYPE)
            .alias("amount_caught"),
        )
    )


def calibrate_base_rate(
    lines: DataFrame, targets_per_mille: Sequence[int]
) -> DataFrame:
    """Solve in closed form for the base rate at which the capped risk rule has each target mean probability.

    Assuming that exactly the rows above a given multiplier are capped, the mean is linear in the base
    rate and can be solved directly. A wrong cutoff overestimates the mean and so underestimates the rate,
    which makes the largest solution the correct one. The rule has at most 384 distinct multipliers.
    Null quality scores are imputed with the mean score, as in the training data.
    """
    if not all(0 <= target <= 1000 * PROBABILITY_CAP for target in targets_per_mille):
        raise ConfigurationError(
            f"The rule is capped at {PROBABILITY_CAP} and cannot reach all of {targets_per_mille}"
        )
    profiles = materialize(lines.groupBy(*RULE_FEATURES).count())
    mean_score = safe_divide(F.sum(col(QUALITY_SCORE) * col("count")), F.sum("count"))
    imputed_score = coalesce(
        QUALITY_SCORE,
        lit(profiles.dropna(subset=QUALITY_SCORE).agg(mean_score).first()[0]),
    )

    target_window = Window.partitionBy("target_per_mille")
    uncapped_window = cumulative_window(["target_per_mille"], "multiplier")
    n_rows = F.sum("count").over(target_window)
    capped_probability_sum = (
        n_rows - F.sum("count").over(uncapped_window)
    ) * PROBABILITY_CAP
    uncapped_multiplier_sum = F.sum(col("count") * col("multiplier")).over(
        uncapped_window
    )
    candidate_rate = (
        col("target_per_mille") / 1000 * n_rows - capped_probability_sum
    ) / uncapped_multiplier_sum
    probability = least(col("base_rate") * col("multiplier"), lit(PROBABILITY_CAP))
    return (
        profiles.groupBy(
            rule_multiplier({QUALITY_SCORE: imputed_score}).alias("multiplier")
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("target_per_mille", explode(lit(list(targets_per_mille))))
        .withColumn("solution", candidate_rate)
        .withColumn("base_rate", F.max("solution").over(target_window))
        .groupBy("target_per_mille", "base_rate")
        .agg(
            (F.sum(probability * col("count")) / F.sum("count")).alias("expected_rate")
        )
    )
