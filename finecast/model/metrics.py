"""Classification metrics for chargeback risk scores."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from finecast.functions.basics import (
    ColumnLike,
    as_column,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from finecast.functions.risk import rule_probability
from finecast.functions.windows import cumulative_window
from finecast.operators.keys import LABEL, PROBABILITY
from finecast.operators.ordering import running_totals
from finecast.operators.signal import unpivot_features
from finecast.sources.literals import with_null_row
from finecast.sources.scratch import materialize

# Minimum ROC AUC required to use a model, and the score threshold for a positive prediction.
AUC_GATE = 0.65
CLASSIFICATION_THRESHOLD = 0.5

_METRIC_DECIMALS = 4
_SCREENING_QUANTILES = 400


def _count_classes_per_score(
    df: DataFrame, score: ColumnLike, group_by: Sequence[str], n_rows: str | None = None
) -> DataFrame:
    def count_label(label: int) -> Column:
        return sum_or_zero(when(col(LABEL) == label, col(n_rows) if n_rows else 1))

    per_score = df.groupBy(*group_by, as_column(score).alias("score"))
    return per_score.agg(
        count_label(1).alias("positives"), count_label(0).alias("negatives")
    )


def _auc_pair_counts() -> tuple[Column, Column]:
    """Return aggregates for concordant (ties count half) and total positive-negative pairs, both doubled.

    Pair counts grow quadratically with the row count and would overflow a 64-bit integer.
    """
    decimal_type = "decimal(18,0)"
    twice_negatives_below = 2 * col("negatives_so_far") - col("negatives")
    return (
        F.sum(
            col("positives").cast(decimal_type)
            * twice_negatives_below.cast(decimal_type)
        ),
        F.sum("positives").cast(decimal_type)
        * (2 * F.sum("negatives")).cast(decimal_type),
    )


def _aggregate_metrics(ranked: DataFrame, group_by: Sequence[str]) -> DataFrame:
    def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(
            rounded_ratio(numerator, denominator, _METRIC_DECIMALS).cast("double"),
            lit(0.0),
        )

    is_flagged = col("score") >= CLASSIFICATION_THRESHOLD
    true_positives = sum_or_zero(when(is_flagged, col("positives")))
    return ranked.groupBy(*group_by).agg(
        ratio_or_zero(*_auc_pair_counts()).alias("auc"),
        ratio_or_zero(
            true_positives,
            sum_or_zero(when(is_flagged, col("positives") + col("negatives"))),
        ).alias("precision"),
        ratio_or_zero(true_positives, sum_or_zero("positives")).alias("recall"),
    )


def compute_classification_metrics(
    scored: DataFrame,
    score: ColumnLike = PROBABILITY,
    group_by: Sequence[str] = (),
    n_rows: str | None = None,
) -> DataFrame:
    """Compute exact ``auc``, ``precision`` and ``recall`` to four decimals, with 0 for undefined metrics.

    ROC AUC is computed from ranks, which avoids a pairwise join.
    ``n_rows`` names an optional frequency weight column.
    """
    counts = materialize(_count_classes_per_score(scored, score, group_by, n_rows))
    ranked = running_totals(
        counts, ["score"], {"negatives_so_far": col("negatives")}, group_by
    )
    return _aggregate_metrics(ranked, group_by)


def with_auc_gate(metrics: DataFrame) -> DataFrame:
    """Add ``gate_passed``: whether ``auc`` meets the minimum required to use the scores."""
    return metrics.withColumn("gate_passed", col("auc") >= AUC_GATE)


def _rank_in_single_window(
    df: DataFrame, score: ColumnLike, group_by: Sequence[str]
) -> DataFrame:
    """Count classes and cumulative negatives per score. Only suitable for up to a few hundred distinct scores."""
    cumulative_negatives = F.sum("negatives").over(cumulative_window(group_by, "score"))
    return _count_classes_per_score(df, score, group_by).withColumn(
        "negatives_so_far", cumulative_negatives
    )


def compute_rule_metrics(df: DataFrame) -> DataFrame:
    """Compute the same metrics as ``compute_classification_metrics`` for the fixed risk rule."""
    return _aggregate_metrics(_rank_in_single_window(df, rule_probability(), []), [])


def estimate_single_feature_aucs(
    df: DataFrame, features: Sequence[str], continuous: Sequence[str]
) -> DataFrame:
    """Estimate each feature's univariate AUC to within 0.01 of the exact value.

    The ``continuous`` features are first bucketized by quantile. Each quantile value gets its own
    bucket, so any bucket with multiple distinct values holds only a small fraction of the rows.
    """
    probabilities = [i / _SCREENING_QUANTILES for i in range(1, _SCREENING_QUANTILES)]
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *quantiles,
                *(math.nextafter(q, math.inf) for q in quantiles),
            }
        )
        for quantiles in df.approxQuantile(
            list(continuous), probabilities, 0.5 / _SCREENING_QUANTILES
        )
    ]
    bucket_cols = {name: f"{name}_bucket" for name in continuous}
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(bucket_cols),
        outputCols=list(bucket_cols.values()),
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(df).withColumns(
        {name: col(bucket) for name, bucket in bucket_cols.items()}
    )
    unpivoted = unpivot_features(with_null_row(bucketed), [LABEL], features)
    return (
        _rank_in_single_window(unpivoted, "value", ["feature"])
        .groupBy("feature")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            safe_divide(*_auc_pair_counts(), 0).alias("auc_estimate"),
        )
    )
