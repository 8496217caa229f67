"""Feature engineering for model training and order scoring."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    month,
    nanvl,
    quarter,
    struct,
    when,
)

from finecast.functions.basics import (
    month_start,
    all_not_null,
    safe_divide,
    deterministic_uniform,
)
from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.functions.risk import rule_probability
from finecast.operators.joins import splittable_join
from finecast.operators.keys import (
    LABEL,
    LINE_KEY,
    PAIR_KEY,
    PRIOR_RATE,
    SHIPMENT_SORT_KEY,
    UNKNOWN_RETAILER,
)
from finecast.operators.labels import (
    WINDOW_DAYS,
    label_with_duplicates,
    label_within_slices,
    link_within_slices,
)
from finecast.operators.ordering import RangeSlicer
from finecast.operators.packing import pack_flags, unpack_flags
from finecast.operators.product_quality import (
    filter_changed_snapshots,
    with_quality_within_slices,
    get_scores_on_ship_date,
    with_quality_as_of,
)
from finecast.operators.splits import TrainTestSplit, split_by_time
from finecast.sources.scratch import Store, materialize

TRAINING_COLUMNS = (
    *LINE_KEY,
    "order_id",
    "retailer_id",
    "sku",
    "ship_date",
    LABEL,
    "units_ordered",
    *MISSING_FLAGS,
    QUALITY_SCORE,
    "asn_sent",
    "asn_sent_late",
    "all_labels_scannable",
    "days_late",
    "ship_month",
    "ship_quarter",
    PRIOR_RATE,
)
MEAN_IMPUTED_FEATURES = ("units_ordered", QUALITY_SCORE, PRIOR_RATE)
LABEL_SEED = 42

_EARLIER_DAYS_RATE = "_earlier_days_rate"


def build_observed_lines(
    lines: DataFrame, chargebacks: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich shipment lines with point-in-time product quality, labels and linked chargebacks."""
    materialized = materialize(lines)
    slicer = RangeSlicer(materialized, SHIPMENT_SORT_KEY, PAIR_KEY)
    enriched = with_quality_within_slices(
        slicer,
        link_within_slices(slicer, materialized, chargebacks, WINDOW_DAYS),
        history,
    )
    chargeback_cols = ("n_chargebacks", "linked_amount", "first_charged", LABEL)
    return enriched.select(
        *lines.columns, QUALITY_SCORE, *MISSING_FLAGS, *chargeback_cols
    )


def build_test_features(
    split: TrainTestSplit, chargebacks: DataFrame, history: DataFrame
) -> DataFrame:
    """Add labels and point-in-time product quality to the test split of materialized lines.

    Missing quality scores are imputed with the mean over both splits. Training lines are read only for that mean.
    """
    changes = materialize(filter_changed_snapshots(history))
    test = split.test
    slicer = RangeSlicer(test, SHIPMENT_SORT_KEY, PAIR_KEY)
    enriched = with_quality_within_slices(
        slicer, label_with_duplicates(slicer, test, chargebacks, WINDOW_DAYS), changes
    )
    mean_score = column_means(
        get_scores_on_ship_date(split.rows, changes), [QUALITY_SCORE]
    )
    return fill_numeric_columns(enriched, mean_score).select(
        *test.columns, QUALITY_SCORE, *MISSING_FLAGS, LABEL
    )


def with_season(lines: DataFrame) -> DataFrame:
    """Add the month and quarter of the ship date."""
    return lines.withColumns(
        {"ship_month": month("ship_date"), "ship_quarter": quarter("ship_date")}
    )


def _with_preceding_rate(
    slicer: RangeSlicer,
    labelled: DataFrame,
    pair_key: Sequence[str] = PAIR_KEY,
    by_day_too: bool = False,
    dropped: Sequence[str] = (),
    store: Store | None = None,
) -> DataFrame:
    """Add the prior rate, which is null if the pair has a null key or no preceding lines.

    ``by_day_too`` adds a second rate that excludes same-day lines.
    """

    def rate_excluding(positives: Column, lines: Column) -> Column:
        return when(
            all_not_null(*pair_key),
            safe_divide(col("_positives") - positives, col("_lines") - lines),
        )

    rates = {PRIOR_RATE: rate_excluding(col(LABEL), lit(1))}
    daily_measures = {}
    if by_day_too:
        daily_measures = {"_day_lines": lit(1), "_day_positives": col(LABEL)}
        rates[_EARLIER_DAYS_RATE] = rate_excluding(
            col("_day_positives"), col("_day_lines")
        )
    with_totals = slicer.running_totals(
        labelled,
        {"_lines": lit(1), "_positives": col(LABEL)},
        daily_measures,
        dropped,
        store,
    )
    return with_totals.withColumns(rates).drop("_lines", "_positives", *daily_measures)


def _impute_prior_rate(
    df: DataFrame, mean_label: float | None, pair_key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    return df.withColumn(
        PRIOR_RATE, when(all_not_null(*pair_key), coalesce(PRIOR_RATE, lit(mean_label)))
    )


def with_prior_rate(
    labelled: DataFrame, pair_key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Add the mean label of each pair's preceding lines to materialized lines, excluding the current row's label.

    A pair's first line gets the global mean label, and a line with a null key gets null.
    """
    slicer = RangeSlicer(labelled, SHIPMENT_SORT_KEY, pair_key)
    with_rates = _with_preceding_rate(slicer, slicer.assign(labelled), pair_key)
    return _impute_prior_rate(
        with_rates, with_rates.agg(avg(LABEL)).first()[0], pair_key
    )


def with_label_and_prior_rate(
    lines: DataFrame, chargebacks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Apply the equivalent of ``with_labels`` and ``with_prior_rate`` to materialized lines in a single shuffle."""
    slicer = RangeSlicer(lines, SHIPMENT_SORT_KEY, PAIR_KEY)
    with_rates = _with_preceding_rate(
        slicer, label_within_slices(slicer, lines, chargebacks, window_days)
    )
    return _impute_prior_rate(with_rates, with_rates.agg(avg(LABEL)).first()[0])


def _to_double_or_null(name: str) -> Column:
    return nanvl(col(name).cast("double"), lit(None))


def _clamped_mean(value: Column) -> Column:
    """Return the mean clamped to [min, max], so a constant column stays constant despite floating-point error."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column, ignoring null and NaN."""
    return (
        df.agg(
            *(_clamped_mean(_to_double_or_null(name)).alias(name) for name in columns)
        )
        .first()
        .asDict()
    )


def fill_numeric_columns(
    df: DataFrame, defaults: Mapping[str, float | None]
) -> DataFrame:
    """Cast the columns in ``defaults`` to double, replacing null and NaN with each column's default."""
    return df.withColumns(
        {
            name: coalesce(_to_double_or_null(name), lit(value))
            for name, value in defaults.items()
        }
    )


def impute_with_means(
    df: DataFrame, columns: Sequence[str], learn_from: Column | None = None
) -> DataFrame:
    """Impute null and NaN with the column mean; a column with no valid values stays null.

    ``learn_from`` filters the rows used to compute the means, for example to the training split.
    """
    return fill_numeric_columns(
        df, column_means(df if learn_from is None else df.filter(learn_from), columns)
    )


def materialize_training_inputs(
    lines: DataFrame, store: Store | None = None
) -> DataFrame:
    """Materialize only the columns of ``lines`` that the training frame needs."""
    return (store or materialize)(
        lines.select(*(name for name in TRAINING_COLUMNS if name in lines.columns))
    )


class TrainingFrame(NamedTuple):
    """Training rows before one-hot encoding, and their distinct retailer IDs."""

    rows: DataFrame
    retailer_ids: list[str]


def finalize_features(
    df: DataFrame, learn_from: Column | None = None, kept: Sequence[str] = ()
) -> TrainingFrame:
    """Build imputed training rows from materialized lines with product quality, label and prior rate.

    All statistics are computed in one pass. With ``learn_from``, means use only matching rows and default to 0.
    The order ID and line key are optional. Any ``kept`` columns are appended after the training columns.
    """
    fit_filter = lit(True) if learn_from is None else learn_from
    is_first = all_not_null(*PAIR_KEY) & isnull(PRIOR_RATE)
    stats = df.agg(
        *(
            _clamped_mean(when(fit_filter, _to_double_or_null(name))).alias(name)
            for name in (*MEAN_IMPUTED_FEATURES, LABEL)
        ),
        avg(when(fit_filter & all_not_null(*PAIR_KEY), is_first.cast("int"))).alias(
            "first_share"
        ),
        collect_set("retailer_id").alias("retailer_ids"),
    ).first()
    fill_values = {
        name: stats[name] if learn_from is None else stats[name] or 0.0
        for name in (*MEAN_IMPUTED_FEATURES, LABEL)
    }
    mean_label = fill_values.pop(LABEL)
    if stats.first_share:
        # Each pair's first line is imputed with the mean label, so include those values in the mean prior rate.
        mean_observed_rate = fill_values[PRIOR_RATE] or 0.0
        fill_values[PRIOR_RATE] = mean_observed_rate + stats.first_share * (
            mean_label - mean_observed_rate
        )
    features = with_season(
        fill_numeric_columns(_impute_prior_rate(df, mean_label), fill_values)
    )
    columns = (
        name
        for name in TRAINING_COLUMNS
        if name not in ("order_id", *LINE_KEY) or name in df.columns
    )
    return TrainingFrame(features.select(*columns, *kept), stats.retailer_ids)


def build_training_features(
    lines: DataFrame,
    chargebacks: DataFrame,
    history: DataFrame,
    window_days: int = WINDOW_DAYS,
    strict_dates: bool = False,
    train_means: bool = False,
    usual_as: str | None = None,
    keyed: bool = True,
    store: Store | None = None,
) -> TrainingFrame:
    """Build the training frame: one labelled row per shipment line, with features as of its ship date.

    Two options prevent minor data leakage: ``strict_dates`` excludes same-day lines from the prior rate,
    and ``train_means`` excludes the test period from the imputation means.
    ``usual_as`` names an extra struct column holding the ``MEAN_IMPUTED_FEATURES`` computed with both options off.
    If ``keyed`` is false, the shipment and line IDs are dropped after sorting.
    ``store`` materializes the two intermediate tables: the joined lines and the sorted, labelled lines.
    """
    materialized = materialize_training_inputs(lines, store)
    slicer = RangeSlicer(materialized, SHIPMENT_SORT_KEY, PAIR_KEY)
    flags = [
        name
        for name, data_type in materialized.dtypes
        if data_type == "boolean" and name not in MISSING_FLAGS
    ]
    labelled = label_within_slices(
        slicer, pack_flags(materialized, flags), chargebacks, window_days
    )
    enriched = with_quality_within_slices(slicer, labelled, history)
    drop_cols = () if keyed else LINE_KEY
    with_rates = _with_preceding_rate(
        slicer, enriched, by_day_too=strict_dates, dropped=drop_cols, store=store
    )
    with_rates = unpack_flags(with_rates, flags)
    extra_cols = []
    if usual_as:
        with_rates = _with_imputed_struct(with_rates, usual_as)
        extra_cols = [usual_as]
    if strict_dates:
        with_rates = with_rates.withColumn(PRIOR_RATE, col(_EARLIER_DAYS_RATE))
    return finalize_features(
        with_rates,
        split_by_time(materialized).is_train if train_means else None,
        extra_cols,
    )


def _with_imputed_struct(df: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of ``MEAN_IMPUTED_FEATURES`` as imputed by ``finalize_features``; source columns are unchanged."""
    imputed = finalize_features(
        df.withColumn("_unfilled", struct("*")), kept=["_unfilled"]
    ).rows
    return imputed.select(
        "_unfilled.*", struct(*MEAN_IMPUTED_FEATURES).alias(output_col)
    )


def with_synthetic_labels(training: DataFrame, seed: int = LABEL_SEED) -> DataFrame:
    """Replace the labels of a materialized training frame with labels sampled from the risk rule.

    The prior rate is recomputed from the new labels, treating all null retailer IDs as one retailer.
    """
    relabelled = training.withColumns(
        {
            LABEL: (
                deterministic_uniform("label", seed, *LINE_KEY) < rule_probability()
            ).cast("int"),
            "retailer_id": coalesce("retailer_id", lit(UNKNOWN_RETAILER)),
            "_has_retailer": isnotnull("retailer_id"),
        }
    )
    flags = [name for name, data_type in relabelled.dtypes if data_type == "boolean"]
    with_rates = impute_with_means(
        with_prior_rate(pack_flags(relabelled.drop(PRIOR_RATE), flags)), [PRIOR_RATE]
    )
    original_retailer_id = when(col("_has_retailer"), col("retailer_id"))
    columns = dict.fromkeys([*training.columns, LABEL, PRIOR_RATE])
    return (
        unpack_flags(with_rates, flags)
        .withColumn("retailer_id", original_retailer_id)
        .select(*columns)
    )


def compute_pair_rates(training: DataFrame) -> DataFrame:
    """Compute each pair's mean prior rate and add the mean across pairs as ``default_rate``."""
    rates = materialize(
        training.filter(col("sku").isNotNull())
        .fillna({"retailer_id": UNKNOWN_RETAILER})
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n_lines"), avg(PRIOR_RATE).alias(PRIOR_RATE))
    )
    return rates.withColumn("default_rate", rates.agg(avg(PRIOR_RATE)).scalar())


def with_pair_rate(
    orders: DataFrame, rates: DataFrame, default_rate: float | None = None
) -> DataFrame:
    """Add each line's prior rate from ``rates``.

    Pairs without history fall back to ``default_rate``, which defaults to the mean rate, or 0 if there are no rates.
    """
    if default_rate is None:
        default_rate = rates.agg(avg(PRIOR_RATE)).first()[0] or 0.0
    joined = splittable_join(
        orders, rates.select(*PAIR_KEY, PRIOR_RATE), PAIR_KEY, "left"
    )
    return joined.fillna({PRIOR_RATE: default_rate})


def build_monthly_panel(
    lines: DataFrame, chargebacks: DataFrame, history: DataFrame
) -> DataFrame:
    """Build one training row per pair and ship month, labelled with the following month's chargebacks."""
    shipped = lines.select(
        *PAIR_KEY,
        month_start("ship_date").alias("panel_month"),
        "asn_sent_late",
        "days_late",
    )
    charged = chargebacks.select(
        *PAIR_KEY,
        add_months(month_start("month"), -1).alias("panel_month"),
        lit(1).alias("charge"),
    )
    panel = (
        shipped.unionByName(charged, allowMissingColumns=True)
        .filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY, "panel_month")
        .agg(
            count_if(col("charge").isNull()).alias("n_lines"),
            avg(col("asn_sent_late").cast("int")).alias("late_asn_share"),
            avg("days_late").alias("mean_days_late"),
            count("charge").alias("n_chargebacks"),
        )
        .filter(col("n_lines") > 0)
    )
    return with_quality_as_of(panel, history, "panel_month").select(
        *PAIR_KEY,
        "panel_month",
        "n_lines",
        "late_asn_share",
        "mean_days_late",
        QUALITY_SCORE,
        "n_chargebacks",
        (col("n_chargebacks") > 0).cast("int").alias(LABEL),
    )
