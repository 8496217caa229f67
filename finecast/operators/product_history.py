"""Product data history: audits, missing-field episodes, and imputation of months without a snapshot.

Every window here runs over one product's distinct days, so partition size is bounded by the date
range regardless of how many lines the product has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from finecast.functions.basics import count_true, date_literal, month_start, sum_or_zero
from finecast.functions.product_fields import (
    FIELDS,
    MISSING_FLAGS,
    PRESENT_FLAGS,
    QUALITY_SCORE,
    missing_flags,
)
from finecast.functions.windows import (
    in_order,
    preceding_rows_window,
    cumulative_window,
)
from finecast.operators.distribution import filter_valid_periods
from finecast.operators.periods import resolve_last_month
from finecast.operators.product_quality import compute_field_presence


def _build_product_timeline(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per sku and ``day`` with its snapshot, that snapshot's ``n_copies``, and ``n_lines`` shipped."""
    snapshots = history.withColumnRenamed("snapshot_date", "day").withColumn(
        "is_snapshot", lit(True)
    )
    shipped = lines.select(
        "sku", col("ship_date").alias("day"), lit(False).alias("is_snapshot")
    )
    return (
        snapshots.unionByName(shipped, allowMissingColumns=True)
        .filter(col("sku").isNotNull())
        .groupBy("sku", "day")
        .agg(
            count_if("is_snapshot").alias("n_copies"),
            count_if(~col("is_snapshot")).alias("n_lines"),
            *(F.max(name).alias(name) for name in (*PRESENT_FLAGS, QUALITY_SCORE)),
        )
    )


def audit_history(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Audit each product for duplicate snapshots, score/flag mismatches, and lines shipped before any snapshot."""
    is_snapshot = col("n_copies") > 0
    snapshot_day = when(is_snapshot, col("day"))
    return (
        _build_product_timeline(history, lines)
        .withColumn(
            "is_covered", bool_or(is_snapshot).over(cumulative_window(["sku"], "day"))
        )
        .groupBy("sku")
        .agg(
            count_if(is_snapshot).alias("n_snapshots"),
            (F.sum("n_copies") - count_if(is_snapshot)).alias("n_repeats"),
            F.min(snapshot_day).alias("first_snapshot"),
            F.max(snapshot_day).alias("last_snapshot"),
            count_if(
                is_snapshot & ~col(QUALITY_SCORE).eqNullSafe(count_true(PRESENT_FLAGS))
            ).alias("n_bad_scores"),
            sum_or_zero(when(~col("is_covered"), col("n_lines"))).alias(
                "n_uncovered_lines"
            ),
        )
        .withColumn(
            "passed",
            expr("n_repeats = 0 AND n_bad_scores = 0 AND n_uncovered_lines = 0"),
        )
    )


def find_gap_episodes(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Find each run of consecutive snapshots in which a field was missing, and count the lines shipped during it.

    Each snapshot has running totals, so an episode's counts are the difference between the snapshot
    where the field went missing and the one where it was repaired.
    """
    preceding_window = preceding_rows_window(["sku"], "day")
    sku_window = Window.partitionBy("sku")
    snapshots = (
        _build_product_timeline(history, lines)
        .withColumns(
            {
                "lines_before": coalesce(
                    F.sum("n_lines").over(preceding_window), lit(0)
                ),
                "all_lines": F.sum("n_lines").over(sku_window),
                "all_snapshots": count_if(col("n_copies") > 0).over(sku_window),
            }
        )
        .filter(col("n_copies") > 0)
    )
    date_window = in_order(["sku"], "day")
    field_states = (
        struct(
            lit(field).alias("field"),
            is_missing.alias("is_missing"),
            lag(is_missing, 1, False).over(date_window).alias("was_missing"),
        )
        for field, is_missing in zip(FIELDS, missing_flags().values())
    )
    transitions = (
        snapshots.withColumns(
            {
                "snapshots_before": row_number().over(date_window) - 1,
                "fields": array(*field_states),
            }
        )
        .select("*", inline("fields"))
        .filter("is_missing != was_missing")
    )
    repair = lead(struct("day", "snapshots_before", "lines_before")).over(
        in_order(["sku", "field"], "day")
    )
    return (
        transitions.withColumn("repair", repair)
        .filter("is_missing")
        .select(
            "sku",
            "field",
            col("day").alias("gap_start"),
            col("repair.day").alias("repaired_on"),
            (
                coalesce("repair.snapshots_before", "all_snapshots")
                - col("snapshots_before")
            ).alias("n_snapshots"),
            (coalesce("repair.lines_before", "all_lines") - col("lines_before")).alias(
                "n_lines_shipped"
            ),
        )
    )


def _build_evidence_timeline(
    history: DataFrame,
    products: DataFrame,
    distribution_log: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Return one row per sku and day with a product data observation, store setup, or start of a month on sale."""
    state = struct(*(flag.alias(name) for name, flag in missing_flags().items()))
    observed_dates = history.select("snapshot_date").union(
        products.select(col("last_updated").cast("date"))
    )
    last_month = resolve_last_month(
        observed_dates, "snapshot_date", "snapshots and edits", as_of, max_step=12
    )
    end_date = last_day(date_literal(last_month))

    periods = filter_valid_periods(distribution_log)
    last_day_on_sale = least(date_sub("deauthorized_date", 1), end_date)
    months_on_sale = (
        periods.groupBy("sku")
        .agg(
            month_start(F.min("authorized_date")).alias("first"),
            F.max(last_day_on_sale).alias("last"),
        )
        .filter("first <= last")
        .select(
            "sku",
            explode(sequence("first", "last", expr("INTERVAL 1 MONTH"))).alias("day"),
        )
    )
    edit_date = coalesce(col("last_updated").cast("date"), end_date)
    event_sources = (
        history.select(
            "sku", col("snapshot_date").alias("day"), state.alias("snapshot")
        ),
        compute_field_presence(products, "last_updated").select(
            "sku", edit_date.alias("day"), state.alias("master")
        ),
        periods.select(
            "sku", col("authorized_date").alias("day"), lit(True).alias("store_set_up")
        ),
    )
    events = months_on_sale.withColumn("starts_month", lit(True))
    for source in event_sources:
        events = events.unionByName(source, allowMissingColumns=True)
    return events.groupBy("sku", "day").agg(
        *(F.max(name).alias(name) for name in events.drop("sku", "day").columns)
    )


def infer_missing_months(
    history: DataFrame,
    products: DataFrame,
    distribution_log: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Impute the state of a product's data for each month in which it was on sale but has no snapshot.

    Store authorizations determine when the product was on sale. Its state is observed at each snapshot
    and at the product master's ``last_updated``. Each month is filled from the previous or next observation:

    * ``both_sides``: the two observations agree.
    * ``carried_forward``, ``carried_back``: only one of them exists.
    * ``before_last_edit``: they differ and the next one is the last edit, assumed to be the time of change.
    * ``after_store_setup``: they differ and a store was set up since the previous one, which is when
      retailers check item data and have it repaired.
    * ``nearest``: they differ and there is no evidence of when the change happened.

    ``evidence_days`` is the distance to the observation used; larger values mean lower confidence.
    The range ends with the month of ``as_of``, defaulting to the month in which snapshots and edits end.
    """
    state = coalesce("snapshot", "master")
    observed = when(
        state.isNotNull(),
        struct("day", state.alias("state"), isnull("snapshot").alias("is_edit")),
    )
    past_window = cumulative_window(["sku"], "day")
    future_window = cumulative_window(["sku"], desc("day"))
    missing_months = (
        _build_evidence_timeline(history, products, distribution_log, as_of)
        .withColumns(
            {
                "earlier": last(observed, ignorenulls=True).over(past_window),
                "last_setup": F.max(when(col("store_set_up"), col("day"))).over(
                    past_window
                ),
                "later": last(observed, ignorenulls=True).over(future_window),
                "next_snapshot": F.min(when(isnotnull("snapshot"), col("day"))).over(
                    future_window
                ),
            }
        )
        .filter(
            col("starts_month") & ~month_start("next_snapshot").eqNullSafe(col("day"))
        )
    )

    def impute(evidence: str, source_col: str) -> Column:
        return struct(lit(evidence).alias("evidence"), col(source_col).alias("taken"))

    imputation = (
        when(isnull("later"), impute("carried_forward", "earlier"))
        .when(isnull("earlier"), impute("carried_back", "later"))
        .when(
            col("earlier.state") == col("later.state"), impute("both_sides", "earlier")
        )
        .when(col("later.is_edit"), impute("before_last_edit", "earlier"))
        .when(
            col("last_setup") > col("earlier.day"), impute("after_store_setup", "later")
        )
        .when(
            datediff("day", "earlier.day") <= datediff("later.day", "day"),
            impute("nearest", "earlier"),
        )
        .otherwise(impute("nearest", "later"))
    )
    return (
        missing_months.select("sku", "day", imputation.alias("choice"))
        .filter(isnotnull("choice.taken"))
        .select(
            "sku",
            col("day").alias("snapshot_date"),
            "choice.taken.state.*",
            "choice.evidence",
            F.abs(datediff("day", "choice.taken.day")).alias("evidence_days"),
        )
        .withColumn(QUALITY_SCORE, len(FIELDS) - count_true(MISSING_FLAGS))
    )
