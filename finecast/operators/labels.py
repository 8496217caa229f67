"""Attribute chargebacks to shipment lines.

A chargeback references a SKU, a retailer and a date (``month``), but no shipment. A range join to every
line in its window would explode the row count for high-volume SKU-retailer pairs, so both inputs are
instead unioned into one sorted timeline. Window functions run over range slices, or over a pair's
distinct days, whose number is bounded by the date range even for hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline,
    isnull,
    last,
    lead,
    lit,
    struct,
    when,
)

from finecast.functions.basics import (
    DOLLAR_TOTAL_TYPE,
    sum_dollars,
    is_true,
    all_not_null,
    safe_divide,
)
from finecast.functions.windows import preceding_rows_window, cumulative_window
from finecast.operators.joins import as_of_join, splittable_join
from finecast.operators.keys import LABEL, LINE_KEY, PAIR_KEY, SHIPMENT_SORT_KEY
from finecast.operators.ordering import RangeSlicer, get_latest_per_key

WINDOW_DAYS = 90


def last_line_per_day(lines: DataFrame) -> DataFrame:
    """Return the last shipment line per pair and day, the only one a chargeback can be linked to."""
    # Null keys never match, but a filter here would be pushed down to the scans and prevent Spark
    # from reusing their shuffle exchanges for the other consumer of the same lines.
    return get_latest_per_key(lines, ("ship_date", *PAIR_KEY), LINE_KEY)


def link_charge_days(
    charge_days: DataFrame, lines: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add the columns of the latest line shipped 1 to ``window_days`` days earlier, dropping unmatched rows.

    ``charge_days`` contains chargebacks aggregated by pair and ``month``.
    """
    daily_last_lines = last_line_per_day(lines)
    line_struct = struct(*daily_last_lines.drop(*PAIR_KEY).columns)
    timeline = charge_days.filter(all_not_null(*PAIR_KEY, "month")).unionByName(
        daily_last_lines.select(
            *PAIR_KEY, col("ship_date").alias("month"), line_struct.alias("_line")
        ),
        allowMissingColumns=True,
    )
    # Sort charges before shipments so they cannot be linked to a same-day shipment.
    running_window = cumulative_window(PAIR_KEY, "month", col("_line").isNotNull())
    return (
        timeline.withColumn(
            "_link", last("_line", ignorenulls=True).over(running_window)
        )
        .filter(
            col("_line").isNull()
            & (datediff("month", "_link.ship_date") <= window_days)
        )
        .select(*charge_days.columns, "_link.*")
    )


def link_chargebacks(
    chargebacks: DataFrame, lines: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Left join each chargeback to the shipment line that most likely caused it."""
    links = link_charge_days(
        chargebacks.select(*PAIR_KEY, "month").distinct(), lines, window_days
    )
    return splittable_join(chargebacks, links, [*PAIR_KEY, "month"], "left")


def _aggregate_daily_charges(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.groupBy(*PAIR_KEY, "month").agg(
        count("*").alias("n_chargebacks"), sum_dollars("amount").alias("amount")
    )


def aggregate_linked_charges(
    lines: DataFrame, chargebacks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the chargeback count, total amount and first charge date for each line with linked chargebacks."""
    return (
        link_charge_days(
            _aggregate_daily_charges(chargebacks),
            lines.select(*PAIR_KEY, *SHIPMENT_SORT_KEY),
            window_days,
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("n_chargebacks").alias("n_chargebacks"),
            sum_dollars("amount").alias("linked_amount"),
            F.min("month").alias("first_charged"),
        )
    )


def attach_linked_charges(lines: DataFrame, linked_charges: DataFrame) -> DataFrame:
    """Left join lines to the output of ``aggregate_linked_charges``, zero-fill missing totals and add the label."""
    return _with_label_and_defaults(lines.join(linked_charges, list(LINE_KEY), "left"))


def _with_label_and_defaults(linked_lines: DataFrame) -> DataFrame:
    return linked_lines.withColumns(
        {
            LABEL: col("n_chargebacks").isNotNull().cast("int"),
            "n_chargebacks": coalesce("n_chargebacks", lit(0)),
            "linked_amount": coalesce("linked_amount", lit(0)),
        }
    )


def with_linked_charges(
    lines: DataFrame, chargebacks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add the label and the columns from ``aggregate_linked_charges``.

    A chargeback can only be reattributed to a later line, so recent lines can be labelled without earlier history.
    """
    return attach_linked_charges(
        lines, aggregate_linked_charges(lines, chargebacks, window_days)
    )


def with_labels(
    lines: DataFrame, chargebacks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add the ``chargeback`` label to materialized lines: 1 if the line has a linked chargeback, otherwise 0."""
    labelled = label_with_duplicates(
        RangeSlicer(lines, SHIPMENT_SORT_KEY, PAIR_KEY), lines, chargebacks, window_days
    )
    return labelled.select(*lines.columns, LABEL)


def label_with_duplicates(
    slicer: RangeSlicer, lines: DataFrame, chargebacks: DataFrame, window_days: int
) -> DataFrame:
    """Apply ``label_within_slices``, giving duplicate lines the same label and lines with a null key 0."""
    duplicates_window = slicer.in_order().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    label = when(
        all_not_null(*LINE_KEY), F.max(LABEL).over(duplicates_window)
    ).otherwise(0)
    return label_within_slices(slicer, lines, chargebacks, window_days).withColumn(
        LABEL, label
    )


def label_within_slices(
    slicer: RangeSlicer, lines: DataFrame, chargebacks: DataFrame, window_days: int
) -> DataFrame:
    """Label lines as in ``with_labels``, for callers that reuse the slicer built on ``lines`` for further windows.

    Charge dates are interleaved with each pair's lines, sorting before same-day lines. A line is then
    linked if and only if the next row is a charge within ``window_days``. Slices always start at a line,
    so a boundary never separates a line from its charge.
    """
    charge_days = (
        chargebacks.select(*PAIR_KEY, col("month").alias("ship_date"))
        .dropna()
        .distinct()
    )
    timeline = lines.unionByName(
        charge_days.withColumn("_charged", col("ship_date")), allowMissingColumns=True
    )
    days_to_charge = datediff(lead("_charged").over(slicer.in_order()), "ship_date")
    return (
        slicer.assign(timeline)
        .withColumn(LABEL, is_true(days_to_charge <= window_days).cast("int"))
        .filter(isnull("_charged"))
        .drop("_charged")
    )


def link_within_slices(
    slicer: RangeSlicer, lines: DataFrame, chargebacks: DataFrame, window_days: int
) -> DataFrame:
    """Add the ``with_linked_charges`` columns with a single shuffle of the lines, sorted as in ``label_within_slices``.

    Each line starts a run that includes all charges up to the next line. Those within ``window_days`` are linked to it.
    """
    charge_struct = struct("n_chargebacks", "amount", "month").alias("_charge")
    charge_days = _aggregate_daily_charges(
        chargebacks.dropna(subset=[*PAIR_KEY, "month"])
    )
    charges = charge_days.select(
        *PAIR_KEY, col("month").alias("ship_date"), charge_struct
    )
    line_ship_date = when(isnull("_charge"), col("ship_date"))
    running_window = slicer.in_order()
    is_within_window = (
        datediff("ship_date", F.max(line_ship_date).over(running_window)) <= window_days
    )
    per_line_window = slicer.equal_in("_run")
    charge_aggregates = {
        "n_chargebacks": F.sum("_linked.n_chargebacks").over(per_line_window),
        "linked_amount": F.sum("_linked.amount")
        .over(per_line_window)
        .cast(DOLLAR_TOTAL_TYPE),
        "first_charged": F.min("_linked.month").over(per_line_window),
    }
    return _with_label_and_defaults(
        slicer.assign(lines.unionByName(charges, allowMissingColumns=True))
        .withColumns(
            {
                "_run": count(line_ship_date).over(running_window),
                "_linked": when(is_within_window, col("_charge")),
            }
        )
        .withColumns(
            {
                name: when(all_not_null(*LINE_KEY), value)
                for name, value in charge_aggregates.items()
            }
        )
        .filter(isnull("_charge"))
        .drop("_charge", "_linked", "_run")
    )


def with_window_labels(
    lines: DataFrame, chargebacks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Label a line positive if any chargeback for its pair follows within ``window_days``.

    Also adds ``n_chargebacks`` and ``window_amount``. Each chargeback emits a positive delta
    ``window_days`` before its date and a negative delta on that date. The cumulative sum of these
    deltas gives the totals for any day, which are attached to the lines with an as-of join.
    """
    deltas = array(
        struct(date_sub("month", window_days).alias("day"), lit(1).alias("sign")),
        struct(col("month").alias("day"), lit(-1).alias("sign")),
    )
    window_totals = (
        chargebacks.filter(all_not_null(*PAIR_KEY, "month"))
        .select(*PAIR_KEY, "amount", inline(deltas))
        .groupBy(*PAIR_KEY, "day")
        .agg(
            F.sum("sign").alias("count_step"),
            sum_dollars(col("amount") * col("sign")).alias("amount_step"),
        )
        .select(
            *PAIR_KEY,
            "day",
            F.sum("count_step")
            .over(cumulative_window(PAIR_KEY, "day"))
            .alias("n_chargebacks"),
            F.sum("amount_step")
            .over(cumulative_window(PAIR_KEY, "day"))
            .cast(DOLLAR_TOTAL_TYPE)
            .alias("window_amount"),
        )
    )
    n_chargebacks = coalesce("n_chargebacks", lit(0))
    return (
        as_of_join(lines, window_totals, PAIR_KEY, "ship_date", "day")
        .withColumns(
            {
                LABEL: (n_chargebacks > 0).cast("int"),
                "n_chargebacks": n_chargebacks,
                "window_amount": coalesce("window_amount", lit(0)),
            }
        )
        .drop("day")
    )


def build_pair_timeline(lines: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return one row per pair and ``day`` with the daily counts ``n_lines`` and ``n_chargebacks``.

    On days with chargebacks, ``lag_days`` is the number of days since the pair's previous ship date, and
    ``first_link`` is true if no earlier chargeback links to that ship date. Rows with a null key
    are kept so that totals are complete, but have a null lag.
    """
    ship_events = lines.select(
        *PAIR_KEY, col("ship_date").alias("day"), lit(True).alias("is_line")
    )
    charge_events = chargebacks.select(
        *PAIR_KEY, col("month").alias("day"), lit(False).alias("is_line")
    )
    has_lines = col("n_lines") > 0
    has_charges = col("n_chargebacks") > 0
    return (
        ship_events.unionByName(charge_events)
        .groupBy(*PAIR_KEY, "day")
        .agg(
            count_if("is_line").alias("n_lines"),
            count_if(~col("is_line")).alias("n_chargebacks"),
        )
        .withColumns(
            {
                "last_shipped": F.max(when(has_lines, col("day"))).over(
                    preceding_rows_window(PAIR_KEY, "day")
                ),
                "last_charged": F.max(when(has_charges, col("day"))).over(
                    preceding_rows_window(PAIR_KEY, "day")
                ),
            }
        )
        .withColumns(
            {
                "lag_days": when(
                    has_charges & all_not_null(*PAIR_KEY),
                    datediff("day", "last_shipped"),
                ),
                "first_link": coalesce(
                    col("last_charged") <= col("last_shipped"), lit(True)
                ),
            }
        )
        .drop("last_shipped", "last_charged")
    )


def with_point_in_time_rate(
    lines: DataFrame, chargebacks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add the pair's chargeback rate as of the ship date, without leaking future data.

    ``n_prior`` counts the pair's lines shipped on earlier days, ``n_known`` counts those already
    charged back by the ship date, and ``known_rate`` is ``n_known / n_prior``.
    """
    is_new_positive = col("first_link") & (col("lag_days") <= window_days)
    prior_counts = (
        build_pair_timeline(lines, chargebacks)
        .withColumns(
            {
                "n_prior": F.sum("n_lines").over(
                    preceding_rows_window(PAIR_KEY, "day")
                ),
                "n_known": count_if(is_new_positive).over(
                    cumulative_window(PAIR_KEY, "day")
                ),
            }
        )
        .filter(col("n_lines") > 0)
        .select(*PAIR_KEY, col("day").alias("ship_date"), "n_prior", "n_known")
    )
    return (
        splittable_join(lines, prior_counts, [*PAIR_KEY, "ship_date"], "left")
        .fillna(0, ["n_prior", "n_known"])
        .withColumn("known_rate", safe_divide("n_known", "n_prior"))
    )
