"""Rolling-window shipment features built from the EDI exceptions a retailer reported for a product.

To avoid a range join, each exception emits a delta when it enters the window and another when it leaves.
The deltas are accumulated by day for each retailer-product pair, and lines are as-of joined to the running counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from finecast.functions.basics import is_true, all_not_null
from finecast.functions.windows import preceding_rows_window, cumulative_window
from finecast.operators.joins import as_of_join, splittable_join
from finecast.operators.keys import PAIR_KEY

WINDOW_DAYS = 90
EXCEPTION_COUNT_COLUMNS = (
    "n_exceptions",
    "n_asn_errors",
    "n_data_errors",
    "n_unrepaired",
)

# Error codes for a rejected advance shipping notice (ASN) and for invalid product data.
ASN_ERROR_CODE = "ASN_REJECTED"
DATA_ERROR_CODES = ("VALUE_MISSING", "VALUE_MISMATCH")


def with_recent_exceptions(
    lines: DataFrame,
    exceptions: DataFrame,
    changes: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Add ``EXCEPTION_COUNT_COLUMNS`` for the pair's exceptions 1 to ``window_days`` days before the ship date.

    A data error is unrepaired unless its field was populated after the error and before the ship date.
    ``days_since_exception`` is null if the window is empty. Records dated on or after the ship date are ignored.
    """
    valid_exceptions = with_repair_day(
        exceptions.filter(all_not_null(*PAIR_KEY, "raised_at")).distinct(), changes
    )
    window_end = date_add("day", window_days)
    is_asn_error = col("error_code") == ASN_ERROR_CODE
    is_data_error = col("error_code").isin(*DATA_ERROR_CODES)
    count_filters = {
        "n_exceptions": lit(True),
        "n_asn_errors": is_asn_error,
        "n_data_errors": is_data_error,
    }
    unrepaired_filter = {"n_unrepaired": is_data_error}

    def build_delta(day: Column, sign: int, filters: dict[str, Column]) -> Column:
        increments = (
            (sign * is_true(filters.get(name, lit(False))).cast("int")).alias(name)
            for name in EXCEPTION_COUNT_COLUMNS
        )
        return struct(
            date_add(day, 1).alias("since"),
            when(lit(sign > 0), day).alias("raised"),
            *increments
        )

    deltas = array(
        build_delta(col("day"), 1, count_filters | unrepaired_filter),
        build_delta(window_end, -1, count_filters),
        build_delta(least(window_end, "repair_day"), -1, unrepaired_filter),
    )
    window = cumulative_window(PAIR_KEY, "since")
    running_counts = (
        valid_exceptions.select(*PAIR_KEY, inline(deltas))
        .groupBy(*PAIR_KEY, "since")
        .agg(
            F.max("raised").alias("raised"),
            *(F.sum(name).alias(name) for name in EXCEPTION_COUNT_COLUMNS)
        )
        .withColumns(
            {
                "raised": F.max("raised").over(window),
                **{name: F.sum(name).over(window) for name in EXCEPTION_COUNT_COLUMNS},
            }
        )
    )
    return (
        as_of_join(lines, running_counts, PAIR_KEY, "ship_date", "since")
        .fillna(0, list(EXCEPTION_COUNT_COLUMNS))
        .withColumn(
            "days_since_exception",
            when(col("n_exceptions") > 0, datediff("ship_date", "raised")),
        )
        .drop("since", "raised")
    )


def with_repair_day(exceptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each exception's ``day`` and the ``repair_day`` on which its field was next populated, or null if never."""
    keys = ["sku", "field", "day"]
    dated_exceptions = exceptions.withColumn("day", col("raised_at").cast("date"))
    field_updates = changes.filter(isnotnull("new_value")).withColumn(
        "day", col("changed_at").cast("date")
    )
    later_days_window = preceding_rows_window(["sku", "field"], desc("day"))
    repair_lookup = (
        dated_exceptions.select(*keys)
        .unionByName(
            field_updates.select(*keys, "changed_at"), allowMissingColumns=True
        )
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max("changed_at").alias("last_filled_at"))
        .withColumn(
            "next_filled_on",
            F.min(col("last_filled_at").cast("date")).over(later_days_window),
        )
    )
    repair_day = when(col("last_filled_at") > col("raised_at"), col("day")).otherwise(
        col("next_filled_on")
    )
    return splittable_join(dated_exceptions, repair_lookup, keys, "left").select(
        *dated_exceptions.columns, repair_day.alias("repair_day")
    )
