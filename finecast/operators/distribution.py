"""Derive authorized store counts per product from the log of authorization periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct

from finecast.functions.basics import all_not_null, sum_or_zero
from finecast.functions.windows import cumulative_window


def filter_valid_periods(distribution_log: DataFrame) -> DataFrame:
    """Return the periods that have a non-null SKU and store and span at least one day."""
    return distribution_log.filter(
        all_not_null("sku", "store_id", "authorized_date")
    ).filter("deauthorized_date IS NULL OR deauthorized_date > authorized_date")


def compute_store_changes(distribution_log: DataFrame) -> DataFrame:
    """Compute ``change``: 1 on the day a product becomes authorized in a store, -1 on the day it is deauthorized.

    Duplicate and overlapping periods are merged: a product is authorized while any period is open.
    """
    boundary_events = array(
        struct(col("authorized_date").alias("day"), lit(1).alias("step")),
        struct(col("deauthorized_date").alias("day"), lit(-1).alias("step")),
    )
    n_open_periods = F.sum("step").over(cumulative_window(["sku", "store_id"], "day"))
    change = (n_open_periods > 0).cast("int") - (n_open_periods - col("step") > 0).cast(
        "int"
    )
    return (
        filter_valid_periods(distribution_log)
        .select("sku", "store_id", inline(boundary_events))
        .filter(col("day").isNotNull())
        .groupBy("sku", "store_id", "day")
        .agg(F.sum("step").alias("step"))
        .select("sku", "day", change.alias("change"))
    )


def count_stores_on_ship_dates(
    lines: DataFrame, distribution_log: DataFrame
) -> DataFrame:
    """Count shipment lines and authorized stores per product and ship date.

    A running sum per product avoids a range join between dates and authorization periods.
    """
    shipped = lines.filter(col("sku").isNotNull()).select(
        "sku", col("ship_date").alias("day")
    )
    return (
        shipped.unionByName(
            compute_store_changes(distribution_log), allowMissingColumns=True
        )
        .groupBy("sku", "day")
        .agg(
            count_if(isnull("change")).alias("n_lines"),
            sum_or_zero("change").alias("change"),
        )
        .select(
            "sku",
            col("day").alias("ship_date"),
            "n_lines",
            F.sum("change").over(cumulative_window(["sku"], "day")).alias("n_stores"),
        )
        .filter(col("n_lines") > 0)
    )
