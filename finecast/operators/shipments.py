"""Build the pipeline's two base grains: shipment lines and open order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, datediff, greatest, lit

from finecast.functions.basics import column_or_null
from finecast.operators.joins import split_by_bloom_filter, splittable_join
from finecast.operators.packing import reorder_for_compression, select_columns

# Defaults for compliance flags that are null or whose column is absent.
COMPLIANCE_DEFAULTS = {
    "asn_sent": False,
    "asn_sent_late": False,
    "all_labels_scannable": True,
}
# Unshipped orders count as compliant because they cannot have violated a shipping rule yet.
UNSHIPPED_COMPLIANCE = {
    "asn_sent_late": False,
    "days_late": 0,
    "all_labels_scannable": True,
}


def with_compliance(shipments: DataFrame) -> DataFrame:
    """Fill in the compliance flags and ``days_late`` where they are null or absent.

    If its column is absent, ``days_late`` is the days from requested ship date to delivery, clipped at zero.
    """
    if "days_late" in shipments.columns:
        days_late = coalesce("days_late", lit(0))
    else:
        delivery_date = column_or_null(shipments, "delivery_date", "date")
        requested_date = column_or_null(shipments, "requested_ship_date", "date")
        days_late = greatest(datediff(delivery_date, requested_date), lit(0))
    flags = {
        name: coalesce(column_or_null(shipments, name, "boolean"), lit(default))
        for name, default in COMPLIANCE_DEFAULTS.items()
    }
    return shipments.withColumns({**flags, "days_late": days_late})


def get_dated_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return shipments that have a ship date and a matching order, with retailer and compliance columns."""
    dated = shipments.filter(col("ship_date").isNotNull())
    return with_compliance(dated.join(orders, "order_id")).drop(
        "delivery_date", "requested_ship_date", "po_date"
    )


def join_shipment_lines(
    shipments: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Join dated shipments to their order lines, returning one row per shipment and line."""
    dated = get_dated_shipments(shipments, orders)
    # Spark optimizes away a projection that only reorders columns, so rename the join key to preserve it.
    join_inputs = (
        reorder_for_compression(df.withColumnRenamed("order_id", "_order"))
        for df in (order_lines, dated)
    )
    lines = splittable_join(*join_inputs, ["_order"]).withColumnRenamed(
        "_order", "order_id"
    )
    return select_columns(
        lines, list(dict.fromkeys(["order_id", *order_lines.columns, *dated.columns]))
    )


def count_lines_per_shipment(
    shipments: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return one row per dated shipment that has order lines, with the line count as ``n_lines``."""
    lines_per_order = order_lines.groupBy("order_id").agg(count("*").alias("n_lines"))
    return splittable_join(
        get_dated_shipments(shipments, orders), lines_per_order, ["order_id"]
    )


def get_shipped_order_lines(
    shipments: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return one row per shipped order line, with its retailer and dated shipment count as ``n_shipments``."""
    shipments_per_order = (
        shipments.filter(col("ship_date").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("n_shipments"))
        .join(orders.select("order_id", "retailer_id"), "order_id")
    )
    return splittable_join(order_lines, shipments_per_order, ["order_id"])


def get_open_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the orders with no matching shipment, dated or not."""
    return orders.join(shipments.select("order_id").distinct(), "order_id", "left_anti")


def get_open_order_lines(
    orders: DataFrame, order_lines: DataFrame, shipments: DataFrame, sifted: bool = True
) -> DataFrame:
    """Return open order lines. If ``sifted``, a broadcast Bloom filter drops most shipped lines before the shuffle."""
    open_orders = get_open_orders(orders, shipments)
    candidates = (
        split_by_bloom_filter(order_lines, open_orders, ["order_id"])[0]
        if sifted
        else order_lines
    )
    return build_unshipped_lines(open_orders, candidates)


def build_unshipped_lines(
    unshipped_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return the lines of the given unshipped orders, marked as compliant."""
    return splittable_join(order_lines, unshipped_orders, ["order_id"]).select(
        "line_id",
        "order_id",
        "retailer_id",
        "sku",
        col("units_ordered").alias("order_units"),
        col("po_date").alias("order_date"),
        col("line_total").alias("order_value"),
        *(lit(value).alias(name) for name, value in UNSHIPPED_COMPLIANCE.items()),
    )
