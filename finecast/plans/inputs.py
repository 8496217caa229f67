"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame

from finecast.operators.features import build_observed_lines
from finecast.operators.product_quality import with_current_quality
from finecast.operators.shipments import (
    join_shipment_lines,
    get_open_order_lines,
    count_lines_per_shipment,
)
from finecast.sources.tables import TableSource


def load_shipment_lines(tables: TableSource) -> DataFrame:
    """Load shipments joined to their orders and order lines."""
    # All three tables grow with the business, so avoid broadcasting them regardless of their compressed size.
    return join_shipment_lines(
        tables.shipments, tables.orders.hint("merge"), tables.order_lines.hint("merge")
    )


def load_shipment_line_counts(tables: TableSource) -> DataFrame:
    """Load shipments with their line counts, for jobs that need no line-level detail."""
    return count_lines_per_shipment(
        tables.shipments, tables.orders.hint("merge"), tables.order_lines
    )


def load_observed_lines(tables: TableSource) -> DataFrame:
    """Load shipment lines with their linked chargebacks and product data as of the ship date."""
    return build_observed_lines(
        load_shipment_lines(tables), tables.chargebacks, tables.history
    )


def load_open_lines(tables: TableSource, sifted: bool = False) -> DataFrame:
    """Load open order lines with current product data. ``sifted`` reduces shuffle at the cost of a broadcast."""
    open_lines = get_open_order_lines(
        tables.orders, tables.order_lines, tables.shipments, sifted
    )
    return with_current_quality(open_lines, tables.products)
