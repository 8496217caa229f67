"""Window specs for partitions that are known to be small, such as the distinct dates of one product.

For partitions that grow with the data, use ``finecast.operators.ordering`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

from finecast.functions.basics import ColumnLike


def in_order(partition_by: Sequence[ColumnLike], *order_by: ColumnLike) -> WindowSpec:
    """Return an ordered window for ``lag``, ``lead`` and ranking functions."""
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def cumulative_window(
    partition_by: Sequence[ColumnLike], *order_by: ColumnLike
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return in_order(partition_by, *order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_rows_window(
    partition_by: Sequence[ColumnLike], *order_by: ColumnLike
) -> WindowSpec:
    """Return a window over all rows in the partition before the current row."""
    return in_order(partition_by, *order_by).rowsBetween(Window.unboundedPreceding, -1)
