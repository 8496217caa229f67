"""Split labelled rows chronologically into training and test sets."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from finecast.errors import ConfigurationError
from finecast.functions.basics import date_literal
from finecast.functions.windows import cumulative_window
from finecast.operators.keys import LABEL, SHIPMENT_SORT_KEY
from finecast.operators.ordering import with_row_number

TEST_FRACTION = 0.20
# Find the boundary with a top-k if the cutoff date has at most this many rows; otherwise number them in parallel.
MAX_TOP_ROWS = 20_000


class SplitBoundary(NamedTuple):
    """The upper bound of the training set, as plain values that can be serialized with a model."""

    day: str | None  # None if there are no training rows
    last_keys: Mapping[
        str, str | int
    ]  # Tie-breaker values of the last training row on that day
    n_train: int
    n_test: int


@dataclass(frozen=True)
class TrainTestSplit:
    """A DataFrame and the boundary that splits it into training and test rows."""

    rows: DataFrame
    cut: SplitBoundary
    day: str = "ship_date"

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return self.cut.n_train

    @property
    def n_test(self) -> int:
        """The number of test rows."""
        return self.cut.n_test

    @property
    def is_train(self) -> Column:
        """The predicate that selects the training rows."""
        if self.cut.day is None:
            return lit(False)
        row_date = col(self.day)
        cutoff_date = lit(self.cut.day).cast("date")
        keys = self.cut.last_keys
        upper_bound = (
            lit(value).cast(self.rows.schema[name].dataType).alias(name)
            for name, value in keys.items()
        )
        return (row_date < cutoff_date) | (
            (row_date == cutoff_date) & (struct(*keys) <= struct(*upper_bound))
        )

    @property
    def train(self) -> DataFrame:
        """The training rows, up to and including the boundary."""
        return self.rows.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        """The test rows, after the boundary."""
        return self.rows.filter(~self.is_train)

    @property
    def name(self) -> Column:
        """Each row's split name: "train" or "test"."""
        return when(self.is_train, "train").otherwise("test")

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add ``n_train`` and ``n_test`` columns to a DataFrame."""
        sizes = {"n_train": self.n_train, "n_test": self.n_test}
        return df.withColumns(
            {name: lit(size).cast("bigint") for name, size in sizes.items()}
        )


def split_by_time(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    order_by: Sequence[str] = SHIPMENT_SORT_KEY,
) -> TrainTestSplit:
    """Hold out the last ``test_fraction`` of a materialized DataFrame, rounding the training size down.

    A random split would leak future chargebacks into the training rows through the prior rate.
    The first ``order_by`` column must be a date. Rows are counted per date, and only those on the
    cutoff date are ranked.
    """
    if not 0 <= test_fraction <= 1:
        raise ConfigurationError(
            f"The test fraction must lie between 0 and 1, not {test_fraction}"
        )
    date_col, *tie_breakers = order_by
    rows_per_day = sorted(df.groupBy(date_col).count().collect())
    n_rows = sum(count for _, count in rows_per_day)
    n_train = math.floor(n_rows * (1 - Fraction(str(test_fraction))))

    n_before = 0
    for cutoff_date, count in rows_per_day:
        if n_before < n_train <= n_before + count:
            keys = df.filter(col(date_col) == date_literal(cutoff_date)).select(
                *tie_breakers
            )
            last_keys = _find_nth_row(keys, count, n_train - n_before)
            return TrainTestSplit(
                df,
                SplitBoundary(
                    cutoff_date.isoformat(), last_keys, n_train, n_rows - n_train
                ),
                date_col,
            )
        n_before += count
    return TrainTestSplit(df, SplitBoundary(None, {}, 0, n_rows), date_col)


def _find_nth_row(keys: DataFrame, n_keys: int, position: int) -> dict:
    """Return the row at the 1-based ``position`` among ``n_keys`` distinct rows, sorted by all columns."""
    if n_keys <= MAX_TOP_ROWS:
        [row] = keys.orderBy(*keys.columns).offset(position - 1).take(1)
    else:
        [row] = (
            with_row_number(keys, keys.columns, "_position")
            .filter(col("_position") == position)
            .collect()
        )
    return {name: row[name] for name in keys.columns}


def count_rows_per_class(df: DataFrame) -> dict[int, int]:
    """Count the rows per label, omitting labels with no rows."""
    n_rows, n_positive = df.agg(F.count("*"), count_if(col(LABEL) == 1)).first()
    return {
        label: count
        for label, count in enumerate((n_rows - n_positive, n_positive))
        if count
    }


def balanced_class_weight(counts: dict[int, int]) -> Column:
    """Return a sample weight that gives each class the same total weight and averages 1 over all rows."""
    weights = [
        (
            sum(counts.values()) / (len(counts) * counts[label])
            if label in counts
            else None
        )
        for label in (0, 1)
    ]
    return when(col(LABEL) == 1, weights[1]).otherwise(weights[0]).cast("double")


def compute_cutoff_dates(
    shipments: DataFrame, train_percents: Sequence[int]
) -> DataFrame:
    """Return the first ship date on which the cumulative share of ``n_lines`` reaches each percentage.

    There are few distinct dates, so counting lines per date is both exact and cheaper than a quantile sketch.
    """
    return (
        shipments.groupBy("ship_date")
        .agg(F.sum("n_lines").alias("count"))
        .withColumns(
            {
                "so_far": F.sum("count").over(cumulative_window([], "ship_date")),
                "n_lines": F.sum("count").over(Window.partitionBy()),
            }
        )
        .withColumn("train_percent", explode(lit(list(train_percents))))
        .filter("so_far * 100 >= n_lines * train_percent")
        .groupBy("train_percent")
        .agg(F.min("ship_date").alias("cut_date"), F.max("n_lines").alias("n_lines"))
    )
