"""Determine the cutoff month of a dataset."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from finecast.functions.basics import month_start

logger = logging.getLogger(__name__)


def resolve_last_month(
    df: DataFrame,
    date_column: str,
    dataset_name: str,
    as_of: date | None = None,
    max_step: int = 1,
) -> date | None:
    """Return the first day of the dataset's cutoff month, logging a warning if any rows fall in later months.

    Uses the month of ``as_of`` if given, otherwise the end of the longest run of non-empty months at most
    ``max_step`` months apart. This includes a partial final month but excludes outliers such as a mistyped century.
    """
    monthly_counts = dict(
        df.filter(isnotnull(date_column))
        .groupBy(month_start(date_column))
        .count()
        .collect()
    )
    last_month = (
        as_of.replace(day=1)
        if as_of
        else _end_of_longest_run(sorted(monthly_counts), max_step)
    )
    if n_after_cutoff := sum(
        count for month, count in monthly_counts.items() if month > last_month
    ):
        logger.warning(
            "%d %s are dated after the month of %s, where the data is taken to end",
            n_after_cutoff,
            dataset_name,
            last_month,
        )
    return last_month


def _end_of_longest_run(months: list[date], max_step: int) -> date | None:
    run_lengths, previous = {}, None
    for month in months:
        continues_run = (
            previous
            and 12 * (month.year - previous.year) + month.month - previous.month
            <= max_step
        )
        run_lengths[month], previous = (
            run_lengths[previous] + 1 if continues_run else 1
        ), month
    return max(reversed(months), key=run_lengths.get, default=None)
