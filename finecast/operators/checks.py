"""Data quality checks that fail a job before it writes invalid rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct
from pyspark.sql.types import BooleanType, NumericType

from finecast.errors import DataQualityError

logger = logging.getLogger(__name__)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]


def report_check_result(
    check_name: str, passed: bool, details: str, strict: bool
) -> None:
    """Log a check result. If ``strict``, raise on failure instead so that a scheduled run stops."""
    message = f"{check_name}: {'PASS' if passed else 'FAIL'}, {details}"
    if strict and not passed:
        raise DataQualityError(message)
    logger.log(logging.INFO if passed else logging.WARNING, "%s", message)


def require_no_rows(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``violations`` is not empty."""
    for example in violations.take(1):
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def require_unique(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise on duplicate keys, which would cause fan-out in joins on those keys."""
    duplicates = df.groupBy(*keys).count().filter(col("count") > 1)
    require_no_rows(
        duplicates, f"{name} holds a value of {', '.join(keys)} more than once"
    )


def require_no_nulls(df: DataFrame, *extra_aggs: Column) -> tuple:
    """Raise, listing any numeric or boolean columns with nulls. Return ``extra_aggs``, computed in the same pass."""
    null_counts = struct(
        *(count_if(isnull(name)).alias(name) for name in numeric_columns(df))
    )
    result = df.agg(null_counts, *extra_aggs).first()
    if columns_with_nulls := {
        name: count for name, count in result[0].asDict().items() if count
    }:
        raise DataQualityError(
            f"Features are still null after filling: {columns_with_nulls}"
        )
    return result[1:]


def require_one_to_one(
    left: DataFrame, right: DataFrame, key: str, names: tuple[str, str]
) -> None:
    """Raise unless every key occurs exactly once in each DataFrame."""
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        count_if("is_left").alias(names[0]), count_if(~col("is_left")).alias(names[1])
    )
    unmatched = counts.filter((col(names[0]) != 1) | (col(names[1]) != 1))
    require_no_rows(
        unmatched, f"The {names[0]} and the {names[1]} do not cover the same rows"
    )
