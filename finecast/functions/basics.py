"""General-purpose column expressions: lookups, safe arithmetic, date helpers and seeded random numbers."""

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    lit,
    month,
    shiftrightunsigned,
    trunc,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    year,
)

ColumnLike = Column | str

DOLLAR_TYPE = "decimal(18,2)"
DOLLAR_TOTAL_TYPE = "decimal(28,2)"


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return col(column) if isinstance(column, str) else column


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column, or a typed null literal if the column is missing."""
    return col(name) if name in df.columns else lit(None).cast(data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_true(flag: ColumnLike) -> Column:
    """Coalesce a nullable flag to false."""
    return coalesce(flag, lit(False))


def count_true(flags: Iterable[ColumnLike]) -> Column:
    """Count the true flags in each row."""
    return reduce(add, (is_true(flag).cast("int") for flag in flags))


def lookup(
    key: ColumnLike, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a key by exact match in a small static mapping, falling back to ``default``."""
    map_column = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    value = try_element_at(map_column, as_column(key))
    return value if default is None else coalesce(value, lit(default))


def sum_or_zero(values: ColumnLike, data_type: str = "bigint") -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(values), lit(0)).cast(data_type)


def sum_dollars(amounts: ColumnLike) -> Column:
    """Sum a column of dollar amounts exactly, treating null as 0."""
    return sum_or_zero(amounts, DOLLAR_TOTAL_TYPE)


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, default: float | None = None
) -> Column:
    """Divide as doubles, returning ``default`` if the denominator is 0 or either operand is null."""
    quotient = try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    return quotient if default is None else coalesce(quotient, lit(float(default)))


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, digits: int
) -> Column:
    """Divide two exact numbers and round once, half away from zero. Return null if the denominator is 0.

    Decimal division already rounds its result, and double rounding can change the last digit.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    scaled_dividend = F.abs(dividend) * lit(Decimal(2 * 10**digits)) + F.abs(divisor)
    abs_quotient = call_function("div", scaled_dividend, F.abs(divisor) * 2)
    signed_quotient = when((dividend < 0) != (divisor < 0), -abs_quotient).otherwise(
        abs_quotient
    )
    return when(divisor != 0, signed_quotient * lit(Decimal(1).scaleb(-digits)))


def date_literal(day: date | None) -> Column:
    """Build a date literal from a collected value. Unlike ``lit``, this handles None and years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def month_start(day: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: ColumnLike) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return year(day) * 12 + month(day) - 1


def deterministic_uniform(salt: str, seed: int, *keys: ColumnLike) -> Column:
    """Return a pseudo-random number in [0, 1) by hashing the salt, seed and row keys.

    Unlike ``rand(seed)``, the result is stable across repartitioning and task retries.
    """
    hash_value = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(hash_value, 11) / float(2**53)
