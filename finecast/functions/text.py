"""Text formatting and glob matching for paths."""

import fnmatch
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, btrim, concat, lit, rint, when

from finecast.functions.basics import ColumnLike, any_of, as_column

# Every character with the Unicode property White_Space.
UNICODE_WHITE_SPACE = "".join(
    chr(code)
    for code in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


def format_dollars(
    amount: ColumnLike, million_digits: int = 2, shorten_negatives: bool = False
) -> Column:
    """Format an amount as "$1.25M", "$38K" or "$940", rounding once, half to even.

    The unit is chosen before rounding. Negative amounts are abbreviated only if ``shorten_negatives`` is set.
    """
    decimal_amount = as_column(amount).cast("decimal(30,4)")
    magnitude = F.abs(decimal_amount) if shorten_negatives else decimal_amount

    def format_in_units(unit: int, digits: int, suffix: str) -> Column:
        rounded = bround(decimal_amount * lit(Decimal(1) / unit), digits)
        return concat(lit("$"), rounded.cast("string"), lit(suffix))

    return (
        when(magnitude >= 1_000_000, format_in_units(1_000_000, million_digits, "M"))
        .when(magnitude >= 1_000, format_in_units(1_000, 0, "K"))
        .otherwise(format_in_units(1, 0, ""))
    )


def format_percent(fraction: ColumnLike, digits: int = 0) -> Column:
    """Format a fraction as a percentage such as "70%" or "12.5%", rounding half to even."""
    scaled = rint(as_column(fraction) * 10 ** (digits + 2)).cast("bigint")
    percent = scaled * lit(Decimal(1).scaleb(-digits)) if digits else scaled
    return concat(percent.cast("string"), lit("%"))


def strip_white_space(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_WHITE_SPACE))


def matches_any_glob(text: ColumnLike, patterns: Iterable[str]) -> Column:
    """Check whether the entire string matches any glob pattern. ``*`` also matches slashes."""
    regexes = (fnmatch.translate(pattern).removesuffix(r"\Z") for pattern in patterns)
    return any_of(as_column(text).rlike(rf"\A{regex}\z") for regex in regexes)
