"""Corpus table access and column expressions shared by the operators."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from finecast.functions.basics import ColumnLike, as_column
from finecast.sources.tables import ParquetTableSource

# In Java regexes, \S matches anything except space and the control characters from tab to carriage return.
WORD = r"\S+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder with all of its stored columns."""
    return ParquetTableSource(spark, folder).read_as_stored(name)


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnLike) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array 0, step, 2 * step, ... up to but excluding ``stop``."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside an array lambda."""
    return transform(array(value), func)[0]


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents using a CRC32 of ``doc_id`` that any tool can reproduce; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(1)


def row_key(*columns: ColumnLike) -> Column:
    """Build a hash key for joining results back to their rows, even when ids are null or duplicated."""
    values = [as_column(column) for column in columns]
    return xxhash64(*values, *(value.isNull() for value in values)).alias("row_key")


def double_array_literal(values: Iterable[float]) -> Column:
    """Return an array literal that is cheap to build and plan regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings whose rows are embedded in the query plan as a literal."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records), ArrayType(struct)))
    )


def extract_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: ColumnLike) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty for null or a URL without ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
