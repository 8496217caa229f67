"""Small DataFrames built from local Python values, such as settings or summary metrics."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame as a local relation, so its size is known and it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_as_literal_frame(bounded_df: DataFrame) -> DataFrame:
    """Collect a DataFrame into a local relation. Use only for results whose size does not grow with the input."""
    return bounded_df.sparkSession.createDataFrame(
        bounded_df.toArrow(), bounded_df.schema
    )


def with_null_row(frame: DataFrame) -> DataFrame:
    """Append an all-null row, which column sums and counts ignore.

    This lets a report that explodes each row over a fixed list of groups return every group for empty input.
    """
    single_row_df = frame.sparkSession.range(1, numPartitions=1).drop("id")
    return frame.unionByName(single_row_df, allowMissingColumns=True)
