"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from finecast.sources.literals import literal_frame
from finecast.sources.schemas import TABLE_SCHEMAS
from finecast.sql_definitions import build_sql_definition

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def _cast_rows(rows: Iterable[Sequence], schema: StructType) -> list[list]:
    """Cast date, timestamp and decimal values, which may be given as strings, to their schema types."""
    parsers = [_PARSERS.get(type(field.dataType)) for field in schema]
    return [
        [
            parse(str(value)) if parse and value is not None else value
            for parse, value in zip(parsers, row, strict=True)
        ]
        for row in rows
    ]


def frame(schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows in the active SparkSession."""
    return literal_frame(
        SparkSession.active(), _cast_rows(rows, StructType.fromDDL(schema)), schema
    )


def table(table_name: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame with the schema of the given source table."""
    return frame(TABLE_SCHEMAS[table_name], *rows)


def add_parquet_file(
    source_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> Path:
    """Append one Parquet file to a table under ``source_dir`` and return its path."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row)) for row in _cast_rows(rows, schema)]
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    # Disable Parquet statistics: they exclude NaN, and DuckDB would rely on them instead of the row values.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        temp_path,
        write_statistics=False,
    )
    return temp_path.rename(path)


def write_source(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables to ``source_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(source_dir, table_name, tables.get(table_name, ()))
    return str(source_dir)


def run_sql(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(source) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        float(value) for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    if isinstance(actual, DataFrame):
        actual, expected = actual.collect(), _cast_rows(expected, actual.schema)
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, source: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a SQL query over a source directory."""
    columns, rows = run_sql(source, sql)
    assert actual.columns == columns
    assert_rows_equal(actual.collect(), rows)


def column(df: DataFrame, column_name: str, by: str) -> dict:
    """Collect a column into a dict keyed by the ``by`` column."""
    return dict(df.select(by, column_name).collect())


def compute_roc_auc(scored_rows: Iterable[Sequence]) -> float:
    """Compute ROC AUC over all positive-negative pairs of (score, label) rows, counting ties as 0.5."""
    scores, labels = np.array([tuple(row) for row in scored_rows], dtype=float).T
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def select_from(
    source: str, definition: str, columns: str, where: str = "true"
) -> list[tuple]:
    """Run one of the library's SQL definitions and return the selected columns of the matching rows."""
    return run_sql(
        source,
        f"SELECT {columns} FROM ({build_sql_definition(definition)}) WHERE {where}",
    )[1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output, which is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
