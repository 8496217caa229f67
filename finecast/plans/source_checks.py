"""Jobs that profile and validate the source tables before downstream processing."""

import logging
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from finecast.concurrency import run_concurrently
from finecast.errors import FinecastError
from finecast.operators.join_health import (
    compute_key_integrity_stats,
    compute_key_match_stats,
    window_match,
)
from finecast.operators.joins import union_named_frames
from finecast.plans import frames
from finecast.plans.inputs import load_shipment_lines
from finecast.sources.literals import literal_frame
from finecast.sources.tables import Source, TableSource, open_tables
from finecast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Expected (min, max) row count for each table.
EXPECTED_ROWS = {
    "retailer_chargebacks": (5_000, 7_000),
    "retailer_deductions": (10_000, 20_000),
    "retailer_shipments": (40_000, 50_000),
    "product_master": (20, 50),
    "distribution_log": (10, 1_000),
    "retailer_deduction_codes": (5, 100),
}
PROFILED_DATE_COLUMNS = {
    "retailer_shipments": "ship_date",
    "retailer_chargebacks": "month",
}
# A product master column is profiled for nulls if its name contains one of these keywords.
PROFILED_COLUMN_KEYWORDS = ("gtin", "upc", "case", "weight", "dim", "length")

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("retailer_order_lines", "order_id", "retailer_orders"),
    ("retailer_shipments", "order_id", "retailer_orders"),
    ("retailer_order_lines", "sku", "product_master"),
    ("retailer_chargebacks", "sku", "product_master"),
    ("retailer_orders", "retailer_id", "retailers"),
    ("retailer_chargebacks", "retailer_id", "retailers"),
    ("retailer_deductions", "code_id", "retailer_deduction_codes"),
    ("retailer_orders", "order_id", "retailer_shipments"),
)

_UNREADABLE_COUNT = -1
_PROFILE_SCHEMA = (
    "measure string, subject string, n bigint, rate double, date_value date, ok boolean"
)


class _Finding(NamedTuple):
    measure: str
    subject: str
    n: int | None = None
    rate: float | None = None
    date_value: date | None = None
    ok: bool | None = None


def _profile_table(
    tables: TableSource, table: str, min_rows: int, max_rows: int
) -> Iterator[_Finding]:
    """Yield all profiling results for a table, computed in a single pass."""
    df = tables.read_as_stored(table)
    date_column = PROFILED_DATE_COLUMNS.get(table)
    date_bounds = (
        {
            "min_date": F.min(date_column).cast("date"),
            "max_date": F.max(date_column).cast("date"),
        }
        if date_column
        else {}
    )
    null_counts = {
        name: count_if(isnull(name))
        for name in df.columns
        if table == "product_master"
        and any(keyword in name.lower() for keyword in PROFILED_COLUMN_KEYWORDS)
    }
    n_rows, *stats = df.agg(
        count("*"), *date_bounds.values(), *null_counts.values()
    ).first()

    yield _Finding("row_count", table, n_rows, ok=min_rows <= n_rows <= max_rows)
    for measure, value in zip(date_bounds, stats):
        yield _Finding(measure, f"{table}.{date_column}", date_value=value)
    for name, n_null in zip(null_counts, stats[len(date_bounds) :]):
        yield _Finding("null_count", name, n_null, n_null / max(n_rows, 1))


def _profile_match_rate(tables: TableSource) -> Iterator[_Finding]:
    stats = window_match(tables.chargebacks, load_shipment_lines(tables)).first()
    yield _Finding(
        "window_match",
        "retailer_chargebacks",
        stats.n_matched,
        stats.match_rate,
        ok=stats.usable,
    )


def _run_probe_safely(
    probe: Iterator[_Finding], measure: str, subject: str
) -> list[_Finding]:
    try:
        return list(probe)
    except (FinecastError, PySparkException, Py4JJavaError) as error:
        logger.warning("Could not take the %s of %s: %s", measure, subject, error)
        return [_Finding(measure, subject, _UNREADABLE_COUNT, ok=False)]


def source_profile(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    expected_rows: Mapping[str, tuple[int, int]] = EXPECTED_ROWS,
) -> DataFrame:
    """Profile row counts, date ranges, product null rates and match rate to check the sources can support a model.

    Unreadable sources are reported with a count of -1, and the remaining sources are still profiled.
    """
    tables = open_tables(spark, source)
    workspace = Workspace(spark, output)
    probes = {
        ("row_count", table): _profile_table(tables, table, *bounds)
        for table, bounds in expected_rows.items()
    }
    probes["window_match", "retailer_chargebacks"] = _profile_match_rate(tables)
    findings = run_concurrently(
        spark,
        *(partial(_run_probe_safely, probe, *key) for key, probe in probes.items()),
    )
    profile = literal_frame(spark, chain.from_iterable(findings), _PROFILE_SCHEMA)

    def build_report(measure: str, *columns: str) -> DataFrame:
        return (
            profile.filter(col("measure") == measure)
            .select("subject", *columns)
            .coalesce(1)
        )

    workspace.write_all(
        {
            frames.ROW_COUNTS_CSV: build_report("row_count", "n", "ok"),
            frames.NULL_RATES_CSV: build_report("null_count", "n", "rate"),
            frames.MATCH_RATES_CSV: build_report("window_match", "n", "rate", "ok"),
        }
    )
    return profile


def join_match_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Measure match rate and fan-out when joining penalties to shipments by date window and by order ID.

    Chargebacks have no order ID, so that join is checked using deductions.
    """
    tables = open_tables(spark, source)
    match_stats = {
        "window": window_match(tables.chargebacks, load_shipment_lines(tables)),
        "order_id": compute_key_match_stats(
            tables.deductions, tables.shipments, "order_id"
        ),
    }
    return union_named_frames(match_stats, "probe")


def key_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, orphaned and ambiguous join keys, which would silently drop or duplicate rows."""
    tables = open_tables(spark, source)
    audits = {
        f"{child}.{key}": compute_key_integrity_stats(
            tables.read(child), tables.read(parent), key
        )
        for child, key, parent in FOREIGN_KEYS
    }
    return union_named_frames(audits, "child_key")
