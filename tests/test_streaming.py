"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from finecast.cli import discover_jobs
from finecast.sources.workspace import Frame
from finecast.sql_definitions import build_sql_definition
from finecast.streaming import keyed_table, upserts
from finecast.streaming.bucketed_table import BucketedTable
from finecast.streaming.keyed_table import KeyedTable
from finecast.streaming.monitors import stream_monthly_loss
from finecast.streaming.runner import TriggerConfig, StreamJob
from finecast.streaming.upserts import stream_chargeback_links, stream_remittance_upsert
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    get_physical_plan,
    select_from,
    write_source,
)

STREAMED_TABLES = {
    "stream_monthly_loss": ["retailer_chargebacks"],
    "stream_product_quality": ["product_master_history"],
    "stream_shipping_compliance": ["retailer_shipments"],
    "stream_order_alerts": ["retailer_order_lines"],
    "stream_remittance_upsert": ["remittance_lines"],
    "stream_chargeback_links": ["retailer_chargebacks", "retailer_shipments"],
}


@pytest.mark.parametrize("job, streamed", STREAMED_TABLES.items())
def test_handles_out_of_order_data_across_restart(
    spark, tmp_path, output, job, streamed
):
    tables = generate_edge_case_tables()
    for name in streamed:
        random.Random(5).shuffle(tables[name])
    source = write_source(
        tmp_path / "source", tables | {name: tables[name][0::3] for name in streamed}
    )
    run_job = discover_jobs()[job]
    assert_matches_sql(
        run_job(spark, source, output), source, build_sql_definition(job)
    )

    for name in streamed:
        add_parquet_file(tmp_path / "source", name, tables[name][1::3])
        add_parquet_file(tmp_path / "source", name, tables[name][2::3])
    assert_matches_sql(
        run_job(spark, source, output, TriggerConfig(files_per_batch=1)),
        source,
        build_sql_definition(job),
    )


@pytest.mark.parametrize(
    "job", sorted(STREAMED_TABLES.keys() - {"stream_order_alerts"})
)
def test_batch_replay_is_idempotent_after_post_write_failure(
    spark, awkward_source, output, monkeypatch, job
):
    original_merge = KeyedTable.merge

    def merge_then_fail(table, batch_df, batch_id):
        original_merge(table, batch_df, batch_id)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        discover_jobs()[job](spark, awkward_source, output)
    assert_matches_sql(
        discover_jobs()[job](spark, awkward_source, output),
        awkward_source,
        build_sql_definition(job),
    )


@pytest.mark.parametrize(
    "job",
    ["stream_shipping_compliance", "stream_order_alerts", "stream_chargeback_links"],
)
def test_batches_do_not_read_static_source_tables(
    spark, tmp_path, awkward_source, monkeypatch, job
):
    tables = generate_edge_case_tables()
    original_run = StreamJob.run
    source = write_source(
        tmp_path, tables | {name: tables[name][::2] for name in STREAMED_TABLES[job]}
    )
    for name in STREAMED_TABLES[job]:
        add_parquet_file(tmp_path, name, tables[name][1::2])

    def corrupt_static_tables_and_run(stream, writer):
        for name in tables.keys() - STREAMED_TABLES[job]:
            (tmp_path / f"{name}.parquet" / "part-0.parquet").write_text(
                "deliberately corrupted"
            )
        original_run(stream, writer)

    monkeypatch.setattr(StreamJob, "run", corrupt_static_tables_and_run)
    result_df = discover_jobs()[job](
        spark, source, pace=TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result_df, awkward_source, build_sql_definition(job))


def test_late_row_does_not_trigger_scan_of_intervening_months(
    spark, tmp_path, output, workspace
):
    shipments = [
        (f"S{year}", "O", f"{year}-01-31", None, None, None, None)
        for year in (2021, 2022, 2023)
    ]
    order_tables = {
        "retailer_orders": [("O", "R", None, None)],
        "retailer_order_lines": [(1, "O", "A", None, None)],
    }
    source = write_source(
        tmp_path / "source", {**order_tables, "retailer_shipments": shipments}
    )
    stream_chargeback_links(spark, source, output)
    _, middle_partition_file, _ = sorted(
        Path(workspace.require("streams/chargeback_links/ship_days").uri).glob(
            "*/part-*"
        )
    )
    middle_partition_file.write_text("deliberately corrupted")

    chargebacks = [
        (f"C{year}", "R", "A", f"{year}-05-01", 1, None) for year in (2021, 2023)
    ]
    add_parquet_file(tmp_path / "source", "retailer_chargebacks", chargebacks)
    links_df = stream_chargeback_links(spark, source, output)
    assert_rows_equal(
        links_df,
        [("C2021", "S2021", 1, "2021-01-31"), ("C2023", "S2023", 1, "2023-01-31")],
    )


def test_shipments_with_skewed_order_key_are_aggregated_before_join(
    spark, tmp_path, monkeypatch
):
    shipments = [
        (f"S{n}", "O", "2024-01-02", "2024-01-05", None, True, None)
        for n in range(5_000)
    ]
    orders = [("O", "R", "2024-01-03", None)]
    source = write_source(
        tmp_path, {"retailer_orders": orders, "retailer_shipments": shipments}
    )
    original_join, row_counts = BucketedTable.join, []
    monkeypatch.setattr(
        BucketedTable,
        "join",
        lambda table, df: row_counts.append(df.count()) or original_join(table, df),
    )
    assert_rows_equal(
        discover_jobs()["stream_shipping_compliance"](spark, source),
        [("R", "2024-01-01", 5_000, 5_000, 0, 2.0)],
    )
    assert max(row_counts) == 1


def test_join_prunes_static_table_buckets(spark):
    joined_df = BucketedTable(
        spark.range(100).selectExpr("id", "id * 2 AS twice"), "id", 8
    ).join(spark.range(7, 8))
    assert_rows_equal(joined_df, [(7, 14)])
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", get_physical_plan(joined_df)
    )


def test_ship_days_are_filtered_to_chargeback_window_months():
    key_schema = "sku string, retailer_id string"
    rows = [
        ("A", "R", day)
        for day in ("2023-12-31", "2024-01-31", "2024-04-29", "2024-05-01")
    ]
    ship_days_df = frame(
        f"{key_schema}, ship_date date", *rows, ("B", "R", "2024-04-01")
    )
    assert_rows_equal(
        upserts._filter_to_charge_windows(
            ship_days_df, frame(f"{key_schema}, month date", ("A", "R", "2024-04-30"))
        ),
        rows[1:3],
    )


def test_processing_time_trigger_ingests_files_until_stopped(spark, tmp_path, output):
    source = write_source(tmp_path / "source", {})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_monthly_loss,
            spark,
            source,
            output,
            TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            add_parquet_file(
                tmp_path / "source",
                "retailer_chargebacks",
                [("1", "R", "A", "2024-01-09", 10, "damaged")],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(
        future.result(), [("R", "2024-01-01", "logistics_overage", 1, 10, 7)]
    )


def test_late_file_is_processed_regardless_of_modification_time(
    spark, tmp_path, output
):
    chargeback = ("R", "A", "2024-01-09", 10, "damaged")
    source = write_source(
        tmp_path / "source", {"retailer_chargebacks": [("1", *chargeback)]}
    )
    stream_monthly_loss(spark, source, output)
    os.utime(
        add_parquet_file(
            tmp_path / "source", "retailer_chargebacks", [("2", *chargeback)]
        ),
        (0, 0),
    )
    assert stream_monthly_loss(spark, source, output).first().n_chargebacks == 2


def test_quarantine_deduplicates_redelivered_lines(spark, tmp_path, output, workspace):
    lines = generate_edge_case_tables()["remittance_lines"]
    source = write_source(tmp_path / "source", {"remittance_lines": lines})
    add_parquet_file(tmp_path / "source", "remittance_lines", lines)
    stream_remittance_upsert(spark, source, output, TriggerConfig(files_per_batch=1))
    quarantine_df = workspace.read(Frame("streams/remittances/quarantine")).select(
        "record_id", "status"
    )
    assert_rows_equal(
        quarantine_df,
        select_from(source, "remittance_intake", "record_id, status", "status != 'ok'"),
    )


def test_compaction_keeps_only_latest_row_per_key(workspace, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    table = KeyedTable(workspace, Frame("table"), ["key"], newest_by=["version"])
    batches = [
        [("a", 2, "new"), (None, 1, "old")],
        [("a", 1, "late")],
        [(None, 2, None)],
        [("b", 1, "added")],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(frame("key string, version int, value string", *rows), batch_id)
    assert_rows_equal(
        table.read(), [("a", 2, "new"), (None, 2, None), ("b", 1, "added")]
    )
    assert table.all_versions().count() == 3
