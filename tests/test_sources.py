"""Tests for source tables, workspace datasets and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from finecast.errors import ConfigurationError, DataQualityError, MissingInputError
from finecast.operators.checks import require_unique
from finecast.plans.training_data import shipment_lines
from finecast.sources.files import Location
from finecast.sources.scratch import checkpoint_root, keeps_only_its_result, materialize
from finecast.sources.tables import ParquetTableSource
from finecast.sources.workspace import Frame
from tests.support import add_parquet_file, assert_rows_equal, frame

NUMBERS = Frame("numbers")


def numbers(*values):
    return frame("n int", *((value,) for value in values))


def test_dataset_can_be_overwritten_while_reading_from_it(workspace):
    original_df = workspace.write(NUMBERS, numbers(1, 2))
    workspace.write(NUMBERS, original_df.selectExpr("n * 10 AS n"))
    assert_rows_equal(workspace.read(NUMBERS), [(10,), (20,)])


def test_failed_write_preserves_previous_version(workspace):
    original_df = workspace.write(NUMBERS, numbers(1, 2))
    with pytest.raises(Exception, match="power cut"):
        workspace.write(
            NUMBERS,
            original_df.selectExpr("if(n = 2, raise_error('power cut'), n) AS n"),
        )
    assert_rows_equal(workspace.read(NUMBERS), [(1,), (2,)])
    assert_rows_equal(workspace.write(NUMBERS, numbers(3)), [(3,)])


def test_write_is_not_committed_when_validation_fails(workspace):
    with pytest.raises(DataQualityError, match="more than once"):
        workspace.write(
            NUMBERS,
            numbers(1, 1),
            check=lambda df: require_unique(df, ["n"], "numbers"),
        )
    assert not workspace.has(NUMBERS)
    with pytest.raises(MissingInputError, match="numbers"):
        workspace.read(NUMBERS)


def test_derived_dataset_tracks_upstream_version(workspace):
    workspace.write(
        Frame("derived"), workspace.write(NUMBERS, numbers(1)), built_from=NUMBERS
    )
    workspace.write(NUMBERS, numbers(2))
    assert_rows_equal(workspace.read_origin("derived"), [(1,)])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(workspace, file_format):
    schema = "id int, text string, amount decimal(30,4), share double"
    rows = [
        (1, ' a, "b" \\ → 外\nc ', "12345678901234567890.1234", 0.1),
        (2, "", "-0.0001", 1e-7),
        (3, None, None, None),
    ]
    assert_rows_equal(
        workspace.write(Frame("text", file_format, schema), frame(schema, *rows)), rows
    )


def test_missing_source_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="retailer_orders"):
        ParquetTableSource(spark, tmp_path).read("retailer_orders")


def test_missing_compliance_columns_use_defaults(spark, tmp_path):
    add_parquet_file(tmp_path, "retailer_orders", [("O", "R", "2024-01-01", None)])
    add_parquet_file(tmp_path, "retailer_order_lines", [(1, "O", "A", 1.0, "1")])
    shipments_df = frame(
        "shipment_id string, order_id string, ship_date date", ("S", "O", "2024-01-02")
    )
    shipments_df.write.parquet(str(tmp_path / "retailer_shipments.parquet"))
    lines_df = shipment_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.select("asn_sent_late", "all_labels_scannable", "days_late"),
        [(False, True, 0)],
    )


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    assert all(
        Path(uri.removeprefix("file:")).is_relative_to(root)
        for uri in materialize(numbers(1)).inputFiles()
    )


def test_scratch_tables_are_deleted_after_result_is_materialized():
    scratch_files = []

    @keeps_only_its_result
    def double_values(df):
        materialized_df = materialize(df)
        scratch_files.extend(
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        )
        return materialized_df.selectExpr("2 * n AS n")

    assert_rows_equal(double_values(numbers(1, 2)), [(2,), (4,)])
    assert scratch_files and not any(path.exists() for path in scratch_files)


def test_cleanup_skips_externally_created_directories(spark, tmp_path):
    Location(spark, str(tmp_path)).release_temporary_folder()
    assert tmp_path.exists()


def test_rejects_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)
