"""Tests for applying late-arriving and corrected records to persisted tables."""

import pytest

from finecast.operators.labels import with_labels
from finecast.plans import corrections, frames
from tests.support import add_parquet_file, assert_rows_equal, column, write_source


def make_remittance_record(record_id, day, line):
    return record_id, "made-up.csv", f"2025-07-{day:02d}T00:00:00", line


@pytest.fixture
def source(tmp_path):
    tables = {
        "retailer_orders": [("O1", "R", None, None), ("O2", "R", None, None)],
        "retailer_order_lines": [(1, "O1", "A", 1.0, 1), (2, "O2", "A", 1.0, 1)],
        "retailer_shipments": [
            (f"S{n}", f"O{n}", f"2024-0{n}-10", None, True, False, True) for n in (1, 2)
        ],
        "retailer_chargebacks": [("C", "R", "A", "2024-02-01", 100, "damaged")],
        "remittance_lines": [
            make_remittance_record(1, 5, "C,R,A,2024-03-01,80,damaged"),
            make_remittance_record(2, 5, "N,R,B,,,"),
            make_remittance_record(3, 9, "C,R,A,soon,1,damaged"),
        ],
    }
    return write_source(tmp_path / "source", tables)


def test_intake_saves_valid_records_and_quarantines_invalid_records(
    spark, source, output, workspace, caplog
):
    corrections.remittance_intake(spark, source, output)
    assert column(
        workspace.read(frames.ACCEPTED_REMITTANCES), "chargeback_id", by="record_id"
    ) == {1: "C", 2: "N"}
    assert_rows_equal(
        workspace.read(frames.QUARANTINE),
        [(3, "made-up.csv", "C,R,A,soon,1,damaged", "bad_date")],
    )
    assert "{'bad_date': 1, 'ok': 2}" in caplog.text


def test_upsert_ignores_duplicate_and_stale_records(spark, source, output, tmp_path):
    expected = [
        ("C", "R", "A", "2024-03-01", 80, "damaged", "updated"),
        ("N", "R", "B", None, None, None, "inserted"),
    ]
    stale_source = write_source(
        tmp_path / "later",
        {"remittance_lines": [make_remittance_record(9, 1, "C,R,A,2020-01-01,1,x")]},
    )
    for batch_source in (source, source, stale_source):
        assert_rows_equal(
            corrections.chargeback_upsert(spark, batch_source, output), expected
        )


def test_restatement_moves_loss_to_corrected_month_and_is_idempotent(
    spark, source, output, workspace
):
    deltas_df = corrections.roadmap_restatement(spark, source, output).select(
        "charge_month", "prevention_change"
    )
    assert_rows_equal(deltas_df, [("2024-02-01", -70), ("2024-03-01", 56)])
    assert corrections.roadmap_restatement(spark, source, output).isEmpty()
    assert_rows_equal(
        workspace.read(frames.MONTHLY_LOSSES),
        [("2024-03-01", "logistics_overage", 1, 80, 56)],
    )


def test_label_refresh_applies_corrections_merged_by_another_job(
    spark, source, output, workspace, tmp_path
):
    assert column(
        corrections.label_refresh(spark, source, output), "new_label", by="line_id"
    ) == {1: 0, 2: 1}

    add_parquet_file(
        tmp_path / "source",
        "remittance_lines",
        [make_remittance_record(4, 20, "M,R,A,2024-01-11,5,damaged")],
    )
    corrections.chargeback_upsert(spark, source, output)
    assert column(
        corrections.label_refresh(spark, source, output), "new_label", by="line_id"
    ) == {1: 1}

    labels_df = workspace.read(frames.LABELS)
    assert_rows_equal(
        labels_df,
        with_labels(
            labels_df.drop("chargeback"), workspace.read(frames.CHARGEBACK_TABLE)
        ).collect(),
    )


def test_snapshot_merge_is_idempotent(spark, awkward_source, output):
    first_run_rows = corrections.history_snapshot_merge(
        spark, awkward_source, output
    ).collect()
    assert_rows_equal(
        corrections.history_snapshot_merge(spark, awkward_source, output),
        first_run_rows,
    )
