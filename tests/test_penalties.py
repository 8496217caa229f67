"""Tests for penalty extraction, harmonization and the resulting roadmap."""

import pytest
from finecast.operators.charge_patterns import detect_monthly_spikes
from tests.support import column, frame, table, write_source

HARMONIZED_SCHEMA = "root_cause_archetype string, amount decimal(18,2)"


@pytest.fixture
def source(tmp_path):
    chargebacks = [
        ("1", "R", "A", "2024-03-01", "100", "label_fine"),
        ("2", "R", "A", None, "50", "dock_fee"),
    ]
    tables = {
        "retailer_chargebacks": chargebacks,
        "retailer_deduction_codes": [("C", "slotting", None)],
    }
    return write_source(tmp_path / "source", tables)


def test_spike_thresholds_are_configurable():
    charge_dates = [
        "2024-01-01",
        "2024-02-01",
        "2024-04-01",
        "2024-04-20",
        "2024-05-01",
        "2024-05-01",
    ]
    chargebacks_df = table(
        "retailer_chargebacks",
        *((str(n), "R", "A", day, 1, "x") for n, day in enumerate(charge_dates))
    )
    spikes_df = detect_monthly_spikes(
        chargebacks_df, baseline_months=2, min_chargebacks=2, factor=4
    )
    assert column(spikes_df, "baseline", by="n_chargebacks") == {2: 0.5}
