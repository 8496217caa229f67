"""Root-cause archetypes, their penalty code mappings and their preventable fractions."""

import re
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from finecast.errors import ConfigurationError
from finecast.functions.basics import ColumnLike, as_column, lookup

ARCHETYPE = "root_cause_archetype"
UNMAPPED = "unmapped"
PREVENTION_VALUE_TYPE = "decimal(30,4)"

# All valid archetypes and their display names in reports.
DISPLAY_NAMES = {
    "data_compliance_error": "Data Compliance Error",
    "logistics_overage": "Logistics Overage",
    "asn_timing_infraction": "ASN Timing Infraction",
    "pricing_discrepancy": "Pricing Discrepancy",
    "item_setup_gap": "Item Setup Gap",
    "legitimate": "Legitimate",
}

# Maps chargeback reason codes to archetypes.
REASON_ARCHETYPES = {
    "label_fine": "data_compliance_error",
    "receiving_discrepancy": "data_compliance_error",
    "damaged": "logistics_overage",
    "short_ship": "logistics_overage",
    "late_delivery": "asn_timing_infraction",
    "pricing_error": "pricing_discrepancy",
}
CHARGEBACK_ARCHETYPES = tuple(dict.fromkeys(REASON_ARCHETYPES.values()))

# Maps deduction types (the reason codes plus four others) to archetypes.
DEDUCTION_ARCHETYPES = {
    **REASON_ARCHETYPES,
    "spoilage": "logistics_overage",
    "pallet_fine": "logistics_overage",
    "slotting": "legitimate",
    "promo_billback": "legitimate",
}

# The fraction of each archetype's loss that fixing its root cause is expected to prevent.
PREVENTABLE_FRACTIONS = {
    "data_compliance_error": 0.80,
    "logistics_overage": 0.70,
    "asn_timing_infraction": 0.70,
    "pricing_discrepancy": 0.60,
    "item_setup_gap": 0.80,
    "legitimate": 0.20,
}

# The roadmap's recommended fix for each archetype, followed by the fallback text.
FIX_DESCRIPTIONS = {
    "data_compliance_error": (
        "Populate missing barcodes (GTIN-14, UPC) and verify label compliance before shipment"
    ),
    "logistics_overage": "Audit pick-and-pack procedures; add case-count verification before palletizing",
    "asn_timing_infraction": "Submit Advance Ship Notices within the retailer-required lead time window",
    "pricing_discrepancy": "Reconcile PO unit prices against approved price lists before invoicing",
    "item_setup_gap": (
        "Complete product setup data (case dimensions, case weight) in product master before first shipment"
    ),
    "legitimate": "Review slotting and promotional agreements for accuracy; limited prevention upside",
}
NO_FIX_DESCRIPTION = "No fix description available"

# Keywords used to infer an archetype from a free-text reason, in priority order.
KEYWORD_ARCHETYPES = {
    "asn": "asn_timing_infraction",
    "advance ship notice": "asn_timing_infraction",
    "case dimensions": "logistics_overage",
    "weight": "logistics_overage",
    "overage": "logistics_overage",
    "pallet": "logistics_overage",
    "gtin": "data_compliance_error",
    "barcode": "data_compliance_error",
    "upc": "data_compliance_error",
    "compliance": "data_compliance_error",
}


def map_to_archetype(
    code: ColumnLike, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code to its archetype by exact match. Raise if ``mapping`` contains an unknown archetype."""
    unknown_archetypes = sorted(set(mapping.values()) - set(DISPLAY_NAMES))
    if unknown_archetypes:
        raise ConfigurationError(
            f"The code mapping names unknown archetypes: {unknown_archetypes}"
        )
    return lookup(code, mapping, default)


def preventable_fraction(
    archetype: ColumnLike = ARCHETYPE,
    fractions: Mapping[str, float] = PREVENTABLE_FRACTIONS,
) -> Column:
    """Return an archetype's preventable fraction as an exact decimal, defaulting to 0."""
    invalid = {
        name: fraction for name, fraction in fractions.items() if not 0 <= fraction <= 1
    }
    if invalid:
        raise ConfigurationError(
            f"Preventable fractions must lie between 0 and 1: {invalid}"
        )
    return lookup(
        archetype,
        {name: Decimal(str(fraction)) for name, fraction in fractions.items()},
        Decimal(0),
    )


def prevention_value(
    loss: ColumnLike, fractions: Mapping[str, float] = PREVENTABLE_FRACTIONS
) -> Column:
    """Return the preventable dollar amount of a loss, based on the row's archetype."""
    return (as_column(loss) * preventable_fraction(ARCHETYPE, fractions)).cast(
        PREVENTION_VALUE_TYPE
    )


def first_keyword(text: ColumnLike) -> Column:
    """Return the highest-priority keyword that matches as a whole word, ignoring ASCII case."""
    return coalesce(
        *(
            when(
                as_column(text).rlike(f"(?i)(?<![a-z]){re.escape(keyword)}(?![a-z])"),
                keyword,
            )
            for keyword in KEYWORD_ARCHETYPES
        )
    )
