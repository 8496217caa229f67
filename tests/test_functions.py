"""Boundary and edge case tests for column expressions."""

from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import prod

import pytest
from pyspark.sql.functions import col, lit

from finecast.errors import ConfigurationError
from finecast.functions.basics import rounded_ratio, deterministic_uniform
from finecast.functions.explanations import (
    format_attribution,
    describe_feature,
    top_contribution_position,
)
from finecast.functions.risk import dollar_exposure, risk_tier, rule_ppm
from finecast.functions.root_causes import (
    map_to_archetype,
    first_keyword,
    preventable_fraction,
)
from finecast.functions.text import format_dollars, matches_any_glob, format_percent
from tests.support import column, frame


def evaluate(expression, schema, *rows):
    return [value for (value,) in frame(schema, *rows).select(expression).collect()]


def assert_maps(expression, data_type, cases):
    assert evaluate(expression, f"x {data_type}", *((key,) for key in cases)) == list(
        cases.values()
    )


def test_format_dollars_selects_unit_before_rounding_half_to_even():
    cases = {
        "1250000": "$1.25M",
        "1005000": "$1.00M",
        "1015000": "$1.02M",
        "999999.99": "$1000K",
        "38500": "$38K",
        "39500": "$40K",
        "999.5": "$1000",
        "940.5": "$940",
        "-2500": "$-2500",
        None: None,
    }
    assert_maps(format_dollars("x"), "decimal(28,2)", cases)


def test_format_dollars_supports_custom_precision_and_abbreviated_negatives():
    assert_maps(
        format_dollars("x", 1, shorten_negatives=True),
        "double",
        {1_250_000.0: "$1.2M", -2_600.0: "$-3K"},
    )


def test_format_percent_rounds_half_to_even():
    assert_maps(
        format_percent("x"),
        "double",
        {0.125: "12%", 0.375: "38%", 0.7: "70%", 0.0: "0%"},
    )
    assert_maps(format_percent("x", 1), "double", {0.7281: "72.8%", 1.0: "100.0%"})


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding():
    just_below_half = (5 * 10**15 - 1, 10**18)
    rows = [(1, 8), (-1, 8), (1, -8), (2, 3), just_below_half, (1, 0)]
    expected = [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("-0.13"),
        Decimal("0.67"),
        0,
        None,
    ]
    assert evaluate(rounded_ratio("a", "b", 2), "a bigint, b bigint", *rows) == expected


def test_rule_ppm_is_exact_for_all_input_combinations():
    flag_factors = [Fraction(text) for text in ("9", "4", "2.5", "2", "1.8")]
    day_factors = {2: 1, 3: Fraction("1.8"), 5: Fraction("1.8"), 6: 3}
    score_factors = {1.0: 3, 2.0: 2, 3.0: Fraction("1.4"), 3.01: 1}
    rows = list(product(*[(False, True)] * 5, day_factors, score_factors))
    expected = [
        min(
            850_000,
            14_000
            * day_factors[days]
            * score_factors[score]
            * prod(map(pow, flag_factors, flags)),
        )
        for *flags, days, score in rows
    ]
    schema = (
        "asn_sent_late boolean, gtin14_missing boolean, upc_missing boolean, case_dims_missing boolean, "
        "case_weight_missing boolean, days_late int, data_quality_score double"
    )
    assert evaluate(rule_ppm(), schema, *rows) == expected


def test_risk_tier_lower_bounds_are_inclusive():
    assert_maps(
        risk_tier("x"),
        "double",
        {0.5: "HIGH", 0.4999: "MEDIUM", 0.25: "MEDIUM", 0.1: "LOW", None: "LOW"},
    )


def test_dollar_exposure_is_non_negative_and_preserves_nulls():
    assert_maps(
        dollar_exposure("x", lit(0.35)),
        "double",
        {2000.0: 700.0, -5.0: 0.0, None: None},
    )


def test_keywords_match_whole_words_by_priority():
    cases = {
        "Pallet late, no ASN.": "asn",
        "overweight": None,
        "upc2": "upc",
        "case  dimensions": None,
        "aſn": None,
        "ébarcodeé": "barcode",
    }
    assert_maps(first_keyword("x"), "string", cases)


def test_globs_match_entire_string():
    cases = {
        "a/b/c.md": True,
        "a/b/c.md\n": False,
        "xa/c.md": False,
        "v1 (old).txt": True,
        "vx (old).txt": False,
    }
    assert_maps(matches_any_glob("x", ["a/*.m?", "v[0-9] (old).txt"]), "string", cases)


def test_rejects_mapping_to_unknown_archetype():
    with pytest.raises(ConfigurationError, match="bad_luck"):
        map_to_archetype("reason", {"damaged": "bad_luck"})


def test_rejects_preventable_fraction_above_one():
    with pytest.raises(ConfigurationError, match="legitimate"):
        preventable_fraction(fractions={"legitimate": 1.2})


def test_top_contribution_prefers_largest_positive_then_most_negative():
    rows = [
        ([0.1, 0.5, -0.9],),
        ([-0.1, -0.3, -0.2],),
        ([0.2, 0.1, 0.2],),
        ([0.0, 0.0, 0.0],),
    ]
    assert evaluate(top_contribution_position("x"), "x array<double>", *rows) == [
        2,
        2,
        1,
        1,
    ]


def test_attribution_includes_label_cause_and_probability():
    attribution = format_attribution(
        ["gtin14_missing", "retailer_RET_1"], col("x"), lit(0.78)
    )
    cases = {
        1: "Missing GTIN-14 → data compliance error → 78% probability within 14 days",
        2: "Retailer RET_1 → retailer relationship → 78% probability within 14 days",
    }
    assert_maps(attribution, "int", cases)
    assert describe_feature("units_ordered") == ("Units Ordered", "unknown")


def test_deterministic_uniform_depends_on_seed_and_key_but_not_partitioning(spark):
    def generate_samples(seed, num_partitions):
        df = spark.range(0, 2_000, 1, num_partitions).withColumn(
            "draw", deterministic_uniform("test", seed, "id")
        )
        return column(df, "draw", by="id")

    samples = generate_samples(1, 1)
    assert samples == generate_samples(1, 5) != generate_samples(2, 1)
    assert 0 <= min(samples.values()) and max(samples.values()) < 1
    assert sum(samples.values()) / len(samples) == pytest.approx(0.5, abs=0.03)
