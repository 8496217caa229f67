"""Completeness checks for the four product data fields that retailers issue fines for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, lit, when

from finecast.functions.basics import all_of, is_true

# Product master columns that must all be populated for each field to count as present.
FIELD_COLUMNS = {
    "gtin14": ("gtin14",),
    "upc": ("upc",),
    "case_dims": ("case_length_in", "case_width_in", "case_height_in"),
    "case_weight": ("case_weight_lbs",),
}
FIELDS = tuple(FIELD_COLUMNS)
MISSING_FLAGS = tuple(f"{field}_missing" for field in FIELDS)
PRESENT_FLAGS = tuple(f"{field}_present" for field in FIELDS)
QUALITY_SCORE = "data_quality_score"


def field_is_present(products: DataFrame, field: str) -> Column:
    """Check that a field's columns exist and are not null or NaN. Empty strings and zero count as present."""
    dtypes = dict(products.dtypes)

    def is_populated(name: str) -> Column:
        if name not in dtypes:
            return lit(False)
        if dtypes[name] in ("float", "double"):
            return col(name).isNotNull() & ~isnan(name)
        return col(name).isNotNull()

    return all_of(is_populated(name) for name in FIELD_COLUMNS[field])


def missing_flags() -> dict[str, Column]:
    """Derive the ``*_missing`` flags from the ``*_present`` flags, treating null as missing."""
    return {f"{field}_missing": ~is_true(f"{field}_present") for field in FIELDS}


def missing_field_list() -> Column:
    """Return the fields flagged as missing as a comma-separated string."""
    return concat_ws(
        ",", *(when(col(flag), field) for field, flag in zip(FIELDS, MISSING_FLAGS))
    )


def complete_product_defaults() -> dict[str, Column]:
    """Return the flags and quality score for a product with no missing fields."""
    return {flag: lit(False) for flag in MISSING_FLAGS} | {
        QUALITY_SCORE: lit(float(len(FIELDS)))
    }
