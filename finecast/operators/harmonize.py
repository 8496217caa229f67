"""Map retailer-specific codes to root-cause archetypes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from finecast.functions.basics import safe_divide
from finecast.functions.root_causes import (
    ARCHETYPE,
    DEDUCTION_ARCHETYPES,
    KEYWORD_ARCHETYPES,
    REASON_ARCHETYPES,
    UNMAPPED,
    map_to_archetype,
    first_keyword,
)


def with_chargeback_date(chargebacks: DataFrame) -> DataFrame:
    """Add ``chargeback_date``, the clearer alias of the source ``month`` column used in output tables."""
    return chargebacks.withColumn("chargeback_date", col("month"))


def harmonize_reasons(chargebacks: DataFrame, default: str | None = None) -> DataFrame:
    """Add the archetype for each chargeback reason. Rows with an unknown reason are kept and get ``default``."""
    return chargebacks.withColumn(
        ARCHETYPE, map_to_archetype("reason", REASON_ARCHETYPES, default)
    )


def build_harmonized_chargebacks(chargebacks: DataFrame) -> DataFrame:
    """Return chargebacks with their archetype, projected to the output schema."""
    return harmonize_reasons(with_chargeback_date(chargebacks)).select(
        "chargeback_id",
        "retailer_id",
        "sku",
        "chargeback_date",
        "amount",
        "reason",
        ARCHETYPE,
    )


def harmonize_deduction_types(codes: DataFrame) -> DataFrame:
    """Add the archetype for each deduction type. Rows with an unknown type are kept and get null."""
    return codes.withColumn(
        ARCHETYPE, map_to_archetype("deduction_type", DEDUCTION_ARCHETYPES)
    )


def harmonize_deductions(deductions: DataFrame, codes: DataFrame) -> DataFrame:
    """Deduplicate deductions and add the archetype for each code, defaulting to "unmapped"."""
    archetypes = harmonize_deduction_types(codes).select("code_id", ARCHETYPE)
    return (
        deductions.distinct()
        .join(archetypes, "code_id", "left")
        .fillna({ARCHETYPE: UNMAPPED})
    )


def filter_known_archetypes(harmonized: DataFrame) -> DataFrame:
    """Return the rows with a non-null archetype."""
    return harmonized.filter(col(ARCHETYPE).isNotNull())


def find_unmapped_codes(
    df: DataFrame, column: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Return each distinct value of ``column`` missing from ``mapping``, with its row count and share of all rows."""
    return (
        df.filter(map_to_archetype(column, mapping).isNull())
        .groupBy(lit(column).alias("pathway"), col(column).alias("code"))
        .agg(count("*").alias("n_rows"))
        .withColumn("row_share", safe_divide("n_rows", df.agg(count("*")).scalar()))
    )


def suggest_archetypes(chargebacks: DataFrame) -> DataFrame:
    """Return chargebacks with an unmapped reason, adding the matched keyword and its suggested archetype."""
    return (
        chargebacks.filter(map_to_archetype("reason", REASON_ARCHETYPES).isNull())
        .withColumn("keyword", first_keyword("reason"))
        .withColumn(
            "suggested_archetype", map_to_archetype("keyword", KEYWORD_ARCHETYPES)
        )
    )
