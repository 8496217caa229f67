"""Build the risk ledger of open order lines and the derived views shown in the risk app."""

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)

from finecast.errors import ConfigurationError
from finecast.functions.basics import (
    DOLLAR_TYPE,
    column_or_null,
    sum_dollars,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from finecast.functions.explanations import CONTRIBUTION_PREFIX
from finecast.functions.risk import TIERS
from finecast.functions.text import format_dollars, format_percent
from finecast.operators.keys import PROBABILITY
from finecast.operators.ordering import descending_sort_keys, with_row_number
from finecast.sources.literals import with_null_row
from finecast.sources.scratch import materialize

# Fields the app requires to display a record.
REQUIRED_FIELDS = ("sku", "retailer", "probability", "dollar_exposure", "risk_tier")
_NO_FILTER = ""


def build_ledger_records(scored_lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert scored lines to ledger records, rounding numbers and replacing missing text with empty strings.

    A missing ship date falls back to the order date.
    """

    def string_or_empty(name: str) -> Column:
        return coalesce(column_or_null(scored_lines, name, "string"), lit(""))

    record_date = coalesce(
        column_or_null(scored_lines, "ship_date", "date"),
        column_or_null(scored_lines, "order_date", "date"),
    )
    return scored_lines.select(
        "line_id",
        string_or_empty("sku").alias("sku"),
        string_or_empty("retailer_id").alias("retailer"),
        record_date.cast("date").cast("string").alias("ship_date"),
        F.round(PROBABILITY, 4).alias("probability"),
        F.round("dollar_exposure", 2).cast(DOLLAR_TYPE).alias("dollar_exposure"),
        string_or_empty("attribution").alias("attribution_string"),
        "risk_tier",
        *extra_columns,
    )


def contribution_columns(df: DataFrame) -> list[str]:
    """Return the names of the per-feature contribution columns."""
    return [name for name in df.columns if name.startswith(CONTRIBUTION_PREFIX)]


def build_payload_records(explained_lines: DataFrame) -> DataFrame:
    """Build ledger records with their feature contributions in a ``shap_values`` map column."""
    columns = contribution_columns(explained_lines)
    contributions = map_from_arrays(
        lit([name.removeprefix(CONTRIBUTION_PREFIX) for name in columns]),
        array(*(F.round(name, 6) for name in columns)),
    )
    return build_ledger_records(explained_lines, contributions.alias("shap_values"))


def sort_by_exposure_desc(lines: DataFrame) -> DataFrame:
    """Sort into ledger order (descending exposure, then ``line_id``) using a range-partitioned sort."""
    return lines.orderBy(desc_nulls_last("dollar_exposure"), "line_id")


def _ledger_order() -> list[Column]:
    return [*descending_sort_keys("dollar_exposure"), col("line_id")]


def build_work_queue(
    ledger: DataFrame, retailer: str = _NO_FILTER, tiers: Collection[str] = ()
) -> DataFrame:
    """Filter records by retailer and risk tiers and number them in ledger order. Empty filters match all rows."""
    if not set(tiers) <= set(TIERS):
        raise ConfigurationError(f"Tiers must be among {TIERS}, not {tuple(tiers)}")
    if retailer:
        ledger = ledger.filter(col("retailer") == retailer)
    if tiers:
        ledger = ledger.filter(col("risk_tier").isin(list(tiers)))
    return with_row_number(materialize(ledger), _ledger_order(), "queue_position")


def build_summary_cards(ledger: DataFrame) -> DataFrame:
    """Compute line count, high-risk count, total exposure and top SKU by exposure for each app filter combination.

    The ledger is pre-aggregated to one row per retailer and SKU, pivoted by tier, before the
    filters are applied.
    """
    tier_sets = {
        "+".join(tiers): tiers
        for size in (1, 2, 3)
        for tiers in combinations(TIERS, size)
    }
    tier_sets[_NO_FILTER] = TIERS
    tier_conditions = {tier: col("risk_tier") == tier for tier in TIERS}
    sku_totals = ledger.groupBy("retailer", "sku").agg(
        *(
            count_if(condition).alias(f"n_{tier}")
            for tier, condition in tier_conditions.items()
        ),
        *(
            sum_dollars(when(condition, col("dollar_exposure"))).alias(
                f"exposure_{tier}"
            )
            for tier, condition in tier_conditions.items()
        ),
    )
    tier_filter_metrics = array(
        *(
            struct(
                lit(name).alias("tier_filter"),
                expr(" + ".join(f"n_{tier}" for tier in tiers)).alias("n_lines"),
                expr("n_HIGH" if "HIGH" in tiers else "0L").alias("n_high"),
                expr(" + ".join(f"exposure_{tier}" for tier in tiers)).alias(
                    "exposure"
                ),
            )
            for name, tiers in tier_sets.items()
        )
    )
    retailer_filters = array_distinct(
        array(lit(_NO_FILTER), coalesce("retailer", lit(_NO_FILTER)))
    )
    top_sku_sort_key = when(col("n_lines") > 0, struct(-col("exposure"), "sku"))
    return (
        with_null_row(sku_totals)
        .withColumn("retailer_filter", explode(retailer_filters))
        .groupBy("retailer_filter", "sku")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in sku_totals.drop("retailer", "sku").columns
            )
        )
        .select("retailer_filter", "sku", inline(tier_filter_metrics))
        .groupBy("retailer_filter", "tier_filter")
        .agg(
            sum_or_zero("n_lines").alias("n_lines"),
            sum_or_zero("n_high").alias("n_high"),
            sum_dollars("exposure").alias("total_exposure"),
            min_by("sku", top_sku_sort_key).alias("top_sku"),
        )
    )


def summarize_tiers(ledger: DataFrame) -> DataFrame:
    """Return the line count, exposure and share of total exposure for each risk tier present."""
    return (
        ledger.groupBy("risk_tier")
        .agg(
            count("*").alias("n_lines"),
            sum_dollars("dollar_exposure").alias("total_exposure"),
        )
        .withColumn(
            "exposure_share",
            safe_divide(
                "total_exposure", F.sum("total_exposure").over(Window.partitionBy()), 0
            ),
        )
        .withColumns(
            {
                "exposure_text": format_dollars(
                    "total_exposure", shorten_negatives=True
                ),
                "share_text": format_percent("exposure_share", digits=1),
            }
        )
    )


def _entry_key() -> Column:
    return concat_ws("__", "sku", "retailer", coalesce("ship_date", lit("")))


def build_entry_index(ledger: DataFrame) -> DataFrame:
    """Return the record count and the first record in ledger order for each (SKU, retailer, date) key."""
    display_fields = struct(
        "line_id", "dollar_exposure", "risk_tier", "attribution_string"
    )
    return (
        ledger.groupBy(_entry_key().alias("entry_key"))
        .agg(
            count("*").alias("n_entries"),
            min_by(display_fields, struct(*_ledger_order())).alias("entry"),
        )
        .select("entry_key", "n_entries", "entry.*")
    )


def fetch_entry(ledger: DataFrame, entry_key: str) -> DataFrame:
    """Return the index row for ``entry_key``, or an empty DataFrame if the key is not found."""
    return build_entry_index(ledger.filter(_entry_key() == entry_key))


def compute_retailer_coverage(records: DataFrame, retailers: DataFrame) -> DataFrame:
    """Reconcile published retailers against the approved list and count incomplete records per retailer."""
    required_columns = [*REQUIRED_FIELDS, *contribution_columns(records)]
    published = records.select(
        coalesce("retailer", lit("")).alias("retailer"),
        all_not_null(*required_columns).alias("is_complete"),
    )
    approved = retailers.select(
        col("retailer_id").alias("retailer"), lit(True).alias("is_approved")
    )
    status = (
        when(count("is_complete") == 0, "missing")
        .when(count("is_approved") == 0, "unexpected")
        .otherwise("ok")
    )
    return (
        published.unionByName(approved, allowMissingColumns=True)
        .groupBy("retailer")
        .agg(
            status.alias("status"),
            count("is_complete").alias("n_records"),
            count_if(~col("is_complete")).alias("n_incomplete"),
        )
    )
