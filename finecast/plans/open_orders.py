"""Jobs for unshipped orders. Scoring uses the fixed risk rule, so no trained model is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finecast.functions.explanations import CONTRIBUTION_PREFIX
from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.functions.risk import RULE_FEATURES
from finecast.model.catalog import FeatureCatalog
from finecast.operators import rule_scoring
from finecast.operators.features import compute_pair_rates, with_pair_rate
from finecast.operators.keys import PRIOR_RATE, PROBABILITY
from finecast.operators.ledger import contribution_columns, sort_by_exposure_desc
from finecast.operators.shipments import UNSHIPPED_COMPLIANCE
from finecast.plans import frames
from finecast.plans.inputs import load_open_lines
from finecast.plans.training_data import build_lines_with_prior_rate
from finecast.sources.scratch import materialize
from finecast.sources.tables import Source, TableSource, open_tables
from finecast.sources.workspace import Workspace

SCORE_COLUMNS = (
    "line_id",
    "order_id",
    "retailer_id",
    "sku",
    "order_date",
    "order_value",
    PROBABILITY,
    "dollar_exposure",
    "risk_tier",
)


def build_rule_explained_lines(tables: TableSource) -> DataFrame:
    """Return open lines with rule scores, feature contributions and attribution text."""
    scored = materialize(
        rule_scoring.with_rule_scores(load_open_lines(tables, sifted=True))
    )
    return rule_scoring.with_rule_explanations(scored)


def save_scores(workspace: Workspace, explained: DataFrame) -> DataFrame:
    """Write open line contributions and scores for export, with scores sorted by descending exposure."""
    workspace.write(
        frames.ORDER_CONTRIBUTIONS,
        explained.select("line_id", *contribution_columns(explained)),
    )
    scores = explained.select(*SCORE_COLUMNS, "attribution")
    return workspace.write(frames.SCORED_ORDERS, sort_by_exposure_desc(scores))


def open_order_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build open line features from current product data and prior product-retailer chargeback rates.

    The lines are also written as numeric model inputs, with columns in feature catalog order.
    """
    tables = open_tables(spark, source)
    shipped_lines = build_lines_with_prior_rate(tables)
    catalog = FeatureCatalog.discover(shipped_lines)
    open_lines = materialize(
        with_pair_rate(
            load_open_lines(tables, sifted=True), compute_pair_rates(shipped_lines)
        )
    )
    Workspace(spark, output).write(
        frames.OPEN_ORDER_INPUTS, catalog.model_inputs(open_lines, "line_id")
    )
    return open_lines.select(
        "line_id",
        *MISSING_FLAGS,
        QUALITY_SCORE,
        *UNSHIPPED_COMPLIANCE,
        PRIOR_RATE,
        catalog.indicator_name().alias("retailer_feature"),
    )


def rule_scored_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rule-based probability, dollar exposure and risk tier for each open line."""
    return rule_scoring.with_rule_scores(
        load_open_lines(open_tables(spark, source))
    ).select(*SCORE_COLUMNS)


def rule_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each open line's rule score into additive feature contributions, relative to the average line."""
    contributions = [
        col(CONTRIBUTION_PREFIX + feature).alias(feature) for feature in RULE_FEATURES
    ]
    explained = build_rule_explained_lines(open_tables(spark, source))
    return explained.unpivot("line_id", contributions, "feature", "contribution")


def order_attributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open line's top risk factor with a human-readable explanation."""
    return build_rule_explained_lines(open_tables(spark, source)).select(
        "line_id", "top_feature", "attribution"
    )


def product_fix_priorities(spark: SparkSession, source: Source) -> DataFrame:
    """Rank missing product fields by how much populating each would reduce open-order exposure."""
    return rule_scoring.rank_fixes(load_open_lines(open_tables(spark, source)))


def greedy_fix_plan(spark: SparkSession, source: Source, budget: int = 25) -> DataFrame:
    """Greedily select up to ``budget`` product data fixes by marginal savings."""
    return rule_scoring.plan_fixes(load_open_lines(open_tables(spark, source)), budget)
