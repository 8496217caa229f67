"""The ordered catalog of model features, including one indicator per retailer."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    when,
)

from finecast.errors import DataQualityError
from finecast.functions.explanations import RETAILER_PREFIX, describe_feature
from finecast.functions.product_fields import MISSING_FLAGS, QUALITY_SCORE
from finecast.operators.keys import PRIOR_RATE, UNKNOWN_RETAILER
from finecast.operators.ordering import with_row_number
from finecast.sources.literals import literal_frame
from finecast.sources.scratch import materialize

logger = logging.getLogger(__name__)

LINE_FEATURES = (
    "asn_sent",
    "asn_sent_late",
    "units_ordered",
    QUALITY_SCORE,
    *MISSING_FLAGS,
    "days_late",
    "all_labels_scannable",
    "ship_month",
    "ship_quarter",
    PRIOR_RATE,
)

_INVALID_NAME_CHARS = "[^A-Za-z0-9]"
_NAME_COLLISION_WARNING = (
    "Retailers %s share the indicator name %s; their columns are numbered"
)


@dataclass(frozen=True)
class Feature:
    """A model input. ``column`` differs from ``name`` only when indicator names collide."""

    name: str
    column: str
    retailer_id: str | None = None


class FeatureCatalog:
    """The feature list, fixed at training time and saved with the model so that scoring uses the same inputs."""

    def __init__(self, retailer_ids: Iterable[str]):
        self.retailer_ids = sorted(set(retailer_ids))
        self.features = [Feature(name, name) for name in LINE_FEATURES]
        # Spark column names are case-insensitive.
        used_names = {"retailer_id", "retailer_feature"}
        for retailer_id in self.retailer_ids:
            name = column = RETAILER_PREFIX + re.sub(
                _INVALID_NAME_CHARS, "_", retailer_id
            )
            while column.lower() in used_names:
                column += f"_{len(self.features) + 1}"
            used_names.add(column.lower())
            self.features.append(Feature(name, column, retailer_id))

    @classmethod
    def discover(cls, df: DataFrame) -> "FeatureCatalog":
        """Build a catalog from the distinct retailers in a DataFrame, which may be a saved catalog.

        All retailer ids are collected to the driver, because each becomes a column in the query plan.
        """
        return cls.checked(
            row.retailer_id
            for row in df.select("retailer_id").dropna().distinct().collect()
        )

    @classmethod
    def checked(
        cls, retailer_ids: Iterable[str], max_retailers: int | None = None
    ) -> "FeatureCatalog":
        """Build a catalog, warning on name collisions and raising if ``max_retailers`` is exceeded."""
        catalog = cls(retailer_ids)
        if max_retailers is not None and len(catalog.retailer_ids) > max_retailers:
            raise DataQualityError(
                f"{len(catalog.retailer_ids)} retailers exceed the limit of {max_retailers}"
            )
        for name, colliding_ids in catalog.collisions().items():
            logger.warning(_NAME_COLLISION_WARNING, colliding_ids, name)
        return catalog

    @property
    def columns(self) -> list[str]:
        """All feature column names, in model input order."""
        return [feature.column for feature in self.features]

    @property
    def indicators(self) -> list[Feature]:
        """The retailer indicators."""
        return self.features[len(LINE_FEATURES) :]

    def collisions(self) -> dict[str, list[str]]:
        """Map each lowercased indicator name shared by multiple retailers to their ids."""
        ids_by_name = defaultdict(list)
        for feature in self.indicators:
            ids_by_name[feature.name.lower()].append(feature.retailer_id)
        return {
            name: retailer_ids
            for name, retailer_ids in ids_by_name.items()
            if len(retailer_ids) > 1
        }

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the one-hot retailer indicator columns. All are false for a null or unknown retailer."""
        retailer = col("retailer_id")
        return df.withColumns(
            {
                feature.column: retailer.eqNullSafe(feature.retailer_id)
                for feature in self.indicators
            }
        )

    def with_all_features(self, df: DataFrame) -> DataFrame:
        """Add the indicators, and add any other missing feature column with a default of 0."""
        defaults = {name: lit(0.0) for name in LINE_FEATURES if name not in df.columns}
        return self.with_indicators(df).withColumns(defaults)

    def model_inputs(self, df: DataFrame, *keys: str) -> DataFrame:
        """Select ``keys`` followed by the features, cast to double and in model input order."""
        return self.with_all_features(df).select(
            *keys, *(col(name).cast("double") for name in self.columns)
        )

    def indicator_name(self) -> Column:
        """Return the indicator name for each row's retailer, or null if it has no indicator."""
        names = (
            when(col("retailer_id") == feature.retailer_id, feature.name)
            for feature in self.indicators
        )
        return coalesce(*names, lit(None).cast("string"))

    def retailer_from_indicators(self) -> Column:
        """Decode the indicator columns to the original retailer id, or "UNKNOWN" if none is set."""
        ids = (
            when(col(feature.column).cast("boolean"), feature.retailer_id)
            for feature in self.indicators
        )
        return coalesce(*ids, lit(UNKNOWN_RETAILER))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with the label and cause used in explanations."""
        rows = (
            (
                position,
                feature.name,
                *describe_feature(feature.name),
                feature.retailer_id,
            )
            for position, feature in enumerate(self.features, start=1)
        )
        schema = "position int, feature string, label string, cause string, retailer_id string"
        return literal_frame(spark, rows, schema)


def build_catalog_frame(lines: DataFrame) -> DataFrame:
    """Build the ``FeatureCatalog.to_frame`` output from ``lines``, scaling to any number of retailers."""
    retailers = materialize(lines.select("retailer_id").dropna().distinct())
    suffix = regexp_replace("retailer_id", _INVALID_NAME_CHARS, "_")
    label_prefix, cause = describe_feature(RETAILER_PREFIX)
    indicators = with_row_number(retailers, ["retailer_id"], "position").select(
        (col("position") + len(LINE_FEATURES)).cast("int").alias("position"),
        concat(lit(RETAILER_PREFIX), suffix).alias("feature"),
        concat(lit(label_prefix), suffix).alias("label"),
        lit(cause).alias("cause"),
        "retailer_id",
    )
    by_name = indicators.groupBy(lower("feature")).agg(
        sort_array(collect_list("retailer_id")).alias("sharing")
    )
    for name, colliding_ids in by_name.filter(size("sharing") > 1).toLocalIterator():
        logger.warning(_NAME_COLLISION_WARNING, colliding_ids, name)
    return FeatureCatalog([]).to_frame(lines.sparkSession).unionByName(indicators)
