"""Parse retailer remittance files and apply their chargeback corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    when,
)

from finecast.functions.basics import DOLLAR_TYPE
from finecast.operators.joins import split_by_bloom_filter, splittable_join
from finecast.operators.keys import LABEL, LINE_KEY, PAIR_KEY
from finecast.operators.labels import with_labels
from finecast.sources.scratch import materialize

RECORD_FIELDS = (
    "chargeback_id",
    "retailer_id",
    "sku",
    "chargeback_date",
    "amount",
    "reason",
)
# For each chargeback, the record that sorts last by these columns is the current version.
RECENCY_COLUMNS = ("sent_at", "record_id")
STATUS_ACCEPTED = "ok"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(RECORD_FIELDS) - 1}}}\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_remittance_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each raw line and, if it is "ok", the six typed fields. Supports streaming.

    Spark's CSV parser would silently accept stray quotes and loosely formatted dates. These are financial
    records, so the grammar is strict and nonconforming lines are flagged for manual review.
    """
    fields = regexp_extract_all(
        concat("raw_line", lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(RECORD_FIELDS)
    }
    typed_fields = raw_fields | {
        "chargeback_date": _cast_if_matches(
            raw_fields["chargeback_date"], _DATE_PATTERN, "date"
        ),
        "amount": _cast_if_matches(raw_fields["amount"], _AMOUNT_PATTERN, DOLLAR_TYPE),
    }
    status = (
        when(col("_fields").isNull(), "malformed")
        .when(raw_fields["chargeback_id"] == "chargeback_id", "header")
        .when(raw_fields["chargeback_id"].isNull(), "no_id")
        .when(
            raw_fields["chargeback_date"].isNotNull()
            & typed_fields["chargeback_date"].isNull(),
            "bad_date",
        )
        .when(
            raw_fields["amount"].isNotNull() & typed_fields["amount"].isNull(),
            "bad_amount",
        )
        .otherwise(STATUS_ACCEPTED)
    )
    return (
        lines.withColumn(
            "_fields",
            when(
                col("raw_line").rlike(_RECORD_PATTERN),
                transform(fields, _unquote_field),
            ),
        )
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == STATUS_ACCEPTED, value)
                for name, value in typed_fields.items()
            }
        )
        .drop("_fields")
    )


def filter_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the parsed lines."""
    return parsed.filter(col("status") == STATUS_ACCEPTED).select(
        *RECORD_FIELDS, *RECENCY_COLUMNS
    )


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with the details needed to follow up with the retailer."""
    return parsed.filter(col("status") != STATUS_ACCEPTED).select(
        "record_id", "file_name", "raw_line", "status"
    )


def as_chargeback_table(chargebacks: DataFrame) -> DataFrame:
    """Convert booked chargebacks to the schema used by ``upsert_chargebacks``."""
    return chargebacks.withColumns(
        {
            "origin": lit("kept"),
            "sent_at": lit(None).cast("timestamp_ntz"),
            "record_id": lit(None).cast("bigint"),
        }
    )


def upsert_chargebacks(target: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record for each chargeback, replacing the whole row on a match.

    Each row tracks its source record, so the merge is idempotent and handles out-of-order records.
    ``origin`` distinguishes booked ("kept"), corrected ("updated") and new ("inserted") rows.
    """
    value_cols = ("retailer_id", "sku", "month", "amount", "reason")
    incoming = records.withColumnRenamed("chargeback_date", "month").withColumn(
        "origin", lit("inserted")
    )
    origin = (
        when(col("newest.record_id").isNull(), "kept")
        .when(col("booked"), "updated")
        .otherwise("inserted")
    )
    return (
        target.unionByName(incoming)
        .groupBy("chargeback_id")
        .agg(
            F.max(struct(*RECENCY_COLUMNS, *value_cols)).alias("newest"),
            bool_or(col("origin") != "inserted").alias("booked"),
        )
        .select("chargeback_id", "newest.*", origin.alias("origin"))
        .select(*target.columns)
    )


def find_label_changes(
    labelled: DataFrame, old_chargebacks: DataFrame, new_chargebacks: DataFrame
) -> DataFrame:
    """Return the lines labelled from ``old_chargebacks`` whose label changes under ``new_chargebacks``.

    Only the product-retailer pairs that gained or lost a chargeback date are relabelled.
    """
    diff_key = (*PAIR_KEY, "month")
    tagged = old_chargebacks.select(*diff_key, lit(0).alias("side")).union(
        new_chargebacks.select(*diff_key, lit(1))
    )
    affected_pairs = materialize(
        tagged.groupBy(*diff_key)
        .agg((F.min("side") == F.max("side")).alias("on_one_side"))
        .filter("on_one_side")
        .select(*PAIR_KEY)
    )
    candidates, _ = split_by_bloom_filter(
        labelled.withColumnRenamed(LABEL, "old_label"), affected_pairs, PAIR_KEY
    )
    affected = materialize(
        splittable_join(candidates, affected_pairs, PAIR_KEY, "left_semi").select(
            *candidates.columns
        )
    )
    return (
        with_labels(affected, new_chargebacks)
        .withColumnRenamed(LABEL, "new_label")
        .filter("old_label != new_label")
    )


def apply_label_changes(labelled: DataFrame, changes: DataFrame) -> DataFrame:
    """Update labelled lines with the new labels from ``find_label_changes``."""
    candidates, unchanged = split_by_bloom_filter(labelled, changes, LINE_KEY)
    return (
        candidates.join(changes.select(*LINE_KEY, "new_label"), list(LINE_KEY), "left")
        .withColumn(LABEL, coalesce("new_label", LABEL))
        .select(*labelled.columns)
        .unionByName(unchanged)
    )
