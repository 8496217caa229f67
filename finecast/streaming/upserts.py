"""Streaming upsert jobs, in which new records can update earlier results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    explode,
    isnotnull,
    sequence,
)

from finecast.functions.basics import month_number
from finecast.operators import remittances
from finecast.operators.joins import splittable_join
from finecast.operators.keys import LINE_KEY, PAIR_KEY, SHIPMENT_SORT_KEY
from finecast.operators.labels import WINDOW_DAYS, last_line_per_day, link_chargebacks
from finecast.operators.ordering import get_latest_per_key
from finecast.sources.scratch import scratch_block
from finecast.sources.tables import TableSource
from finecast.streaming.keyed_table import BATCH_ID
from finecast.streaming.runner import TriggerConfig, StreamJob

# The chargeback and ship-day state tables are partitioned by month.
_MONTH = "month_number"
_MAX_WINDOW_MONTHS = WINDOW_DAYS // 28 + 1
_COMMON_STATE_SCHEMA = (
    f"sku string, retailer_id string, {BATCH_ID} bigint, {_MONTH} int"
)
_CHARGES_SCHEMA = f"chargeback_id string, month date, {_COMMON_STATE_SCHEMA}"
_SHIP_DAYS_SCHEMA = (
    f"ship_date date, shipment_id string, line_id bigint, {_COMMON_STATE_SCHEMA}"
)


def stream_remittance_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest valid version of each penalty from raw remittance lines and quarantine invalid lines."""
    job = StreamJob(spark, "remittances", source, output, trigger)
    penalties = job.table(
        "table", ["chargeback_id"], newest_by=remittances.RECENCY_COLUMNS
    )
    quarantine = job.table("quarantine", ["record_id"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = remittances.filter_accepted_records(batch_df)
        penalties.merge(
            get_latest_per_key(accepted_df, penalties.keys, penalties.newest_by),
            batch_id,
        )
        quarantine.merge(
            quarantine.without_known_keys(
                remittances.filter_rejected_lines(batch_df).distinct()
            ),
            batch_id,
        )

    parsed_lines = remittances.parse_remittance_lines(job.stream("remittance_lines"))
    job.run(parsed_lines.writeStream.foreachBatch(merge_batch))
    penalties.create_if_absent(remittances.filter_accepted_records(parsed_lines).schema)
    return penalties.read().drop("sent_at")


def _filter_by_months(
    df: DataFrame,
    months: Iterable[int],
    anchor_months: Iterable[int] = (),
    direction: int = 1,
) -> DataFrame:
    """Select the partitions for ``months`` and those up to one window after (1) or before (-1) ``anchor_months``."""
    window_months = (
        month + direction * offset
        for month in anchor_months
        for offset in range(_MAX_WINDOW_MONTHS + 1)
    )
    return df.filter(col(_MONTH).isin(sorted({*months, *window_months}))).drop(_MONTH)


def _filter_to_charge_windows(ship_days: DataFrame, charges: DataFrame) -> DataFrame:
    """Keep ship days in months that overlap the lookback window of a chargeback for the same SKU and retailer."""
    months = sequence(
        month_number(date_sub("month", WINDOW_DAYS)), month_number(date_sub("month", 1))
    )
    window_keys = charges.select(*PAIR_KEY, explode(months).alias(_MONTH))
    ship_days_with_month = ship_days.withColumn(_MONTH, month_number("ship_date"))
    return splittable_join(
        ship_days_with_month, window_keys, [*PAIR_KEY, _MONTH], "left_semi"
    ).drop(_MONTH)


def _find_new_links(
    charges: DataFrame, ship_days: DataFrame, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the best links that involve a chargeback or ship day from this micro-batch.

    Only the batch's SKU-retailer pairs are considered, and only in months within one window of its dates. A late
    row therefore adds a few old partitions to the scan rather than every partition in between.
    """
    charge_months, ship_months = batch_df.agg(
        *(collect_set(month_number(date_col)) for date_col in ("month", "ship_date"))
    ).first()
    is_new = col(BATCH_ID) == batch_id
    events = _filter_by_months(charges, charge_months).unionByName(
        _filter_by_months(ship_days, ship_months), allowMissingColumns=True
    )
    affected_pairs = events.filter(is_new).select(*PAIR_KEY).distinct()
    affected_charges = splittable_join(
        _filter_by_months(charges, charge_months, ship_months),
        affected_pairs,
        PAIR_KEY,
        "left_semi",
    )
    candidates = _filter_to_charge_windows(
        _filter_by_months(ship_days, ship_months, charge_months, -1), affected_charges
    )
    return (
        link_chargebacks(
            affected_charges, candidates.withColumnRenamed(BATCH_ID, "line_batch_id")
        )
        .filter(isnotnull("line_id") & (is_new | (col("line_batch_id") == batch_id)))
        .select("chargeback_id", *LINE_KEY, "ship_date")
    )


def _get_linkable_order_lines(tables: TableSource) -> DataFrame:
    """Return the order lines a chargeback can link to. Each micro-batch later picks the last line per pair and day."""
    lines = tables.order_lines.select("order_id", "sku", "line_id")
    orders = tables.orders.hint("merge")
    return splittable_join(
        lines, orders.select("order_id", "retailer_id"), ["order_id"]
    ).dropna()


def stream_chargeback_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally link chargebacks to shipments, updating a link when a later shipment arrives.

    A stream-stream join would keep every row in state indefinitely and match each chargeback with
    every line in its window. Instead, both sides are stored and each micro-batch recomputes the affected links.
    A link can only move to a later line, so the stored link with the greatest sort key is the current one.
    """
    job = StreamJob(spark, "chargeback_links", source, output, trigger)
    charges = job.table(
        "charges", ["chargeback_id"], schema=_CHARGES_SCHEMA, partition_by=_MONTH
    )
    ship_days = job.table(
        "ship_days",
        [*PAIR_KEY, "ship_date"],
        LINE_KEY,
        schema=_SHIP_DAYS_SCHEMA,
        partition_by=_MONTH,
    )
    links = job.table("table", ["chargeback_id"], newest_by=SHIPMENT_SORT_KEY)
    chargebacks = job.stream("retailer_chargebacks").select(
        "chargeback_id", *PAIR_KEY, "month"
    )
    shipments = job.stream("retailer_shipments").select(
        "shipment_id", "order_id", "ship_date"
    )

    def link_batch(batch_df: DataFrame, batch_id: int) -> None:
        shipped_lines = order_lines.join(
            batch_df.select(*shipments.columns).dropna()
        ).select(*PAIR_KEY, *SHIPMENT_SORT_KEY)
        ship_days.merge(
            last_line_per_day(shipped_lines).withColumn(
                _MONTH, month_number("ship_date")
            ),
            batch_id,
        )
        charges.merge(
            batch_df.select(*chargebacks.columns)
            .dropna()
            .withColumn(_MONTH, month_number("month")),
            batch_id,
        )
        links.merge(
            _find_new_links(
                charges.all_versions(), ship_days.all_versions(), batch_df, batch_id
            ),
            batch_id,
        )

    with scratch_block():
        order_lines = job.fixed_side(
            _get_linkable_order_lines(job.tables), "order_id", gathered=True
        )
        job.run(
            chargebacks.unionByName(
                shipments, allowMissingColumns=True
            ).writeStream.foreachBatch(link_batch)
        )
    links.create_if_absent(
        "chargeback_id string, shipment_id string, line_id bigint, ship_date date"
    )
    return links.read()
