"""Streaming jobs that maintain running metrics and raise order risk alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, trunc, when

from finecast.functions.basics import any_of, safe_divide
from finecast.functions.product_fields import (
    MISSING_FLAGS,
    QUALITY_SCORE,
    missing_flags,
)
from finecast.functions.root_causes import ARCHETYPE, UNMAPPED
from finecast.operators.harmonize import harmonize_reasons
from finecast.operators.losses import monthly_losses
from finecast.operators.product_quality import (
    compute_field_presence,
    with_quality_from_presence,
)
from finecast.operators.rule_scoring import build_risk_alerts, with_rule_scores
from finecast.operators.shipments import (
    get_open_orders,
    build_unshipped_lines,
    with_compliance,
)
from finecast.sources.scratch import materialize, scratch_block
from finecast.streaming.runner import TriggerConfig, StreamJob


def stream_monthly_loss(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update monthly total and preventable losses per retailer and root cause as chargebacks arrive."""
    job = StreamJob(spark, "monthly_loss", source, output, pace)
    chargebacks = harmonize_reasons(job.stream("retailer_chargebacks"), UNMAPPED)
    return job.keep_current(
        monthly_losses(chargebacks, ["retailer_id"]),
        ["retailer_id", "charge_month", ARCHETYPE],
    )


def stream_product_quality(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each product's latest data quality, and the last date it had a missing field, as snapshots arrive."""
    job = StreamJob(spark, "product_quality", source, output, pace)
    gap_date = when(any_of(map(col, MISSING_FLAGS)), col("snapshot_date"))
    latest_quality = (
        job.stream("product_master_history")
        .withColumns(missing_flags())
        .groupBy("sku")
        .agg(
            F.max(struct("snapshot_date", *MISSING_FLAGS, QUALITY_SCORE)).alias(
                "latest"
            ),
            F.max(gap_date).alias("last_gap_date"),
        )
        .select("sku", "latest.*", "last_gap_date")
    )
    return job.keep_current(latest_quality, ["sku"])


def stream_shipping_compliance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track late ASNs, unscannable labels and mean days late per retailer and week as shipments arrive.

    Each batch is pre-aggregated by order, ship week and delivery date before the join to orders, so that an
    order with many shipments does not skew the join.
    """
    job = StreamJob(spark, "shipping_compliance", source, output, pace)
    weekly_table = job.table("table", ["retailer_id", "week_start"])
    count_exprs = {
        "n_shipments": count("*"),
        "n_late_asn": count_if("asn_sent_late"),
        "n_bad_labels": count_if(~col("all_labels_scannable")),
    }

    def aggregate_by_week(shipments: DataFrame) -> DataFrame:
        shipment_counts = (
            shipments.filter(isnotnull("ship_date"))
            .groupBy(
                "order_id",
                trunc("ship_date", "week").alias("week_start"),
                "delivery_date",
            )
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        days_late = F.sum(col("days_late") * col("n_shipments")).alias("days_late")
        sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
        return (
            with_compliance(orders.join(shipment_counts))
            .groupBy(*weekly_table.keys)
            .agg(*sum_exprs, days_late)
        )

    with scratch_block():
        orders = job.fixed_side(job.tables.orders.drop("po_date"), "order_id")
        writer = job.stream("retailer_shipments").writeStream
        job.run(
            writer.foreachBatch(
                lambda batch_df, batch_id: weekly_table.accumulate(
                    aggregate_by_week(batch_df), batch_id
                )
            )
        )
        weekly_table.create_if_absent(
            aggregate_by_week(job.tables.shipments.limit(0)).schema
        )
    return (
        weekly_table.read()
        .withColumn("mean_days_late", safe_divide("days_late", "n_shipments"))
        .drop("days_late")
    )


def stream_order_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Raise one alert per high-risk open order line as it arrives, so its data can be fixed before shipping.

    Open orders and product field presence are computed once each time the stream starts.
    """
    job = StreamJob(spark, "order_alerts", source, output, pace)
    table_path = (job.folder / "table").uri
    with scratch_block():
        open_orders = materialize(
            get_open_orders(job.tables.orders, job.tables.shipments)
        )
        field_presence = materialize(compute_field_presence(job.tables.products))
        open_lines = build_unshipped_lines(
            open_orders, job.stream("retailer_order_lines")
        )
        alerts = build_risk_alerts(
            with_rule_scores(with_quality_from_presence(open_lines, field_presence))
        )
        # The file sink records each batch's files in its metadata log, which guarantees exactly-once output.
        job.run(alerts.writeStream.format("parquet").option("path", table_path))
    return spark.read.schema(alerts.schema).parquet(table_path)
