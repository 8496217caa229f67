"""Shared source, output directory and checkpoint handling for streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from finecast.errors import ConfigurationError
from finecast.sources.tables import ParquetTableSource, TableSource
from finecast.sources.workspace import Frame, Workspace
from finecast.streaming.bucketed_table import BucketedTable
from finecast.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    By default the stream processes all available files and stops. With an ``interval`` such as "1 minute"
    it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """A named streaming job that resumes from its checkpoint when restarted with the same output directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        output: str | None,
        pace: TriggerConfig,
    ):
        if isinstance(source, TableSource):
            raise ConfigurationError(
                "A stream reads the files of a folder; give that as its source"
            )
        self.name = name
        self.tables = ParquetTableSource(spark, source)
        self.workspace = Workspace(spark, output)
        self.folder = self.workspace.root / "streams" / name
        self._pace = pace

    def stream(self, table_name: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.tables.stream(table_name, self._pace.files_per_batch)

    def table(
        self,
        name: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        **spec_options,
    ) -> KeyedTable:
        """Return a keyed table owned by this job; ``spec_options`` are passed to its ``Frame``."""
        return KeyedTable(
            self.workspace,
            Frame(f"streams/{self.name}/{name}", **spec_options),
            keys,
            newest_by,
        )

    def fixed_side(
        self, df: DataFrame, key: str, gathered: bool = False
    ) -> BucketedTable:
        """Bucket the static side of a stream-static join once per run, for reuse by every micro-batch."""
        return BucketedTable(
            df,
            key,
            int(self.workspace.spark.conf.get("spark.sql.shuffle.partitions")),
            gathered,
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query with checkpointing and block until it terminates."""
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer.trigger(**trigger).start(
            checkpointLocation=(self.folder / "progress").uri
        ).awaitTermination()

    def keep_current(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation into a keyed table and return the table's contents.

        No watermark is set because late data must always be counted; the state holds one row per key.
        """
        table = self.table("table", keys)
        self.run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(table.merge)
        )
        table.create_if_absent(aggregated_df.schema)
        return table.read()
