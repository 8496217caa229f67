"""A stored table that supports streaming upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from finecast.operators.ordering import get_latest_per_key
from finecast.sources.literals import literal_frame
from finecast.sources.workspace import Frame, Workspace

BATCH_ID = "batch_id"
COMPACT_EVERY = 50


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: writes append, and reads return the latest row per key, ordered by ``newest_by``.

    A batch writes only its changes instead of rewriting the table, and neither replayed batches nor
    late-arriving older rows can overwrite newer data. Compaction runs only once half the rows are superseded.
    Without ``newest_by``, the row from the latest batch takes precedence.
    """

    workspace: Workspace
    frame: Frame
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Can be passed directly to ``foreachBatch``."""
        if self.frame.partition_by:
            batch_df = batch_df.hint("rebalance", self.frame.partition_by)
        self.workspace.append(
            self.frame, batch_df.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
        )
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self._compact_if_worthwhile()

    def accumulate(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's sums to the running totals. On replay, skip keys the batch has already updated."""
        if self.workspace.has(self.frame):
            key = struct(*self.keys)
            sum_columns = batch_df.drop(*self.keys).columns
            stored_df = self._in_force(self.all_versions()).select(
                key.alias("_key"), struct("*").alias("_stored")
            )
            batch_df = (
                batch_df.join(stored_df, key == col("_key"), "left")
                .filter(~col("_stored")[BATCH_ID].eqNullSafe(batch_id))
                .withColumns(
                    {
                        name: col(name) + coalesce(col("_stored")[name], lit(0))
                        for name in sum_columns
                    }
                )
                .drop("_key", "_stored")
            )
        self.merge(batch_df, batch_id)

    def all_versions(self) -> DataFrame:
        """Return all stored rows, including superseded ones, each with the ``batch_id`` that wrote it."""
        return self.workspace.read(self.frame)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._in_force(self.all_versions()).drop(BATCH_ID)

    def without_known_keys(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table, skipping files outside the input's key range."""
        if not self.workspace.has(self.frame):
            return df
        key = col(self.keys[0])
        pruned_df = self.all_versions().filter(
            key.between(*df.agg(F.min(key), F.max(key)).first())
        )
        return df.join(pruned_df, list(self.keys), "left_anti")

    def create_if_absent(self, schema: str | StructType) -> None:
        """Create an empty table if no batch has been written, so that it can always be read."""
        if not self.workspace.has(self.frame):
            self.merge(literal_frame(self.workspace.spark, [], schema), 0)

    def _compact_if_worthwhile(self) -> None:
        stored_df = self.all_versions()
        n_rows, n_keys = stored_df.agg(
            count("*"), approx_count_distinct(xxhash64(*self.keys))
        ).first()
        if n_rows >= 2 * n_keys:
            self.workspace.write(self.frame, self._in_force(stored_df))

    def _in_force(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.newest_by, BATCH_ID])
