"""The static side of a stream-static join, bucketed once so each micro-batch can prune its reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from finecast.operators.joins import splittable_join
from finecast.sources.workspace import Frame, Workspace

_BUCKET = "bucket"


class BucketedTable:
    """A table in scratch storage, hash-partitioned by join key and sorted by that key within each file.

    The buckets match the partitions of a ``splittable_join`` on the key. Set ``gathered`` when the input comes
    directly from such a join and is already partitioned, to write it without another shuffle.
    """

    def __init__(self, df: DataFrame, key: str, n_buckets: int, gathered: bool = False):
        self._key, self._n_buckets = key, n_buckets
        bucketed_df = df.withColumn(_BUCKET, self._bucket())
        sorted_df = (
            bucketed_df if gathered else bucketed_df.hint("rebalance", _BUCKET)
        ).sortWithinPartitions(_BUCKET, key)
        self._rows = Workspace(df.sparkSession).write(
            Frame("fixed", partition_by=_BUCKET), sorted_df
        )

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Join a micro-batch to the table, pruned to the batch's buckets and key range."""
        key = col(self._key)
        buckets, min_key, max_key = batch_df.agg(
            collect_set(self._bucket()), F.min(key), F.max(key)
        ).first()
        pruned_df = self._rows.filter(
            col(_BUCKET).isin(buckets) & key.between(min_key, max_key)
        )
        return splittable_join(batch_df, pruned_df.drop(_BUCKET), [self._key])

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key, xxhash64(self._key)), lit(self._n_buckets))
