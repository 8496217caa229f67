"""Skew-tolerant running totals and row numbers.

A window function processes each group, or the whole DataFrame if unpartitioned, in a single task. This
module instead range-partitions rows into slices at randomly sampled boundaries, so larger groups get
more slices. Sampling only affects how the work is distributed: every row is processed, and the results
are exact.

These functions scan their input several times, so pass a materialized DataFrame (see ``materialize``).
Sort columns are ascending with nulls first, and together must uniquely identify each row in a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from finecast.functions.basics import ColumnLike, as_column, is_true
from finecast.functions.windows import in_order, preceding_rows_window
from finecast.operators.packing import reorder_for_compression, select_columns
from finecast.sources.literals import collect_as_literal_frame
from finecast.sources.scratch import Store, materialize

SLICE = "_slice"
MAX_BOUNDARIES = 16_384

_UNSPLIT_SLICE = -1
_SORT_PREFIX = "_sort_prefix"
_BOUNDARIES_PER_TASK = 4
_MIN_ROWS_PER_SLICE = 50
# Oversampling and taking every nth row as a boundary balances slices far better than using every sampled row.
_SAMPLES_PER_BOUNDARY = 16


class RangeSlicer:
    """Range partitioner that samples up to ``MAX_BOUNDARIES`` boundary rows, each starting a new slice.

    Rows are repartitioned by slice ID and leading key (the first ``group_by`` column).
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnLike],
        group_by: Sequence[str] = (),
    ):
        self._order_by = order_by
        self._group_by = group_by
        self._lead = group_by[:1]
        self._key = struct(
            *(
                as_column(column).alias(f"k{i}")
                for i, column in enumerate([*group_by, *order_by])
            )
        )
        self._key_type = df.select(self._key).schema[0].dataType
        leading_key_hash = f"xxhash64(0{''.join(f', `{name}`' for name in self._lead)})"
        self._cuts_as_json, split_key_hashes = self._draw_cuts(
            df, expr(leading_key_hash)
        )
        self._is_cut = expr(
            f"{leading_key_hash} IN ({', '.join(map(str, set(split_key_hashes))) or 'NULL'})"
        )

    def _draw_cuts(
        self, df: DataFrame, leading_key_hash: Column
    ) -> tuple[list[str], list[int]]:
        """Sample slice boundaries and return their sort keys as JSON, ascending, and their leading-key hashes."""
        n_rows = df.count()
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_boundaries = min(
            MAX_BOUNDARIES,
            n_partitions * _BOUNDARIES_PER_TASK,
            n_rows // _MIN_ROWS_PER_SLICE,
        )
        if not n_boundaries:
            return [], []
        samples = sort_array(
            collect_set(struct(self._key.alias("key"), leading_key_hash.alias("lead")))
        )
        boundaries = F.filter(
            samples, lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0
        )
        return (
            df.sample(n_boundaries * _SAMPLES_PER_BOUNDARY / n_rows, seed=0)
            .agg(F.slice(boundaries, 1, MAX_BOUNDARIES).alias("cuts"))
            .selectExpr("transform(cuts, cut -> to_json(cut.key))", "cuts.lead")
            .first()
        )

    def _keys(self, boundaries_json: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries_json)}]"), ArrayType(self._key_type)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign a slice ID to each row and repartition by leading key and slice.

        The ID is the number of boundaries at or before the row, or -1 if its leading key has no boundaries.
        ``df`` may differ from the sampled DataFrame. The binary search is unrolled into one projection per
        bit of the ID, because Spark generates code for projections but would interpret a loop.
        """
        df = df.withColumn(SLICE, when(self._is_cut, 0)).withColumn(
            "_key", when(isnotnull(SLICE), self._key)
        )
        for bit in reversed(range(len(self._cuts_as_json).bit_length())):
            midpoint = get(
                self._keys(self._cuts_as_json[2**bit - 1 :: 2 ** (bit + 1)]), col(SLICE)
            )
            df = df.withColumn(
                SLICE, 2 * col(SLICE) + is_true(midpoint <= col("_key")).cast("int")
            )
        df = df.drop("_key").withColumn(SLICE, coalesce(SLICE, lit(_UNSPLIT_SLICE)))
        repartitioned = select_columns(
            reorder_for_compression(df, self._group_by).repartition(*self._lead, SLICE),
            df.columns,
        )
        # A hash is cheap to sort by but does not compress, so it is added after the shuffle.
        return repartitioned.withColumn(_SORT_PREFIX, xxhash64(*self._lead, SLICE))

    def look_up(self, sliced_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join the output of ``assign`` to ``lookup_df`` on the leading key, without reshuffling the sliced rows.

        ``lookup_df`` must have one row per leading key. That row is replicated to each slice of its key,
        which adds at most one row per boundary.
        """
        [leading_key] = self._lead
        lookup_key = struct(col(leading_key).alias("k0"))
        boundary_keys = transform(
            self._keys(self._cuts_as_json), lambda key: struct(key["k0"].alias("k0"))
        )
        first_slice = size(F.filter(boundary_keys, lambda key: key < lookup_key))
        last_slice = size(F.filter(boundary_keys, lambda key: key <= lookup_key))
        slice_ids = when(self._is_cut, sequence(first_slice, last_slice)).otherwise(
            array(lit(_UNSPLIT_SLICE))
        )
        return sliced_df.join(
            lookup_df.withColumn(SLICE, explode(slice_ids)).hint("shuffle_hash"),
            [leading_key, SLICE],
            "left",
        )

    def in_order(self, prefix_length: int = 0) -> WindowSpec:
        """Return an ordered window partitioned by slice and group. A slicer's windows share one shuffle and sort.

        The window is also partitioned by the first ``prefix_length`` sort columns.
        """
        return in_order(
            [_SORT_PREFIX, SLICE, *self._group_by, *self._order_by[:prefix_length]],
            *self._order_by[prefix_length:],
        )

    def equal_in(self, name: str) -> WindowSpec:
        """Return a window partitioned by slice, group and the column ``name``. It requires a sort but no shuffle."""
        return Window.partitionBy(_SORT_PREFIX, SLICE, *self._group_by, name)

    def running_totals(
        self,
        sliced_df: DataFrame,
        totals: Mapping[str, Column],
        resetting_totals: Mapping[str, Column] | None = None,
        dropped: Sequence[str] = (),
        store: Store | None = None,
    ) -> DataFrame:
        """Add an inclusive running sum per group for each entry in ``totals`` (output name to non-null expression).

        ``resetting_totals`` reset whenever the first sort column changes. Per-slice sums are materialized, so the
        result is cheap to reuse. The ``dropped`` columns are only tie-breakers and are omitted from the output.
        """
        levels = [totals, resetting_totals] if resetting_totals else [totals]
        slice_sums = {
            name: F.sum(value).over(
                self.in_order(prefix_length).rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            )
            for prefix_length, level in enumerate(levels)
            for name, value in level.items()
        }
        result = materialized_df = (store or materialize)(
            sliced_df.withColumns(slice_sums).drop(_SORT_PREFIX, *dropped)
        )
        for prefix_length, level in enumerate(levels):
            result = _add_slice_offsets(
                result,
                materialized_df,
                [*self._group_by, *self._order_by[:prefix_length]],
                level,
            )
        return result.drop(SLICE)


def _add_slice_offsets(
    df: DataFrame,
    materialized_df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Offset each running total by the group's sum over its preceding slices in ``materialized_df``.

    Only groups that span multiple slices need offsets, so there is at most one offset row per boundary.
    This bound is independent of the data, which makes the offsets safe to broadcast.
    """
    slice_key = struct(SLICE, *group_by)
    preceding_slices = preceding_rows_window(group_by, SLICE)
    preceding_sums = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in totals)
    )
    offsets = (
        materialized_df.filter(col(SLICE) != _UNSPLIT_SLICE)
        .groupBy(SLICE, *group_by)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            slice_key.alias("_part"),
            when(count("*").over(preceding_slices) > 0, preceding_sums).alias(
                "_carried"
            ),
        )
        .filter(isnotnull("_carried"))
    )
    return (
        df.join(
            broadcast(collect_as_literal_frame(offsets)),
            slice_key == col("_part"),
            "left",
        )
        .withColumns(
            {
                name: col(name) + coalesce(col("_carried")[name], lit(0))
                for name in totals
            }
        )
        .drop("_part", "_carried")
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum per group for each entry in ``totals`` (output name to non-null expression)."""
    slicer = RangeSlicer(df, order_by, group_by)
    return slicer.running_totals(slicer.assign(df), totals)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Add a global row number, starting at 1 with no gaps."""
    return running_totals(df, order_by, {name: lit(1)})


def descending_sort_keys(column: ColumnLike) -> list[Column]:
    """Return ascending sort keys that order a numeric column descending with nulls last."""
    return [as_column(column).isNull(), -as_column(column)]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``newest_by`` values for each key.

    Uses an aggregation instead of a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *newest_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*newest_by, *value_columns)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*df.columns)
