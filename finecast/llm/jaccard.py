"""Exact Jaccard similarity within groups of any size, computed in bounded tiles without emitting every pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from finecast.llm import tokens
from finecast.llm.components import EDGES_SCHEMA, find_local_components
from finecast.llm.corpus import index_range
from finecast.operators.joins import lookup_join

# A set's weight is its shingle count plus this overhead, which also bounds the number of sets per block.
_SET_OVERHEAD_WEIGHT = 300
_COLUMNS_PER_STEP = 2048


def verify_candidate_pairs(
    members: DataFrame, sets: DataFrame, min_percent: int, block_weight: int
) -> DataFrame:
    """Compare each probe with every target in its group and link the pairs that meet the Jaccard threshold.

    ``members`` is a materialized DataFrame of (group, node, n_shingles, is_probe, is_target), and ``sets``
    has (node, shingles). Each group's probes and targets are partitioned into blocks of about
    ``block_weight`` shingles, and each pair of blocks forms a tile. A tile emits at most one edge per set,
    but these edges yield the same connected components as all of its similar pairs.
    """
    weight = col("n_shingles") + _SET_OVERHEAD_WEIGHT
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_members"),
        *(
            ceil(F.sum(when(col(f"is_{side}"), weight)) / block_weight)
            .cast("int")
            .alias(f"n_{side}_blocks")
            for side in ("probe", "target")
        ),
    )

    def assign_tiles(side: str, other_side: str):
        def build_tile(other_block):
            blocks = {
                side: pmod(F.hash("node"), f"n_{side}_blocks"),
                other_side: other_block,
            }
            block_columns = (
                blocks[name].alias(f"{name}_block") for name in ("probe", "target")
            )
            return struct(*block_columns, lit(side == "probe").alias("probes"))

        return transform(
            index_range(when(col(f"is_{side}"), col(f"n_{other_side}_blocks"))),
            build_tile,
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        is_probe = tile["probes"].to_numpy()
        return _link_similar_sets(
            tile.filter(is_probe), tile.filter(~is_probe), min_percent
        )

    return (
        lookup_join(members, group_sizes, "group", "n_members", ["node"])
        .join(sets, "node")
        .select(
            "group",
            "node",
            "shingles",
            inline(
                concat(assign_tiles("probe", "target"), assign_tiles("target", "probe"))
            ),
        )
        .groupBy("group", "probe_block", "target_block")
        .applyInArrow(find_tile_edges, EDGES_SCHEMA)
    )


def _link_similar_sets(left: pa.Table, right: pa.Table, min_percent: int) -> pa.Table:
    left_sets, right_sets = (
        side["shingles"].combine_chunks() for side in (left, right)
    )
    intersection = _intersection_sizes(left_sets, right_sets)
    union = (
        left_sets.value_lengths().to_numpy()[:, None]
        + right_sets.value_lengths().to_numpy()
        - intersection
    )
    left_indices, right_indices = np.nonzero(100 * intersection >= min_percent * union)
    edges = find_local_components(
        left["node"].to_numpy()[left_indices], right["node"].to_numpy()[right_indices]
    )
    return pa.table(list(edges), ["node", "parent"])


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the shared shingles' incidence matrices in column chunks."""
    shared = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        _iter_incidence_matrices(left, shared), _iter_incidence_matrices(right, shared)
    ):
        sizes += (left_chunk @ right_chunk.T).astype(np.int64)
    return sizes


def _iter_incidence_matrices(sets: pa.ListArray, shared: np.ndarray):
    shingles = sets.flatten().to_numpy()
    rows = tokens.owners(sets.offsets.to_numpy())
    columns = np.searchsorted(shared, shingles)
    for start in range(0, len(shared), _COLUMNS_PER_STEP):
        width = min(_COLUMNS_PER_STEP, len(shared) - start)
        indices = np.flatnonzero((start <= columns) & (columns < start + width))
        indices = indices[shared[columns[indices]] == shingles[indices]]
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[indices], columns[indices] - start] = 1
        yield matrix
