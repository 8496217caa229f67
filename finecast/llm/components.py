"""Connected components of a distributed edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
)

from finecast.operators.joins import lookup_join
from finecast.sources.scratch import keeps_only_its_result, materialize

EDGES_SCHEMA = "node long, parent long"


@keeps_only_its_result
def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Reduce the (node, parent) edges in ``links`` to star graphs rooted at each component's smallest node.

    Roots have no row of their own. Each iteration reduces the edges within each partition to stars,
    then applies pointer jumping to link each node to its grandparent. Edges are partitioned by their
    larger endpoint to avoid skew, so the edges of a high-degree root never all land in one task.
    """
    links = materialize(
        links.select(
            greatest("node", "parent").alias("node"),
            least("node", "parent").alias("parent"),
        )
    )
    while True:
        n_tasks = max(1, math.ceil(links.count() / links_per_task))
        stars = materialize(
            links.repartition(n_tasks, "node").mapInArrow(
                _find_partition_components, EDGES_SCHEMA
            )
        )
        if _are_stars_disjoint(stars):
            return stars
        links = _jump_pointers(stars)


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory edge list and their roots (each component's smallest node)."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        yield pa.record_batch(
            list(find_local_components(*np.concatenate(edges, axis=1))),
            ["node", "parent"],
        )


def _compute_node_degrees(links: DataFrame) -> DataFrame:
    """Return each node (as ``parent``) with its child count, parent count and smallest parent (as ``grandparent``)."""
    parent_edges = links.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    return (
        parent_edges.unionByName(links.select("parent"), allowMissingColumns=True)
        .groupBy("parent")
        .agg(
            count_if(isnull("grandparent")).alias("n_children"),
            count("grandparent").alias("n_parents"),
            F.min("grandparent").alias("grandparent"),
        )
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    return (
        _compute_node_degrees(stars)
        .filter(col("n_parents") + least("n_children", lit(1)) > 1)
        .isEmpty()
    )


@keeps_only_its_result
def _jump_pointers(links: DataFrame) -> DataFrame:
    joined = lookup_join(
        links,
        _compute_node_degrees(links).filter(col("n_children") > 0),
        "parent",
        "n_children",
        ["node"],
    )
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))
