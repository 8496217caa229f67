"""Near-duplicate clustering: circulant MinHash with LSH banding finds candidates, and exact Jaccard verifies them.

Buckets are never capped or exploded into all pairs:

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is compared with the most frequent leader of its buckets. This resolves most buckets.
3. If a bucket still spans several components, the nodes outside its largest component are compared
   blockwise with all other nodes. Nodes with too many unique shingles provably cannot match any other
   node and are pruned first, which keeps buckets caused by shared boilerplate cheap.

Any two documents that share a bucket and meet the similarity threshold therefore end up in the same component.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    mode,
    size,
    struct,
    when,
    xxhash64,
)

from finecast.llm import tokens
from finecast.llm.components import connected_components
from finecast.llm.jaccard import verify_candidate_pairs
from finecast.llm.minhash import CirculantMinHash, set_digest, shingle_sets
from finecast.operators.joins import lookup_join, splittable_join
from finecast.sources.scratch import keeps_only_its_result, materialize

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"


class NearDuplicateSettings(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 50,000 at 75% similarity and 1 in 8 million at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 40
    band_rows: int = 5
    block_weight: int = (
        500_000  # approximate maximum number of shingles on each side of a block comparison
    )
    seed: int = 0


@keeps_only_its_result
def near_duplicate_components(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``documents`` (integer doc_id, text).

    component_id is the smallest doc_id in the connected component, and kept flags that document. Texts that
    are null or have no words produce no shingles and match nothing. Rows sharing an id are treated as one
    document, which can match on any of its texts. Rows with a null id have no component and are not kept.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    signed = materialize(
        texts.mapInArrow(_make_signature_function(settings), _SIGNATURE_SCHEMA)
    )
    nodes = materialize(
        signed.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("n_copies")
        )
    )
    same_id_edges = materialize(_link_same_id_nodes(signed, nodes))
    members = _find_candidate_buckets(signed, nodes, settings)
    candidates = texts.withColumnRenamed("doc_id", "node").join(
        members.select("node").distinct(), "node"
    )
    shingled = materialize(
        candidates.distinct().select("node", _shingles(settings).alias("shingles"))
    )
    node_shingles = shingled.filter(size("shingles") > 0)

    def verify(groups: DataFrame) -> DataFrame:
        return verify_candidate_pairs(
            materialize(groups),
            node_shingles,
            settings.min_percent,
            settings.block_weight,
        )

    parents = connected_components(
        same_id_edges.union(verify(_group_by_leader(members)))
    )
    parents = connected_components(
        parents.union(
            verify(
                _find_unresolved_candidates(
                    members, parents, node_shingles, same_id_edges, settings
                )
            )
        )
    )

    components = nodes.join(parents, "node", "left")
    component_id = when(isnotnull("doc_id"), coalesce("parent", "node"))
    return lookup_join(
        signed.drop("buckets"), components, "digest", "n_copies", ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        coalesce(component_id == col("doc_id"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row, with all its columns, for each document kept by ``near_duplicate_components``.

    If several rows share an id, the one whose text sorts first is kept.
    """
    kept_ids = (
        near_duplicate_components(documents, settings).filter("kept").select("doc_id")
    )
    kept_rows = documents.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    return (
        kept_rows.groupBy("doc_id")
        .agg(min_by("row", struct("row.text")).alias("row"))
        .select("row.*")
    )


def _make_signature_function(settings: NearDuplicateSettings):
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(settings.n_bands, settings.band_rows, settings.seed)
        for batch in batches:
            for chunk in tokens.pieces(batch["text"]):
                ids = batch["doc_id"][chunk]
                sets = list(shingle_sets(batch["text"][chunk], settings.shingle_words))
                # Use the doc_id as the digest of an empty set so that empty documents are not treated as duplicates.
                digests = [
                    set_digest(s) if len(s) else str(doc_id).encode()
                    for s, doc_id in zip(sets, ids)
                ]
                offsets = np.arange(len(sets) + 1) * settings.n_bands
                buckets = pa.ListArray.from_arrays(
                    offsets, hasher.buckets(sets).ravel()
                )
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "n_shingles": list(map(len, sets)),
                        "digest": digests,
                        "buckets": buckets,
                    }
                )

    return compute_signatures


def _shingles(settings: NearDuplicateSettings) -> Column:
    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(shingle_sets(texts, settings.shingle_words)), pa.list_(pa.int64())
        )

    return compute_shingles("text")


def _link_same_id_nodes(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node, parent) edges from each doc_id with multiple distinct shingle sets to the nodes of those sets."""
    digest_hash = xxhash64("digest")
    conflicting_ids = (
        signed.groupBy("doc_id")
        .agg((F.min(digest_hash) < F.max(digest_hash)).alias("varies"))
        .filter("varies")
    )
    versions = (
        signed.select("doc_id", "digest")
        .distinct()
        .join(conflicting_ids, "doc_id", "left_semi")
    )
    return splittable_join(versions, nodes, ["digest"]).selectExpr(
        "doc_id AS node", "node AS parent"
    )


@keeps_only_its_result
def _find_candidate_buckets(
    signed: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return (bucket, node, n_shingles, n_copies) for the members of every LSH bucket with more than one node."""
    # Skip sets so small that one extra shingle puts them below the threshold: they only match exact duplicates.
    is_large_enough = 100 * col("n_shingles") >= settings.min_percent * (
        col("n_shingles") + 1
    )
    banded = (
        signed.filter(is_large_enough)
        .withColumnRenamed("doc_id", "node")
        .join(nodes, ["node", "digest"])
        .distinct()
        .select(explode("buckets").alias("bucket"), "node", "n_shingles", "n_copies")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    return (
        lookup_join(banded, shared_buckets, "bucket", "n_nodes", ["node"])
        .filter(isnotnull("n_nodes"))
        .drop("n_nodes")
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group nodes by their most frequent bucket leader, with the leader as the probe and the rest as targets.

    A bucket's leader is the node with the most exact duplicates, as it is the most likely source of the others.
    """
    leader = F.min(struct((-col("n_copies")).alias("rank"), "node"))
    leaders = members.groupBy("bucket").agg(
        count("*").alias("n_nodes"), leader.alias("leader")
    )
    assignments = (
        lookup_join(
            members.select("bucket", "node"), leaders, "bucket", "n_nodes", ["node"]
        )
        .filter(col("leader.node") != col("node"))
        .groupBy("node")
        .agg(mode("leader.node", deterministic=True).alias("group"))
    )
    return (
        assignments.select("group", explode(array("node", "group")).alias("node"))
        .distinct()
        .join(
            members.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node"
        )
        .withColumns(
            {
                "is_probe": col("node") == col("group"),
                "is_target": col("node") != col("group"),
            }
        )
    )


def _find_unresolved_candidates(
    members: DataFrame,
    parents: DataFrame,
    node_shingles: DataFrame,
    same_id_edges: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the nodes of buckets that span multiple components, grouped by each bucket's largest component.

    All nodes are targets, and those outside that component are also probes. Buckets of related texts have
    the same largest component, so each pair is compared once regardless of how many buckets it shares.
    """
    member_components = members.join(parents, "node", "left").select(
        "bucket", "node", "n_shingles", coalesce("parent", "node").alias("component")
    )
    bucket_groups = (
        member_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_nodes"),
            when(
                count("*") > 1, min_by("component", struct(-col("count"), "component"))
            ).alias("group"),
        )
    )
    candidates = materialize(
        lookup_join(member_components, bucket_groups, "bucket", "n_nodes", ["node"])
        .filter(isnotnull("group"))
        .select(
            "group",
            "node",
            "n_shingles",
            (col("component") != col("group")).alias("is_probe"),
        )
        .distinct()
    )
    unmatchable_nodes = _find_unmatchable_nodes(
        node_shingles.join(candidates, "node", "left_semi"), settings.min_percent
    )
    # The similarity upper bound only holds for nodes with a single shingle set.
    prunable_nodes = unmatchable_nodes.join(same_id_edges, "node", "left_anti")
    return candidates.join(prunable_nodes, "node", "left_anti").withColumn(
        "is_target", lit(True)
    )


def _find_unmatchable_nodes(node_shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return nodes that would miss the threshold even if one other set contained all their non-unique shingles."""
    return (
        node_shingles.select(
            "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("n_sets"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(col("n_sets") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_own"), F.max("size").cast("long").alias("size"))
        .filter(100 * (col("size") - col("n_own")) < min_percent * col("size"))
    )
