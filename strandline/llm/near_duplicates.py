"""Near-duplicate document detection with MinHash LSH.

Identical shingle sets collapse into one node. Nodes that share a band and pass signature verification form
candidate components, within which edges are verified on the full sets. Every step emits a spanning
forest rather than all pairs, so a group of n duplicates costs n rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from strandline.llm.batches import iter_sorted_groups, text_chunks
from strandline.llm.corpus import doc_id, row_key, text_bytes
from strandline.llm.minhash import SIGNATURE_DTYPE, MinHash
from strandline.llm.stars import star_components
from strandline.plans.ordering import top_n_per_group
from strandline.plans.skew import lookup_join, salted_join
from strandline.plans.workspace import (
    BROADCAST_ROWS,
    materialize_lookup,
    materialize_table,
    prevent_broadcast,
    spread,
)

# Buckets above this size use prefix filtering instead of a single-task comparison. No matches are lost.
CROWDED_BUCKET = 1024
# Full sets are compared in blocks of about this many shingles or this many sets, whichever is smaller.
BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 512
_LINKS_PER_BATCH = 4096


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (the smallest id in its connected component) and kept.

    A text without words has no shingles and matches nothing. A null id is never the component_id of a group
    that has a non-null id. Duplicate rows get identical results.
    """
    return _assign_groups_with_keys(documents, minhash).drop("key")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each group, deduplicating identical rows.

    Only the keys of dropped and duplicate rows are looked up. If they are few enough to broadcast,
    only the texts of duplicate rows are shuffled; otherwise, all texts are shuffled once.
    """
    key_counts = (
        _assign_groups_with_keys(documents, minhash).groupBy("key", "kept").count()
    )
    flagged_keys = materialize_table(
        key_counts.where("NOT kept OR count > 1").drop("count"), "notable-keys"
    )
    n_flagged, n_duplicated = flagged_keys.agg(count("*"), count_if("kept")).first()
    keyed = documents.select(
        row_key(documents).alias("key"), struct("*").alias("document")
    )
    if n_flagged > BROADCAST_ROWS:
        deduplicated = top_n_per_group(keyed, ["key"], ["key"])
        return deduplicated.join(
            prevent_broadcast(flagged_keys.where("NOT kept")), "key", "anti"
        ).select("document.*")
    retained = keyed.join(broadcast(flagged_keys), "key", "anti")
    if n_duplicated:
        duplicates = keyed.join(broadcast(flagged_keys.where("kept")), "key", "semi")
        retained = retained.union(top_n_per_group(duplicates, ["key"], ["key"]))
    return retained.select("document.*")


def _assign_groups_with_keys(documents: DataFrame, minhash: MinHash) -> DataFrame:
    texts = documents.select(row_key(documents).alias("key"), doc_id(), text_bytes())
    schema = "key binary, doc_id long, n_shingles long, digest binary, signature binary"
    sketches = materialize_table(
        texts.mapInArrow(partial(_compute_signatures, minhash=minhash), schema),
        "sketches",
    )
    aggregations = [F.min(name).alias(name) for name in ("key", "doc_id", "signature")]
    nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(*aggregations)
    nodes = materialize_table(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    def attach_shingles(selected_nodes: DataFrame) -> DataFrame:
        keys = materialize_lookup(
            selected_nodes.join(nodes.select("node", "key"), "node")
        )
        node_texts = top_n_per_group(
            texts.join(keys, "key"), ["node"], ["node"]
        ).select(*selected_nodes.columns, "text")
        output_schema = f"{selected_nodes.schema.toDDL()}, shingles array<long>"
        return materialize_table(
            node_texts.mapInArrow(
                partial(_compute_shingles, minhash=minhash), output_schema
            ),
            "sets",
        )

    members = _bucket_members(nodes, minhash)
    small_bucket_nodes = members.where(col("size") <= CROWDED_BUCKET).join(
        nodes.select("node", "signature"), "node"
    )
    candidate_edges = _build_spanning_forest(
        small_bucket_nodes,
        col("bucket"),
        "node",
        "signature",
        minhash.roots_by_signature,
    )
    large_bucket_nodes = members.where(col("size") > CROWDED_BUCKET).select("node")
    if not large_bucket_nodes.isEmpty():
        candidate_edges = candidate_edges.union(
            _prefix_filter_candidates(
                attach_shingles(large_bucket_nodes.distinct()), minhash
            )
        )
    centralities = members.groupBy("node").agg(F.sum("centrality").alias("centrality"))
    candidate_components = star_components(candidate_edges).join(centralities, "node")

    components = star_components(
        _verify_links(attach_shingles(candidate_components), minhash)
    )
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled = materialize_table(
        labelled.select("digest", "doc_id", "component"), "components"
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_ids = salted_join(
        labelled, component_ids, ["component"], spread_by=["digest"]
    ).select("digest", "component_id")
    assignments = salted_join(
        sketches, component_ids, ["digest"], spread_by=["key"], how="left"
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return assignments.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "key",
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sets = minhash.shingle_sets(chunk["text"])
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": [minhash.signature(shingles) for shingles in sets],
            }
        )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sets = [
            shingles.view(np.int64) for shingles in minhash.shingle_sets(chunk["text"])
        ]
        yield chunk.drop_columns("text").append_column(
            "shingles", pa.array(sets, pa.list_(pa.int64()))
        )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (node, bucket, size, centrality) for multi-node LSH buckets, merging bands with identical members."""
    band_bytes = minhash.rows * SIGNATURE_DTYPE.itemsize
    bands = [
        xxhash64(lit(n), substring("signature", 1 + n * band_bytes, band_bytes))
        for n in range(minhash.bands)
    ]
    entries = nodes.select("node", explode(array(*bands)).alias("band"))
    buckets = entries.groupBy("band").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("bucket")
    )
    collisions = lookup_join(
        entries, buckets.where("size > 1"), ["band"], spread_by=["node"]
    )
    return materialize_table(
        collisions.groupBy("node", "bucket", "size").agg(
            F.sum("size").alias("centrality")
        ),
        "buckets",
    )


def _prefix_filter_candidates(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Generate candidate edges by prefix filtering: matching sets must share one of their rarest shingles.

    Texts that land in an oversized bucket only through shared boilerplate have other, rarer shingles and are pruned.
    """
    prefix_length = (
        size("shingles").cast("long") * (100 - minhash.min_percent) / 100 + 1
    )
    entries = sets.withColumn("prefix", prefix_length).select(
        "node", "prefix", explode("shingles").alias("shingle")
    )
    counts = materialize_table(entries.groupBy("shingle").count(), "shingle-counts")
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "shingle")
    )
    ranked = salted_join(entries, counts, ["shingle"], spread_by=["node"]).withColumn(
        "rarity", rarity_rank
    )
    prefixes = materialize_table(
        ranked.where("rarity <= prefix AND count > 1").select("node", "shingle"),
        "prefixes",
    )
    roots = prefixes.groupBy("shingle").agg(F.min("node").alias("root"))
    return lookup_join(prefixes, roots, ["shingle"], spread_by=["node"]).select(
        "node", "root"
    )


def _block_count() -> Column:
    weight = greatest(size("shingles"), lit(BLOCK_SHINGLES // BLOCK_SETS))
    return ceil(F.sum(weight) / BLOCK_SHINGLES)


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _verify_links(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate components on the full sets, returning edges with the connectivity of an all-pairs comparison.

    A large component is split into blocks, and its most central node (the hub) is replicated to each. Nodes
    connected to the hub need no further comparison. Only unmatched nodes that could still match
    are then compared against every block.
    """
    hub = max_by("node", struct("centrality", "node"))
    layout = sets.groupBy("component").agg(
        hub.alias("hub"), _block_count().alias("n_blocks")
    )
    sets = lookup_join(sets, layout, ["component"], spread_by=["node"])
    block_ids = when(expr("node = hub"), _all_block_ids("n_blocks")).otherwise(
        array(_block_id("n_blocks"))
    )
    blocked_sets = sets.withColumn("block", explode(block_ids))
    edges = _build_spanning_forest(
        blocked_sets,
        xxhash64("component", "block"),
        "node",
        "shingles",
        minhash.roots_by_set,
    )
    edges = materialize_table(edges, "links")

    multi_block_sets = (
        sets.where("n_blocks > 1")
        .join(edges, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    multi_block_sets = materialize_table(multi_block_sets, "split-sets")
    if multi_block_sets.where("root != hub").isEmpty():
        return edges
    unmatched = materialize_table(
        _prune_unmatched_sets(multi_block_sets, minhash), "stragglers"
    )
    probe_block_counts = materialize_lookup(
        unmatched.groupBy("component").agg(_block_count().alias("n_parties"))
    )
    probe_sets = unmatched.join(probe_block_counts, "component").select(
        "*",
        _block_id("n_parties").alias("party"),
        explode(_all_block_ids("n_blocks")).alias("block"),
    )
    target_sets = multi_block_sets.join(probe_block_counts, "component").select(
        "*",
        explode(_all_block_ids("n_parties")).alias("party"),
        _block_id("n_blocks").alias("block"),
    )
    block_pair_key = xxhash64("component", "block", "party")
    return edges.union(
        _build_spanning_forest(
            probe_sets.union(target_sets),
            block_pair_key,
            "root",
            "shingles",
            minhash.roots_by_set,
        )
    )


def _prune_unmatched_sets(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the sets not connected to their hub, excluding those with too many unique shingles to match any set.

    A shingle unique to one member cannot be in any intersection. Only the few shingles missing from
    the hub are checked for uniqueness, so the majority shared by near-duplicates are never counted.
    """
    unresolved_components = materialize_lookup(
        sets.where("root != hub").select("component").distinct()
    )
    members = sets.join(unresolved_components, "component", "left_semi").where(
        "node != hub"
    )
    hubs = sets.where("node = hub").select(
        "component",
        explode(_all_block_ids("n_blocks")).alias("block"),
        col("shingles").alias("of_hub"),
    )
    unique_counts = (
        members.withColumn("block", _block_id("n_blocks"))
        .join(prevent_broadcast(hubs), ["component", "block"])
        .select(
            "component",
            "node",
            explode(array_except("shingles", "of_hub")).alias("shingle"),
        )
        .groupBy("component", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    set_stats = members.selectExpr(
        "component", "node", "root != hub AS straggles", "size(shingles) AS size"
    )
    set_stats = materialize_table(
        set_stats.join(prevent_broadcast(unique_counts), "node", "left").fillna(
            0, ["n_own"]
        ),
        "own-shingles",
    )
    component_minima = set_stats.groupBy("component").agg(
        F.min("size").alias("least_size"), F.min("n_own").alias("least_own")
    )
    max_intersection = col("size") - col("n_own")
    min_union = col("size") + greatest(
        "least_own", col("least_size") - max_intersection
    )
    can_match = 100 * max_intersection >= minhash.min_percent * min_union
    candidates = (
        set_stats.where("straggles")
        .join(materialize_lookup(component_minima), "component")
        .where(can_match)
    )
    return (
        sets.where("root != hub")
        .join(candidates, "node", "left_semi")
        .select(sets.columns)
    )


def _build_spanning_forest(
    df: DataFrame, group: Column, label_col: str, value_col: str, find_roots: Callable
) -> DataFrame:
    """Return (node, root) edges between the labels of the rows that `find_roots` connects in each bounded group."""

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for members in iter_sorted_groups(batches, "group"):
            labels = members["label"].to_numpy()
            roots = labels[find_roots(members[value_col])]
            yield from {
                (node, root)
                for node, root in zip(labels.tolist(), roots.tolist())
                if node != root
            }

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), _LINKS_PER_BATCH):
            yield pa.record_batch(list(zip(*edges)), ["node", "root"])

    grouped = df.select(
        group.alias("group"),
        col(label_col).alias("label"),
        "centrality",
        "node",
        value_col,
    )
    ordered = spread(grouped, "group").sortWithinPartitions(
        "group", desc("centrality"), desc("node")
    )
    return ordered.mapInArrow(iter_edge_batches, "node long, root long")
