"""Near-duplicate clustering by an exact Jaccard join on word shingles, using parity sketches.

1. Generate the ``parity_sketch`` join keys of every document. Most documents share too few keys to
   have a match and are pruned.
2. Fetch and deduplicate the remaining texts, then apply prefix filtering: a text that must share n
   keys with a match drops its n - 1 most frequent keys and is bucketed by each of the rest.
3. Compare each bucket's members with its most central member, which merges a near-duplicate group
   of any size in linear time. Members of the same component need no further comparison.
4. In buckets that still span several components, compare compact sketches across components, in
   tiles of bounded size. Only the pairs that pass are materialized as rows.

Every match is verified on the actual shingles. Candidates are never capped, so no match is missed.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from chartfold.llm.parity_sketch import ShingleSimilarity, build_compact_sketch
from chartfold.llm.shared_keys import mark_shared_key_entries
from chartfold.llm.sieve import prefiltered_join
from chartfold.llm.tasks import (
    to_bytes_and_offsets,
    flat_map_batches,
    sizes_to_offsets,
    checkpoint_and_free_shuffles,
    unpack_row,
    utf8,
    pack_row,
    with_text_result,
)
from chartfold.operators.graph import connected_components
from chartfold.operators.keys import null_safe_join

_TILE_SIDE = 1024
# Another round of centre comparisons only pays off above this many unresolved pairs per member.
_PAIRS_PER_MEMBER = 64


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row.

    ``component_id`` is the smallest key in the row's connected component. Null or blank texts match
    nothing and use their own key. Each row is matched on its own text, even if its key is
    duplicated. A component ID is null only if all of its keys are null. Other columns are not read.
    """
    texts = docs.select(col(key).alias("doc_id"), utf8(text).alias("bytes"))
    shingle_counts = with_text_result(
        texts,
        "n_shingles",
        "BIGINT",
        lambda content: len(similarity.hashes(content)),
        "bytes",
    )
    shingle_counts = shingle_counts.select(
        "doc_id", "n_shingles", _digest(col("bytes"))
    )
    return null_safe_join(
        shingle_counts, _cluster_texts(texts, similarity), ["digest"], "left"
    ).select(
        "doc_id", "n_shingles", coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, with its columns unchanged.

    Rows without words match nothing and are always kept.
    """
    clusters = _cluster_texts(
        docs.select(col(key).alias("doc_id"), utf8(text).alias("bytes")), similarity
    )
    packed = docs.select(pack_row(docs), _digest(utf8(text)))
    canonical_texts = prefiltered_join(
        packed, clusters.filter("digest = first.digest"), "digest"
    )
    canonical_docs = canonical_texts.filter(
        col("row")[key].eqNullSafe(col("first.doc_id"))
    )
    unmatched_docs = prefiltered_join(packed, clusters, "digest", "left_anti")
    return unpack_row(unmatched_docs).unionByName(
        checkpoint_and_free_shuffles(
            unpack_row(canonical_docs.dropDuplicates(["digest"]))
        )
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256)).alias("digest")


def _cluster_texts(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Map each candidate text's ``digest`` to its cluster's canonical document (``first``)."""
    texts = _find_candidate_texts(docs, similarity)
    labelled = null_safe_join(texts, _find_components(texts, similarity), ["node"])
    canonical = F.min(struct(isnull("doc_id").alias("no_key"), "doc_id", "digest"))
    canonical_docs = labelled.groupBy("component").agg(canonical.alias("first"))
    return checkpoint_and_free_shuffles(
        null_safe_join(labelled, canonical_docs, ["component"]).select(
            "digest", "first"
        )
    )


def _build_join_key_entries(
    batch: pa.RecordBatch, similarity: ShingleSimilarity
) -> pa.RecordBatch:
    """Expand ``(owner, bytes)`` rows into one ``(owner, key, needed, parts)`` row per join key."""
    sketches = [
        (row_index, keys, min_shared, len(keys))
        for row_index, content in enumerate(batch["bytes"].to_pylist())
        for keys, min_shared in similarity.join_keys(similarity.hashes(content))
    ]
    row_indices, keys, min_shared, key_counts = zip(
        *sketches or [(0, np.empty(0, np.int64), 0, 0)]
    )
    return pa.record_batch(
        {
            "owner": batch["owner"].take(np.repeat(row_indices, key_counts)),
            "key": np.concatenate(keys),
            "needed": np.repeat(np.array(min_shared, np.int32), key_counts),
            "parts": np.repeat(np.array(key_counts, np.int32), key_counts),
        }
    )


def _find_candidate_texts(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``(node, digest, doc_id, bytes)`` for distinct texts sharing enough keys to match."""
    entries = mark_shared_key_entries(
        docs.withColumnRenamed("doc_id", "owner"),
        f"owner {docs.schema['doc_id'].dataType.simpleString()}, key BIGINT, needed INT",
        lambda batch: _build_join_key_entries(batch, similarity).drop_columns("parts"),
    )
    # Rows with the same ID are counted together, which can only add candidates.
    shared_counts = (
        entries.filter("shared").groupBy(col("owner").alias("doc_id"), "needed").count()
    )
    candidate_ids = checkpoint_and_free_shuffles(
        shared_counts.filter("count >= needed").select("doc_id")
    )

    candidates = prefiltered_join(docs, candidate_ids, "doc_id", "left_semi")
    has_words = col("bytes").cast("string").rlike(r"[^\x20\x09-\x0D]")
    distinct_texts = candidates.groupBy(_digest(col("bytes"))).agg(
        F.min("doc_id").alias("doc_id"), F.first("bytes").alias("bytes")
    )
    return checkpoint_and_free_shuffles(
        distinct_texts.filter(has_words).withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _assign_buckets(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``(key, node, centrality)`` such that matching texts share at least one bucket."""
    entries = flat_map_batches(
        texts.select(col("node").alias("owner"), "bytes"),
        "owner BIGINT, key BIGINT, needed INT, parts INT",
        lambda batch: [_build_join_key_entries(batch, similarity)],
    )
    shared_entries = null_safe_join(
        entries, entries.groupBy("key").count().filter("count > 1"), ["key"]
    )
    sketch_window = Window.partitionBy("owner", "parts")
    ranked = shared_entries.select(
        "*",
        row_number()
        .over(sketch_window.orderBy(desc("count"), "key"))
        .alias("commonness"),
        F.sum("count").over(sketch_window).alias("centrality"),
    )
    prefix_entries = ranked.filter("commonness >= needed")
    return checkpoint_and_free_shuffles(
        prefix_entries.selectExpr("key", "owner AS node", "centrality")
    )


def _find_components(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``(node, component)`` for every text."""
    labels = texts.select("node", col("node").alias("component"))
    members = _assign_buckets(texts, similarity).selectExpr(
        "*", "node AS component", "true AS outsider"
    )
    prev_pair_count = math.inf
    while True:
        centre = F.max(struct("outsider", "centrality", "node", "component")).alias(
            "centre"
        )
        with_centres = null_safe_join(
            members,
            checkpoint_and_free_shuffles(members.groupBy("key").agg(centre)),
            ["key"],
        )
        pairs = with_centres.filter("component != centre.component").selectExpr(
            "node",
            "component",
            "centre.node AS other",
            "centre.component AS other_component",
        )
        labels = _merge_linked_components(labels, pairs, texts, similarity)
        members = _find_unresolved_buckets(
            with_centres.filter("node != centre.node"), labels
        )
        member_count, pair_count = members.agg(count("*"), F.sum("outsiders")).first()
        if not member_count:
            return labels
        if not _PAIRS_PER_MEMBER * member_count < pair_count <= prev_pair_count / 2:
            return _merge_linked_components(
                labels, _close_pairs(members, texts, similarity), texts, similarity
            )
        prev_pair_count = pair_count


def _find_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members of a bucket's largest component are insiders; the rest are flagged as ``outsider``.
    """
    labelled = null_safe_join(
        members.select("key", "node", "centrality"), labels, ["node"]
    )
    buckets = (
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .filter("total > largest.count")
    )
    unresolved_members = null_safe_join(labelled, buckets, ["key"]).selectExpr(
        *labelled.columns,
        "component != largest.component AS outsider",
        "total - largest.count AS outsiders",
        "largest.count AS insiders",
    )
    return checkpoint_and_free_shuffles(unresolved_members)


def _close_pairs(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the cross-component candidate pairs that pass the compact sketch filter.

    A bucket's outsiders are hash-partitioned into blocks, and its insiders into later blocks. Each
    tile pairs an outsider block with itself or a later block, so two insiders are never compared.
    """

    def compute_sketch(content: bytes) -> tuple[int, bytes]:
        hashes = similarity.hashes(content)
        return len(hashes), build_compact_sketch(hashes)

    member_texts = texts.join(members.select("node").distinct(), "node")
    sketches = with_text_result(
        member_texts, "set", "size BIGINT, sketch BINARY", compute_sketch, "bytes"
    )
    outsider_blocks, insider_blocks = (
        ceil(col(side) / _TILE_SIDE) for side in ("outsiders", "insiders")
    )
    node_hash = xxhash64("node")
    block = col("block")
    other_block = col("opposite")
    block_id = when(col("outsider"), pmod(node_hash, outsider_blocks)).otherwise(
        outsider_blocks + pmod(node_hash, insider_blocks)
    )
    num_tiles = when(col("outsider"), outsider_blocks + insider_blocks).otherwise(
        outsider_blocks
    )
    tiles = (
        null_safe_join(members, sketches.select("node", "set.*"), ["node"])
        .withColumn("block", block_id)
        .withColumn("opposite", explode(sequence(lit(0), num_tiles - 1)))
        .groupBy(
            "key",
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )
        .agg(
            collect_list(struct("node", "component", "block", "size", "sketch")).alias(
                "tile"
            )
        )
    )
    schema = "node BIGINT, component BIGINT, other BIGINT, other_component BIGINT"
    return flat_map_batches(
        tiles, schema, lambda batch: _compare_tiles(batch, similarity)
    )


def _compare_tiles(
    tiles: pa.RecordBatch, similarity: ShingleSimilarity
) -> Iterator[pa.RecordBatch]:
    *numeric_cols, sketches = tiles["tile"].flatten().flatten()
    nodes, components, blocks, sizes = (column.to_numpy() for column in numeric_cols)
    sketches = to_bytes_and_offsets(sketches)[0].view(np.uint64).reshape(len(nodes), -1)
    offsets = sizes_to_offsets(tiles["tile"].value_lengths())
    low_blocks = tiles["low"].to_numpy()
    high_blocks = tiles["high"].to_numpy()

    for start, stop, low, high in zip(offsets, offsets[1:], low_blocks, high_blocks):
        left_indices, right_indices = (
            start + np.flatnonzero(blocks[start:stop] == n) for n in (low, high)
        )
        pair_chunks = []
        right_sizes = sizes[right_indices]
        right_sketches = sketches[right_indices]
        for left in left_indices:
            is_candidate = similarity.may_link(
                sizes[left], sketches[left], right_sizes, right_sketches
            )
            candidates = right_indices[is_candidate]
            candidates = candidates[
                (components[candidates] != components[left])
                & ((low < high) | (candidates > left))
            ]
            if len(candidates):
                pair_chunks.append(
                    np.stack([np.full(len(candidates), left), candidates])
                )
        if pair_chunks:
            pairs = np.concatenate(pair_chunks, axis=1)
            first, second = np.take_along_axis(
                pairs, np.argsort(nodes[pairs], axis=0), axis=0
            )
            yield pa.record_batch(
                [nodes[first], components[first], nodes[second], components[second]],
                ["node", "component", "other", "other_component"],
            )


def _merge_linked_components(
    labels: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Verify ``(node, component, other, other_component)`` pairs and merge matching components."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # Rows arrive ordered by the second text, so a small cache can reuse its shingles.
        get_shingles = lru_cache(4)(similarity.shingles)
        text_pairs = zip(batch["bytes"].to_pylist(), batch["other_bytes"].to_pylist())
        is_match = [
            similarity.links(get_shingles(left), get_shingles(right))
            for left, right in text_pairs
        ]
        yield batch.select(["a", "b"]).filter(is_match)

    node_texts = texts.select("node", "bytes")
    pairs_with_text = null_safe_join(pairs.distinct(), node_texts, ["node"])
    pairs_with_text = null_safe_join(
        pairs_with_text, node_texts.toDF("other", "other_bytes"), ["other"]
    )
    candidate_edges = pairs_with_text.selectExpr(
        "component AS a", "other_component AS b", "bytes", "other_bytes"
    )
    merged = connected_components(
        flat_map_batches(candidate_edges, "a BIGINT, b BIGINT", verify_pairs)
    )
    relabelled = null_safe_join(
        labels, merged.toDF("component", "merged"), ["component"], "left"
    )
    return checkpoint_and_free_shuffles(
        relabelled.select("node", coalesce("merged", "component").alias("component"))
    )
