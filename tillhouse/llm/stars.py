"""Cluster similar documents from hash buckets without enumerating all pairs in a bucket.

Each bucket becomes a star graph, with edges from its smallest document id (the centre) to the other
members. A task verifies these candidate edges against the full texts. A member that fails becomes
the centre of a new star within the task, so matches between two members are still found.

A star too large for one task is split into blocks, with the centre replicated to each. Only members
still outside the centre's group after that pass are compared across blocks. Each pair is compared
in only one of those blocks, and only in the first star that contains both documents.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, grid
from tillhouse.llm.corpus import store, store_result, get_shuffle_partition_count
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, split_by_bloom_filter

SKETCH_SCHEMA = "doc_id long, size long, digest binary, buckets array<long>"
# The factory takes a block's texts and returns a matcher that compares one with others, by index.
# The matcher also receives the others' group labels, and only needs to find one match per group.
PairMatcher = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.Array], PairMatcher]
# Takes star members and their texts, and prunes the candidates without dropping a true match.
CandidateFilter = Callable[[DataFrame, DataFrame], DataFrame]

_ROLE_COLUMNS = ("asks", "in_row", "in_column")
_MAX_BLOCK_MEMBERS = 250
_DOMINANT_SHARE = 1 / 16
# Cross-block comparison replicates each text to several blocks, so it uses fewer, larger blocks.
_CROSS_BLOCK_GROWTH = 4
# Up to this many blocks, cross-block comparison is cheaper than the candidate filter's shuffles.
_MAX_UNFILTERED_BLOCKS = 16


def build_sketch_batch(
    doc_ids: pa.Array,
    sizes: Sequence[int],
    digests: Sequence[bytes | None],
    bands: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``SKETCH_SCHEMA`` batch, hashing each band ``bands[document, band]`` to a bucket."""
    buckets = arrays.mix64(np.arange(bands.shape[1]))
    for values in np.moveaxis(bands, 2, 0):
        buckets = arrays.mix64(buckets + values)
    offsets = np.arange(len(bands) + 1) * bands.shape[1]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            ),
        }
    )


def find_duplicate_groups(
    texts: DataFrame,
    sketches: DataFrame,
    matcher_factory: MatcherFactory,
    block_size: int,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``size`` and ``group_id``, the smallest id in its component.

    Args:
        texts: DataFrame with ``doc_id`` and ``text`` columns.
        sketches: ``SKETCH_SCHEMA`` rows. Documents with the same digest are grouped without
            verification, and only the first is compared with others. A null digest never matches.
        matcher_factory: builds the matcher that verifies documents sharing a bucket.
        block_size: the total ``size`` of the documents that a task compares at once.
        candidate_filter: prunes the largest stars before cross-block comparison.
    """
    canonical_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    canonical_docs = lookup(sketches, canonical_ids, "digest", "inner").where(
        "doc_id = original"
    )
    weight = (F.col("size") / block_size + 1 / _MAX_BLOCK_MEMBERS).alias("weight")
    weighted_docs = canonical_docs.select("doc_id", weight, "buckets")
    members = store_result(
        texts.sparkSession, lambda: _build_candidate_stars(store(weighted_docs))
    )
    doc_centres = store(
        members.groupBy("doc_id").agg(F.collect_list("centre").alias("centres"))
    )
    texts = store(_join_with_prefilter(texts, doc_centres, "doc_id"))

    edges = _verify_candidates(_assign_star_blocks(members), texts, matcher_factory)
    roots = connected_components(edges)
    unresolved = store(_find_unresolved_members(members, roots))
    is_oversized = F.col("blocks") > _MAX_UNFILTERED_BLOCKS
    if candidate_filter and not unresolved.where(is_oversized).isEmpty():
        pruned = candidate_filter(unresolved.where(is_oversized), texts).select(
            *unresolved.columns
        )
        unresolved = store(unresolved.where(~is_oversized).union(pruned))
    if not unresolved.isEmpty():
        texts, _ = split_by_bloom_filter(texts, unresolved.select("doc_id"))
        roots = connected_components(
            roots.union(
                _verify_candidates(
                    _assign_cross_blocks(unresolved), texts, matcher_factory
                )
            )
        )

    documents = lookup(sketches.drop("buckets"), canonical_ids, "digest")
    return documents.join(roots, F.col("original") == F.col("node"), "left").select(
        "doc_id", "size", F.coalesce("root", "original", "doc_id").alias("group_id")
    )


def _join_with_prefilter(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join after a Bloom filter, to avoid shuffling the many rows that have no match."""
    candidates, _ = split_by_bloom_filter(large_df, small_df.select(join_key))
    return candidates.join(small_df, join_key)


def _build_candidate_stars(canonical_docs: DataFrame) -> DataFrame:
    """Return each star's members, including its ``centre``, and the number of ``blocks`` needed."""
    doc_buckets = canonical_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("n")
    )
    shared_buckets = store(buckets.where("n > 1").drop("n"))
    edges = (
        _join_with_prefilter(doc_buckets, shared_buckets, "bucket")
        .select("centre", "doc_id")
        .distinct()
    )
    members = store(edges.join(canonical_docs.drop("buckets"), "doc_id"))
    block_counts = members.groupBy("centre").agg(
        _count_blocks(F.col("weight")).alias("blocks")
    )
    return lookup(members, block_counts, "centre", "inner")


def _count_blocks(weight: Column) -> Column:
    """Count the blocks needed. Decimal sums are order-independent, so retries are deterministic."""
    return F.ceil(F.sum(F.least(weight, F.lit(1)).cast("decimal(7, 6)"))).cast("long")


def _assign_star_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its star, and replicate the centre to every block."""
    is_centre = F.col("doc_id") == F.col("centre")
    salted_block = F.array(grid.assign_salt("blocks", "doc_id"))
    blocks = F.when(is_centre, grid.all_salts("blocks")).otherwise(salted_block)
    assignments = members.select("centre", F.explode(blocks).alias("block"), "doc_id")
    return assignments.selectExpr(
        "*", "doc_id AS group_id", *(f"true AS {role}" for role in _ROLE_COLUMNS)
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-centre members of multi-block stars that still span several groups.

    ``asks`` flags members outside the centre's group. Every missing edge has a flagged endpoint.
    """
    split_members = members.where("blocks > 1").join(
        roots, F.col("doc_id") == F.col("node"), "left"
    )
    grouped = split_members.withColumn("group_id", F.coalesce("root", "doc_id")).drop(
        "node", "root"
    )
    star_status = grouped.groupBy("centre").agg(
        F.min_by("group_id", "doc_id").alias("main"),
        F.expr("min(group_id) < max(group_id) AS open"),
    )
    unresolved = lookup(
        grouped.where("doc_id <> centre"), star_status.where("open"), "centre", "inner"
    )
    return unresolved.withColumn("asks", F.expr("group_id <> main"))


def _assign_cross_blocks(members: DataFrame) -> DataFrame:
    """Assign grid blocks so that each member flagged ``asks`` shares one with every other member."""
    weight = F.col("weight") / _CROSS_BLOCK_GROWTH
    grid_sizes = members.groupBy("centre").agg(
        _count_blocks(weight).alias("columns"),
        _count_blocks(weight * F.col("asks").cast("int")).alias("rows"),
    )
    grid_members = lookup(members, grid_sizes.where("rows > 0"), "centre", "inner")
    column_blocks = grid.column_blocks("doc_id")
    row_blocks = grid.row_blocks("doc_id")
    blocks = F.when(F.col("asks"), F.array_union(column_blocks, row_blocks)).otherwise(
        column_blocks
    )
    in_row = F.col("asks") & (
        grid.assign_salt("rows", "doc_id") == F.expr("block DIV columns")
    )
    in_column = grid.assign_salt("columns", "doc_id") == F.expr("block % columns")
    assignments = grid_members.withColumn("block", F.explode(blocks))
    assignments = assignments.withColumns({"in_row": in_row, "in_column": in_column})
    return assignments.select("centre", "block", "doc_id", "group_id", *_ROLE_COLUMNS)


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return ``node, root`` edges that connect the matching documents within each block."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in arrays.iter_complete_groups(batches, "centre", "block"):
            node, root = np.concatenate(
                [_cluster_block(block, matcher_factory) for block in blocks], axis=1
            )
            yield pa.record_batch({"node": node, "root": root})

    # Near-duplicates compress so well that size-based coalescing would leave a single partition.
    num_partitions = get_shuffle_partition_count(texts.sparkSession)
    partitioned = assignments.join(texts, "doc_id").repartition(
        num_partitions, "centre", "block"
    )
    ordered = partitioned.sortWithinPartitions("centre", "block", "doc_id")
    return store(ordered.mapInArrow(verify_partition, "node long, root long"))


def _cluster_block(
    block: pa.RecordBatch, matcher_factory: MatcherFactory
) -> np.ndarray:
    """Merge a block's groups one centre at a time, until all pending members are in one group.

    A centre that matches a dominant group merges with it and defers its other comparisons, since
    most other members are likely to match that group too.
    """
    group_ids, initial_labels = np.unique(
        block["group_id"].to_numpy(), return_inverse=True
    )
    matcher = matcher_factory(block["text"])
    get_candidates = _make_candidate_lookup(block)
    labels = initial_labels.copy()
    pending = np.arange(len(block))

    def merge_matches(centre: int, candidates: np.ndarray) -> bool:
        is_matched = np.zeros(len(group_ids), bool)
        is_matched[
            labels[candidates[matcher(centre, candidates, labels[candidates])]]
        ] = True
        labels[is_matched[labels]] = labels[centre]
        return is_matched.any()

    while (labels[pending] != labels[pending[0]]).any():
        group_sizes = np.bincount(labels)
        centre = pending[group_sizes[labels[pending]].argmin()]
        candidates = pending[
            (labels[pending] != labels[centre]) & get_candidates(centre)[pending]
        ]
        if group_sizes.max() > max(1, _DOMINANT_SHARE * len(block)):
            is_dominant = labels[candidates] == group_sizes.argmax()
            if is_dominant.any() and merge_matches(centre, candidates[is_dominant]):
                continue
            candidates = candidates[~is_dominant]
        if len(candidates):
            merge_matches(centre, candidates)
        pending = pending[pending != centre]
    is_changed = labels != initial_labels
    return np.stack(
        [group_ids[initial_labels[is_changed]], group_ids[labels[is_changed]]]
    )


def _make_candidate_lookup(block: pa.RecordBatch) -> Callable[[int], np.ndarray]:
    """Build a function that returns a mask of a member's candidates in a block sorted by id.

    Pairs that are compared in another block or an earlier star are excluded.
    """
    is_probe, in_row, in_column = (
        block[role].to_numpy(zero_copy_only=False) for role in _ROLE_COLUMNS
    )
    centres = block["centres"].flatten().to_numpy()
    is_earlier = centres < block["centre"][0].as_py()
    positions = np.arange(len(block))
    member_indices = np.repeat(positions, block["centres"].value_lengths().to_numpy())[
        is_earlier
    ]
    offsets = member_indices.searchsorted(np.arange(len(block) + 1))
    earlier_centres, centre_indices = np.unique(
        centres[is_earlier], return_inverse=True
    )

    def get_candidates(member: int) -> np.ndarray:
        is_candidate = np.zeros(len(block), bool)
        is_shared = np.zeros(len(earlier_centres), bool)
        if in_row[member]:
            is_candidate |= in_column & (~is_probe | (positions > member))
        if in_column[member]:
            is_candidate |= (
                in_row & (positions < member) if is_probe[member] else in_row
            )
        is_shared[centre_indices[offsets[member] : offsets[member + 1]]] = True
        is_candidate[member_indices[is_shared.take(centre_indices)]] = False
        return is_candidate

    return get_candidates
