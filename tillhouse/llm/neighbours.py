"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its few nearest buckets.
Queries and vectors are grouped by bucket, and the candidates are reranked by exact inner product.
The probe count is tuned on a sample of the queries: it is the smallest count that reaches the
target recall against an exact search over all vectors.

Tables are searched a few per pass, to avoid writing one copy of the vectors per table to disk at
once. Each query carries its current top k into the next pass, where buckets only return candidates
that can match or beat them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, grid
from tillhouse.llm.corpus import deduplicate_by_key, store
from tillhouse.llm.cross_polytope import CrossPolytope
from tillhouse.operators.joins import union_all

_CANDIDATES_TYPE = "array<struct<distance: double, vec_id: long>>"
_CANDIDATES_SCHEMA = f"query_id long, found {_CANDIDATES_TYPE}"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the LSH index and the search.

    Attributes:
        k: number of neighbours to return per query.
        recall: target recall on the sampled queries.
        sampled_queries: maximum number of queries, sampled by hash, to compute ground truth for.
        tables: number of hash tables.
        tables_at_once: number of tables searched per pass, which is also the number of copies of
            the vectors in that pass's shuffle. Does not affect the result.
        pass_rows: a pass searches extra tables as long as it shuffles at most this many vectors,
            since smaller passes do not justify the job overhead. Does not affect the result.
        bucket_rows: target vectors per bucket. The bucket count scales with the data.
        block_rows: buckets with more vectors or queries than this are split across tasks.
        seed: random seed for the hash functions.
    """

    k: int = 20
    recall: float = 0.96
    sampled_queries: int = 200
    tables: int = 16
    tables_at_once: int = 2
    pass_rows: int = 200_000
    bucket_rows: int = 256
    block_rows: int = 1024
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and matches all other vectors if there are fewer than ``k``. Rows are dropped if
    their id is null or their vector is null, zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the greatest vector, and shorter vectors are zero-padded.

    Returns:
        ``query_id``, 1-based ``rank`` with ties broken by smaller id, ``vec_id``, and ``score``,
        the inner product in double precision. Empty if either input is empty.
    """
    vectors = _clean_vectors(vectors)
    queries = store(_clean_vectors(queries))
    index = _build_index(vectors, queries, config)
    hashed_vectors = store(
        _with_buckets(_drop_excess_duplicates(vectors, config.k), index, 1)
    )
    num_probes = _probes_for_recall(
        hashed_vectors.drop("buckets"), queries, index, config
    )

    results = []
    while True:
        hashed_queries = store(
            _with_buckets(queries.repartition("vec_id"), index, num_probes)
        )
        candidates = _search_buckets(hashed_vectors, hashed_queries, index, config)
        if num_probes >= 2**index.bits:
            return _explode_ranked_results(union_all([*results, candidates]))
        results.append(candidates.where(F.size("found") == config.k))
        queries = store(
            queries.join(results[-1], F.expr("vec_id = query_id"), "left_anti")
        )
        if queries.isEmpty():
            return _explode_ranked_results(union_all(results))
        num_probes *= 8


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a small in-memory query set with one brute-force scan."""
    query_ids = queries["vec_id"].to_numpy()
    matrix = _to_matrix(queries["embedding"], dimension)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_matrix = _to_matrix(batch["embedding"], dimension)
            yield _select_top_k(
                query_ids, matrix, batch["vec_id"].to_numpy(), batch_matrix, k
            )

    candidates = vectors.mapInArrow(scan_partition, _CANDIDATES_SCHEMA).select(
        "query_id", F.inline("found")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "vec_id")
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_rows = rows.where(is_finite & F.exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(valid_rows, "vec_id", "embedding")


def _build_index(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig
) -> CrossPolytope:
    """Build an index sized for the longest embedding and the number of distinct vectors."""
    max_size = F.coalesce(F.max(F.size("embedding")), F.lit(1))
    num_distinct, vector_dim = vectors.agg(
        F.approx_count_distinct(F.xxhash64("embedding")), max_size
    ).first()
    dimension = (
        1 << (max(vector_dim, queries.agg(max_size).first()[0]) - 1).bit_length()
    )
    bits = max(
        dimension.bit_length(), (num_distinct // config.bucket_rows).bit_length() - 1
    )
    return CrossPolytope(dimension, config.tables, bits, config.seed)


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as no others can reach the top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    with_digest = vectors.withColumn(
        "digest", F.unhex(F.md5(F.col("embedding").cast("string")))
    )
    return (
        with_digest.withColumn("place", row_number)
        .where(f"place <= {k + 1:d}")
        .drop("digest", "place")
    )


def _probes_for_recall(
    vectors: DataFrame, queries: DataFrame, index: CrossPolytope, config: SearchConfig
) -> int:
    sample = (
        queries.orderBy(F.xxhash64("vec_id")).limit(config.sampled_queries).toArrow()
    )
    if not len(sample):
        return 1
    # Small enough to broadcast: at most k exact neighbours per sampled query.
    ground_truth = F.broadcast(
        exact_neighbours(vectors, sample, index.dimension, config.k)
    )
    pairs = vectors.join(ground_truth, "vec_id").toArrow()
    if not len(pairs):
        return 2**index.bits
    neighbour_buckets = index.buckets(_to_matrix(pairs["embedding"], index.dimension))
    num_probes = 16
    while True:
        probes_per_pair = np.full(len(pairs), num_probes + 1)
        query_buckets = index.buckets(
            _to_matrix(sample["embedding"], index.dimension), num_probes
        )
        for query_id, buckets in zip(sample["vec_id"].to_pylist(), query_buckets):
            query_mask = pairs["query_id"].to_numpy() == query_id
            hits = (neighbour_buckets[query_mask] == buckets).any(axis=1)
            probes_per_pair[query_mask] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, num_probes + 1
            )
        required_probes = int(
            np.quantile(probes_per_pair, config.recall, method="higher")
        )
        if required_probes <= num_probes:
            return required_probes
        num_probes *= 4


def _with_buckets(
    vectors: DataFrame, index: CrossPolytope, num_probes: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _ROWS_PER_BATCH)
        batches = (
            _to_matrix(embeddings.slice(start, _ROWS_PER_BATCH), index.dimension)
            for start in starts
        )
        buckets = np.concatenate(
            [index.buckets(batch, num_probes) for batch in batches]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * buckets[0].size, buckets.ravel()
        )

    return vectors.withColumn("buckets", compute_buckets("embedding"))


def _search_buckets(
    vectors: DataFrame, queries: DataFrame, index: CrossPolytope, config: SearchConfig
) -> DataFrame:
    """Find each query's top candidates, splitting skewed buckets into query-by-vector blocks."""
    by_bucket = _explode_buckets(vectors, queries).groupBy("bucket")
    grids = by_bucket.agg(
        F.ceil(F.count_if(F.col("asks")) / config.block_rows).alias("rows"),
        F.ceil(F.count_if(~F.col("asks")) / config.block_rows).alias("columns"),
    )
    grids = store(grids.where("rows > 0 AND columns > 0"))
    blocks = F.when(F.col("asks"), grid.row_blocks("vec_id")).otherwise(
        grid.column_blocks("vec_id")
    )
    tables_per_pass = max(
        config.tables_at_once, config.pass_rows // max(vectors.count(), 1)
    )
    # A vector appears at most once per table in this pass, plus once from earlier passes.
    max_candidates = config.k * (min(tables_per_pass, config.tables) + 1)
    merged = F.slice(
        F.sort_array(F.flatten(F.collect_list("found"))), 1, max_candidates
    )
    top_k = F.slice(F.array_distinct(merged), 1, config.k).alias("found")

    candidates = queries.limit(0).selectExpr(
        "vec_id AS query_id", f"NULL::{_CANDIDATES_TYPE} AS found"
    )
    for first_table in range(0, config.tables, tables_per_pass):
        in_pass = F.shiftright("bucket", index.bits).between(
            first_table, first_table + tables_per_pass - 1
        )
        kth_score = -F.get("found", config.k - 1)["distance"]
        min_scores = candidates.select(
            F.col("query_id").alias("vec_id"), kth_score.alias("floor")
        )
        bucket_members = _explode_buckets(
            vectors, queries.join(min_scores, "vec_id", "left")
        ).where(in_pass)
        block_members = bucket_members.join(grids.where(in_pass), "bucket").select(
            "bucket",
            F.explode(blocks).alias("block"),
            "asks",
            "vec_id",
            "embedding",
            "floor",
        )
        new_candidates = _rerank_candidates(block_members, index.dimension, config.k)
        candidates = store(
            candidates.union(new_candidates).groupBy("query_id").agg(top_k)
        )
    return candidates


def _explode_buckets(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Explode vectors and queries to one row per ``bucket``, flagging query rows with ``asks``."""
    vector_rows = vectors.withColumn("asks", F.lit(False))
    query_rows = queries.withColumn("asks", F.lit(True))
    combined = vector_rows.unionByName(query_rows, allowMissingColumns=True)
    return combined.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _rerank_candidates(block_members: DataFrame, dimension: int, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates by exact score within each bucket and block."""

    def rerank_block(block: pa.RecordBatch) -> pa.RecordBatch:
        is_query = block["asks"].to_numpy(zero_copy_only=False)
        ids = block["vec_id"].to_numpy()
        matrix = _to_matrix(block["embedding"], dimension)
        min_scores = block["floor"].fill_null(-np.inf).to_numpy()[is_query, None]
        return _select_top_k(
            ids[is_query],
            matrix[is_query],
            ids[~is_query],
            matrix[~is_query],
            k,
            min_scores,
        )

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in arrays.iter_complete_groups(batches, "bucket", "block"):
            yield pa.concat_batches([rerank_block(block) for block in blocks])

    partitioned = block_members.repartition("bucket", "block").sortWithinPartitions(
        "bucket", "block"
    )
    return partitioned.mapInArrow(rerank_partition, _CANDIDATES_SCHEMA)


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    min_scores: np.ndarray | float = -np.inf,
) -> pa.RecordBatch:
    """Select each query's top ``k`` vectors, with the negated inner product as ``distance``.

    Vectors scoring below a query's minimum by more than the rounding tolerance are pruned. Queries
    with no remaining candidates are omitted.

    Floating-point rounding in a matrix product varies by position, so it is only used to prefilter.
    The remaining inner products are summed in a fixed order so that identical vectors tie exactly.
    """
    is_candidate = query_ids[:, None] != vector_ids
    approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
    tolerance = (
        1e-12
        * np.abs(queries).sum(axis=1, keepdims=True)
        * np.abs(vectors).max(initial=0)
    )
    is_candidate &= approx_scores >= min_scores - tolerance
    over_k = is_candidate.sum(axis=1) > k
    if over_k.any():
        is_candidate[over_k] &= (
            approx_scores[over_k]
            >= np.partition(approx_scores[over_k], -k, axis=1)[:, [-k]]
            - tolerance[over_k]
        )
    query_idx, vector_idx = np.nonzero(is_candidate)
    distances = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T, vectors.T):
        distances -= query_component[query_idx] * vector_component[vector_idx]

    counts = is_candidate.sum(axis=1)
    top_idx = np.lexsort((vector_ids[vector_idx], distances, query_idx))[
        arrays.expand_groups(counts)[1] < k
    ]
    candidates = pa.StructArray.from_arrays(
        [distances[top_idx], vector_ids[vector_idx[top_idx]]], ["distance", "vec_id"]
    )
    candidate_lists = pa.ListArray.from_arrays(
        arrays.offsets(np.minimum(counts, k)), candidates
    )
    return pa.record_batch({"query_id": query_ids, "found": candidate_lists}).filter(
        counts > 0
    )


def _explode_ranked_results(candidates: DataFrame) -> DataFrame:
    return candidates.select("query_id", F.posexplode("found")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.distance AS score"
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimension))
    has_value = np.arange(dimension) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix
