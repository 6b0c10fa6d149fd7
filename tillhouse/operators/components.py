"""Compute connected components in a number of iterations logarithmic in the graph size.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each step is a min aggregation and a join, so no task needs to
hold an entire component or all of one node's neighbours.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame, chunk_rows: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` must have two non-null columns of the same type. ``chunk_rows`` limits the number of
    edges that a task holds in memory at once.
    """
    links = materialize(edges.toDF("node", "root"))
    while True:
        links = materialize(
            _compress_paths(links.hint("rebalance", "root"), chunk_rows).distinct()
        )
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its parent's smallest parent, if there is one."""
    min_parents = links.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup(links.withColumnRenamed("root", "via"), min_parents, "via")
    return joined.selectExpr("node", "coalesce(lowest, via) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = links.groupBy("node").agg(F.min("root").alias("lowest"))
    return lookup(links, min_parents, "node", "inner").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node links to exactly one root and no root has an outgoing edge."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    is_unconverged = F.expr("sum(points) > 0 AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("id").agg(is_unconverged).where("unsettled").isEmpty()


def _compress_paths(links: DataFrame, chunk_rows: int) -> DataFrame:
    """Replace each chunk of edges with an equivalent star forest to reduce iterations."""

    def build_star_forest(chunk: pa.Table) -> pa.RecordBatch:
        nodes = (
            pa.chunked_array([*chunk["node"].chunks, *chunk["root"].chunks])
            .unique()
            .sort()
        )
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in chunk.columns)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            edge_roots = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, edge_roots[1], edge_roots[0])
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(parent[non_roots])}
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_rows:
                yield build_star_forest(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield build_star_forest(pa.Table.from_batches(chunk))

    # Sort so that chunk boundaries, and therefore the output, are deterministic on task retry.
    sorted_links = links.sortWithinPartitions("root", "node")
    return sorted_links.mapInArrow(compress_partition, links.schema.toNullable())
