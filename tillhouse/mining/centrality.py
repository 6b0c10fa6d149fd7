"""PageRank on the product co-purchase graph, with edges weighted by the number of shared orders.

Products in small orders are connected by direct edges. A larger order is not expanded into pairs
but becomes an intermediate (relay) node, which sums its products' contributions and sends the total
to each. That total includes the product's own contribution, which a negative self-loop cancels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.mining.baskets import build_order_baskets
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_ROW = 2000


def _index_products(members: DataFrame) -> DataFrame:
    """Assign each ``item`` a numeric ``node`` id and compute its total edge ``weight``."""
    weights = members.groupBy("item").agg(F.expr("sum(size - 1) AS weight"))
    return materialize(weights.withColumn("node", F.monotonically_increasing_id()))


def _packed(edges: DataFrame) -> DataFrame:
    """Group edges into bounded-length adjacency lists, so that each iteration joins fewer rows.

    ``shares`` is the edge weight for a ``target``. ``fanout`` is an upper bound on out-degree.
    """
    chunk = F.expr(f"pmod(xxhash64(target), ceil(fanout / {_EDGES_PER_ROW}))")
    adjacency = (
        edges.select("node", chunk.alias("chunk"), "target", "shares")
        .repartition("node", "chunk")
        .groupBy("node", "chunk")
        .agg(F.expr("sort_array(collect_list(struct(shares, target))) AS out"))
    )
    return materialize(
        adjacency.select("node", "out.target", "out.shares"), compression="zstd"
    )


def _build_graph(
    baskets: Baskets, products: DataFrame, relay_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the adjacency lists of product nodes and of relay nodes. Relays have negative ids."""
    pairs = baskets.pairs(relay_size - 1).groupBy("item", "other").count()
    direct_edges = pairs.selectExpr(
        "stack(2, item, other, other, item) AS (node, target)", "count"
    )

    large_order_items = baskets.members.where(F.col("size") >= relay_size)
    large_orders = large_order_items.select("basket").distinct()
    relays = materialize(
        large_orders.withColumn("relay", -1 - F.monotonically_increasing_id())
    )
    relay_items = materialize(
        large_order_items.join(relays, "basket").drop("basket"), compression="zstd"
    )
    self_loops = (
        relay_items.groupBy("item").count().selectExpr("item", "item", "-count")
    )
    edges = direct_edges.union(relay_items.selectExpr("item", "relay", "1L")).union(
        self_loops
    )

    hubs = materialize(products.where(F.col("weight") > _EDGES_PER_ROW).drop("item"))
    product_edges = edges.join(hubs, "node", "left").selectExpr(
        "node", "target", "count AS shares", "coalesce(weight, 1) AS fanout"
    )
    relay_edges = relay_items.selectExpr(
        "relay AS node", "item AS target", "1L AS shares", "size AS fanout"
    )
    return _packed(product_edges), _packed(relay_edges)


def copurchase_rank(
    star: Star, iterations: int = 20, damping: float = 0.85, relay_size: int = 8
) -> DataFrame:
    """Return each co-purchased product's neighbour count and PageRank score. Scores sum to 1.

    Orders with at least ``relay_size`` products become relay nodes; this does not affect the result.
    """
    baskets = build_order_baskets(star)
    products = _index_products(baskets.members.where("size > 1"))
    baskets = baskets.renamed(products.selectExpr("item", "node AS name"))
    product_edges, relay_edges = _build_graph(baskets, products, relay_size)
    # Self-loops carry the contributions from direct edges through the relay hop unchanged.
    second_hop = relay_edges.union(
        products.selectExpr("node", "array(node)", "array(1L)")
    )

    def propagate(scores: DataFrame, edges: DataFrame) -> DataFrame:
        scored_edges = lookup(edges, scores, "node", "inner")
        contribs = scored_edges.selectExpr(
            "score", "inline(arrays_zip(target, shares))"
        )
        return contribs.groupBy(F.expr("target AS node")).agg(
            F.expr("sum(score * shares) AS score")
        )

    uniform_score = 1 / max(products.count(), 1)
    damped_score = F.col("score") * damping + (1 - damping) * uniform_score
    scores = products.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        normalized = scores.join(products, "node").selectExpr(
            "node", "score / weight AS score"
        )
        scores = propagate(propagate(normalized, product_edges), second_hop).withColumn(
            "score", damped_score
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    neighbour_counts = baskets.neighbour_counts().withColumnRenamed("item", "node")
    ranked = products.join(scores, "node").join(neighbour_counts, "node")
    return ranked.selectExpr(
        "item AS product_id", "neighbours AS linked_products", "score"
    )
