"""Sample a corpus to target weights with hierarchical token budgets, using only the DataFrame API.

The hierarchy has one level per grouping column, such as domain, language and source. Each node
splits its budget among its children by weight. A child's shortfall is redistributed to its siblings
first, and only a shortfall of the whole parent goes to the parent's siblings. Each leaf then
samples its documents in epochs, each with its own seeded order, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import store
from tillhouse.operators.running import with_running_columns


@dataclass(frozen=True)
class Level:
    """One level of the budget hierarchy.

    Attributes:
        column: grouping column that assigns a document to a node. Null forms its own group.
        weights: node weights relative to siblings, keyed by node name or, for a single branch, by
            the tuple of names from the root, which takes precedence. 0 excludes the node.
        default: weight of nodes not listed in ``weights``.
    """

    column: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("A weight cannot be negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of this level's node at ``path``, an array of names from the root."""
        name = F.element_at(path, -1)
        weight = F.lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            matches_key = (
                path == F.lit(list(key)) if isinstance(key, tuple) else name == key
            )
            weight = F.when(matches_key, float(self.weights[key])).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training data mixture.

    Attributes:
        levels: hierarchy levels, ordered from root to leaf.
        tokens: target size in tokens, or None to derive it from ``fraction``.
        fraction: target size as a multiple of the total tokens in leaves with positive weight.
        max_epochs: maximum number of times a document can be sampled.
        seed: random seed for the document order in each epoch.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    fraction: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def path(self) -> Column:
        """Return a document's leaf path as an array of names from the root."""
        columns = (level.column for level in self.levels)
        return F.array(
            *((F.col(c) if isinstance(c, str) else c).cast("string") for c in columns)
        )


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace. Used as the default token count."""
    return F.regexp_count(text_col, F.lit(r"\S+"))


def compute_leaf_budgets(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's token ``budget`` from its ``path`` and available tokens (``supply``).

    Budgets are integers that sum to the target size, capped at the total that ``max_epochs``
    allows. Leaves with no tokens or with a weight of 0 anywhere on their path are omitted.
    """
    leaves = leaf_totals.where("supply > 0")
    for depth, level in enumerate(mixture.levels, 1):
        leaves = leaves.where(level.weight(F.slice("path", 1, depth)) > 0)

    def aggregate_level(depth: int) -> DataFrame:
        return leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("supply").alias("supply"),
            (F.sum("supply") * mixture.max_epochs).alias("capacity"),
        )

    target_size = F.coalesce(
        F.lit(mixture.tokens), F.round(F.col("supply") * mixture.fraction)
    )
    budgets = aggregate_level(0).withColumn(
        "budget", F.least(target_size.cast("long"), "capacity")
    )
    for depth, level in enumerate(mixture.levels, 1):
        parents = budgets.select(
            F.col("path").alias("parent"), F.col("budget").alias("shared")
        )
        children = aggregate_level(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(F.col("path")),
            }
        )
        budgets = _allocate_sibling_budgets(children.join(parents, "parent"))
    return budgets.select("path", "supply", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, up to capacity."""
    siblings = Window.partitionBy("parent")
    asc_window = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    prior_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    desc_window = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    rates = nodes.withColumn(
        "rate", (F.col("shared") - prior_capacity) / F.sum("weight").over(desc_window)
    )
    exact_budget = F.least(F.max("rate").over(siblings) * F.col("weight"), "capacity")
    floored = rates.withColumn("exact", exact_budget).withColumn(
        "whole", F.floor("exact")
    )

    by_remainder = siblings.orderBy(
        F.expr("whole = capacity"), F.expr("whole - exact"), "path"
    )
    unallocated = F.col("shared") - F.sum("whole").over(siblings)
    extra_token = (F.row_number().over(by_remainder) <= unallocated).cast("long")
    return floored.withColumn("budget", F.col("whole") + extra_token)


def sample_mixture(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Sample full epochs from each leaf, plus the partial epoch that comes closest to its budget.

    Each leaf ends up within half a document of its budget. Only ids and counts are sorted: the
    partial epoch is reduced to one cutoff per leaf, which filters the texts without moving them.

    Documents with no tokens, such as null or empty texts, are never sampled. Rows in a leaf with
    the same ``doc_id`` (including null) are all counted and sampled together. Empty input gives
    empty output.

    Args:
        documents: DataFrame with ``doc_id`` and the columns used by the levels and ``tokens``.
        mixture: mixture configuration.
        tokens: expression for a document's token count. Defaults to ``word_count``.

    Returns:
        One row each time a document is sampled, with its input columns plus ``n_tokens``, ``epoch``
        (zero-based) and ``leaf_budget``. These three overwrite input columns of the same name.
    """
    annotated = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        mixture.path().alias("path"),
        (word_count() if tokens is None else tokens).cast("long").alias("n_tokens"),
    )
    token_counts = annotated.groupBy("path", "doc_id").agg(
        F.sum(F.greatest("n_tokens", F.lit(0))).alias("n_tokens")
    )
    doc_sizes = store(token_counts).where("n_tokens > 0")
    leaf_totals = store(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    )
    leaves = store(
        compute_leaf_budgets(leaf_totals, mixture).selectExpr(
            "path", "budget", "budget DIV supply AS epochs", "budget % supply AS rest"
        )
    )

    sort_key = F.struct(
        F.xxhash64(F.lit(mixture.seed), "epochs", "doc_id").alias("draw"), "doc_id"
    )
    last_epoch = (
        doc_sizes.join(leaves, "path").where("rest > 0").withColumn("place", sort_key)
    )
    cumulative = with_running_columns(
        last_epoch, ["path"], ["place"], totals={"read": F.col("n_tokens")}
    )
    prefix = cumulative.where("2 * read - n_tokens <= 2 * rest")
    cutoffs = prefix.groupBy("path").agg(F.max("place").alias("cutoff"))

    n_copies = F.col("epochs") + (sort_key <= F.col("cutoff")).eqNullSafe(True).cast(
        "long"
    )
    epochs = F.when(
        (n_copies > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_copies - 1)
    )
    with_budgets = annotated.join(store(leaves.join(cutoffs, "path", "left")), "path")
    added_cols = ("n_tokens", "epoch", "leaf_budget")
    sampled = with_budgets.select(
        F.col("document").dropFields(*added_cols).alias("document"),
        "n_tokens",
        F.explode(epochs).alias("epoch"),
        F.col("budget").alias("leaf_budget"),
    )
    return sampled.select("document.*", *added_cols)
