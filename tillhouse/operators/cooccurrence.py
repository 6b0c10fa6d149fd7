"""Exact item co-occurrence counts that scale even when one basket contains most of the items."""

from copy import copy
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sets import set_digest
from tillhouse.operators import skew
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.scratch import materialize


class Baskets:
    """Item sets built from rows with non-null ``basket`` and ``item`` columns.

    Enumerating all pairs in a very large basket is infeasible. Baskets with more than ``bulk_size``
    items are bulk baskets, and an item's largest bulk basket is its anchor. Pair generation skips
    each item's anchor, whose contribution is added afterwards with one membership check per
    candidate pair. ``bulk_size`` only shifts work between the two steps and never affects results.

    Attributes:
        members: the distinct rows of ``basket`` and ``item``, with the basket's ``size``.
    """

    def __init__(self, rows: DataFrame, bulk_size: int = 64):
        self._bulk_size = bulk_size
        self._hold(_with_basket_sizes(rows.select("basket", "item")))

    def renamed(self, item_names: DataFrame) -> Self:
        """Return the baskets of two or more items, with each item replaced by its name.

        ``item_names`` must map every ``item`` in those baskets to a unique ``name``.
        """
        named_members = self.members.where("size > 1").join(item_names, "item")
        baskets = copy(self)
        baskets._hold(named_members.selectExpr("basket", "name AS item", "size"))
        return baskets

    def _hold(self, members: DataFrame) -> None:
        self.members = materialize(members, compression="zstd")
        self._bulk = self.members.where(F.col("size") > self._bulk_size)
        self._anchors = materialize(
            self._bulk.groupBy("item").agg(
                F.max(F.struct("size", "basket")).alias("anchor")
            )
        )

    def basket_count(self) -> DataFrame:
        """Return the number of baskets as a single-row DataFrame."""
        return self.members.agg(F.count_distinct("basket"))

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.members.groupBy("item").agg(F.count("*").alias("baskets"))

    def pairs(self, max_size: int) -> DataFrame:
        """Return pairs ``item`` < ``other``, once per shared basket of up to ``max_size`` items."""
        small_baskets = self.members.where(
            F.col("size").between(2, max_size)
        ).repartition("basket")
        item_lists = small_baskets.groupBy("basket").agg(
            F.collect_list("item").alias("items")
        )
        exploded = item_lists.selectExpr("items", "explode(items) AS item")
        return exploded.selectExpr("item", "explode(items) AS other").where(
            "item < other"
        )

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs ``item`` < ``other`` that co-occur in two or more ``baskets``.

        Of their two anchors, two items can share only the smaller; a shared larger one would be the
        anchor of both. A pair with two baskets therefore always has one outside the anchors, where
        it is generated as a candidate.
        """
        non_anchor = self._outside_anchors()
        others = non_anchor.selectExpr(
            "basket", "size", "item AS other", "anchor AS other_anchor"
        )
        membership_key = F.expr(
            """CASE WHEN anchor <= other_anchor THEN struct(anchor.basket, other AS item)
                    WHEN anchor > other_anchor THEN struct(other_anchor.basket, item) END"""
        )
        candidate_pairs = (
            self._pair_up(non_anchor, others)
            .where("item < other")
            .groupBy("item", "other", membership_key.alias("test"))
            .agg(F.count("*").alias("seen"))
            .where("seen >= 2 OR test IS NOT NULL")
        )
        memberships = self._bulk.selectExpr(
            "struct(basket, item) AS test", "1 AS in_anchor"
        )
        return (
            candidate_pairs.join(memberships, "test", "left")
            .selectExpr("item", "other", "seen + coalesce(in_anchor, 0) AS baskets")
            .where("baskets >= 2")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``neighbours``) of each ``item`` that has any.

        Items in exactly the same bulk baskets form an equivalence class (``kind``) and have the
        same neighbours there. Non-anchor bulk baskets therefore pair classes instead of items.
        """
        digests = self._bulk.groupBy("item").agg(set_digest("basket").alias("kind"))
        item_classes = materialize(digests.join(self._anchors, "item"))
        basket_classes = materialize(
            self._bulk.join(item_classes, "item")
            .groupBy("basket", "size", "kind", "anchor")
            .count()
        )
        other_classes = basket_classes.selectExpr(
            "basket", "size", "kind AS other_kind", "count AS neighbours"
        )
        non_anchor = basket_classes.where("basket <> anchor.basket").withColumnRenamed(
            "kind", "item"
        )
        non_anchor_pairs = materialize(
            self._pair_up(non_anchor, other_classes)
            .selectExpr("item AS kind", "anchor.basket", "other_kind", "neighbours")
            .distinct()
            .join(other_classes, ["basket", "other_kind"], "left_anti")
        )
        class_counts = non_anchor_pairs.groupBy("kind").agg(
            F.sum("neighbours").alias("neighbours")
        )
        bulk_counts = lookup(item_classes, class_counts, "kind").selectExpr(
            "item", "anchor.size - 1 + coalesce(neighbours, 0) AS neighbours"
        )

        small_only_counts = (
            self.pairs(self._bulk_size)
            .distinct()
            .join(item_classes.select("item", "kind", "anchor.basket"), "item", "left")
            .join(
                item_classes.selectExpr("item AS other", "kind AS other_kind"),
                "other",
                "left",
            )
            .join(other_classes, ["basket", "other_kind"], "left_anti")
            .join(non_anchor_pairs, ["kind", "other_kind"], "left_anti")
            .selectExpr("explode(array(item, other)) AS item", "1L AS neighbours")
        )
        counts = union_all([bulk_counts, small_only_counts])
        return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))

    def _outside_anchors(self) -> DataFrame:
        with_anchors = self.members.where("size > 1").join(
            self._anchors, "item", "left"
        )
        return with_anchors.where("basket IS DISTINCT FROM anchor.basket")

    def _pair_up(self, non_anchor: DataFrame, others: DataFrame) -> DataFrame:
        """Join on ``basket``, salting baskets with many non-anchor items to spread the work."""
        salt_counts = materialize(
            non_anchor.where(F.col("size") > self._bulk_size)
            .groupBy("basket")
            .agg(F.ceil(F.count("*") / self._bulk_size).alias("strips"))
        )

        def add_salt(members: DataFrame, salt_sql: str) -> DataFrame:
            predicate = f"size <= {self._bulk_size} OR strips IS NOT NULL"
            filtered = (
                members.join(salt_counts, "basket", "left")
                .where(predicate)
                .fillna(1, "strips")
            )
            return filtered.withColumn("strip", F.expr(salt_sql)).drop("size", "strips")

        salted_df = add_salt(non_anchor, "pmod(xxhash64(item), strips)")
        replicated_df = add_salt(others, "explode(sequence(0, strips - 1))")
        return salted_df.join(replicated_df, ["basket", "strip"])


def _with_basket_sizes(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add the basket ``size``, in one shuffle for baskets that fit a task."""
    hot_keys = skew.find_hot_keys(rows, "basket", skew.TASK_ROWS)
    unskewed_df = (
        rows if hot_keys is None else rows.join(hot_keys, "basket", "left_anti")
    )
    basket_size = F.count("*").over(Window.partitionBy("basket"))
    with_sizes = (
        unskewed_df.repartition("basket").distinct().withColumn("size", basket_size)
    )
    if hot_keys is None:
        return with_sizes
    skewed_df = rows.join(hot_keys, "basket", "left_semi").distinct()
    skewed_sizes = skewed_df.groupBy("basket").agg(F.count("*").alias("size"))
    return with_sizes.union(lookup(skewed_df, skewed_sizes, "basket", "inner"))
