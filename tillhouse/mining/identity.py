"""Identity resolution for person ids that share customer records after account merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, union_all
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.warehouse.star import Star


def identity_groups(star: Star) -> DataFrame:
    """Return each person id with the smallest id and the size of its connected component.

    Ids that share a customer record are linked to the smallest of them rather than pairwise, and
    only the few ids that have an edge are included in the graph.
    """
    customers = star.dim_customers.where(is_not_blank(CUSTOMER_UNIQUE_ID)).select(
        "customer_id", CUSTOMER_UNIQUE_ID
    )
    records = customers.where(is_not_blank("customer_id"))
    shared_records = (
        records.groupBy("customer_id")
        .agg(
            F.min(CUSTOMER_UNIQUE_ID).alias("first_id"),
            F.max(CUSTOMER_UNIQUE_ID).alias("last_id"),
        )
        .where("first_id <> last_id")
    )
    edges = lookup(records, shared_records, "customer_id", "inner").where(
        f"{CUSTOMER_UNIQUE_ID} <> first_id"
    )
    members = connected_components(edges.select(CUSTOMER_UNIQUE_ID, "first_id")).toDF(
        CUSTOMER_UNIQUE_ID, "master_id"
    )
    groups = members.groupBy("master_id").agg(F.expr("count(*) + 1 AS group_size"))
    # Each id defaults to a singleton; a component's smaller master id and larger size override it.
    assignments = union_all(
        [
            customers.selectExpr(
                CUSTOMER_UNIQUE_ID,
                f"{CUSTOMER_UNIQUE_ID} AS master_id",
                "1L AS group_size",
            ),
            groups.withColumn(CUSTOMER_UNIQUE_ID, F.col("master_id")),
            lookup(members, groups, "master_id", "inner"),
        ]
    )
    return assignments.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.min("master_id").alias("master_id"), F.max("group_size").alias("group_size")
    )
