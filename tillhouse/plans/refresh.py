"""Full refresh of the star schema from raw tables, with support for resuming interrupted builds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.quality.validation import report_findings
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.journal import CommitLog
from tillhouse.warehouse.inspection import summarize_tables
from tillhouse.warehouse.star import STAR_TABLES, Star
from tillhouse.warehouse.storage import estimate_bucket_count, store_table


def store_star(
    star: Star, database: Database, buckets: int | None = None, resume: bool = False
) -> Star:
    """Write the three dimensions and the fact table, and return a star backed by them.

    The fact table and customer dimension use the same number of ``buckets``, estimated from the
    fact table's size by default.

    Runs are numbered sequentially. A fresh run starts a new build, and each table is labelled with
    its build and run IDs in the commit that makes it visible. With ``resume``, the run continues
    the latest build instead, reusing its completed tables and bucket count and writing the rest.

    Older table versions written by this process are expired, except for the one just replaced,
    which is retained for in-flight readers.
    """
    run_log = CommitLog(database.spark, database.location, "run")
    last_run_id = run_log.last() or 0
    run_id = last_run_id + 1
    if resume and last_run_id:
        build_info = run_log.details(last_run_id)
    else:
        build_info = {
            "build": run_id,
            "buckets": buckets or estimate_bucket_count(star.raw["raw_orders"]),
        }
    run_log.record(run_id, **build_info)

    def write_table(table: str) -> None:
        num_buckets = (
            build_info["buckets"] if table in ("fact_orders", "dim_customers") else None
        )
        store_table(
            star, table, database, num_buckets, build=build_info["build"], run=run_id
        )
        database.expire(table, keep=2)

    pending_tables = [
        t for t in STAR_TABLES if database.labels(t).get("build") != build_info["build"]
    ]
    run_concurrently(database.spark, write_table, pending_tables)
    return star.stored_in(database)


def refresh_warehouse(
    star: Star,
    database: Database | str,
    buckets: int | None = None,
    resume: bool = False,
) -> Star:
    """Write and validate the star schema, creating the database if it does not exist.

    Raw tables are not modified. Validation findings are logged and stored but never fail the job.
    """
    if isinstance(database, str):
        database = Database(star.orders.sparkSession, database)
    stored_star = store_star(star, database, buckets, resume)
    report_findings(stored_star, database)
    return stored_star


def get_build_status(database: Database) -> DataFrame:
    """Return the run that built each star table, its row count, and the fact table's revenue."""
    run_id_by_table = F.map_from_arrays(
        F.lit(list(STAR_TABLES)),
        F.lit([database.labels(table)["run"] for table in STAR_TABLES]),
    )
    return summarize_tables(database).select(
        "table_name",
        run_id_by_table[F.col("table_name")].alias("built_in_run"),
        "row_count",
        "total_revenue",
    )
