"""Batch loading and maintenance of the store's persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators.keyed import find_new_rows, first_per_key
from storeline.plans.store import VERSION_ORDER, get_state_table
from storeline.session import run_concurrently
from storeline.sources.schemas import StoreTable
from storeline.sources.table import Table, publish_table

_CUSTOMER_COLUMNS = ("log_offset", "id", "email", "name", "region", "country")


def get_version_table(spark: SparkSession, output_dir: str, table: StoreTable) -> Table:
    """Return the append-only table that holds a source table's typed row versions."""
    schema = f"{table.version_schema}, bad_values int"
    return Table(
        spark, f"{output_dir}/{table.name}", schema=schema, sort_by="log_offset"
    )


def compact_versions(
    spark: SparkSession, output_dir: str, table: StoreTable
) -> DataFrame:
    """Compact a version table to the latest version per id, retaining tombstones."""
    state_table = get_state_table(spark, output_dir, table)
    state_table.compact()
    return state_table.read().select("id", *table.columns, *VERSION_ORDER, "deleted")


def insert_if_absent(
    target: Table, incoming_df: DataFrame, key_col: str, order_col: str
) -> None:
    """Insert the first incoming row per non-null ``key_col`` value not already in ``target``."""
    deduplicated_df = first_per_key(
        incoming_df.filter(F.isnotnull(key_col)), [key_col], order_col
    )
    target.append(find_new_rows(deduplicated_df, target.read(), [key_col]))


def load_customers(
    spark: SparkSession, customer_changes_df: DataFrame, output_dir: str
) -> DataFrame:
    """Seed ``customers`` from the initial snapshot and insert created customers with a new email.

    Created customers with a null email are quarantined in ``customers_without_email``.
    """
    customers_table = Table(spark, f"{output_dir}/customers")
    snapshot_df = customer_changes_df.filter("__op = 'r'").select(*_CUSTOMER_COLUMNS)
    created_df = customer_changes_df.filter("__op = 'c'").select(*_CUSTOMER_COLUMNS)

    def insert_customers() -> None:
        if not customers_table.exists():
            initial_df = first_per_key(snapshot_df, ["id"], "log_offset")
            customers_table.replace(initial_df.withColumn("inserted", F.lit(False)))
        incoming_df = created_df.withColumn("inserted", F.lit(True))
        insert_if_absent(customers_table, incoming_df, "email", "log_offset")

    def quarantine_null_emails() -> None:
        null_email_df = created_df.filter("email IS NULL").distinct()
        publish_table(null_email_df, f"{output_dir}/customers_without_email")

    run_concurrently(spark, insert_customers, quarantine_null_emails)
    return customers_table.read()
