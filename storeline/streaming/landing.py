"""Ingest change feeds into version, current-state, campaign-tagged or deduplicated tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.times import from_millis, utc_date
from storeline.operators.keyed import find_new_rows, first_per_key, union_all
from storeline.plans.campaigns import with_campaign
from storeline.plans.loading import get_version_table
from storeline.plans.store import (
    to_versions,
    has_unparseable_value,
    live,
    get_latest_typed_versions,
    get_state_table,
    cast_columns,
    cast_with_error_count,
)
from storeline.session import run_concurrently
from storeline.sources.schemas import ORDERS, STORE_TABLES, StoreTable
from storeline.sources.table import Table
from storeline.streaming.runner import TriggerConfig, start_foreach_batch


def filter_new_offsets(batch_df: DataFrame, target_table: Table) -> DataFrame:
    """Return one row for each log offset not already in the target table.

    Offsets increase over time, so only the table's most recent files can overlap a batch's range.
    """
    existing_df = target_table.lookup(batch_df.select("log_offset"))
    return find_new_rows(
        first_per_key(batch_df, ["log_offset"], "log_offset"),
        existing_df,
        ["log_offset"],
    )


def ingest_versions(
    changes_df: DataFrame, table: StoreTable, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Cast each change and append it exactly once to its version table under ``output_dir``.

    Unparseable values are written as null, and the raw change is copied to ``unreadable/``.
    """
    spark = changes_df.sparkSession
    version_table = get_version_table(spark, output_dir, table)
    unparseable_table = unparseable_changes_table(spark, output_dir, table)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        def append_versions() -> None:
            new_df = filter_new_offsets(batch_df, version_table)
            version_table.append(
                cast_with_error_count(to_versions(new_df), table), batch_id
            )

        def append_unparseable() -> None:
            unparseable_df = batch_df.filter(has_unparseable_value(table))
            unparseable_table.append(
                filter_new_offsets(unparseable_df, unparseable_table), batch_id
            )

        run_concurrently(spark, append_versions, append_unparseable)

    return start_foreach_batch(
        changes_df, process_batch, f"{output_dir}/checkpoints/{table.name}", trigger
    )


def unparseable_changes_table(
    spark: SparkSession, output_dir: str, table: StoreTable
) -> Table:
    """Return the table of raw changes with unparseable decimal or timestamp values."""
    path = f"{output_dir}/unreadable/{table.name}"
    return Table(spark, path, schema=table.change_schema, sort_by="log_offset")


def read_ingested_versions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the four version tables, aliasing each table's monetary column as ``amount``."""

    def read_versions(table: StoreTable) -> DataFrame:
        encoded_cols = table.text_coded
        amount_expr = next(
            (name for name in encoded_cols if encoded_cols[name] != "timestamp"), "NULL"
        )
        timestamp_exprs = [
            name if name in encoded_cols else "NULL"
            for name in ("created_at", "updated_at")
        ]
        return (
            get_version_table(spark, output_dir, table)
            .read()
            .withColumn("version_at", from_millis("version_ms"))
            .selectExpr(
                f"'{table.name}' AS table_name",
                "log_offset",
                "id",
                "op",
                "version_at",
                "deleted",
                f"CAST({amount_expr} AS decimal(12,2)) AS amount",
                f"timestamp({timestamp_exprs[0]}) AS created_at",
                f"timestamp({timestamp_exprs[1]}) AS updated_at",
                "bad_values",
            )
        )

    return union_all([read_versions(table) for table in STORE_TABLES])


def upsert_state(
    changes_df: DataFrame, table: StoreTable, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Upsert changes into the current-state table under ``output_dir``.

    Each batch appends only its latest version per id. Versions are resolved on read and during
    compaction (merge-on-read), so write cost scales with batch size rather than table size.
    """
    state_table = get_state_table(changes_df.sparkSession, output_dir, table)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        state_table.append(get_latest_typed_versions(batch_df, table), batch_id)

    return start_foreach_batch(
        changes_df, process_batch, f"{output_dir}/checkpoints/{table.name}", trigger
    )


def tagged_changes(spark: SparkSession, output_dir: str) -> Table:
    """Return the output table of ``tag_with_campaign``."""
    schema = """log_offset bigint, order_id bigint, region string, order_date date,
        total decimal(12,2), campaign_id bigint, campaign_name string, in_campaign boolean"""
    return Table(
        spark, f"{output_dir}/tagged_changes", schema=schema, sort_by="log_offset"
    )


def tag_with_campaign(
    order_changes_df: DataFrame,
    load_campaigns: Callable[[], DataFrame],
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Tag each non-delete order change with its matching campaign and append it exactly once.

    ``load_campaigns`` is called for every micro-batch, so campaign edits apply to later changes.
    """
    output_table = tagged_changes(order_changes_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        orders_df = cast_columns(live(to_versions(batch_df)), ORDERS).select(
            "log_offset",
            F.col("id").alias("order_id"),
            "region",
            utc_date("created_at").alias("order_date"),
            "total",
        )
        tagged_df = with_campaign(
            filter_new_offsets(orders_df, output_table),
            load_campaigns(),
            "region",
            "order_date",
        )
        campaign_cols = ["campaign_id", "campaign_name", "in_campaign"]
        output_table.append(
            tagged_df.select(*orders_df.columns, *campaign_cols), batch_id
        )

    return start_foreach_batch(
        order_changes_df,
        process_batch,
        f"{output_dir}/checkpoints/tagged_changes",
        trigger,
    )


def deduplicated_changes_table(
    spark: SparkSession, output_dir: str, table: StoreTable
) -> Table:
    """Return the output table of ``deduplicate_changes``."""
    path = f"{output_dir}/distinct/{table.feed}"
    return Table(spark, path, schema=table.change_schema, sort_by="id", bucketed=True)


def deduplicate_changes(
    changes_df: DataFrame, table: StoreTable, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append each distinct change once, keeping the offset of its first delivery.

    Duplicates can arrive months later, so a watermark cannot bound the deduplication state. The
    output table serves as the state: each batch is compared with existing rows for the same ids.
    """
    output_table = deduplicated_changes_table(
        changes_df.sparkSession, output_dir, table
    )

    def to_change_struct(df: DataFrame) -> DataFrame:
        return df.selectExpr("log_offset", "struct(* EXCEPT (log_offset)) AS change")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduplicated_df = (
            to_change_struct(batch_df)
            .groupBy("change")
            .agg(F.expr("min(log_offset) AS log_offset"))
        )
        existing_df = output_table.lookup(batch_df.select("id"))
        new_df = find_new_rows(
            deduplicated_df, to_change_struct(existing_df), ["change"]
        )
        output_table.append(new_df.select("log_offset", "change.*"), batch_id)

    return start_foreach_batch(
        changes_df,
        process_batch,
        f"{output_dir}/checkpoints/distinct_{table.feed}",
        trigger,
    )
