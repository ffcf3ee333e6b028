"""Replicate CDC topics to databases of append-only tables, one table per topic.

Tables have no primary key: each create, update and redelivery appends a row; deletes are skipped.
Schema evolution is additive: a column is added when a new field first has a non-null value.
Fields declared in the shop schema use their declared type. All others are stored as VARIANT, so no
value is lost and a column's type doesn't depend on the batch in which it first appeared.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.money import MONEY_SUM_TYPE
from storeline.functions.text import is_in_sql, quote_sql_literal, map_value
from storeline.operators.keyed import union_all
from storeline.session import cached, run_concurrently, restore_input_partitioning
from storeline.sources.files import create_literal_df
from storeline.sources.table import Table, stream_appended_parts
from storeline.streaming.runner import TriggerConfig, start_foreach_batch
from storeline.streaming.validation import quarantine_table
from storeline.topics.records import BAD_KINDS, classify_records, decode_value
from storeline.topics.shop import SHOP_TABLES, ShopTable

SHOP_TOPICS = tuple(table.topic for table in SHOP_TABLES)

# Per-row metadata: the log offset, the number of non-null fields, and a JSON object with the raw
# values that could not be decoded to their declared type and were stored as null.
_METADATA_COLUMNS = {
    "_log_offset": "bigint",
    "_filled_columns": "int",
    "_undecoded": "string",
}


@dataclass(frozen=True)
class TopicRouting:
    """Topics to replicate. A topic fully matching ``pattern`` maps to the table ``replacement``."""

    topics: Sequence[str] = SHOP_TOPICS
    pattern: str = r"ecommerce\.public\.(.*)"
    replacement: str = r"\1"

    @property
    def tables(self) -> dict[str, str]:
        """Mapping from topic to target table name."""
        matches = {topic: re.fullmatch(self.pattern, topic) for topic in self.topics}
        return {
            topic: match.expand(self.replacement) if match else topic
            for topic, match in matches.items()
        }


class Database:
    """Replicated tables under ``base_dir``. Shop tables start with their declared columns."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        routing: TopicRouting,
        followed: bool = False,
    ):
        tables_by_topic = {table.topic: table for table in SHOP_TABLES}
        self.folder = base_dir
        self.routing = routing
        self.declared = {
            name: tables_by_topic.get(topic, ShopTable(name, {}))
            for topic, name in routing.tables.items()
        }
        self.tables = {
            name: Table(
                spark,
                f"{base_dir}/tables/{name}",
                schema=", ".join(
                    map(" ".join, {**table_spec.columns, **_METADATA_COLUMNS}.items())
                ),
                keep_history=followed,
            )
            for name, table_spec in self.declared.items()
        }

    def row_digest(self, table_name: str) -> DataFrame:
        """Project a table's rows onto a summary schema common to all shop tables."""
        df = self.tables[table_name].read()
        declared_cols = self.declared[table_name].columns

        def first_column_or_null(candidates: Sequence[str], data_type: str) -> str:
            matching_cols = [column for column in candidates if column in declared_cols]
            return matching_cols[0] if matching_cols else f"CAST(NULL AS {data_type})"

        return df.withColumn("_table", F.lit(table_name)).selectExpr(
            "_table AS table_name",
            "_log_offset AS log_offset",
            f"{first_column_or_null(list(declared_cols), 'bigint')} AS row_key",
            f"{first_column_or_null(['total_amount', 'unit_price'], 'decimal(12,2)')} AS amount",
            f"{first_column_or_null(['status'], 'string')} AS status",
            f"{first_column_or_null(['created_at'], 'timestamp')} AS created_at",
            "_filled_columns AS filled_columns",
        )


def replicate_topics(
    records_df: DataFrame, target: Database, trigger: TriggerConfig
) -> StreamingQuery:
    """Append row images from the routed topics to ``target`` and quarantine invalid records."""
    spark = records_df.sparkSession
    quarantine = quarantine_table(spark, target.folder)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_invalid = F.col("kind").isin(*BAD_KINDS)
        is_non_delete_change = F.expr("kind = 'change' AND op != 'd'")
        decoded_df = classify_records(batch_df).select(
            F.when(
                is_non_delete_change, map_value(F.col("topic"), target.routing.tables)
            ).alias("table"),
            "log_offset",
            F.expr(
                "map_filter(image, (name, value) -> NOT is_variant_null(value)) AS image"
            ),
            F.when(is_invalid, F.struct(*batch_df.columns, "kind", "wrapped")).alias(
                "bad"
            ),
        )
        with cached(decoded_df):
            schemas = _resolve_field_types(decoded_df, target)
            partitioned_df = restore_input_partitioning(decoded_df, batch_df)

            def append_to_table(table: str) -> None:
                images_df = partitioned_df.filter(F.col("table") == table)
                target.tables[table].append(
                    _decode_row_images(images_df, schemas[table]), batch_id
                )

            run_concurrently(
                spark,
                partial(
                    quarantine.append,
                    partitioned_df.filter("bad IS NOT NULL").select("bad.*"),
                    batch_id,
                ),
                *[partial(append_to_table, table) for table in schemas],
            )

    routed_df = records_df.filter(F.col("topic").isin(*target.routing.topics))
    return start_foreach_batch(
        routed_df, process_batch, f"{target.folder}/checkpoints/replication", trigger
    )


def replicate_database(
    spark: SparkSession, source: Database, target: Database, trigger: TriggerConfig
) -> StreamingQuery:
    """Stream the commit logs of ``source`` and copy newly appended rows to ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        parts_by_table = defaultdict(list)
        for commit in batch_df.collect():
            parts_by_table[commit.table].append(commit.part)

        def copy_parts(table: str) -> None:
            target.tables[table].append(
                source.tables[table].read_parts(parts_by_table[table]), batch_id
            )

        run_concurrently(
            spark,
            *[
                partial(copy_parts, table)
                for table in target.tables
                if table in parts_by_table
            ],
        )

    commits_df = stream_appended_parts(spark, f"{source.folder}/tables")
    return start_foreach_batch(
        commits_df, process_batch, f"{target.folder}/checkpoints/replication", trigger
    )


def reconcile(databases: Mapping[str, Database]) -> DataFrame:
    """Return each table's row count, distinct key count and amount total. Replicas should match."""
    digest_dfs = [
        database.row_digest(table).withColumn("database_name", F.lit(name))
        for name, database in databases.items()
        for table in database.tables
    ]
    table_keys = [
        (name, table)
        for name, database in databases.items()
        for table in database.tables
    ]
    all_tables_df = (
        create_literal_df(  # Ensures that empty tables appear in the result.
            digest_dfs[0].sparkSession,
            table_keys,
            "database_name string, table_name string",
        )
    )
    return (
        union_all([*digest_dfs, all_tables_df])
        .groupBy("database_name", "table_name")
        .agg(
            F.count("log_offset").alias("row_count"),
            F.count_distinct("row_key").alias("distinct_keys"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount_sum"),
        )
    )


def column_name(field: str) -> str:
    """Return the column name for a field, preserving any special characters.

    Spark column names are case-insensitive, so names that could collide get a hash suffix.
    """
    if (
        field
        and field == field.casefold()
        and "#" not in field
        and field not in _METADATA_COLUMNS
    ):
        return field
    return f"{field}#{hashlib.sha256(field.encode()).hexdigest()[:12]}"


def _resolve_field_types(
    decoded_df: DataFrame, target: Database
) -> dict[str, dict[str, str]]:
    """Return each table's types for its declared fields and any extra fields in this batch.

    Only names, not values, are collected to the driver.
    """
    schemas = {name: dict(table.columns) for name, table in target.declared.items()}
    declared_fields = [
        f"{name}/{field}" for name, fields in schemas.items() for field in fields
    ]
    extra_fields_df = (
        decoded_df.filter("table IS NOT NULL")
        .selectExpr("table", "explode(map_keys(image)) AS member")
        .filter("NOT " + is_in_sql("table || '/' || member", declared_fields))
        .distinct()
    )
    for name, field in sorted(extra_fields_df.collect()):
        schemas[name][field] = target.declared[name].added_columns.get(field, "variant")
    return schemas


def _decode_row_images(
    images_df: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    raw_exprs = {field: f"image[{quote_sql_literal(field)}]" for field in field_types}
    typed_cols = {
        field: f"_{index}"
        for index, field in enumerate(field_types)
        if field_types[field] != "variant"
    }
    decode_exprs = {
        typed_cols[field]: decode_value(raw_exprs[field], field_types[field])
        for field in typed_cols
    }
    undecoded_exprs = [
        f"{quote_sql_literal(field)}, IF({typed_cols[field]} IS NULL, {raw_exprs[field]}, NULL)"
        for field in typed_cols
    ]
    decoded_df = images_df.withColumns(decode_exprs).selectExpr(
        *(raw_exprs | typed_cols).values(),
        "log_offset",
        "size(image)",
        f"nullif(to_json(named_struct({', '.join(undecoded_exprs)})), '{{}}')",
    )
    return decoded_df.toDF(*map(column_name, field_types), *_METADATA_COLUMNS)
