"""Validate raw records and quarantine invalid ones so that they neither fail a job nor get lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.session import restore_input_partitioning, staged
from storeline.sources.schemas import SCHEMAS
from storeline.sources.table import Table
from storeline.streaming.runner import TriggerConfig, start_foreach_batch
from storeline.topics.records import BAD_KINDS, classify_records

_CLASSIFIED_SCHEMA = f"{SCHEMAS['topic_records']}, kind string, wrapped boolean"


def passed_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of valid records, stored unchanged with their kind."""
    return Table(spark, f"{output_dir}/passed", schema=_CLASSIFIED_SCHEMA)


def quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of malformed records and bad envelopes, stored unchanged with their kind."""
    return Table(spark, f"{output_dir}/quarantine", schema=_CLASSIFIED_SCHEMA)


def validate_records(
    records: DataFrame, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append each record to either the passed table or the quarantine table."""
    spark = records.sparkSession
    passed = passed_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        is_invalid = F.col("kind").isin(*BAD_KINDS)
        with staged(
            classify_records(batch).select(*batch.columns, "kind", "wrapped"),
            output_dir,
        ) as classified:
            passed.append(classified.filter(~is_invalid), batch_id)
            quarantine.append(
                restore_input_partitioning(classified, batch).filter(is_invalid),
                batch_id,
            )

    return start_foreach_batch(
        records, process_batch, f"{output_dir}/checkpoints/validation", trigger
    )


def validation_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return counts and offset ranges per topic and kind across the passed and quarantine tables."""
    records = (
        passed_table(spark, output_dir)
        .read()
        .unionByName(quarantine_table(spark, output_dir).read())
    )
    return records.groupBy("topic", "kind").agg(
        F.count("*").alias("records"),
        F.count_distinct("log_offset").alias("distinct_offsets"),
        F.count_if("wrapped").alias("wrapped"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
