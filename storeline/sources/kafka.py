"""Kafka source with the same schema as the file-based input. Requires Spark's Kafka connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of low-order bits of ``log_offset`` reserved for the partition number.
_PARTITION_BITS = 16
# Maximum records per core in a micro-batch, which bounds batch size when processing a backlog.
BATCH_RECORDS_PER_CORE = 1_000_000


def stream_topics(
    spark: SparkSession, bootstrap_servers: str, topic_pattern: str
) -> DataFrame:
    """Stream matching topics from the earliest offset, using the ``topic_records`` schema."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return to_topic_records(spark.readStream.format("kafka").options(**options).load())


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns and derive a ``log_offset`` for each record.

    The offset is unique within a topic and increases within a partition. All changes to a row go
    to the same partition, so the offset preserves their arrival order.
    """
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "log_offset"
        ),
        "topic",
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )
