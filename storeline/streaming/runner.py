"""Helpers for opening input streams and starting and awaiting streaming queries."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storeline.operators.keyed import last_per_key, union_all
from storeline.plans.store import VERSION_ORDER, to_versions, cast_columns
from storeline.session import cached
from storeline.settings import KAFKA_SERVERS_KEY, setting
from storeline.sources.files import stream_input
from storeline.sources.kafka import stream_topics
from storeline.sources.schemas import StoreTable
from storeline.topics.records import parse_flat_changes, filter_invalid_changes

STORE_TOPIC_PREFIX = "store.public."


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limit for a streaming job.

    Args:
        every_seconds: Processing-time trigger interval. If None, process available data and stop.
        max_files: Maximum input files per micro-batch. If None, read all available files.
    """

    every_seconds: int | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


class ChangeFeeds:
    """A job's change feeds, read from Kafka if configured and from files otherwise."""

    def __init__(self, spark: SparkSession, data_dir: str, pace: TriggerConfig):
        self._spark = spark
        self._data_dir = data_dir
        self._pace = pace
        self._unusable: dict[str, DataFrame] = {}

    def of(self, table: StoreTable) -> DataFrame:
        """Return the change stream for a store table."""
        if servers := setting(self._spark, KAFKA_SERVERS_KEY):
            topic = re.escape(STORE_TOPIC_PREFIX + table.name)
            records = stream_topics(self._spark, servers, topic)
            self._unusable[table.name] = filter_invalid_changes(records, table)
            return parse_flat_changes(records, table)
        return stream_input(
            self._spark, self._data_dir, table.feed, self._pace.max_files
        )

    def run(self, queries: Iterable[StreamingQuery], output_dir: str) -> None:
        """Run queries over these feeds, writing invalid Kafka records to ``unusable/``."""

        def start_dead_letter_sinks() -> Iterator[StreamingQuery]:
            for name, records in self._unusable.items():
                checkpoint = f"{output_dir}/checkpoints/unusable_{name}"
                yield start_parquet_sink(
                    records, f"{output_dir}/unusable/{name}", checkpoint, self._pace
                )

        run(chain(queries, start_dead_letter_sinks()))


def stream_records(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Stream raw records for all topics, from Kafka if configured and from files otherwise."""
    if servers := setting(spark, KAFKA_SERVERS_KEY):
        return stream_topics(spark, servers, ".*")
    return stream_input(spark, data_dir, "topic_records", pace.max_files)


def multiplex(feeds: Mapping[StoreTable, DataFrame]) -> DataFrame:
    """Union change feeds into one stream so that they share micro-batches and a checkpoint."""
    return union_all(
        [df.withColumn("feed", F.lit(table.name)) for table, df in feeds.items()]
    )


@contextmanager
def demultiplex_latest_versions(
    batch: DataFrame, tables: Iterable[StoreTable]
) -> Iterator[dict[StoreTable, DataFrame]]:
    """Yield the latest typed version of each id per table, reading the multiplexed batch once."""
    with cached(
        last_per_key(to_versions(batch), ["id", "feed"], *VERSION_ORDER)
    ) as latest:

        def get_versions(table: StoreTable) -> DataFrame:
            columns = (
                "log_offset",
                "id",
                *table.columns,
                "op",
                "version_ms",
                "deleted",
            )
            return cast_columns(
                latest.filter(f"feed = '{table.name}'").selectExpr(*columns), table
            )

        yield {table: get_versions(table) for table in tables}


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a batch id that is stable across replays."""

    def process_with_batch_id(batch: DataFrame, epoch_id: int) -> None:
        # This session is private to the query. Let AQE coalesce small cached batches to write fewer files.
        spark = batch.sparkSession
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch, f"{query_id}/{epoch_id}")

    return _start_query(
        stream.writeStream.foreachBatch(process_with_batch_id), checkpoint, pace
    )


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    """Append a stream to Spark's built-in exactly-once Parquet sink, which other streams can read."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint, pace
    )


def run(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or can't be started, stop the others."""
    running: list[StreamingQuery] = []
    try:
        for query in queries:
            running.append(query)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, pace: TriggerConfig
) -> StreamingQuery:
    if pace.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.every_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint).start()
