"""Spark session setup, shared storage for intermediate results, and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storeline.settings import CHECKPOINT_DIR_KEY, setting
from storeline.sources.filesystem import FileSystem

T = TypeVar("T")

# Default Spark configuration for the CLI. None of these settings affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each micro-batch runs dozens of plans; cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``conf`` overriding the defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("storeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = setting(spark, CHECKPOINT_DIR_KEY) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if set, so a job resumes or replaces its output, else a new shared path."""
    return (
        path.rstrip("/")
        if path
        else f"{get_shared_dir(spark)}/storeline-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new shared Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size
    statistics. A checkpoint inherits its plan's estimate, which iterative joins inflate unboundedly.
    """
    output_dir = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def staged(rows: DataFrame, parent_dir: str) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary Parquet table under ``parent_dir``, deleting it on exit.

    Unlike a cache, the table compresses text and is read in splits of bounded size.
    """
    spark = rows.sparkSession
    staging_dir = f"{parent_dir}/staged-{uuid.uuid4().hex}"
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        FileSystem(spark, staging_dir).remove(staging_dir)


def has_few_splits(source_df: DataFrame) -> bool:
    """Return whether scanning ``source_df`` would leave at least half of the cores idle."""
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    return source_df.rdd.getNumPartitions() * 2 <= cores


def repartition_for_parallelism(source_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a source scan across all cores before expensive per-row work such as parsing.

    Text compresses so well that an input may have far fewer splits than there are cores. Only
    such batch inputs are shuffled.
    """
    if source_df.isStreaming or not has_few_splits(source_df):
        return source_df
    return source_df.repartition(
        source_df.sparkSession.sparkContext.defaultParallelism, *keys
    )


def restore_input_partitioning(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Undo ``repartition_for_parallelism`` on cached results to avoid writing many small files."""
    return rows.coalesce(max(source_df.rdd.getNumPartitions(), 1))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
