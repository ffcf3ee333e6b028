"""Readers for inputs stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storeline.sources.filesystem import FileSystem
from storeline.sources.schemas import SCHEMAS

# Limit the micro-batch size per core when processing a backlog, so that each batch can be cached
# and little work is lost if the stream stops.
BATCH_BYTES_PER_CORE = 256 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input as a DataFrame. Files are listed eagerly, so every use sees the same rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input as a stream that picks up new files, at most ``max_files`` per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    if not FileSystem(spark, path).is_folder(path):
        # File streams require a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    row = F.from_json(F.lit(None).cast("string"), schema)
    return spark.range(1).select(row.alias("row")).select("row.*").limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
