"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import broadcast_if_small, skew_join

# Words are delimited by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_KEY_BYTES = 96


def repartition_if_underutilized(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its row groups would leave at least half idle.

    The check reads only file footers, not column data.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if 2 * num_nonempty_partitions <= num_cores else df


def measured(df: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if row count * ``row_bytes`` is small."""
    return broadcast_if_small(df, df.count() * row_bytes)


def row_key(*content_cols: str) -> Column:
    """Build a row key from ``doc_id`` and a content hash, to handle null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(*content_cols).alias("content")).alias(
        "row_key"
    )


def drop_rows_by_key(docs: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose key matches a ``row_key`` in ``excluded_df``, preserving all columns."""
    keyed_df = docs.select(key, F.struct("*").alias("row"))
    excluded_keys = measured(excluded_df.select("row_key"), _ROW_KEY_BYTES)
    return skew_join(keyed_df, excluded_keys, ["row_key"], "left_anti").select("row.*")
