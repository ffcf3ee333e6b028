"""Mask the columns that the glossary tags as personal data."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.settings import MASKING_SECRET_KEY, setting
from storeline.sources.files import create_literal_df
from storeline.sources.filesystem import FileSystem

PERSONAL_DATA_TERM = "Shop.PII"

_log = logging.getLogger(__name__)


def get_tagged_columns(
    glossary: DataFrame, term: str, table: str, columns: Sequence[str]
) -> list[str]:
    """Return the sorted subset of a table's ``columns`` that are tagged with ``term``."""
    links = glossary.filter(F.col("entry_id") == term).select(F.inline("links"))
    applies_to_table = F.isnull("table_name") | (F.col("table_name") == table)
    matching_links = links.filter(
        applies_to_table & F.col("column_name").isin(*columns)
    )
    return matching_links.agg(F.sort_array(F.collect_set("column_name"))).first()[0]


def require_secret(spark: SparkSession, is_kept: bool) -> None:
    """Raise if the masking secret is unset, or only warn if the output is temporary."""
    if setting(spark, MASKING_SECRET_KEY) is None:
        message = f"{MASKING_SECRET_KEY} is unset: whoever can guess a masked value can confirm it"
        if is_kept:
            raise ValueError(message)
        _log.warning(message)


def require_no_unmasked_files(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> None:
    """Raise if files from a previous run contain any of ``columns`` unmasked.

    Jobs don't delete previous output, and masked data must not be stored alongside the plaintext.
    """
    if existing_paths := FileSystem(spark, path).paths(f"{path}/parts/*"):
        existing_df = spark.read.schema("masked_columns array<string>").parquet(
            *existing_paths
        )
        unmasked_columns = F.array_except(
            F.lit(list(columns)).cast("array<string>"), "masked_columns"
        )
        if violation := existing_df.select(F.explode(unmasked_columns)).first():
            raise ValueError(
                f"{path} holds {violation[0]} unmasked; destroy it or use another folder"
            )


def mask_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tokenize the given string columns and record their names in ``masked_columns``.

    Tokens are deterministic per column, so joins and counts still work on masked data.
    """
    tokens = {name: _tokenize_column(df.sparkSession, name) for name in columns}
    masked_columns = F.lit(sorted(columns)).cast("array<string>")
    return df.withColumns({**tokens, "masked_columns": masked_columns})


def _tokenize_column(spark: SparkSession, column: str) -> Column:
    """Hash a column with keyed SHA-256, nested as in HMAC to prevent length extension attacks.

    The key is a scalar subquery rather than a literal, which keeps it out of query plans and logs.
    """
    derived_key = hashlib.sha256(
        f"{column}:{setting(spark, MASKING_SECRET_KEY) or ''}".encode()
    )
    key = create_literal_df(spark, [[derived_key.hexdigest()]], "key string").scalar()
    return F.sha2(F.concat(key, F.sha2(F.concat(key, column), 256)), 256)
