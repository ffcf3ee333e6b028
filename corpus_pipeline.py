"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input data directory. All but
the last return input rows with their columns unchanged; source mixing emits one row per copy. See
each stage's operator for how it handles nulls, empty text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from storeline.llm.exact_dedup import deduplicate_documents
from storeline.llm.jobs import PRODUCTION_MIX
from storeline.llm.mixing import mix_documents
from storeline.llm.near_dedup import unique_documents
from storeline.llm.packing import PackingConfig, pack_documents, with_checksums
from storeline.llm.quality_rules import filter_by_quality
from storeline.session import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return filter_by_quality(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Null text is treated as empty."""
    return deduplicate_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster (80% five-word shingle similarity). Empty texts are kept."""
    return unique_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, dropping documents with no words."""
    return mix_documents(docs, PRODUCTION_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences; one row per segment."""
    return with_checksums(pack_documents(docs, PackingConfig()))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
