"""Jobs that run the corpus operators on a directory of tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.exact_dedup import find_duplicate_groups
from storeline.llm.frames import repartition_if_underutilized
from storeline.llm.html_text import extract_main_text
from storeline.llm.language_id import identify_languages, train_language_model
from storeline.llm.lm_scoring import cross_entropy_difference
from storeline.llm.minhash import SimilarityConfig
from storeline.llm.mixing import MixConfig, compute_mix_allocation
from storeline.llm.near_dedup import find_near_duplicate_groups
from storeline.llm.packing import PackingConfig, pack_documents, with_checksums
from storeline.llm.quality_classifier import score_quality, train_quality_model
from storeline.llm.quality_rules import evaluate_documents
from storeline.session import repartition_for_parallelism

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}

PRODUCTION_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        repartition_for_parallelism(_read(spark, data_dir, "pages"))
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a model trained on the documents table."""
    model = train_language_model(_read(spark, data_dir, "documents"))
    return identify_languages(
        repartition_for_parallelism(_read(spark, data_dir, "pages")), model
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 4 = 2, false)")
    docs = repartition_for_parallelism(_read(spark, data_dir, "documents"))
    model = train_quality_model(
        docs, _read(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (F.col("score") >= threshold).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", prediction)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    positive_labels = _read(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        repartition_for_parallelism(_read(spark, data_dir, "documents")),
        positive_labels,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    evaluated_df = evaluate_documents(
        repartition_if_underutilized(_read(spark, data_dir, "documents"))
    )
    detail_cols = ["distance", "n_lines", "n_capitals", "n_distinct_words"]
    return evaluated_df.select(*evaluated_df.drop(*detail_cols).columns, *detail_cols)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    groups = find_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix with source weights cycling 5, 2, 1."""
    return compute_mix_allocation(_read(spark, data_dir, "documents"), PRODUCTION_MIX)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% similarity threshold on four-word shingles."""
    docs = repartition_for_parallelism(_read(spark, data_dir, "documents"))
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))


def sequence_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs = repartition_for_parallelism(_read(spark, data_dir, "documents"))
    packed_df = pack_documents(
        docs, PackingConfig(tokenizer) if tokenizer else PackingConfig()
    )
    return with_checksums(packed_df).drop("ids")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
