"""Exact deduplication that avoids data skew from heavily duplicated texts.

Duplicates are aggregated in three stages: within each task, by digest and salt, and across salts.
Every stage includes the full text in its grouping key, so a digest only routes rows and a hash
collision never merges different texts. Infrequent digests are not salted: their result is final
after the second stage, and their text is shuffled only once.

Texts are compared without normalisation, treating null as the empty string. Among duplicates, the
row with the largest ``doc_id`` is kept, and null ids sort lowest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import skew_join
from storeline.session import stored

Digest = Callable[[Column], Column]

SALTS = 32
# A digest is salted if it occurs in at least 1 in N rows, so at most N digests are salted.
MAX_SALTED_DIGESTS = 100_000


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def find_duplicate_groups(
    docs: DataFrame, digest_fn: Digest = sha256, num_salts: int = SALTS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for each row of ``docs`` (doc_id, text).

    ``kept`` is true when ``doc_id`` equals ``keep_id``, so it is set on every repeat of the retained
    row, and each repeat counts towards ``group_size``. Other columns are ignored, and empty input
    produces empty output.
    """
    hashed_df = _texts(docs, digest_fn, F.col("doc_id"))
    doc_digests = stored(hashed_df.drop("text"))
    hot_digests = _frequent_digests(doc_digests)

    def build_groups(df: DataFrame) -> DataFrame:
        return _aggregate_duplicates(
            df, hot_digests, num_salts, F.max("row")
        ).withColumnRenamed("row", "keep_id")

    groups = stored(build_groups(hashed_df).drop("text"))
    collisions = stored(
        groups.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if collisions.isEmpty():
        assigned_df = skew_join(doc_digests, groups, ["digest"])
    else:
        # On a hash collision the digest doesn't identify a group, so add the text to the join key.
        non_colliding_df = skew_join(doc_digests, collisions, ["digest"], "left_anti")
        colliding_df = skew_join(hashed_df, collisions, ["digest"], "left_semi")
        resolved_df = skew_join(
            colliding_df, stored(build_groups(colliding_df)), ["digest", "text"]
        ).drop("text")
        assigned_df = skew_join(non_colliding_df, groups, ["digest"]).unionByName(
            resolved_df
        )
    return assigned_df.selectExpr(
        "row AS doc_id", "keep_id", "group_size", "row <=> keep_id AS kept", "digest"
    )


def deduplicate_documents(
    docs: DataFrame, digest_fn: Digest = sha256, num_salts: int = SALTS
) -> DataFrame:
    """Return exactly one row of ``docs`` per distinct text, with all columns unchanged.

    Ties between rows with the same text and id are broken deterministically by the other columns.
    """
    metadata = F.struct("*").withField("text", F.col("text").isNotNull())
    hashed_df = _texts(docs, digest_fn, metadata)
    hot_digests = _frequent_digests(stored(hashed_df.select("digest")))
    keep_expr = F.max_by("row", F.struct("row.doc_id", F.to_json("row")))
    restored_row = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    return (
        _aggregate_duplicates(hashed_df, hot_digests, num_salts, keep_expr)
        .select(restored_row.alias("row"))
        .select("row.*")
    )


def _texts(docs: DataFrame, digest_fn: Digest, row: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        digest_fn(text).alias("digest"), text.alias("text"), row.alias("row")
    )


def _frequent_digests(doc_digests: DataFrame) -> DataFrame:
    min_count = max(2, doc_digests.count() / MAX_SALTED_DIGESTS)
    hot_digests = (
        doc_digests.groupBy("digest").count().filter(F.col("count") >= min_count)
    )
    return F.broadcast(stored(hot_digests.select("digest")))


def _aggregate_duplicates(
    hashed_df: DataFrame, hot_digests: DataFrame, num_salts: int, keep_expr: Column
) -> DataFrame:
    """Return the digest, retained ``row`` and ``group_size`` for each distinct text.

    The within-task stage is the partial aggregation that Spark runs before each shuffle.
    """

    def aggregate_by_text(df: DataFrame, *salt_cols: Column) -> DataFrame:
        group_size = F.sum("group_size").alias("group_size")
        return df.groupBy("digest", *salt_cols, "text").agg(
            keep_expr.alias("row"), group_size
        )

    counted_df = hashed_df.withColumn("group_size", F.lit(1))
    salt = F.pmod(F.xxhash64(F.to_json(F.struct("row"))), F.lit(num_salts)).alias(
        "salt"
    )
    salted_groups = aggregate_by_text(
        counted_df.join(hot_digests, "digest", "left_semi"), salt
    )
    return aggregate_by_text(salted_groups).unionByName(
        aggregate_by_text(counted_df.join(hot_digests, "digest", "left_anti"))
    )
