"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.sources.files import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an re on at ed nd ing ly st wh ou".split(),
    "de": "sch ein ung ch ber keit ä ö ü ß ge zu pf tz lich".split(),
    "fr": "é è eau que ai oi aux ment elle ç ier eux tre vi pa".split(),
}
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = """row row_key doc digest kept size target score cell words id count tile shard copies
    rank features page key component_id in_target a.b""".split()


def generate_text(seed: object, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng, parts = random.Random(f"{seed}"), []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 3, 4])))
        word = word.capitalize() if i % 12 == 0 else word
        parts += [word, ".\n" if i % 48 == 47 else ". " if i % 12 == 11 else " "]
    return "".join(parts).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows with optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column that Spark cannot compare or hash."""
    return df.withColumns(
        {"tags": F.expr("map('k', 1)")}
        | {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, a very long text and a duplicate."""
    duplicate_row = (9006, generate_text("repeated"), "en", "web")
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (9004, "Éa\u00a0b \x00 😀\u0085x <|endoftext|> " + "y" * 300, None, "web"),
        (9005, generate_text("long", 200_000), "en", "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless"), "en", "web"),
        (-5, generate_text("negative"), None, None),
    ]
