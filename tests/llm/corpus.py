"""Small synthetic corpora for testing the corpus operators."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 !!!",
    "It's  they'll\n\n  we've 'l 'll'' <|endoftext|>",
    "naïve ÉCOLE 日本語のテキスト 🙂🙂 no break   \x00nul\x1c\x85end",
    "a" * 20_001,
    " " * 3_000 + "far",
    "echo " * 3_000,
]

# Names of the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row node size sample term words others item ids cuts document features trusted a.b".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid repeated phrases."""
    rng = Random(seed)
    letters = "abcdeéfghiklmnorstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and extra columns with conflicting names."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
