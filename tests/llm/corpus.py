"""Helpers that build small synthetic corpora for the operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row row_key document kept score digest node component size place count spans matches ids part position "
    "n_tokens text_hash payload sha256 point _salt"
).split()


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vi zo ba du fe gi ho ju".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a synthetic text of ``n_words`` words."""
    return " ".join(generate_words(n_words, seed))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the clashing columns."""
    return with_clashing_columns(make_df(spark, rows, DOCS_SCHEMA))
