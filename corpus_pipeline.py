"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
checkpointed to Parquet and read back as the next stage's ``docs``, so losing an executor only affects the current stage.

All stages process the full text, treat null text as empty, and return no rows for empty input. Rows with null or
duplicate ids are processed like any other, and duplicate rows are dropped during exact deduplication. The first four
stages pass all columns through, regardless of name or value.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.llm.bpe import ByteLevelBpe, count_tokens
from shelfscore.llm.credentials import redact_secrets
from shelfscore.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from shelfscore.llm.near_dedup import drop_near_duplicates
from shelfscore.llm.packing import pack_sequences
from shelfscore.llm.quality import drop_low_quality, is_held_out, train_quality_model
from shelfscore.llm.tables import DOCUMENTS, LABELS
from shelfscore.plans.scratch import materialize, scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    labels = LABELS.load(spark, sf_dir).filter(~is_held_out())
    return drop_low_quality(docs, train_quality_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, scratch_path(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. Rows without credentials are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's BPE tokens, plus a trailing separator, to positions in training sequences."""
    return pack_sequences(count_tokens(docs, ByteLevelBpe.from_file()))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the shared checkpoint directory."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
