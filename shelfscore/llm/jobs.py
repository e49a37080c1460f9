"""Jobs that run the corpus operators on input paths and publish the results as tables, plus their CLI.

An input is a Parquet file or folder, or a table that another job has published, so jobs can be chained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscore import cli
from shelfscore.llm import (
    bpe,
    chats,
    credentials,
    exact_dedup,
    licenses,
    near_dedup,
    neighbours,
    packing,
    quality,
    warc,
)
from shelfscore.llm.minhash import MinHash
from shelfscore.sources.stored import StoredTable, publish_table
from shelfscore.sources.versions import VersionedFolder


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def write_warc(
    spark: SparkSession, pages: str, output: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write web pages to WARC files, and read the files back to verify them.

    Publishes the files as a version of ``warc``, and ``inventory`` with the status of every page's record.
    """
    pages_df = _read_input(spark, pages)
    archives = VersionedFolder(spark, f"{output}/warc")
    version = archives.publish(
        lambda folder: warc.write_warc(pages_df, folder, min_revisit_bytes)
    )
    return publish_table(
        warc.page_inventory(warc.read_warc(spark, version.path)), f"{output}/inventory"
    )


def read_warc(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Parse a folder of WARC files into a table, reporting the error for each corrupt record.

    Publishes ``records``.
    """
    return publish_table(warc.read_warc(spark, archives), f"{output}/records")


def train_quality_model(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Train a quality classifier on labelled documents, for reuse in filtering later batches.

    Publishes ``quality_model``.
    """
    model = quality.train_quality_model(
        _read_input(spark, documents), _read_input(spark, labels)
    )
    return publish_table(model.to_table(spark), f"{output}/quality_model")


def drop_low_quality(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = quality.KEEP_THRESHOLD,
) -> DataFrame:
    """Filter out low-quality documents using a saved classifier.

    Publishes ``good_documents``.
    """
    classifier = quality.QualityModel.from_table(_read_input(spark, model))
    filtered = quality.drop_low_quality(
        _read_input(spark, documents), classifier, threshold
    )
    return publish_table(filtered, f"{output}/good_documents")


def drop_exact_duplicates(
    spark: SparkSession, documents: str, index: str, output: str
) -> DataFrame:
    """Deduplicate documents by text, within this batch and against earlier ones, and add new texts to the index.

    Publishes ``new_documents``. A new index gets one bucket per shuffle partition.
    """
    deduped = exact_dedup.drop_exact_duplicates(
        _read_input(spark, documents), exact_dedup.DigestIndex(spark, index)
    )
    return publish_table(deduped, f"{output}/new_documents")


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = MinHash.shingle_words,
    threshold_percent: int = MinHash.threshold_percent,
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates.

    Publishes ``distinct_documents``.
    """
    deduped = near_dedup.drop_near_duplicates(
        _read_input(spark, documents), MinHash(shingle_words, threshold_percent)
    )
    return publish_table(deduped, f"{output}/distinct_documents")


def scan_licenses(
    spark: SparkSession, documents: str, output: str, containment_percent: int = 80
) -> DataFrame:
    """Find where documents mention a license or contain most of its notice.

    Publishes ``licenses``.
    """
    results = licenses.scan_licenses(
        _read_input(spark, documents), containment_percent=containment_percent
    )
    return publish_table(results, f"{output}/licenses")


def redact_secrets(
    spark: SparkSession, documents: str, output: str, length_column: str = "n_chars"
) -> DataFrame:
    """Replace credentials in documents with a placeholder.

    Publishes ``redacted_documents``.
    """
    redacted = credentials.redact_secrets(
        _read_input(spark, documents), length_column=length_column
    )
    return publish_table(redacted, f"{output}/redacted_documents")


def format_chats(spark: SparkSession, conversations: str, output: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and partial snapshots of longer conversations.

    Publishes ``chats``.
    """
    return publish_table(
        chats.format_chats(_read_input(spark, conversations)), f"{output}/chats"
    )


def encode_documents(
    spark: SparkSession, documents: str, output: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode texts as token ids using a byte-level BPE file, by default the one in $TOKENIZER_DIR.

    Publishes ``tokens``.
    """
    encoded = bpe.encode_documents(
        _read_input(spark, documents), bpe.ByteLevelBpe.from_file(tokenizer)
    )
    return publish_table(encoded, f"{output}/tokens")


def decode_documents(
    spark: SparkSession, tokens: str, output: str, tokenizer: str | None = None
) -> DataFrame:
    """Decode token ids back into texts.

    Publishes ``texts``.
    """
    decoded = bpe.decode_documents(
        _read_input(spark, tokens), bpe.ByteLevelBpe.from_file(tokenizer)
    )
    return publish_table(decoded, f"{output}/texts")


def pack_tokens(
    spark: SparkSession, tokens: str, separator_id: int, output: str
) -> DataFrame:
    """Pack encoded documents into training sequences of 512 to 8192 tokens.

    Publishes ``sequences``.
    """
    return publish_table(
        packing.pack_tokens(_read_input(spark, tokens), separator_id),
        f"{output}/sequences",
    )


def nearest_neighbours(
    spark: SparkSession,
    vectors: str,
    queries: str,
    output: str,
    k: int = 10,
    recall: float = neighbours.CurveSearchConfig.target_recall,
) -> DataFrame:
    """Find the nearest vectors to each query.

    Publishes ``neighbours``.
    """
    config = neighbours.CurveSearchConfig(target_recall=recall)
    results = neighbours.nearest_neighbours(
        _read_input(spark, vectors), _read_input(spark, queries), k, config
    )
    return publish_table(results, f"{output}/neighbours")


JOBS = (
    write_warc,
    read_warc,
    train_quality_model,
    drop_low_quality,
    drop_exact_duplicates,
    drop_near_duplicates,
    scan_licenses,
    redact_secrets,
    format_chats,
    encode_documents,
    decode_documents,
    pack_tokens,
    nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the jobs, and return the exit status."""
    return cli.main(
        argv,
        cli.build_parser(
            JOBS, "shelfscore.llm", "Prepare text corpora for language-model training."
        ),
    )
