"""Queries that run each corpus operator on its input table. Every query takes ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant (DuckDB dialect) for use in tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.llm.bpe import ByteLevelBpe, count_tokens, encode_documents
from shelfscore.llm.chats import format_chats
from shelfscore.llm.credentials import CREDENTIAL_PATTERNS, scan_secrets
from shelfscore.llm.exact_dedup import DigestIndex, find_exact_duplicates
from shelfscore.llm.licenses import scan_licenses
from shelfscore.llm.minhash import MinHash
from shelfscore.llm.near_dedup import find_near_duplicates
from shelfscore.llm.neighbours import nearest_neighbours
from shelfscore.llm.packing import pack_sequences
from shelfscore.llm.quality import (
    KEEP_THRESHOLD,
    is_held_out,
    score_quality,
    train_quality_model,
)
from shelfscore.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from shelfscore.llm.warc import page_inventory, read_warc, write_warc
from shelfscore.plans.scratch import scratch_path


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = EMBEDDINGS.load(spark, data_dir)
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:])[:greatest(len(words) - 1, 1)]) AS shingle FROM texts
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(
        DOCUMENTS.load(spark, data_dir), MinHash(shingle_words=2)
    ).drop("row_key")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions, license labels and highest template containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in a scratch directory, read them back and return the page inventory."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(PAGES.load(spark, data_dir), warc_dir)
    return page_inventory(read_warc(spark, warc_dir))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and return each document's exact-duplicate group."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return find_exact_duplicates(DOCUMENTS.load(spark, data_dir), index).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's BPE tokens to positions in training sequences of 512 to 8192 tokens."""
    return pack_sequences(
        count_tokens(DOCUMENTS.load(spark, data_dir), ByteLevelBpe.from_file())
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        DOCUMENTS.load(spark, data_dir), ByteLevelBpe.from_file(), decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations as ChatML, dropping duplicates and prefixes of longer conversations."""
    return format_chats(CONVERSATIONS.load(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's high-confidence secret matches, plus all match spans as strings.

    ``spans`` covers full matches, such as ``token = abcdef``. ``value_spans`` covers only what redaction removes.
    """
    kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS]
    strong_kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.strong]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column, start_field: str) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(":", span["kind"], span[start_field], span["end"])
            return F.struct(
                span[start_field],
                F.array_position(F.lit(kinds), span["kind"]),
                text.alias("text"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    scanned = scan_secrets(DOCUMENTS.load(spark, data_dir)).withColumnRenamed(
        "spans", "found"
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds), "match_start"), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found"), "match_start").alias("spans"),
        format_spans(F.col("found"), "start").alias("value_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without the holdout set."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = train_quality_model(
        docs, LABELS.load(spark, data_dir).filter(~is_held_out())
    )
    predicted = (F.col("score") >= KEEP_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
