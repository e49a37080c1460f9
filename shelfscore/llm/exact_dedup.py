"""Exact deduplication against a persistent index of SHA-256 digests. Everything runs in the JVM.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to its distinct
digests, repartitioned to match the buckets and sort-merge joined with the index, which is never shuffled.
New digests are appended to the index. No text is shuffled.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.llm.documents import (
    filter_kept_documents,
    select_keyed_rows,
    materialize_with_row_ids,
)
from shelfscore.plans.partitioning import shuffle_partitions
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import HotKeys
from shelfscore.sources.filesystem import Folder

_LAYOUT_FILE = "_LAYOUT"


class DigestIndex:
    """A persistent index from the digest of every text seen so far to the ``keep_id`` of its canonical document.

    Opens the index at ``path``, or creates one with ``buckets`` buckets (by default the number of
    shuffle partitions). The layout is stored in the index directory, so any later session can open it.
    Concurrent writers are not supported. Each append adds a file per bucket; to compact an index or change
    its bucket count, append its :meth:`entries` to a new one.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.exists(_LAYOUT_FILE):
            folder.create_text(
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or shuffle_partitions(spark)}),
            )
        self.buckets: int = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:32]}_{self.buckets:d}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets:d} BUCKETS LOCATION {{location}}""",
            location=folder.uri,
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its ``digest`` and ``keep_id`` rows."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def merge(self, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join distinct digests with the index, bucket by bucket."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def append(self, entries: DataFrame) -> None:
        """Insert new digests, which must be distinct. Idempotent, so it is safe to retry even after a partial write."""
        self.merge(entries.select("digest", "keep_id"), "left_anti").write.insertInto(
            self._table
        )


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and resolve each row to the canonical document for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the batch with that text), ``kept``,
    ``text_sha256`` and ``row_key``. Texts of any length are compared byte for byte, with null treated as empty.
    A text from an earlier batch keeps its existing canonical document; otherwise the largest id is chosen, and a
    null id only if there is no other. Duplicate rows are all counted and get the same result. Reprocessing a batch
    is idempotent, so a failed job can be rerun. Other columns are ignored, and empty input returns no rows.
    """
    digest = F.unhex(F.sha2(F.coalesce("document.text", F.lit("")), 256))
    digests = materialize_with_row_ids(
        select_keyed_rows(docs).select("row_key", digest.alias("digest")), "digests"
    )
    groups = materialize(
        digests.groupBy("digest").agg(
            F.max("row_key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "digest-groups",
    )
    index.append(groups)
    canonical = materialize(
        index.merge(groups.drop("keep_id"), "inner"), "digest-owners"
    )
    resolved = HotKeys.from_sizes(groups, F.col("group_size"), "digest").join(
        digests, canonical, scatter_by=["row"]
    )
    return resolved.select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        F.col("row_key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, one per distinct text, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, index))
