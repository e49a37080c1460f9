"""Read and write web pages as WARC archives with one gzip member per record."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscore.llm.batches import slice_batches
from shelfscore.llm.documents import materialize_with_row_ids, sanitize_text
from shelfscore.llm.warc_records import (
    format_record,
    gzip_member,
    labelled_sha1,
    read_records,
)
from shelfscore.plans.scratch import materialize_with_count
from shelfscore.plans.skew import HotKeys, broadcast_if_small, salted_join
from shelfscore.sources.filesystem import Folder

_RECORD_SCHEMA = "file string, offset bigint, status string, headers map<string, string>, payload binary"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_BLOCKS_PER_FILE = 32


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 32 << 20,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response`` record and the rest
    become ``revisit`` records that refer to it. Null ids sort last, and rows with the same id and payload get the
    same record type and record id. A missing URL defaults to ``about:blank``, and characters that are invalid in a
    URI are percent-encoded. Pages are never truncated. Other columns are ignored, and empty input produces an
    archive with no records.

    Files are not splittable, so the writer rolls over after about ``file_bytes``, regardless of partition size.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )
    groups = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    duplicates, count = materialize_with_count(
        groups.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("size")
        ).where(F.col("size") > 1),
        "payloads",
    )
    hot_keys = HotKeys.from_sizes(duplicates, F.col("size"), "sha256")
    first_ids = duplicates if hot_keys else broadcast_if_small(duplicates, count)
    joined = hot_keys.join(
        hashed_pages, first_ids, scatter_by=["page_id", "url"], how="left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date)
            for batch in slice_batches(batches, ["payload"])
            for page in batch.to_pylist()
        )
        for block in _concat_into_blocks(
            map(gzip_member, records), file_bytes // _BLOCKS_PER_FILE
        ):
            yield pa.record_batch(
                {"block": pa.array([_strip_trailing_zero(block)], pa.binary())}
            )

    # Spark's text writer supports any file system and commits each task exactly once. It writes bytes unchanged and
    # appends a line separator to each row, which here restores the trailing zero byte of the block's last gzip member.
    blocks = joined.mapInArrow(compress, "block binary").select(
        F.col("block").cast("string")
    )
    blocks.write.option("maxRecordsPerFile", _BLOCKS_PER_FILE).text(
        output_dir, compression="none", lineSep="\0"
    )
    output_folder = Folder(pages.sparkSession, output_dir)
    for name in output_folder.names():
        if name.startswith("part-"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _concat_into_blocks(members: Iterable[bytes], block_bytes: int) -> Iterator[bytes]:
    """Concatenate whole gzip members into blocks, flushing each block once it reaches ``block_bytes``."""
    block = bytearray()
    for member in members:
        block += member
        if len(block) >= block_bytes:
            yield bytes(block)
            block.clear()
    if block:
        yield bytes(block)


def _strip_trailing_zero(block: bytes) -> bytes:
    """Strip the block's trailing zero byte, which the writer's line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero for sizes of
    16 MiB or more, in which case an empty member is appended first.
    """
    return block[:-1] if block[-1] == 0 else block + gzip_member(b"")[:-1]


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{page['sha256'].hex()}').urn}>"

    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": labelled_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = make_record_id(page["first_id"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(headers, http_header if is_revisit else http_header + payload)


def read_warc(
    spark: SparkSession, path: str, stream_above: int = 128 << 20
) -> DataFrame:
    """Read the ``*.warc.gz`` records at ``path`` as ``file``, ``offset``, ``status``, ``headers`` and ``payload``.

    Files are read in parallel, each one sequentially. Lengths and digests are validated, and an invalid record is
    returned with its error in ``status`` (see ``Record``). The payload of an HTTP message is its body. Spark loads
    files of up to ``stream_above`` bytes; larger ones are streamed by PyArrow, which must support their file system.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(name)
            ) as file:
                for record in read_records(file):
                    rows.append({"file": name, **vars(record)})
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    small_files = files.where(F.col("length") <= stream_above).select("path", "content")
    large_files = files.where(F.col("length") > stream_above).select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        parse, schema
    )


def _open(hadoop_path: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(quote(hadoop_path.replace("s3a://", "s3://"), "/:@"))
    return fs.open_input_file(path)


def page_inventory(records: DataFrame) -> DataFrame:
    """Extract one row of page metadata per :func:`read_warc` record, resolving revisits to their responses.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (without the algorithm prefix), ``record_type``,
    ``refers_to`` (the page id of a revisit's response), ``url`` and ``status``. A revisit whose response is missing,
    is invalid or has a different digest gets the status ``dangling_revisit``, with null ``payload_bytes`` and
    ``refers_to``.
    """
    headers = F.col("headers")
    entries = materialize_with_row_ids(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("response_id"),
            headers["warc-target-uri"].alias("url"),
            "status",
        ),
        "warc-entries",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    is_valid = F.col("status") == "ok"
    responses = (
        entries.where(~is_revisit & is_valid)
        .groupBy(F.col("record_id").alias("response_id"), "payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = entries.where(is_revisit).drop("payload_bytes")
    resolved = salted_join(
        revisits,
        responses,
        ["response_id", "payload_digest"],
        scatter_by=["row"],
        how="left",
    )
    status = F.when(is_valid & F.isnull("payload_bytes"), "dangling_revisit").otherwise(
        F.col("status")
    )
    pages = entries.where(~is_revisit).unionByName(
        resolved.withColumn("status", status), allowMissingColumns=True
    )
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "status",
    )
