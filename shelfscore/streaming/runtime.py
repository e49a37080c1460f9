"""Run streaming queries and write their micro-batches to stored tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfscore.plans.partitioning import shuffle_partitions
from shelfscore.plans.scratch import scratch_scope
from shelfscore.sources.stored import StoredTable

# Applied unless already set on the session. State grows with the catalog, so it is kept off-heap.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1
_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class FileSink:
    """Appends a stream to a Parquet folder using Spark's built-in exactly-once file sink."""

    name: str
    rows: DataFrame

    def writer(self, output: str) -> DataStreamWriter:
        """Build the stream writer without starting it."""
        return self.rows.writeStream.format("parquet").option(
            "path", f"{output}/{self.name}"
        )

    def read(self, output: str) -> DataFrame:
        """Read all committed rows."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{output}/{self.name}"
        )


@dataclass(frozen=True)
class TableSink:
    """Calls ``write(table, batch, batch_id)`` once for each micro-batch of a stream's new or updated rows.

    ``write`` must make a single write with ``progress=batch_id``, which is used to detect replayed batches.
    """

    name: str
    rows: DataFrame
    write: Callable[[StoredTable, DataFrame, int], None]

    @classmethod
    def upserting(cls, name: str, rows: DataFrame, *key_columns: str) -> Self:
        """Create a sink that upserts the changed rows of each micro-batch."""
        return cls(
            name,
            rows,
            lambda table, batch, batch_id: table.upsert(
                batch, key_columns, progress=batch_id
            ),
        )

    def writer(self, output: str) -> DataStreamWriter:
        """Build the stream writer without starting it."""
        table = StoredTable(self.rows.sparkSession, f"{output}/{self.name}")
        update_writer = self.rows.writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch, batch_id: self._write_once(table, batch, batch_id)
        )

    def read(self, output: str) -> DataFrame:
        """Read the table, creating an empty one if no input file has arrived yet."""
        spark = self.rows.sparkSession
        table = StoredTable(spark, f"{output}/{self.name}")
        if not table.exists():
            self._write_once(
                table, spark.createDataFrame([], self.rows.schema), _BEFORE_FIRST_BATCH
            )
        return table.read()

    def _write_once(self, table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = table.progress()
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"the table {self.name} is ahead of its checkpoint; restore that or use a new output"
            )
        if last_batch_id == batch_id:
            # Consume the replayed batch anyway: Spark commits a batch's state only if the batch is read.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch.sparkSession):
            self.write(table, batch, batch_id)


def run_streams(
    output: str,
    every: str | None,
    result_sink: TableSink | FileSink,
    *other_sinks: FileSink,
) -> DataFrame:
    """Run the sinks concurrently under ``output`` and return the contents of the first. If one fails, all stop.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the queries run until stopped. Otherwise they
    process the files that have arrived since the last run. Either way they resume from ``<output>/checkpoints``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        with _stream_defaults(result_sink.rows.sparkSession):
            for sink in (result_sink, *other_sinks):
                writer = sink.writer(output).trigger(**trigger)
                queries.append(
                    writer.start(checkpointLocation=f"{output}/checkpoints/{sink.name}")
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
    return result_sink.read(output)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults temporarily, which is enough because a query copies the session config on start."""
    defaults = _STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
