"""Streaming deduplication state that supports arbitrarily late data.

Spark's built-in deduplication and stream-stream joins evict state older than the watermark, so they must drop
late rows. This store keeps its state in a time-ordered table instead. Each micro-batch reads only the periods
that its rows fall into, so a late row just reads older periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.plans.lookup import narrowed_to
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.sources.stored import StoredTable


class DeduplicationStore:
    """A table of a stream's distinct rows. Rows have an integer ``period``, and duplicates share a non-null ``key``.

    Rows are clustered by the low-cardinality ``kind`` columns, so scans that filter on them can skip data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        kind: Sequence[str] = (),
    ):
        self._table = StoredTable(spark, path)
        self._key = list(key)
        self._order = [*kind, "period", *(name for name in key if name not in kind)]

    def admit(
        self, batch_df: DataFrame, batch_id: int, reach: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate and store a micro-batch, returning its new rows and the related history.

        The history includes at least the rows of earlier batches within ``reach`` periods of this one.
        The call is idempotent: a batch replayed after a restart gets the same result and is not stored twice.
        """
        new_df = batch_df.distinct()
        history_df = new_df.limit(0)
        if self._table.exists():
            new_df = materialize(new_df, "batch")
            period = F.col("period")
            periods_df = new_df.select(
                F.explode(F.sequence(period - reach, period + reach)).alias("period")
            ).distinct()
            periods_df, bounds = materialize_with_metrics(
                periods_df, "periods", first=F.min(period), last=F.max(period)
            )
            seen_df = (
                narrowed_to(self._table.read(), periods_df)
                .filter(F.col("batch_id") < batch_id)
                .drop("batch_id")
            )
            new_df = new_df.join(seen_df, self._key, "left_anti").select(
                *batch_df.columns
            )
            # A backlog has too many periods for point lookups, but the range filter is still pushed down to the scan.
            history_df = seen_df.filter(period.between(bounds["first"], bounds["last"]))
        if self._table.progress() != batch_id:
            append_df = new_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            self._table.append(append_df, progress=batch_id, order=self._order)
        return (
            self._table.read_newest_part()
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id"),
            history_df,
        )
