"""Parquet result tables with atomic replace, append and upsert."""

from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscore.sources.versions import Version, VersionedFolder

DELETED = "deleted"
# Compact change sets once there are more than this many, to keep reads cheap.
MAX_CHANGE_SETS = 12
APPENDS_PER_MERGE = 8


class StoredTable:
    """A table backed by a :class:`VersionedFolder`.

    Every write may include ``progress``, such as the deliveries or the micro-batch that it covers. It is
    committed atomically with the rows, so a restarted job can tell exactly what has been applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.latest() is not None

    def progress(self) -> Any:
        """Return the ``progress`` of the latest commit, or None."""
        latest = self._versions.latest()
        return latest.notes["progress"] if latest else None

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        base, *deltas = self._live_versions()
        if deltas and deltas[-1].notes["mode"] == "upsert":
            key = deltas[-1].notes["key"]
            return _apply_changes(
                self._scan(base),
                _get_latest_per_key([self._scan(version) for version in deltas], key),
                key,
            )
        return self._scan(base, *deltas)

    def read_newest_part(self) -> DataFrame:
        """Read the rows of the latest append, along with any rows compacted into the same part."""
        return self._scan(self._versions.current())

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), progress: Any = None
    ) -> None:
        """Replace the table's entire contents with ``df``."""
        self._write(df, partition_by, mode="replace", progress=progress)

    def append(
        self, df: DataFrame, progress: Any = None, order: Sequence[str] = ()
    ) -> None:
        """Append rows to an unkeyed table, sorted by ``order`` to enable file and page skipping.

        Compaction is tiered: ``APPENDS_PER_MERGE`` parts at the same level are merged into one. The part count
        and write amplification therefore grow only logarithmically with the number of appends.
        New parts are sorted within partitions, so their rows are computed only once. Merged parts are sorted globally.
        """
        # The shuffle puts the sort in its own stage, so it does not share task memory with the upstream computation.
        part_df = df.repartition(*order).sortWithinPartitions(*order) if order else df
        self._write(part_df, mode="append", merges=0, progress=progress)
        for level in count():
            live_versions = self._live_versions()
            older, candidates = (
                live_versions[:-APPENDS_PER_MERGE],
                live_versions[-APPENDS_PER_MERGE:],
            )
            if [version.notes.get("merges") for version in candidates] != [
                level
            ] * APPENDS_PER_MERGE:
                return
            merged_df = (
                self._scan(*candidates).orderBy(*order)
                if order
                else self._scan(*candidates)
            )
            parent_name = older[-1].name if older else None
            self._write(
                merged_df,
                mode="append",
                merges=level + 1,
                follows=parent_name,
                progress=progress,
            )

    def upsert(
        self, changes_df: DataFrame, key: Sequence[str], progress: Any = None
    ) -> None:
        """Upsert one row per non-null key, or delete the key if the optional ``deleted`` column is true.

        Only the changes are written. They are compacted into the base once they have grown as large
        as the base, so write cost scales with the size of the changes rather than the table.
        """
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        if not self.exists():
            self.replace(_drop_deleted(changes_df), progress=progress)
            return
        self._write(changes_df, mode="upsert", key=list(key), progress=progress)
        base, *deltas = self._live_versions()
        if len(deltas) > MAX_CHANGE_SETS:
            self._compact(base, deltas, key, progress)

    def obsolete_paths(self) -> list[str]:
        """List superseded and abandoned version directories, which a retention job may remove."""
        live_names = [version.name for version in self._live_versions()]
        obsolete_names = (
            name
            for name in self._versions.names()
            if name < live_names[-1] and name not in live_names
        )
        return [f"{self._versions.folder.path}/{name}" for name in obsolete_names]

    def _compact(
        self,
        base: Version,
        deltas: Sequence[Version],
        key: Sequence[str],
        progress: Any,
    ) -> None:
        """Compact the deltas into either one change set that ``follows`` the base, or a new base."""
        merged_df = _get_latest_per_key(
            [self._scan(version) for version in deltas], key
        )
        get_size = self._versions.folder.size
        if sum(get_size(version.name) for version in deltas) < get_size(base.name):
            changes_df = merged_df.sortWithinPartitions(*key)
            self._write(
                changes_df,
                mode="upsert",
                key=list(key),
                follows=base.name,
                progress=progress,
            )
        else:
            self.replace(
                _apply_changes(self._scan(base), merged_df, key).sortWithinPartitions(
                    *key
                ),
                progress=progress,
            )

    def _live_versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        live_versions = []
        version = self._versions.current()
        while version:
            live_versions.append(version)
            if version.notes["mode"] == "replace":
                break
            if "follows" in version.notes:
                version = version.notes["follows"] and self._versions.get(
                    version.notes["follows"]
                )
            else:
                version = self._versions.before(version)
        return live_versions[::-1]

    def _scan(self, *versions: Version) -> DataFrame:
        schema = StructType.fromJson(versions[-1].notes["schema"])
        df = self._spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )
        return df.select(*schema.names)

    def _write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> None:
        writer = df.write.partitionBy(*partition_by)
        self._versions.publish(writer.parquet, schema=df.schema.jsonValue(), **metadata)


def _get_latest_per_key(
    change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    sequenced_dfs = (
        df.withColumn("_number", F.lit(seq_no)) for seq_no, df in enumerate(change_sets)
    )
    values = F.struct(*(name for name in change_sets[0].columns if name not in key))
    latest_df = (
        reduce(DataFrame.unionByName, sequenced_dfs)
        .groupBy(*key)
        .agg(F.max_by(values, "_number").alias("_newest"))
    )
    return latest_df.select(*key, "_newest.*")


def _drop_deleted(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(DELETED)).drop(DELETED)


def _apply_changes(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return (
        base_df.join(changes_df, list(key), "left_anti")
        .select(*base_df.columns)
        .unionByName(_drop_deleted(changes_df))
    )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df, partition_by)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a table published by one of the jobs."""
    return StoredTable(spark, path).read()
