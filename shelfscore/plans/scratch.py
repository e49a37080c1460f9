"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer an actual size instead of an estimate.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscore.session import is_local
from shelfscore.sources.filesystem import Folder

_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_paths", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscore-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, registered for cleanup if a scratch scope is active."""
    path = f"{shared_folder(spark)}/shelfscore-{label}-{uuid.uuid4().hex}"
    scope_paths = _paths_in_scope.get()
    if scope_paths is not None:
        scope_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. Results must be consumed inside it."""
    paths: list[str] = []
    token = _paths_in_scope.set(paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in paths:
            Folder(spark, path).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write the rows to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and return the table with its row count."""
    materialized = materialize(rows, label)
    return materialized, materialized.count()


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and return the table with the given aggregates computed over all its rows."""
    materialized = materialize(rows, label)
    (metrics,) = materialized.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).collect()
    return materialized, metrics.asDict()
