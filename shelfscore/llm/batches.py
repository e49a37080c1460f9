"""Apply vectorized functions to text columns in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build a ragged byte array from non-null string or binary values."""
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_owned(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Self:
        """Build a ragged array from values and their row indices, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths()) - np.arange(len(self.values))

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and by default a batch can be tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same key."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)).tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], texts: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice exceeds ``SLICE_BYTES`` of text by at most its last row."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64) for name in texts
        )
        yield from split_by_key(batch, (np.cumsum(sizes) - sizes) // SLICE_BYTES)
    # Python workers are reused across tasks and would otherwise retain the memory Arrow has freed.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    result_ddl: str,
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace the ``texts`` columns, which must be non-null, with the columns defined by ``result_ddl``.

    ``func`` takes one Arrow array per text column and returns one sequence of the same length per new column.
    """
    limit_batch_size(df.sparkSession)
    new_fields = StructType.fromDDL(result_ddl)
    new_types = to_arrow_schema(new_fields).types
    schema = StructType([*df.drop(*texts).schema, *new_fields])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, texts):
            new_columns = map(pa.array, func(*batch.select(texts).columns), new_types)
            yield pa.record_batch(
                [*batch.drop_columns(list(texts)).columns, *new_columns], names
            )

    return df.mapInArrow(process_batches, schema)
