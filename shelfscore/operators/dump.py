"""Aggregate the lines of a file dump into one row per book, tracking lines that fail to parse.

Input lines use the schema returned by :func:`shelfscore.sources.lines.read_lines`.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscore.operators.catalog import (
    catalog_books,
    drop_reasons,
    dropped_books,
    join_metadata,
)
from shelfscore.operators.parsing import OK, parse_metadata_lines, parse_rating_lines
from shelfscore.operators.ratings import rating_totals
from shelfscore.plans.ordering import number_by_blocks
from shelfscore.plans.scratch import materialize

_LINE_COLUMNS = ("file", "line_no", "raw_line")


def _last_line() -> Column:
    return F.max_by(F.struct("line_no", "title", "authors", "year"), "position").alias(
        "last"
    )


def latest_metadata(metadata_lines: DataFrame) -> DataFrame:
    """Return all fields of each book's last valid line, with its number of valid lines (``versions``)."""
    valid_lines = parse_metadata_lines(metadata_lines).filter(F.col("status") == OK)
    books = valid_lines.groupBy("item_id").agg(
        _last_line(), F.count("*").alias("versions")
    )
    return books.select(
        "item_id", "last.line_no", "versions", "last.title", "last.authors", "last.year"
    )


def catalog_from_lines(rating_lines: DataFrame, metadata_lines: DataFrame) -> DataFrame:
    """Build a file dump's catalog as one lazy plan. Invalid data is dropped; :class:`DumpSummary` reports it."""
    totals = rating_totals(parse_rating_lines(rating_lines))
    return catalog_books(join_metadata(totals, latest_metadata(metadata_lines)))


def _aggregate_with_faults(
    parsed: DataFrame, label: str, *aggregates: Column
) -> DataFrame:
    """Aggregate valid lines by book and pass invalid lines through, in a single scan.

    If ``line_no`` is a text file position, the same scan also counts the lines in each ``split``.
    """
    keys = {name: F.col(name) for name in ("status", "item_id")}
    keys |= {name: F.when(F.col("status") != OK, F.col(name)) for name in _LINE_COLUMNS}
    if isinstance(parsed.schema["line_no"].dataType, StructType):
        parsed = parsed.withColumn(
            "split", F.explode(F.array(F.lit(None), F.col("line_no").dropFields("row")))
        )
        keys = {name: F.when(F.isnull("split"), key) for name, key in keys.items()} | {
            "split": F.col("split")
        }
        aggregates += (F.max("line_no.row").alias("last_row"),)
    grouped = parsed.groupBy(*(key.alias(name) for name, key in keys.items()))
    return materialize(grouped.agg(F.count("*").alias("lines"), *aggregates), label)


def _with_line_positions(lines: DataFrame, track_positions: bool) -> DataFrame:
    return lines.withColumn("line_no", F.col("position")) if track_positions else lines


def summarize_rating_lines(
    lines: DataFrame, track_positions: bool = False
) -> DataFrame:
    """Materialize per-book rating totals and invalid lines, optionally tracking their input positions."""
    aggregates = F.sum("rating").alias("rating_sum"), F.min("line_no").alias(
        "first_line_no"
    )
    return _aggregate_with_faults(
        parse_rating_lines(_with_line_positions(lines, track_positions)),
        "rating-digest",
        *aggregates,
    )


def summarize_metadata_lines(
    lines: DataFrame, track_positions: bool = False
) -> DataFrame:
    """Materialize each book's last valid line and all invalid lines, optionally tracking their input positions."""
    return _aggregate_with_faults(
        parse_metadata_lines(_with_line_positions(lines, track_positions)),
        "metadata-digest",
        _last_line(),
    )


def _resolve_line_numbers(faults: DataFrame, summary: DataFrame) -> DataFrame:
    """Convert one input's fault positions to line numbers. This is a no-op if they are already line numbers."""
    if "split" not in summary.columns:
        return faults
    split_sizes = summary.filter(F.isnotnull("split")).select(
        "split.*", F.col("lines").alias("size"), "last_row"
    )
    positions = faults.select("fault", "item_id", "line_no.*")
    return number_by_blocks(
        positions, split_sizes, ["file", "split_start"], "row", "line_no"
    ).select(*faults.columns)


@dataclass(frozen=True)
class DumpSummary:
    """The outputs of :func:`summarize_rating_lines` and :func:`summarize_metadata_lines`, with derived reports."""

    ratings: DataFrame
    metadata: DataFrame

    def _rated_books(self) -> DataFrame:
        is_valid = F.col("status") == OK
        totals = (
            self.ratings.filter(is_valid)
            .withColumnRenamed("lines", "rating_count")
            .drop("status", *_LINE_COLUMNS)
        )
        return join_metadata(
            totals, self.metadata.filter(is_valid).select("item_id", "last.*")
        )

    def catalog(self) -> DataFrame:
        """Build the catalog from the valid lines."""
        return catalog_books(self._rated_books())

    def dropped_books(self) -> DataFrame:
        """Return the rated books excluded from the catalog, each with a reason."""
        return dropped_books(self._rated_books())

    def bad_lines(self) -> DataFrame:
        """Return both inputs' malformed lines with a reason. Duplicate unnumbered lines in a file share a row."""
        per_input = (
            summary.filter(F.col("status") != OK).select(
                F.lit(name).alias("input"),
                *_LINE_COLUMNS,
                F.col("status").alias("reason"),
                F.col("lines").alias("copies"),
            )
            for name, summary in (("rating", self.ratings), ("metadata", self.metadata))
        )
        return reduce(DataFrame.unionByName, per_input)

    def faults(self) -> DataFrame:
        """Return all invalid lines and rated-book faults with line numbers. The summaries must track positions."""
        book_faults = self._rated_books().withColumn("fault", F.explode(drop_reasons()))
        has_metadata = F.col("line_no").isNotNull()
        per_input = []
        for name, summary, input_book_faults in (
            (
                "rating",
                self.ratings,
                book_faults.filter(~has_metadata).select(
                    "fault", "first_line_no", "item_id"
                ),
            ),
            (
                "metadata",
                self.metadata,
                book_faults.filter(has_metadata).select("fault", "line_no", "item_id"),
            ),
        ):
            invalid = summary.filter(F.col("status") != OK)
            line_faults = invalid.select(
                F.lit(f"bad_{name}_line").alias("fault"),
                "line_no",
                F.lit(None).alias("item_id"),
            )
            per_input.append(
                _resolve_line_numbers(line_faults.union(input_book_faults), summary)
            )
        return reduce(DataFrame.unionByName, per_input)
