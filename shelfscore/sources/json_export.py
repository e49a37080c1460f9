"""Export results as JSON Lines files and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscore.plans.projection import with_columns_no_pushdown
from shelfscore.sources.lines import read_lines, write_lines
from shelfscore.sources.versions import Version, VersionedFolder


def _json_value(name: str) -> Column:
    """Serialize a column as JSON. ``to_json`` needs a complex type, so wrap it in an array and strip the brackets."""
    return F.regexp_extract(F.to_json(F.array(name)), r"(?s)\A\[(.*)\]\z", 1)


def _wrap_in_brackets(elements: Column | str) -> Column:
    return F.concat(F.lit("["), elements, F.lit("]"))


def _publish(df: DataFrame, json_line: Column, path: str) -> str:
    versions = VersionedFolder(df.sparkSession, path)
    return versions.publish(
        lambda folder: write_lines(df.select(json_line), folder),
        schema=df.schema.jsonValue(),
    ).path


def _decode(
    version: Version, lines_df: DataFrame, json_array: Column, *passthrough_cols: Column
) -> DataFrame:
    fields = enumerate(StructType.fromJson(version.notes["schema"]))
    decoded_cols = (
        F.get("elements", index).cast(field.dataType).alias(field.name)
        for index, field in fields
    )
    return with_columns_no_pushdown(
        lines_df, elements=F.from_json(json_array, "array<string>")
    ).select(*passthrough_cols, *decoded_cols)


def export_json(df: DataFrame, path: str) -> str:
    """Publish rows as positional JSON arrays, preserving row order, and return the output directory."""
    return _publish(
        df, _wrap_in_brackets(F.concat_ws(",", *map(_json_value, df.columns))), path
    )


def read_json_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows last published by :func:`export_json`, in no particular order."""
    version = VersionedFolder(spark, path).current()
    return _decode(version, read_lines(spark, version.path), F.col("raw_line"))


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest :func:`export_json` output as ``place``, ``json_line`` and the decoded columns."""
    version = VersionedFolder(spark, path).current()
    line_no = F.col("line_no")
    json_line = F.col("raw_line")
    lines_df = read_lines(spark, version.path, numbered=True)
    return _decode(
        version,
        lines_df,
        json_line,
        line_no.alias("place"),
        json_line.alias("json_line"),
    )


def export_json_values(df: DataFrame, path: str) -> str:
    """Publish a single column as one bare JSON value per line and return the output directory."""
    (col_name,) = df.columns
    return _publish(df, _json_value(col_name), path)


def read_json_values(spark: SparkSession, path: str) -> DataFrame:
    """Read the column last published by :func:`export_json_values`."""
    version = VersionedFolder(spark, path).current()
    return _decode(
        version, read_lines(spark, version.path), _wrap_in_brackets("raw_line")
    )
