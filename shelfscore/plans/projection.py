"""A predicate pushdown barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns so that downstream filters reuse their values instead of re-evaluating their expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, which would parse a line
    once per reference. It does not push filters below a generator, so the values are passed through one.
    They are computed before the generator, where common subexpression elimination applies.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_values", values).select(
        *df.columns, F.inline(F.array("_values"))
    )
