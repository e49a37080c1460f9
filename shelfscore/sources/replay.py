"""Split an archived table into consecutive batches to backfill an incremental job."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUANTILE_ERROR = 0.01


def split_at(
    df: DataFrame, split_key: Column, cutoffs: Sequence[object]
) -> list[DataFrame]:
    """Split rows into ``len(cutoffs) + 1`` ranges of a non-null ``split_key``, with inclusive lower bounds."""
    bound_conditions = [
        F.lit(True),
        *(split_key >= F.lit(cutoff) for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        df.filter(reaches_lower & ~reaches_upper)
        for reaches_lower, reaches_upper in pairwise(bound_conditions)
    ]


def split_evenly(df: DataFrame, order_col: str, num_batches: int) -> list[DataFrame]:
    """Split all rows into consecutive batches of roughly equal size by a non-null numeric or timestamp column."""
    split_key = F.col(order_col).cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = df.select(split_key.alias("position")).approxQuantile(
        "position", probabilities, _QUANTILE_ERROR
    )
    return split_at(df, split_key, cutoffs or [0.0] * len(probabilities))
