"""Predicate pushdown for looking up a small set of keys in a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_KEYS = 1000


def narrowed_to(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys``, a single fixed-width column of the same name.

    A small key set becomes a pushed-down filter, which skips most of a table sorted by that key.
    Above ``MAX_LOOKUP_KEYS`` keys, the whole table is returned and the downstream join does the filtering.
    """
    (key_col,) = keys.columns
    key_values = [key for (key,) in keys.distinct().take(MAX_LOOKUP_KEYS + 1)]
    return (
        stored.filter(F.col(key_col).isin(key_values))
        if len(key_values) <= MAX_LOOKUP_KEYS
        else stored
    )
