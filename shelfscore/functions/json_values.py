"""Strict JSON parsing that preserves each value's JSON type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscore.functions.numbers import to_int

_CORRUPT_RECORD_COLUMN = "_damaged_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_fields(line: Column | str, *keys: str) -> Column:
    """Parse top-level ``keys`` into a struct of variants, or null unless the line is exactly one JSON object.

    Spark's parsers stop after the first value and ignore trailing content, so they accept two concatenated
    objects. To detect this, the line is parsed inside an array, followed by a sentinel. The sentinel holds a
    hash of the line, which the line itself cannot contain.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit('{"values":['), line, F.lit(',{"_end_mark":"'), sentinel, F.lit('"}]}')
    )

    def parse(*fields: str) -> Column:
        element_ddl = ", ".join([*fields, "_end_mark: string"])
        return F.from_json(
            wrapped,
            f"values array<struct<{element_ddl}>>, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        )

    def is_valid(parsed: Column) -> Column:
        return parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            F.get(parsed["values"], 1)["_end_mark"] == sentinel
        )

    def parse_field(key: str) -> Column:
        parsed = parse(f"{key}: variant")
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(), F.get(parsed["values"], 0)[key]
        ).alias(key)

    # A value with duplicate nested keys is valid JSON but not a valid variant, so parsing all fields at once fails.
    # The line still parses with no fields selected, so fall back to per-field parsing, leaving that value null.
    all_fields = parse(*(f"{key}: variant" for key in keys))
    fallback = F.struct(
        *map(parse_field, keys), F.lit(None).cast("string").alias("_end_mark")
    )
    return F.when(is_valid(all_fields), F.get(all_fields["values"], 0)).when(
        is_valid(parse()), fallback
    )


def json_string(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 32 bits, or null for anything else, including ``4.0`` and ``"4"``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def coerce_json_integer(value: Column) -> Column:
    """Cast a JSON number (truncated toward zero) or digit string to a 32-bit integer; null otherwise or on overflow."""
    value_type = F.schema_of_variant(value)
    is_number = value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")
    return F.when(value_type == "STRING", to_int(value.cast("string"))).when(
        is_number, value.try_cast("int")
    )


def to_join_key(line: Column | str, fields: Column, key: str) -> Column:
    """Convert a JSON string or integer field to a string join key, or null for any other type.

    A variant cannot distinguish an integer wider than 64 bits from a fractional number, so these rare
    values are reparsed from the raw line as text.
    """
    value = fields[key]
    as_text = F.from_json(line, f"{key} string", _STRICT_JSON_OPTIONS)[key]
    is_string_or_bigint = F.schema_of_variant(value).isin("STRING", "BIGINT")
    oversized_integer = F.regexp_substr(as_text, F.lit(r"\A-?[0-9]+\z"))
    return F.when(is_string_or_bigint, value.cast("string")).when(
        value.isNotNull(), oversized_integer
    )
