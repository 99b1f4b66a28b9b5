"""Strict JSON parsing. Spark's parsers stop after the first value and ignore any trailing content."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

from moodtape.functions.columns import ColumnOrName, as_column

# Spark's size limit for a single variant value.
MAX_DOCUMENT_BYTES = 128 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_single_value(
    text: ColumnOrName, open_bracket: str, ddl: str, sentinel_format: str
) -> Column:
    """Parse ``text`` as type ``ddl`` in one pass, if it is a single value that starts with ``open_bracket``.

    The text is wrapped in an array, followed by a sentinel: ``sentinel_format`` filled in with the text's hash,
    which the text itself can't contain. The parser only reaches the sentinel as the second element if the text
    is exactly one well-formed value.
    """
    digest = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, format_string(f",{sentinel_format}]", digest))
    parsed = from_json(
        when(as_column(text).rlike(rf"\A\s*\{open_bracket}"), wrapped),
        f"array<{ddl}>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            (size(values) == 2) & get(values, 1).cast("string").contains(digest),
            get(values, 0),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON object as a variant, or return null. See ``allow_duplicate_keys``."""
    return _parse_single_value(text, "{", "variant", "%s")


def parse_json_records(text: ColumnOrName, ddl: str, text_field: str) -> Column:
    """Parse exactly one well-formed JSON array, or return null. The records in ``ddl`` must have ``text_field``."""
    return _parse_single_value(text, "[", ddl, f'[{{"{text_field}": "%s"}}]')


def parse_json_value(text: Column) -> Column:
    """Parse JSON that is known to be well-formed as a variant. Raises if it exceeds the variant size limit."""
    wrapped = from_json(
        concat(lit("["), text, lit("]")), "array<variant>", _STRICT_JSON_OPTIONS
    )
    error_message = format_string(
        "a JSON value of %d bytes is more than Spark can hold", octet_length(text)
    )
    return when(text.isNotNull(), coalesce(get(wrapped, 0), raise_error(error_message)))


def json_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    return to_json(value).try_cast("double")
