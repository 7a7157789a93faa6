"""Parse typed values from raw text. Malformed input becomes null instead of raising an error.

Spark's casts are too permissive for dirty feeds: they accept ``7d`` and ``nan`` as numbers and ``2024``
as a timestamp. Input is therefore validated with a regex, and the cast only does the conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from sensorcast.functions.values import as_column, finite_or_null

# Group 1 captures the wall-clock time. A UTC offset may follow the time of day, but is ignored.
_TIMESTAMP_PATTERN = r"^ *((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?|(?= *\z)))(?:Z|[+-]\d\d:\d\d)? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_CSV_FIELD_PATTERN = r',( *"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
_QUOTED_PATTERN = r'(?s)^ *"(.*)" *\z'


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime as wall-clock time; a date without a time becomes midnight."""
    return nullif(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def is_blank(text: Column) -> Column:
    return text.isNull() | (trim(text) == "")


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into a variable-length array of fields; quoted fields keep their quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))


def unquote(field: Column) -> Column:
    return replace(regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"'))


def parse_json_document(text: Column | str) -> Column:
    """Parse ``text`` into a variant array whose first element is its JSON value; see ``is_single_json_object``.

    Spark's JSON readers stop after the first value and ignore trailing content. Wrapping the text in an
    array that ends with the text's own hash as a sentinel forces them to consume the entire input.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_single_json_object(text: Column | str, document: Column | str) -> Column:
    """Check whether ``text``, parsed into ``document``, is exactly one JSON object."""
    no_trailing_content = try_variant_get(document, "$[1]", "bigint").eqNullSafe(
        xxhash64(text)
    )
    return no_trailing_content & as_column(text).rlike(r"^\s*\{")


def format_order(order: Column | str) -> Column:
    """Format a model order as it appears in the run log, such as ``(1, 1, 0)``."""
    return concat(
        lit("("), array_join(as_column(order).cast("array<string>"), ", "), lit(")")
    )


def parse_order(text: Column | str, length: int) -> Column:
    """Parse a parenthesized tuple of exactly ``length`` integers into an array, ignoring spaces."""
    text = as_column(text)
    elements_pattern = ",".join([r" *\d+ *"] * length)
    numbers = array_compact(
        regexp_extract_all(text, lit(r"(\d+)")).try_cast("array<int>")
    )
    return when(
        text.rlike(rf"^ *\({elements_pattern}\) *\z") & (size(numbers) == length),
        numbers,
    )
