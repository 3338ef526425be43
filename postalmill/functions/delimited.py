"""Format and parse semicolon-delimited lines with built-in expressions.

Parsing follows the CSV rules of database bulk loaders, where a quote may open anywhere in a
field. Spark's CSV reader accepts quotes only at the start of a field and cannot report why it
rejected a line, so it is not used for incoming files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postalmill.functions.text import Text, null_to_empty

SEPARATOR = ";"
QUOTE = '"'

# The quantifiers are possessive, so matching neither backtracks nor recurses on long lines.
_FIELD_AND_SEPARATOR = '((?:[^;"]++|"[^"]*+")*+);'
_QUOTED_SEGMENT = '"((?:[^"]++|"")*+)"'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"


def separators_to_commas(text: Text) -> Column:
    """Replace each separator with a comma."""
    return F.replace(text, F.lit(SEPARATOR), F.lit(","))


def remove_quotes(text: Text) -> Column:
    """Remove all double quotes."""
    return F.replace(text, F.lit(QUOTE), F.lit(""))


def escape_quotes(text: Text) -> Column:
    """Escape each double quote by doubling it."""
    return F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2))


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a carriage return or a line feed."""
    return text.contains("\r") | text.contains("\n")


def has_separator_or_line_break(*values: Text) -> Column:
    """Check whether any value contains a separator or a line break. Never returns null."""
    concatenated = F.concat_ws("", *values)
    return concatenated.contains(SEPARATOR) | has_line_break(concatenated)


def needs_quotes(value: Column) -> Column:
    """Check whether the value must be quoted to round-trip unchanged. False for null."""
    return value.isNotNull() & (
        (value == "") | value.contains(QUOTE) | has_separator_or_line_break(value)
    )


def quote_if_needed(value: Column) -> Column:
    """Quote and escape the value if it would not otherwise round-trip unchanged."""
    quoted = F.concat(F.lit(QUOTE), escape_quotes(value), F.lit(QUOTE))
    return F.when(needs_quotes(value), quoted).otherwise(value)


def join_fields(*values: Column) -> Column:
    """Join values of any type into a delimited line, writing nulls as empty fields."""
    return F.concat_ws(
        SEPARATOR, *(null_to_empty(value.cast("string")) for value in values)
    )


def count_fields(line: Text) -> Column:
    """Count fields as the number of separators plus one, including separators inside quotes."""
    return _count_occurrences(line, SEPARATOR) + 1


def field_values(line: Column) -> Column:
    """Parse a line into an array of field values, or null if it has an unclosed quote.

    An unquoted empty field becomes null; a quoted one becomes an empty string.
    """
    return F.transform(_split_outside_quotes(line), _unquote)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _count_occurrences(text: Text, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(character), F.lit(""))
    )


def _split_outside_quotes(line: Column) -> Column:
    terminated = F.concat(line, F.lit(SEPARATOR))
    return F.when(~line.contains(QUOTE), F.split(line, SEPARATOR)).when(
        _count_occurrences(line, QUOTE) % 2 == 0,
        F.regexp_extract_all(terminated, F.lit(_FIELD_AND_SEPARATOR), 1),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_SEGMENT, "$1"), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return F.when(field.contains(QUOTE), unquoted).when(field != "", field)
