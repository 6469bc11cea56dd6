"""Strict parsers for text fields. Spark's casts accept values ('1d', 'NaN', '2024-1') that data files must not contain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    ltrim,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A CSV field: an optional quoted part, which may contain commas, line breaks and doubled quotes, then unquoted text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,\n]*+'

# A field that all CSV parsers read identically: fully quoted or free of quotes, with no control characters except tabs.
_STRICT_CSV_FIELD_PATTERN = (
    r'(?:"(?:[^"\x00-\x08\x0a-\x1f]++|"")*+"|[^",\x00-\x08\x0a-\x1f]*+)'
)


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n"))


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd calendar date; null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a base-10 integer with an optional sign; null if invalid or outside the 64-bit range."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("long"))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark's parsers stop after the first value, so the text is wrapped in an array and followed by a sentinel, which
    must parse as the second and last element. The sentinel is the text's own hash, which it cannot contain or forge.
    """
    sentinel = md5(text)
    parsed = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(F.slice(parsed, 2, 2) == array(sentinel), lit(False))


def parse_csv_header(content: Column) -> Column:
    """Return the column names from the first line, unquoted and trimmed, ignoring any byte order mark."""
    names = split(ltrim(substring_index(content, "\n", 1), lit("\ufeff")), ",")
    return transform(
        names, lambda name: trim_whitespace(btrim(trim_whitespace(name), lit('"')))
    )


def split_csv_records(content: Column) -> Column:
    """Split CSV text into records. A line break inside quotes does not end a record."""
    quote_aware_records = regexp_extract_all(
        content, lit(rf"({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)\n?"), 1
    )
    return when(content.contains('"'), quote_aware_records).otherwise(
        split(content, "\n")
    )


def is_well_formed_record(line: Column) -> Column:
    """Check whether a line is exactly one complete, unambiguous CSV record."""
    return line.rlike(
        rf"\A{_STRICT_CSV_FIELD_PATTERN}(?:,{_STRICT_CSV_FIELD_PATTERN})*+\r?\z"
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_CSV_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')


def split_csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, stripping any trailing carriage return left by a CRLF line ending."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    line = rtrim(record, lit("\r"))
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(quote_aware_fields, unquote)).otherwise(
        split(line, ",")
    )
