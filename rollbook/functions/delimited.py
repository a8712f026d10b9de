"""Column expressions for parsing TSV voter rolls and formatting CSV extracts.

Spark's CSV reader applies one schema to all files, repairs stray quotes, replaces invalid bytes
and ignores errors in pruned columns. Each input file needs field-level validation against its own
header, so lines are first matched against a regex built from that header, and only valid lines
are passed to Spark's parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    from_csv,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_instr,
    replace,
    transform,
    when,
)

from rollbook.functions.columns import any_of, column
from rollbook.schema import INTEGER_COLUMNS

# A field is either double-quoted with inner quotes doubled, or unquoted with no tabs or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_TEXT_FIELD = r'(?:(?:"[^"]*+")++|[^\t"]*+)'

# An integer is an optional minus sign followed by 1 to 18 digits. It may be quoted or empty.
_INTEGER_FIELD = r'(?:"(?:-?[0-9]{1,18})?"|(?:-?[0-9]{1,18})?)'

_TSV_DIALECT = {"sep": "\t", "escape": '"', "lineSep": "\n"}


def header_names(header: str | Column) -> Column:
    """Parse and unquote header names up to the first malformed one. Empty names become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        name = when(field.startswith('"'), unescaped).otherwise(field)
        return when(name != "", name)

    terminated = concat(header, lit("\t"))
    return transform(
        regexp_extract_all(terminated, lit(rf"\G({_TEXT_FIELD})\t")), unquote
    )


def record_pattern(column_names: Sequence[str] | Column) -> Column:
    """Build a regex for a line with one field per column, validating `INTEGER_COLUMNS` values."""

    def get_field_pattern(name: Column) -> Column:
        return when(name.isin(*INTEGER_COLUMNS), _INTEGER_FIELD).otherwise(_TEXT_FIELD)

    if isinstance(column_names, Column):
        field_patterns = transform(column_names, get_field_pattern)
    else:
        # Spark can constant-fold this expression, but not one that uses a lambda.
        field_patterns = array(*(get_field_pattern(lit(name)) for name in column_names))
    return concat(lit(r"\A"), array_join(field_patterns, r"\t"), lit(r"\z"))


def matches_pattern(line: str | Column, pattern: Column) -> Column:
    """Check whether a line matches. Unlike `rlike`, this recompiles only when `pattern` changes."""
    return regexp_instr(line, pattern) == 1


def has_field_count(line: str | Column, count: Column) -> Column:
    """Check whether a line has exactly `count` well-formed fields, regardless of their values."""
    delimiter_count = greatest(count - 1, lit(0))
    return matches_pattern(
        line,
        format_string(rf"\A{_TEXT_FIELD}(?:\t{_TEXT_FIELD}){{%d}}+\z", delimiter_count),
    )


def parse_tsv_line(line: str | Column, num_fields: int) -> Column:
    """Parse a well-formed line into a struct of `num_fields` strings named `_0`, `_1` and so on.

    Values are not trimmed. Missing fields and empty fields, quoted or not, become null.
    """
    return from_csv(
        line, ", ".join(f"_{index} string" for index in range(num_fields)), _TSV_DIALECT
    )


def csv_field(value: str | Column) -> Column:
    """Format a CSV field, quoting only for a comma, quote or line break. Null becomes empty."""
    text = column(value).cast("string")
    needs_quotes = any_of(text.contains(character) for character in ',"\r\n')
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.isNull(), "").when(needs_quotes, quoted).otherwise(text)


def csv_line(fields: Column) -> Column:
    """Join an array of `csv_field` values into a CSV record with no line terminator.

    A single empty field is written as `""` because readers skip empty lines.
    """
    line = array_join(fields, ",")
    return when(line == "", '""').otherwise(line)
