"""Expressions over delimited text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one CSV field: either quoted, with inner quotes doubled, or unquoted, with no commas or quotes.
# Possessive quantifiers prevent backtracking and stack overflow on very long fields.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def split_leading_fields(line: Column, count: int) -> Column:
    """Return the first ``count`` comma-separated fields and the unsplit remainder. Quotes are treated as literals."""
    return F.split(line, ",", count + 1)


def is_csv_row(line: Column, field_count: int) -> Column:
    """Check whether the line consists of exactly ``field_count`` well-formed CSV fields."""
    return line.rlike(
        r"\A" + ",".join([f"(?:{CSV_FIELD_PATTERN})"] * field_count) + r"\z"
    )


def parse_csv_fields(line: Column) -> Column:
    """Parse a line into an array of unquoted fields. The line must pass ``is_csv_row``."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def line_hash(line: Column) -> Column:
    """Return Java's ``String.hashCode`` (32-bit ``31 * h + unit`` over UTF-16 code units) as a decimal string."""
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), line)
