"""Shared column expressions for sanitising text, splitting words and parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with U+FFFD, keeping the column name."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z; empty if absent."""
    return F.translate(
        F.regexp_extract(url, URL_PATTERN, 1), UPPER_CASE, UPPER_CASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(url, URL_PATTERN, 2)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a surrogate key that distinguishes documents with null or duplicate ids."""
    return F.xxhash64("doc_id", sanitise_text()).alias("row_key")
