"""Tests for parsing individual quote and symbol lines. All lines, valid or malformed, are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tapewatch.functions.text import line_hash
from tapewatch.operators.quotes import parse_quotes, rejected_lines
from tapewatch.operators.symbols import (
    get_current_names,
    parse_directory_entries,
    parse_name_lines,
    build_name_versions,
)
from tapewatch.plans.inputs import read_quote_lines
from tests.archives import BAD_QUOTE_LINES
from tests.compare import collect_sorted


def make_lines_df(spark, *lines):
    rows = [
        (line_id, datetime(2021, 1, line_id), line)
        for line_id, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, received_at timestamp_ntz, line string"
    )


def test_parse_quotes_preserves_local_date_and_ignores_extra_fields(spark):
    lines_df = make_lines_df(
        spark, "2020-01-31T23:30:00.000-05:00,1.5,2,1,1.7,1.6,100, aAa ,note,7"
    )
    assert collect_sorted(parse_quotes(lines_df.select("line"))) == [
        (date(2020, 1, 31), 1.5, 2.0, 1.0, 1.7, 1.6, 100.0, " aAa ")
    ]


def test_invalid_lines_are_rejected_with_first_failure_reason(spark):
    lines_df = make_lines_df(spark, *BAD_QUOTE_LINES)
    assert (
        dict(collect_sorted(rejected_lines(lines_df), "line", "reason"))
        == BAD_QUOTE_LINES
    )
    assert parse_quotes(lines_df).isEmpty()


def test_every_line_is_either_parsed_or_rejected(spark, odd_archive):
    lines_df = read_quote_lines(spark, odd_archive)
    output_ids = collect_sorted(parse_quotes(lines_df), "line_id") + collect_sorted(
        rejected_lines(lines_df), "line_id"
    )
    assert sorted(output_ids) == collect_sorted(lines_df, "line_id")


def test_line_hash_uses_utf16_code_units_and_wraps_on_overflow(spark):
    hashes = {
        "": "0",
        "abc": "96354",
        "a\U0001f600": "1866116",
        "polygenelubricants": "-2147483648",
    }
    assert (
        dict(
            collect_sorted(
                make_lines_df(spark, *hashes).select(
                    "line", line_hash(F.col("line")).alias("hash")
                )
            )
        )
        == hashes
    )


def test_current_names_use_latest_line_and_split_on_every_comma(spark):
    lines_df = make_lines_df(
        spark,
        "Y,A,Old,x",
        "Y,A,,x",
        'Y,B,"Acme, Inc.",x',
        "Y,C,Semi;Colon",
        "Y,C",
        "Y,,Nobody",
        None,
    )
    assert collect_sorted(get_current_names(lines_df)) == [
        ("A", "Not Found", 2),
        ("B", '"Acme', 3),
        ("C", "Semi;Colon", 4),
    ]


def test_directory_parses_quoted_csv_and_ignores_malformed_lines(spark):
    lines_df = make_lines_df(
        spark,
        'Y,A,"Acme, ""Prime""",,Y,007',
        'Y,A,"Unclosed,NORTH,N,1',
        "Y,B,,NORTH,n,1234567890",
    )
    assert collect_sorted(parse_directory_entries(lines_df)) == [
        ("A", 'Acme, "Prime"', None, True, 7),
        ("B", "Not Found", "NORTH", None, None),
    ]


def test_name_versions_collapse_only_consecutive_duplicates(spark):
    versions_df = build_name_versions(
        parse_name_lines(
            make_lines_df(spark, "Y,A,One", "Y,A,One", "Y,A,Two", "Y,A,One")
        )
    )
    assert collect_sorted(versions_df) == [
        ("A", 1, "One", datetime(2021, 1, 1), datetime(2021, 1, 3)),
        ("A", 2, "Two", datetime(2021, 1, 3), datetime(2021, 1, 4)),
        ("A", 3, "One", datetime(2021, 1, 4), None),
    ]
