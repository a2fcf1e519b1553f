"""Test reading, parsing and writing review lines. All lines, including the malformed ones, are synthetic."""

import gzip
import math

import pytest
from pyspark.errors import PySparkException

from fairstars.jobs.transfer import export_reviews, load_review_files
from fairstars.sources.text import (
    flag_malformed,
    parse_reviews,
    scan_review_lines,
    validate_lines,
)
from tests.support import assert_rows, make_df, collect_rows

WELL_FORMED_LINES = {
    "A,u1,5,1": ("A", "u1", 5.0, 1),
    'A,u1,5.0,1,extra,"more, still"': ("A", "u1", 5.0, 1),
    "A,u1,5.0,1,": ("A", "u1", 5.0, 1),
    ",,5.0,1": ("", "", 5.0, 1),
    '"A", u1,5.0,1': ('"A"', " u1", 5.0, 1),
    "007,u1,\t5.0 ,+01": ("007", "u1", 5.0, 1),
    "A,u1,9.5,-1": ("A", "u1", 9.5, -1),
    "A,u1,5f,1": ("A", "u1", 5.0, 1),
    "A,u1,-.5E+1D,-9223372036854775808": ("A", "u1", -5.0, -(2**63)),
    "A,u1, +NaN,1": ("A", "u1", math.nan, 1),
    "A,u1,-Infinity ,1": ("A", "u1", -math.inf, 1),
}

MALFORMED_LINES = [
    "",
    "ProductID,UserID,Rating,Timestamp",
    "A,u1,5.0",
    "A,u1,5.0,",
    "A,u1,,1",
    "A,u1,.,1",
    "A,u1,inf,1",
    "A,u1,nan,1",
    "A,u1,NaNf,1",
    "A,u1,5.0,1.5",
    "A,u1,5.0, 1",
    "A,u1,5.0,9223372036854775808",
    '"A,B",u1,5.0,1',
]


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "value string")


def test_parses_all_valid_line_formats(spark):
    assert_rows(
        parse_reviews(make_lines_df(spark, WELL_FORMED_LINES)),
        WELL_FORMED_LINES.values(),
    )


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_parse_error_reports_malformed_line_even_if_invalid_field_is_unused(
    spark, line
):
    with pytest.raises(PySparkException) as exc_info:
        parse_reviews(make_lines_df(spark, ["A,u1,5,1", line])).select(
            "product_id"
        ).collect()
    assert f"Malformed review line: '{line}'" in str(exc_info.value)


def test_flag_malformed_matches_strict_parsing(spark):
    flagged = flag_malformed(
        make_lines_df(spark, [*WELL_FORMED_LINES, *MALFORMED_LINES]), "value"
    )
    assert_rows(
        flagged,
        [
            (line, line in MALFORMED_LINES)
            for line in [*WELL_FORMED_LINES, *MALFORMED_LINES]
        ],
    )


def test_validation_reports_first_failed_check(spark):
    statuses = {
        "A,u1,five": "too_few_fields",
        "A,u1,NaN,never": "bad_rating",
        "A,u1,80,never": "bad_ts",
        "A,u1,1e999,1": "out_of_range",
        "A,u1,4,5,1": "accepted",
    }
    validated = validate_lines(make_lines_df(spark, statuses), "value")
    assert_rows(validated.select("value", "status"), statuses.items())
    assert collect_rows(validated.drop("value", "status").dropna(how="all")) == [
        ("A", "u1", 4.0, 5)
    ]


def test_scans_files_directories_and_globs_with_any_line_ending(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "a.csv").write_bytes(b' one \r\n\n"two"\rthree')
    (tmp_path / "nested" / "b.csv.gz").write_bytes(gzip.compress("café\n".encode()))
    plain_rows = [(" one ",), ("",), ('"two"',), ("three",)]
    gzip_rows = [("café",)]

    assert_rows(scan_review_lines(spark, str(tmp_path / "a.csv")), plain_rows)
    assert_rows(scan_review_lines(spark, str(tmp_path / "*" / "*.gz")), gzip_rows)
    assert_rows(scan_review_lines(spark, str(tmp_path)), plain_rows + gzip_rows)


def test_load_is_idempotent_and_fails_atomically_on_malformed_line(spark, tmp_path):
    (tmp_path / "good.csv").write_text("A,u1,5,1\n")
    (tmp_path / "bad.csv").write_text("B,u1,5,1\nB,u2,5,yesterday\n")
    table_path = str(tmp_path / "table")
    for _attempt in range(2):
        assert_rows(
            load_review_files(spark, str(tmp_path / "good.csv"), table_path, load_id=0),
            [("A", "u1", 5.0, 1)],
        )

    with pytest.raises(Exception, match="B,u2,5,yesterday"):
        load_review_files(spark, str(tmp_path / "*.csv"), table_path, load_id=1)
    assert spark.read.parquet(table_path).count() == 1


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_export_preserves_values_and_flags_unexportable_rows(
    spark, tmp_path, compression
):
    id_with_bom = "\N{ZERO WIDTH NO-BREAK SPACE}A"
    exportable = [(id_with_bom, "u", 1.0, 1)] * 3 + [
        *WELL_FORMED_LINES.values(),
        (" A ", "'", 0.1 + 0.2, 0),
        ("A", "u", 1e-300, 0),
    ]
    unexportable = [("A,B", "u", 1.0, 1), ("A", "u\r", 1.0, 1), ("A\n", "u", 1.0, 1)]
    unexportable += [(None, "u", 1.0, 1), ("A", "u", 1.0, None)]
    exported = export_reviews(
        make_df(spark, exportable + unexportable), str(tmp_path), compression
    )
    assert_rows(
        exported,
        [(*row, True) for row in exportable] + [(*row, False) for row in unexportable],
    )
