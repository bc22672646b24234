"""Tests for column expression helpers on deliberately malformed input."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from docketry.functions import csv, dates, text
from tests.rows import frame


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn("value")).collect()) == expected


def test_label_trims_spaces_but_preserves_tabs(spark):
    assert_maps(
        spark, text.label, {" a b ": "a b", "\tx ": "\tx", "  ": "", None: None}
    )


def test_blank_labels_use_default(spark):
    expected = {None: "Open", "": "Open", "  ": "Open", "\t": "\t", "open": "open"}
    assert_maps(spark, lambda col_name: text.label(col_name, default="Open"), expected)


def test_title_case_splits_words_only_on_spaces(spark):
    expected = {
        "SOUTH  EAST": "South  East",
        "NORTH_VARROW": "North_varrow",
        "carrow-ON-tace": "Carrow-on-tace",
        "ōVREN ÉLAN": "Ōvren Élan",
        "\tOskerby": "\toskerby",
    }
    assert_maps(spark, lambda col_name: text.label(col_name, title=True), expected)


def test_is_blank_never_returns_null(spark):
    assert_maps(
        spark, text.is_blank, {None: True, "": True, " ": True, "\t": False, "a": False}
    )


def test_normalisation_preserves_accents(spark):
    assert_maps(spark, text.folded_label, {"\tNorth_Varrow É": "northvarrowé", "_": ""})
    assert_maps(spark, text.folded_id, {" a_1\t": "A_1"})


def test_shape_returns_format_pattern(spark):
    assert_maps(spark, text.shape, {"1 März 2025": "9 a 9999", "N/A ": "a/a "})


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_strict_date_parses_only_valid_dates_in_exact_format(
    spark, configure, ansi, policy
):
    configure("spark.sql.ansi.enabled", ansi)
    configure("spark.sql.legacy.timeParserPolicy", policy)
    out_of_range = [
        "29/02/2023",
        "31/04/2024",
        "00/01/2024",
        "01/13/2024",
        "01/01/0000",
    ]
    malformed = [
        "1/2/2024",
        "01/02/24",
        "2024-02-01",
        "01/02/2024 ",
        "01/02/2024\n",
        "",
        None,
    ]
    valid = {
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date.min,
        "31/12/9999": date.max,
    }
    assert_maps(
        spark, dates.strict_date, {**valid, **dict.fromkeys(out_of_range + malformed)}
    )


def test_timestamps_are_parsed_as_timezone_naive(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/London")
    malformed = [
        "01/02/2024 9:05",
        "01/02/2024 09:05:10",
        "01/02/2024 24:00",
        "01/02/2024T09:05",
    ]
    in_dst_gap = {"30/03/2025 01:30": datetime(2025, 3, 30, 1, 30)}
    assert_maps(spark, dates.strict_stamp, {**in_dst_gap, **dict.fromkeys(malformed)})


def test_date_keys_round_trip(spark):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(731)] + [
        date(1582, 10, 10),
        date.max,
    ]
    keys = {day: int(day.strftime("%Y%m%d")) for day in days}
    assert_maps(spark, dates.date_key, keys, "date")
    assert_maps(spark, dates.day_of_key, {key: day for day, key in keys.items()}, "int")


def test_invalid_date_keys_return_null(spark):
    keys = [
        20230229,
        20240100,
        20240132,
        20240199,
        20241301,
        2024011,
        -20240101,
        2**31 - 1,
        None,
    ]
    assert_maps(spark, dates.day_of_key, dict.fromkeys(keys), "int")


LINES = {
    "a,b,c": ("a", "b", "c"),
    '"a,b","",c': ("a,b", None, "c"),
    '"",b': (None, "b", None),
    " , ,": (" ", " ", None),
    ",b,c,d": (None, "b", "c"),
    '"a\\",b': ("a\\", "b", None),
    '"a""b"': ('a"b', None, None),
    "#a": ("#a", None, None),
    "\t": ("\t", None, None),
}


def test_parse_csv_line_extracts_fields(spark):
    assert_maps(spark, lambda col_name: csv.parse_csv_line(col_name, "abc"), LINES)


def test_extract_first_field_matches_csv_parser(spark):
    def get_first_field(col_name):
        return csv.extract_first_field(
            col_name, csv.parse_csv_line(col_name, "abc")["a"]
        )

    assert_maps(
        spark, get_first_field, {line: fields[0] for line, fields in LINES.items()}
    )


def test_count_fields_ignores_quoted_commas(spark):
    expected = {"": 1, ",,": 3, '"a,b",c': 2, 'a,"b,c': 2, '"a""b,",é': 2}
    assert_maps(spark, lambda col_name: csv.count_fields(F.col(col_name)), expected)


def test_header_names_are_normalised(spark):
    expected = {
        csv.BYTE_ORDER_MARK + '"CaseID",,"A,b"': ["caseid", "", "a,b"],
        "": [""],
    }
    assert_maps(spark, csv.header_names, expected)
