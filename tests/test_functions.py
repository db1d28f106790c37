import json
import random
from datetime import datetime

import pytest

from fundwright.functions import dates, text
from fundwright.functions.json_text import get_string_field, with_json_object
from fundwright.functions.money import safe_divide
from tests.support import configured, day, make_df, instant, rows


def evaluate_expression(expression, values, data_type="string"):
    input_df = make_df(f"n int, x {data_type}", enumerate(values))
    return [value for _, value in rows(input_df.selectExpr("n", f"{expression} AS y"))]


def assert_expression_results(expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate_expression(expression, cases, data_type))) == cases


def test_extract_parenthesized_code_uses_first_complete_pair():
    cases = {
        "Fund ( A1 )": "A1",
        "Fund (A) (B)": "A",
        "Fund ((A))": "(A",
        ") stray (B)": "B",
        "Two\nlines ( C\t)": " C\t",
        "Empty ()": "",
        "Unclosed (A": None,
        "": None,
        None: None,
    }
    assert_expression_results(text.extract_parenthesized_code("x"), cases)


def test_paths_split_at_last_slash():
    assert_expression_results(
        text.extract_directory("x"),
        {"a/b/c": "a/b/", "a/b/": "a/b/", "c": "/", "": "/"},
    )
    assert_expression_results(
        text.extract_file_name("x"), {"a/b/c": "c", "a/b/": "", "c": "c", None: None}
    )


def test_parse_iso_date_rejects_invalid_dates_and_other_formats():
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29T10",
        "2024-02-29\n",
        "2024",
        "0000-01-01",
        "",
    ]
    assert_expression_results(
        text.parse_iso_date("x"),
        {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid_dates)},
    )


def test_string_literal_round_trips_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "{braces}",
        "é\n%_",
        "\\u0041",
    ]
    literals = [text.string_literal(value) for value in values]
    assert list(spark.range(1).selectExpr(*literals).first()) == values


def test_changed_to_and_changed_from_handle_nulls_asymmetrically():
    assert_expression_results(
        text.changed_to("A", "x", "'A'"), {None: True, "B": True, "A": False}
    )
    assert_expression_results(
        text.changed_from("A", "'A'", "x"), {None: None, "B": True, "A": False}
    )


def test_lookback_start_is_based_on_day_of_month():
    cases = {"2024-06-30": day("2024-03-31"), "2024-05-31": day("2024-03-01")}
    assert_expression_results(dates.lookback_start("x", 3), cases, "date")


def test_local_time_ignores_session_time_zone():
    cases = {
        "2024-10-27 00:30:00": datetime(2024, 10, 27, 2, 30),
        "2024-10-27 01:30:00": datetime(2024, 10, 27, 2, 30),
        "2024-11-03 06:30:00.000001": datetime(2024, 11, 3, 7, 30, 0, 1),
    }
    with configured({"spark.sql.session.timeZone": "America/New_York"}):
        assert_expression_results(
            dates.local_time("x", "Europe/Berlin"), cases, "timestamp"
        )
        predicate = f"x = {dates.timestamp_literal(instant('2024-10-27 00:30:00'))}"
        assert evaluate_expression(predicate, cases, "timestamp") == [
            True,
            False,
            False,
        ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        dates.timestamp_literal(datetime(2024, 1, 1))


def test_safe_divide_keeps_precision_and_returns_null_for_zero_divisor():
    assert_expression_results(
        safe_divide("1", "x"), {3: 1 / 3, 0: None, None: None}, "decimal(38,2)"
    )


def parse_strict_json_object(json_string):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(json_string, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_get_string_field_returns_null_for_non_strings(ansi):
    values = ['"7"', "7", "7.5", "1e400", "true", "null", '["7"]', "{}"]
    input_df = make_df(
        "n int, text string", enumerate(f'{{"name": {value}}}' for value in values)
    )
    with configured({"spark.sql.ansi.enabled": ansi}):
        parsed_df = with_json_object(input_df, "document", "text")
        names = rows(parsed_df.selectExpr("n", get_string_field("document", "name")))
    assert [name for _, name in names] == ["7"] + [None] * 7


def test_json_parsing_matches_strict_reference_parser():
    # Synthetic JSON inputs, including intentionally malformed ones.
    valid_json = (
        '{"name": "Zoë \\u00e9\\n", "n": [1, -2.5e3, true, null], "inner": {"name": 7}}'
    )
    suffixes = ["", " \r\n\t", " x", "}", "]", ",", ",1", ",1]", "{}", "\f", " ", " //"]
    inputs = [valid_json + suffix for suffix in suffixes]
    inputs += [
        "",
        "[]",
        "7",
        "null",
        "\n\t {}",
        "﻿{}",
        "{'name': 'a'}",
        '{"name": None}',
    ]
    inputs += [
        '{"name": NaN}',
        '{"name": 1}',
        '{"Name": "a"}',
        '{"name": "a", "name": "b"}',
    ]
    rng = random.Random(1)
    for _ in range(600):
        pos = rng.randrange(len(valid_json))
        inputs.append(
            valid_json[:pos]
            + rng.choice(["", *"\"',:{}[]0 \\\n"])
            + valid_json[pos + 1 :]
        )

    parsed_df = with_json_object(
        make_df("n int, text string", enumerate(inputs)), "document", "text"
    )
    actual_df = parsed_df.selectExpr(
        "n", "document IS NOT NULL", get_string_field("document", "name")
    )
    for index, is_object, name in rows(actual_df):
        document = parse_strict_json_object(inputs[index])
        expected = document and document.get("name")
        assert is_object == (document is not None), inputs[index]
        assert name == (expected if isinstance(expected, str) else None), inputs[index]
