"""Tests for parsing rating and metadata lines. All lines are synthetic, and malformed ones are intentional."""

import json
import math
import random
import re

import pytest

from shelfscore.operators.dump import latest_metadata
from shelfscore.operators.parsing import (
    parse_metadata_lines,
    parse_rating_lines,
    recover_rating_lines,
)
from shelfscore.sources.lines import read_lines
from shelfscore.sources.tables import LINE_SCHEMA, METADATA_LINES
from tests.support import assert_same_rows, make_df, collect_rows, write_table


@pytest.fixture
def check(spark):
    def check_lines(parse, cases):
        lines = list(cases)
        parsed_df = parse(make_df(spark, enumerate(lines), LINE_SCHEMA)).drop(
            "raw_line"
        )
        results = {
            lines[line_no]: tuple(values)
            for line_no, *values in collect_rows(parsed_df)
        }
        assert {line: results.get(line) for line in lines} == cases

    return check_lines


def test_rating_fields_are_parsed_by_position(check):
    cases = {
        '{"item_id": 1, "user_id": 9, "rating": 5}': ("ok", "1", 5),
        '{"a":1,"b":9,"c":4}': ("ok", "1", 4),
        '{"user_id": 9, "item_id": 1, "rating": 5}': ("ok", "9", 5),
        '{"item_id": "007", "user_id": 9, "rating": +09}}': ("ok", '"007"', 9),
        '{"item_id":\xa07\t, "user_id": 9, "rating":\u3000-1 } ': ("ok", "7", -1),
        ":::1}2": ("ok", "", 12),
        "a:b c:d:4:anything": ("ok", "b c", 4),
    }
    check(parse_rating_lines, cases)


def test_rejects_malformed_rating_lines(check):
    short_lines = ["", "1,9,5", "a:b:5", "5", '{"item_id": 1, "rating": 5}']
    check(
        parse_rating_lines, dict.fromkeys(short_lines, ("too_few_fields", None, None))
    )
    suffixes = [
        "4.0}",
        '"4"}',
        "null}",
        '5, "ts": 7}',
        "2147483648}",
        "",
        '5}{"item_id": 1',
    ]
    bad_rating_lines = [
        f'{{"item_id": 1, "user_id": 9, "rating": {suffix}' for suffix in suffixes
    ]
    check(
        parse_rating_lines,
        dict.fromkeys(
            [*bad_rating_lines, ":::", '{"a": 1, "b": "u:9", "c": 5}'],
            ("bad_rating", None, None),
        ),
    )


def test_metadata_must_be_exactly_one_valid_json_object(check):
    valid_line = '{"item_id": 1}'
    lines = [
        *(
            "",
            " ",
            "null",
            "1",
            '"text"',
            f"[{valid_line}]",
            valid_line[:-1],
            "{'item_id': 1}",
            "{item_id: 1}",
        ),
        *(
            valid_line + suffix
            for suffix in (
                "}",
                "]",
                " x",
                ",",
                valid_line,
                f",{valid_line}",
                ',{"_end_mark":"0"}]',
            )
        ),
        *(
            f'{{"item_id": 1, "x": {value}}}'
            for value in ("NaN", "01", "1.", '"a\tb"', r'"\q"', "[1,]")
        ),
        '{"item_id": 1,}',
    ]
    check(
        parse_metadata_lines, dict.fromkeys(lines, ("bad_json", None, None, None, None))
    )


def test_metadata_id_must_be_string_or_integer(check):
    ids = {
        "7": "7",
        '"007"': "007",
        '""': "",
        '" 7"': " 7",
        "-0": "0",
        "9" * 25: "9" * 25,
        "9" * 45: "9" * 45,
    }
    check(
        parse_metadata_lines,
        {
            f' {{"item_id": {raw}}} ': ("ok", item_id, None, None, None)
            for raw, item_id in ids.items()
        },
    )
    bad_id_lines = [
        f'{{"item_id": {raw}, "year": 1}}'
        for raw in ("null", "7.0", "1e2", "9" * 25 + ".0", "true", "[7]", "{}")
    ]
    missing_id_lines = ["{}", '{"Item_id": 7}', '{"edition": {"item_id": 7}}']
    check(
        parse_metadata_lines,
        dict.fromkeys(
            bad_id_lines + missing_id_lines, ("bad_id", None, None, None, None)
        ),
    )


def test_metadata_year(check):
    years = {
        "2004": 2004,
        "2004.9": 2004,
        "-0.9": 0,
        "-44.5": -44,
        "2.004e3": 2004,
        "2147483647.9": 2**31 - 1,
    }
    years |= {'" +2004\\u00a0"': 2004, '"02004"': 2004}
    years |= dict.fromkeys(
        [
            '"2004.0"',
            '""',
            '"n.d."',
            "2147483648",
            "1e400",
            "9" * 45,
            "true",
            "null",
            "[2004]",
        ]
    )
    cases = {
        f'{{"year": {raw}, "item_id": 1}}': ("ok", "1", None, None, year)
        for raw, year in years.items()
    }
    check(parse_metadata_lines, cases)


def test_metadata_strings_are_read_from_top_level_fields(check):
    long_title = "x" * 200_000
    cases = {
        r'{"item_id": 1, "title": "\"A\" \\ é📚", "authors": " B "}': (
            "ok",
            "1",
            '"A" \\ é📚',
            " B ",
            None,
        ),
        '{"item_id": 2, "title": 12, "authors": ["A"]}': ("ok", "2", None, None, None),
        '{"edition": {"year": 1, "title": "No"}, "item_id": 3, "title": "null"}': (
            "ok",
            "3",
            "null",
            None,
            None,
        ),
        '{"item_id": 4, "year": 1, "year": 2}': ("ok", "4", None, None, 2),
        '{"item_id": 5, "title": {"a": 1, "a": 2}, "year": 3}': (
            "ok",
            "5",
            None,
            None,
            3,
        ),
        '{"item_id":1,"title":{"x":{"a":1,"a":2}},"authors":"X","year":2004}': (
            "ok",
            "1",
            None,
            "X",
            2004,
        ),
        '{"title":{"x":[{"a":1,"a":2}],"title":"In"},"year":4,"item_id":7}': (
            "ok",
            "7",
            None,
            None,
            4,
        ),
        '{"item_id":1,"title":{"x":{"a":1,"a":2}}} {}': (
            "bad_json",
            None,
            None,
            None,
            None,
        ),
        f'{{"title": "{long_title}", "item_id": 6}}': (
            "ok",
            "6",
            long_title,
            None,
            None,
        ),
    }
    check(parse_metadata_lines, cases)


def test_recovery_reports_only_lines_that_parse_differently(check):
    cases = {
        '{"item_id": 1, "user_id": 9, "rating": 5}': None,
        '{"item_id": 007, "user_id": 9, "rating": 5}': None,
        '{ "item_id": 1, "user_id": null, "rating": -5 }': None,
        '{"item_id": 1, "user_id": 9, "rating": 4.0}': None,
        '{"item_id": 1, "user_id": 9, "rating": "4"}': None,
        '{"item_id": 1, "rating": 2147483648}': None,
        '{"item_id": 1, "rating": 5}{"item_id": 1, "rating": 5}': None,
        '{"item_id": 1, "rating": 5}': ("1", 5, "rejected"),
        '{"item_id": 1, "user_id": "app:9", "rating": 5}': ("1", 5, "rejected"),
        '{"item_id": "1", "user_id": 9, "rating": 5}': ("1", 5, "misread"),
        '{"item_id": 1, "rating": 5, "user_id": 9}': ("1", 5, "misread"),
    }
    check(recover_rating_lines, cases)


def test_latest_valid_line_overwrites_all_fields(spark, tmp_path):
    lines = [
        (30, '{"item_id": "7", "title": null, "authors": "New"}'),
        (10, '{"item_id": 7, "title": "Old", "authors": "Old", "year": 1999}'),
        (40, '{"item_id": 7, "title": "Cut'),
        (20, '{"item_id": "007", "year": 5}'),
    ]
    expected = [("7", 30, 2, None, "New", None), ("007", 20, 1, None, None, 5)]
    archive_path = write_table(METADATA_LINES, lines, tmp_path / "lines.parquet")
    assert_same_rows(latest_metadata(read_lines(spark, archive_path)), expected)


def _corrupt_line(line, count):
    """Return ``count`` distinct variants of a line, each with up to three random deletions and insertions."""
    rng = random.Random(1)
    tokens = [
        *"{}[]\":,\\ \t\xa0.-+0e'/",
        "",
        "",
        "null",
        "true",
        "NaN",
        "-Infinity",
        '"year":',
        '"a":1,',
        "\\u00",
    ]
    variants = set()
    while len(variants) < count:
        text = line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        variants.add(text)
    return sorted(variants)


def _parse_int(text):
    digits = re.fullmatch(r"[+-]?[0-9]+", text.strip())
    return int(digits[0]) if digits and -(2**31) <= int(digits[0]) < 2**31 else None


def _reference_parse_metadata(line):
    try:
        # json.loads accepts NaN and +/-Infinity by default; parse_constant=int makes them raise ValueError.
        fields = json.loads(line, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "bad_json", None, None, None, None
    item_id, title, authors, year = map(
        fields.get, ("item_id", "title", "authors", "year")
    )
    if type(item_id) not in (str, int):
        return "bad_id", None, None, None, None
    if type(year) is float and math.isfinite(year):
        year = int(year)
    string_fields = (
        value if isinstance(value, str) else None for value in (title, authors)
    )
    return "ok", str(item_id), *string_fields, _parse_int(str(year))


def test_fuzzed_metadata_lines_match_reference_parser(check):
    line = '{"item_id": 17, "title": "A\\"b", "authors": ["C"], "x": {"year": [1.5]}, "year": 2004}'
    check(
        parse_metadata_lines,
        {text: _reference_parse_metadata(text) for text in _corrupt_line(line, 30_000)},
    )
