"""Tests for column expressions, using explicit cases and Python's standard library as a reference."""

import csv
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from sitegauge.functions import cells, numbers, text, times, urls
from tests.support import make_df, collect_tuples


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        collect_tuples(df.select("value", function(F.col("value")).alias("outcome")))
    )


def assert_function_outputs(spark, function, expected):
    assert apply(spark, function, expected) == expected


def test_display_number_keeps_only_digits_and_dots(spark):
    numeric_cases = {
        "1.2 s": 1.2,
        "240 ms": 240,
        "0.2\xa0s": 0.2,
        "1,230 ms": 1230,
        "1,2 s": 12,
    }
    edge_cases = {"-.5": 0.5, "1e3": 13, "5.": 5, "0": 0}
    null_cases = dict.fromkeys(["", None, "1.2.3", ".", "n/a", "٣"])
    assert_function_outputs(
        spark, numbers.display_number, numeric_cases | edge_cases | null_cases
    )


def test_decimal_number_returns_null_for_non_decimal_input(spark):
    numeric_cases = {"0.5": 0.5, "1": 1, " -2.5e-1 ": -0.25, ".5": 0.5}
    null_cases = dict.fromkeys(
        ["NaN", "Infinity", "1d", "1f", "0x1p3", "", "e", "1-", "true", None]
    )
    assert_function_outputs(spark, numbers.decimal_number, numeric_cases | null_cases)


def test_plain_text_round_trips_doubles_without_scientific_notation(spark):
    rng = random.Random(1)
    values = [0.0, 1e7, 1e-4, -1e22, 12345678.9]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(300)]
    for value, formatted in apply(spark, numbers.plain_text, values, "double").items():
        assert "E" not in formatted and float(formatted) == value


def test_join_plain_numbers_leaves_nulls_empty_and_avoids_scientific_notation(spark):
    df = make_df(
        spark, "a double, b double, c double", [(0.5, None, 2.0), (None, 1e-5, None)]
    )
    assert collect_tuples(df.select(numbers.join_plain_numbers(df.columns))) == [
        (",0.000010,",),
        ("0.5,,2.0",),
    ]


def test_strip_and_lines_handle_unicode_whitespace(spark):
    samples = [
        "\u3000\xa0 a b\t\n",
        "\u200bx",
        " \u2003 ",
        "a\r\nb\rc\x0bd\x85e\u2028f\x1cg",
    ]
    assert_function_outputs(
        spark, text.strip, {sample: sample.strip() for sample in samples}
    )
    assert_function_outputs(spark, text.lines, {samples[-1]: samples[-1].splitlines()})


def test_iso_instant_parses_timestamps_to_utc(spark):
    valid_cases = {
        "2025-03-09T02:30:00.107Z": datetime(2025, 3, 9, 2, 30, 0, 107000),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T01:00:00+02:00": datetime(2024, 12, 31, 23),
    }
    invalid_inputs = [
        "",
        None,
        "Invalid Date",
        "2025",
        "2025-02-30T00:00:00Z",
        "2025-01-01T25:00:00Z",
        "now",
    ]
    assert_function_outputs(
        spark, times.iso_instant, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_leading_date_returns_null_for_invalid_dates(spark):
    null_cases = dict.fromkeys(["2025-02-29", "2025-1-1", "2025", "yesterday"])
    assert_function_outputs(
        spark,
        times.leading_date,
        {"2024-02-29T23:00:00-05:00": date(2024, 2, 29)} | null_cases,
    )


def test_is_asset_matches_suffix_of_full_url(spark):
    assets = [
        "https://a.example/image.png",
        "/a.PDF",
        "/view?f=a.pdf",
        "https://example.zip",
    ]
    pages = [
        "https://a.example/index.html",
        "/a.pdf?x=1",
        "/a.css",
        "/a.js",
        "/",
        "pdf",
    ]
    assert_function_outputs(
        spark, urls.is_asset, dict.fromkeys(assets, True) | dict.fromkeys(pages, False)
    )


def test_site_and_section(spark):
    expected = {
        "HTTPS://A.Example:8080/Blog/x y?q": ["a.example:8080", "/Blog"],
        "http://a.example?x=/y": ["a.example", "/"],
        "a.example/blog/x": ["unknown-domain", "/"],
        "file:///blog/x": ["unknown-domain", "/"],
    }
    assert_function_outputs(
        spark, lambda url: F.array(urls.site(url), urls.section(url)), expected
    )


def test_page_key_and_file_slug(spark):
    keys = {
        "HTTPS://A.example/Path//#x/": "a.example/Path",
        "A.example?Q=/": "a.example?Q=",
    }
    assert_function_outputs(spark, urls.page_key, keys | {"//": ""})
    slugs = {
        "https://a.com:80/x?u=http://b.com&y=1#t": "a.com_80_x_u=b.com_y=1#t",
        "HTTP://a/": "HTTP___a_",
        "htthttps://p://a": "a",
    }
    assert_function_outputs(spark, urls.file_slug, slugs)


def test_resolve_url_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g..": "http://a/b/c/g..",
        "./g/.": "http://a/b/c/g/",
        "g/../h": "http://a/b/c/h",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    assert_function_outputs(
        spark,
        lambda link: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), link),
        expected,
    )


def test_first_cell_matches_csv_module(spark):
    rng = random.Random(2)
    records = [
        "".join(rng.choices('ab ,""\\', k=rng.randint(1, 9))) for _ in range(500)
    ]
    assert_function_outputs(
        spark,
        cells.first_cell,
        {record: next(csv.reader([record]))[0] for record in records},
    )


def test_cell_quoting_round_trips(spark):
    samples = ["plain", "a,b", '"a"', "a\r\nb", " padded ", ""]
    expected = {sample: sample for sample in samples}
    assert_function_outputs(
        spark, lambda cell: cells.first_cell(cells.quote_if_needed(cell)), expected
    )
