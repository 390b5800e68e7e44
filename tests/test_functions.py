"""Tests for column expression helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import month_range, utc_date
from starmart.functions.keys import surrogate_key
from starmart.functions.measures import rounded_ratio
from starmart.functions.text import (
    folded,
    parse_integer,
    parse_zoned_timestamp,
    sql_string,
    trim_to_null,
)
from starmart.operators.frames import create_literal_df
from starmart.settings import Settings
from tests.builders import instant
from tests.comparison import rows


def evaluate(spark, expression, texts) -> dict:
    df = create_literal_df(spark, [[text] for text in texts], "text string")
    return dict(rows(df.withColumn("result", expression)))


def test_trim_removes_unicode_spaces_but_not_tabs_or_line_breaks(spark):
    cases = {
        "  a b ": "a b",
        "\u00a0\u2003é\u3000 ": "é",
        "\ta\n ": "\ta\n",
        "\u200ba": "\u200ba",
        " \u202f": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, trim_to_null("text"), cases) == cases


def test_text_normalization_keeps_letters_digits_and_accents(spark):
    cases = {"Crédit & Co. 24": "CRÉDITCO24", "...": "", "a_b½": "AB"}
    assert evaluate(spark, folded("text"), cases) == cases


def test_parse_integer_requires_strict_format_and_64_bit_range(spark):
    cases = {"007": 7, "-1": -1, "+2": 2, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), " 1", "1\n", "1.0", "1e3", "١", ""])
    assert evaluate(spark, parse_integer(F.col("text")), cases) == cases


def test_parse_zoned_timestamp_requires_valid_datetime_and_time_zone(spark):
    cases = {
        "2026-03-04T23:30:00-05:00": datetime(2026, 3, 5, 4, 30),
        "2026-03-04T23:30:01.25Z": datetime(2026, 3, 4, 23, 30, 1, 250_000),
        "2026-03-04T23:30:01,123456789+0530": datetime(2026, 3, 4, 18, 0, 1, 123_456),
        "2026-03-04T23:30+01": datetime(2026, 3, 4, 22, 30),
        "20260304T233000Z": datetime(2026, 3, 4, 23, 30),
    }
    invalid = [
        "2026-03-04T23:30:00",
        "2026-03-04",
        "2026-02-29T00:00:00Z",
        "2026-03-04T25:00:00Z",
    ]
    cases |= dict.fromkeys(
        [*invalid, " 2026-03-04T23:30:00Z", "2026-03-04T23:30:00+30:00", "now"]
    )
    assert evaluate(spark, parse_zoned_timestamp(F.col("text")), cases) == cases


def test_converts_timestamps_to_utc_dates(spark):
    timestamps = [
        "1969-12-31T23:59:59.999999",
        "2024-01-01T00:00:00",
        "2024-01-01T23:30:00-05:00",
    ]
    df = create_literal_df(
        spark, [[instant(timestamp)] for timestamp in timestamps], "at timestamp"
    )
    dates = [day for (day,) in rows(df.select(utc_date("at")))]
    assert dates == [date(1969, 12, 31), date(2024, 1, 1), date(2024, 1, 2)]


def test_surrogate_keys_are_unique_for_distinct_pairs(spark):
    parts = ["", "-", "a", "a-", "-a", "1:a", "0:", ":"]
    pairs = [(name, qualifier) for name in parts for qualifier in [None, *parts]]
    df = create_literal_df(
        spark, [*pairs, (None, "a")], "name string, qualifier string"
    )
    null_name_key, *keys = (
        key for (key,) in rows(df.select(surrogate_key("name", "qualifier")))
    )
    assert null_name_key is None
    assert len(set(keys)) == len(pairs)
    assert {len(key) for key in keys} == {32}


def test_ratios_round_half_away_from_zero(spark):
    cases = [
        (0, 3, 0.0),
        (1, -800, -0.13),
        (1, 3, 33.33),
        (2, 0, None),
        (201, 20_000, 1.01),
    ]
    cases += [(10**12, None, None), (10**12, 8, 12_500_000_000_000.0)]
    df = create_literal_df(spark, [case[:2] for case in cases], "n bigint, base int")
    assert rows(df.select("*", rounded_ratio("n", "base", per=100, digits=2))) == cases


def test_sql_string_escapes_quotes_and_backslashes(spark):
    text = 'it\'s \\n "quoted"\\'
    assert spark.range(1).selectExpr(sql_string(text)).first()[0] == text


def test_month_range_spans_year_boundary():
    months = month_range(date(2023, 12, 31), date(2024, 2, 1))
    assert months == [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]


def test_staging_lookback_is_clamped_to_start_date():
    today, start = date(2024, 3, 15), date(2024, 1, 1)
    assert Settings(today, start, lookback_days=10).staging_start == date(2024, 3, 5)
    assert Settings(today, start, lookback_days=900).staging_start == start


def test_settings_reject_start_date_after_today():
    with pytest.raises(ValueError, match="after today"):
        Settings(date(2019, 1, 1))
