"""Tests for column expressions against hand-computed values and plain Python equivalents."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from reelfit.functions.numbers import pct_vs_target, format_sig_figs, sql_double
from reelfit.functions.texts import genre_names, release_year, split_fixed, whole_number
from reelfit.functions.times import (
    MAX_EPOCH_SECONDS,
    nearest_new_year,
    nearest_year,
    weekday,
)
from tests.support import make_df


def answers(spark, column_fn, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def to_epoch_seconds(*datetime_parts):
    return int(datetime(*datetime_parts, tzinfo=UTC).timestamp())


def test_nearest_year_rounds_midpoint_up(spark):
    expected = {
        to_epoch_seconds(2001, 7, 2, 11, 59, 59): 2001,
        to_epoch_seconds(2001, 7, 2, 12): 2002,
        to_epoch_seconds(2000, 7, 1, 23, 59, 59): 2000,
        to_epoch_seconds(2000, 7, 2): 2001,
        to_epoch_seconds(2001, 1, 1): 2001,
        0: 1970,
        MAX_EPOCH_SECONDS: 2100,
    } | dict.fromkeys([None, -1, MAX_EPOCH_SECONDS + 1, 2**63 - 1, -(2**63)])
    assert answers(spark, nearest_year, expected, "bigint") == expected


def test_calendar_keys_match_python(spark):
    timestamps = random.Random(1).sample(range(MAX_EPOCH_SECONDS), 2000)
    year_starts = [to_epoch_seconds(year, 1, 1) for year in range(2100, 1969, -1)]
    nearest_starts = answers(
        spark, lambda ts: F.unix_seconds(nearest_new_year(ts)), timestamps, "bigint"
    )
    assert nearest_starts == {
        ts: min(year_starts, key=lambda start: abs(start - ts)) for ts in timestamps
    }
    expected_weekdays = {
        ts: datetime.fromtimestamp(ts, UTC).isoweekday() % 7 + 1 for ts in timestamps
    } | {None: 0}
    assert answers(spark, weekday, expected_weekdays, "bigint") == expected_weekdays


def test_split_fixed_pads_missing_fields_and_keeps_remainder(spark):
    expected = {
        "1::a::b::c": ["1", "a", "b::c"],
        "1::a": ["1", "a", ""],
        "1:::a:::b": ["1", ":a", ":b"],
        "": ["", "", ""],
    }
    assert (
        answers(spark, lambda x: F.array(*split_fixed(x, 3)), expected, "string")
        == expected
    )


def test_integers_are_parsed_without_precision_loss(spark):
    expected = {
        "7": 7,
        "  007 ": 7,
        "+7.000": 7,
        "7.": 7,
        ".7e1": 7,
        "-70E-1": -7,
        "1e+05": 100_000,
        "1.00527e+05": 100_527,
        "-0.0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "1" + "0" * 60 + "e-60": 1,
    }
    invalid_inputs = [
        "",
        ".",
        "x",
        "7.5",
        "1e-1",
        "e5",
        "1e",
        "1e19",
        "1e2147483647",
        "1e99999999999",
    ]
    invalid_inputs += [
        "9223372036854775808",
        "7." + "0" * 60 + "1",
        "\t7",
        "7\n",
        "٧",
        "NaN",
        "0x7",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert answers(spark, whole_number, expected, "string") == expected


def test_parses_genre_names_and_release_years(spark):
    expected_genres = {"B|A|B": ["B", "A"], "|a| A||": ["a", " A"], "": [], None: None}
    assert answers(spark, genre_names, expected_genres, "string") == expected_genres
    expected_years = {"A (1950) (1993)": 1993, "(0001)": 1}
    expected_years |= dict.fromkeys(
        ["A (1993) ", "A (1993)\n", "A (19933)", "A (１９９３)", "", None]
    )
    assert answers(spark, release_year, expected_years, "string") == expected_years


@pytest.mark.parametrize(
    ("figures", "expected"),
    [
        (
            5,
            {
                0.864817: "0.86482",
                1.0: "1.0000",
                0.999996: "1.0000",
                0.0: "0.0000",
                None: None,
            },
        ),
        (3, {-0.0095965: "-0.00960", 22.64: "22.6", -100.0: "-100", 12_345.0: "12300"}),
        (3, {1.234e-7: "0.000000123", 999.6: "1000", -0.0: "0.00"}),
    ],
)
def test_format_sig_figs_avoids_scientific_notation(spark, figures, expected):
    assert (
        answers(spark, lambda x: format_sig_figs(x, figures), expected, "double")
        == expected
    )


def test_percent_difference_from_target(spark):
    pct_diffs = answers(spark, pct_vs_target, [0.8649, 0.864817], "double")
    assert pct_diffs == {0.8649: 0, 0.864817: pytest.approx(-0.0095965, abs=1e-7)}


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, -1e-300, 1e22, 3, None]
    assert list(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values
