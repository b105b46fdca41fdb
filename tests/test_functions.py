"""Tests for column functions, using hand-computed cases and plain Python reference implementations."""

import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.functions import arrays, calendar, cells, geo
from lanewise.functions.draws import Draws
from lanewise.functions.encodings import cyclic_encoding, position_encoding
from lanewise.functions.numbers import clamp, finite, non_negative
from tests.support import make_frame


@pytest.fixture(scope="module")
def apply(spark):
    def run(function, values, data_type="string"):
        df = make_frame(spark, f"value {data_type}", [(value,) for value in values])
        column = "value" if function.__module__ == cells.__name__ else F.col("value")
        return [row[0] for row in df.select(function(column)).collect()]

    return run


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (cells.text, {"NA": None, " NA": " NA", "": None, "NONE": "NONE", None: None}),
        (
            cells.lower_name,
            {
                " AbC ": "abc",
                "None": None,
                "\xa0NAN\t": None,
                " ": None,
                " NULL": "null",
                "É": "é",
            },
        ),
        (cells.upper_name, {" sp": "SP", "none": None, "ñe": "ÑE"}),
        (
            cells.category,
            {" Toys": "toys", "\t": "", "N/A": "unknown", None: "unknown"},
        ),
        (
            cells.postal_prefix,
            {
                "1234": "01234",
                "1234.0": "01234",
                "123456": "123456",
                "x": None,
                "1e99": None,
            },
        ),
        (
            cells.timestamp,
            {
                " 2018-02-28T10:00:01": datetime(2018, 2, 28, 10, 0, 1),
                "2018-02-30": None,
                "2018": None,
            },
        ),
        (geo.origin_of, {"04_31": "04", "plain": "plain", "a_b_c": "a"}),
        (geo.is_route_key, {"04_31": True, "4_31": False, "04_31\n": False}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_cell_parsers_return_expected_values(apply, function, cases):
    assert dict(zip(cases, apply(function, cases))) == cases


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.text("019.+-eEdx, \t\xa0\x1f", max_size=6), min_size=150, max_size=150)
)
def test_number_parsing_and_stripping_match_python(apply, texts):
    def parse_number(text):
        text = text.strip(cells.WHITE_SPACE)
        is_valid = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
        ) and math.isfinite(float(text))
        return float(text) if is_valid else None

    assert apply(cells.number, texts) == [parse_number(text) for text in texts]
    assert apply(cells.stripped, texts) == [
        text.strip(cells.WHITE_SPACE) if text else None for text in texts
    ]


def test_strips_all_whitespace_characters(apply):
    padded = [f"{space}7{space}" for space in cells.WHITE_SPACE]
    assert len(padded) == 25
    assert set(apply(cells.stripped, padded)) == {"7"}
    assert set(apply(cells.number, padded)) == {7.0}


def test_numeric_functions_preserve_nulls(apply):
    assert apply(finite, [1e308, math.nan, -math.inf, None], "double") == [
        1e308,
        None,
        None,
        None,
    ]
    assert apply(non_negative, [-1.0, 2.0, None], "double") == [0.0, 2.0, None]
    assert apply(
        lambda value: clamp(value, 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    ) == [0.0, 0.5, 1.0, None]


def test_weeks_start_on_monday_and_months_span_four_weeks(apply):
    timestamps = [datetime(2018, 8, 26, 23), datetime(2018, 8, 27)]
    assert apply(calendar.week_start, timestamps, "timestamp_ntz") == [
        date(2018, 8, 20),
        date(2018, 8, 27),
    ]
    assert apply(calendar.month_index, [1, 4, 5, 24], "int") == [1, 1, 2, 6]


def test_monthly_offsets_do_not_drift_at_month_end(apply):
    start = F.expr("TIMESTAMP_NTZ '2020-01-31 06:00:00'")
    timestamps = apply(
        lambda position: calendar.time_at(start, F.lit("monthly"), position),
        [1, 2],
        "int",
    )
    assert timestamps == [datetime(2020, 2, 29, 6), datetime(2020, 3, 31, 6)]


def test_great_circle_distance(apply):
    points = [{"lat": 0.0, "lng": lng} for lng in (0.0, 1.0, 180.0)] + [None]
    origin = F.expr("struct(0D AS lat, 0D AS lng)")
    distances = apply(
        lambda point: geo.haversine_km(origin, point),
        points,
        "struct<lat: double, lng: double>",
    )
    assert distances == [
        0,
        pytest.approx(111.194927),
        pytest.approx(math.pi * 6371),
        None,
    ]


def test_array_functions_handle_short_and_empty_arrays(apply):
    values = [[float(n) for n in range(1, 11)], [3.0], []]
    data_type = "array<double>"
    assert apply(lambda series: arrays.block_sums(series, 4), values, data_type) == [
        [18, 34],
        [],
        [],
    ]
    assert apply(lambda series: arrays.tail(series, 2), values, data_type) == [
        [9, 10],
        [3],
        [],
    ]
    assert apply(
        lambda series: arrays.absolute_changes(series, 8), values, data_type
    ) == [[8, 8], [], []]
    assert apply(
        lambda series: arrays.quantile_of_sorted(series, 0.25), values, data_type
    ) == [3.25, 3, None]
    assert apply(arrays.mean, values, data_type) == [5.5, 3, None]


def test_all_finite_detects_null_nan_and_infinity(apply):
    values = [[1.0], [], [1.0, None], [math.nan], [None, math.inf], [-math.inf, 0.0]]
    assert (
        list(map(bool, apply(arrays.all_finite, values, "array<double>")))
        == [True] * 2 + [False] * 4
    )


def test_segment_indices_are_cumulative_counts_of_segment_starts(apply):
    cases = [[], [-1.0, 0.0, 2.5, 2.7, 9.0], [5.0]]
    indices = apply(
        lambda starts: arrays.segment_indices(starts, F.lit(5)), cases, "array<double>"
    )
    assert indices == [
        [sum(start <= position for start in starts) for position in range(5)]
        for starts in cases
    ]


def test_encodings_support_reduced_dimensions(apply):
    [daily] = apply(
        lambda ts: cyclic_encoding(ts, F.lit(2020), False),
        [datetime(2018, 1, 1)],
        "timestamp_ntz",
    )
    assert len(daily) == 36
    assert apply(lambda pos: position_encoding(pos, 2), [1], "int") == [
        pytest.approx([math.sin(1), math.cos(1)])
    ]


def test_keyed_random_samples_match_expected_distributions(spark):
    rng = Draws(1, "id")
    columns = {
        "unit": rng.unit("a"),
        "other_name": rng.unit("b"),
        "other_seed": Draws(2, "id").unit("a"),
        "integer": rng.integer("c", 3, 6),
        "weibull": rng.weibull("e", F.lit(2.0)),
        "choice": rng.choice("f", {"x": 0.2, "y": 0.7, "z": 0.1}),
        "subset": rng.subset("g", F.lit(2), F.lit(5)),
    }
    samples = spark.range(20_000).withColumns(columns).toArrow().to_pandas()
    assert np.histogram(samples.unit, 4, (0, 1))[0] / 20_000 == pytest.approx(
        0.25, abs=0.015
    )
    assert (
        samples[["other_name", "other_seed"]].corrwith(samples.unit).abs().max() < 0.03
    )
    assert samples.integer.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(3, 7), 0.25), 0.05
    )
    assert samples.weibull.quantile([0.5, 0.75]).tolist() == pytest.approx(
        [1, math.sqrt(2)], abs=0.02
    )
    assert samples.choice.value_counts(normalize=True).to_dict() == pytest.approx(
        {"x": 0.2, "y": 0.7, "z": 0.1}, 0.08
    )
    assert all(first < second for first, second in samples.subset)
    assert np.bincount(np.concatenate(samples.subset)) / 20_000 == pytest.approx(
        [0.4] * 5, abs=0.015
    )
