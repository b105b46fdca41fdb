"""Synthetic edge-case rows for the tests. Many are intentionally malformed."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan

LAST_WEEK = date(2018, 8, 20)
MODELS = ("alder", "birch", "cedar", "hazel", "larch", "maple", "rowan")


def weekly_dates(count: int, end_date: date = LAST_WEEK) -> list[date]:
    """Return ``count`` weekly dates in ascending order, ending on ``end_date``."""
    return [end_date - timedelta(weeks=offset) for offset in reversed(range(count))]


def recipe(
    recipe_id: int,
    freq: str,
    n_points: int,
    form: str,
    blend_id: int | None = None,
    **scale: float,
) -> tuple:
    fourier_terms = [
        ("a", 1, 0.6, 0.8),
        ("a", 1, 0.1, 0.0),
        ("w", 2, -1.0, 0.0),
        ("h", 1, 0.0, 1.0),
        ("other", 1, 1.0, 1.0),
    ]
    harmonics = [
        dict(zip(("component", "n", "sin_coef", "cos_coef"), term))
        for term in fourier_terms
    ]
    noise = {"k": 2.0, "median": 3.0, "scale": 0.2}
    start = datetime(2016, 1, 31, 23, 30)
    return (
        recipe_id,
        freq,
        start,
        n_points,
        form,
        blend_id,
        {"base": 2.0, **scale},
        {"exp": 0.2},
        noise,
        harmonics,
    )


EDGE_CASE_ROWS = {
    "shop_orders": [
        (),
        (
            "o1",
            "c1",
            "delivered",
            "2018-08-26T23:59:59",
            "2018-02-30",
            "2018-1-5",
            "2018-01-05 24:00:00",
            "2018",
        ),
        ("o1", "c1", "delivered", "2018-08-26T23:59:59"),
        (
            "o1",
            "c1",
            "shipped",
            "\t2017-10-15\xa0",
            "2018-01-05 10:00:00.5",
            "2018-01-05 10:00:00Z",
            "0000-01-01",
        ),
        ("o2", "c1", "delivered", "2018-08-27"),
        (" O1 ", "C1", "Delivered", "2018-03-01 00:00:60"),
        (" NULL", "c2", "approved", "2018-03-01"),
        ("NULL", "c2", "approved", "2018-03-01"),
    ],
    "order_items": [
        (),
        *[("o1", "1", "p1", "s1", "2018-05-31 23:59:59", "1e1", "12.5")] * 3,
        ("o1", "1.0e+00", "p1", "s1", "2018-05-31T23:59:59", "10", "+12.50"),
        ("o1", "first", "p2", "s1", None, "1d", ".5"),
        ("o1", "NA", "unlisted", "s2", "2018-06-01", "0x10", "5."),
        ("o1", "2", None, "s1", "", "1e999", "-0"),
        ("o2", "1", "p1", "s1", None, "Infinity", "7"),
        (" NULL", "1", "p1", "s1", None, "١٢", "3"),
        ("NULL", "1", "p1", "s1", None, "1 2", "3\n"),
    ],
    "shop_customers": [
        (),
        ("c1", "4001.0", " São  Tomé\t", " ñe "),
        ("c1", "04999", "NONE", "none"),
        ("c1", "311234567", " ", "Nan"),
        ("c2", "5.2e4", "line\nbreak", "NA "),
        ("c3", "1000000000", 'a "quoted", city', "\x01x"),
        ("c4", "-0", "n/a", "N/A"),
    ],
    "sellers": [
        (),
        ("s1", "92000"),
        ("s1", "92001"),
        ("s2", "7"),
        ("s2", "12.5"),
        ("None", "92000"),
    ],
    "products": [
        (),
        ("p1", "  Toys ", "1", "2", "3", "4", "10", "10", "10"),
        ("p1", "toys", "1", "2", "3", "4", "-10", "-20", "10"),
        *[("p2", " \t", None, "x", "0", "-4", "0", "10", "10")] * 2,
        ("NaN", "None", "1", "2", "3", "4", "5", "6", "7"),
    ],
    "geolocation": [
        (-3, "7", None, "10", "first without a latitude", "b"),
        (-2, "00007", "10", "20", "kept", "b"),
        (-1, "7.0", "80", "80", "later", "c"),
        (10**9, "8", "12", "22", "tied state", "a"),
        (10**9 + 1, "9", "-0", "0", None, None),
        (10**9 + 2, "9", "0.0", "0e0", "nan", " "),
        (10**9 + 3,),
    ],
    "order_reviews": [
        (),
        (
            "R1",
            "o1",
            "5",
            ' "quoted", ',
            "one\r\ntwo\nthree\rfour\\",
            "2018-01-01",
            "2018-01-01T10:00:00",
        ),
        ("r1", "o1", "five", "#", '\\"' * 20_000, "never", None),
        ("r2", "o1", "4", "NA", " NA", None, None),
    ],
    "route_panel": [
        (901,),
        *[(901, None, LAST_WEEK, 1.0, 1)] * 4,
        *(
            (901, "04_31", day, y, None)
            for day, y in zip(weekly_dates(6), (nan, inf, -inf, -1.0, 0.0, None))
        ),
        *(
            (901, "off the grid", day, 1.5, 1)
            for day in weekly_dates(40, LAST_WEEK - timedelta(days=3))
        ),
        (901, "off the grid", LAST_WEEK, 9.0, 1),
        *((901, "00_00", day, 0.0, 0) for day in weekly_dates(32) * 2),
        *((901, "one_short", day, 1.0, 1) for day in weekly_dates(31)),
        *(
            (902, "04_31", day, float(week), 1)
            for week, day in enumerate(weekly_dates(65))
            if week % 2 == 0
        ),
        (902, "single", LAST_WEEK, 2.0, 1),
        (902, "invalid future", LAST_WEEK + timedelta(weeks=9), nan, 1),
    ],
    "forecast_paths": [
        (901, "00_00", "primary", "test", 0, [0.0, -1.0, None, nan, 5.0]),
        (901, "00_00", "Odd/Name=é", "test", 0, [1.0]),
        (901, "off the grid", "primary", "test", 0, [None, 2.0, inf]),
        (901, "off the grid", "primary", "test", 1, [1.0, 3.0]),
        (902, "04_31", "primary", "test", 0, []),
        (
            901,
            "04_31",
            "primary",
            "future",
            0,
            [25.0, 25.0, 25.0, 25.0, 0.0, 0.0, 0.0, -3.0, 2.0],
        ),
        (901, "92_00", "primary", "future", 0, []),
        (901, "4_31", "primary", "future", 0, [50.0]),
        (901, "04_31\n", "primary", "future", 0, [50.0]),
        (902, "04_04", "primary", "future", 0, [nan]),
    ],
    "series_records": [
        (-1, "odd", None, "daily", 2, datetime(2017, 10, 14), []),
        (-2, "odd", "same", "daily", 2, datetime(2017, 10, 14), [1.0, 2.0]),
        (-3, "odd", "same", "daily", 2, datetime(2017, 10, 14), [7.0, 0.0, 9.0]),
        (-4, "odd", "constant", "monthly", 3, datetime(2015, 12, 31, 12), [5.0] * 45),
        (
            -5,
            "odd",
            "old gap",
            "hourly",
            4,
            datetime(2017, 10, 1),
            [nan, *(float(n % 24) for n in range(516))],
        ),
        (
            -6,
            "odd",
            "new gap",
            "hourly",
            4,
            datetime(2017, 10, 1),
            [None, inf, *map(float, range(50)), -inf],
        ),
        (-7, "", "zeros", "yearly", 1, datetime(1896, 2, 29), [0.0] * 9),
        (
            -8,
            "Odd/Set=é",
            "no context value",
            "quarterly",
            1,
            datetime(2000, 11, 30),
            [None, nan, 1.0],
        ),
        (
            -9,
            "007",
            "endless horizon",
            "weekly",
            2**31 - 1,
            datetime(2000, 1, 1),
            [1.0, 2.0, 3.0],
        ),
        (
            -10,
            "007",
            "short of a season",
            "monthly",
            2,
            datetime(2000, 1, 1),
            [1.0, -2.0, 3.0, 10.0, 4.0, 0.0],
        ),
    ],
    "run_scores": [
        *(
            (10**6 + n, model, "multipoint", "tied", "512_8", False, 0.5)
            for n, model in enumerate(MODELS)
        ),
        (10**6 + 10, "rowan", "multipoint", "tied", "512_", True, -0.9, inf, nan, None),
        (10**6 + 11, "alder", "multipoint", "lost", "512_8", False, 1.0),
        (10**6 + 12, "alder", "multipoint", "lost", "512_8_64", False, nan),
        (10**6 + 13, "birch", "multipoint", "lost", "5120_8", False, 1.0),
        (10**6 + 14, "Alder", "multipoint", "odd", "1234567890_8", False, 1.0),
        (10**6 + 15, "cedar", "ensemble", "odd", "512_8\n", False, 1.0),
        (10**6 + 16, "cedar", "ensemble", "odd", "007_08", False, 1.0),
    ],
    "series_recipes": [
        recipe(-1, "monthly", 1, "sum", a=0.5),
        recipe(-2, "quarterly", 50, "product", -3, linear=0.01, exp=1.0001, a=0.5),
        recipe(-3, "hourly", 50, "season_only", -2, w=0.3, h=0.2, m=0.4),
        recipe(-4, "daily", 700, "sum", -4, linear=-0.01, w=0.0),
        recipe(-5, "weekly", 60, "product", -2, a=1.0),
        recipe(-6, "yearly", 60, "product", 10**9),
    ],
}
