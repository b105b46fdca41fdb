"""Check quantiles, row numbers and samples against NumPy, with thresholds lowered to exercise large-data code paths."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewise.operators import ordering
from lanewise.operators.freight import approximate_median_rate, exact_median_rate
from lanewise.operators.paths import point_forecasts
from lanewise.operators.quantiles import exact_quantiles, grouped_quantile, medians
from lanewise.plans import cleaning, orders
from lanewise.plans.cleaning_sql import number
from lanewise.plans.orders_sql import LINE_FREIGHT_RATES
from lanewise.plans.routes_sql import SAMPLE_MEDIAN_FORECAST
from lanewise.sources.schemas import PRODUCT_MEASURES, SHOP_EXPORT_SCHEMAS
from lanewise.sources.tables import read_table
from tests.support import (
    assert_close,
    assert_matches_sql,
    make_frame,
    write_shuffled_copy,
    collect_sorted_rows,
    run_sql,
)

RNG = np.random.default_rng(5)
COLUMNS = {
    "smooth": RNG.lognormal(size=60_000),
    "few_values": RNG.integers(0, 4, 60_000).astype(float),
    "two_halves": np.repeat([1.0, 9.0], 30_000),
    "a_third_equal": np.where(
        RNG.random(60_000) < 1 / 3, 0.01, RNG.normal(size=60_000)
    ),
    "ascending": np.arange(60_000.0),
}


def within_rank_error(estimate, values, probability, relative_error=0.005):
    sorted_values = np.sort(values)
    count = len(values)
    low = int(np.floor((probability - relative_error) * count))
    high = int(np.ceil((probability + relative_error) * count)) + 1
    return (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, count) - 1]
    )


@pytest.mark.parametrize("accuracy", [40, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    df = spark.createDataFrame(pa.table(COLUMNS)).repartition(5)
    quantile_specs = {
        f"{name}_{n}": (name, p)
        for name in COLUMNS
        for n, p in enumerate((0.0, 0.05, 0.5, 1.0))
    }
    actual = exact_quantiles(df, quantile_specs, accuracy=accuracy).first().asDict()
    assert actual == {
        key: pytest.approx(np.quantile(COLUMNS[name], p), 1e-12)
        for key, (name, p) in quantile_specs.items()
    }


def test_grouped_quantiles_are_exact_for_large_and_small_groups(spark):
    groups = {**COLUMNS, "pair": np.array([1.0, 2.0]), "single": np.array([4.0])}
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    df = spark.createDataFrame(
        pa.table({"name": names, "value": np.concatenate(list(groups.values()))})
    )
    result_df = grouped_quantile(df, ["name"], "value", 0.3, accuracy=50)
    assert collect_sorted_rows(result_df) == sorted(
        (name, len(v), pytest.approx(np.quantile(v, 0.3))) for name, v in groups.items()
    )


def test_medians_ignore_nulls(spark):
    df = make_frame(
        spark, "some double, none double", [(1.0,), (2.0,), (3.0,), (10.0,), ()]
    )
    assert medians(df, ["some", "none"], default=7.0) == {"some": 2.5, "none": 7.0}


def test_point_forecasts_match_sql_when_paths_exceed_per_row_limit(spark, data_dir):
    forecasts = point_forecasts(
        read_table(spark, data_dir, "forecast_paths"), most_in_a_row=1
    )
    assert_matches_sql(forecasts, SAMPLE_MEDIAN_FORECAST, data_dir)


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        (range(1, 22), (21, 2, 20, 11)),
        ((1, 21), (2, 2, 20, 6)),
        ((), (0, None, None, 6)),
    ],
    ids=["limits included", "nothing between the limits", "no rates"],
)
def test_exact_rate_is_trimmed_median(spark, rates, expected):
    df = make_frame(spark, "rate double", [(float(rate),) for rate in rates])
    assert tuple(exact_median_rate(df).first()) == pytest.approx(expected)


def test_approximate_rate_is_within_rank_error(spark, data_dir):
    rates = run_sql(LINE_FREIGHT_RATES, data_dir)["rate"].to_numpy()
    actual = orders.freight_rate_approx(spark, data_dir).first()
    assert actual.n_rates == len(rates)
    for estimate, probability in (
        (actual.q_low, 0.05),
        (actual.rate, 0.5),
        (actual.q_high, 0.95),
    ):
        assert within_rank_error(estimate, rates, probability)
    assert collect_sorted_rows(
        approximate_median_rate(make_frame(spark, "rate double", []), 0.01)
    ) == [(0, None, None, 6.0)]


def test_approximate_medians_are_within_rank_error(spark, data_dir):
    measures = ", ".join(f"{number(name)} AS {name}" for name in PRODUCT_MEASURES)
    products = run_sql(f"SELECT {measures} FROM products", data_dir).to_pandas()
    volumes = (
        products.product_length_cm
        * products.product_width_cm
        * products.product_height_cm
    )
    products["volume_cm3"] = volumes.where(volumes > 0)
    actual = cleaning.product_medians_approx(spark, data_dir).collect()
    assert {
        row.measure_name: row.n_values for row in actual
    } == products.count().to_dict()
    assert all(
        within_rank_error(row.median_value, products[row.measure_name].dropna(), 0.5)
        for row in actual
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ordering.with_global_row_number(
        spark.range(1000).repartition(3), [F.desc("id")], "place"
    )
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered) == [(n, 999 - n) for n in range(1000)]


def test_repeat_rows_numbers_copies_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 3)
    repeated = ordering.repeat_rows(spark.range(8), "id", "copy_no", spread_by=["id"])
    assert collect_sorted_rows(repeated) == [
        (count, copy) for count in range(8) for copy in range(count)
    ]


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(9000).selectExpr("if(id < 3000, -1, id) AS value")
    sample_counts = Counter(
        row.value for row in ordering.sample_rows(df, 900).collect()
    )
    assert sample_counts.total() == 900
    assert 250 < sample_counts.pop(-1) < 350
    assert set(sample_counts.values()) == {1}


def test_line_sample_is_deterministic_regardless_of_row_order(
    spark, data_dir, tmp_path
):
    sample = orders.freight_line_sample(spark, data_dir, size=500).toArrow()
    shuffled_sample = orders.freight_line_sample(
        spark, write_shuffled_copy(data_dir, tmp_path, *SHOP_EXPORT_SCHEMAS), size=500
    ).toArrow()
    assert len(sample) == 500
    assert_close(sample, shuffled_sample)

    def count_lines(table):
        return Counter(
            zip(
                *(
                    table[name].to_pylist()
                    for name in ("order_id", "origin", "freight_value")
                )
            )
        )

    assert count_lines(sample) <= count_lines(run_sql(LINE_FREIGHT_RATES, data_dir))


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    totals = ordering.with_running_total(
        spark.range(1000).repartition(3), ["id"], "id", "before"
    )
    assert collect_sorted_rows(totals) == [(n, n * (n - 1) // 2) for n in range(1000)]
