"""End-to-end tests for jobs that read raw exports and write results to output directories."""

import json
from functools import partial
from itertools import product

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from lanewise.cli import JOBS, build_parser, main
from lanewise.forecasting.baselines import seasonal_naive
from lanewise.operators.hub_inputs import PlanningConfig
from lanewise.operators.panel import SplitRule
from lanewise.operators.shop import Shop
from lanewise.plans import cleaning, end_to_end, hubs, orders, panels
from lanewise.plans.orders_sql import FREIGHT_RATE, WEEKLY_PANEL
from lanewise.sources.csv_files import read_csv
from tests import brute_force
from tests.odd_rows import weekly_dates
from tests.support import (
    TINY_SPLITS_CONF,
    read_written_csv,
    collect_sorted_rows,
    run_sql,
    count_nonempty_partitions,
    write_tables,
)

KM_PER_DEGREE = np.pi * 6371 / 180
# Longitude of each region. All regions lie on the equator.
LONGITUDES = {"01": 0.0, "02": 1.0, "03": 2.5, "04": 4.5, "05": 7.0, "06": 11.0}
POINTS = [
    (n, f"{region}000", "0", str(lng), "town", "ST")
    for n, (region, lng) in enumerate(LONGITUDES.items())
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write shop tables with shipments from six origin regions to three destinations in almost every week."""
    rng = np.random.default_rng(2)
    order_rows = []
    item_rows = []
    for day, origin, dest in product(weekly_dates(40), LONGITUDES, ("01", "03", "06")):
        order_id = f"{day}{origin}{dest}"
        order_rows.append((order_id, dest, "delivered", str(day)))
        item_rows += [
            (order_id, str(n), "box", origin, None, "1", str(rng.uniform(5, 90)))
            for n in range(rng.poisson(4))
        ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        shop_orders=order_rows,
        order_items=item_rows,
        shop_customers=[(region, f"{region}000") for region in LONGITUDES],
        sellers=[(region, f"{region}000") for region in LONGITUDES],
        products=[("box", None, None, None, None, None, "100", "100", "25")],
        geolocation=POINTS,
    )


def min_plan_cost(demand, rate):
    costs = (
        rate
        * KM_PER_DEGREE
        * np.abs(
            np.subtract.outer(
                [*LONGITUDES.values()], [LONGITUDES[dest] for dest in demand]
            )
        )
    )
    demand_values = np.array([*demand.values()])
    return brute_force.min_total_cost(
        demand_values,
        costs,
        np.full(6, 500.0),
        brute_force.hub_capacity(demand_values.sum()),
        4,
    )


def test_normalize_archive_cleans_tables_and_writes_quality_report(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    raw_dir.mkdir()
    # Synthetic exports with deliberate data quality issues.
    exports = {
        "order_reviews": '﻿review_id,review_comment_message,review_creation_date\n R1,"a, ""b""\nc",2018-01-02\n'
        'r1,"a, ""b""\nc",2018-01-02T00:00:00\nr2,NA,soon\n',
        "payments": "order_id,payment_value,odd.name\nO1,1e1,x\no1,10,x\no2,free,\n",
        "category_names": "product_category_name,english\n Toys,Toys\n",
        "nothing_yet": "seller_id\n",
    }
    for name, content in exports.items():
        (raw_dir / f"{name}.csv").write_text(content, encoding="utf-8")
    expected_counts = [
        ("category_names", 1, 1, 0),
        ("nothing_yet", 0, 0, 0),
        ("order_reviews", 3, 2, 1),
        ("payments", 3, 2, 1),
    ]
    assert (
        collect_sorted_rows(
            cleaning.normalize_archive(spark, str(raw_dir), str(output_dir))
        )
        == expected_counts
    )

    def read_cleaned_rows(name):
        return sorted(
            tuple(row.values()) for row in read_written_csv(output_dir / f"{name}.csv")
        )

    assert read_cleaned_rows("order_reviews") == [
        ("r1", 'a, "b"\nc', "2018-01-02 00:00:00"),
        ("r2", "", ""),
    ]
    assert read_cleaned_rows("payments") == [("o1", "10.0", "x"), ("o2", "", "")]
    assert read_cleaned_rows("category_names") == [(" Toys", "Toys")]
    [report_path] = output_dir.glob("quality_report.json/part-*")
    missing_pct = {
        row["table_name"]: row["top_missing_percent"]
        for row in map(json.loads, report_path.read_text().splitlines())
    }
    assert (
        missing_pct["payments"] == {"odd.name": 50, "payment_value": 50}
        and missing_pct["nothing_yet"] == {}
    )
    with pytest.raises(ValueError, match="another output folder"):
        cleaning.normalize_archive(spark, str(raw_dir), f"{raw_dir}/")


def test_single_csv_file_is_read_in_multiple_partitions(
    spark, shop, tmp_path, configure, monkeypatch
):
    configure({**TINY_SPLITS_CONF, "spark.sql.files.maxPartitionBytes": "10000"})
    (raw_dir := tmp_path / "raw").mkdir()
    for name in Shop._fields:
        first_item_filter = (
            [("order_item_id", "=", "0")] if name == "order_items" else None
        )
        pyarrow.csv.write_csv(
            pq.read_table(f"{shop}/{name}.parquet", filters=first_item_filter),
            raw_dir / f"{name}.csv",
        )
    (raw_dir / "order_reviews.csv").write_text(
        "review_id,review_comment_message\n" + 'r1,"two\nlines"\n' * 2000
    )
    panel_lines = (
        f"{network},04_31,{day},1"
        for network, day in product(range(20), weekly_dates(50))
    )
    (raw_dir / "route_panel.csv").write_text(
        "\n".join(["network_id,unique_id,ds,y", *panel_lines])
    )
    scans, original_csv = [], DataFrameReader.csv
    monkeypatch.setattr(
        DataFrameReader,
        "csv",
        lambda *args: scans.append(df := original_csv(*args)) or df,
    )

    for table, job, args in (
        ("route_panel", panels.load_panel, [raw_dir]),
        (
            "route_panel",
            panels.split_panel_by_position,
            [raw_dir / "route_panel.csv", tmp_path / "panel"],
        ),
        ("order_items", end_to_end.orders_to_splits, [raw_dir]),
        ("order_items", cleaning.normalize_archive, [raw_dir, tmp_path / "clean"]),
    ):
        scans.clear()
        job(spark, *map(str, args))
        assert (
            min(
                count_nonempty_partitions(df)
                for df in scans
                if df.inputFiles()[0].endswith(f"{table}.csv")
            )
            > 1
        )
    [review] = read_written_csv(tmp_path / "clean/order_reviews.csv")
    assert review == {"review_id": "r1", "review_comment_message": "two\nlines"}


def test_regions_and_panel_are_written_in_sorted_order(spark, shop, tmp_path):
    orders.build_region_nodes(spark, shop, str(tmp_path))
    assert [
        row["region_id"] for row in read_written_csv(tmp_path / "regions.csv")
    ] == list(LONGITUDES)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "seller_regions.csv"))
    ) == [(region, region) for region in LONGITUDES]
    orders.build_weekly_panel(spark, shop, str(tmp_path))
    panel = orders.build_weekly_panel(spark, shop, str(tmp_path), cutoff="2018-01-01")
    written_keys = [
        (row["unique_id"], row["ds"])
        for row in read_written_csv(tmp_path / "weekly_panel.csv")
    ]
    assert written_keys == [
        (route, str(day))
        for route, day in collect_sorted_rows(panel, "unique_id", "ds")
    ]
    assert max(day for _, day in written_keys) == "2017-12-25"
    metrics = {
        row["metric"]: float(row["metric_value"])
        for row in read_written_csv(tmp_path / "panel_metadata.csv")
    }
    assert (len(metrics), metrics["rows_panel"]) == (5, len(written_keys))


def test_orders_to_hub_plan_is_optimal_and_resumable(spark, shop, tmp_path):
    plans = (
        end_to_end.orders_to_hub_plan(spark, shop, str(tmp_path))
        .orderBy("month_idx")
        .collect()
    )
    rate = run_sql(FREIGHT_RATE, shop)["rate"][0].as_py()
    weekly_volumes = (
        run_sql(WEEKLY_PANEL, shop)
        .to_pandas()
        .pivot(index="ds", columns="unique_id", values="y")
    )
    demand = {}
    for route, volumes in weekly_volumes.items():
        history = volumes[volumes.first_valid_index() :].fillna(0)
        forecast = np.polyval(
            np.polyfit(range(len(history)), history, 1), len(history) + np.arange(24)
        ).clip(min=0)
        demand[route[-2:]] = demand.get(route[-2:], 0) + forecast.reshape(6, 4).sum(
            axis=1
        )
    assert [plan.month_idx for plan in plans] == [1, 2, 3, 4, 5, 6]
    for month, plan in enumerate(plans):
        month_demand = {
            dest: monthly_totals[month] for dest, monthly_totals in demand.items()
        }
        expected = (sum(month_demand.values()), rate, min_plan_cost(month_demand, rate))
        assert (plan.total_demand, plan.rate, plan.total_cost) == pytest.approx(
            expected
        )

    def forecast_ones(windows):
        return windows.withColumn("forecast", F.array_repeat(F.lit(1.0), "horizon"))

    resume = partial(
        end_to_end.orders_to_hub_plan,
        spark,
        f"{tmp_path}/no raw tables",
        str(tmp_path),
        resume=True,
    )
    resumed_plans = resume(
        forecaster=forecast_ones, planning=PlanningConfig(max_hubs=2)
    ).collect()
    assert {
        (plan.total_demand, len(plan.opened_hubs), plan.rate) for plan in resumed_plans
    } == {(18 * 4, 2, plans[0].rate)}
    for overrides in ({"cutoff": "2018-01-01"}, {"rule": SplitRule(val_weeks=2)}):
        with pytest.raises(ValueError, match="other settings"):
            resume(**overrides)
    superseded_outputs = sorted(
        path.name.partition(".")[0] for path in (tmp_path / "_superseded").iterdir()
    )
    assert superseded_outputs == ["future_forecast", "hub_plans"]


def test_orders_to_splits_resumes_from_latest_written_panel(spark, shop, tmp_path):
    end_to_end.orders_to_splits(spark, shop, str(tmp_path), cutoff="2018-08-06")
    with pytest.raises(ValueError, match="No route is dense"):
        end_to_end.orders_to_splits(
            spark, shop, str(tmp_path), rule=SplitRule(min_active_weeks=99)
        )
    splits = end_to_end.orders_to_splits(
        spark, str(tmp_path / "no raw tables"), str(tmp_path), resume=True
    )
    expected_totals = (
        run_sql(WEEKLY_PANEL, shop).to_pandas().groupby("unique_id").y.sum()
    )
    assert dict(
        collect_sorted_rows(splits.groupBy("unique_id").sum("y"))
    ) == pytest.approx(expected_totals.to_dict())


def test_panel_to_hub_plan_minimizes_total_cost(spark, tmp_path):
    panel = [
        (7, f"{origin}_{dest}", day, 1.5)
        for day, origin, dest in product(weekly_dates(40), LONGITUDES, ("01", "06"))
    ]
    input_dir = write_tables(tmp_path, route_panel=panel, geolocation=POINTS)
    expected = [
        (7, month, pytest.approx(min_plan_cost({"01": 36, "06": 36}, 6.0), 1e-4))
        for month in range(1, 7)
    ]
    for overrides in ({}, {"forecaster": seasonal_naive}):
        assert (
            collect_sorted_rows(
                hubs.panel_to_hub_plan(spark, input_dir, **overrides),
                "network_id",
                "month_idx",
                "total_cost",
            )
            == expected
        )


def test_cli_exposes_every_job(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out


def test_cli_passes_rules_and_models_to_jobs(spark, data_dir, tmp_path, capsys):
    main(
        [
            "route_stats",
            data_dir,
            "--min-active-weeks",
            "999",
            "--save",
            str(tmp_path / "stats"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "stats")).select("is_dense").distinct()
    ) == [(False,)]
    main(
        [
            "batch_model_scoring",
            data_dir,
            "--model",
            "lanewise.forecasting.models:recent_mean",
            "--scaler",
            "robust",
        ]
    )
    assert "yhat" in capsys.readouterr().out
    main(
        [
            "rolling_route_backtest",
            data_dir,
            "--forecasters",
            "mine=lanewise.forecasting.baselines:seasonal_naive",
        ]
    )
    assert "mine" in capsys.readouterr().out
    options = build_parser().parse_args(
        ["plan_hub_scenarios", data_dir, "--scenarios", 'dear={"opening_cost": 9000}']
    )
    assert options.scenarios == [("dear", PlanningConfig(opening_cost=9000))]
