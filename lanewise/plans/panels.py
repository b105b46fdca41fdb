"""Jobs that validate weekly panels and split them into train, validation and test sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.panel import (
    ROW_ID,
    SPLITS,
    SplitRule,
    build_dense_series,
    latest_date,
    route_activity,
    series_keys,
    sort_keys,
    split_without_gap_fill,
    split_by_position,
    unpack_splits,
    split_sizes,
    filter_valid_rows,
    weekly_totals,
)
from lanewise.operators.windows import panel_to_windows
from lanewise.runtime import materialize, resolve_output_folder, run_concurrently
from lanewise.sources.csv_files import read_csv
from lanewise.sources.files import find_all_by_name, find_by_name
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.sinks import write_csv
from lanewise.sources.tables import read_table

__all__ = [
    "build_dense_splits",
    "build_sparse_splits",
    "load_panel",
    "multivariate_windows",
    "route_stats",
    "split_panel_by_position",
    "split_stats",
]

_PANEL_COLUMNS = ("unique_id", "ds", "y")


def read_panel(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = _PANEL_COLUMNS,
    typed: bool = True,
) -> DataFrame:
    """Read a panel CSV with its schema or as strings; raise if a required column is missing or there are no rows."""
    panel = read_csv(
        spark, path, TABLE_SCHEMAS["route_panel"] if typed else None, required
    )
    if panel.isEmpty():
        raise ValueError(f"{path} has no rows")
    return panel


def require_dense_series(panel: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Return the materialized ``build_dense_series`` result, or raise ``ValueError`` explaining why it is empty."""
    series = materialize(build_dense_series(panel, rule))
    if not series.isEmpty():
        return series
    max_date = latest_date(panel)
    if max_date is None:
        raise ValueError("The panel is empty")
    if (
        route_activity(weekly_totals(panel), max_date, rule)
        .filter("is_dense")
        .isEmpty()
    ):
        raise ValueError(f"No route is dense under {rule}")
    raise ValueError("No dense route has train, val and test weeks")


def _filter_split(splits: DataFrame, name: str) -> DataFrame:
    return splits.filter(F.col("split_name") == name).drop("split_name")


def _split_writers(splits: DataFrame, folder: str) -> list[Callable[[], str]]:
    order_by = [*series_keys(splits), "ds"]
    return [
        partial(write_csv, _filter_split(splits, name), folder, name, order_by)
        for name in SPLITS
    ]


def write_splits(
    panel: DataFrame, folder: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Write ``train.csv``, ``val.csv``, ``test.csv`` and ``split_stats.csv``, and return the splits."""
    series = require_dense_series(panel, rule)
    splits = unpack_splits(series)
    write_stats = partial(write_csv, split_sizes(series), folder, "split_stats")
    run_concurrently(panel.sparkSession, *_split_writers(splits, folder), write_stats)
    return splits


def read_splits(spark: SparkSession, folder: str, search: bool = False) -> DataFrame:
    """Read and union the three split files from ``write_splits``. If ``search`` is set, locate them recursively."""

    def read_split(name: str, path: str) -> DataFrame:
        df = read_csv(spark, path, TABLE_SCHEMAS["route_panel"], _PANEL_COLUMNS)
        return df.select(*series_keys(df), "ds", "y", F.lit(name).alias("split_name"))

    file_names = [f"{name}.csv" for name in SPLITS]
    paths = (
        find_all_by_name(spark, folder, file_names)
        if search
        else [f"{folder}/{name}" for name in file_names]
    )
    splits = run_concurrently(
        spark, *(partial(read_split, *split) for split in zip(SPLITS, paths))
    )
    return reduce(DataFrame.unionByName, splits)


def load_panel(
    spark: SparkSession, root: str, file_name: str = "route_panel.csv"
) -> DataFrame:
    """Find a panel file by name under ``root``, validate it, and aggregate to one row per series and week."""
    return weekly_totals(
        read_panel(
            spark, find_by_name(spark, root, file_name), ("network_id", *_PANEL_COLUMNS)
        )
    )


def route_stats(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Compute each route's time span, density and recent activity, and flag routes dense enough to forecast."""
    panel = read_table(spark, data_dir, "route_panel")
    return route_activity(weekly_totals(panel), latest_date(panel), rule).drop("weeks")


def split_stats(
    spark: SparkSession, data_dir: str, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Report the size and sparsity of the train, validation and test sets."""
    return split_sizes(
        build_dense_series(read_table(spark, data_dir, "route_panel"), rule)
    )


def multivariate_windows(
    spark: SparkSession, data_dir: str, horizon: int = 4
) -> DataFrame:
    """Split each route's observed weeks into a context window of volumes and item counts, and a holdout of volumes."""
    panel = read_table(spark, data_dir, "route_panel")
    keys = series_keys(panel)
    value_columns = ("y", "total_items")
    weekly = (
        filter_valid_rows(panel)
        .groupBy(*keys, "ds")
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )
    return panel_to_windows(
        weekly, keys, "ds", value_columns, ["y"], horizon
    ).selectExpr(
        *keys,
        *(f"context.{name} AS context_{name}" for name in ("ds", *value_columns)),
        *(f"holdout.{name} AS holdout_{name}" for name in ("ds", "y")),
    )


def build_dense_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Filter a sparse panel to its dense routes, fill missing weeks and write train, validation and test sets."""
    return write_splits(
        read_table(spark, data_dir, "route_panel"),
        resolve_output_folder(spark, output_dir),
        rule,
    )


def build_sparse_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    val_weeks: int = 4,
    test_weeks: int = 4,
) -> DataFrame:
    """Write train, validation and test sets for all routes without filling missing weeks."""
    rule = SplitRule(val_weeks=val_weeks, test_weeks=test_weeks)
    splits = materialize(
        split_without_gap_fill(read_table(spark, data_dir, "route_panel"), rule)
    )
    run_concurrently(
        spark, *_split_writers(splits, resolve_output_folder(spark, output_dir))
    )
    return splits


def split_panel_by_position(
    spark: SparkSession,
    input_file: str,
    output_prefix: str,
    series_columns: Sequence[str] = ("unique_id",),
    time_column: str = "ds",
    val_len: int = 1,
    test_len: int = 1,
    typed_as: str | None = None,
) -> DataFrame:
    """Split any panel file chronologically within each series and write ``<output_prefix>_<split>.csv``.

    Values are written exactly as they were read. Returned columns are strings, or are cast to the
    schema of the table named by ``typed_as``.
    """
    panel = read_panel(spark, input_file, [*series_columns, time_column], typed=False)
    splits = materialize(
        split_by_position(panel, series_columns, time_column, val_len, test_len)
    )
    folder, _, stem = output_prefix.rpartition("/")
    # Add the row id to the sort key to avoid partition skew when many rows share a series and time.
    order_by = [
        *(
            key
            for name in (*series_columns, time_column)
            for key in sort_keys(panel, name)
        ),
        ROW_ID,
    ]
    outputs = {
        f"{stem}_{name}": _filter_split(splits, name).drop(ROW_ID) for name in SPLITS
    }
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, folder or ".", name, order_by)
            for name, df in outputs.items()
        ),
    )
    types = (
        {field.name: field.dataType for field in TABLE_SCHEMAS[typed_as]}
        if typed_as
        else {}
    )
    casts = {
        name: F.col(name).try_cast(types[name])
        for name in panel.columns
        if name in types
    }
    return splits.drop(ROW_ID).withColumns(casts)
