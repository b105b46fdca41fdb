"""Jobs that transform packed benchmark series into model inputs: windows, scaled values and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.calendar import calendar_fields
from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.functions.encodings import cyclic_encoding, position_encoding
from lanewise.operators.scaling import perturb_constant_series, scaled_points
from lanewise.operators.windows import (
    CONTEXT_LIMIT,
    build_complete_windows,
    build_windows,
    left_pad,
    explode_truncated_records,
    truncate_records,
    explode_records,
    running_mean_labels,
    timestamp_at_position,
    explode_windows,
)
from lanewise.runtime import resolve_output_folder
from lanewise.sources.sinks import partitioned_writer
from lanewise.sources.stores import DatasetStore
from lanewise.sources.tables import read_table

__all__ = [
    "calendar_features",
    "constant_guard",
    "cyclic_features",
    "holdout_windows",
    "left_padded_series",
    "mean_to_date_labels",
    "position_features",
    "records_to_panel",
    "scale_min_max",
    "scale_robust",
    "store_benchmark_series",
]

STORED_RECORDS_SCHEMA = (
    "series_id bigint, dataset string, item_id string, freq string, horizon int, start_ts timestamp_ntz,"
    " target_values array<double>, first_pos int"
)
_SCALED_COLUMNS = ("series_id", "pos", "is_target", "center", "spread", "scaled")


def read_series_records(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Read the packed benchmark series (one row per series) from ``data_dir``."""
    return read_table(spark, data_dir, "series_records", spread)


def records_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode packed series into one timestamped row per value."""
    return explode_records(read_series_records(spark, data_dir)).select(
        "series_id", "dataset", "item_id", "pos", "ts", "y"
    )


def left_padded_series(
    spark: SparkSession, data_dir: str, context_limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Equalize series lengths per dataset by truncating old values and left-padding short series with zeros."""
    records = read_series_records(spark, data_dir, spread=False)
    return left_pad(records, context_limit).select(
        "series_id", "slot", "ts", "y", "is_pad"
    )


def holdout_windows(
    spark: SparkSession, data_dir: str, context_limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Split each series into a context (model input) and a holdout (prediction target)."""
    return build_complete_windows(
        read_series_records(spark, data_dir, spread=False), context_limit
    ).select(
        "series_id",
        "dataset",
        timestamp_at_position(F.col("context_offset")).alias("context_start"),
        timestamp_at_position(F.expr("context_offset + context_len")).alias(
            "holdout_start"
        ),
        "context_values",
        "holdout_values",
    )


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each window by its context's range, returning both scaled and inverse-transformed values."""
    return scaled_points(
        build_complete_windows(read_series_records(spark, data_dir)), "min_max"
    ).select(*_SCALED_COLUMNS, "restored")


def scale_robust(
    spark: SparkSession, data_dir: str, limit: float | None = None
) -> DataFrame:
    """Scale each window by its context's median and IQR, which are robust to outliers and missing values."""
    return scaled_points(
        build_windows(read_series_records(spark, data_dir)), "robust", limit
    ).select(*_SCALED_COLUMNS)


def constant_guard(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Perturb the first value of constant contexts to avoid zero variance in scaling and training."""
    perturbed = perturb_constant_series(
        build_complete_windows(read_series_records(spark, data_dir, spread=False)),
        Draws(seed, "series_id"),
    )
    return perturbed.select("series_id", "is_constant", "bump", "guarded_values")


def mean_to_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two training labels for each holdout step: the point value and the running mean."""
    return running_mean_labels(
        build_complete_windows(read_series_records(spark, data_dir, spread=False))
    )


def calendar_features(
    spark: SparkSession, data_dir: str, sub_day: bool = True
) -> DataFrame:
    """Extract calendar fields from the timestamp of every point in each series."""
    points = explode_records(read_series_records(spark, data_dir)).select(
        "series_id", "pos", "ts"
    )
    return points.withColumns(calendar_fields(F.col("ts"), sub_day))


def cyclic_features(
    spark: SparkSession, data_dir: str, sub_day: bool = True
) -> DataFrame:
    """Encode the calendar fields of every window point as sine and cosine features."""
    latest_year = F.year(
        timestamp_at_position(F.expr("context_offset + context_len - 1")).cast("date")
    )
    windows = build_complete_windows(read_series_records(spark, data_dir)).withColumn(
        "latest_year", latest_year
    )
    points = explode_windows(windows).withColumn(
        "ts", timestamp_at_position(F.col("pos"))
    )
    features = cyclic_encoding(F.col("ts"), F.col("latest_year"), sub_day)
    return points.select("series_id", "pos", features.alias("features"))


def position_features(spark: SparkSession, data_dir: str, width: int = 36) -> DataFrame:
    """Compute a sinusoidal positional encoding of every window point, for models that ignore dates."""
    points = explode_windows(
        build_complete_windows(read_series_records(spark, data_dir))
    )
    features = position_encoding(F.col("window_pos"), width)
    return points.select("series_id", "pos", "window_pos", features.alias("features"))


def store_benchmark_series(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    context_limit: int = CONTEXT_LIMIT,
) -> DataFrame:
    """Write each series' recent values partitioned by dataset, skipping datasets already stored.

    Series are stored packed and returned as one timestamped row per value.
    """

    def write_series(records: DataFrame, folder: str) -> None:
        partitioned_writer(records, "dataset").parquet(f"{folder}/series")

    store = DatasetStore(spark, resolve_output_folder(spark, store_dir))
    store.fill(
        truncate_records(
            read_series_records(spark, data_dir, spread=False), context_limit
        ),
        write_series,
    )
    return explode_truncated_records(
        store.read("series", STORED_RECORDS_SCHEMA)
    ).select("series_id", "dataset", "pos", "ts", "y")
