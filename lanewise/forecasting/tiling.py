"""Split full histories into training windows (tiles), so that a model trains on all available values.

Each history is split backwards from its end into non-overlapping holdouts of one horizon, with the
preceding values as context. The remaining one to two horizons at the start form the first context.
For short histories, the horizon is capped at a third of their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.windows import (
    CONTEXT_LIMIT,
    build_complete_windows,
    with_season,
)
from lanewise.runtime import with_columns_evaluated_once

# Record columns required to build tiles.
RECORD_FIELDS = ("target_values", "first_pos", "start_ts", "freq", "season", "horizon")
_TILE_HORIZON = (
    f"int(greatest(least(horizon, size(target_values) DIV 3, {CONTEXT_LIMIT // 2}), 1))"
)


def filter_tileable_records(histories: DataFrame) -> DataFrame:
    """Keep records with at least two values (one context, one target) and set ``horizon`` to the tile horizon."""
    with_first_pos = (
        histories
        if "first_pos" in histories.columns
        else histories.withColumn("first_pos", F.lit(0))
    )
    return (
        with_season(with_first_pos)
        .filter("size(target_values) >= 2")
        .withColumn("horizon", F.expr(_TILE_HORIZON))
    )


def build_tiled_windows(
    histories: DataFrame, context_limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Build a DataFrame of evaluation windows from the tiles that have no missing values."""
    tile_end_sql = (
        "explode(sequence(size(target_values), 2 * horizon, -horizon)) AS tile_end"
    )
    tiles = filter_tileable_records(histories).selectExpr("*", tile_end_sql)
    offset_sql = f"greatest(tile_end - horizon - {context_limit}, 0)"
    values = F.expr(f"slice(target_values, {offset_sql} + 1, tile_end - {offset_sql})")
    return build_complete_windows(
        with_columns_evaluated_once(
            tiles, target_values=values, first_pos=F.expr(f"first_pos + {offset_sql}")
        )
    )


def tile(histories: pa.RecordBatch) -> pa.RecordBatch:
    """Split ``filter_tileable_records`` output into windows, keeping other columns and missing values (as NaN).

    Contexts and holdouts are views into the records' values, which avoids copying a long history for each tile.
    """
    values = histories["target_values"]
    horizons = histories["horizon"].to_numpy()
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(values)), lengths // horizons - 1)
    n_later_tiles = np.arange(len(rows)) - np.searchsorted(rows, rows)
    cutoffs = lengths[rows] - horizons[rows] * (n_later_tiles + 1)
    record_offsets = (lengths.cumsum() - lengths)[rows]
    flat_values = values.flatten().to_numpy(zero_copy_only=False)
    context_lens = np.minimum(cutoffs, CONTEXT_LIMIT)
    flat_values = np.where(np.isfinite(flat_values), flat_values, np.nan)
    window_columns = {
        "context_offset": histories["first_pos"].to_numpy()[rows]
        + cutoffs
        - context_lens,
        "context_values": pa.ListViewArray.from_arrays(
            record_offsets + cutoffs - context_lens, context_lens, flat_values
        ),
        "holdout_values": pa.ListViewArray.from_arrays(
            record_offsets + cutoffs, horizons[rows], flat_values
        ),
    }
    passthrough = histories.drop_columns(["target_values", "first_pos"]).take(rows)
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | window_columns
    )
