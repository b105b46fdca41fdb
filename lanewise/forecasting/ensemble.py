"""Reduce forecast variance by ensembling runs of a model with increasing dropout on the history."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.forecasting import Forecaster
from lanewise.forecasting.batch import Model, window_fields
from lanewise.forecasting.scoring import (
    forecast_column,
    make_model_forecaster,
    wrap_model,
)
from lanewise.functions.arrays import mean, quantile_of_sorted
from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.runtime import with_columns_evaluated_once

ENSEMBLE = "ensemble"


@dataclass(frozen=True)
class DropoutEnsemble:
    """Ensemble forecaster whose members use context dropout rates evenly spaced from 0 to ``max_share``.

    ``keys`` identify a window. Adds the columns ``forecast`` and ``dropped``, the context positions
    masked for each member. All members are evaluated within the window's row, so there is no shuffle.
    """

    model: Model
    members: int = 4
    max_share: float = 0.4
    combine: str = "mean"
    scaler: str = "min_max"
    keys: tuple[str, ...] = ("series_id",)
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.combine not in ("mean", "median"):
            raise ValueError(
                f"Members combine by mean or median, not by {self.combine!r}"
            )
        if self.members < 1 or not 0 <= self.max_share < 1:
            raise ValueError(
                "An ensemble needs a member, and each member must keep a value"
            )

    def __call__(self, windows: DataFrame) -> DataFrame:
        predict = wrap_model(self.model, scaler=self.scaler)
        fields = window_fields(windows)
        contexts = (
            _mask_positions(f"dropped[{member}]", "context_values")
            for member in range(self.members)
        )
        dropout_df = with_columns_evaluated_once(
            windows, dropped=F.array(*map(self._dropped_by, range(self.members)))
        )
        runs_df = with_columns_evaluated_once(
            dropout_df,
            runs=F.array(
                *(forecast_column(predict, context, fields) for context in contexts)
            ),
        )
        predictions_by_step = F.expr(
            "transform(sequence(0, horizon - 1), step -> transform(runs, run -> run[step]))"
        )
        ensemble_forecast = F.transform(
            predictions_by_step, mean if self.combine == "mean" else _median
        )
        return with_columns_evaluated_once(runs_df, forecast=ensemble_forecast).drop(
            "runs"
        )

    def _dropped_by(self, member: int) -> Column:
        # Use integer arithmetic: in floating point, 0.4 * 15 / 3 falls just short of 2.
        dropout_rate = Fraction(str(self.max_share)) * member / max(self.members - 1, 1)
        n_dropped = F.expr(
            f"int({dropout_rate.numerator}L * context_len DIV {dropout_rate.denominator})"
        )
        return Draws(self.seed, *self.keys).subset(
            f"member {member}", n_dropped, F.col("context_len")
        )


def _median(values: Column) -> Column:
    return quantile_of_sorted(F.sort_array(values), 0.5)


def _mask_positions(positions: str, values: str) -> Column:
    """Set ``values`` to null at ``positions``, which must be ascending because the mask is built from run lengths."""
    segments_sql = f"""zip_with(array_prepend({positions}, -1), array_append({positions}, size({values})),
        (gap, next_gap) -> array_append(array_repeat(true, next_gap - gap - 1), false))"""
    mask_sql = f"slice(flatten({segments_sql}), 1, size({values}))"
    return F.expr(
        f"zip_with({values}, {mask_sql}, (value, kept) -> if(kept, value, NULL))"
    )


def build_forecaster(model: Model, style: str, scaler: str = "min_max") -> Forecaster:
    """Build a forecaster that runs ``model`` in the given ``style``, which may be the dropout ensemble."""
    return (
        DropoutEnsemble(model, scaler=scaler)
        if style == ENSEMBLE
        else make_model_forecaster(model, style, scaler)
    )
