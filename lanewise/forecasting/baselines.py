"""Baseline forecasters used to benchmark all other forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.forecasting.models import trend_line
from lanewise.forecasting.scoring import make_model_forecaster

SEASONAL_NAIVE = "seasonal_naive"


def seasonal_naive(windows: DataFrame) -> DataFrame:
    """Repeat each context's last season, or its last value if the context is shorter than a season."""
    period_sql = "if(context_len < season, 1, season)"
    step_forecast_sql = (
        f"step -> context_values[context_len - {period_sql} + step % {period_sql}]"
    )
    return windows.selectExpr(
        "*", f"transform(sequence(0, horizon - 1), {step_forecast_sql}) AS forecast"
    )


def line(windows: DataFrame) -> DataFrame:
    """Extrapolate a least-squares linear trend fitted to each context."""
    return make_model_forecaster(trend_line, scaler="none")(windows)
