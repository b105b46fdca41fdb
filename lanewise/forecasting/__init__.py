"""Forecasters and utilities for applying a custom model to every series.

A *forecaster* takes a DataFrame of windows (see ``lanewise.operators.windows``) and adds ``forecast``,
an array of ``horizon`` values. A *model* is a NumPy function that ``scoring.make_model_forecaster``
wraps as a forecaster.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Forecaster = Callable[[DataFrame], DataFrame]
