"""Tests that column-expression models avoid recomputing their input history."""

import pytest
from pyspark.sql import functions as F

from lanewise.forecasting.expressions import TREND_LINE


def test_history_expression_appears_once_in_analyzed_plan(spark):
    history = F.expr("transform(sequence(1, 512), n -> double(2 * n + id))")
    steps = F.expr("array(1, 2)")
    forecast = spark.range(1).select(
        TREND_LINE.direct(history, steps, "none").alias("yhat")
    )
    assert (
        forecast._jdf.queryExecution().analyzed().toString().count("sequence(1, 512")
        == 1
    )
    assert forecast.first().yhat == pytest.approx([1026, 1028])
