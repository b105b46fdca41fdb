"""Train one model across many series, checkpointing each epoch so that interrupted runs can resume."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting.regression import Regression
from lanewise.forecasting.scoring import forecast_column, wrap_model
from lanewise.operators.accuracy import pooled_metric_aggs
from lanewise.operators.scaling import with_scale
from lanewise.operators.windows import contexts_to_records, forecast_steps
from lanewise.runtime import intermediates, estimate_task_count
from lanewise.sources.settings import TrainingSettings, save_or_validate_settings
from lanewise.sources.stores import list_deliveries, new_delivery


def learned_forecast(windows: DataFrame) -> DataFrame:
    """Forecast routes with one model fitted on their full contexts. Holdouts are excluded from training."""
    return (
        Regression()
        .refined(contexts_to_records(windows).repartition(estimate_task_count(windows)))
        .forecast(windows)
    )


def train_in_epochs(
    spark: SparkSession,
    get_examples: Callable[[int], DataFrame],
    checkpoint_dir: str,
    settings: TrainingSettings,
) -> Iterator[Regression]:
    """Train incrementally on ``get_examples(epoch)`` and yield the model after each epoch, starting at 1.

    Each model is saved to ``checkpoint_dir``. A later call resumes from the last checkpoint, provided
    that no setting other than the number of epochs has changed.
    """
    save_or_validate_settings(spark, checkpoint_dir, settings.shaping_the_model())
    checkpoints = list_deliveries(spark, checkpoint_dir)
    regression = Regression(scaler=settings.scaler)
    for epoch in range(1, settings.epochs + 1):
        if epoch <= len(checkpoints):
            regression = Regression.load(
                spark, f"{checkpoints[epoch - 1].folder}/model.json"
            )
        else:
            with intermediates():
                regression = regression.refined(get_examples(epoch), settings.loss)
            with new_delivery(spark, checkpoint_dir, "epoch") as delivery:
                regression.save(spark, f"{delivery.folder}/model.json")
        yield regression


def validate(models: Sequence[Regression], windows: DataFrame) -> DataFrame:
    """Compute each epoch's validation metrics in one scan. ``scaled_mse`` scales errors by each window's range."""
    epoch_forecasts = F.array(
        *(
            forecast_column(wrap_model(regression.model, scaler=regression.scaler))
            for regression in models
        )
    )
    return (
        forecast_steps(
            with_scale(windows, "min_max").select(
                "*", F.posexplode(epoch_forecasts).alias("epoch", "forecast")
            )
        )
        .groupBy(F.expr("epoch + 1 AS epoch"))
        .agg(
            F.expr("avg(pow((y_true - yhat) / spread, 2)) AS scaled_mse"),
            *pooled_metric_aggs(),
        )
    )
