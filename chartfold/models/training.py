"""Train a model, publish it, and score with the published copy."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from chartfold.sinks.store import Store

log = logging.getLogger(__name__)


def train_and_publish(
    store: Store,
    model_name: str,
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    preprocessors: Sequence[Transformer] = (),
) -> PipelineModel | None:
    """Fit a pipeline, publish it as ``model_name``, and return the model reloaded from the store.

    Scoring with the reloaded copy guarantees that predictions come from the published model.
    ``preprocessors`` are stages already applied to ``train_df``; they are prepended to the saved
    pipeline. If ``train_df`` is empty, nothing is published and None is returned.
    """
    if train_df.isEmpty():
        log.warning(
            "there are no examples to train %s on; its predictions are constant",
            model_name,
        )
        return None
    model = PipelineModel(
        [*preprocessors, *Pipeline(stages=list(stages)).fit(train_df).stages]
    )
    with store.update() as update:
        update.replace_files(model_name, "spark-ml", model.save)
    return load_model(store, model_name)


def load_model(store: Store, model_name: str) -> PipelineModel:
    return PipelineModel.load(store.snapshot().folder(model_name))


def with_prediction(
    df: DataFrame,
    model: Transformer | None,
    output_col: str,
    prediction_expr: Column,
    untrained: object,
) -> DataFrame:
    """Add ``output_col`` by evaluating ``prediction_expr`` on the model's output.

    Falls back to the constant ``untrained`` if ``model`` is None.
    """
    if model is None:
        return df.withColumn(output_col, lit(untrained))
    return model.transform(df).select(*df.columns, prediction_expr.alias(output_col))
