"""Model inference on batch and streaming DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf, struct

from shelfwave.columns import FEATURES
from shelfwave.shipping import ship

MAX_MODEL_BYTES = 512 * 1024**2


class Predictor(Protocol):
    """Interface for models that predict from the seven feature columns, such as ``Forest``."""

    def predict(self, features: pd.DataFrame) -> ArrayLike: ...


def forecast_batch(predictor: Predictor, features: pd.DataFrame) -> np.ndarray:
    """Return one forecast per row. The predictor may return a scalar for a single-row batch."""
    forecasts = np.asarray(predictor.predict(features[FEATURES]), dtype=float).ravel()
    if len(forecasts) != len(features):
        raise ValueError(
            f"The model gave {len(forecasts)} forecasts for {len(features)} rows"
        )
    return forecasts


@dataclass(frozen=True)
class ServingModel:
    """A predictor, with the model name and version to record alongside its forecasts."""

    predictor: Predictor
    name: str = "custom"
    version: str = "unknown"

    def with_forecast(self, df: DataFrame) -> DataFrame:
        """Add the ``y_hat``, ``model_name`` and ``model_version`` columns."""
        metadata_cols = {
            "model_name": lit(self.name),
            "model_version": lit(self.version),
        }
        return df.withColumns({"y_hat": self.forecast(), **metadata_cols})

    def forecast(self) -> Column:
        """Return the forecast column, which is null if any of the seven features is missing."""

        def predict_complete_rows(
            predictor: Predictor, features: pd.DataFrame
        ) -> pd.Series:
            complete_rows = features.dropna()
            forecasts = (
                forecast_batch(predictor, complete_rows) if len(complete_rows) else []
            )
            return pd.Series(forecasts, complete_rows.index, dtype=float).reindex(
                features.index
            )

        return self.apply(predict_complete_rows, FEATURES, "double")

    def apply(
        self,
        func: Callable[[Predictor, pd.DataFrame], pd.Series],
        columns: list[str],
        return_type: str,
    ) -> Column:
        """Apply ``func`` as a pandas UDF to the broadcast predictor and batches of ``columns``."""
        broadcast_predictor = self._shipped

        @pandas_udf(return_type)
        def apply_model(batch: pd.DataFrame) -> pd.Series:
            return func(broadcast_predictor.value, batch)

        return apply_model(struct(*columns))

    @cached_property
    def _shipped(self) -> Broadcast:
        return ship(self.predictor, MAX_MODEL_BYTES)
