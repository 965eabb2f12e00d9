"""The common forecaster interface and an adapter for NumPy models."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    transform,
    when,
    zeroifnull,
)

from carbonmix.functions.checks import INTENSITY_RANGE, SHARE_RANGE, clamp
from carbonmix.functions.clock import add_hours
from carbonmix.models.contexts import CONTEXT_HOURS, HORIZON_HOURS
from carbonmix.schemas import INTENSITY, PACKED_FORECASTS

# Maps a matrix of histories, one per row with NaN for missing hours, to a matrix of 24 forecasts per row.
ArrayModel = Callable[[np.ndarray], np.ndarray]

_CONTEXT_KEY = ("area_id", "metric", "origin_ts")


def to_predictions(df: DataFrame, model: str) -> DataFrame:
    """Convert rows of `area_id`, `metric`, `origin_ts`, `horizon` and `predicted` to the predictions schema."""
    return df.select(
        "area_id",
        "metric",
        lit(model).alias("model"),
        "origin_ts",
        add_hours("origin_ts", col("horizon")).alias("target_ts"),
        "horizon",
        col("predicted").cast("double"),
    )


class Forecaster(ABC):
    """Base class for models that forecast the 24 hours after each context's origin.

    If `keeps_to_range` is set, the forecaster receives only valid values and its output is clamped to the valid range.
    """

    name: str
    context_hours = CONTEXT_HOURS
    min_present = 1
    keeps_to_range = True
    rounds_forecasts = True

    def forecast(self, contexts: DataFrame, packed: bool = False) -> DataFrame:
        """Return predictions for the contexts that have at least `min_present` non-null hours.

        With `packed`, a `MultiHorizonForecaster` returns one row per origin, which is far cheaper to store.
        """
        return self._finish(self.predict(self._eligible(contexts)))

    def forecast_every_hour(self, contexts: DataFrame) -> DataFrame:
        """Like `forecast`, but fill hours that have no prediction with the mean of the history."""
        eligible = self._eligible(contexts)
        total = aggregate(
            "history", lit(0.0), lambda acc, value: acc + zeroifnull(value)
        )
        horizon = explode(sequence(lit(1), lit(HORIZON_HOURS))).alias("horizon")
        means = eligible.select(
            *_CONTEXT_KEY, (total / col("n_present")).alias("mean")
        ).select("*", horizon)
        joined = means.join(self.predict(eligible), [*_CONTEXT_KEY, "horizon"], "left")
        return self._finish(
            joined.withColumn("predicted", coalesce("predicted", "mean"))
        )

    @abstractmethod
    def predict(self, contexts: DataFrame) -> DataFrame:
        """Return raw forecasts with columns `area_id`, `metric`, `origin_ts`, `horizon` and `predicted`."""

    def _eligible(self, contexts: DataFrame) -> DataFrame:
        if "metric" not in contexts.columns:
            contexts = contexts.withColumn("metric", lit(INTENSITY))
        return contexts.where(col("n_present") >= self.min_present)

    def _finish(self, forecasts: DataFrame) -> DataFrame:
        if self.keeps_to_range:
            forecasts = forecasts.withColumn(
                "predicted", self._in_range(col("predicted"))
            )
        return to_predictions(forecasts, self.name)

    def _in_range(self, value: Column) -> Column:
        ranges = (INTENSITY_RANGE, SHARE_RANGE)
        clamped_intensity, clamped_share = (
            clamp(value, bounds, self.rounds_forecasts) for bounds in ranges
        )
        return when(col("metric") == INTENSITY, clamped_intensity).otherwise(
            clamped_share
        )


def explode_horizons(contexts: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per non-null element, with the first array position as horizon 1."""
    exploded = contexts.select(
        *_CONTEXT_KEY, posexplode(array_col).alias("index", "predicted")
    )
    return exploded.where(isnotnull("predicted")).withColumn(
        "horizon", col("index") + 1
    )


class MultiHorizonForecaster(Forecaster):
    """A forecaster that predicts all 24 horizons of an origin at once."""

    def forecast(self, contexts: DataFrame, packed: bool = False) -> DataFrame:
        if not packed:
            return super().forecast(contexts)
        values = col(PACKED_FORECASTS).cast("array<double>")
        if self.keeps_to_range:
            values = transform(
                values, lambda value: when(isnotnull(value), self._in_range(value))
            )
        packed_forecasts = self.predict_day(self._eligible(contexts))
        model = lit(self.name).cast("string")
        return packed_forecasts.select(
            *_CONTEXT_KEY, model.alias("model"), values.alias(PACKED_FORECASTS)
        )

    def predict(self, contexts: DataFrame) -> DataFrame:
        return explode_horizons(self.predict_day(contexts), PACKED_FORECASTS)

    @abstractmethod
    def predict_day(self, contexts: DataFrame) -> DataFrame:
        """Return raw forecasts with columns `area_id`, `metric`, `origin_ts` and the `PACKED_FORECASTS` array."""


class ArrayForecaster(MultiHorizonForecaster):
    """Runs an `ArrayModel` on batches of contexts. NaN outputs are treated as missing forecasts."""

    def __init__(
        self,
        name: str,
        model: ArrayModel,
        min_present: int = 48,
        context_hours: int = CONTEXT_HOURS,
        rounds_forecasts: bool = True,
    ):
        self.name = name
        self.min_present = min_present
        self.context_hours = context_hours
        self.rounds_forecasts = rounds_forecasts
        self._model = model

    def predict_day(self, contexts: DataFrame) -> DataFrame:
        model, hours = self._model, self.context_hours

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = (
                    batch["history"]
                    .flatten()
                    .cast(pa.float64())
                    .to_numpy(zero_copy_only=False)
                )
                forecasts = np.asarray(
                    model(values.reshape(-1, hours).copy()), dtype=float
                )
                flat_forecasts = pa.array(
                    forecasts.reshape(len(batch) * HORIZON_HOURS), from_pandas=True
                )
                packed_forecasts = pa.FixedSizeListArray.from_arrays(
                    flat_forecasts, HORIZON_HOURS
                ).cast(pa.list_(pa.float64()))
                yield batch.drop_columns("history").append_column(
                    PACKED_FORECASTS, packed_forecasts
                )

        return contexts.select(*_CONTEXT_KEY, "history").mapInArrow(
            predict_batches,
            f"area_id bigint, metric string, origin_ts timestamp, {PACKED_FORECASTS} array<double>",
        )
