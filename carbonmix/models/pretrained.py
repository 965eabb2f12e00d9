"""Inference with a pretrained time-series model in ONNX format. Requires `onnxruntime` on the executors.

The model takes a float tensor `[batch, context hours]` and returns `[batch, 24 or more hours]`, or
`[batch, samples or quantiles, 24 or more hours]`, in which case the median is used. Models are broadcast, so
those larger than `MAX_MODEL_BYTES` are rejected; install them on the executors and load them in an
`ArrayForecaster` instead.
"""

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from carbonmix.models.contexts import CONTEXT_HOURS, HORIZON_HOURS
from carbonmix.models.forecaster import ArrayForecaster, ArrayModel
from carbonmix.sources.files import broadcast_file

MAX_MODEL_BYTES = 256 << 20

# Histories per inference call, to bound the memory usage of large models.
_BATCH_SIZE = 512


def load_latest_forecaster(
    releases: DataFrame, min_present: int = 24
) -> ArrayForecaster | None:
    """Load the release with the highest `model_id` as a forecaster, or return None if the table is empty.

    Released models do their own scaling and gap filling, so histories are passed in without preprocessing.
    """
    latest_df = releases.where(
        col("model_id") == releases.agg(F.max("model_id")).scalar()
    )
    broadcastable_file = when(
        length("model_file") <= MAX_MODEL_BYTES, col("model_file")
    )
    release = latest_df.select(
        "model_name", broadcastable_file.alias("model_file")
    ).first()
    if release is None:
        return None
    if release.model_file is None:
        raise ValueError(
            f"{release.model_name} has over {MAX_MODEL_BYTES} bytes and may not be broadcast"
        )
    weights = releases.sparkSession.sparkContext.broadcast(bytes(release.model_file))
    return ArrayForecaster(
        release.model_name, _OnnxModel(weights), min_present, rounds_forecasts=False
    )


def load_pretrained_forecaster(
    spark: SparkSession,
    model_path: str,
    min_present: int = 24,
    context_hours: int = CONTEXT_HOURS,
) -> ArrayForecaster:
    """Load a general-purpose model as a forecaster named after its file.

    The model expects gap-free input with a mean of 1, so histories are interpolated and mean-scaled.
    """
    model = _with_mean_scaling(
        _OnnxModel(broadcast_file(spark, model_path, MAX_MODEL_BYTES))
    )
    return ArrayForecaster(
        model_path.rpartition("/")[2].removesuffix(".onnx"),
        model,
        min_present,
        context_hours,
    )


def _with_mean_scaling(model: ArrayModel) -> ArrayModel:
    def forecast(histories: np.ndarray) -> np.ndarray:
        interpolated = (
            pd.DataFrame(histories.T).interpolate(limit_direction="both").to_numpy().T
        )
        scale = np.maximum(interpolated.mean(axis=1, keepdims=True), 1)
        return model(interpolated / scale) * scale

    return forecast


class _OnnxModel:
    """ONNX model wrapper that lazily creates one inference session per task."""

    def __init__(self, weights: Broadcast):
        self._weights = weights
        self._session = None

    def __call__(self, histories: np.ndarray) -> np.ndarray:
        batches = np.split(
            np.ascontiguousarray(histories, np.float32),
            range(_BATCH_SIZE, len(histories), _BATCH_SIZE),
        )
        return np.concatenate([self._run(batch) for batch in batches])

    def _run(self, batch: np.ndarray) -> np.ndarray:
        self._session = self._session or self._open()
        output = self._session.run(None, {self._session.get_inputs()[0].name: batch})[0]
        return (np.median(output, axis=1) if output.ndim == 3 else output)[
            :, :HORIZON_HOURS
        ]

    def _open(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self._weights.value, options, providers=["CPUExecutionProvider"]
        )
