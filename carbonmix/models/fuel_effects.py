"""Linear regression of intensity on the generation mix, robust to outliers such as spikes and all-zero mixes.

The model minimises the Huber loss with a fixed threshold. Spark ML's Huber regression also estimates a scale,
which makes the threshold data-dependent, so the solver is implemented here: each iteration runs one aggregation
over the readings and returns a 5x5 linear system to solve.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, nvl2, when

from carbonmix.functions.checks import (
    INTENSITY_RANGE,
    clamp,
    is_valid_intensity,
    is_valid_mix,
)
from carbonmix.operators.readings import (
    get_latest_day_start,
    readings,
    get_valid_readings,
)
from carbonmix.schemas import FUELS, HOUR_KEY, INTENSITY, METRICS, SHARE_COLUMNS
from carbonmix.sources.files import scratch_space
from carbonmix.sources.tables import create_empty_df

TERMS = ("intercept", *FUELS)
HUBER_THRESHOLD = 10.0

_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FuelEffects:
    """Fitted coefficients, in `TERMS` order, and the number of training readings."""

    coefficients: tuple[float, ...]
    n_readings: int

    def estimate(self) -> Column:
        """Return the intensity predicted from a row's fuel shares."""
        return expr(_build_linear_sql(self.coefficients))


@dataclass(frozen=True)
class _LossStats:
    """Loss, negative gradient (`downhill`) and weighted Gram matrices of inliers (`near`) and outliers (`far`)."""

    n_readings: int
    loss: float
    downhill: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the update step: Newton at damping 0, reweighted least squares (never overshoots) at damping 1."""
        return np.linalg.lstsq(
            self.near + damping * self.far, self.downhill, rcond=1e-14
        )[0]


def fit_fuel_effects(
    telemetry: DataFrame, threshold: float = HUBER_THRESHOLD
) -> FuelEffects | None:
    """Fit the model to all readings with a valid intensity and mix. Return None if there are none."""
    with scratch_space(telemetry.sparkSession) as materialize:
        valid_df = materialize(
            get_valid_readings(telemetry).filter(is_valid_mix()).select(*METRICS)
        )
        ols_stats = _compute_loss_stats(valid_df, np.zeros(len(TERMS)), math.inf)
        if ols_stats.n_readings == 0:
            return None

        coefficients, damping = ols_stats.step(0), 0.1
        stats = _compute_loss_stats(valid_df, coefficients, threshold)
        # Each iteration lowers the loss or shrinks the next step, so the expected gain falls below any tolerance.
        while True:
            step = stats.step(damping)
            if step @ stats.downhill <= _TOLERANCE * max(stats.loss, 1):
                return FuelEffects(
                    tuple((coefficients + step).tolist()), stats.n_readings
                )
            trial_stats = _compute_loss_stats(valid_df, coefficients + step, threshold)
            if trial_stats.loss < stats.loss:
                coefficients, stats, damping = (
                    coefficients + step,
                    trial_stats,
                    max(damping / 10, _TOLERANCE),
                )
            else:
                damping *= 4


def compute_robust_fuel_effects(telemetry: DataFrame) -> DataFrame:
    """Return one row per term: the intercept and the change in intensity per percentage point of each fuel."""
    spark = telemetry.sparkSession
    schema = "term string, coefficient double, n_readings bigint"
    model = fit_fuel_effects(telemetry)
    if model is None:
        return create_empty_df(spark, schema)
    columns = {
        "term": TERMS,
        "coefficient": model.coefficients,
        "n_readings": [model.n_readings] * len(TERMS),
    }
    return spark.createDataFrame(pa.table(columns), schema)


def estimate_intensity_from_mix(telemetry: DataFrame) -> DataFrame:
    """Estimate intensity for readings without a valid value (`imputed`) and for the latest day (`holdout`).

    The latest day is excluded from training, so its rows measure out-of-sample accuracy.
    """
    holdout_start = get_latest_day_start(telemetry)
    model = fit_fuel_effects(telemetry.filter(col("ts") < holdout_start))
    estimates = (
        readings(telemetry)
        .withColumn("actual", when(is_valid_intensity(INTENSITY), col(INTENSITY)))
        .filter(is_valid_mix() & (isnull("actual") | (col("hour_ts") >= holdout_start)))
        .select(
            *HOUR_KEY,
            nvl2("actual", lit("holdout"), lit("imputed")).alias("kind"),
            "actual",
            clamp(model.estimate() if model else lit(0.0), INTENSITY_RANGE).alias(
                "estimated"
            ),
        )
    )
    return estimates.filter(lit(model is not None))


def _build_linear_sql(coefficients: Iterable[float]) -> str:
    return " + ".join(
        f"double('{value}') * {term}"
        for value, term in zip(coefficients, ("1", *SHARE_COLUMNS), strict=True)
    )


def _compute_loss_stats(
    valid_df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _LossStats:
    """Compute the loss statistics in one pass, down-weighting outliers to cap their influence at the threshold."""
    threshold_sql = f"double('{threshold}')"
    terms = ("1", *SHARE_COLUMNS)

    def build_weighted_sums_sql(factor: str) -> str:
        return (
            f"array({', '.join(f'sum({factor} * {term} * weight)' for term in terms)})"
        )

    totals = (
        valid_df.withColumn(
            "residual", expr(f"{INTENSITY} - ({_build_linear_sql(coefficients)})")
        )
        .withColumn("is_near", expr(f"abs(residual) <= {threshold_sql}"))
        .withColumn("weight", expr(f"if(is_near, 1, {threshold_sql} / abs(residual))"))
        .groupBy("is_near")
        .agg(
            count("*").alias("n"),
            expr("sum(weight * (1 - weight / 2) * residual * residual)").alias("loss"),
            expr(build_weighted_sums_sql("residual")).alias("downhill"),
            expr(f"array({', '.join(map(build_weighted_sums_sql, terms))})").alias(
                "curvature"
            ),
        )
        .collect()
    )
    zero_matrix = np.zeros((len(terms), len(terms)))
    gram_matrices = {row.is_near: np.array(row.curvature) for row in totals}
    return _LossStats(
        n_readings=sum(row.n for row in totals),
        loss=sum(row.loss for row in totals),
        downhill=sum((np.array(row.downhill) for row in totals), zero_matrix[0]),
        near=gram_matrices.get(True, zero_matrix),
        far=gram_matrices.get(False, zero_matrix),
    )
