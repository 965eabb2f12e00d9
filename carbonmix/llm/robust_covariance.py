"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

MCD fits the half of a group's points whose covariance has the smallest determinant, so it tolerates up to 50%
outliers. The fit uses concentration steps (Rousseeuw and Van Driessen, 1999) from two initial estimates: the group's
median and its empirical covariance. Every covariance is regularized by adding the identity matrix, so each feature
has at least unit variance, and constant features or many duplicate points cannot make the matrix singular.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from carbonmix.functions.expressions import nested_literal
from carbonmix.sources.files import Materialize

_SUPPORT_FRACTION = 0.5
_SHELLS_PER_LOG_UNIT = 64
_MIN_IMPROVEMENT = 0.01


def fit_mcd(
    points: DataFrame, features: Sequence[str], materializer: Materialize
) -> DataFrame:
    """Fit an MCD model per `group`, returning `n_points`, `center`, `precision` (inverse covariance) and `log_det`.

    Each model iterates until its log-determinant, which is bounded below by 0, stops decreasing. Every iteration
    scans all points but shuffles only partial sums, so groups can be arbitrarily large.
    """
    step = _ConcentrationStep(features)
    models = materializer(step.starts(points))
    while not (unconverged := models.filter("is_moving")).isEmpty():
        models = materializer(
            step(points, unconverged).unionByName(models.filter("NOT is_moving"))
        )
    model = struct("n_points", "center", "precision", "log_det")
    best_models = models.groupBy("group").agg(
        min_by(model, struct("log_det", "start")).alias("model")
    )
    return materializer(best_models.select("group", "model.*"))


def apply_shrinkage(
    groups: DataFrame, models: DataFrame, prior_points: float
) -> DataFrame:
    """Shrink each group's `center` and `precision` toward its ancestors in `lineage` (ordered coarsest to finest).

    A model fitted on n points has weight n / (n + `prior_points`) against the combined estimate of its ancestors.
    """

    def shrink(prior: Column, model: Column) -> Column:
        weight = model["n_points"] / (model["n_points"] + prior_points)

        def interpolate(prior_values: Column, model_values: Column) -> Column:
            return zip_with(
                prior_values, model_values, lambda x, y: x + weight * (y - x)
            )

        recentered = model.withField(
            "center", interpolate(prior["center"], model["center"])
        )
        return recentered.withField(
            "precision", zip_with(prior["precision"], model["precision"], interpolate)
        )

    levels = groups.select(
        col("group").alias("narrowest"), posexplode("lineage").alias("level", "group")
    )
    sorted_models = sort_array(
        collect_list(struct("level", "n_points", "center", "precision"))
    ).alias("models")
    lineages = (
        levels.join(models, "group")
        .groupBy(col("narrowest").alias("group"))
        .agg(sorted_models)
    )
    shrunk = lineages.withColumn("model", aggregate("models", col("models")[0], shrink))
    return shrunk.select("group", "model.center", "model.precision")


def squared_mahalanobis(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance of each point, using the joined `center` and `precision` columns."""
    deviations = [f"({name} - center[{i}])" for i, name in enumerate(features)]
    pairs = combinations_with_replacement(range(len(features)), 2)
    return expr(
        " + ".join(
            f"{1 + (i != j)} * precision[{i}][{j}] * {deviations[i]} * {deviations[j]}"
            for i, j in pairs
        )
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-squared / degrees of freedom)."""
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


class _ConcentrationStep:
    """One MCD concentration step (C-step): refit each model on the half of the points closest to it."""

    def __init__(self, features: Sequence[str]):
        self._features = features
        self._axes = range(len(features))
        pairs = combinations_with_replacement(self._axes, 2)
        self._moments = {"n": "1D", **{f"s{i}": features[i] for i in self._axes}}
        self._moments |= {
            f"s{i}_{j}": f"{features[i]} * {features[j]}" for i, j in pairs
        }
        # Consistency correction: the central half of a normal sample underestimates the covariance by a known factor.
        cutoff = chi_squared_quantile(_SUPPORT_FRACTION, len(features))
        dof = len(features) + 2
        self._consistency = _SUPPORT_FRACTION / _wilson_hilferty_normal(dof).cdf(
            (cutoff / dof) ** (1 / 3)
        )

    def starts(self, points: DataFrame) -> DataFrame:
        # Round to limit the number of distinct values the exact median must hold in memory.
        median = array(*(F.median(F.round(name, 1)) for name in self._features)).alias(
            "median"
        )
        empirical = self._with_model(
            points.groupBy("group").agg(median, *self._sums()), scale=1
        )
        identity = nested_literal(
            [[int(i == j) for j in self._axes] for i in self._axes],
            "array<array<double>>",
        )
        initial_estimates = array(
            struct("center", "precision"),
            struct(col("median").alias("center"), identity.alias("precision")),
        )
        initial_models = empirical.select(
            "group",
            col("n").alias("n_points"),
            posexplode(initial_estimates).alias("start", "model"),
        )
        convergence_cols = lit(float("inf")).alias("log_det"), lit(True).alias(
            "is_moving"
        )
        return initial_models.select(
            "group", "n_points", "start", "model.*", *convergence_cols
        )

    def __call__(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Aggregate points into narrow distance bins (shells) and refit on the nearest bins covering half of them."""
        # Group by a struct rather than the join key, so adaptive query execution can still split a skewed join.
        previous = struct("group", "start", "n_points", "log_det").alias("last")
        distance_bin = floor(
            log1p(squared_mahalanobis(self._features)) * _SHELLS_PER_LOG_UNIT
        ).alias("shell")
        bins = (
            points.join(models, "group")
            .groupBy(previous, distance_bin)
            .agg(*self._sums())
        )
        n_closer = F.sum("n").over(Window.partitionBy("last").orderBy("shell")) - col(
            "n"
        )
        n_needed = _SUPPORT_FRACTION * col("last.n_points") - n_closer
        weighted_bins = bins.withColumn("share", least(n_needed / col("n"), lit(1.0)))
        sums = (expr(f"sum(share * {name}) AS {name}") for name in self._moments)
        refitted = self._with_model(
            weighted_bins.filter("share > 0").groupBy("last").agg(*sums),
            self._consistency,
        )
        is_improving = (col("log_det") < col("last.log_det") - _MIN_IMPROVEMENT).alias(
            "is_moving"
        )
        return refitted.select(
            "last.group",
            "last.n_points",
            "last.start",
            "center",
            "precision",
            "log_det",
            is_improving,
        )

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _with_model(self, sums: DataFrame, scale: float) -> DataFrame:
        def covariance(i: int, j: int) -> Column:
            return expr(
                f"{scale}D * (s{min(i, j)}_{max(i, j)} / n - s{i} * s{j} / (n * n)) + {int(i == j)}"
            )

        matrix = array(
            *(array(*(covariance(i, j) for j in self._axes)) for i in self._axes)
        )
        center = array(*(expr(f"s{i} / n") for i in self._axes))
        inverted = sums.withColumns(
            {"center": center, "inverse": _invert(matrix, len(self._axes))}
        )
        return inverted.select("*", "inverse.*")


def _invert(matrix: Column, size: int) -> Column:
    """Return the inverse (`precision`) and `log_det` of a positive definite matrix, using Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state["precision"][k]
        pivot = pivot_row[k]

        def update_row(row: Column, i: Column) -> Column:
            def update_cell(cell: Column, j: Column) -> Column:
                scaled = when(j == k, 1.0).otherwise(pivot_row[j]) / pivot
                return when(i == k, scaled).otherwise(
                    when(j == k, 0.0).otherwise(cell) - row[k] * scaled
                )

            return transform(row, update_cell)

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(state["precision"], update_row).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
