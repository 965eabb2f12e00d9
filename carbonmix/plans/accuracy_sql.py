"""DuckDB SQL reference queries for the `accuracy` plans."""

from carbonmix.plans.shared_sql import ACTUALS_CTE, FORECASTS_CTE, READINGS_CTE

# Defines the `pairs`, `aligned` and `errors` CTEs and their dependencies.
PAIRS_CTE = f"""{READINGS_CTE}, {ACTUALS_CTE}, {FORECASTS_CTE},
pairs AS (
    SELECT f.*, actual, predicted - actual AS error
    FROM forecasts f JOIN actuals a ON a.area_id = f.area_id AND a.metric = f.metric AND hour_ts = target_ts
    WHERE actual IS NOT NULL
), aligned AS (
    SELECT a.area_id, hour_ts, a.metric, model, actual, origin_ts, horizon, predicted,
           predicted - actual AS forecast_error
    FROM actuals a
    LEFT JOIN newest_forecasts f ON a.area_id = f.area_id AND a.metric = f.metric AND hour_ts = target_ts
), errors AS (
    SELECT model, metric, horizon, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
           sqrt(avg(error * error)) AS rmse, 100 * avg(abs(error) / abs(actual)) FILTER (actual <> 0) AS mape
    FROM pairs GROUP BY ALL
)"""

ACTUAL_VS_PREDICTED = f"WITH {PAIRS_CTE} SELECT * FROM aligned"

FORECAST_ERRORS = f"WITH {PAIRS_CTE} SELECT * FROM errors"

SORTED_FORECAST_ERRORS = f"""WITH {PAIRS_CTE}
SELECT model, metric, horizon, list(error ORDER BY error) FROM pairs GROUP BY ALL"""

MODEL_LEADERBOARD = f"""WITH {PAIRS_CTE}, scores AS (
    SELECT p.area_id, model, count(*) AS n_pairs, avg(abs(error)) AS mae,
           avg(abs(overall_intensity - actual)) AS naive_mae
    FROM pairs p JOIN usable u ON u.area_id = p.area_id AND hour_ts = target_ts - INTERVAL 24 HOUR
    WHERE metric = 'overall_intensity' AND actual BETWEEN 0 AND 1000 GROUP BY ALL
)
SELECT *, 1 - mae / nullif(naive_mae, 0) AS skill,
       row_number() OVER (PARTITION BY area_id ORDER BY round(mae, 6), model)::INT AS place
FROM scores"""

LARGEST_FORECAST_ERRORS = f"""WITH {PAIRS_CTE}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY round(abs(error), 6) DESC, prediction_id)::INT AS place,
       prediction_id, area_id, origin_ts, target_ts, predicted, actual::INT AS actual, abs(error) AS abs_error
FROM pairs WHERE metric = 'overall_intensity' AND actual BETWEEN 0 AND 1000 QUALIFY place <= 20"""

FORECAST_COVERAGE = f"""WITH {READINGS_CTE}, {FORECASTS_CTE}
SELECT area_id, utc_day, count(*) AS n_hours, count(*) FILTER (triggered) AS n_triggered,
       count(*) FILTER (covered) AS n_covered
FROM (SELECT *, EXISTS (FROM forecasts f WHERE f.area_id = r.area_id AND origin_ts = hour_ts) AS triggered,
             EXISTS (FROM forecasts f WHERE f.area_id = r.area_id AND target_ts = hour_ts) AS covered
      FROM readings r)
GROUP BY ALL"""

FORECAST_CALIBRATION = f"""WITH {PAIRS_CTE}, split AS (
    SELECT *, target_ts::DATE = (SELECT max(utc_day) FROM stored) AS is_test FROM pairs
), lines AS (
    SELECT model, metric, count(*) AS n_train, regr_intercept(actual, predicted) AS intercept,
           regr_slope(actual, predicted) AS slope
    FROM split WHERE NOT is_test GROUP BY ALL HAVING count(DISTINCT predicted) > 1
)
SELECT model, metric, n_train, count(error) AS n_test, intercept, slope, avg(abs(error)) AS mae_before,
       avg(abs(intercept + slope * predicted - actual)) AS mae_after
FROM lines LEFT JOIN (FROM split WHERE is_test) USING (model, metric)
GROUP BY model, metric, n_train, intercept, slope"""

LOWEST_INTENSITY_WINDOW = f"""WITH {FORECASTS_CTE}, newest AS (
    SELECT * FROM forecasts WHERE metric = 'overall_intensity'
    QUALIFY origin_ts = max(origin_ts) OVER (PARTITION BY area_id, model)
)
SELECT a.area_id, a.model, a.origin_ts, a.target_ts AS window_start,
       (a.predicted + b.predicted + c.predicted) / 3 AS mean_predicted
FROM newest a
JOIN newest b ON b.area_id = a.area_id AND b.model = a.model AND b.target_ts = a.target_ts + INTERVAL 1 HOUR
JOIN newest c ON c.area_id = a.area_id AND c.model = a.model AND c.target_ts = a.target_ts + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY a.area_id, a.model ORDER BY round(mean_predicted, 6), window_start) = 1"""
