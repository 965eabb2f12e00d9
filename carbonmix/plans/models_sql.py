"""DuckDB SQL reference queries for the `models` plans that can be expressed in SQL."""

from carbonmix.plans.shared_sql import ACTUALS_CTE, READINGS_CTE

SEASONAL_NAIVE_FORECASTS = f"""WITH {READINGS_CTE}, {ACTUALS_CTE}
SELECT area_id, metric, 'seasonal_naive' AS model, origin_ts, hour_ts + INTERVAL 24 HOUR AS target_ts,
       date_diff('hour', origin_ts, target_ts)::INT AS horizon, actual AS predicted
FROM (SELECT *, max(hour_ts) OVER (PARTITION BY area_id) AS origin_ts FROM actuals)
WHERE horizon >= 1 AND actual IS NOT NULL"""

BASELINE_BACKTEST = f"""WITH {READINGS_CTE}, trials AS (
    SELECT horizon::INT AS horizon, o.overall_intensity - t.overall_intensity AS persistence,
           y.overall_intensity - t.overall_intensity AS seasonal_naive
    FROM (SELECT *, unnest(range(1, 25)) AS horizon FROM usable) o
    JOIN usable t ON t.area_id = o.area_id AND t.hour_ts = o.hour_ts + to_hours(horizon)
    LEFT JOIN usable y ON y.area_id = t.area_id AND y.hour_ts = t.hour_ts - INTERVAL 24 HOUR
)
SELECT model, horizon, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM trials UNPIVOT (error FOR model IN (persistence, seasonal_naive)) GROUP BY ALL"""

DAILY_CONTEXTS = f"""WITH {READINGS_CTE}, slots AS (
    SELECT area_id, max(hour_ts) AS origin_ts,
           unnest(generate_series(max(hour_ts) - INTERVAL 167 HOUR, max(hour_ts), INTERVAL 1 HOUR)) AS slot
    FROM usable GROUP BY area_id, utc_day
)
SELECT s.area_id, origin_ts, list(overall_intensity ORDER BY slot) AS history,
       count(overall_intensity)::INT AS n_present
FROM slots s LEFT JOIN usable u ON u.area_id = s.area_id AND hour_ts = slot GROUP BY ALL"""
