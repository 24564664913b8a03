"""DuckDB reference queries for ``plans.accuracy``."""

from kilocast.plans.cleaning_sql import CLEANING_CTES, CODES, IS_USABLE, LAST_DATE
from kilocast.plans.features_sql import BUILD_FEATURES

ERROR_METRICS = """
avg(abs(sales_kg - prediction)) AS mae,
sqrt(avg((sales_kg - prediction) ** 2)) AS rmse,
100 * avg(abs((sales_kg - prediction) / nullif(sales_kg, 0))) AS mape"""

LATEST_RUN_CTE = """
latest_run AS (
    SELECT * FROM issued_forecasts
    QUALIFY rank() OVER (ORDER BY issued_on DESC, horizon_days DESC) = 1
)"""

MATCHING_CTES = f"""
{CLEANING_CTES},
matched AS (
    SELECT issued_forecasts.*, row_id, sales_kg
    FROM issued_forecasts LEFT JOIN cleaned USING (sale_date, {CODES})
),
zeroed AS (SELECT * REPLACE (coalesce(sales_kg, 0) AS sales_kg) FROM matched),
settled AS (SELECT * FROM zeroed WHERE sale_date <= {LAST_DATE})"""
"""CTEs that join forecasts to actuals (``matched``), fill missing actuals with 0 (``zeroed``)
and keep rows up to the last sale date (``settled``)."""

ATTACH_ACTUALS = f"WITH {MATCHING_CTES} SELECT * FROM matched"

HORIZON_METRICS = f"""
WITH {MATCHING_CTES}
SELECT *, printf('MAE: %.2f, RMSE: %.2f, MAPE: ', mae, rmse)
          || coalesce(printf('%.2f%%', mape), '—') AS report
FROM (
    SELECT issued_on, horizon_days, count(*) AS row_count, {ERROR_METRICS}
    FROM zeroed
    GROUP BY ALL
    HAVING count(row_id) > 0
)"""

ACTUALS_COVERAGE = f"""
WITH sales AS (SELECT * FROM sales_history WHERE {IS_USABLE}),
run_sales AS (
    SELECT * FROM (SELECT DISTINCT issued_on, horizon_days, sale_date FROM issued_forecasts)
    JOIN sales USING (sale_date)
),
counted AS (
    SELECT issued_on, horizon_days, 'forecast' AS kind FROM issued_forecasts
    UNION ALL
    SELECT issued_on, horizon_days, if(sales_kg > 0, 'nonzero', 'zero') FROM run_sales
    UNION ALL
    SELECT issued_on, horizon_days, 'covered'
    FROM issued_forecasts SEMI JOIN sales USING (sale_date, {CODES})
    UNION ALL
    SELECT issued_on, horizon_days, 'missed'
    FROM run_sales ANTI JOIN issued_forecasts USING (issued_on, horizon_days, sale_date, {CODES})
)
SELECT issued_on, horizon_days,
       count(*) FILTER (kind = 'forecast') AS forecast_rows,
       count(*) FILTER (kind IN ('zero', 'nonzero')) AS actual_rows,
       count(*) FILTER (kind = 'nonzero') AS nonzero_actuals,
       count(*) FILTER (kind = 'covered') AS covered_rows,
       count(*) FILTER (kind = 'missed') AS missed_actuals,
       bool_or(kind = 'covered') AS has_actuals
FROM counted
GROUP BY ALL"""

ACCURACY_BY_LEAD_DAY = f"""
WITH {MATCHING_CTES}
SELECT horizon_days, (sale_date - issued_on)::INT AS lead_day, count(*) AS row_count, {ERROR_METRICS},
       avg(prediction - sales_kg) AS bias
FROM settled
GROUP BY ALL"""

ACCURACY_BY_DIMENSION = f"""
WITH {MATCHING_CTES}
SELECT dimension, code, count(*) AS row_count, {ERROR_METRICS}, avg(prediction - sales_kg) AS bias
FROM (UNPIVOT settled ON {CODES} INTO NAME dimension VALUE code)
GROUP BY ALL"""

WORST_FORECAST_SERIES = f"""
WITH {MATCHING_CTES}
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY error_kg DESC, product)::INT AS error_rank,
       product, row_count, actual_kg, error_kg
FROM (
    SELECT city, product, count(*) AS row_count, sum(sales_kg) AS actual_kg,
           round(sum(abs(sales_kg - prediction)), 6) AS error_kg
    FROM settled
    GROUP BY ALL
)
QUALIFY error_rank <= 5"""

_PREDICTORS = (
    "lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_14, train_mean, series_mean"
)

BASELINE_METRICS = f"""
WITH features AS (
    SELECT *, sale_date < max(sale_date) OVER () - 29 AS is_training FROM ({BUILD_FEATURES})
),
holdout AS (
    SELECT *, coalesce(avg(sales_kg) FILTER (is_training) OVER (), 0) AS train_mean,
           avg(sales_kg) FILTER (is_training) OVER (PARTITION BY product, city) AS own_mean
    FROM features
    QUALIFY NOT is_training
)
SELECT predictor, count(prediction) AS row_count, {ERROR_METRICS}
FROM (SELECT unnest(string_split('{_PREDICTORS}', ', ')) AS predictor)
LEFT JOIN (
    UNPIVOT (SELECT *, coalesce(own_mean, train_mean) AS series_mean FROM holdout)
    ON {_PREDICTORS} INTO NAME predictor VALUE prediction
) USING (predictor)
GROUP BY ALL"""

FORECAST_REVISIONS = f"""
WITH counting AS (
    SELECT sale_date, {CODES}, issued_on, arg_min(prediction, horizon_days) AS prediction
    FROM issued_forecasts
    GROUP BY ALL
)
SELECT *, lag(issued_on) OVER issues AS previous_issued_on,
       lag(prediction) OVER issues AS previous_prediction,
       prediction - lag(prediction) OVER issues AS change_kg
FROM counting
WINDOW issues AS (PARTITION BY sale_date, {CODES} ORDER BY issued_on)
QUALIFY previous_issued_on IS NOT NULL"""

FORECAST_INTERVALS = f"""
WITH {MATCHING_CTES}, {LATEST_RUN_CTE},
bands AS (
    SELECT product, city, count(*) AS error_count,
           quantile_cont(sales_kg - prediction, 0.1) AS low_error,
           quantile_cont(sales_kg - prediction, 0.9) AS high_error
    FROM settled
    GROUP BY ALL
)
SELECT sale_date, {CODES}, prediction, coalesce(error_count, 0) AS error_count,
       low_error, high_error
FROM latest_run LEFT JOIN bands USING (product, city)"""
