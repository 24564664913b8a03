"""DuckDB batch queries that reproduce the final results of ``plans.streams``."""

from kilocast.plans.accuracy_sql import ERROR_METRICS
from kilocast.plans.cleaning_sql import CODES, IS_USABLE
from kilocast.plans.incremental_sql import FEED_CTES

_DEDUPLICATED_FEED = f"(SELECT DISTINCT * FROM sales_feed WHERE {IS_USABLE})"

CLEAN_FEED = f"WITH {FEED_CTES} SELECT * FROM cleaned_feed"

DAILY_SALES = f"""
SELECT sale_date, product, city, count(*) AS row_count, sum(sales_kg) AS total_kg,
       count(*) FILTER (received_at::DATE > sale_date + 1) AS late_rows
FROM {_DEDUPLICATED_FEED}
GROUP BY ALL"""

SERIES_STATE = f"""
WITH {FEED_CTES}
SELECT product, city, count(*) AS row_count, max(sale_date) AS last_date,
       sum(if(back = 1, sales_kg, 0)) AS lag_1,
       sum(if(back = 7, sales_kg, 0)) AS lag_7,
       sum(if(back = 14, sales_kg, 0)) AS lag_14,
       if(count(*) >= 7, avg(sales_kg) FILTER (back <= 7), 0) AS rolling_mean_7,
       if(count(*) >= 14, avg(sales_kg) FILTER (back <= 14), 0) AS rolling_mean_14
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product, city ORDER BY sale_date DESC, source, source_id DESC
    ) AS back
    FROM combined
)
GROUP BY product, city"""

FORECAST_ACCURACY = f"""
SELECT issued_on, horizon_days, sale_date, count(*) AS pair_count, {ERROR_METRICS}
FROM {_DEDUPLICATED_FEED} JOIN issued_forecasts USING (sale_date, {CODES})
GROUP BY ALL"""
