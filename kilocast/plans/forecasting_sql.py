"""DuckDB SQL equivalent of the only plan in ``plans.forecasting`` that needs no model."""

from kilocast.plans.cleaning_sql import CLEANING_CTES, LAST_DATE

_LAST_WEEK = ", ".join(f"sum(if(age = {age}, sales_kg, 0))" for age in range(7))

RECURSIVE_MEAN_FORECAST = f"""
WITH RECURSIVE {CLEANING_CTES},
weeks AS (
    SELECT product, city, 0 AS lead_day, [{_LAST_WEEK}] AS newest_first
    FROM (SELECT *, {LAST_DATE} - sale_date AS age FROM cleaned)
    GROUP BY product, city
    UNION ALL
    SELECT product, city, lead_day + 1, list_prepend(list_avg(newest_first), newest_first[1:6])
    FROM weeks
    WHERE lead_day < 30
)
SELECT product, city, {LAST_DATE} + lead_day AS sale_date, lead_day, newest_first[1] AS prediction
FROM weeks
WHERE lead_day > 0"""
