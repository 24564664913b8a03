"""DuckDB SQL equivalents of the plans in ``plans.reports``."""

from kilocast.plans.accuracy_sql import LATEST_RUN_CTE
from kilocast.plans.cleaning_sql import CLEANING_CTES, CODES, LAST_DATE

FORECAST_TOTALS = f"""
WITH {LATEST_RUN_CTE}
SELECT CASE grouping(category, product, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'product' WHEN 3 THEN 'category' ELSE 'total'
       END AS level,
       category, product, city, count(DISTINCT ({CODES})) AS combinations,
       sum(if(sale_date <= issued_on + 7, prediction, 0)) AS first_week_kg,
       sum(prediction) AS horizon_kg
FROM latest_run
GROUP BY ROLLUP (category, product, city)
HAVING count(*) > 0"""

CITY_DAILY_OUTLOOK = f"""
WITH {CLEANING_CTES}, {LATEST_RUN_CTE}
SELECT city, sale_date, 'actual' AS kind, count(*) AS row_count, sum(sales_kg) AS total_kg
FROM cleaned
WHERE sale_date <= (SELECT max(issued_on) FROM latest_run)
GROUP BY ALL
UNION ALL
SELECT city, sale_date, 'forecast', count(*), sum(prediction)
FROM latest_run
WHERE sale_date > issued_on
GROUP BY ALL"""

SEASONAL_PROFILE = f"""
WITH {CLEANING_CTES},
dated AS (
    SELECT product, sales_kg, (isodow(sale_date) - 1)::INT AS dayofweek,
           month(sale_date)::INT AS month, avg(sales_kg) OVER (PARTITION BY product) AS overall_kg
    FROM cleaned
)
SELECT product, period_kind, period, count(*) AS row_count, sum(sales_kg) AS total_kg,
       avg(sales_kg) AS mean_kg, avg(sales_kg) / nullif(max(overall_kg), 0) AS seasonal_index
FROM (UNPIVOT dated ON dayofweek, month INTO NAME period_kind VALUE period)
GROUP BY ALL"""

SALES_DROP_ALERTS = f"""
WITH {CLEANING_CTES},
totals AS (
    SELECT product, city,
           round(sum(if(age < 7, sales_kg, 0)), 3) AS recent_kg,
           round(sum(if(age BETWEEN 7 AND 20, sales_kg, 0)), 3) AS earlier_kg
    FROM (SELECT *, {LAST_DATE} - sale_date AS age FROM cleaned)
    GROUP BY ALL
)
SELECT *, (recent_kg / 7) / (earlier_kg / 14) AS rate_ratio
FROM totals
WHERE 4 * recent_kg < earlier_kg"""

_IS_HOLIDAY = """(
    dayofyear(sale_date) <= 8
    OR strftime(sale_date, '%m-%d') IN ('02-23', '03-08', '05-01', '05-09', '06-12', '11-04')
)"""

HOLIDAY_ADJUSTED_FORECAST = f"""
WITH {CLEANING_CTES}, {LATEST_RUN_CTE},
expected AS (
    SELECT holiday.row_id, product, holiday.sales_kg, avg(ordinary.sales_kg) AS expected_kg
    FROM (FROM cleaned WHERE {_IS_HOLIDAY}) AS holiday
    JOIN (FROM cleaned WHERE NOT {_IS_HOLIDAY}) AS ordinary USING ({CODES})
    WHERE abs(holiday.sale_date - ordinary.sale_date) IN (7, 14, 21, 28)
    GROUP BY ALL
),
factors AS (
    SELECT product, count(*) AS counted, sum(sales_kg) / nullif(sum(expected_kg), 0) AS factor
    FROM expected
    GROUP BY ALL
)
SELECT sale_date, {CODES}, prediction, {_IS_HOLIDAY} AS is_holiday,
       coalesce(counted, 0) AS holiday_rows, coalesce(factor, 1) AS holiday_factor,
       prediction * if(is_holiday, holiday_factor, 1) AS adjusted_prediction
FROM latest_run LEFT JOIN factors USING (product)"""
