"""DuckDB SQL equivalents of the plans in ``plans.files`` that can be expressed in SQL."""

from kilocast.plans.accuracy_sql import ERROR_METRICS, LATEST_RUN_CTE, MATCHING_CTES
from kilocast.plans.cleaning_sql import CODES
from kilocast.schema import FILE_HEADERS

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_FORECAST_NUMBERS = ", ".join(
    f"numbers[list_position(headers, '{FILE_HEADERS.get(name, name)}')] AS {name}"
    for name in f"{CODES}, prediction, sales_kg".split(", ")
)

SAVED_FORECAST_ROWS = rf"""
WITH files AS (
    SELECT file_id,
           string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM forecast_files
),
split AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no,
           string_split(lines[1], ',') AS headers, string_split(unnest(lines), ',') AS fields
    FROM files
),
parsed AS (
    SELECT *, fields[list_position(headers, '{FILE_HEADERS["sale_date"]}')] AS date_text,
           [
               CASE WHEN regexp_full_match(field, '{_NUMBER}')
                     AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
               FOR field IN fields
           ] AS numbers
    FROM split
    WHERE line_no > 1 AND len(fields) = len(headers)
)
SELECT file_id, line_no,
       try_cast(regexp_extract(date_text, '^\d\d\d\d-\d\d-\d\d') AS DATE) AS sale_date,
       {_FORECAST_NUMBERS}
FROM parsed
WHERE sale_date IS NOT NULL AND prediction IS NOT NULL"""

CHART_SERIES = f"""
SELECT file_id, line_no, city, sale_date, prediction,
       row_number() OVER (PARTITION BY file_id, city ORDER BY sale_date, line_no) AS point_no,
       count(*) OVER (PARTITION BY file_id, city) AS point_count
FROM ({SAVED_FORECAST_ROWS})"""

FORECAST_FILE_METRICS = f"""
SELECT file_id, count(*) AS row_count, count(recorded_kg) AS actual_rows, {ERROR_METRICS}
FROM (
    SELECT file_id, prediction, sales_kg AS recorded_kg, coalesce(sales_kg, 0) AS sales_kg
    FROM ({SAVED_FORECAST_ROWS})
)
GROUP BY file_id
HAVING actual_rows > 0"""

FORECASTS_IN_BOTH_FORMATS = f"""
WITH {MATCHING_CTES}
SELECT unnest(['csv', 'json']) AS format, * FROM matched"""

BUSIEST_CITY_FORECAST = f"""
WITH {LATEST_RUN_CTE}
SELECT sale_date, {CODES}, prediction
FROM latest_run
WHERE city = (SELECT city FROM latest_run GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)"""
