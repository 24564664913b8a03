"""DuckDB SQL equivalents of the plans in ``plans.features``."""

from kilocast.plans.cleaning_sql import CLEANING_CTES, CODES, IS_USABLE, LAST_DATE

LAGS = """
lag(sales_kg, 1, 0) OVER series AS lag_1,
lag(sales_kg, 7, 0) OVER series AS lag_7,
lag(sales_kg, 14, 0) OVER series AS lag_14,
CASE WHEN row_number() OVER series <= 7 THEN 0
     ELSE avg(sales_kg) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
END AS rolling_mean_7,
CASE WHEN row_number() OVER series <= 14 THEN 0
     ELSE avg(sales_kg) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
END AS rolling_mean_14"""
"""Lag and rolling mean expressions. The query must define a window named ``series``."""

ROW_FEATURES = """
(isodow(sale_date) - 1)::INT AS dayofweek, month(sale_date)::INT AS month,
year(sale_date)::INT AS year, printf('%.1f_%.1f', product, city) AS prod_city"""

_LEVELS = f"""
{", ".join(f"printf('%.1f', {code}::DOUBLE) AS {code}" for code in CODES.split(", "))},
printf('%.1f_%.1f', product::DOUBLE, city::DOUBLE) AS prod_city"""

_VOCABULARY_CTES = f"""
{CLEANING_CTES},
levels AS (
    UNPIVOT (SELECT row_id, sale_date, {_LEVELS} FROM cleaned)
    ON {CODES}, prod_city INTO NAME source_column VALUE level
),
vocabulary AS (
    SELECT source_column, level,
           7 + row_number() OVER (
               ORDER BY list_position(string_split('{CODES}, prod_city', ', '), source_column),
                        CASE WHEN source_column <> 'prod_city' THEN level::DOUBLE END, level
           ) AS slot,
           count(*) AS row_count
    FROM levels
    WHERE sale_date < {LAST_DATE} - 29
    GROUP BY source_column, level
)"""

BUILD_FEATURES = f"""
WITH {CLEANING_CTES}
SELECT *, {LAGS}, {ROW_FEATURES}
FROM cleaned
WINDOW series AS (PARTITION BY product, city ORDER BY sale_date, row_id)"""

COMPLETE_FEATURE_ROWS = f"{BUILD_FEATURES} QUALIFY row_number() OVER series > 14"

COMBINATION_FEATURES = f"""
WITH {CLEANING_CTES}
SELECT *, {LAGS}, {ROW_FEATURES}
FROM cleaned
WINDOW series AS (PARTITION BY {CODES} ORDER BY sale_date, row_id)"""

DAILY_SERIES_FEATURES = f"""
WITH {CLEANING_CTES},
calendar AS (
    SELECT product, city,
           unnest(generate_series(min(sale_date), {LAST_DATE}, INTERVAL 1 DAY))::DATE AS sale_date
    FROM cleaned
    GROUP BY product, city
),
panel AS (
    SELECT product, city, sale_date, count(row_id) AS row_count,
           coalesce(sum(sales_kg), 0) AS sales_kg
    FROM calendar LEFT JOIN cleaned USING (product, city, sale_date)
    GROUP BY ALL
)
SELECT *, {LAGS} FROM panel WINDOW series AS (PARTITION BY product, city ORDER BY sale_date)"""

GRID_CTES = f"""
{CLEANING_CTES},
grid AS (
    SELECT {LAST_DATE} + lead_day AS sale_date, *
    FROM (
        SELECT {CODES}, unnest(range(1, 31))::INT AS lead_day, min(row_id) AS row_id
        FROM cleaned
        GROUP BY {CODES}
    )
),
continued AS (
    SELECT * FROM cleaned
    UNION ALL BY NAME
    SELECT * EXCLUDE (lead_day), 0::DOUBLE AS sales_kg FROM grid
)"""
"""Adds CTEs ``grid`` (the next 30 days) and ``continued`` (history plus grid rows at 0 kg)."""

FUTURE_GRID = f"WITH {GRID_CTES} SELECT * EXCLUDE (row_id) FROM grid"

HORIZON_FEATURES = f"""
WITH {GRID_CTES}
SELECT sale_date, {CODES}, {LAGS}, {ROW_FEATURES}
FROM continued
WINDOW series AS (PARTITION BY product, city ORDER BY sale_date, row_id)
QUALIFY sale_date > {LAST_DATE}"""

ONE_HOT_VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

ONE_HOT_ENCODE = f"""
WITH {_VOCABULARY_CTES}
SELECT row_id,
       max(slot) FILTER (source_column = 'category') AS category_slot,
       max(slot) FILTER (source_column = 'product') AS product_slot,
       max(slot) FILTER (source_column = 'city') AS city_slot,
       max(slot) FILTER (source_column = 'customer_group') AS customer_group_slot,
       max(slot) FILTER (source_column = 'store_format') AS store_format_slot,
       max(slot) FILTER (source_column = 'prod_city') AS prod_city_slot,
       (SELECT 8 + count(*) FROM vocabulary) AS width
FROM levels LEFT JOIN vocabulary USING (source_column, level)
GROUP BY row_id"""

CAPPED_VOCABULARY = f"""
WITH {_VOCABULARY_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_column ORDER BY row_count DESC, slot) AS place,
           sum(row_count) OVER (PARTITION BY source_column) AS train_rows
    FROM vocabulary
)
SELECT source_column, CASE WHEN place <= 100 THEN level ELSE 'other' END AS level,
       least(place, 101)::INT AS level_rank, count(*) AS level_count,
       sum(row_count)::BIGINT AS row_count, sum(row_count) / max(train_rows) AS share
FROM ranked
GROUP BY 1, 2, 3"""

UNSEEN_LEVELS = f"""
WITH {_VOCABULARY_CTES},
delivered AS (SELECT DISTINCT * FROM sales_feed WHERE {IS_USABLE}),
delivered_levels AS (
    UNPIVOT (SELECT sale_date, sales_kg, {_LEVELS} FROM delivered)
    ON {CODES}, prod_city INTO NAME source_column VALUE level
)
SELECT source_column, level, count(*) AS row_count, sum(sales_kg) AS total_kg,
       min(sale_date) AS first_date
FROM delivered_levels ANTI JOIN vocabulary USING (source_column, level)
GROUP BY ALL"""
