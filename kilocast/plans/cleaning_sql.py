"""DuckDB reference queries for ``plans.cleaning``."""

CODES = "category, product, city, customer_group, store_format"
IS_USABLE = "sale_date IS NOT NULL AND isfinite(sales_kg) AND sales_kg >= 0"

FILLED_CODES = ", ".join(
    f"coalesce({code}::DOUBLE, (SELECT median({code}::DOUBLE) FROM kept)) AS {code}"
    for code in CODES.split(", ")
)
"""The five code columns, with nulls imputed from the medians of a table named ``kept``."""

IN_BOUNDS = (
    "sales_kg BETWEEN (SELECT low_kg FROM bounds) AND (SELECT high_kg FROM bounds)"
)

_TRIM_CTES = f"""
bounds AS (
    SELECT quantile_cont(sales_kg, 0.01) AS low_kg, quantile_cont(sales_kg, 0.99) AS high_kg
    FROM usable
),
kept AS (SELECT * FROM usable WHERE {IN_BOUNDS})"""

CLEANING_CTES = f"""
usable AS (SELECT * FROM sales_history WHERE {IS_USABLE}),
{_TRIM_CTES},
cleaned AS (SELECT row_id, sale_date, {FILLED_CODES}, sales_kg FROM kept)"""
"""Common table expressions for ``usable``, ``bounds``, ``kept`` and ``cleaned``."""

LAST_DATE = "(SELECT max(sale_date) FROM kept)"

CLEAN_SALES = f"WITH {CLEANING_CTES} SELECT * FROM cleaned"

CLEANING_STATISTICS = f"""
WITH {CLEANING_CTES}
SELECT (SELECT count(*) FROM sales_history) AS input_rows,
       (SELECT count(*) FROM usable) AS usable_rows,
       count(*) AS kept_rows,
       (SELECT low_kg FROM bounds) AS low_kg,
       (SELECT high_kg FROM bounds) AS high_kg,
       median(category::DOUBLE) AS median_category,
       median(product::DOUBLE) AS median_product,
       median(city::DOUBLE) AS median_city,
       median(customer_group::DOUBLE) AS median_customer_group,
       median(store_format::DOUBLE) AS median_store_format,
       median(sales_kg) AS median_sales_kg,
       max(sale_date) AS last_date
FROM kept"""

REJECTED_SALES = f"""
WITH {CLEANING_CTES}
SELECT row_id, sale_date, {CODES},
       CASE WHEN isfinite(sales_kg) THEN sales_kg END AS sales_kg,
       CASE WHEN sale_date IS NULL THEN 'no_date'
            WHEN sales_kg IS NULL OR NOT isfinite(sales_kg) THEN 'no_weight'
            WHEN sales_kg < 0 THEN 'negative'
            WHEN sales_kg < (SELECT low_kg FROM bounds) THEN 'below_low'
            ELSE 'above_high' END AS reason
FROM sales_history ANTI JOIN kept USING (row_id)"""

TRIM_PER_SERIES = f"""
SELECT *, quantile_cont(sales_kg, 0.01) OVER series AS low_kg,
          quantile_cont(sales_kg, 0.99) OVER series AS high_kg
FROM sales_history
WHERE {IS_USABLE}
WINDOW series AS (PARTITION BY product, city)
QUALIFY rank() OVER (series ORDER BY sales_kg) - 1 <= 0.99 * (count(*) OVER series - 1)
    AND count(*) OVER (series ORDER BY sales_kg) - 1 >= 0.01 * (count(*) OVER series - 1)"""

SPLIT_BY_DATE = f"""
WITH {CLEANING_CTES}
SELECT *, {LAST_DATE} - 29 AS test_start,
       CASE WHEN sale_date >= {LAST_DATE} - 29 THEN 'test' ELSE 'train' END AS side
FROM cleaned"""

LEAK_FREE_SPLIT = f"""
WITH dated AS (
    SELECT *, max(sale_date) OVER () - 29 AS test_start FROM sales_history WHERE {IS_USABLE}
),
usable AS (SELECT * FROM dated WHERE sale_date < test_start),
{_TRIM_CTES}
SELECT row_id, sale_date, {FILLED_CODES}, sales_kg, test_start, side
FROM (
    SELECT *, 'train' AS side FROM kept
    UNION ALL
    SELECT *, 'test' FROM dated WHERE sale_date >= test_start
)"""

REPEATED_ROW_KEYS = f"""
SELECT sale_date, {CODES}, count(*) AS row_count,
       count(*) - count(DISTINCT sales_kg) AS copy_count,
       sum(sales_kg) AS total_kg, min(row_id) AS first_row_id
FROM sales_history
WHERE {IS_USABLE}
GROUP BY ALL
HAVING count(*) > 1"""

COMBINATION_CATALOG = f"""
WITH {CLEANING_CTES}
SELECT {CODES}, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS row_count,
       count(DISTINCT sale_date) AS selling_days, sum(sales_kg) AS total_kg,
       ({LAST_DATE} - max(sale_date))::INT AS idle_days
FROM cleaned
GROUP BY {CODES}"""
