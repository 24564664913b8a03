"""DuckDB SQL equivalents of the plans in ``plans.incremental``, computed as full rebuilds."""

from kilocast.plans.cleaning_sql import (
    CLEANING_CTES,
    CODES,
    FILLED_CODES,
    IN_BOUNDS,
    IS_USABLE,
)
from kilocast.plans.features_sql import LAGS, ROW_FEATURES

FEED_CTES = f"""
{CLEANING_CTES},
cleaned_feed AS (
    SELECT DISTINCT feed_id, sale_date, {FILLED_CODES}, sales_kg
    FROM sales_feed
    WHERE {IS_USABLE} AND {IN_BOUNDS}
),
combined AS (
    SELECT 'history' AS source, row_id AS source_id, sale_date, {CODES}, sales_kg FROM cleaned
    UNION ALL
    SELECT 'feed', * FROM cleaned_feed
)"""
"""Adds CTEs ``cleaned_feed`` and ``combined`` (the union of the cleaned history and feed)."""

MERGE_SALES_FEED = f"""
SELECT * REPLACE (CASE WHEN isfinite(sales_kg) THEN sales_kg END AS sales_kg)
FROM (
    SELECT 'history' AS source, row_id AS source_id, sale_date, {CODES}, sales_kg
    FROM sales_history
    UNION
    SELECT 'feed', feed_id, sale_date, {CODES}, sales_kg FROM sales_feed
)
WHERE sale_date IS NOT NULL"""

UPSERT_CURRENT_FORECAST = f"""
SELECT sale_date, {CODES}, issued_on, horizon_days, prediction
FROM issued_forecasts
QUALIFY row_number() OVER (
    PARTITION BY sale_date, {CODES} ORDER BY issued_on DESC, horizon_days
) = 1"""

REBUILT_FEATURES = f"""
WITH {FEED_CTES}
SELECT *, {LAGS}, {ROW_FEATURES}
FROM combined
WINDOW series AS (PARTITION BY product, city ORDER BY sale_date, source DESC, source_id)"""

REFRESH_FEATURES = f"""
{REBUILT_FEATURES}
QUALIFY bool_or(source = 'feed') OVER (series ROWS 14 PRECEDING)"""
