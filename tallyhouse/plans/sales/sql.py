"""DuckDB SQL equivalents of the sales queries."""


def _build_parse_number_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


_CLEANING_CTES = rf"""
WITH typed AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_date, '\d{{4}}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_date,
           nullif(region, '') AS region, nullif(category, '') AS category,
           {_build_parse_number_sql("quantity")} AS quantity,
           {_build_parse_number_sql("unit_price")} AS unit_price,
           {_build_parse_number_sql("discount")} AS discount
    FROM sales_raw
), medians AS (
    SELECT category, quantile_cont(unit_price, 0.5) AS median
    FROM typed WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY category
), filled AS (
    SELECT typed.* REPLACE (coalesce(unit_price, median) AS unit_price)
    FROM typed LEFT JOIN medians USING (category)
), quartiles AS (
    SELECT quantile_cont(quantity, 0.25) AS n1, quantile_cont(quantity, 0.75) AS n3,
           quantile_cont(unit_price, 0.25) AS p1, quantile_cont(unit_price, 0.75) AS p3
    FROM filled
), fences AS (
    SELECT *, n1 - 1.5 * (n3 - n1) AS n_low, n3 + 1.5 * (n3 - n1) AS n_high,
              p1 - 1.5 * (p3 - p1) AS p_low, p3 + 1.5 * (p3 - p1) AS p_high
    FROM quartiles
), clipped AS (
    SELECT order_id, order_date, coalesce(region, 'Unknown') AS region, category,
           CASE WHEN quantity IS NOT NULL
                THEN least(greatest(quantity, n_low), n_high) END AS quantity,
           CASE WHEN unit_price IS NOT NULL
                THEN greatest(least(greatest(unit_price, p_low), p_high), 0) END AS unit_price,
           discount
    FROM filled, fences
), cleaned AS (
    SELECT *, round_even(quantity * unit_price * (1 - discount), 0) AS amount FROM clipped
)
"""

SALES_CLEAN = f"{_CLEANING_CTES} SELECT * FROM cleaned"

SALES_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce(raw, '') = '') AS missing,
           CASE WHEN {is_numeric} THEN count(x) END AS numbers,
           row_count - missing - numbers AS unreadable,
           avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT {column} AS raw, CASE WHEN {is_numeric} THEN {_build_parse_number_sql(column)} END AS x
          FROM sales_raw)
    """
    for is_numeric, columns in (
        (False, ("order_id", "order_date", "region", "category")),
        (True, ("quantity", "unit_price", "discount")),
    )
    for column in columns
)

SALES_LEVELS = """
SELECT 'total' AS dimension, '' AS label, count(*) AS orders FROM sales_raw
UNION ALL SELECT 'region', nullif(region, ''), count(*) FROM sales_raw GROUP BY 2
UNION ALL SELECT 'category', nullif(category, ''), count(*) FROM sales_raw GROUP BY 2
"""

SALES_CLEANING_AUDIT = _CLEANING_CTES + " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS row_count,
           count(*) FILTER (region IS NULL) AS missing_regions,
           count(*) FILTER (unit_price IS NULL) AS missing_prices,
           min(unit_price) AS min_price, max(unit_price) AS max_price, max(quantity) AS max_quantity
    FROM {table}
    """ for stage, table in (("before", "typed"), ("after", "cleaned")))

SALES_CLEANING_LIMITS = f"""{_CLEANING_CTES}
SELECT 'median' AS statistic, category AS subject, median AS estimate FROM medians
UNION ALL
SELECT * FROM (
    SELECT unnest(['q1', 'q3', 'low', 'high']), 'quantity', unnest([n1, n3, n_low, n_high]) AS x
    FROM fences
    UNION ALL
    SELECT unnest(['q1', 'q3', 'low', 'high']), 'unit_price', unnest([p1, p3, p_low, p_high])
    FROM fences
) WHERE x IS NOT NULL
"""

SALES_CATEGORY_SUMMARY = f"""{_CLEANING_CTES}
SELECT category,
       (row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, category))::INT AS place,
       count(amount) AS order_count,
       round_even(10 * sum(amount) / count(amount), 0) / 10 AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount,
       coalesce(sum(amount), 0) AS total_amount
FROM cleaned WHERE category IS NOT NULL GROUP BY category
"""

SALES_REGION_CATEGORY_PIVOT = f"""{_CLEANING_CTES},
sold AS (SELECT * FROM cleaned WHERE category IS NOT NULL),
grid AS (
    SELECT region, unnest((SELECT list(DISTINCT category) FROM sold)) AS category
    FROM (SELECT DISTINCT region FROM sold)
)
SELECT region, category, coalesce(sum(amount), 0) AS revenue
FROM grid LEFT JOIN sold USING (region, category)
GROUP BY region, category
"""

SALES_MANAGER_LOOKUP = f"""{_CLEANING_CTES}
SELECT order_id, region, amount,
       CASE region WHEN 'Norvale' THEN 'Kelra Osuth' WHEN 'Estmere' THEN 'Vexa Dorel'
                   WHEN 'Sudholm' THEN 'Pelmir Zoa' WHEN 'Westrow' THEN 'Ithna Gorwen'
                   WHEN 'Midlark' THEN 'Sulta Fenor' END AS manager
FROM cleaned
"""

SALES_HIGH_VALUE_FLAGS = f"""{_CLEANING_CTES}
SELECT order_id, region, amount,
       CASE WHEN amount > 1000000 THEN 'high_value' END AS flag,
       CASE WHEN region = 'Norvale' THEN amount * 1.1 END AS uplifted_amount
FROM cleaned
"""

SALES_REPORT = f"""{_CLEANING_CTES},
ranked AS (
    SELECT section, row_number() OVER (PARTITION BY section ORDER BY figure DESC, label) AS place,
           label, figure
    FROM (
        SELECT 'category' AS section, category AS label, coalesce(sum(amount), 0) AS figure
        FROM cleaned WHERE category IS NOT NULL GROUP BY category
        UNION ALL
        SELECT 'region', region, coalesce(sum(amount), 0) FROM cleaned GROUP BY region
    )
), lines AS (
    SELECT * FROM ranked WHERE section = 'region' OR place <= 5
    UNION ALL SELECT 'kpi', 1, 'total_revenue', coalesce(sum(amount), 0) FROM cleaned
    UNION ALL SELECT 'kpi', 2, 'order_count', count(*) FROM cleaned
    UNION ALL SELECT 'kpi', 3, 'mean_order_amount',
                     round_even(10 * sum(amount) / count(amount), 0) / 10 FROM cleaned
)
SELECT section, place::INT AS place, label, figure,
       CASE WHEN section = 'kpi' AND place = 3 THEN format('{{:,.1f}}', figure)
            ELSE format('{{:,}}', figure::BIGINT) END AS figure_text
FROM lines
"""
