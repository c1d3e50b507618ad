"""DuckDB SQL equivalents of the formula-based sample tables."""

SERIES_ORDERS = """
SELECT n AS order_id, 1 + n % 500 AS customer_id,
       ((500 + 100 * (13 * n % 5000) + n % 100) * 0.01)::DECIMAL(10, 2) AS amount
FROM (SELECT row_number() OVER () AS n FROM orders)
"""

SERIES_ENROLLMENTS = """
WITH slots AS (
    SELECT student_id, slot, student_id::HUGEINT + slot AS m
    FROM (SELECT student_id, unnest([1, 2, 3]) AS slot FROM students)
    WHERE student_id % 10 <> 0 AND (slot < 3 OR student_id % 2 <> 0)
)
SELECT student_id, slot, if(m % 21 = 0, 'DB', 'Course_' || ((m % 20 + 20) % 20 + 1)) AS course,
       chr(65 + ((m % 4 + 4) % 4)::INT) AS grade
FROM slots
"""
