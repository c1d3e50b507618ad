"""DuckDB SQL equivalents of the order queries."""

# Cast via VARCHAR to round the decimal representation rather than its binary approximation.
_ORDERS = """
WITH priced AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id,
           try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM orders
)
"""

CUSTOMER_ORDER_TOTALS = f"""{_ORDERS}
SELECT customer_id, c_name AS customer_name, count(*) AS order_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM customer JOIN priced ON customer_id = c_custkey
GROUP BY customer_id, c_name
"""

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY total_amount DESC NULLS LAST, customer_id))::INT AS place,
       customer_id, customer_name, total_amount
FROM ({CUSTOMER_ORDER_TOTALS})
QUALIFY place <= 10
"""

ORDER_RUNNING_TOTAL = f"""{_ORDERS},
framed AS (
    SELECT *, (sum(amount) OVER (ORDER BY order_id))::DECIMAL(28, 2) AS running_total,
           (100 * sum(amount) OVER recent)::HUGEINT AS cents, count(amount) OVER recent AS n
    FROM priced WINDOW recent AS (ORDER BY order_id ROWS 2 PRECEDING)
)
SELECT order_id, customer_id, amount, running_total,
       ((sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)))::DECIMAL(20, 0) * 0.01)
           ::DECIMAL(18, 2) AS moving_avg_3
FROM framed
"""

CUSTOMER_RUNNING_TOTAL = f"""{_ORDERS}
SELECT *, (sum(amount) OVER (PARTITION BY customer_id ORDER BY order_id))::DECIMAL(28, 2)
              AS running_total
FROM priced
"""

REVENUE_HALF_POINT = f"""{_ORDERS}
SELECT order_id, (sum(amount) OVER (ORDER BY order_id))::DECIMAL(28, 2) AS running_total,
       (sum(amount) OVER ())::DECIMAL(28, 2) AS grand_total
FROM priced
QUALIFY 2 * running_total > grand_total
ORDER BY order_id LIMIT 1
"""
