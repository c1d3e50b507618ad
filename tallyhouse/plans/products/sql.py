"""DuckDB SQL equivalents of the product collection queries."""


def _outcomes(max_attempts: int) -> str:
    return f"""
    WITH calls AS (
        SELECT product_id, body, n, CASE
            WHEN replies[n].status IS NULL OR coalesce(replies[n].latency_ms > 3000, true)
                THEN 'timeout'
            WHEN replies[n].status NOT BETWEEN 200 AND 299 THEN 'http_' || replies[n].status
            END AS reason
        FROM (SELECT *, unnest(generate_series(1, {max_attempts})) AS n FROM product_source)
    )
    SELECT product_id, reason IS NULL AS ok, n::INT AS attempts, reason,
           CASE WHEN reason IS NULL THEN body END AS body
    FROM calls WHERE reason IS NULL OR n = {max_attempts}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n) = 1
    """


PRODUCT_COLLECT = _outcomes(3)

PRODUCT_DEAD_LETTER = (
    f"SELECT product_id, attempts, reason FROM ({PRODUCT_COLLECT}) WHERE NOT ok"
)

PRODUCT_DEAD_LETTER_RETRY = f"""
SELECT product_id, CASE WHEN NOT ok THEN NULL WHEN attempts <= 3 THEN 1 ELSE 2 END AS collected_in,
       attempts, reason, body
FROM ({_outcomes(6)})
"""
