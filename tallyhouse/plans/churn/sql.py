"""DuckDB equivalents of the churn queries that can be expressed in SQL."""

_TEXT_COLUMNS = ("customer_id", "gender", "contract", "payment_method")
_NUMERIC_INPUTS = ("tenure_months", "monthly_charges", "total_charges", "num_services")

_LABELLED = "(SELECT * FROM churn_customers WHERE churn IN (0, 1))"


def _build_finite_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


CHURN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{kind}' AS column_kind, count(*) AS row_count,
           count(*) - count(present) AS missing,
           avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT {value_expr} AS present, {numeric_expr} AS x FROM churn_customers)
    """
    for column, kind, value_expr, numeric_expr in (
        *((name, "text", name, "NULL::DOUBLE") for name in _TEXT_COLUMNS),
        *(
            (name, "number", _build_finite_sql(name), _build_finite_sql(name))
            for name in ("senior", "churn", *_NUMERIC_INPUTS)
        ),
    )
)

CHURN_CLASS_SUMMARY = f"""
SELECT churn, count(*) AS customers,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS share,
       round_even(100 * avg({_build_finite_sql("monthly_charges")}), 0) / 100 AS mean_monthly_charges,
       round_even(10 * sum(tenure_months) / count(tenure_months), 0) / 10 AS mean_tenure
FROM {_LABELLED} GROUP BY churn
"""

CHURN_BOX_STATS = f"""
WITH charges AS (
    SELECT churn, monthly_charges AS x FROM {_LABELLED} WHERE isfinite(monthly_charges)
), quartiles AS (
    SELECT churn, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3
    FROM charges GROUP BY churn
), placed AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM charges JOIN quartiles USING (churn)
)
SELECT churn, count(*) AS customers, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM placed GROUP BY churn, q1, q2, q3
"""

CHURN_CONTRACT_CROSSTAB = f"""
SELECT contract, count(*) FILTER (churn = 0) AS retained, count(*) FILTER (churn = 1) AS churned
FROM {_LABELLED} WHERE contract IS NOT NULL GROUP BY contract
"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula, using average ranks for ties.
CHURN_ROC_AUC = " UNION ALL ".join(f"""
    SELECT '{column}' AS score_column,
           count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
           (sum(mean_rank) FILTER (churn = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT churn, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
        FROM {_LABELLED} WHERE isfinite({column}::DOUBLE)
        WINDOW rising AS (ORDER BY {column})
    )
    """ for column in _NUMERIC_INPUTS)

CHURN_CLASSIFICATION_REPORT = f"""
WITH guessed AS (
    SELECT churn, CASE WHEN tenure_months < 6 OR {_build_finite_sql("monthly_charges")} > 90
                       THEN 1 ELSE 0 END AS guess
    FROM {_LABELLED}
), counts AS (
    SELECT class,
           (SELECT count(*) FROM guessed WHERE churn = class) AS support,
           (SELECT count(*) FROM guessed WHERE guess = class) AS predicted,
           (SELECT count(*) FROM guessed WHERE guess = class AND churn = class) AS correct
    FROM (VALUES (0), (1)) classes(class)
), scores AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w
    FROM counts
)
SELECT class::VARCHAR AS row_label, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM scores
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(sum(correct) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL
SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(support)::BIGINT FROM scores
"""


def _build_z_score_sql(column: str) -> str:
    median = (
        f"(SELECT quantile_cont({_build_finite_sql(column)}, 0.5) FROM {_LABELLED})"
    )
    imputed = f"coalesce({_build_finite_sql(column)}, {median})"
    return f"""({imputed} - (SELECT avg({imputed}) FROM {_LABELLED}))
        / (SELECT coalesce(nullif(stddev_pop({imputed}), 0), 1) FROM {_LABELLED}) AS z_{column}"""


def _build_one_hot_sql(column: str) -> str:
    return f"""(
        SELECT coalesce(list((level IS NOT DISTINCT FROM c.{column})::INT
                             ORDER BY level NULLS LAST), [])
        FROM (SELECT DISTINCT {column} AS level FROM {_LABELLED}))"""


CHURN_FEATURES = f"""
SELECT customer_id, {", ".join(map(_build_z_score_sql, _NUMERIC_INPUTS))},
       {" || ".join(map(_build_one_hot_sql, ("gender", "senior", "contract", "payment_method")))}
           AS indicators
FROM churn_customers c
"""
