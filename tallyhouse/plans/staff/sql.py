"""DuckDB SQL equivalents of the staff queries."""

_ORG_CHART_CTE = """
WITH RECURSIVE chart AS (
    SELECT emp_id, name, 0 AS depth, name AS name_path FROM staff WHERE manager_id IS NULL
    UNION ALL
    SELECT s.emp_id, s.name, c.depth + 1, c.name_path || ' > ' || s.name
    FROM staff s JOIN chart c ON s.manager_id = c.emp_id
), lines AS (
    SELECT emp_id, manager_id AS superior FROM staff WHERE manager_id IS NOT NULL
    UNION
    SELECT l.emp_id, s.manager_id
    FROM lines l JOIN staff s ON s.emp_id = l.superior WHERE s.manager_id IS NOT NULL
)
"""

STAFF_MANAGERS = """
SELECT emp_id, name AS employee_name,
       (SELECT name FROM staff WHERE emp_id = person.manager_id) AS manager_name
FROM staff person
"""

STAFF_DIRECT_REPORTS = """
SELECT manager_id, count(*) AS direct_reports FROM staff GROUP BY 1 HAVING manager_id IS NOT NULL
"""

ORG_PATHS = f"{_ORG_CHART_CTE} SELECT * FROM chart"

ORG_UNREACHED = f"""{_ORG_CHART_CTE}
SELECT emp_id, manager_id, CASE
    WHEN bool_or(superior NOT IN (SELECT emp_id FROM staff)) THEN 'missing_manager'
    WHEN bool_or(superior = emp_id) THEN 'in_cycle'
    ELSE 'below_cycle' END AS cause
FROM staff JOIN lines USING (emp_id)
WHERE emp_id NOT IN (SELECT emp_id FROM chart)
GROUP BY emp_id, manager_id
"""

ORG_TEAM_SIZES = f"""{_ORG_CHART_CTE}
SELECT emp_id,
       (SELECT count(*) FROM staff WHERE manager_id = chart.emp_id) AS direct_reports,
       (SELECT count(*) FROM lines WHERE superior = chart.emp_id) AS team_size
FROM chart
"""
