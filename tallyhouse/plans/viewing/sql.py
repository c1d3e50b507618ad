"""DuckDB SQL equivalents of the viewing queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

_VIEWING_CTES = rf"""
WITH parsed AS (
    SELECT viewer_id, title AS raw_title, coalesce(title, '') AS title, view_date,
           regexp_replace(split_part(coalesce(title, ''), ': ', 1),
                          '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS show_key,
           CASE WHEN regexp_full_match(view_date, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(view_date, '%m/%d/%y')::DATE END AS watched_on
    FROM viewing_history
), classified AS (
    SELECT *, CASE
        WHEN show_key = '' THEN 'unknown'
        WHEN count(*) OVER (PARTITION BY viewer_id, show_key) > 1
          OR regexp_matches(title, '\p{{Nd}}[화회]$|\p{{Nd}}기[:：]|Episode')
          OR regexp_matches(title, '(시즌|파트|Season|Class){_WHITESPACE_PATTERN}*\p{{Nd}}')
          OR regexp_matches(title, '\p{{Nd}}{{4}}-\p{{Nd}}{{2}}-\p{{Nd}}{{2}}') THEN 'series'
        ELSE 'film' END AS category
    FROM parsed
), dated AS (
    SELECT *, (isodow(watched_on) - 1)::INT AS weekday_no FROM parsed WHERE watched_on IS NOT NULL
), weeks AS (
    SELECT viewer_id, unnest([0, 1, 2, 3, 4, 5, 6]) AS weekday_no
    FROM (SELECT DISTINCT viewer_id FROM dated)
)
"""

_CALENDAR_COLUMNS = ", ".join(
    [
        "weekday_no",
        "['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][weekday_no + 1] AS weekday_name",
        *(
            f"count(*) FILTER (month(watched_on) = {m}) AS m{m:02d}"
            for m in range(1, 13)
        ),
        "count(watched_on) AS views",
    ]
)

VIEWING_CLASSIFY_TITLES = f"""{_VIEWING_CTES}
SELECT viewer_id, title, view_date, show_key, category FROM classified
"""

VIEWING_TOP_TITLES = f"""{_VIEWING_CTES}
SELECT viewer_id,
       (row_number() OVER (PARTITION BY viewer_id ORDER BY count(*) DESC, show_key))::INT AS place,
       show_key, category, count(*) AS views
FROM classified WHERE show_key <> ''
GROUP BY viewer_id, show_key, category
QUALIFY place <= 10
"""

VIEWING_TOP_TITLE_CHANGES = f"""{_VIEWING_CTES},
lists AS (
    SELECT viewer_id, show_key, year(watched_on)::INT AS only_in, count(*) AS views
    FROM dated WHERE show_key <> '' AND year(watched_on) IN (2024, 2025)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY viewer_id, only_in ORDER BY views DESC, show_key) <= 10
)
SELECT * FROM lists a
WHERE NOT EXISTS (
    SELECT 1 FROM lists b
    WHERE b.viewer_id = a.viewer_id AND b.show_key = a.show_key AND b.only_in <> a.only_in
)
"""

VIEWING_BINGES = f"""{_VIEWING_CTES}
SELECT viewer_id, show_key, watched_on, count(*) AS episodes
FROM dated WHERE show_key <> '' GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

VIEWING_BINGE_DAYS = f"""
SELECT *, (row_number() OVER (
    PARTITION BY viewer_id ORDER BY episodes DESC, watched_on, show_key))::INT AS place
FROM ({VIEWING_BINGES})
"""

VIEWING_YEARLY_COUNTS = f"""{_VIEWING_CTES}
SELECT viewer_id, year(watched_on)::INT AS view_year, count(*) AS views FROM dated GROUP BY 1, 2
"""

VIEWING_DAILY_ACTIVITY = f"""{_VIEWING_CTES}
SELECT viewer_id, watched_on, count(*) AS views, weekday_no >= 5 AS is_weekend
FROM dated GROUP BY viewer_id, watched_on, weekday_no
"""

VIEWING_DATE_SPANS = f"""{_VIEWING_CTES}
SELECT viewer_id, min(watched_on) AS first_date, max(watched_on) AS last_date,
       (last_date - first_date)::INT AS span_days
FROM parsed GROUP BY viewer_id
"""

VIEWING_UNREADABLE_DATES = f"""{_VIEWING_CTES}
SELECT viewer_id, raw_title AS title, view_date, count(*) AS views
FROM parsed WHERE watched_on IS NULL GROUP BY 1, 2, 3
"""

VIEWING_CALENDAR_MATRIX = f"""{_VIEWING_CTES}
SELECT {_CALENDAR_COLUMNS}
FROM (SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS weekday_no) LEFT JOIN dated USING (weekday_no)
GROUP BY weekday_no
"""

VIEWING_CALENDAR_PER_VIEWER = f"""{_VIEWING_CTES}
SELECT viewer_id, {_CALENDAR_COLUMNS}
FROM weeks LEFT JOIN dated USING (viewer_id, weekday_no)
GROUP BY viewer_id, weekday_no
"""

# With six degrees of freedom, the chi-square survival function has a closed form.
VIEWING_WEEKDAY_CHI2 = f"""{_VIEWING_CTES},
observed AS (
    SELECT viewer_id, count(watched_on) AS n, sum(n) OVER (PARTITION BY viewer_id) / 7 AS expected
    FROM weeks LEFT JOIN dated USING (viewer_id, weekday_no) GROUP BY viewer_id, weekday_no
)
SELECT viewer_id, sum(n)::BIGINT AS views, sum(pow(n - expected, 2) / expected) AS chi2,
       exp(-chi2 / 2) * (1 + chi2 / 2 + chi2 * chi2 / 8) AS p_value
FROM observed GROUP BY viewer_id
"""
