"""DuckDB SQL equivalents of the grade queries."""

STUDENTS_ABOVE_AVERAGE = """
SELECT student_id, name, major_id, gpa FROM students
QUALIFY gpa * count(gpa) OVER () > sum(gpa) OVER ()
"""

STUDENTS_ABOVE_MAJOR_AVERAGE = """
SELECT student_id, name, major_id, gpa FROM students WHERE major_id IS NOT NULL
WINDOW major AS (PARTITION BY major_id)
QUALIFY gpa * count(gpa) OVER major > sum(gpa) OVER major
"""

MAJOR_GAP_TO_AVERAGE = """
SELECT student_id, name, gpa,
       (round((100 * total)::DOUBLE / n) / 100)::DECIMAL(4, 2) AS overall_avg_gpa,
       (round((100 * (gpa * n - total))::DOUBLE / n) / 100)::DECIMAL(4, 2) AS diff_from_avg
FROM (SELECT *, sum(gpa) OVER () AS total, count(gpa) OVER () AS n FROM students)
WHERE major_id IN (SELECT major_id FROM majors WHERE code = 'HR')
"""

GPA_TIER_ROLLUP = """
WITH tiers AS (
    SELECT code, if(gpa < 3, 'low', if(gpa <= 3.5, 'middle', 'high')) AS tier
    FROM students LEFT JOIN majors USING (major_id)
)
SELECT 'detail' AS row_kind, code AS major_code, tier AS gpa_tier, count(*) AS student_count
FROM tiers GROUP BY code, tier
UNION ALL SELECT 'subtotal', code, NULL, count(*) FROM tiers GROUP BY code
UNION ALL SELECT 'total', 'ALL', NULL, count(*) FROM tiers
"""

TOP_STUDENTS_PER_MAJOR = """
SELECT student_id, name, major_id, gpa,
       (row_number() OVER (major ORDER BY gpa DESC NULLS LAST, student_id))::INT AS place,
       (rank() OVER (major ORDER BY gpa DESC NULLS LAST))::INT AS gpa_rank,
       (dense_rank() OVER (major ORDER BY gpa DESC NULLS LAST))::INT AS gpa_dense_rank,
       count(*) OVER major AS total_in_major
FROM students
WINDOW major AS (PARTITION BY major_id)
QUALIFY place <= 3
"""

GRADE_TREND = """
WITH steps AS (
    SELECT student_id, code AS course_code, grade,
           list_position(['D', 'C', 'B', 'A'], grade) AS points,
           lag(points) OVER (student ORDER BY code NULLS LAST, grade NULLS LAST) AS prev_points,
           max(points) OVER student - min(points) OVER student AS points_range
    FROM enrollments LEFT JOIN courses USING (course_id)
    WINDOW student AS (PARTITION BY student_id)
)
SELECT * EXCLUDE (points_range), points - prev_points AS diff,
       if(prev_points IS NULL, 'first', ifnull(['down', 'same', 'up'][sign(diff) + 2], 'down'))
           AS trend,
       points_range
FROM steps
"""
