"""DuckDB SQL equivalents of the enrollment queries."""


def _build_enrollment_join_sql(join_type: str) -> str:
    return f"""
    SELECT * FROM (SELECT student_id, name FROM students)
    {join_type} JOIN (SELECT student_id AS enroll_student_id, course_id, grade FROM enrollments)
      ON student_id = enroll_student_id
    """


STUDENT_COURSES = (
    f"SELECT * EXCLUDE (enroll_student_id) FROM ({_build_enrollment_join_sql('INNER')})"
)

STUDENTS_WITH_ANY_COURSES = (
    f"SELECT * EXCLUDE (enroll_student_id) FROM ({_build_enrollment_join_sql('LEFT')})"
)

ENROLLMENTS_WITH_STUDENTS = _build_enrollment_join_sql("RIGHT")

STUDENT_ENROLLMENT_OVERVIEW = _build_enrollment_join_sql("FULL")

ACADEMIC_TRANSCRIPT = """
SELECT student_id, course_id, student_no, students.name AS student_name,
       ifnull((SELECT name FROM majors WHERE major_id = students.major_id), 'unassigned')
           AS major_name,
       title AS course_title, staff.name AS professor_name,
       ifnull(score::VARCHAR, 'not entered') AS score_text
FROM enrollments JOIN students USING (student_id) JOIN courses USING (course_id)
JOIN staff ON emp_id = professor_id
"""

ACADEMIC_GRADE_BANDS = """
SELECT student_id, course_id, student_no, name AS student_name, title AS course_title, score,
       if(score IS NULL, 'not entered',
          'FDCBA'[least(greatest(floor(score)::INT // 10, 5), 9) - 4]) AS band
FROM enrollments JOIN students USING (student_id) JOIN courses USING (course_id)
"""

COURSE_DISTRIBUTION = """
SELECT ifnull(course_id::VARCHAR, 'not enrolled') AS course_label, course_id,
       count(DISTINCT student_id) AS student_count
FROM students LEFT JOIN enrollments USING (student_id)
GROUP BY course_id
"""

COURSES_BY_CREDITS = """
SELECT course_id, row_number() OVER (ORDER BY code NULLS LAST, course_id) AS place,
       code, title, credits,
       (SELECT count(*) FROM enrollments e WHERE e.course_id = courses.course_id) AS enroll_count
FROM courses WHERE credits IN (3, 4)
"""

COURSE_CANDIDATES = """
SELECT student_id,
       unnest((SELECT list(DISTINCT course_id) FROM enrollments WHERE course_id IS NOT NULL))
           AS course_id,
       name
FROM students
"""

COURSE_OWNER_REPORT = """
WITH dealt AS (
    SELECT code AS course_code, count(student_id) AS enroll_count,
           (rank() OVER (ORDER BY code) + 9) % 10 + 2 AS manager_id
    FROM enrollments JOIN courses USING (course_id) WHERE code IS NOT NULL GROUP BY code
)
SELECT course_code, dealt.manager_id, name AS manager_name, enroll_count
FROM dealt LEFT JOIN staff ON emp_id = dealt.manager_id
"""
