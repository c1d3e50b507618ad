"""DuckDB SQL equivalents of the student queries."""

_DB_COURSE_STUDENTS = "(SELECT student_id FROM enrollments JOIN courses USING (course_id) WHERE code = 'DB')"

STUDENTS_IN_MAJOR = """
SELECT student_id, row_number() OVER (ORDER BY grade DESC, name NULLS LAST, student_id) AS place,
       student_no, name, grade, phone
FROM students
WHERE grade >= 2 AND major_id IN (SELECT major_id FROM majors WHERE code = 'CS')
"""

STUDENT_DIRECTORY = """
SELECT student_id, student_no, s.name, m.name AS major_name,
       ifnull(phone, 'not registered') AS phone_display,
       if(grade = 1, 'freshman', if(grade = 4, 'final year', 'year ' || grade)) AS grade_label,
       year(joined)::INT AS joined_year, strftime(joined, '%Y-%m-%d') AS joined_date,
       (DATE '2026-09-01' - joined)::INT AS days_since_joined
FROM (SELECT *, make_timestamp(epoch_us(created_at))::DATE AS joined FROM students) s
LEFT JOIN majors m USING (major_id)
"""

STUDENT_MAJOR_CODES = """
SELECT student_id, students.name, code AS major_code FROM students LEFT JOIN majors USING (major_id)
"""

STUDENTS_ENROLLED = (
    "SELECT student_id, name FROM students SEMI JOIN enrollments USING (student_id)"
)

STUDENTS_NEVER_ENROLLED = """
SELECT student_id, name FROM students ANTI JOIN enrollments USING (student_id)
"""

STUDENTS_WITHOUT_COURSE = f"""
SELECT student_id, name FROM students ANTI JOIN {_DB_COURSE_STUDENTS} USING (student_id)
"""

COHORT_UNION = f"""
SELECT * FROM ({STUDENT_MAJOR_CODES}) WHERE major_code = 'CS'
UNION
SELECT * FROM ({STUDENT_MAJOR_CODES}) WHERE student_id IN {_DB_COURSE_STUDENTS}
"""
