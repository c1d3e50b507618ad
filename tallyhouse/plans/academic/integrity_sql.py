"""DuckDB SQL equivalents of the integrity queries."""

# Maps (table, ID column) to its value rules: (column, violation type, violation predicate).
_VALUE_RULES = {
    ("majors", "major_id"): [
        *((c, "not_null", f"{c} IS NULL") for c in ("code", "name")),
        ("code", "length", "length(code) > 20"),
        ("name", "length", "length(name) > 100"),
    ],
    ("staff", "emp_id"): [
        *((c, "not_null", f"{c} IS NULL") for c in ("staff_no", "name")),
        ("staff_no", "length", "length(staff_no) > 20"),
        ("name", "length", "length(name) > 100"),
    ],
    ("students", "student_id"): [
        *(
            (c, "not_null", f"{c} IS NULL")
            for c in ("student_no", "name", "email", "grade")
        ),
        ("student_no", "length", "length(student_no) > 20"),
        ("name", "length", "length(name) > 100"),
        ("email", "length", "length(email) > 200"),
        ("phone", "length", "length(phone) > 20"),
        ("grade", "check", "grade NOT BETWEEN 1 AND 4"),
    ],
    ("courses", "course_id"): [
        *((c, "not_null", f"{c} IS NULL") for c in ("code", "title", "credits")),
        ("code", "length", "length(code) > 20"),
        ("title", "length", "length(title) > 200"),
        ("credits", "check", "credits <= 0"),
    ],
    ("enrollments", "student_id"): [
        (c, "not_null", f"{c} IS NULL") for c in ("student_id", "course_id")
    ],
}

ACADEMIC_ROW_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name,
               '{violation}' AS violation FROM {table} WHERE {predicate}"""
    for (table, row_id), rules in _VALUE_RULES.items()
    for column, violation, predicate in rules
)

ACADEMIC_UNIQUE_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_name, {value} AS key_value,
               count(*) AS copies
        FROM {table} WHERE key_value IS NOT NULL GROUP BY 3 HAVING copies > 1"""
    for table, key, value in (
        ("majors", "code", "code"),
        ("staff", "staff_no", "staff_no"),
        ("students", "student_no", "student_no"),
        ("students", "email", "email"),
        ("courses", "code", "code"),
        ("enrollments", "student_id,course_id", "student_id || ',' || course_id"),
    )
)

ACADEMIC_FOREIGN_KEY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name,
               {column} AS missing_id
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_ids})"""
    for table, row_id, column, parent_ids in (
        ("staff", "emp_id", "major_id", "major_id FROM majors"),
        ("staff", "emp_id", "manager_id", "emp_id FROM staff"),
        ("students", "student_id", "major_id", "major_id FROM majors"),
        ("courses", "course_id", "professor_id", "emp_id FROM staff"),
        ("enrollments", "student_id", "student_id", "student_id FROM students"),
        ("enrollments", "student_id", "course_id", "course_id FROM courses"),
    )
)


def _build_validation_cte(
    table: str, order_by: str, unique_keys: list[str], **foreign_keys: tuple[str, str]
) -> str:
    rules = next(rules for (name, _), rules in _VALUE_RULES.items() if name == table)
    orphan_predicates = [
        f"{column} IS NOT NULL AND {column} NOT IN"
        f" (SELECT {key} FROM judged_{parent} WHERE reason IS NULL)"
        for column, (parent, key) in foreign_keys.items()
    ]
    duplicate_predicates = [
        f"row_number() OVER (PARTITION BY early, {key} ORDER BY {order_by} NULLS LAST) > 1"
        for key in unique_keys
    ]
    return f"""judged_{table} AS (
        SELECT *, coalesce(early, CASE WHEN {" OR ".join(duplicate_predicates)} THEN 'duplicates' END) AS reason
        FROM (SELECT *, CASE WHEN {" OR ".join(predicate for *_, predicate in rules)} THEN 'bad_values'
                             WHEN {" OR ".join(orphan_predicates) or "false"} THEN 'bad_references'
                        END AS early FROM {table}))"""


_VALIDATION_CTES = ", ".join(
    [
        _build_validation_cte("majors", "major_id", ["code"]),
        _build_validation_cte(
            "staff", "emp_id", ["staff_no"], major_id=("majors", "major_id")
        ),
        _build_validation_cte(
            "students",
            "student_id",
            ["student_no", "email"],
            major_id=("majors", "major_id"),
        ),
        _build_validation_cte(
            "courses", "course_id", ["code"], professor_id=("staff", "emp_id")
        ),
        _build_validation_cte(
            "enrollments",
            "enrolled_at",
            ["student_id, course_id"],
            student_id=("students", "student_id"),
            course_id=("courses", "course_id"),
        ),
    ]
)

ACADEMIC_LOAD = f"WITH {_VALIDATION_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
               count(*) FILTER (reason IS NULL) AS rows_loaded,
               count(*) FILTER (reason = 'bad_values') AS bad_values,
               count(*) FILTER (reason = 'bad_references') AS bad_references,
               count(*) FILTER (reason = 'duplicates') AS duplicates
        FROM judged_{table}""" for table, _ in _VALUE_RULES
)

ACADEMIC_CASCADE_DELETE = """
SELECT * FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id AND s.grade = 4)
  AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id AND c.code = 'DB')
"""

STUDENTS_UPDATE_MAJOR = """
WITH tested AS (
    SELECT *, (SELECT min(major_id) FROM majors WHERE code = 'HR') AS target,
           coalesce(created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
                AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00', false) AS in_march
    FROM students
)
SELECT student_id, name, if(in_march, coalesce(target, major_id), major_id) AS major_id,
       in_march AND target IS NOT NULL AS matched
FROM tested
"""
