"""Small edge-case tables with nulls, duplicates, ties and boundary values.

All names, addresses and malformed strings are synthetic test data.
"""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from math import inf, nan

MAX_LONG = 2**63 - 1


def _utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _make_log_row(ip, ts, path, status):
    return (ip, ts, "GET", path, status, "-", 'agent "x", y')


WEB_LOGS = [
    *[_make_log_row("192.0.2.1", "2026-03-02T10:00:00", "/", "200")] * 4,
    _make_log_row("192.0.2.1 ", "2026-03-02 10:59:59", "/a,b", "500"),
    _make_log_row("2001:db8::1", "2026-03-08T02:30:00", '/q="x"', "503"),
    _make_log_row("2001:DB8::1", "2026-11-01T01:30:00", "/back\\slash", " 500"),
    _make_log_row("", "2026-02-30T10:00:00", "/line\nbreak", "5xx"),
    _make_log_row(None, "2026-03-02T24:00:00", "/봄", ""),
    _make_log_row("-", "2026-03-02T1", "/\U0001f331", None),
    _make_log_row("192.0.2.2", "2026-03-02", "/\uff5e", "404"),
    _make_log_row("192.0.2.3", "2026-03-02T10:00:60", "", "200"),
    _make_log_row("192.0.2.4", "2026-03-02T10:00:00Z", None, "200"),
    _make_log_row("192.0.2.5", "2026-03-02T10:00:00\n", "/", "5"),
    _make_log_row("192.0.2.6", "0000-03-02T10:00:00", "/", "200"),
    (None,) * 7,
]

_NOON = datetime(2026, 1, 5, 12)

SHOP_EVENTS = [
    *[(1, 1, "purchase", _NOON, 10.0)] * 3,
    (2, 1, "purchase", datetime(2026, 3, 8, 2, 30, 0, 123456), 20.5),
    (3, 1, "Purchase", None, 5.0),
    (4, None, None, _NOON, 7.0),
    (5, None, "", _NOON, 1e-300),
    (6, 2, "refund", _NOON, -4.0),
    (7, 2, "browse", _NOON, 0.0),
    (8, 2, "purchase", _NOON, nan),
    (9, 2, "purchase", _NOON, inf),
    (10, 2, "purchase", _NOON, -inf),
    (11, 2, "purchase", _NOON, None),
    (12, 3, "refund", None, 1.0),
    (13, 3, "refund", _NOON, -1.0),
    *[(14, None, "refund", _NOON, 3.0)] * 2,
]

SALES_RAW = [
    *[("1", "2026-01-05", "Norvale", "Garden", "2", "100.0", "0")] * 2,
    ("1", "2026-02-30", "norvale", "Garden", " 4", " 48000 ", ".3"),
    ("2", "2026", "Estmere ", "Garden", "3 pcs", "2.5e4", "10%"),
    ("3", "2026-3-5", "", "Garden", "900", None, "0.05"),
    ("4", " 2026-03-05", None, "garden", "1", "-70", "0"),
    ("5", "2026-03-01", "Unknown", "garden", "+5.", "NaN", "1"),
    ("6", "2026-02-28", "Norvale", "Samples", "1", "", "0"),
    ("7", None, "Sudholm", "", "2", "1d", "0"),
    ("8", "0000-01-01", "Sudholm", None, "1", "5", "0.5"),
    ("9", "0001-01-01", "Westrow", "region", "1", "7", "0.5"),
    ("10", "1582-10-10", "Westrow", "a.b `c`", "3", "1e999", "2"),
    ("11", "2026-01-09", "Midlark", "a.b `c`", "5", "0", "2"),
    ("12", "2026-04-01", "Norvale", "Gadgets", "8", "900000", "0"),
    ("13", "2026-04-02", "Estmere", "Gadgets", "\t8", "700000", None),
    ("", "2026-04-03", "Norvale", "Gadgets", "7", "12,500", "0"),
    ("14", "2026-04-03", "Outerfen", "Gadgets", "Infinity", "99000000", "0x0"),
]

VIEWING_HISTORY = [
    *[(1, "Harbor: Season 1: Tide", "3/7/24")] * 2,
    (1, "\u3000Harbor\xa0: Season 1: Fog", "03/07/24"),
    *[(1, "Anchor: Part", "3/7/24")] * 3,
    *[(1, "Zenith: Episode 2", "3/9/24")] * 4,
    (1, "HARBOR: Special", "3/10/24"),
    (1, "Harbor:Season 2", "3/11/25"),
    (1, "Anchor", "3/12/25"),
    *[(1, ": Episode 3", "3/12/25")] * 3,
    (1, None, "12/31/69"),
    (1, "", "1/1/68"),
    (1, " ", "2/29/00"),
    (2, "Harbor", "2/29/23"),
    (2, "달빛 ８화", "2024-05-06"),
    (2, "별빛 8화 ", "5/6/2024"),
    (2, "물빛 8화\n", " 5/6/24"),
    (2, "Forge 시즌\u3000２", None),
    (2, "Forge 3기：끝", ""),
    (2, "News 2024-01-02", "13/1/24"),
    (2, "Master Class5", "５/6/24"),
    (2, "season 1 episode 2", "0/0/00"),
    *((3, 'Same, "Film"', day) for day in ("1/6/24", "1/7/24", "1/8/24", "1/9/24")),
    *(
        (4, f"Film {n % 13}", f"{n % 12 + 1}/{n % 5 + 1}/2{4 + n % 2}")
        for n in range(90)
    ),
    (5, None, "6/1/24"),
]


def _make_customer_row(
    index,
    churn,
    monthly_charges,
    total_charges,
    contract="monthly",
    payment="card",
    tenure=12,
):
    gender = ("F", "M", None)[index % 3]
    senior = (0, 1, None, 10, 2)[index % 5]
    return (
        f"C{index}",
        gender,
        senior,
        tenure,
        monthly_charges,
        total_charges,
        contract,
        payment,
        3,
        churn,
    )


CHURN_CUSTOMERS = [
    *(
        _make_customer_row(n, int(n % 3 == 0), 20.0 + 7 * (n % 11), None, tenure=n)
        for n in range(18)
    ),
    _make_customer_row(20, 1, nan, None, "Monthly"),
    _make_customer_row(21, 0, inf, nan, ""),
    _make_customer_row(22, 0, None, None, None, None, None),
    _make_customer_row(23, 1, 5000.0, -inf, "annual", 'it\'s "${x}"\\'),
    _make_customer_row(24, 0, -300.0, None, "annual", "\U0001f331"),
    _make_customer_row(25, 0, 90.0, None, "annual", "\uff5e", 6),
    _make_customer_row(26, None, 55.0, 600.0, "unseen", "unseen"),
    _make_customer_row(27, 2, 55.0, 700.0),
]


def user(without: str | None = None, **overrides) -> dict:
    """Build a valid user record, then apply ``overrides`` and drop the ``without`` field."""
    record = {
        "id": 1,
        "username": "sam",
        "email": "sam@mail.example",
        "age": 30,
        "is_active": True,
        "signup_date": "2024-05-06",
        "profile": {"country": "XA", "tier": "basic", "score": 50.5},
        "tags": ["chess"],
        **overrides,
    }
    return {key: value for key, value in record.items() if key != without}


def _make_user_with_raw_json(key: str, raw_json: str) -> str:
    return json.dumps(user(**{key: "?"})).replace('"?"', raw_json)


def _make_response_json(*records: str) -> str:
    return '{"status": "ok", "count": 1, "results": [' + ", ".join(records) + "]}"


_NUMBER_LITERALS = (
    *(
        "0",
        "-0",
        "-1",
        "31.0",
        "12.5",
        "1e2",
        "1.5e1",
        "1e-1",
        "1e400",
        "true",
        "false",
        "null",
    ),
    *(
        "[]",
        "{}",
        "[1]",
        str(MAX_LONG),
        str(MAX_LONG + 1),
        f"{MAX_LONG}.0",
        "1" + "0" * 40,
    ),
    *(
        "100000000000000000000.0",
        '"12.0"',
        '" 44 "',
        '"+7"',
        '"1.2e1"',
        '"120e-1"',
        '"0e99"',
    ),
    *(
        '"9007199254740993"',
        f'"{-MAX_LONG - 1}"',
        f'"{MAX_LONG + 1}"',
        '"1e-30"',
        '"1e19"',
    ),
    *(
        '"12.00000000000000000000001"',
        '"000000000000000000000012.000"',
        '"1d"',
        '"NaN"',
        '""',
    ),
    *('"true"', '"1_000"', '"４"', '"4\\n"', '"."', '"1e"'),
)
_BOOLEAN_LITERALS = (
    "0",
    "1",
    "1.0",
    "1e0",
    "2",
    "0.5",
    '"ON"',
    '"n"',
    '"1.0"',
    '" yes"',
    '"maybe"',
)
_EDGE_CASE_USERS = (
    *(user(without=key) for key in user()),
    *(user(**{key: None}) for key in user()),
    *(
        user(email=text)
        for text in ("a@b.", "a.b@c", "a@b.c@d", "@.", "a@b\n.c", "", 5)
    ),
    *(
        user(signup_date=text)
        for text in ("2024", "2023-02-29", "2024-5-6", "0000-01-01", 2024)
    ),
    *(user(tags=tags) for tags in ([], "jazz", ["a", 5, None, ["b"]], {"0": "a"})),
    *(
        user(profile=profile)
        for profile in ("plus", [], {}, {"country": 1, "score": 100})
    ),
    *(
        user(profile={"country": "", "tier": " ", "score": s})
        for s in (0, 100.01, -0.01, "1e2")
    ),
    user(
        without="email",
        Email="upper@mail.example",
        age=-5,
        username=4417,
        extra={"a": [1]},
    ),
    *(None, "removed", 5, [], [user()]),
)

_USER_BODIES = [
    _make_response_json(
        *(
            _make_user_with_raw_json(key, text)
            for key in ("id", "age")
            for text in _NUMBER_LITERALS
        )
    ),
    _make_response_json(
        *(_make_user_with_raw_json("is_active", text) for text in _BOOLEAN_LITERALS)
    ),
    json.dumps({"results": _EDGE_CASE_USERS}, indent=2, ensure_ascii=False),
    _make_response_json(
        _make_user_with_raw_json("age", '-1, "age": 7'),
        _make_user_with_raw_json("age", '7, "age": "x"'),
    ),
    _make_response_json(
        json.dumps({"key 12345678901234567890123": 1, "a.b": 2.0, "": None})
    ),
    '{"results": 5, "results": [' + json.dumps(user()) + "]}",
    *(
        _make_response_json(json.dumps(user())) + suffix
        for suffix in (" \n", " x", "]", ",1", "{}", ", 1]")
    ),
    *(
        _make_response_json(),
        '{"results": null}',
        '{"results": {}}',
        '{"Results": []}',
        "[]",
        "null",
    ),
    *(
        '{"results": "[]"}',
        '{"results": [NaN]}',
        '{"results": [1,]}',
        "{'results': []}",
    ),
    *('{"results": [{"id": 1', "<h1>Down</h1>", "", None),
]

_SALES_BODIES = [
    json.dumps(
        [
            {
                "region": "Norvale",
                "category": "Garden",
                "amount": 10,
                "month": "2026-01",
            },
            {"region": " ", "category": "", "amount": " 2.5e1 ", "month": 202601},
            {"region": 'a,"b"\r\nc\\', "amount": True},
            {"region": "", "amount": 0},
            {"region": None, "amount": "1,200"},
            {"region": 5, "amount": False},
            {},
            None,
            [],
        ]
    ),
    *("[]", "{}", "[{}", None),
]

JSON_FILES = [
    (file_id, feed, body)
    for file_id, (feed, body) in enumerate(
        [
            *(("users", body) for body in _USER_BODIES),
            *(("monthly_sales", body) for body in _SALES_BODIES),
            ("Users", _make_response_json(json.dumps(user()))),
        ]
    )
]


def _make_replies(*pairs):
    return [pair and {"status": pair[0], "latency_ms": pair[1]} for pair in pairs]


def _make_product_json(**overrides) -> str:
    return json.dumps(
        {"id": 1, "name": "Lamp", "category": " Home ", "price": 9.5, **overrides}
    )


_PRODUCT_BODIES = [
    _make_product_json(
        id="12.0", name='a,"b"\r\nc\\', category="\xa0DÉCOR\u3000", price="1e1"
    ),
    _make_product_json(name="", price=True),
    _make_product_json(name=" padded "),
    _make_product_json(id=7.5, name=501, category=" \u3000", price=0),
    _make_product_json(category=None, price="NaN"),
    *("{}", "[]", '{"id": 1', _make_product_json() + "}", "", None),
]

PRODUCT_SOURCE = [
    *((n, _make_replies((200, 10)), body) for n, body in enumerate(_PRODUCT_BODIES)),
    (20, _make_replies((503, 10), (200, 3001), (299, 3000)), _make_product_json()),
    (21, _make_replies((500, 1), (500, 1), (300, 1), (200, 1)), _make_product_json()),
    (
        22,
        _make_replies((199, 1), None, (200, None), (None, 1), (404, 9000), (204, -1)),
        None,
    ),
    (23, _make_replies(*[(429, 5)] * 7, (200, 5)), _make_product_json()),
    (24, _make_replies((500, 1)), _make_product_json()),
    (25, [], _make_product_json()),
    (MAX_LONG, None, _make_product_json()),
]

MAJORS = [
    (1, "CS", "Computing"),
    (2, "CS", "Computing (evening)"),
    (3, "cs", None),
    (4, None, "Nameless code"),
    (5, "ALL", "x" * 101),
    (8, "HR", "People"),
    (7, "HR", "\U0001f331" * 100),
]


def _make_student_row(
    student_id, major_id, grade, gpa, created_at=_utc(2024, 1, 1), **overrides
):
    row = {
        "student_no": f"S{student_id}",
        "name": "Kim",
        "email": f"{student_id}@college.example",
        "major_id": major_id,
        "grade": grade,
        "phone": None,
        **overrides,
    }
    return (student_id, *row.values(), _decimal(gpa), created_at)


STUDENTS = [
    _make_student_row(1, 1, 4, "3.50", _utc(2026, 3, 1)),
    _make_student_row(2, 1, 2, "3.50", _utc(2026, 2, 28, 23, 59, 59), name=None),
    _make_student_row(3, 1, 2, "3.00", _utc(2026, 3, 31, 23, 59, 59), student_no="S1"),
    _make_student_row(4, 1, 3, None, _utc(2026, 4, 1), email="3@college.example"),
    _make_student_row(5, 1, 2, "2.99", None, student_no="S2", phone=""),
    _make_student_row(6, 2, 5, "3.51", _utc(1969, 12, 31, 23, 59, 59), name="김"),
    _make_student_row(7, 7, 1, "2.00", _utc(2027, 1, 1), phone="0" * 20),
    _make_student_row(8, 8, 0, None, _utc(2025, 1, 1), phone="0" * 20 + " "),
    _make_student_row(9, 99, None, "4.50", student_no=None, email=None),
    _make_student_row(10, None, 1, "0.00", email="1@COLLEGE.example"),
    _make_student_row(11, None, 1, "1.00"),
    _make_student_row(12, 3, 1, None),
    _make_student_row(13, 3, 1, None),
    _make_student_row(-21, 5, 1, "4.05"),
    _make_student_row(-4, 7, 1, "4.00"),
    _make_student_row(MAX_LONG, 4, 1, None, _utc(2026, 1, 1)),
]

COURSES = [
    (1, "DB", "Databases", 3, 1),
    (2, "DB", "Databases II", 4, 2),
    (3, "db ", None, 0, None),
    (4, None, "No code", 3, 999),
    *((n, f"C{20 - n}", "Seminar", n % 5 or None, n % 3 + 1) for n in range(5, 18)),
]

ENROLLMENTS = [
    (student_id, course_id, date_parts and date(*date_parts), _decimal(score), grade)
    for student_id, course_id, date_parts, score, grade in [
        *[(1, 1, (2024, 1, 1), "89.99", "B")] * 3,
        (1, 1, None, "90.00", "A"),
        (1, 2, (2025, 1, 1), None, None),
        (1, 2, (2024, 12, 31), "0.00", "F"),
        (5, 1, (2025, 2, 1), "60.00", "b"),
        (5, 1, (2025, 2, 1), "60.00", "D"),
        (5, 1, (2025, 2, 1), None, "A"),
        (5, 4, None, "100.00", "C"),
        (2, None, (2024, 1, 1), "70.00", "C"),
        (3, 77, (2024, 1, 1), "-1.00", "A"),
        (999, 1, (2024, 1, 1), "999.99", "A"),
        (999, 78, None, None, "A"),
        *[(None, 3, None, None, "D")] * 2,
        (None, None, None, None, None),
        *((7, n, (2026, 1, n), "80.00", "ABCDW"[n % 5]) for n in range(5, 17)),
    ]
]

_MANAGER_BY_EMPLOYEE = {
    **{1: None, 2: 1, 3: 1, 5: 3, 6: 5, 7: None},
    **{10: 999, 11: 10, 12: 11},
    **{20: 20, 21: 20, 30: 31, 31: 32, 32: 30, 29: 30, 28: 29},
    **{n: n - 1 for n in range(101, 120)},
    100: 2,
}

STAFF = [
    (
        n,
        f"E{n % 110}",
        None if n == 3 else f"P{n % 7}",
        {5: 2, 6: 99}.get(n),
        manager_id,
        None,
    )
    for n, manager_id in _MANAGER_BY_EMPLOYEE.items()
]

CUSTOMER = [(n, None if n == 2 else "Same name", 0, 0.0, "") for n in range(1, 15)]

ORDERS = [
    (order_key, customer_key, "O", price, _NOON, "")
    for order_key, customer_key, price in [
        (-5, 1, None),
        (1, 2, nan),
        (2, 1, 1.005),
        (4, None, -2.675),
        (5, None, 0.01),
        (6, 99, inf),
        (7, 3, 1e16),
        (8, 3, None),
        (9, 3, 9e15),
        (10, 3, -9e15),
        *((n, n % 11 + 4, 10.0) for n in range(20, 34)),
        (MAX_LONG, 1, 0.004),
    ]
]

PART = [
    (1, "", None, "", None, None),
    (2, "", "Brand", "", 5, -3.0),
    (-3, "", "", "", 0, 0.0),
]

LINEITEM = [
    (1, 1, supplier_key, 1, 1.0, price, 0.0, 0.0, "", "", _NOON)
    for supplier_key in (1, 1, 2, 3, 4, 99, None, MAX_LONG)
    for price in (2.5, 0.0, -1.0, nan, inf, None)
]

SUPPLIER = [
    (1, "two\nlines", 0, nan),
    (2, None, 1, None),
    (3, "", None, 0.0),
    (4, '"', 99, 0.0),
    (MAX_LONG, "", 2, 0.0),
]

NATION = [(0, " Norvale ", 0), (1, "estmere", 0), (2, "Sudholm, South", None)]

EDGE_CASE_ROWS = {
    "web_logs": WEB_LOGS,
    "shop_events": SHOP_EVENTS,
    "sales_raw": SALES_RAW,
    "viewing_history": VIEWING_HISTORY,
    "churn_customers": CHURN_CUSTOMERS,
    "json_files": JSON_FILES,
    "product_source": PRODUCT_SOURCE,
    "majors": MAJORS,
    "staff": STAFF,
    "students": STUDENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "part": PART,
    "lineitem": LINEITEM,
    "supplier": SUPPLIER,
    "nation": NATION,
}
