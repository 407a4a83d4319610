"""Small edge-case datasets for both star schemas: boundary values, nulls, duplicates and unmatched keys.

All names, numbers and text are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import ALL_TABLES

MAX_ID = 2**63 - 1
KNOWN_IDS = [-(2**63), -7, 0, *range(1, 21), MAX_ID]
UNUSED_ID = 77
UNKNOWN_ID = 404

_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2021-12-31 2022-01-01 2022-12-31 2023-01-01 2023-09-30 2023-10-01 2024-02-28 2024-02-29 2024-03-01 "
        "2024-09-30 2024-10-01 2024-12-31 2025-01-01 2025-03-30 2025-03-31 2025-09-30 2025-10-01 2025-12-31 "
        "2026-01-01 2026-02-28 2026-03-01 2026-03-30"
    ).split()
]
_MONEY = [
    Decimal(text)
    for text in "0 0.01 -0.01 0.05 1.25 -1.25 19.99 135.50 999.99 -4000 99999.99".split()
]
_NAMES = [
    "",
    " ",
    "Ode",
    "ode",
    "Ode Pim",
    "ODE PIM",
    " Ode Pim",
    "Ode  Pim",
    "Ode ",
    "Éva Ul",
    "éva Ul",
    "𠮷ヌ Zo Ra",
]
_TIMES = [
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2023-01-05 00:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "0000-01-01 00:00:00",
    "2024-1-5 1:02:03",
    "2024-01-05",
    "2024-01-05T10:00:00",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05 10:00:00.5",
    "05/01/2024 10:00",
    "２０２４-01-05 10:00:00",
    "",
    "n/a",
    "\U0001f552",
    "\uff5e",
]
_VALUES = {
    "region": ["West", "East", "Central", "west", "Coastal", "Lakes"],
    "territory": ["West", "Central", "central"],
    "segment": ["Corporate", "Midsize", "Public Body"],
    "order_status": ["Completed", "Completed", "completed", "Completed ", "Pending"],
    "quantity": [-3, 0, 1, 2, 7, 2**31 - 1],
    "discount_pct": [Decimal(text) for text in "0 0.05 0.50 0.99 -0.10".split()],
    "created_at": _TIMES,
    "resolved_at": _TIMES,
    "priority": ["Low", " HIGH ", "high", "mEdIuM", "Critical\t", "HİGH", "", "urgent"],
    "status": ["Resolved", "resolved", "Open", "Escalated", ""],
    "issue_description": [
        "Login - fails: again",
        "ÉCRAN: blank - dark",
        "a -- b - c",
        "a --- b",
        "no separator ",
        "a:b",
        " - only issue",
        "only area: ",
        " : ",
        "",
        "   ",
        "Log: line one\nline two - end\n",
        "x\ny -- \tz",
        "Trace - " + "long line " * 3000,
    ],
    "resolution_hours": [Decimal(text) for text in "0 0.01 4.80 99.99 -1.50".split()],
    "csat_score": [1, 7, 10, 99],
    "bed_count": [0, 1, 40],
    "procedure_category": [
        "Emergency",
        "Radiology",
        "Lab",
        "Inpatient",
        "lab",
        "Consultation",
    ],
    "ssn": [
        "900-11-2222",
        "900112222",
        "9-0-0112222",
        "900-33-4444",
        "000-00-0000",
        "12",
        "",
        "900-33-4444\n",
    ],
    "dob": [
        date(2006, 2, 28),
        date(2006, 12, 31),
        date(1984, 2, 29),
        date(1959, 10, 1),
        date(2058, 1, 1),
    ],
    "insurance_type": ["Employer", "Individual", "Uninsured"],
    "gender": ["F", "M"],
    "claim_status": [
        "Paid",
        "Denied",
        "Denied",
        "denied",
        "Pending",
        "Under Review",
        "Appealed",
        "",
    ],
    "length_of_stay_days": [-1, 0, 0, 1, 2, 3, 40],
    "billed_amount": [*_MONEY, Decimal("999999.99"), Decimal("1005000000.00")],
}
_VALUES_BY_TYPE = {
    "bigint": [*KNOWN_IDS, 1, 1, 1, 1, UNKNOWN_ID],
    "int": [0, 30],
    "string": _NAMES,
    "boolean": [True, False],
    "date": _DAYS,
    "timestamp_ntz": [
        datetime(*day) - timedelta(microseconds=offset)
        for day in ((2023, 1, 1), (2025, 7, 1), (2025, 12, 1))
        for offset in (0, 1)
    ],
}
_NON_NULL_COLUMNS = {
    "order_id",
    "ticket_id",
    "claim_id",
    "loaded_at",
    "posted_at",
    "received_at",
}


def generate_edge_case_rows(
    seed: int = 1, fact_rows: int = 600
) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, respecting only the constraints each table guarantees."""
    rng = random.Random(seed)

    def sample_value(column: str, data_type: str) -> object:
        if column not in _NON_NULL_COLUMNS and rng.random() < 0.1:
            return None
        return rng.choice(_VALUES.get(column) or _VALUES_BY_TYPE.get(data_type, _MONEY))

    tables = {}
    for table in ALL_TABLES:
        key = next(iter(table.columns))
        if table.name.startswith("dim_"):
            ids = [*KNOWN_IDS, UNUSED_ID]
        elif key == "budget_line_id":
            ids = range(fact_rows)
        else:
            ids = rng.choices(
                [*KNOWN_IDS, *range(100, 100 + fact_rows // 2)], k=fact_rows
            )
        tables[table.name] = [
            {c: sample_value(c, dtype) for c, dtype in table.columns.items()}
            | {key: id_}
            for id_ in ids
        ]

    tables["raw_claims"] = list(
        {
            (row["claim_id"], row["received_at"]): row for row in tables["raw_claims"]
        }.values()
    )
    for name in (
        "dim_providers",
        "fact_sales",
        "fact_support_tickets_raw",
        "fact_claims",
        "raw_claims",
    ):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 5)
    return tables
