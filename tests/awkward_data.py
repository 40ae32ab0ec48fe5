"""Generate a small CRM dataset with frequent edge cases and data quality issues.

All names and corrupted text are synthetic. Keys are skewed: one deal, one account and one rep each
cover about a third of the rows. Timestamps include ties and exact week, month and quarter boundaries.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from winledger.sources.schemas import DIMENSION_NAME_COLUMNS, SCHEMAS

START = datetime(2025, 6, 30, tzinfo=timezone.utc)

_PRODUCT_NAMES = [
    "Alpha",
    "Alphas",
    'Beta 19"',
    "Gämma, Managed",
    "Delta",
    "Epsilon",
    "Zeta",
    "Eta",
    "",
    "数据",
]
_ACCOUNT_NAMES = [
    "North Co",
    "North Co.",
    "Nörth Co",
    "Sou-th",
    "South",
    "---",
    "",
    "a",
    "b",
    "𝒳 Labs",
    "𝒴 Labs",
    "L" * 120,
]
_ACCOUNT_NAMES += [f"Tier {number:02d} Holdings" for number in range(40)]
_AGENTS = [
    "Ana Ölm",
    "Bo Reed",
    "",
    *[f"Rep {letter * 3}" for letter in "cdefghijklmn"],
]
_MANAGERS = ["Mia Ross", "MIA ROSS", "Ned Ito", "Oz", "", None]
_OFFICES = ["East", "EAST", " West", "Río", "", None]
_SECTORS = ["mining", "Mining ", "retail", "", None]
_COUNTRIES = ["Aland", "Borland", " cland", "", None]
_STAGES = (
    ["Won"] * 5
    + ["Lost"] * 3
    + ["Engaging"] * 2
    + [" WON ", "lost", "prospecting", "On Hold", "Won\t", None]
)
_QUARTERS = [
    "2025-Q3",
    "2025-Q4",
    "2026-Q2",
    "2026-Q3",
    "2026-Q3",
    " 2026-Q3",
    "2026-Q4",
    "2026-Q5",
    "Q3",
]
_AMOUNTS = [
    None,
    *map(Decimal, ["0", "1200", "-1200", "0.01", "100.05", "9999.5", "10000.99"]),
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-12.5",
    "12.5",
    ".5",
    "7.",
    "1e3",
    "+9 ",
    "1,054",
    "$5",
    "NaN",
    "9" * 20,
    "5\t",
]
_EDGE_CASE_NUMBERS += ["10000", "9999", "30000", "29999", "-40000"]
_EDGE_CASE_DATES = [
    None,
    "",
    "tbd",
    "2025-02-30",
    "2025-3-1",
    " 2026-08-17 ",
    "2026-08-16",
    "2026-07-01",
    "2049-12-31",
]
_EDGE_CASE_DATES += [
    "2025",
    "20250301",
    "2025-03-01 10:00:00",
    "2025-03-01\t",
    "2023-12-31",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _RecordGenerator(seed)
    tables = {
        "opportunities": [generator.deal(generator.deal_id(900)) for _ in range(900)],
        "accounts": [
            generator.account(index)
            for index in [*range(len(_ACCOUNT_NAMES)), 0, 0, 3, 7, 12]
        ],
        "products": [
            generator.product(name) for name in [*_PRODUCT_NAMES, "ALPHA", "Delta"]
        ],
        "sales_teams": [
            generator.rep(name) for name in [*_AGENTS[:-2], "ana ölm", "Bo Reed"]
        ],
        "quotas": [generator.quota() for _ in range(150)],
        "territories": [generator.claim() for _ in range(16)],
    }
    for source, rows in tables.items():
        columns = SCHEMAS[source].names
        rows += [
            {column: column for column in columns},
            {**rows[0], columns[0]: None},
            {},
            *rows[:3],
        ]
    feeds = {
        "opportunity_changes": [
            generator.change(change_id)
            for change_id in generator.sample(range(5_000), 1_200)
        ],
        "bookings": [generator.booking(booking_id) for booking_id in range(400)],
    }
    tables |= {
        source: rows + generator.sample(rows, 40) + rows[:1] * 100
        for source, rows in feeds.items()
    }
    tables["forecast_calls"] = [generator.call(call_id) for call_id in range(80)]
    for rows in tables.values():
        generator.shuffle(rows)
    tables["name_reviews"] = [
        generator.review(review_id, tables["opportunities"]) for review_id in range(600)
    ]
    return tables


class _RecordGenerator(random.Random):
    def name(self, names: list[str]) -> str | None:
        name = names[0] if self.random() < 0.33 else self.choice(names)
        corrupted = [
            name.upper(),
            f"  {name} ",
            f"{name}\t",
            f"{name}\u00a0",
            name[1:],
            f"x{name}é",
            "Nobody",
            " ",
            None,
        ]
        return name if self.random() < 0.75 else self.choice(corrupted)

    def number(self, max_value: int) -> str | None:
        return (
            str(self.randint(1, max_value))
            if self.random() < 0.7
            else self.choice(_EDGE_CASE_NUMBERS)
        )

    def day(self, valid_date: date) -> str | None:
        return (
            valid_date.isoformat()
            if self.random() < 0.8
            else self.choice(_EDGE_CASE_DATES)
        )

    def instant(self) -> datetime:
        offset = timedelta(microseconds=self.choice([0, 0, 0, -1, 1, 43_200_000_000]))
        return START + timedelta(days=self.randrange(440)) + offset

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            hours=self.choice([0, 0, 0, 1, 72, 73, 500, 5_000])
        )

    def deal_id(self, n_deals: int) -> str | None:
        return self.choice(
            [f"D{self.randrange(n_deals)}"] * 30
            + ["", " D1", "d1", None, "opportunity_id"]
        )

    def deal(self, deal_id: str | None) -> dict:
        engage_date = date(2024, 11, 1) + timedelta(self.randrange(0, 680, 5))
        return {
            "opportunity_id": deal_id,
            "sales_agent": self.name(_AGENTS),
            "product": self.name(_PRODUCT_NAMES),
            "account": self.name(_ACCOUNT_NAMES),
            "deal_stage": self.choice(_STAGES),
            "engage_date": self.day(engage_date),
            "close_date": self.day(
                engage_date
                + timedelta(self.choice([-1, 0, 5, 30, 31, 45, 60, 61, 100]))
            ),
            "close_value": self.number(40_000),
        }

    def account(self, index: int) -> dict:
        """Generate an account. The first few have self-referencing or cyclic parents; tiers form a deep hierarchy."""
        parent_overrides = {
            0: "north co ",
            1: "Sou-th",
            3: "North Co.",
            4: "SOU-TH",
            7: "Unlisted",
            8: " ",
            12: None,
        }
        return {
            "account": _ACCOUNT_NAMES[index],
            "sector": self.choice(_SECTORS),
            "year_established": self.number(2020),
            "revenue": self.number(900),
            "employees": self.number(5_000),
            "office_location": self.choice(_COUNTRIES),
            "subsidiary_of": parent_overrides.get(index, _ACCOUNT_NAMES[index - 1]),
        }

    def product(self, name: str) -> dict:
        return {
            "product": name,
            "series": self.choice(["A", "B", " B", "", None]),
            "sales_price": self.number(9_000),
        }

    def rep(self, name: str) -> dict:
        return {
            "sales_agent": name,
            "manager": self.choice(_MANAGERS),
            "regional_office": self.choice(_OFFICES),
        }

    def quarter(self) -> str:
        return self.choice(_QUARTERS)

    def quota(self) -> dict:
        return {
            "sales_agent": self.name(_AGENTS),
            "quota_quarter": self.quarter(),
            "quota_amount": self.number(90_000),
            "revised_on": self.day(date(2026, 1, self.randint(1, 3))),
        }

    def claim(self) -> dict:
        territory = self.choice(["One", "one", " Two", "Three", "Four ", " ", None])
        return {
            "territory": territory,
            "office_location": self.choice(_COUNTRIES),
            "sector": self.choice(_SECTORS),
        }

    def change(self, change_id: int) -> dict:
        deal_id = "D0" if self.random() < 0.33 else self.deal_id(150)
        changed_at = self.instant()
        is_deleted = self.random() < 0.08
        # Use only a few seeds per deal so that many updates are no-ops.
        generator = _RecordGenerator(
            f"{deal_id}{self.randrange(4 if deal_id != 'D0' else 30)}"
        )
        payload = generator.deal(deal_id) | {
            "expected_close_date": generator.day(generator.instant().date())
        }
        if self.random() < 0.3:
            payload["close_date"] = changed_at.date().isoformat()
        return (
            {"opportunity_id": deal_id}
            if is_deleted and self.random() < 0.7
            else payload
        ) | {
            "change_id": change_id,
            "is_deleted": is_deleted,
            "changed_at": changed_at,
            "received_at": self.arrival(changed_at),
        }

    def booking(self, booking_id: int) -> dict:
        booked_at = self.instant()
        return {
            "booking_id": booking_id,
            "opportunity_id": "D0" if self.random() < 0.2 else self.deal_id(200),
            "account": self.name(_ACCOUNT_NAMES),
            "amount": self.choice(_AMOUNTS),
            "contract_months": self.choice(
                [None, 0, -6, 1, 1, 2, 7, 8, 12, 24, 2**31 - 1]
            ),
            "booked_at": booked_at,
            "received_at": self.arrival(booked_at),
        }

    def call(self, call_id: int) -> dict:
        return {
            "call_id": call_id,
            "manager": self.choice(_MANAGERS),
            "forecast_quarter": self.quarter(),
            "forecast_amount": self.choice([None, 0, 50_000, 123_456]),
            "submitted_at": self.choice(
                [
                    self.instant(),
                    START + timedelta(days=93, microseconds=-self.randrange(2)),
                ]
            ),
        }

    def review(self, review_id: int, deals: list[dict]) -> dict:
        dimension, column = self.choice(list(DIMENSION_NAME_COLUMNS.items()))
        return {
            "review_id": review_id,
            "dimension": self.choice([dimension] * 8 + [dimension.upper(), None]),
            "typed_name": self.name([self.choice(deals).get(column) or ""]),
            "is_accepted": self.choice([True, True, True, False, None]),
            "reviewed_at": START + timedelta(days=self.randrange(3)),
        }
