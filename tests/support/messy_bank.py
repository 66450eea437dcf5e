"""Seeded generator of edge-case bank data. All people, contact details and malformed lines are synthetic.

Values are sampled from short lists of boundary cases, so ties, duplicates and exact boundary values are common.
The data is skewed: one client, one application, one timestamp and one duplicated row each account for about a third
of their table.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from lendhouse.model.statuses import (
    ACTIVE,
    APPROVED,
    CANCELED,
    CLOSED,
    OVERDUE,
    REJECTED,
    UNDER_REVIEW,
)

# The third load timestamp and the second base timestamp fall in the DST gap of the test time zone.
LOAD_TIMESTAMPS = (
    datetime(2023, 6, 30, 20),
    datetime(2023, 12, 31, 20, 0, 0, 500),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 12, 31, 20, 0, 3),
    datetime(2025, 5, 30),
    datetime(2025, 5, 30, 23, 59, 59, 999_999),
)
BASE_TIMESTAMPS = (
    datetime(2023, 1, 31, 23, 30),
    datetime(2024, 3, 31, 2, 30),
    LOAD_TIMESTAMPS[3],
    datetime(2025, 4, 30, 23, 30),
)
OFFSETS = [
    timedelta(hours=h, microseconds=m)
    for h in (0, 0.5, 1, 24, 720, 2_000)
    for m in (-1, 0, 0, 1)
]

NAMES = (
    "Анна Седых",
    "анна  седых",
    "Анна Седы",
    "Ана Седых",
    "Анна Седыx",
    "Zoë 😀",
    "Zoë 😁",
    "İz",
    "a",
    " ",
    "",
)
BIRTHDAYS = (
    date(2000, 2, 29),
    date(1990, 6, 1),
    date(1900, 1, 1),
    date(2071, 3, 14),
    date(1999, 3, 31),
)
AMOUNTS = tuple(
    map(Decimal, ("1000.00", "1000.00", "0.01", "2500.05", "77777.77", "0.00", "-5.00"))
)
RATIOS = tuple(map(Decimal, ("0.00", "0.25", "0.25", "0.33", "1.00", "1.01", "-0.01")))
RATES = tuple(
    map(Decimal, ("0.00", "12.25", "12.25", "7.05", "100.00", "100.01", "-0.01"))
)
APPLICATION_STATUSES = (
    APPROVED,
    APPROVED,
    APPROVED,
    REJECTED,
    REJECTED,
    CANCELED,
    UNDER_REVIEW,
    APPROVED.lower(),
    "",
)
LOAN_STATUSES = (ACTIVE, ACTIVE, OVERDUE, CLOSED, CLOSED, f"{OVERDUE} ")
BAD_FIELDS = (
    r"\N",
    "",
    " 1",
    "1e3",
    "1,5",
    "0.005",
    "999.995",
    "9" * 30,
    "2025-02-30",
    "x" * 101,
    '"',
    "a\rb",
    "%0A",
)


def generate_messy_bank(seed: int) -> dict[str, list[tuple]]:
    return _MessyBankGenerator(seed).tables()


class _MessyBankGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.clients = [-3, 0, *range(10, 250, 2), 2**62, 2**62 + 1]
        self.applications = [
            -7,
            *range(1, 900, 3),
            *range(5 * 10**9, 5 * 10**9 + 300),
            2**62,
        ]

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "loan_types": [
                (1, "Auto"),
                (2, "auto"),
                (3, " "),
                (4, ""),
                (5, "Unused"),
                (6, "Auto"),
            ],
            "credit_scores": list(
                enumerate((700, 300, 349, 350, 850, 512, 299, 851), 1)
            ),
            "job_categories": [(1, "Повар"), *map(self.job, range(2, 8))],
            "loan_products": [
                (1, "Плюс", 1, RATES[1]),
                *map(self.product, range(2, 14)),
            ],
            "bank_clients": [self.client(key) for key in self.clients],
            "applications": [self.application(key) for key in self.applications],
            "loans": [self.loan(key) for key in range(1, 800, 2)],
            "data_load_status": [self.ledger_row() for _ in range(40)],
            "stage_job_categories": self.archive(self.job, range(1, 9)),
            "stage_clients": self.archive(self.client, [*self.clients[:-20], 999]),
            "stage_applications": self.archive(
                self.application, [*self.applications[::4], 2]
            ),
            "export_lines": [self.line(key) for key in range(1, 400)],
        }

    def skewed(self, values: Sequence, *extra_values):
        """Return the first value with probability 1/3, otherwise sample uniformly from all the given values."""
        return (
            values[0]
            if self.random.random() < 1 / 3
            else self.pick([*values, *extra_values])
        )

    def instant(self) -> datetime:
        return self.skewed(
            [
                BASE_TIMESTAMPS[1],
                *(self.pick(BASE_TIMESTAMPS) + offset for offset in OFFSETS),
            ]
        )

    def job(self, key: int) -> tuple:
        return key, self.pick(("Врач", "Врач", "врач", "Повар", " ", ""))

    def product(self, key: int) -> tuple:
        name = self.pick(("Плюс", "B", "a", "ｚ", "😀", ""))
        loan_type_id = self.pick((1, 1, 2, 3, 4, 6, 9, None))
        return key, name, loan_type_id, self.pick(RATES)

    def client(self, key: int) -> tuple:
        # Raw emails differ, but many become duplicates after lowercasing and trimming.
        email = self.pick(
            (
                "c{0}@x.test",
                "c{0}@x.test",
                "{2}Family{1}@X.test",
                "{2}family{1}@x.test",
                "c{0}",
                "",
            )
        )
        phone = self.pick(
            (None, "нет", "+1 000-00-00", "+9 (55) 501-{:02}", "955501{:02}")
        )
        return (
            key,
            self.pick(NAMES),
            self.skewed(BIRTHDAYS),
            email.format(key, key // 16, " " * (key % 16)),
            phone and phone.format(self.random.randrange(40)),
            self.pick(BASE_TIMESTAMPS),
            self.skewed(range(1, 10)),
            self.skewed(range(1, 10)),
        )

    def application(self, key: int) -> tuple:
        amount = Decimal("9999999999999.99") if key % 50 == 1 else self.pick(AMOUNTS)
        seconds = self.pick((-1, 0, 2**31 - 1, *range(1, 20)))
        client_id = self.skewed(self.clients[2:] + self.clients[:2], 11)
        product_id = self.skewed(range(1, 15), None)
        return (
            key,
            client_id,
            self.instant(),
            amount,
            self.pick(APPLICATION_STATUSES),
            seconds,
            product_id,
            self.pick(RATIOS),
        )

    def loan(self, key: int) -> tuple:
        start = self.instant()
        end = self.pick(
            (start, start + self.pick(OFFSETS), self.instant(), datetime(2099, 12, 31))
        )
        application_id = self.skewed(self.applications[1::2], *[None] * 20, *[5] * 10)
        return (
            key,
            application_id,
            self.pick(AMOUNTS),
            start,
            end,
            self.pick(LOAN_STATUSES),
        )

    def ledger_row(self) -> tuple:
        load_time = datetime(2025, 5, 31) - timedelta(
            days=self.random.randrange(20), microseconds=1
        )
        status = self.pick(("DONE", "DONE", "DONE", "done", "FAILED"))
        return (
            self.pick(("clients", "Loans", "loan_types")),
            load_time,
            status,
            self.pick((None, 5)),
        )

    def archive(
        self, row_factory: Callable[[int], tuple], keys: Sequence[int]
    ) -> list[tuple]:
        """Generate archived loads in which each key may be missing, unchanged, or have one column resampled."""
        rows = []
        for key in keys:
            current_row = list(row_factory(key))
            for load_time in LOAD_TIMESTAMPS:
                if self.random.random() < 0.6:
                    column_index = self.skewed(
                        [len(current_row) // 2, *range(1, len(current_row))]
                    )
                    current_row[column_index] = row_factory(key)[column_index]
                rows += [(*current_row, load_time)] * self.pick((0, 1, 1, 1, 2))
        rows += [rows[1]] * (len(rows) // 2)
        self.random.shuffle(rows)
        return rows

    def line(self, line_id: int) -> tuple:
        table_name, row_factory = self.pick(
            (("clients", self.client), ("applications", self.application))
        )
        values = row_factory(self.random.randrange(230, 300))
        values = (
            value.replace(microsecond=0) if isinstance(value, datetime) else value
            for value in values
        )
        fields = [r"\N" if value is None else str(value) for value in values]
        if self.random.random() < 0.5:
            fields[self.random.randrange(len(fields))] = self.pick(BAD_FIELDS)
        text = "\t".join(fields)
        return (
            line_id,
            table_name,
            LOAD_TIMESTAMPS[-1],
            self.pick([*[text] * 12, None, "", f"{text}\t", text[:20]]),
        )
