"""A bank dataset small enough to compute the expected marts by hand. All names, emails and amounts are synthetic.

It covers tied modes, averages that end in exactly half a cent, applications on both sides of a month boundary, a
leap-day birthday, a client with no applications, and loans that start a month after their application.
"""

from __future__ import annotations

from collections import namedtuple
from datetime import date, datetime
from decimal import Decimal

from lendhouse.model.statuses import (
    ACTIVE,
    APPROVED,
    CANCELED,
    OVERDUE,
    REJECTED,
    UNDER_REVIEW,
)
from lendhouse.model.tables import APPLICATIONS, CLIENTS, LOAN_PRODUCTS, LOANS

NIGHT = datetime(2025, 2, 20, 20)
NEXT_LOAD_TIME = datetime(2025, 2, 21, 20)
AS_OF = datetime(2025, 2, 28, 12)
JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)

Client = namedtuple("Client", CLIENTS.columns)
Product = namedtuple("Product", LOAN_PRODUCTS.columns)
Application = namedtuple("Application", APPLICATIONS.columns)
Loan = namedtuple("Loan", LOANS.columns)


def client(key: int, **changes) -> Client:
    default_row = Client(
        key,
        f"Client {key}",
        date(1980, 6, 15),
        f"c{key}@example.com",
        None,
        datetime(2024, 1, 1),
        1,
        1,
    )
    return default_row._replace(**changes)


def product(key: int, **changes) -> Product:
    return Product(key, "Standard", 2, Decimal("10.00"))._replace(**changes)


def application(key: int, **changes) -> Application:
    default_row = Application(
        key,
        1,
        datetime(2025, 1, 5, 10),
        Decimal("1000.00"),
        APPROVED,
        10,
        1,
        Decimal("0.10"),
    )
    return default_row._replace(**changes)


def loan(key: int, **changes) -> Loan:
    return Loan(
        key, 1, Decimal("900.00"), datetime(2025, 2, 10), datetime(2026, 2, 10), ACTIVE
    )._replace(**changes)


SMALL_BANK = {
    "loan_types": [(1, "Auto"), (2, "Mortgage")],
    "credit_scores": [(1, 300), (2, 850)],
    "job_categories": [(1, "Doctor"), (2, "Analyst")],
    "loan_products": [product(1), Product(2, "Express", 1, Decimal("12.25"))],
    "bank_clients": [
        client(1, dateofbirth=date(2000, 2, 29)),
        client(2, dateofbirth=date(1990, 2, 28), jobcategoryid=2, creditscoreid=2),
        client(3, creditscoreid=2),
    ],
    "applications": [
        application(1),
        Application(
            2,
            1,
            datetime(2025, 1, 20, 10),
            Decimal("2000.00"),
            REJECTED,
            20,
            1,
            Decimal("0.20"),
        ),
        Application(
            3,
            2,
            datetime(2025, 1, 31, 23, 59, 59),
            Decimal("3000.02"),
            APPROVED,
            5,
            2,
            Decimal("0.30"),
        ),
        Application(
            4,
            2,
            datetime(2025, 1, 10, 10),
            Decimal("4000.00"),
            UNDER_REVIEW,
            2,
            2,
            Decimal("0.50"),
        ),
        Application(
            5,
            1,
            datetime(2025, 2, 1),
            Decimal("500.00"),
            CANCELED,
            30,
            1,
            Decimal("1.00"),
        ),
    ],
    "loans": [
        loan(1),
        Loan(
            2,
            3,
            Decimal("2500.01"),
            datetime(2025, 2, 10),
            datetime(2025, 8, 10),
            OVERDUE,
        ),
    ],
}

# Expected mart rows as of AS_OF.
APPLICATIONS_MART_ROWS = [
    (
        JANUARY,
        4,
        2,
        2,
        1,
        0,
        1,
        Decimal("50.00"),
        Decimal("2500.01"),
        Decimal("9.25"),
        Decimal("0.28"),
        "Express",
    ),
    (
        FEBRUARY,
        1,
        1,
        0,
        0,
        1,
        0,
        Decimal("0.00"),
        Decimal("500.00"),
        Decimal("30.00"),
        Decimal("1.00"),
        "Standard",
    ),
]
LOANS_MART_ROWS = [
    (
        JANUARY,
        2,
        2,
        Decimal("3400.01"),
        Decimal("1700.01"),
        "Express",
        "Auto",
        1,
        1,
        0,
        Decimal(50),
        Decimal("11.13"),
    ),
]
CLIENTS_MART_ROWS = [
    (JANUARY, 2, Decimal("29.50"), "Analyst", Decimal("575.00"), 4, Decimal("2.50")),
    (FEBRUARY, 1, Decimal("24.00"), "Doctor", Decimal("300.00"), 1, Decimal("3.00")),
]
