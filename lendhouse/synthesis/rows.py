"""Generate synthetic rows for each entity. Output is deterministic for a given seed, regardless of partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.conditions import has_status
from lendhouse.functions.dates import add_days, calendar_date, instant
from lendhouse.functions.draws import RowRandomGenerator
from lendhouse.model.spec import Table
from lendhouse.model.statuses import APPLICATION_OUTCOMES, APPROVED, LOAN_STATES
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
    MAX_SCORE,
    MIN_SCORE,
)
from lendhouse.operators.growing import assign_random_foreign_key, top_up_unique
from lendhouse.operators.ordered import get_max_key, number_rows
from lendhouse.sources.scratch import materialize
from lendhouse.sources.source import conform_to_schema

# Word lists for synthetic names. Loan type and product names are a word plus a number, usually up to NAME_NUMBERS.
TYPE_WORDS = (
    "Жильё",
    "Автомобиль",
    "Образование",
    "Ремонт",
    "Лечение",
    "Отдых",
    "Техника",
    "Своё дело",
)
PRODUCT_WORDS = (
    "Базовый",
    "Быстрый",
    "Льготный",
    "Семейный",
    "Сезонный",
    "Целевой",
    "Гибкий",
    "Первый",
)
NAME_NUMBERS = 100
JOBS = (
    "Врач",
    "Учитель",
    "Инженер",
    "Бухгалтер",
    "Продавец",
    "Повар",
    "Юрист",
    "Строитель",
    "Агроном",
    "Курьер",
)
GIVEN_NAMES = (
    "Анна",
    "Борис",
    "Вера",
    "Глеб",
    "Дарья",
    "Егор",
    "Зоя",
    "Илья",
    "Кира",
    "Лев",
    "Нина",
    "Олег",
)
FAMILY_NAMES = (
    "Белых",
    "Горенко",
    "Дубович",
    "Заречных",
    "Левченко",
    "Мирович",
    "Озерко",
    "Седых",
    "Ясенко",
)
MAIL_DOMAINS = ("example.com", "example.net", "example.org")

# Belarusian mobile numbers: country code and operator code, followed by seven digits.
PHONE_PREFIXES = ("+37529", "+37533", "+37544")

# Generated emails rarely collide, so oversampling by a few percent is almost always enough.
OVERSAMPLING_RATE = 0.03

ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class RowGenerator:
    """Generates rows that continue the key sequence of an `existing` table and pass validation as of `now`."""

    spark: SparkSession
    seed: int
    now: datetime

    def loan_types(self, existing: DataFrame, count: int) -> DataFrame:
        """Generate loan types with unused names, extending the numeric suffix range as needed."""
        max_suffix = max(
            NAME_NUMBERS, math.ceil((existing.count() + count) / len(TYPE_WORDS))
        )
        name_parts = self.spark.range(1, max_suffix + 1).withColumn(
            "word", F.explode(F.lit(list(TYPE_WORDS)))
        )
        candidates = name_parts.select(F.concat_ws("_", "word", "id").alias("typename"))
        candidates = candidates.withColumn(
            "ticket",
            RowRandomGenerator(self.seed, "typename").integer("ticket", 0, 2**62),
        )
        return top_up_unique(
            existing, candidates, LOAN_TYPES.key, "typename", "ticket", count
        ).rows

    def credit_scores(self, existing: DataFrame, count: int) -> DataFrame:
        keys, rng = self._next_keys(CREDIT_SCORES, existing, count)
        return _populate_columns(
            keys, CREDIT_SCORES, score=rng.integer("score", MIN_SCORE, MAX_SCORE)
        )

    def job_categories(self, existing: DataFrame, count: int) -> DataFrame:
        keys, rng = self._next_keys(JOB_CATEGORIES, existing, count)
        return _populate_columns(
            keys, JOB_CATEGORIES, categoryname=rng.choice("job", JOBS)
        )

    def clients(
        self, existing: DataFrame, count: int, jobs: DataFrame, scores: DataFrame
    ) -> DataFrame:
        """Generate clients aged 18 to 70 with unused emails and registration dates in the current decade."""
        rng = RowRandomGenerator(self.seed, CLIENTS.key)
        today = calendar_date(instant(self.now))
        latest_birth_date = F.add_months(today, -18 * 12)
        age_span_days = F.datediff(latest_birth_date, F.add_months(today, -71 * 12)) - 1
        decade_start = datetime(self.now.year // 10 * 10, 1, 1)
        offset_seconds = rng.integer(
            "registered", 0, (self.now - decade_start) // timedelta(seconds=1)
        )
        return _populate_columns(
            _assign_foreign_keys(
                self._unused_emails(existing, count),
                rng,
                jobcategoryid=jobs,
                creditscoreid=scores,
            ),
            CLIENTS,
            fullname=F.concat_ws(
                " ",
                rng.choice("family", FAMILY_NAMES),
                rng.choice("given", GIVEN_NAMES),
            ),
            dateofbirth=latest_birth_date
            - rng.integer("born", 0, age_span_days).cast("int"),
            phone=F.concat_ws(
                "",
                rng.choice("operator", PHONE_PREFIXES),
                rng.integer("phone", 1_000_000, 9_999_999),
            ),
            registrationdate=instant(decade_start)
            + offset_seconds * F.expr("INTERVAL 1 SECOND"),
        )

    def loan_products(
        self, existing: DataFrame, count: int, loan_types: DataFrame
    ) -> DataFrame:
        keys, rng = self._next_keys(LOAN_PRODUCTS, existing, count)
        return _populate_columns(
            _assign_foreign_keys(keys, rng, loantypeid=loan_types),
            LOAN_PRODUCTS,
            productname=F.concat_ws(
                "-",
                rng.choice("word", PRODUCT_WORDS),
                rng.integer("number", 1, NAME_NUMBERS),
            ),
            interestrate=rng.hundredths("rate", Decimal(5), Decimal(25)),
        )

    def applications(
        self, existing: DataFrame, count: int, clients: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Generate applications dated within the last 1,000 days, each for a random client and product."""
        keys, rng = self._next_keys(APPLICATIONS, existing, count)
        return _populate_columns(
            _assign_foreign_keys(keys, rng, clientid=clients, loanproductid=products),
            APPLICATIONS,
            applicationdate=add_days(
                instant(self.now), -rng.integer("days ago", 1, 1_000)
            ),
            requestedamount=rng.hundredths(
                "requested", Decimal(1_000), Decimal(500_000)
            ),
            status=rng.choice("outcome", list(APPLICATION_OUTCOMES.values())),
            processingtime=rng.integer("seconds", 1, 30),
            paymentratio=rng.hundredths("ratio", Decimal("0.10"), Decimal("0.50")),
        )

    def loans(self, existing: DataFrame, applications: DataFrame) -> DataFrame:
        """Generate a loan for each approved application without one.

        Each loan starts at `now`, is for 70% to 100% of the requested amount and runs for 30 to 1,095 days.
        """
        requested = F.col("requestedamount")
        approved = applications.filter(has_status(APPROVED) & (requested > 0)).select(
            "applicationid", requested
        )
        unfunded = materialize(
            approved.join(
                existing.select("applicationid").distinct(),
                "applicationid",
                "left_anti",
            )
        )
        rng = RowRandomGenerator(self.seed, "applicationid")
        return _populate_columns(
            number_rows(
                unfunded,
                ["applicationid"],
                LOANS.key,
                after=get_max_key(existing, LOANS.key),
            ),
            LOANS,
            amount=rng.hundredths("granted", requested * Decimal("0.7"), requested),
            startdate=instant(self.now),
            enddate=add_days(instant(self.now), rng.integer("term", 30, 1_095)),
            status=rng.choice("state", list(LOAN_STATES.values())),
        )

    def _unused_emails(self, existing: DataFrame, count: int) -> DataFrame:
        """Return the next `count` client keys with unused emails, doubling the candidates until there are enough."""
        num_candidates = math.ceil((1 + OVERSAMPLING_RATE) * count)
        while True:
            keys, rng = self._next_keys(CLIENTS, existing, num_candidates)
            mailbox = F.lower(F.hex(rng.integer(f"mailbox of {self.now}", 0, 2**48)))
            email = F.concat(
                F.lit("client."),
                mailbox,
                F.lit("@"),
                rng.choice("domain", MAIL_DOMAINS),
            )
            candidates = keys.select(
                F.col(CLIENTS.key).alias("attempt"), email.alias("email")
            )
            result = top_up_unique(
                existing, candidates, CLIENTS.key, "email", "attempt", count
            )
            if not result.shortfall:
                return result.rows
            num_candidates *= 2

    def _next_keys(
        self, table: Table, existing: DataFrame, count: int
    ) -> tuple[DataFrame, RowRandomGenerator]:
        first_key = get_max_key(existing, table.key) + 1
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK
        )
        keys = self.spark.range(
            first_key, first_key + count, numPartitions=num_partitions
        ).toDF(table.key)
        return keys, RowRandomGenerator(self.seed, table.key)


def _assign_foreign_keys(
    df: DataFrame, rng: RowRandomGenerator, **parents_by_key: DataFrame
) -> DataFrame:
    for key, parent_df in parents_by_key.items():
        df = assign_random_foreign_key(df, parent_df, key, rng)
    return df


def _populate_columns(df: DataFrame, table: Table, **columns: Column) -> DataFrame:
    return conform_to_schema(df.withColumns(columns), table.schema)
