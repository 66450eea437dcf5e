"""Generate new rows for a data folder's tables. Output defaults to the session's shared folder."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendhouse.defaults import LOAD_TIME
from lendhouse.model.tables import APPLICATIONS, CLIENTS, LOAN_PRODUCTS, LOANS, TABLES
from lendhouse.session import run_concurrently
from lendhouse.sources.scratch import resolve_output_folder
from lendhouse.sources.source import FolderSource, OverlaySource, read_tables
from lendhouse.synthesis.generation import Sizes, generate_source_data
from lendhouse.synthesis.register import ClientRegister, extract_client_candidates
from lendhouse.synthesis.rows import RowGenerator

logger = logging.getLogger(__name__)


def synthesize_applications(
    spark: SparkSession, data_dir: str, seed: int = 0, now: datetime = LOAD_TIME
) -> DataFrame:
    """Generate as many valid applications as already exist, referencing existing clients and products."""
    applications, clients, products = read_tables(
        spark, data_dir, APPLICATIONS, CLIENTS, LOAN_PRODUCTS
    )
    return RowGenerator(spark, seed, now).applications(
        applications, applications.count(), clients, products
    )


def derive_loans(
    spark: SparkSession, data_dir: str, seed: int = 0, now: datetime = LOAD_TIME
) -> DataFrame:
    """Generate a loan with a seeded random amount, term and status for each approved application without one."""
    return RowGenerator(spark, seed, now).loans(
        *read_tables(spark, data_dir, LOANS, APPLICATIONS)
    )


def top_up_unique_clients(
    spark: SparkSession,
    data_dir: str,
    register_dir: str | None = None,
    target: int | None = None,
) -> DataFrame:
    """Add clients with new emails from the text export to the client register and return the added rows."""
    source = FolderSource(spark, data_dir)
    register = ClientRegister(
        spark, resolve_output_folder(spark, register_dir, "client-register")
    )
    register.start_with(source.read(CLIENTS))
    result = register.top_up(extract_client_candidates(source.export_lines()), target)
    if result.shortfall:
        logger.warning(
            "Added %d clients, %d short of the target", result.added, result.shortfall
        )
    return result.rows


def build_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    growth: float = 0.25,
    seed: int = 0,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Extend the tables by the fraction `growth` and return the ledger rows.

    Each approved application without a loan gets one. New rows continue the existing key sequences,
    keep emails and loan type names unique, and reference either valid existing rows or other new rows.
    They are written to `output_dir`; `data_dir` is not modified.
    """
    source = FolderSource(spark, data_dir)
    additions = FolderSource(spark, resolve_output_folder(spark, output_dir, "source"))
    scaled_tables = [table for table in TABLES if table is not LOANS]
    counts = run_concurrently(
        spark, *(source.read(table).count for table in scaled_tables)
    )
    sizes = Sizes(
        **{
            table.name: math.ceil(growth * count)
            for table, count in zip(scaled_tables, counts)
        }
    )
    generate_source_data(OverlaySource(source, additions), sizes, seed, now)
    return additions.ledger()
