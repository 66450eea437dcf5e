"""Tests for text dump and database ingestion. All lines, including the deliberately corrupt ones, are synthetic."""

import uuid
from datetime import date

import pytest
from lendhouse.marts.queries import dm_applications_monthly
from lendhouse.plans.refreshing import export_marts
from lendhouse.sources.text_export import land_lines, read_landed_lines
from tests.support.frames import create_df, in_order, collect_sorted_rows

LINES_SCHEMA = "lineid bigint, linetext string"
VALID_LINE = "1\t2\t2024-03-31 02:30:00\t-10.005\t\t3\t4\t0.5"


def test_landed_lines_round_trip_unchanged(spark, tmp_path):
    lines = list(
        enumerate(
            [
                None,
                "",
                "\t",
                " a\t",
                "a\nb",
                "a\r\n",
                "%0A",
                "%250A%",
                '"',
                "﻿😀",
                "x" * 100_000,
            ],
            -2,
        )
    )
    land_lines(create_df(spark, LINES_SCHEMA, lines), str(tmp_path / "landing"))
    assert (
        collect_sorted_rows(read_landed_lines(spark, str(tmp_path / "landing")))
        == lines
    )
