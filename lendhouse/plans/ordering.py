"""Concurrent table processing that respects parent-child dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark.sql import SparkSession

from lendhouse.errors import ParentTableFailed
from lendhouse.model.spec import Table
from lendhouse.session import submit

# Blocks until a table's parents finish, and raises ParentTableFailed if any of them failed.
AwaitParents = Callable[[], None]


def run_in_dependency_order(
    spark: SparkSession,
    tables: Sequence[Table],
    process_table: Callable[[Table, AwaitParents], None],
) -> dict[str, BaseException]:
    """Process all tables concurrently and return errors by table name, excluding those caused by a failed parent.

    `process_table` must call its AwaitParents callback before the first step that depends on a parent.
    """

    def await_all(parent_futures: list[Future]) -> None:
        if any(parent.exception() for parent in parent_futures):
            raise ParentTableFailed

    futures: dict[Table, Future] = {}
    with ThreadPoolExecutor(len(tables)) as pool:
        for table in tables:
            await_parents = partial(
                await_all, [futures[parent] for parent in table.parents]
            )
            futures[table] = submit(spark, pool, process_table, table, await_parents)
    errors = {table.name: future.exception() for table, future in futures.items()}
    return {
        name: error
        for name, error in errors.items()
        if error and not isinstance(error, ParentTableFailed)
    }
