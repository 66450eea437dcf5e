"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance: results are the same in any session and any time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("lendhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def submit(
    spark: SparkSession, pool: Executor, action: Callable[..., Any], *args: Any
) -> Future:
    """Submit `action` to `pool` under the caller's job group, so that cancellation propagates to it."""
    return pool.submit(inheritable_thread_target(spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]
