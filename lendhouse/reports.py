"""Registry of all jobs and reports that run on a data folder, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendhouse.analytics import queries as analytics
from lendhouse.history import queries as history
from lendhouse.ingest import queries as ingest
from lendhouse.marts import queries as marts
from lendhouse.plans import queries as plans
from lendhouse.quality import queries as quality
from lendhouse.scoring import queries as scoring
from lendhouse.streaming import queries as streaming
from lendhouse.synthesis import queries as synthesis

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (
        plans,
        marts,
        ingest,
        quality,
        history,
        synthesis,
        analytics,
        streaming,
        scoring,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
