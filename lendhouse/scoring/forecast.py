"""Forecast daily applications per loan type as a smoothed weekly level times a day-of-week seasonal share."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.dates import calendar_date

# Approximate relative change in the underlying level from week to week.
WEEKLY_DRIFT = 0.03

# Maximum weight of a week relative to the following week. The level drifts, while seasonality is stable.
MAX_LEVEL_DECAY = 0.8
SEASONAL_DECAY = 0.98

# Pseudocount added to each weekday, so that sparse history yields near-uniform weekday shares.
WEEKDAY_PRIOR = 1.0


def forecast_daily_volume(
    applications: DataFrame,
    products: DataFrame,
    loan_types: DataFrame,
    start: date,
    days: int,
) -> DataFrame:
    """Return daily `forecast` and `actual` counts per loan type from `start`, fitting on earlier days only.

    Level and seasonality are exponentially weighted means over the weeks before `start`. Days without
    applications add nothing to a weighted sum, so no gap filling is needed: normalizing the level only
    requires the length of the history.
    """
    daily_counts = (
        applications.groupBy(
            calendar_date("applicationdate").alias("day"), "loanproductid"
        )
        .count()
        .join(products, "loanproductid")
        .groupBy("loantypeid", "day")
        .agg(F.sum("count").alias("applications"))
    )
    type_window = Window.partitionBy("loantypeid")
    weeks_ago = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    last_week_count = F.sum(F.when(weeks_ago == 0, F.col("applications"))).over(
        type_window
    )
    weekday_stats = (
        daily_counts.filter(F.col("day") < start)
        .withColumn("last_week", last_week_count)
        .withColumn("decay", _level_decay(F.zeroifnull("last_week")))
        .groupBy("loantypeid", F.weekday("day").alias("weekday"))
        .agg(
            F.sum(F.col("applications") * F.pow("decay", weeks_ago)).alias("recent"),
            F.sum(
                F.col("applications") * F.pow(F.lit(SEASONAL_DECAY), weeks_ago)
            ).alias("usual"),
            F.max((1 - F.pow("decay", weeks_ago + 1)) / (1 - F.col("decay"))).alias(
                "total_weight"
            ),
        )
    )

    weekly_level = F.sum("recent").over(type_window) / F.max("total_weight").over(
        type_window
    )
    seasonal_weight = F.zeroifnull("usual") + WEEKDAY_PRIOR
    weekday_forecast = (
        loan_types.select(
            "loantypeid", F.explode(F.lit(list(range(7)))).alias("weekday")
        )
        .join(weekday_stats, ["loantypeid", "weekday"], "left")
        .withColumn(
            "forecast",
            weekly_level * seasonal_weight / F.sum(seasonal_weight).over(type_window),
        )
    )

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        weekday_forecast.withColumn("day", F.explode(horizon))
        .filter(F.weekday("day") == F.col("weekday"))
        .join(daily_counts.filter(F.col("day") >= start), ["loantypeid", "day"], "left")
        .selectExpr(
            "loantypeid", "day AS forecast_date", "applications AS actual", "forecast"
        )
        .fillna(0, ["actual", "forecast"])
    )


def _level_decay(weekly_count: Column) -> Column:
    """Return the optimal decay for a random walk with Poisson noise (Muth, 1960), capped at MAX_LEVEL_DECAY.

    Low-volume loan types need many weeks to average out noise. At high volume, extra weeks only add lag.
    """
    drift_to_noise = WEEKLY_DRIFT**2 * weekly_count
    optimal_decay = 2 / (
        2 + drift_to_noise + F.sqrt(drift_to_noise * (drift_to_noise + 4))
    )
    return F.least(optimal_decay, F.lit(MAX_LEVEL_DECAY))
