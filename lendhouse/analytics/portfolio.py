"""Loan portfolio totals, credit quality, size over time and concentration. Only positive amounts are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.clients import score_band
from lendhouse.functions.conditions import is_distinct_from, has_status
from lendhouse.functions.dates import month_from_number, month_number, period_start
from lendhouse.functions.exact import money_sum, money_or_zero, percentage, ratio
from lendhouse.marts.monthly import with_month
from lendhouse.model.statuses import ACTIVE, OVERDUE
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.ordered import with_running_sums, compute_running_totals
from lendhouse.sources.scratch import materialize

_VALID_LOAN_CONDITION = "amount > 0 AND startdate < enddate"


def rollup(loans: DataFrame, applications: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate loans by product and application month, with product and type subtotals and a grand total.

    Distinct borrower counts are not additive. Flagging each borrower's first row per product, per type
    and overall makes them additive, so the rollup can run on pre-aggregated rows.
    """
    application_keys = with_month(applications).select(
        "applicationid", "clientid", "loanproductid", "month"
    )
    borrower_totals = (
        lookup_join(
            loans.filter("amount > 0"), application_keys, "applicationid", "inner"
        )
        .groupBy("clientid", "loanproductid", "month")
        .agg(
            F.count("*").alias("loans"),
            F.sum("amount").alias("amount"),
            F.sum(F.when(has_status(OVERDUE), F.col("amount"))).alias("overdue"),
        )
    )
    client_window = Window.partitionBy("clientid").orderBy(
        "loantypeid", "loanproductid", "month"
    )
    is_first = F.lag("loanproductid").over(client_window).isNull()
    first_flags = {
        "first_of_month": F.lit(True),
        "first_of_product": is_distinct_from(
            F.col("loanproductid"), F.lag("loanproductid").over(client_window)
        ),
        "first_of_type": is_first
        | is_distinct_from(
            F.col("loantypeid"), F.lag("loantypeid").over(client_window)
        ),
        "first_of_all": is_first,
    }
    product_month_totals = (
        lookup_join(
            borrower_totals, products, "loanproductid", "inner", keys_like=applications
        )
        .withColumns(first_flags)
        .groupBy("loantypeid", "loanproductid", "month", "interestrate")
        .agg(
            *(F.sum(c).alias(c) for c in ("loans", "amount", "overdue")),
            *(F.count_if(c).alias(c) for c in first_flags),
        )
    )
    rollup_level = F.bit_count(F.grouping_id())
    totals = product_month_totals.rollup("loantypeid", "loanproductid", "month").agg(
        F.sum("loans").alias("loan_count"),
        F.array(*map(F.sum, first_flags))[rollup_level].alias("borrowers"),
        money_sum("amount").alias("total_amount"),
        money_sum("overdue").alias("overdue_amount"),
        ratio(F.sum(F.col("amount") * F.col("interestrate")), F.sum("amount"), 5).alias(
            "weighted_rate"
        ),
        F.lit(["month", "product", "type", "all"])[rollup_level].alias("grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def compute_vintage_overdue_rates(
    loans: DataFrame, applications: DataFrame, clients: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute overdue rates by count and amount for each origination quarter and borrower score band."""
    borrower_totals = (
        _with_borrower(loans.filter("amount > 0"), applications, "left")
        .groupBy(period_start("startdate", "quarter").alias("vintage"), "clientid")
        .agg(
            F.count("*").alias("loans"),
            F.sum("amount").alias("amount"),
            F.count_if(has_status(OVERDUE)).alias("late_loans"),
            money_sum("amount", has_status(OVERDUE)).alias("late_amount"),
        )
    )
    client_scores = lookup_join(clients, scores, "creditscoreid", "inner").select(
        "clientid", "score"
    )
    return (
        borrower_totals.join(client_scores, "clientid", "left")
        .groupBy("vintage", score_band("score").alias("score_band"))
        .agg(
            F.sum("loans").alias("loan_count"),
            money_sum("amount").alias("total_amount"),
            F.sum("late_loans").alias("overdue_loans"),
            money_sum("late_amount").alias("overdue_amount"),
        )
        .withColumn("overdue_rate", percentage("overdue_loans", "loan_count"))
        .withColumn("overdue_amount_rate", percentage("overdue_amount", "total_amount"))
    )


def compute_monthly_portfolio(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute loans started, loans ended and the month-end portfolio, from the first start month to the last.

    A loan is in force at each month end from its start month (inclusive) to its end month (exclusive).
    Loans are aggregated by interval before exploding to months, which avoids a per-loan fan-out.
    Borrowers are counted the same way, after trimming each borrower's intervals to remove overlaps.
    """
    interval_columns = {
        "since": month_number("startdate"),
        "until": month_number("enddate"),
    }
    valid_loans = loans.filter(_VALID_LOAN_CONDITION).withColumns(interval_columns)
    agg_exprs = F.count("*").alias("loans"), F.sum("amount").alias("amount")
    loan_intervals = materialize(valid_loans.groupBy("since", "until").agg(*agg_exprs))

    preceding_window = (
        Window.partitionBy("clientid")
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    borrower_intervals = (
        _with_borrower(valid_loans, applications, "inner")
        .groupBy("clientid", "since")
        .agg(F.max("until").alias("until"))
        .select(
            F.greatest("since", F.max("until").over(preceding_window)).alias("since"),
            "until",
        )
        .filter("since < until")
        .groupBy("since", "until")
        .agg(F.count("*").alias("clients"))
    )

    report_interval = loan_intervals.agg(
        F.min("since").alias("since"), F.max("since").alias("until")
    )
    last_month = report_interval.select("until").scalar()
    interval_months = (
        loan_intervals.unionByName(borrower_intervals, allowMissingColumns=True)
        .unionByName(report_interval, allowMissingColumns=True)
        .fillna(0, ["loans", "clients"])
        .withColumn("through", F.least("until", last_month))
        .filter("since <= through")
        .withColumn("month", F.explode(F.sequence("since", "through")))
    )
    return (
        interval_months.groupBy("month")
        .agg(
            F.expr("sum(if(month = since, loans, 0))").alias("started"),
            F.expr("sum(if(month = until, loans, 0))").alias("ended"),
            F.expr("sum(if(month < until, loans, 0))").alias("in_force"),
            money_sum("amount", F.expr("month < until")).alias("amount_in_force"),
            F.expr("sum(if(month < until, clients, 0))").alias("borrowers"),
        )
        .withColumn("month", month_from_number("month"))
    )


def compute_peak_exposure(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute each borrower's peak count and peak amount of concurrent loans.

    Uses a sweep line over start and end events. Ends sort before starts at the same timestamp, so
    back-to-back loans don't overlap and running sums never overstate the actual exposure.
    """
    valid_loans = _with_borrower(
        loans.filter(_VALID_LOAN_CONDITION), applications, "inner"
    )
    events = materialize(
        valid_loans.select("loanid", "clientid", "amount", "startdate", "enddate")
    ).selectExpr(
        "clientid",
        "loanid",
        "amount",
        "inline(array(struct(startdate AS moment, 1 AS step), struct(enddate AS moment, -1 AS step)))",
    )
    deltas = {
        "running_loans": F.col("step"),
        "running_amount": F.expr("if(step > 0, amount, -amount)"),
    }
    return (
        with_running_sums(events, ["clientid"], ["moment", "step", "loanid"], deltas)
        .filter("step > 0")
        .groupBy("clientid")
        .agg(
            F.count("*").alias("loan_count"),
            F.max("running_loans").alias("peak_loans"),
            F.min_by("moment", F.struct(-F.col("running_loans"), "moment")).alias(
                "peak_at"
            ),
            money_or_zero(F.max("running_amount")).alias("peak_amount"),
        )
    )


def compute_borrower_concentration(
    loans: DataFrame, applications: DataFrame
) -> DataFrame:
    """Rank all borrowers by active and overdue exposure, with their cumulative share of the portfolio."""
    open_loans = loans.filter(
        (F.col("amount") > 0) & F.col("status").isin(ACTIVE, OVERDUE)
    )
    exposures = materialize(
        _with_borrower(open_loans, applications, "inner")
        .groupBy("clientid")
        .agg(
            money_sum("amount").alias("exposure"),
            money_sum("amount", has_status(OVERDUE)).alias("overdue_exposure"),
        )
    )
    ranked = compute_running_totals(
        exposures.withColumn("largest_first", -F.col("exposure")),
        ["largest_first", "clientid"],
        {"exposure_rank": F.lit(1), "cumulative_exposure": F.col("exposure")},
    )
    total_exposure = float(ranked.totals["cumulative_exposure"])
    cumulative_share = F.try_divide(
        F.col("cumulative_exposure").cast("double"), F.lit(total_exposure)
    )
    return (
        ranked.rows.drop("largest_first")
        .withColumn("cumulative_exposure", money_or_zero("cumulative_exposure"))
        .withColumn("cumulative_share", cumulative_share)
    )


def _with_borrower(loans: DataFrame, applications: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        loans, applications.select("applicationid", "clientid"), "applicationid", how
    )
