"""Loan arrears and roll rates for funded loans, based on actual repayments.

Repayments are allocated to the oldest instalments first. Instalments are equal, so the oldest
unpaid one can be found by division without materializing the repayment schedule.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    count,
    datediff,
    explode,
    greatest,
    lag,
    last_day,
    lit,
    sequence,
    unix_date,
    zeroifnull,
)

from payment_insights.functions.bands import first_match, label_for
from payment_insights.functions.money import money_sum, ratio, to_cents
from payment_insights.functions.times import calendar_months_between, day_of
from payment_insights.operators.range_sums import RangeSum, look_up_daily_sums
from payment_insights.plans.credit.affordability import owed_after, with_instalment_plan
from payment_insights.sources.schemas import FUNDED_LOAN_STATUSES

CLOSED_STATES = ("defaulted", "repaid")

# Minimum days past due for each delinquency band.
_DELINQUENCY_BANDS = ((91, "over 90"), (61, "61-90"), (31, "31-60"), (1, "1-30"))


def loan_arrears(
    loans: DataFrame, repayments: DataFrame, defaults: DataFrame, as_of: date
) -> DataFrame:
    """Return each funded loan's balances, days past due and `state` at the end of `as_of`."""
    valid_repayments = _filter_valid_repayments(repayments).filter(
        day_of("paid_at") <= as_of
    )
    repayment_totals = valid_repayments.groupBy("loan_id").agg(
        F.sum("amount").alias("paid")
    )
    loan_book = _build_loan_book(loans, defaults, as_of).join(
        repayment_totals, "loan_id", "left"
    )
    arrears = _with_arrears_status(loan_book.withColumn("day", lit(as_of)))
    amount_columns = ["total_due", "paid", "outstanding", "overdue"]
    return arrears.select(
        "loan_id", "user_id", *amount_columns, "days_past_due", "state"
    )


def month_end_snapshots(
    loans: DataFrame,
    repayments: DataFrame,
    defaults: DataFrame,
    end_date: date,
    **repayment_sums: RangeSum,
) -> DataFrame:
    """Return each funded loan's arrears status at every month end from approval through `end_date`.

    Each snapshot uses only repayments and defaults dated on or before its `day`. `repayment_sums`
    defines additional sums over the loan's repayments, with ranges in days relative to that day.
    """
    approval_date = F.col("approval_date")
    month_offsets = sequence(
        lit(0), calendar_months_between(approval_date, lit(end_date))
    )
    month_ends = (
        _build_loan_book(loans, defaults, end_date)
        .withColumn("months_on_book", explode(month_offsets))
        .withColumn("day", last_day(add_months(approval_date, "months_on_book")))
        .filter(F.col("day") <= end_date)
        .withColumn("day_number", unix_date("day"))
    )
    valid_repayments = _filter_valid_repayments(repayments).select(
        "loan_id", unix_date(day_of("paid_at")).alias("day_number"), "amount"
    )
    sums = {"paid": RangeSum(F.col("amount"), None, 0), **repayment_sums}
    return _with_arrears_status(
        look_up_daily_sums(
            month_ends, valid_repayments, ["loan_id"], "day_number", sums
        )
    )


def loan_roll_rates(
    loans: DataFrame, repayments: DataFrame, defaults: DataFrame, end_date: date
) -> DataFrame:
    """Compute monthly transition rates from each open state, by loan count and opening balance."""
    loan_window = Window.partitionBy("loan_id").orderBy("day")
    from_state_window = Window.partitionBy("month_end", "from_state")
    transitions = (
        month_end_snapshots(loans, repayments, defaults, end_date)
        .select(
            F.col("day").alias("month_end"),
            lag("state").over(loan_window).alias("from_state"),
            F.col("state").alias("to_state"),
            lag("outstanding").over(loan_window).alias("opening"),
        )
        .filter(~F.col("from_state").isin(*CLOSED_STATES))
        .groupBy("month_end", "from_state", "to_state")
        .agg(
            count("*").alias("loans"), money_sum("opening").alias("opening_outstanding")
        )
    )
    rates = {"roll_rate": "loans", "balance_roll_rate": "opening_outstanding"}
    return transitions.withColumns(
        {
            name: ratio(col, F.sum(col).over(from_state_window))
            for name, col in rates.items()
        }
    )


def unusable_repayments(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return repayments with a missing amount, missing date or unknown loan, with a `reason`."""
    null_checks = {
        "amount": "missing_amount",
        "paid_at": "missing_date",
        "known": "unknown_loan",
    }
    reason = first_match(
        (F.col(name).isNull(), code) for name, code in null_checks.items()
    )
    return (
        repayments.join(
            loans.select("loan_id", lit(True).alias("known")), "loan_id", "left"
        )
        .select(*repayments.columns, reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def _filter_valid_repayments(repayments: DataFrame) -> DataFrame:
    return repayments.dropna(subset=["loan_id", "paid_at", "amount"])


def _build_loan_book(loans: DataFrame, defaults: DataFrame, as_of: date) -> DataFrame:
    funded_loans = with_instalment_plan(loans, FUNDED_LOAN_STATUSES)
    return funded_loans.filter(F.col("approval_date") <= as_of).join(
        defaults, "loan_id", "left"
    )


def _with_arrears_status(loan_book: DataFrame) -> DataFrame:
    """Add balances, days past due and `state` as of `day`, given the cumulative amount `paid`."""
    day = F.col("day")
    paid = F.col("paid")
    approval_date = F.col("approval_date")
    months = calendar_months_between(approval_date, day)
    instalments_due = greatest(
        months - (add_months(approval_date, months) >= day).cast("int"), lit(0)
    )
    days_past_due = datediff(
        day, add_months(approval_date, _oldest_unpaid_instalment())
    )
    closed_cases = [
        (F.col("default_date") <= day, "defaulted"),
        (F.col("outstanding") == 0, "repaid"),
    ]
    delinquency_band = label_for(F.col("days_past_due"), _DELINQUENCY_BANDS, "current")

    def unpaid_balance(amount_due: Column) -> Column:
        return greatest(to_cents(amount_due - paid), to_cents(0))

    return (
        loan_book.withColumn("paid", zeroifnull(to_cents(paid)))
        .withColumns(
            {
                "outstanding": unpaid_balance(F.col("total_due")),
                "overdue": unpaid_balance(
                    F.col("total_due") - owed_after(instalments_due)
                ),
                "days_past_due": greatest(days_past_due, lit(0)),
            }
        )
        .withColumn("state", first_match(closed_cases, delinquency_band))
    )


def _oldest_unpaid_instalment() -> Column:
    """Return the number of the first instalment not fully paid, or null if there is none."""
    paid = F.col("paid")
    instalment = F.col("regular_payment")
    term = F.col("loan_term_months")
    has_unpaid_regular_instalment = (instalment > 0) & (paid < instalment * (term - 1))
    cases = [
        ((term > 1) & (paid < instalment), 1),
        (
            (term > 1) & has_unpaid_regular_instalment,
            call_function("div", paid, instalment) + 1,
        ),
        (paid < F.col("total_due"), term),
    ]
    return first_match(cases).cast("int")
