"""Affordability ratios and repayment schedules for simple-interest loans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from payment_insights.functions.bands import first_match
from payment_insights.functions.money import (
    PERCENT_MONTHS_PER_YEAR,
    ratio,
    rounded_quotient,
    to_cents,
)
from payment_insights.functions.times import calendar_months_between
from payment_insights.operators.range_sums import RangeSum, look_up_daily_sums
from payment_insights.sources.schemas import DISBURSED, FUNDED_LOAN_STATUSES

# Longer terms end beyond the supported date range, so their exact end date doesn't matter.
_TERM_CAP_MONTHS = 240_000


def scaled_interest() -> Column:
    """Return the total interest over the loan term, scaled by 1200 to keep it exact."""
    return col("loan_amount") * col("interest_rate") * col("loan_term_months")


def scaled_total_due() -> Column:
    """Return principal plus interest, scaled by 1200."""
    return col("loan_amount") * PERCENT_MONTHS_PER_YEAR + scaled_interest()


def income_over_term() -> Column:
    return col("monthly_income") * col("loan_term_months")


def monthly_payment() -> Column:
    """Return the unrounded monthly instalment, or null if the term is 0."""
    return ratio(scaled_total_due(), "loan_term_months") / PERCENT_MONTHS_PER_YEAR


def _unscorable_reason() -> Column:
    return first_match(
        [
            (col("monthly_income") == 0, "zero_income"),
            (col("loan_term_months") == 0, "zero_term"),
        ]
    )


def filter_scorable(loans: DataFrame) -> DataFrame:
    """Drop applications with zero income or term, whose undefined ratios would look low-risk."""
    return loans.filter(_unscorable_reason().isNull())


def unscorable(loans: DataFrame) -> DataFrame:
    """Return applications with zero income or term, with a `reason` column."""
    return loans.withColumn("reason", _unscorable_reason()).dropna(subset=["reason"])


def loan_affordability(loans: DataFrame) -> DataFrame:
    """Return scorable applications with debt-to-income, monthly payment and payment-to-income."""
    return filter_scorable(loans).withColumns(
        {
            "dti_ratio": ratio("loan_amount", income_over_term()),
            "monthly_payment": monthly_payment(),
            "payment_to_income_ratio": ratio(monthly_payment(), "monthly_income"),
        }
    )


def borrower_debt_burden(loans: DataFrame) -> DataFrame:
    """Compute each application's debt burden, including the applicant's other active loans.

    A funded loan adds to the user's total monthly payments on approval and is subtracted at
    maturity. Looking up that running total on each application date avoids a self-join of loans.
    """
    term = col("loan_term_months")
    maturity_date = add_months("approval_date", least(term, lit(_TERM_CAP_MONTHS)))
    was_funded = col("loan_status").isin(*FUNDED_LOAN_STATUSES) & (term >= 1)
    payment = when(term >= 1, monthly_payment())
    loan_periods = loans.filter(col("user_id").isNotNull()).select(
        "loan_id",
        "user_id",
        "monthly_income",
        payment.alias("own_payment"),
        # Use a decimal so that adding and later subtracting a payment leaves no rounding error.
        zeroifnull(payment.cast("decimal(30,14)")).alias("load"),
        unix_date("application_date").alias("day"),
        when(was_funded, unix_date("approval_date")).alias("runs_from"),
        when(was_funded, unix_date(maturity_date)).alias("runs_until"),
    )
    sign = col("sign")
    deltas = (
        loan_periods.filter(col("runs_from").isNotNull())
        .withColumn("sign", explode(lit([1, -1])))
        .select(
            "user_id",
            when(sign > 0, col("runs_from")).otherwise(col("runs_until")).alias("day"),
            "sign",
            (sign.cast("decimal(1,0)") * col("load")).alias("load_change"),
        )
    )
    with_totals = look_up_daily_sums(
        loan_periods.filter(col("day").isNotNull()),
        deltas,
        ["user_id"],
        "day",
        {
            "all_loans": RangeSum(sign, None, 0),
            "all_load": RangeSum(col("load_change"), None, 0),
        },
    )
    includes_own_loan = col("day").between(col("runs_from"), col("runs_until") - 1)
    other_payments = (
        col("all_load") - when(includes_own_loan, col("load")).otherwise(0)
    ).cast("double")
    return with_totals.select(
        "loan_id",
        "user_id",
        (col("all_loans") - when(includes_own_loan, 1).otherwise(0)).alias(
            "running_loans"
        ),
        other_payments.alias("running_payments"),
        ratio(col("own_payment") + other_payments, "monthly_income").alias(
            "combined_payment_to_income"
        ),
    )


def _unschedulable_reason() -> Column:
    term = col("loan_term_months")
    max_term = calendar_months_between(col("approval_date"), expr("DATE '9999-12-31'"))
    required_cols = (
        "loan_amount",
        "interest_rate",
        "approval_date",
        "loan_term_months",
    )
    null_checks = [(col(name).isNull(), f"missing_{name}") for name in required_cols]
    return first_match(
        [
            *null_checks,
            (term < 1, "term_below_one"),
            (term > max_term, "term_beyond_calendar"),
        ]
    )


def find_unschedulable(
    loans: DataFrame, statuses: Sequence[str] = (DISBURSED,)
) -> DataFrame:
    """Return loans in `statuses` that cannot be scheduled, with a `reason` column."""
    matching_loans = loans.filter(col("loan_status").isin(*statuses))
    return matching_loans.withColumn("reason", _unschedulable_reason()).dropna(
        subset=["reason"]
    )


def with_instalment_plan(
    loans: DataFrame, statuses: Sequence[str] = (DISBURSED,)
) -> DataFrame:
    """Return schedulable loans in `statuses`, with their `total_due` and `regular_payment`."""
    return (
        loans.filter(col("loan_status").isin(*statuses))
        .filter(_unschedulable_reason().isNull())
        .withColumn(
            "total_due", rounded_quotient(scaled_total_due(), PERCENT_MONTHS_PER_YEAR)
        )
        .withColumn(
            "regular_payment", rounded_quotient("total_due", "loan_term_months")
        )
    )


def owed_after(num_instalments: Column) -> Column:
    """Return the scheduled outstanding balance after `num_instalments` instalments."""
    remaining = col("total_due") - col("regular_payment") * num_instalments
    return to_cents(
        when(num_instalments < col("loan_term_months"), remaining).otherwise(0)
    )


def loan_repayment_schedule(loans: DataFrame) -> DataFrame:
    """Generate equal monthly instalments per disbursed loan. The last absorbs rounding error."""
    instalment = col("instalment")
    return (
        with_instalment_plan(loans)
        .withColumn("instalment", explode(sequence(lit(1), "loan_term_months")))
        .select(
            "loan_id",
            "instalment",
            add_months("approval_date", instalment).alias("due_date"),
            to_cents(owed_after(instalment - 1) - owed_after(instalment)).alias(
                "payment"
            ),
            owed_after(instalment).alias("remaining"),
        )
    )


def with_amount_owed(loans: DataFrame, as_of: date) -> DataFrame:
    """Return disbursed loans approved by `as_of`, with the scheduled balance `owed` that day."""
    as_of_date = lit(as_of)
    months_elapsed = calendar_months_between(col("approval_date"), as_of_date)
    instalments_due = months_elapsed - (
        add_months("approval_date", months_elapsed) > as_of_date
    ).cast("int")
    approved = with_instalment_plan(loans).filter(col("approval_date") <= as_of_date)
    return approved.withColumn("owed", owed_after(instalments_due))
