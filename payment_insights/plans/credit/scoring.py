"""Loan scorecard based on credit score, affordability, employment and account activity.

A missing credit score, income or employment status scores zero points, which understates risk;
`loan_score_factors` flags these applications as incomplete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, unix_date, when

from payment_insights.functions.bands import (
    first_match,
    label_for,
    points_above_multiple,
    points_below,
    lookup_value,
)
from payment_insights.functions.money import PERCENT_MONTHS_PER_YEAR, rounded_quotient
from payment_insights.functions.times import day_of
from payment_insights.operators.range_sums import RangeSum, look_up_daily_sums
from payment_insights.operators.ranking import sort_result
from payment_insights.plans.credit.affordability import (
    income_over_term,
    scaled_total_due,
    filter_scorable,
)
from payment_insights.plans.payments.senders import (
    filter_dated,
    filter_owned_wallets,
    with_sender,
)
from payment_insights.rules import SHORT_SCORECARD, Scorecard

FACTORS = ("credit", "payment", "employment", "activity")

_SCORING_INPUT_COLUMNS = (
    "credit_score",
    "loan_amount",
    "interest_rate",
    "loan_term_months",
    "monthly_income",
    "employment_status",
    "application_date",
)

# Far-future day number for null application dates, so no transaction falls in the lookback window.
_SENTINEL_DAY = 2**40


def count_daily_attempts(transactions: DataFrame, wallets: DataFrame) -> DataFrame:
    """Count transactions of any status per wallet and epoch `day`, with the owner's `user_id`."""
    day = unix_date(day_of("transaction_date")).alias("day")
    wallet_counts = filter_dated(transactions).groupBy("sender_wallet_id", day).count()
    return with_sender(wallet_counts, filter_owned_wallets(wallets)).select(
        "user_id", "day", col("count").alias("attempts")
    )


def with_activity_counts(
    loans: DataFrame, attempts: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the `applicant_activity` counts using precomputed `count_daily_attempts` output."""
    day = coalesce(unix_date("application_date"), lit(_SENTINEL_DAY))
    counts = {
        "transaction_count_last_90_days": RangeSum(
            col("attempts"), -lookback_days, None
        ),
        "transactions_before_application": RangeSum(
            col("attempts"), -lookback_days, -1
        ),
    }
    applications = loans.withColumn("day", day)
    return look_up_daily_sums(applications, attempts, ["user_id"], "day", counts).drop(
        "day"
    )


def applicant_activity(
    loans: DataFrame,
    wallets: DataFrame,
    transactions: DataFrame,
    lookback_days: int = Scorecard.activity_days,
) -> DataFrame:
    """Add counts of transactions the applicant sent, starting `lookback_days` before applying.

    `transaction_count_last_90_days` has no upper bound. `transactions_before_application` ends
    the day before the application, so it is point-in-time correct.
    """
    return with_activity_counts(
        loans, count_daily_attempts(transactions, wallets), lookback_days
    )


def loan_scores(
    applications: DataFrame, card: Scorecard = Scorecard(), bounded: bool = False
) -> DataFrame:
    """Add each factor's points, their sum `default_risk_score`, and the `recommendation`.

    `applications` is the output of `applicant_activity`. If `bounded` is true, only activity
    before the application date is scored.
    """
    activity_column = (
        "transactions_before_application"
        if bounded
        else "transaction_count_last_90_days"
    )
    # Express payment-to-income as a fraction with a positive denominator, even for negative income.
    total_due = when(income_over_term() < 0, -scaled_total_due()).otherwise(
        scaled_total_due()
    )
    income = F.abs(income_over_term()) * PERCENT_MONTHS_PER_YEAR
    points = {
        "credit_points": points_below(col("credit_score"), card.credit_score_below),
        "payment_points": points_above_multiple(
            total_due, income, card.payment_to_income_above
        ),
        "employment_points": lookup_value(col("employment_status"), card.employment),
        "activity_points": points_below(col(activity_column), card.activity_below),
    }
    score = col("default_risk_score")
    recommendation = label_for(score, card.recommendations, card.default_recommendation)
    return (
        applications.withColumns(points)
        .withColumn("default_risk_score", sum(col(name) for name in points))
        .withColumn("recommendation", recommendation)
    )


def score_applications(
    loans: DataFrame,
    users: DataFrame,
    wallets: DataFrame,
    transactions: DataFrame,
    card: Scorecard = Scorecard(),
    bounded: bool = False,
) -> DataFrame:
    """Return scorable applications from existing users, with `username`, activity and scores."""
    applications = filter_scorable(loans).join(
        users.select("user_id", "username"), "user_id"
    )
    with_activity = applicant_activity(
        applications, wallets, transactions, card.activity_days
    )
    return loan_scores(with_activity, card, bounded)


def loan_default_risk(
    loans: DataFrame,
    users: DataFrame,
    wallets: DataFrame,
    transactions: DataFrame,
    card: Scorecard = Scorecard(),
    bounded: bool = False,
) -> DataFrame:
    """Build the decision report, highest risk first. Debt-to-income is reported but not scored."""
    dti_pct = rounded_quotient(col("loan_amount") * 100, income_over_term())
    payment_to_income_pct = rounded_quotient(
        scaled_total_due() * 100, income_over_term() * PERCENT_MONTHS_PER_YEAR
    )
    return (
        score_applications(loans, users, wallets, transactions, card, bounded)
        .select(
            "loan_id",
            "username",
            "loan_amount",
            "credit_score",
            dti_pct.alias("dti_ratio_pct"),
            payment_to_income_pct.alias("payment_to_income_pct"),
            "employment_status",
            "transaction_count_last_90_days",
            "default_risk_score",
            "recommendation",
            "loan_status",
        )
        .transform(sort_result, desc("default_risk_score"), "loan_id")
    )


def loan_risk_short_card(
    loans: DataFrame, users: DataFrame, wallets: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return loan decisions from the short scorecard, highest risk first."""
    return loan_default_risk(
        loans, users, wallets, transactions, SHORT_SCORECARD
    ).select(
        "loan_id",
        "username",
        "loan_amount",
        "credit_score",
        "default_risk_score",
        "recommendation",
    )


def loan_score_factors(scored_loans: DataFrame) -> DataFrame:
    """Break down each score by factor, identify the top contributor and flag missing inputs."""
    points = {factor: col(f"{factor}_points") for factor in FACTORS}
    max_points = greatest(*points.values())
    main_reason = first_match(
        (value == max_points, factor) for factor, value in points.items()
    )
    return scored_loans.select(
        "loan_id",
        *points.values(),
        "default_risk_score",
        when(max_points > 0, main_reason).alias("main_reason"),
        greatest(*(col(name).isNull() for name in _SCORING_INPUT_COLUMNS)).alias(
            "incomplete"
        ),
    )
