"""Configurable business rules: thresholds, prices and labels.

Score bands are `(threshold, points)` pairs and label thresholds are `(min_score, label)` pairs.
Both are evaluated in order, and the first match wins.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

ScoreBands = tuple[tuple[int | Decimal, int], ...]
LabelThresholds = tuple[tuple[int, str], ...]

# End of the reporting period, used as the default as-of date.
REPORTING_DATE = date(2024, 6, 30)


@dataclass(frozen=True)
class VelocityRules:
    """Scoring rules for payment frequency, amount relative to the wallet mean, and total volume."""

    window: timedelta = timedelta(hours=1)
    count_above: ScoreBands = ((10, 30), (5, 20), (3, 10))
    times_mean_above: ScoreBands = ((5, 30), (3, 20), (2, 10))
    volume_above: ScoreBands = ((10000, 25), (5000, 15))
    categories: LabelThresholds = (
        (50, "High Risk - Block"),
        (30, "Medium Risk - Review"),
        (15, "Low Risk - Monitor"),
    )
    default_category: str = "Normal"


@dataclass(frozen=True)
class TravelRules:
    """Alert thresholds for the time between payments made in different countries."""

    impossible_under: timedelta = timedelta(hours=4)
    suspicious_under: timedelta = timedelta(hours=12)


@dataclass(frozen=True)
class Scorecard:
    """Risk scoring rules for credit score, payment-to-income ratio, employment and activity."""

    credit_score_below: ScoreBands = ((550, 40), (600, 30), (650, 20), (700, 10))
    payment_to_income_above: ScoreBands = (
        (Decimal("0.50"), 30),
        (Decimal("0.40"), 20),
        (Decimal("0.30"), 10),
    )
    employment: tuple[tuple[str, int], ...] = (
        ("Unemployed", 20),
        ("Self-Employed", 10),
    )
    activity_below: ScoreBands = ((5, 10),)
    activity_days: int = 90
    recommendations: LabelThresholds = (
        (60, "High Risk - Reject"),
        (40, "Medium Risk - Manual Review"),
        (20, "Low Risk - Approve with Conditions"),
    )
    default_recommendation: str = "Low Risk - Auto Approve"


# Simplified scorecard with one threshold per factor and three outcomes.
SHORT_SCORECARD = Scorecard(
    credit_score_below=((600, 30),),
    payment_to_income_above=((Decimal("0.40"), 20),),
    employment=(("Unemployed", 20),),
    recommendations=((60, "High Risk - Reject"), (40, "Medium Risk - Manual Review")),
    default_recommendation="Low Risk - Approve",
)


@dataclass(frozen=True)
class Pricing:
    """Fee rates, subscription prices and the loan statuses that earn interest."""

    fee_rate: Decimal = Decimal("0.015")
    fx_markup: Decimal = Decimal("0.03")
    monthly_price: tuple[tuple[str, int | Decimal], ...] = (
        ("Premium", 10),
        ("Business", 25),
    )
    earning_loan_statuses: tuple[str, ...] = ("Disbursed", "Repaid")
