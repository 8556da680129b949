"""Convert the findings of the four fraud rules into open flags for investigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, max_by, when

from payment_insights.functions.times import to_micros
from payment_insights.operators.scan import Next, RowNumber, scan
from payment_insights.operators.slices import apply_per_key
from payment_insights.plans.fraud.travel import with_previous_payment
from payment_insights.plans.fraud.velocity import PAYMENT_COLUMNS, score_payments
from payment_insights.plans.payments.senders import PAYMENT_ORDER, filter_dated
from payment_insights.rules import TravelRules, VelocityRules
from payment_insights.sources.schemas import FLAGS, OPEN
from payment_insights.sources.scratch import stage
from payment_insights.sources.tables import conform_table

# Fixed risk scores for the rules that do not compute their own points.
_IMPOSSIBLE_TRAVEL_SCORE = 60
_SUSPICIOUS_TRAVEL_SCORE = 30
_DEVICE_CHANGE_SCORE = 15

_FINDING_KEY = ["transaction_id", "flag_type"]


def evaluate_fraud_rules(
    payments: DataFrame,
    velocity_rules: VelocityRules = VelocityRules(),
    travel_rules: TravelRules = TravelRules(),
) -> DataFrame:
    """Return one row per dated payment and triggered rule, with a `risk_score` from 0 to 100.

    `flagged_date` is set to the payment timestamp so that reruns produce identical flags.
    """
    context_cols = ("country_code", "device_type")
    # With a negative mean the highest multiple is the lowest threshold, so points alone are unreliable.
    min_multiple = min(multiple for multiple, _ in velocity_rules.times_mean_above)
    scaled_amount = col("amount") * col("baseline_amounts")
    is_amount_outlier = scaled_amount > col("baseline_total") * min_multiple

    def with_signals(df: DataFrame) -> DataFrame:
        scored = score_payments(
            df, "user_id", *context_cols, rules=velocity_rules
        ).select(
            *PAYMENT_ORDER,
            "user_id",
            *context_cols,
            when(is_amount_outlier, col("size_points")).alias("size_points"),
            (col("count_points") + col("volume_points")).alias("pace_points"),
        )
        return with_previous_payment(scored, *context_cols)

    is_suspicious_gap = col("gap_micros") < to_micros(travel_rules.suspicious_under)
    is_impossible_gap = col("gap_micros") < to_micros(travel_rules.impossible_under)
    travel_score = when(is_impossible_gap, _IMPOSSIBLE_TRAVEL_SCORE).otherwise(
        _SUSPICIOUS_TRAVEL_SCORE
    )
    country_changed, device_changed = (
        col(name) != col(f"previous.{name}") for name in context_cols
    )
    scores = {
        "Velocity": col("pace_points"),
        "Amount_Anomaly": col("size_points"),
        "Geographic": when(country_changed & is_suspicious_gap, travel_score),
        "Device_Change": when(device_changed & is_suspicious_gap, _DEVICE_CHANGE_SCORE),
    }
    projected = filter_dated(payments).select(
        *PAYMENT_COLUMNS, "user_id", *context_cols
    )
    return (
        apply_per_key(projected, ["user_id"], with_signals)
        .withColumns(scores)
        .unpivot(list(PAYMENT_ORDER), list(scores), "flag_type", "score")
        .filter(col("score") > 0)
        .select(
            *_FINDING_KEY,
            least("score", lit(100)).alias("risk_score"),
            col("transaction_date").alias("flagged_date"),
        )
    )


def create_new_flags(findings: DataFrame, flags: DataFrame) -> DataFrame:
    """Create open flags with unused IDs for findings that have no existing flag in any status."""
    unflagged = stage(
        findings.join(flags.select(_FINDING_KEY).distinct(), _FINDING_KEY, "left_anti")
    )
    numbered = scan(unflagged, [], _FINDING_KEY, {"number": RowNumber()}).withColumns(
        {
            "flag_id": col("number") + _find_id_offset(flags),
            "investigation_status": lit(OPEN),
        }
    )
    return conform_table(numbered, FLAGS)


def _find_id_offset(flags: DataFrame) -> int:
    """Return the offset for new IDs: the max ID or, near overflow, the start of the largest gap."""
    max_id = flags.agg(F.max("flag_id")).first()[0] or 0
    if max_id < 2**62:
        return max_id
    adjacent_ids = scan(
        flags.select("flag_id"), [], ["flag_id"], {"next": Next("flag_id")}
    )
    gap = coalesce("next.flag_id", lit(2**63 - 1)).cast("decimal(20,0)") - col(
        "flag_id"
    )
    min_id, gap_start_id = adjacent_ids.agg(
        F.min("flag_id"), max_by("flag_id", gap)
    ).first()
    return 0 if min_id >= 2**62 else gap_start_id
