"""Random forest model for the probability that investigators confirm a transaction as fraud."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, datediff, hour

from payment_insights.functions.times import MICROS_PER_SECOND, day_of
from payment_insights.models.predictors import Features, Predictor, log1p_clipped
from payment_insights.models.sender_history import (
    BEHAVIOUR_COLUMNS,
    amount_deviation,
    behaviour_surprisal,
    with_sender_history,
)
from payment_insights.operators.joins import union_all
from payment_insights.plans.fraud.verdicts import has_investigation_status
from payment_insights.plans.payments.senders import (
    PAYMENT_ORDER,
    filter_dated,
    with_sender,
)
from payment_insights.sources.schemas import (
    CLEARED,
    CONFIRMED_FRAUD,
    DEVICE_TYPES,
    TRANSACTION_TYPES,
)


def enrich_transactions(
    transactions: DataFrame, wallets: DataFrame, users: DataFrame, flags: DataFrame
) -> DataFrame:
    """Return dated transactions with sender history and, where known, the `is_fraud` label.

    Status is excluded to avoid target leakage: fraud is often reversed only after it is detected.
    """
    transaction_cols = [
        *PAYMENT_ORDER,
        *BEHAVIOUR_COLUMNS.values(),
        "transaction_type",
        "amount",
    ]
    joined = with_sender(
        filter_dated(transactions), wallets, users, "left", "transaction_id"
    ).select(*transaction_cols, "user_id", "registration_date")
    has_sender = col("user_id").isNotNull()
    labels = (
        flags.filter(
            has_investigation_status(CONFIRMED_FRAUD)
            | has_investigation_status(CLEARED)
        )
        .groupBy("transaction_id")
        .agg(
            bool_or(has_investigation_status(CONFIRMED_FRAUD))
            .cast("int")
            .alias("is_fraud")
        )
    )
    enriched = union_all(
        [with_sender_history(joined.filter(has_sender)), joined.filter(~has_sender)]
    )
    return enriched.join(labels, "transaction_id", "left")


def _features() -> Features:
    return {
        "amount": log1p_clipped("amount"),
        "amount_deviation": amount_deviation(),
        "hour_of_day": hour("transaction_date"),
        "account_age": datediff(day_of("transaction_date"), "registration_date"),
        "earlier_count": col("earlier_count"),
        "count_1h": col("count_1h"),
        "count_24h": col("count_24h"),
        "count_usual": col("count_usual"),
        "gap": log1p_clipped(col("gap_micros") / MICROS_PER_SECOND),
        "country_changed": col("country_code") != col("previous.country_code"),
        "device_changed": col("device_type") != col("previous.device_type"),
        **{f"{name}_uses": col(f"{name}_uses") for name in BEHAVIOUR_COLUMNS},
        **{f"{name}_surprise": behaviour_surprisal(name) for name in BEHAVIOUR_COLUMNS},
        **{
            f"type_{kind}": col("transaction_type") == kind
            for kind in TRANSACTION_TYPES
        },
        **{f"device_{device}": col("device_type") == device for device in DEVICE_TYPES},
    }


def fit_fraud_model(enriched: DataFrame) -> Predictor:
    estimator = RandomForestClassifier(
        numTrees=60, maxDepth=7, minInstancesPerNode=3, seed=0
    )
    return Predictor.fit(
        estimator, enriched, ["transaction_id"], _features(), col("is_fraud")
    )


def predict_fraud(enriched: DataFrame, predictor: Predictor) -> DataFrame:
    """Return each transaction's `fraud_probability` and, where known, its `is_fraud` label.

    Only flagged transactions are labelled, so the probability is conditional on an investigation.
    It ranks unflagged transactions well but overestimates their risk.
    """
    scored = predictor.predict(enriched, _features(), "fraud_probability")
    return scored.select("transaction_id", "is_fraud", "fraud_probability")
