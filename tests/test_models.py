"""Tests for model performance on held-out data, label leakage and model persistence."""

import copy
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from payment_insights.models import jobs
from payment_insights.models.anomalies import payment_anomalies
from payment_insights.models.predictors import Predictor
from payment_insights.operators import slices
from payment_insights.sources.locations import Location
from payment_insights.sources.schemas import (
    DEFAULTS,
    FLAGS,
    LOANS,
    REPAYMENTS,
    TRANSACTIONS,
)
from tests.support.comparing import assert_same_rows, collect_values, fetch_sql_records


def area_under_curve(labels, scores):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    assert min(positives, negatives) >= 30
    rank_sum = scores[labels.notna()].rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def clipped_log1p(values):
    return np.log1p(values.astype(float).clip(lower=0))


def test_loan_default_model_performance_and_persistence(spark, sample_dir, output_dir):
    result = jobs.loan_default_model(spark, sample_dir, output_dir)
    labeled = result.toPandas().dropna(subset="defaulted")
    assert area_under_curve(labeled.defaulted, labeled.default_probability) >= 0.75
    assert labeled.default_probability.mean() == pytest.approx(
        labeled.defaulted.mean(), abs=0.05
    )

    rescored = jobs.loan_default_model(spark, sample_dir, output_dir, reuse_model=True)
    assert_same_rows(rescored.collect(), result.collect())
    saved_model = Predictor.load(Location(spark, f"{output_dir}/models/loan_default"))
    with pytest.raises(ValueError, match="other features"):
        saved_model.predict(result, {}, "probability")


def test_single_class_training_set_yields_constant_prediction(business, output_dir):
    business.loan(1, "100.00", "5.00", 3, "Defaulted", application_date="2023-12-31")
    business.loan(None, None, None, 0, None, application_date="2024-01-01")
    for reuse in (False, True):
        result = business.run(
            jobs.loan_default_model, output_dir=output_dir, reuse_model=reuse
        )
        assert result.collect() == [(2, None, 1.0)]


def test_fraud_model_performance_and_persistence(spark, sample_dir, output_dir):
    result = jobs.fraud_confirmation_model(spark, sample_dir, output_dir)
    scores = result.toPandas()
    assert area_under_curve(scores.is_fraud, scores.fraud_probability) >= 0.85

    rescored = jobs.fraud_confirmation_model(
        spark, sample_dir, output_dir, reuse_model=True
    )
    assert_same_rows(rescored.collect(), result.collect())


def test_churn_model_labels_and_performance(spark, sample_dir):
    payers_by_month = {month: set() for month in range(1, 13)}
    for payment in fetch_sql_records("dated_payments", sample_dir):
        payers_by_month[payment["transaction_date"].month].add(payment["user_id"])
    users = jobs.churn_model(spark, sample_dir).toPandas()
    assert sorted(users.user_id) == sorted(payers_by_month[5])
    assert (
        set(users.user_id[users.churned == 1])
        == payers_by_month[5] - payers_by_month[6]
    )
    assert area_under_curve(users.churned, users.churn_probability) >= 0.72


def test_fee_forecast_outperforms_mean_baseline(spark, sample_dir):
    users = jobs.fee_revenue_forecast(spark, sample_dir).toPandas()
    actual = clipped_log1p(users.actual_fees)
    predicted = clipped_log1p(users.predicted_fees)
    assert ((predicted - actual) ** 2).mean() <= 0.5 * actual.var(ddof=0)


def test_fee_forecast_respects_quarter_boundaries_without_training_history(business):
    for user_id in (1, 2, 3):
        business.user(user_id)
    business.pay(1, "2024-03-31 23:59:59.999999")
    business.pay(2, "2024-03-01", None)
    for time in ("2024-04-01", "2024-06-30 23:59:59", "2024-07-01"):
        business.pay(1, time, "0.50")
        business.pay(3, time)
    forecast = business.run(jobs.fee_revenue_forecast).orderBy("user_id")
    assert collect_values(forecast, *forecast.columns) == [
        (1, "0.02", 0.0),
        (2, "0.00", 0.0),
    ]


def test_within_cluster_variance_is_low(spark, sample_dir):
    users = jobs.customer_clusters(spark, sample_dir).toPandas()
    features = clipped_log1p(users[["payments", "volume", "idle_days"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.cluster_id).transform("mean")
    assert set(users.cluster_id) == {0, 1, 2, 3, 4}
    assert ((features - centroids) ** 2).values.sum() <= 0.35 * (
        features**2
    ).values.sum()
    assert centroids.groupby(users.cluster_id).payments.first().is_monotonic_increasing


def test_fewer_distinct_customers_than_clusters(business):
    for user_id, amount in enumerate(("-5.00", None, "900.00"), start=1):
        business.user(user_id)
        business.pay(user_id, "2024-07-04", amount)
    users = business.run(jobs.customer_clusters).orderBy("user_id")
    assert collect_values(users, "volume", "idle_days", "cluster_id") == [
        ("-5.00", 0, 0),
        ("0.00", 0, 0),
        ("900.00", 0, 1),
    ]


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    payments = jobs.payment_anomaly_model(spark, sample_dir).toPandas()
    fraud_ids = {
        row["transaction_id"]
        for row in fetch_sql_records("confirmed_fraud", sample_dir)
    }
    assert len(payments) == len(fetch_sql_records("completed_payments", sample_dir))
    assert (
        area_under_curve(
            payments.transaction_id.isin(fraud_ids), payments.anomaly_score
        )
        >= 0.8
    )


def test_anomaly_scores_use_per_sender_baseline(business):
    for user_id, typical_amount in ((1, "20.00"), (2, "5000.00")):
        business.user(user_id)
        for day in range(10, 30):
            business.pay(user_id, f"2024-01-{day}", typical_amount, country_code="XA")
    high_amount_id = business.pay(1, "2024-01-30", "5000.00", country_code="XA")
    normal_id = business.pay(2, "2024-01-30", "5000.00", country_code="XA")
    new_country_id = business.pay(2, "2024-01-31", "5000.00", country_code="XB")
    scores = business.run(jobs.payment_anomaly_model).where("anomaly_score > 0.01")
    reasons = dict(collect_values(scores, "transaction_id", "main_reason"))
    assert normal_id not in reasons
    assert reasons == {high_amount_id: "amount", new_country_id: "country"}


def test_anomaly_scores_do_not_depend_on_slicing(spark, slicing_spark, awkward_dir):
    unsliced = jobs.payment_anomaly_model(spark, awkward_dir).collect()
    assert all(0 <= row.anomaly_score < float("inf") for row in unsliced)
    assert_same_rows(
        jobs.payment_anomaly_model(slicing_spark, awkward_dir).collect(), unsliced
    )


def test_anomaly_scoring_bounds_partition_size_without_changing_scores(
    spark, monkeypatch
):
    payments = spark.range(20_000).selectExpr(
        "id AS transaction_id",
        "make_timestamp_ntz(2024, 1, 1 + id % 28, id % 24, 0, 0) AS transaction_date",
        "id div 5 AS user_id",
        "cast(id % 97 AS decimal(15,2)) AS amount",
        "if(id % 7 = 0, 'XA', 'XB') AS country_code",
        "'Web' AS device_type",
        "id % 3 AS receiver_wallet_id",
    )
    expected = sorted(payment_anomalies(payments).collect())
    monkeypatch.setattr(slices, "_CHAIN_TASK_ROWS", 1_000)
    scores = payment_anomalies(payments)
    assert sorted(scores.collect()) == expected
    partitions = scores.groupBy(spark_partition_id()).agg(
        count("*"), F.max("anomaly_score")
    )
    assert max(row_count for _, row_count, _ in partitions.collect()) < 1_500


def rewrite_loan_outcomes(rows):
    for loan in rows[LOANS.name]:
        if (loan["application_date"] or "") >= "2024-01-01":
            loan.update(loan_status="Defaulted", approval_date=None)


def payments_since(rows, month):
    cut_off = datetime(2024, month, 1)
    dated_payments = (row for row in rows[TRANSACTIONS.name] if row["transaction_date"])
    return [row for row in dated_payments if row["transaction_date"] >= cut_off]


def reverse_payments_since(month):
    def rewrite(rows):
        holdout_payments = payments_since(rows, month)
        for payment in holdout_payments:
            payment["transaction_status"] = "Reversed"
        ids = {payment["transaction_id"] for payment in holdout_payments}
        rows[FLAGS.name] = [
            flag for flag in rows[FLAGS.name] if flag["transaction_id"] not in ids
        ]

    return rewrite


def rewrite_loans_since_april(rows):
    for spec, date_col in ((REPAYMENTS, "paid_at"), (DEFAULTS, "default_date")):
        rows[spec.name] = [
            r for r in rows[spec.name] if r[date_col] and r[date_col] < "2024-04-01"
        ]
    for loan in rows[LOANS.name]:
        if loan["loan_status"] in ("Repaid", "Defaulted"):
            loan["loan_status"] = "Disbursed"


def test_early_warning_model_predicts_defaults(spark, sample_dir):
    result = jobs.loan_early_warning_model(spark, sample_dir).toPandas()
    assert area_under_curve(result.defaults_soon, result.default_probability) >= 0.85


@pytest.mark.parametrize(
    "job, examples", [(jobs.churn_model, 23), (jobs.fee_revenue_forecast, 21)]
)
def test_training_set_includes_earliest_outcome(business, monkeypatch, job, examples):
    business.user(1)
    for month in range(24):
        business.pay(1, f"{2022 + month // 12}-{month % 12 + 1:02}-15", f"{month}.00")
    training_rows, original_fit = [], Predictor.fit

    def fit_spy(estimator, rows, *args):
        training_rows.extend(
            collect_values(rows.orderBy("cut_off"), "cut_off", "later_volume")
        )
        return original_fit(estimator, rows, *args)

    monkeypatch.setattr(Predictor, "fit", fit_spy)
    business.run(job, cut_off=date(2024, 1, 1))
    assert len(training_rows) == examples
    assert training_rows[0] == (-23, "1.00" if job is jobs.churn_model else "6.00")


@pytest.mark.parametrize(
    "job, rewrite_outcomes",
    [
        (jobs.loan_default_model, rewrite_loan_outcomes),
        (jobs.loan_early_warning_model, rewrite_loans_since_april),
        (jobs.fraud_confirmation_model, reverse_payments_since(4)),
        (jobs.churn_model, reverse_payments_since(6)),
        (jobs.fee_revenue_forecast, reverse_payments_since(4)),
    ],
)
def test_predictions_have_no_label_leakage(awkward, business, job, rewrite_outcomes):
    original = sorted(job(awkward.spark, str(awkward.folder)).collect())
    business.rows = copy.deepcopy(awkward.rows)
    rewrite_outcomes(business.rows)
    rewritten = sorted(business.run(job).collect())

    assert all(0 <= prediction < float("inf") for _, _, prediction in original)
    assert [row[1] for row in original] != [row[1] for row in rewritten]
    assert_same_rows([row[::2] for row in rewritten], [row[::2] for row in original])
