"""Score streaming loan applications using only history from before the application date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from payment_insights.plans.credit.affordability import filter_scorable, unscorable
from payment_insights.plans.credit.scoring import (
    count_daily_attempts,
    loan_scores,
    with_activity_counts,
)
from payment_insights.rules import Scorecard
from payment_insights.sources.schemas import LOANS
from payment_insights.streaming.runner import StreamJob

_DECISION_SCHEMA = (
    "loan_id bigint, user_id bigint, default_risk_score int, recommendation string"
)


def loan_decisions(job: StreamJob, scorecard: Scorecard = Scorecard()) -> DataFrame:
    """Append a decision to `decisions` for each application, or route it to `quarantine`.

    Payment history is aggregated to daily counts once per run and sharded by user. Each batch reads
    only its applicants' shards. Redelivered applications are deduplicated.
    """
    application_stream = job.read(LOANS).dropDuplicates(["loan_id"])
    tables = job.tables()
    daily_counts = count_daily_attempts(tables.transactions, tables.wallets)
    attempts = job.sharded("state/attempts", daily_counts.schema, "user_id")
    attempts.write(daily_counts)
    decisions = job.journal("decisions", _DECISION_SCHEMA)
    quarantined = job.journal("quarantine", unscorable(application_stream).schema)

    def process_batch(applications: DataFrame, batch_id: int) -> None:
        users = job.tables().users
        unmatched = filter_scorable(applications).join(users, "user_id", "left_anti")
        invalid_applications = unmatched.withColumn("reason", lit("unknown_user"))
        quarantined.append(
            unscorable(applications).unionByName(invalid_applications), batch_id
        )

        valid_applications = filter_scorable(applications).join(
            users, "user_id", "left_semi"
        )
        applicants = applications.select("user_id").distinct()
        history = attempts.shards_of(applicants).join(
            applicants, "user_id", "left_semi"
        )
        features = with_activity_counts(
            valid_applications, history, scorecard.activity_days
        )
        scored = loan_scores(features, scorecard, bounded=True)
        decisions.append(
            scored.select("loan_id", "user_id", "default_risk_score", "recommendation"),
            batch_id,
        )

    job.run(application_stream, process_batch)
    return decisions.read()
