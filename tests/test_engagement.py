"""Hand-calculated test cases for active user metrics and incremental daily activity refreshes."""

import pytest

from payment_insights.plans.engagement import jobs
from tests.support.comparing import collect_values


def test_counts_distinct_users_and_rounds_averages_half_up(business):
    business.user(1)
    business.user(2)
    business.wallet(12, user_id=2)
    for wallet_id, amount in ((1, "1.00"), (2, "1.00"), (12, "0.01")):
        business.pay(wallet_id, amount=amount)
    metric_columns = ("dau", "avg_transactions_per_user", "avg_volume_per_user")
    assert collect_values(business.run(jobs.engagement_metrics), *metric_columns) == [
        (2, "1.50", "1.01")
    ]


@pytest.mark.parametrize("job", [jobs.refresh_daily_activity])
def test_sentinel_dates_are_treated_as_regular_dates(business, job):
    business.user(1)
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    for transaction_id, day in enumerate(days):
        business.message(transaction_id, "2024-07-01", day)
    assert sorted(collect_values(business.run(job), "activity_date")) == days


def test_refresh_overwrites_only_partitions_affected_by_feed(business, output_dir):
    def refresh():
        activity_df = business.run(jobs.refresh_daily_activity, output_dir=output_dir)
        return sorted(
            collect_values(activity_df, "activity_date", "total_volume")
        ), set(activity_df.inputFiles())

    business.user(1)
    _, reversed_id, moved_id = (business.pay(1, f"2024-01-0{day}") for day in (1, 2, 3))
    daily_volumes, original_files = refresh()
    assert len(daily_volumes) == 3

    business.message(
        reversed_id, "2024-07-01", "2024-01-02", transaction_status="Reversed"
    )
    business.message(moved_id, "2024-07-01", "2024-01-04", amount="5.00")
    daily_volumes, files = refresh()
    assert daily_volumes == [("2024-01-01", "100.00"), ("2024-01-04", "5.00")]
    assert ["2024-01-01" in path for path in files & original_files] == [True]
    assert refresh()[0] == daily_volumes

    business.message(moved_id, "2024-07-02", "2024-01-01", amount="7.00")
    assert refresh()[0] == [("2024-01-01", "107.00")]
