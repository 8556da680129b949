"""Registry of jobs by name. A job takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from payment_insights.models import jobs as models
from payment_insights.plans import reports
from payment_insights.plans.corridors import jobs as corridors
from payment_insights.plans.credit import jobs as credit
from payment_insights.plans.customers import jobs as customers
from payment_insights.plans.engagement import jobs as engagement
from payment_insights.plans.fraud import jobs as fraud
from payment_insights.plans.loading import jobs as loading
from payment_insights.plans.payments import jobs as payments
from payment_insights.plans.revenue import jobs as revenue
from payment_insights.streaming import jobs as streaming

_MODULES = (
    reports,
    loading,
    payments,
    fraud,
    credit,
    revenue,
    customers,
    engagement,
    corridors,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
