"""Detect accounts linked by shared contact details, e.g. duplicates opened after a rejection."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    regexp_replace,
    translate,
    trim,
    zeroifnull,
)

from payment_insights.operators.components import connected_components
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.schemas import DEFAULTED, DISBURSED, REJECTED
from payment_insights.sources.scratch import stage

_LOAN_COUNT_STATUSES = {"open_loans": DISBURSED, "defaulted_loans": DEFAULTED}


def normalize_contacts(users: DataFrame) -> DataFrame:
    """Return one row per user and contact `kind`, with `contact` normalized for matching.

    Emails are trimmed and lowercased (ASCII only). Phone numbers are stripped of non-digits and
    one leading 00. Values that are null or empty after normalization are dropped.
    """
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = regexp_replace(regexp_replace("phone_number", "[^0-9]", ""), "^00", "")
    return (
        users.select("user_id", email.alias("email"), phone.alias("phone"))
        .unpivot("user_id", ["email", "phone"], "kind", "contact")
        .filter(col("contact") != "")
    )


def linked_accounts(users: DataFrame, loans: DataFrame) -> DataFrame:
    """Return users linked directly or transitively by shared contacts, with group statistics.

    Each user is linked to the lowest `user_id` sharing a contact rather than pairwise, so the edge
    count stays linear even when millions of users share the same contact.
    """
    contacts = normalize_contacts(users)
    contact_keys = ["kind", "contact"]
    shared_contacts = (
        contacts.groupBy(contact_keys)
        .agg(F.min("user_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = null_safe_join(contacts, shared_contacts, contact_keys)
    components = connected_components(edges, "user_id", "first_holder")

    status = col("loan_status")
    loan_counts = loans.groupBy("user_id").agg(
        *(
            count_if(status == value).alias(name)
            for name, value in _LOAN_COUNT_STATUSES.items()
        )
    )
    members = stage(
        components.toDF("user_id", "group_id")
        .join(users.select("user_id", "kyc_status"), "user_id")
        .join(loan_counts, "user_id", "left")
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("accounts"),
        count_if(col("kyc_status") == REJECTED).alias("rejected_accounts"),
        *(zeroifnull(F.sum(name)).alias(name) for name in _LOAN_COUNT_STATUSES),
    )
    return null_safe_join(
        members.select("user_id", "kyc_status", "group_id"), group_stats, ["group_id"]
    )
