"""Generate synthetic tables that cover edge cases in a few hundred rows.

Values are sampled from small pools, so ties, nulls, boundary values and orphaned foreign keys are
common. The data is skewed: one wallet sends a third of the payments, many with the same timestamp.
Unparseable strings are intentionally malformed.
"""

import random
from datetime import datetime, timedelta

from payment_insights.sources.schemas import (
    BOOLEAN,
    DATE,
    DEFAULTS,
    FEED,
    FLAGS,
    ID,
    INTEGER,
    LOANS,
    PERCENTAGE,
    REPAYMENTS,
    ROUTES,
    STORED_TABLES,
    TEXT,
    TIME,
    TRANSACTIONS,
    USERS,
    WALLETS,
)

USER_IDS = [-5, 0, *range(1, 13), 2**40]
WALLET_IDS = [-(2**35), 0, *range(1, 19), 2**62]
UNKNOWN_ID = 999

AMOUNTS = [
    *["100.00"] * 4,
    *(
        "0.00",
        "0.01",
        "0.30",
        "1.01",
        "-250.00",
        "2500.00",
        "5000.00",
        "5000.01",
        "10000.00",
    ),
    *("9999999999999.99", "-9999999999999.99", None),
]
DATES = [
    *(
        "2023-04-30",
        "2023-06-30",
        "2023-12-11",
        "2024-01-31",
        "2024-02-29",
        "2024-03-10",
    ),
    *(
        "2024-03-11",
        "2024-05-31",
        "2024-06-08",
        "2024-06-09",
        "2024-08-15",
        "2025-07-30",
        None,
    ),
]
# Timestamps near both New York DST transitions, month ends and the Unix epoch.
TIMESTAMPS = [
    *[datetime(2024, 3, 10, 1, 30)] * 4,
    *(
        datetime(2023, 11, 5, 0, 30),
        datetime(2024, 1, 31, 23),
        datetime(2024, 5, 31, 12),
    ),
    datetime(1969, 12, 31, 23),
]
GAPS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 1, 2, 30, 60, 120, 240, 720, 1440, 10080)
]
JITTER_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1)]

RAW_TEXT = {
    INTEGER: [
        "12",
        " 7 ",
        "-3",
        "007",
        "2147483647",
        "2147483648",
        "+1",
        "1.0",
        "١٢",
        "12\n",
    ],
    PERCENTAGE: ["12.5", "0.005", "-999.994", "999.995", ".5", "5.", "1e2", "\t5"],
    DATE: [
        "2024-02-29",
        " 0001-01-01",
        "1582-10-10",
        "2023-02-29",
        "0000-01-01",
        "2024-3-5",
    ],
    TIME: [
        *("2024-03-10 02:30:00", "2024-03-10T02:30:00.123456", "0001-01-01 00:00:00.5"),
        *("2024-03-10 24:00:00", "2024-03-10 10:00:00Z", "2024-03-10 10:00:00.1234567"),
        *("2024-02-30 10:00:00", "2024-03-10"),
    ],
    BOOLEAN: ["true", " F ", "t", "FaLsE", "yes", "1"],
}
RAW_AMOUNTS = [
    "10",
    " -0.005 ",
    "9999999999999.994",
    "0." + "4" * 60,
    "9999999999999.995",
    "NaN",
]


def populate_edge_cases(business, seed):
    choose = random.Random(seed).choice

    def random_category(field):
        return choose(
            [*field.known_values * 3, field.known_values[0].lower(), "", None]
        )

    def add_row(spec, **values):
        categories = {
            field.name: random_category(field)
            for field in spec.fields
            if field.known_values
        }
        return business.add(spec, **categories | values)

    for user_id in USER_IDS:
        country = choose(
            ["Aldovar", "Aldovar", "ALDOVAR", "Île", "Île", "Ａ", "𝐀", None]
        )
        user_fields = {
            "registration_date": choose(DATES),
            "is_active": choose([True, False, None]),
        }
        add_row(
            USERS,
            user_id=user_id,
            username=choose(["a", "b", None]),
            country=country,
            **user_fields,
        )
    add_row(WALLETS, wallet_id=100, user_id=1)
    for wallet_id in WALLET_IDS:
        wallet_fields = {
            "balance": choose(AMOUNTS),
            "last_transaction_date": choose(DATES),
        }
        add_row(
            WALLETS,
            wallet_id=wallet_id,
            user_id=choose([*USER_IDS, 1, UNKNOWN_ID, None]),
            **wallet_fields,
        )

    transaction_ids = [choose([1, 1, -1, 2**33]) * i for i in range(1, 701)]
    for transaction_id in transaction_ids:
        payment = _random_payment(choose)
        add_row(TRANSACTIONS, transaction_id=transaction_id, **payment)
        for _ in range(choose([0] * 12 + [1, 1, 3])):
            flagged_at = choose(
                [*[_shift_timestamp(choose, payment["transaction_date"])] * 9, None]
            )
            flagged_id = choose([*[transaction_id] * 12, 10**6, None])
            score = choose(["0.00", "50.00", "999.99", None])
            add_row(
                FLAGS,
                transaction_id=flagged_id,
                risk_score=score,
                flagged_date=flagged_at,
            )
    for _ in range(120):
        add_row(LOANS, **_random_loan(choose))
    _populate_feed(
        business, choose, transaction_ids[:40] + [10**9 + i for i in range(260)]
    )
    _populate_imports(business, choose)
    _populate_contacts_and_logs(business, choose)
    return business


def _random_payment(choose):
    wallet_ids = [*WALLET_IDS, UNKNOWN_ID, None]
    timestamp = choose(
        [
            *[
                choose(TIMESTAMPS)
                + choose(GAPS)
                + choose(GAPS[:7])
                + choose(JITTER_OFFSETS)
            ]
            * 20,
            None,
        ]
    )
    sender = choose([100, choose(wallet_ids), choose(wallet_ids)])
    return {
        "sender_wallet_id": sender,
        "receiver_wallet_id": choose(
            [100, 2, None, choose(wallet_ids), choose(wallet_ids)]
        ),
        "transaction_type": choose(["P2P", "P2P", "P2P", "Merchant", None]),
        "amount": choose(["100.00", choose(AMOUNTS), choose(AMOUNTS[:-3])]),
        "currency": choose(["ALV", "ALV", "ALV", "SVM", None]),
        "transaction_date": (
            choose([timestamp, TIMESTAMPS[0]]) if sender == 100 else timestamp
        ),
        "transaction_status": choose(
            [
                *["Completed"] * 12,
                "Failed",
                "Failed",
                "Pending",
                "Reversed",
                "Completed ",
                "",
                None,
            ]
        ),
        "merchant_category": choose(["Water", "Fuel", None]),
        "device_type": choose(["Mobile", "Mobile", "Mobile", "Web", "API", "", None]),
        "ip_address": choose(
            ["192.0.2.1", "192.0.2.1", "2001:db8::1", "2001:DB8::1", None]
        ),
        "country_code": choose(["XA", "XA", "XA", "XB", "xa", "", None]),
    }


def _shift_timestamp(choose, timestamp):
    return (
        (timestamp or TIMESTAMPS[0]) + choose(GAPS[:7] + GAPS) + choose(JITTER_OFFSETS)
    )


def _random_loan(choose):
    return {
        "user_id": choose([1, choose([*USER_IDS, UNKNOWN_ID, None]), choose(USER_IDS)]),
        "loan_amount": choose(
            ["12000.00", "12000.00", "599.99", "5.40", choose(AMOUNTS)]
        ),
        "interest_rate": choose(
            ["0.00", "0.00", "0.01", "10.00", "12.00", "999.99", "-5.00", None]
        ),
        "loan_term_months": choose([1, 1, 7, 12, 12, 12, 36, 600, 0, -3, None]),
        "application_date": choose(DATES),
        "approval_date": choose([*DATES, "9999-11-30"]),
        "credit_score": choose([0, 549, 550, 599, 600, 649, 650, 699, 700, None]),
        "monthly_income": choose(["2000.00", "2500.00", "3333.33", choose(AMOUNTS)]),
        "employment_status": choose(
            ["Employed", "Unemployed", "Self-Employed", "unemployed", None]
        ),
    }


def _populate_feed(business, choose, transaction_ids):
    for transaction_id in transaction_ids:
        payment = _random_payment(choose)
        for status in choose([[], ["Pending"], ["Pending", "Completed"]]) + [None]:
            version = choose([payment, payment, payment, _random_payment(choose)])
            version = version | {
                "transaction_status": status or version["transaction_status"]
            }
            published_at = _shift_timestamp(choose, version["transaction_date"])
            business.add(
                FEED,
                transaction_id=transaction_id,
                published_at=published_at,
                **version,
            )
    messages = business.rows[FEED.name]
    messages.extend([choose(messages) for _ in range(60)])


def _populate_imports(business, choose):
    def random_raw_value(field):
        if field.type == ID:
            return choose([*range(1, 7), *range(5000, 5008), None])
        if field.type == TEXT:
            max_length_text = "é" * field.max_length
            return choose(
                [max_length_text, " x ", "", None] * 9 + [f"{max_length_text} "]
            )
        candidates = RAW_TEXT.get(field.type, RAW_AMOUNTS)
        return choose([*candidates[:3] * 5, *candidates, "", "  ", None])

    for spec in STORED_TABLES.values():
        for _ in range(20 if spec in (USERS, WALLETS) else 150):
            business.add(
                spec.imported,
                **{field.name: random_raw_value(field) for field in spec.fields},
            )


def _populate_contacts_and_logs(business, choose):
    for user in business.rows[USERS.name]:
        user["email"] = choose(
            ["a@x.test", " A@x.test ", "é@x.test", "É@x.test", " ", None, None]
        )
        user["phone_number"] = choose(
            ["+999123", "00999 1-23", "0000999123", "00", "n/a", None]
        )
    for payment in business.rows[TRANSACTIONS.name][5:]:
        route = choose(["North", "North", "South", "south", "", None])
        business.add(ROUTES, transaction_id=payment["transaction_id"], route=route)
    for _ in range(400):
        paid_at = choose([*DATES, "2024-06-30 23:59:59.999999", "2024-07-01"])
        amount = choose(["1000.00", "1000.00", "1120.00", "599.99", choose(AMOUNTS)])
        loan_id = choose([*range(1, 121), UNKNOWN_ID, None])
        business.add(REPAYMENTS, loan_id=loan_id, paid_at=paid_at, amount=amount)
    for loan_id in range(1, 130, 2):
        business.add(DEFAULTS, loan_id=loan_id, default_date=choose(DATES))
