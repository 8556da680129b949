"""Builder for small synthetic datasets that tests populate row by row."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from payment_insights.sources.schemas import (
    DEFAULTS,
    FEED,
    FLAGS,
    LOANS,
    REPAYMENTS,
    ROUTES,
    STORED_TABLES,
    TRANSACTIONS,
    USERS,
    WALLETS,
)

IMPORTS = [spec.imported for spec in STORED_TABLES.values()]
ALL_TABLES = [*STORED_TABLES.values(), *IMPORTS, FEED, ROUTES, REPAYMENTS, DEFAULTS]

_PARSERS_BY_TYPE = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def write_rows(spec, rows, path):
    """Write dict rows to one Parquet file. Decimals, dates and timestamps may be strings."""

    def parse_value(field, value):
        parser = _PARSERS_BY_TYPE.get(type(field.type))
        return parser(value) if parser and isinstance(value, str) else value

    columns = {
        f.name: [parse_value(f, row.get(f.name)) for row in rows] for f in spec.fields
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, to_arrow_schema(spec.schema)), path)


class Business:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = Path(folder)
        self.rows = defaultdict(list)

    def add(self, spec, **values):
        """Add a row and return its key, which defaults to the 1-based row number."""
        unknown_columns = set(values) - set(spec.columns)
        assert not unknown_columns, unknown_columns
        row = {spec.key: len(self.rows[spec.name]) + 1, **values}
        self.rows[spec.name].append(row)
        return row[spec.key]

    def user(self, user_id, **values):
        """Add a user and a wallet with the same ID."""
        self.add(USERS, **{"user_id": user_id, "username": f"user{user_id}", **values})
        self.wallet(user_id, user_id)

    def wallet(self, wallet_id, user_id, **values):
        self.add(WALLETS, wallet_id=wallet_id, user_id=user_id, **values)

    def pay(self, sender, time="2024-01-01 10:00", amount="100.00", to=None, **values):
        return self.add(
            TRANSACTIONS, **_make_payment(sender, time, amount, to) | values
        )

    def message(
        self, transaction_id, published_at, time, sender=1, amount="100.00", **values
    ):
        values = _make_payment(sender, time, amount, None) | values
        return self.add(
            FEED, transaction_id=transaction_id, published_at=published_at, **values
        )

    def flag(self, transaction_id, status="Confirmed_Fraud", **values):
        return self.add(
            FLAGS, transaction_id=transaction_id, investigation_status=status, **values
        )

    def loan(self, user_id, amount, rate, term, status="Repaid", **values):
        terms = {"loan_amount": amount, "interest_rate": rate, "loan_term_months": term}
        return self.add(LOANS, user_id=user_id, loan_status=status, **terms, **values)

    def write(self, without=()):
        """Write all tables except those in `without` and return the data directory."""
        for spec in ALL_TABLES:
            if spec not in without:
                write_rows(
                    spec, self.rows[spec.name], self.folder / f"{spec.name}.parquet"
                )
        return str(self.folder)

    def run(self, job, **options):
        return job(self.spark, self.write(), **options)


def _make_payment(sender, time, amount, receiver):
    return {
        "sender_wallet_id": sender,
        "receiver_wallet_id": receiver,
        "amount": amount,
        "transaction_date": time,
        "transaction_status": "Completed",
    }
