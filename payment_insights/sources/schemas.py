"""Table schemas: data types, maximum lengths, accepted values, defaults and keys."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPLETED = "Completed"
FAILED = "Failed"
PENDING = "Pending"
REVERSED = "Reversed"
OPEN = "Open"
CLEARED = "Cleared"
CONFIRMED_FRAUD = "Confirmed_Fraud"
APPROVED, REJECTED = "Approved", "Rejected"
DISBURSED = "Disbursed"
REPAID = "Repaid"
DEFAULTED = "Defaulted"

# Accepted values for each categorical column. These are audited, not enforced.
KYC_STATUSES = ("Verified", "Pending", "Rejected")
ACCOUNT_TIERS = ("Basic", "Premium", "Business")
WALLET_TYPES = ("Main", "Savings", "Investment")
TRANSACTION_TYPES = ("P2P", "Bill_Payment", "Merchant", "Withdrawal", "Deposit")
TRANSACTION_STATUSES = (COMPLETED, FAILED, PENDING, REVERSED)
DEVICE_TYPES = ("Mobile", "Web", "API")
FLAG_TYPES = ("Velocity", "Amount_Anomaly", "Geographic", "Device_Change")
INVESTIGATION_STATUSES = (OPEN, CLEARED, CONFIRMED_FRAUD)
LOAN_STATUSES = (APPROVED, REJECTED, DISBURSED, REPAID, DEFAULTED)

FUNDED_LOAN_STATUSES = (DISBURSED, REPAID, DEFAULTED)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
AMOUNT = DecimalType(15, 2)
PERCENTAGE = DecimalType(5, 2)
DATE = DateType()
TIME = TimestampNTZType()
BOOLEAN = BooleanType()


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` is the name of the referenced table."""

    name: str
    type: DataType
    max_length: int | None = None
    known_values: tuple[str, ...] = ()
    parent: str | None = None
    default: bool | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    import_name: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def imported(self) -> "TableSpec":
        """The spec of this table's raw import: keyed by `line_id`, non-ID columns as strings."""
        raw_fields = (
            Field(field.name, ID if field.type == ID else TEXT) for field in self.fields
        )
        return TableSpec(self.import_name, (Field("line_id", ID), *raw_fields))


USERS = TableSpec(
    "users",
    (
        Field("user_id", ID),
        Field("username", TEXT, 100),
        Field("email", TEXT, 150),
        Field("phone_number", TEXT, 20),
        Field("country", TEXT, 50),
        Field("registration_date", DATE),
        Field("kyc_status", TEXT, 20, KYC_STATUSES),
        Field("account_tier", TEXT, 20, ACCOUNT_TIERS),
        Field("date_of_birth", DATE),
        Field("is_active", BOOLEAN, default=True),
    ),
    import_name="import_users",
)

WALLETS = TableSpec(
    "wallets",
    (
        Field("wallet_id", ID),
        Field("user_id", ID, parent=USERS.name),
        Field("wallet_type", TEXT, 20, WALLET_TYPES),
        Field("currency", TEXT, 10),
        Field("balance", AMOUNT),
        Field("created_date", DATE),
        Field("last_transaction_date", DATE),
    ),
    import_name="import_wallets",
)

TRANSACTIONS = TableSpec(
    "wallet_transactions",
    (
        Field("transaction_id", ID),
        Field("sender_wallet_id", ID, parent=WALLETS.name),
        Field("receiver_wallet_id", ID, parent=WALLETS.name),
        Field("transaction_type", TEXT, 30, TRANSACTION_TYPES),
        Field("amount", AMOUNT),
        Field("currency", TEXT, 10),
        Field("transaction_date", TIME),
        Field("transaction_status", TEXT, 20, TRANSACTION_STATUSES),
        Field("merchant_category", TEXT, 50),
        Field("device_type", TEXT, 20, DEVICE_TYPES),
        Field("ip_address", TEXT, 50),
        Field("country_code", TEXT, 5),
    ),
    import_name="import_transactions",
)

FLAGS = TableSpec(
    "fraud_flags",
    (
        Field("flag_id", ID),
        Field("transaction_id", ID, parent=TRANSACTIONS.name),
        Field("flag_type", TEXT, 50, FLAG_TYPES),
        Field("risk_score", PERCENTAGE),
        Field("flagged_date", TIME),
        Field("investigation_status", TEXT, 20, INVESTIGATION_STATUSES),
    ),
    import_name="import_flags",
)

LOANS = TableSpec(
    "loan_applications",
    (
        Field("loan_id", ID),
        Field("user_id", ID, parent=USERS.name),
        Field("loan_amount", AMOUNT),
        Field("interest_rate", PERCENTAGE),
        Field("loan_term_months", INTEGER),
        Field("application_date", DATE),
        Field("approval_date", DATE),
        Field("loan_status", TEXT, 20, LOAN_STATUSES),
        Field("credit_score", INTEGER),
        Field("monthly_income", AMOUNT),
        Field("employment_status", TEXT, 30),
    ),
    import_name="import_loans",
)

# Change feed with a full transaction record per message. Messages may be delivered more than once.
FEED = TableSpec(
    "transaction_feed",
    (Field("message_id", ID), Field("published_at", TIME), *TRANSACTIONS.fields),
)

# Logs from external systems. These have no raw import tables.
ROUTES = TableSpec(
    "transaction_routes", (Field("transaction_id", ID), Field("route", TEXT))
)
REPAYMENTS = TableSpec(
    "loan_repayments",
    (
        Field("repayment_id", ID),
        Field("loan_id", ID, parent=LOANS.name),
        Field("paid_at", TIME),
        Field("amount", AMOUNT),
    ),
)
DEFAULTS = TableSpec(
    "loan_defaults", (Field("loan_id", ID), Field("default_date", DATE))
)

# Sort order for applying change messages to the same transaction.
MESSAGE_ORDER = ("published_at", "message_id")

# Listed in dependency order, with parent tables before child tables.
STORED_TABLES = {
    spec.name: spec for spec in (USERS, WALLETS, TRANSACTIONS, FLAGS, LOANS)
}
