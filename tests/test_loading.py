"""Tests for the load and audit jobs against a pure-Python reference implementation."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payment_insights.plans.loading import jobs
from payment_insights.sources.schemas import (
    LOANS,
    STORED_TABLES,
    TRANSACTIONS,
    USERS,
    WALLETS,
)
from payment_insights.sources.tables import Tables
from tests.support import plain_loader
from tests.support.business import ALL_TABLES
from tests.support.comparing import assert_same_rows, collect_values

MERGED_VERDICTS = ("updated", "inserted")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return {
        spec.name: Tables(spark, data_dir).read(spec).collect() for spec in ALL_TABLES
    }


def assert_quarantined(spark, output_dir, spec, lines, verdicts):
    quarantined = spark.read.parquet(f"{output_dir}/quarantine/{spec.import_name}")
    lines_with_verdicts = [(*line, verdicts[line.line_id]) for line in lines]
    rejected = [
        line for line in lines_with_verdicts if line[-1] not in (None, *MERGED_VERDICTS)
    ]
    assert_same_rows(quarantined.drop("faulty_column").collect(), rejected)


@pytest.mark.parametrize(
    "job, spec",
    [(jobs.conform_users, USERS), (jobs.conform_transactions, TRANSACTIONS)],
)
def test_every_line_is_conformed_or_quarantined(
    spark, data_dir, rows, output_dir, job, spec
):
    lines = rows[spec.import_name]
    validated = {line.line_id: plain_loader.validate_line(spec, line) for line in lines}
    conformed = job(spark, data_dir, output_dir)
    assert conformed.drop("line_id").schema == spec.schema
    valid_rows = [
        (line_id, *values) for line_id, (_, values) in validated.items() if values
    ]
    assert_same_rows(conformed.collect(), valid_rows)
    verdicts = {line_id: verdict for line_id, (verdict, _) in validated.items()}
    assert_quarantined(spark, output_dir, spec, lines, verdicts)


def test_all_imports_are_merged_in_dependency_order(spark, data_dir, rows, output_dir):
    actual = jobs.load_tables(spark, data_dir, output_dir).collect()
    loaded, expected = {}, []
    for name, spec in STORED_TABLES.items():
        lines = rows[spec.import_name]
        verdicts, loaded[name] = plain_loader.load(spec, rows[name], lines, loaded)
        expected += [
            (name, line.line_id, line[spec.key], verdicts[line.line_id])
            for line in lines
        ]
        written = Tables(spark, output_dir).read(spec)
        assert written.schema == spec.schema
        assert_same_rows(written.collect(), loaded[name].values())
        assert_quarantined(spark, output_dir, spec, lines, verdicts)
    assert_same_rows(actual, expected)
    assert len({row.verdict for row in actual}) == 7


def test_loan_upsert_is_idempotent_and_independent_of_slicing(
    spark, slicing_spark, data_dir, rows, output_dir
):
    lines = rows[LOANS.import_name]
    users = {"users": [user.user_id for user in rows["users"]]}
    verdicts, merged = plain_loader.load(LOANS, rows[LOANS.name], lines, users)
    upserted_lines = (
        line for line in lines if verdicts[line.line_id] in MERGED_VERDICTS
    )
    merge_actions = {line.loan_id: verdicts[line.line_id] for line in upserted_lines}
    expected = [
        (*loan, merge_actions.get(loan_id, "kept")) for loan_id, loan in merged.items()
    ]
    for session in (spark, slicing_spark):
        loans = jobs.upsert_loan_applications(session, data_dir, output_dir)
        assert_same_rows(loans.collect(), expected)
        assert_quarantined(spark, output_dir, LOANS, lines, verdicts)


def test_rejection_cascades_to_child_rows_unless_user_already_exists(
    business, output_dir
):
    business.user(1)
    for user_id in (1, 2):
        business.add(USERS.imported, user_id=user_id, registration_date="2023-02-29")
        business.add(WALLETS.imported, wallet_id=10 + user_id, user_id=user_id)
        business.add(
            TRANSACTIONS.imported,
            transaction_id=user_id,
            receiver_wallet_id=10 + user_id,
        )
    verdicts = business.run(jobs.load_tables, output_dir=output_dir)
    assert sorted(collect_values(verdicts, "table_name", "row_key", "verdict")) == [
        ("users", 1, "bad_value"),
        ("users", 2, "bad_value"),
        ("wallet_transactions", 1, "inserted"),
        ("wallet_transactions", 2, "missing_parent"),
        ("wallets", 11, "inserted"),
        ("wallets", 12, "missing_parent"),
    ]
    quarantined = business.spark.read.parquet(
        f"{output_dir}/quarantine/import_transactions"
    )
    assert collect_values(quarantined, "faulty_column") == ["receiver_wallet_id"]


def test_external_file_is_conformed_to_schema(spark, tmp_path):
    source = {
        "note": ["x"],
        "USER_ID": pa.array([7], pa.int32()),
        "date_of_birth": ["1990-01-02"],
    }
    pq.write_table(pa.table(source), tmp_path / "users.parquet")
    users = jobs.load_table(spark, str(tmp_path))
    assert users.schema.toNullable() == USERS.schema
    assert collect_values(users, "user_id", "date_of_birth", "is_active") == [
        (7, "1990-01-02", True)
    ]

    pq.write_table(pa.table(source), tmp_path / "wallets.parquet")
    with pytest.raises(ValueError, match="wallet_id"):
        jobs.load_table(spark, str(tmp_path), "wallets")


def test_stored_null_is_not_replaced_by_default_value(business):
    business.user(1, is_active=None)
    assert collect_values(business.run(jobs.load_table), "is_active") == [None]


def iter_audited_tables(rows_by_table):
    for spec in STORED_TABLES.values():
        for name in (spec.name, spec.import_name):
            yield name, spec, rows_by_table[name]


def test_primary_key_audit(spark, data_dir, rows):
    expected = []
    for name, spec, table in iter_audited_tables(rows):
        key_counts = Counter(row[spec.key] for row in table)
        nulls = key_counts.pop(None, 0)
        duplicates = sum(count > 1 for count in key_counts.values())
        expected.append(
            (name, len(table), nulls, duplicates, key_counts.total() - len(key_counts))
        )
    assert_same_rows(jobs.audit_primary_keys(spark, data_dir).collect(), expected)


def test_foreign_key_audit(spark, data_dir, rows):
    expected = []
    for name, spec, table in iter_audited_tables(rows):
        for field in spec.foreign_keys:
            parent = STORED_TABLES[field.parent]
            sources = (
                [parent.name]
                if name == spec.name
                else [parent.name, parent.import_name]
            )
            valid_keys = {
                None,
                *(row[parent.key] for source in sources for row in rows[source]),
            }
            values = [row[field.name] for row in table]
            orphans = [value for value in values if value not in valid_keys]
            counts = (len(values), values.count(None), len(orphans), len(set(orphans)))
            expected.append((name, field.name, *counts))
    assert_same_rows(jobs.audit_foreign_keys(spark, data_dir).collect(), expected)


def iter_violated_rules(table_name, field, value):
    if field.max_length and len(value or "") > field.max_length:
        yield "too_long"
    if field.known_values and value not in (None, *field.known_values):
        yield "unknown_value"
    is_divisor = table_name == LOANS.name and field.name in (
        "monthly_income",
        "loan_term_months",
    )
    if is_divisor and value == 0:
        yield "zero_divisor"


def test_value_audit(spark, data_dir, rows):
    violations = Counter(
        (name, field.name, rule)
        for name, spec, table in iter_audited_tables(rows)
        for row in table
        for field in spec.fields
        for rule in iter_violated_rules(name, field, row[field.name])
    )
    expected = [(*violation, count) for violation, count in violations.items()]
    assert_same_rows(jobs.audit_values(spark, data_dir).collect(), expected)
