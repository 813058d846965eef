"""The accounts estate: its databases, tables, declarations and history layout.

An estate folder holds one Parquet file per table (``<name>.parquet``). Jobs read it through a
*core* database (the source, which is also the destination of in-place jobs) and write to a
*replica* database or new databases. Every database writes its new table versions below its own
warehouse folder in the shared scratch area, so the estate folder itself is only read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from keyshift.session import scratch_path
from keyshift.sources.database import Database
from keyshift.sources.history import HistorySpec
from keyshift.spec import TableSpec, specs_from_table

SOURCE_TABLES = [
    "accounts", "account_versions", "ledger_entries", "account_imports", "closure_requests",
    "closure_request_versions", "table_specs", "copy_jobs",
]

# The 14 columns of an account row besides its key, in declared order (the image in history).
ACCOUNT_IMAGE = (
    "handle", "display_name", "email", "balance", "credit_limit", "is_active", "avatar",
    "settings", "tags", "login_days", "created_at", "updated_at", "birth_date", "region",
)

# The 14 columns that accounts and replica_accounts share (all but login_days / replicated_at).
SHARED_COLUMNS = (
    "account_id", "handle", "display_name", "email", "balance", "credit_limit", "is_active",
    "avatar", "settings", "tags", "created_at", "updated_at", "birth_date", "region",
)

ACCOUNT_HISTORY = HistorySpec(
    table="account_versions", key=("account_id",), image=ACCOUNT_IMAGE,
    commit_ts="commit_ts", seq="change_seq", tombstone="deleted", logged_at="logged_at")

CLOSURE_HISTORY = HistorySpec(
    table="closure_request_versions", key=("request_id",),
    image=("account_id", "status", "requested_at", "decided_at", "note"), logged_at="logged_at")


def declare_all(db: Database, specs: dict[str, TableSpec]) -> Database:
    for spec in specs.values():
        db.declare(spec)
    return db


def core_database(spark: SparkSession, estate: str, name: str = "core") -> Database:
    """The source database: all estate tables, declarations, and the histories of accounts
    and closure requests."""
    db = Database(spark, name, scratch_path(spark, name))
    db.attach_directory(estate, SOURCE_TABLES)
    db.add_history("accounts", ACCOUNT_HISTORY)
    db.add_history("closure_requests", CLOSURE_HISTORY)
    return declare_all(db, specs_from_table(db.read("table_specs")))


def replica_database(spark: SparkSession, estate: str, specs: dict[str, TableSpec],
                     name: str = "replica") -> Database:
    """The second database, holding replica_accounts."""
    db = Database(spark, name, scratch_path(spark, name))
    db.attach_directory(estate, ["replica_accounts"])
    return declare_all(db, specs)


def empty_database(spark: SparkSession, specs: dict[str, TableSpec], tables: list[str],
                   name: str) -> Database:
    """A new database with the named tables created empty from their declarations."""
    db = Database(spark, name, scratch_path(spark, name))
    declare_all(db, specs)
    for t in tables:
        db.declare(specs[t], create=True)
    return db


def job_logs(db: Database, job: str) -> tuple[str, str]:
    """Report and failure-log folders of a job, below the database's warehouse."""
    base = f"{db.warehouse}/_logs/{job}"
    return f"{base}/report", f"{base}/failures"
