"""Bulk deletes by query: delete keys bind to the primary key by position.

A key that matches no row is a no-op, not a failure; a NULL key matches nothing; a repeated key
deletes once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.render import render_delete
from keyshift.jobs.common import core_database, job_logs
from keyshift.plans.job import CopyJob, publish_result, run_job
from keyshift.sources.database import ChangedMeanwhile
from keyshift.sources.query import run_source_query
from keyshift.spec import WriteMode

# Closure requests count as approved when their status, trimmed and without case, is 'approved'.
APPROVED_CLOSURES = (
    "SELECT DISTINCT account_id FROM closure_requests "
    r"WHERE lower(regexp_replace(status, r'^\s+|\s+$', '')) = 'approved' AND account_id IS NOT NULL")
REVERSAL_KEYS = "SELECT account_id, entry_no FROM ledger_entries WHERE kind = 'reversal'"
REVERSAL_KEYS_SWAPPED = "SELECT entry_no, account_id FROM ledger_entries WHERE kind = 'reversal'"
OLD_LEDGER_KEYS = (
    "SELECT account_id, entry_no FROM ledger_entries "
    "WHERE posted_at < TIMESTAMP '2025-04-01 00:00:00 UTC'")
CLOSED_ACCOUNT_ENTRIES = (
    "SELECT l.account_id, l.entry_no FROM ledger_entries l "
    f"LEFT SEMI JOIN ({APPROVED_CLOSURES}) c ON l.account_id = c.account_id")


def _delete(spark: SparkSession, estate: str, table: str, query: str, name: str) -> DataFrame:
    core = core_database(spark, estate)
    report, failures = job_logs(core, name)
    return run_job(spark, CopyJob(
        table=table, mode=WriteMode.DELETE, source=core, destination=core, query=query,
        report_path=report, failure_path=failures)).table


def delete_closed_accounts(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts with an approved closure request deleted."""
    return _delete(spark, estate, "accounts", APPROVED_CLOSURES, "delete-closed")


def cascade_delete_ledger(spark: SparkSession, estate: str) -> DataFrame:
    """All ledger entries of closed accounts deleted by composite keys from a join query."""
    return _delete(spark, estate, "ledger_entries", CLOSED_ACCOUNT_ENTRIES, "cascade-ledger")


def purge_old_ledger_entries(spark: SparkSession, estate: str) -> DataFrame:
    """Ledger entries posted before 2025-04-01 UTC deleted by (account_id, entry_no)."""
    return _delete(spark, estate, "ledger_entries", OLD_LEDGER_KEYS, "purge-ledger")


def delete_keys_wrong_order(spark: SparkSession, estate: str) -> DataFrame:
    """Key parts listed in the wrong order bind by position, so intended rows stay."""
    return _delete(spark, estate, "ledger_entries", REVERSAL_KEYS_SWAPPED, "swapped-keys")


def build_delete_keys(spark: SparkSession, estate: str) -> DataFrame:
    """Composite delete keys of reversal entries, each with its rendered mutation line."""
    batch = run_source_query(core_database(spark, estate), REVERSAL_KEYS).df
    types = [f.dataType for f in batch.schema.fields]
    line = render_delete("ledger_entries",
                         [(F.col(f"`{n}`"), t) for n, t in zip(batch.columns, types)])
    return batch.select(*[F.col(f"`{n}`").alias(k) for n, k in
                          zip(batch.columns, ["account_id", "entry_no"])],
                        line.alias("rendered"))


def erase_closed_account_contacts(spark: SparkSession, estate: str) -> DataFrame:
    """Personal fields of closed accounts blanked by an in-place UPDATE writing NULLs."""
    core = core_database(spark, estate)
    report, failures = job_logs(core, "erase-contacts")
    return run_job(spark, CopyJob(
        table="accounts", mode=WriteMode.UPDATE, source=core, destination=core,
        query="SELECT account_id, NULL AS display_name, NULL AS email, NULL AS avatar, "
              f"NULL AS birth_date FROM ({APPROVED_CLOSURES})",
        report_path=report, failure_path=failures)).table


def apply_competing_jobs(spark: SparkSession, estate: str) -> DataFrame:
    """Credit limits doubled while closed accounts are deleted: both jobs read accounts before
    either writes. The slower one is refused and runs again on what the faster one left."""
    core = core_database(spark, estate)
    double = CopyJob(table="accounts", mode=WriteMode.UPDATE, source=core, destination=core,
                     query="SELECT account_id, credit_limit * 2 AS credit_limit FROM accounts")
    close = CopyJob(table="accounts", mode=WriteMode.DELETE, source=core, destination=core,
                    query=APPROVED_CLOSURES)
    doubled = run_job(spark, double, publish=False)
    run_job(spark, close)
    try:
        publish_result(double, doubled)
    except ChangedMeanwhile:
        run_job(spark, double)
    return core.read("accounts")
