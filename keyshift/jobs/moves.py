"""Jobs that move or archive accounts into other databases."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.compare import same
from keyshift.jobs.common import ACCOUNT_IMAGE, core_database, empty_database, job_logs
from keyshift.jobs.history import RECOVERY_TIME
from keyshift.plans.job import CopyJob, run_job
from keyshift.sources.database import Database
from keyshift.spec import TableSpec, WriteMode

MOVED_REGION = "eu-west"

# Accounts without entries are a part of their own: an inner join can split the entries of a hot
# account over several tasks, an outer join that keeps all accounts can not.
ACCOUNTS_WITH_ENTRIES = """
SELECT a.account_id, a.handle, a.balance, a.settings, l.entry_no, l.amount, l.currency, l.kind,
       l.posted_at, l.value_date, l.memo, l.ref_hash, l.meta, l.labels
FROM accounts a JOIN ledger_entries l ON a.account_id = l.account_id
UNION ALL
SELECT a.account_id, a.handle, a.balance, a.settings, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL
FROM accounts a LEFT ANTI JOIN (SELECT DISTINCT account_id FROM ledger_entries) l
  ON a.account_id = l.account_id
"""

MOVED_REGION_SQL = """
SELECT a.account_id, a.handle, a.balance, a.settings, l.entry_no, l.amount, l.currency, l.kind,
       l.posted_at, l.value_date, l.memo, l.ref_hash, l.meta, l.labels
FROM accounts a LEFT JOIN ledger_entries l ON a.account_id = l.account_id
WHERE a.region = 'eu-west'
"""

PENDING_CLOSURES_QUERY = (
    f"SELECT account_id, {', '.join(ACCOUNT_IMAGE)}, TIMESTAMP '{{at}}' AS archived_at "
    "FROM accounts WHERE account_id IN (SELECT account_id FROM closure_requests "
    r"WHERE lower(regexp_replace(status, r'^\s+|\s+$', '')) = 'pending')")

PENDING_CLOSURES_SQL = f"""
WITH account_states AS (
    SELECT * FROM account_versions WHERE commit_ts <= TIMESTAMP '2026-03-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY commit_ts DESC, change_seq DESC) = 1),
request_states AS (
    SELECT * FROM closure_request_versions WHERE commit_ts <= TIMESTAMP '2026-03-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY commit_ts DESC, change_seq DESC) = 1)
SELECT account_id, {', '.join(ACCOUNT_IMAGE)}, TIMESTAMP '2026-03-01 00:00:00' AS archived_at
FROM account_states
WHERE NOT deleted
  AND account_id IN (SELECT account_id FROM request_states
                     WHERE NOT deleted AND lower(trim(status)) = 'pending')
  AND length(handle) <= 64 AND length(region) <= 16
  AND coalesce(length(display_name) <= 1024, true) AND coalesce(length(email) <= 320, true)
  AND coalesce(json_valid(settings), true)
"""


def move_region(spark: SparkSession, core: Database, target: Database, region: str) -> None:
    """Move the accounts of a region and their ledger entries from ``core`` to ``target``.

    Only what has arrived unchanged is deleted from ``core``, entries before their accounts. So a
    move that was stopped can run again, and an account stays, with its entries, where the target
    already has another row under its key.
    """
    accounts = core.read("accounts").where(F.col("region") == region)
    entries = core.read("ledger_entries").join(
        accounts.select("account_id"), "account_id", "left_semi")
    for table, batch in (("accounts", accounts), ("ledger_entries", entries)):
        report, failures = job_logs(target, f"move-{table}")
        run_job(spark, CopyJob(table=table, mode=WriteMode.INSERT, destination=target, batch=batch,
                               report_path=report, failure_path=failures))
    moved = arrived(accounts, target.read("accounts"), core.spec("accounts"))
    moved_entries = arrived(entries, target.read("ledger_entries"), core.spec("ledger_entries")).join(
        moved, "account_id", "left_semi")
    for table, keys in (("ledger_entries", moved_entries), ("accounts", moved)):
        report, failures = job_logs(core, f"moved-{table}")
        run_job(spark, CopyJob(table=table, mode=WriteMode.DELETE, destination=core,
                               batch=keys.select(*core.spec(table).key),
                               report_path=report, failure_path=failures))


def arrived(sent: DataFrame, there: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys of the rows of ``sent`` that ``there`` has with the same values in all columns."""
    a, b = sent.alias("a"), there.select(*spec.column_names).alias("b")
    equal = [same(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in spec.column_names if c not in spec.key]
    return (a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in spec.key])
            .where(reduce(and_, equal, F.lit(True))).select(*[F.col(f"a.{k}") for k in spec.key]))


def move_region_to_new_database(spark: SparkSession, estate: str) -> DataFrame:
    """One region moved to a database of its own; returns its accounts with their entries, read
    from that database after it was opened again by name."""
    core = core_database(spark, estate)
    tables = ["accounts", "ledger_entries"]
    target = empty_database(spark, {t: core.specs[t] for t in tables}, tables, MOVED_REGION)
    move_region(spark, core, target, MOVED_REGION)
    return Database(spark, target.label, target.warehouse).sql(ACCOUNTS_WITH_ENTRIES)


def archive_pending_closures_as_of(spark: SparkSession, estate: str,
                                   as_of: str = RECOVERY_TIME) -> DataFrame:
    """Accounts that had a pending closure request at a past time, archived as they were then.

    Accounts and requests are both read at that time.
    """
    core = core_database(spark, estate)
    archive = empty_database(spark, core.specs, ["accounts_archive"], "archive")
    report, failures = job_logs(archive, "archive-pending")
    return run_job(spark, CopyJob(
        table="accounts_archive", mode=WriteMode.INSERT, source=core, destination=archive,
        query=PENDING_CLOSURES_QUERY.format(at=as_of), as_of=as_of,
        report_path=report, failure_path=failures)).table
