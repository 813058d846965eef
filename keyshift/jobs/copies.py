"""Copies of whole tables between databases, and the checks that reject rows on the way.

The replica declares length limits, a JSON column and NOT NULL columns; a row that breaks them is
``BAD_VALUE`` and leaves the destination row as it was (or absent), while the rest of the copy
goes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.jobs.common import (
    SHARED_COLUMNS, core_database, empty_database, job_logs, replica_database)
from keyshift.operators.report import mutation_line
from keyshift.plans.job import CopyJob, JobResult, run_job
from keyshift.sources.database import Database
from keyshift.spec import ALREADY_EXISTS, TableSpec, WriteMode

SHARED_QUERY = f"SELECT {', '.join(SHARED_COLUMNS)} FROM accounts"


def copy_to_replica(spark: SparkSession, estate: str, mode: WriteMode, query: str = SHARED_QUERY,
                    *, core: Database | None = None, replica: Database | None = None,
                    publish: bool = True) -> JobResult:
    core = core or core_database(spark, estate)
    replica = replica or replica_database(spark, estate, core.specs)
    report, failures = job_logs(replica, f"copy-{mode.word}")
    return run_job(spark, CopyJob(
        table="replica_accounts", mode=mode, source=core, destination=replica, query=query,
        report_path=report, failure_path=failures), publish=publish)


def copy_accounts_to_replica(spark: SparkSession, estate: str) -> DataFrame:
    """All accounts upserted into the replica, with a mutation report and a failure log."""
    return copy_to_replica(spark, estate, WriteMode.INSERT_OR_UPDATE).table


def copy_accounts_insert_only(spark: SparkSession, estate: str) -> DataFrame:
    """All accounts inserted into the replica; keys already there are rejected and logged."""
    return copy_to_replica(spark, estate, WriteMode.INSERT).table


def copy_with_report_counts(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts inserted into the replica; how many rows were applied and rejected per reason is
    stored beside the mutation report, for audit trails, and returned as stored."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    report, failures = job_logs(replica, "copy-insert")
    counts = report.rsplit("/", 1)[0] + "/counts"
    run_job(spark, CopyJob(
        table="replica_accounts", mode=WriteMode.INSERT, source=core, destination=replica,
        query=SHARED_QUERY, report_path=report, failure_path=failures, counts_path=counts))
    return spark.read.parquet(counts)


def replace_replica_from_accounts(spark: SparkSession, estate: str) -> DataFrame:
    """Replica rows replaced from a narrow query: omitted columns become NULL."""
    return copy_to_replica(
        spark, estate, WriteMode.REPLACE,
        "SELECT account_id, handle, display_name, balance, is_active, settings, created_at, "
        "region FROM accounts").table


def resume_copy_after_stop(spark: SparkSession, estate: str) -> DataFrame:
    """The replica copy stopped just before publishing, then run again from the start.

    The stopped run leaves the replica as it was; the rerun replaces (not appends to) the
    report and failure log and publishes the complete result.
    """
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    before = replica.location("replica_accounts")
    copy_to_replica(spark, estate, WriteMode.INSERT_OR_UPDATE, core=core, replica=replica,
                    publish=False)
    if replica.location("replica_accounts") != before:
        raise RuntimeError("a stopped copy must not change the destination")
    return copy_to_replica(spark, estate, WriteMode.INSERT_OR_UPDATE, core=core,
                           replica=replica).table


def replay_rejected_as_update(spark: SparkSession, estate: str) -> DataFrame:
    """Finish an INSERT copy by replaying its ALREADY_EXISTS rows, with their types, as UPDATE."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    first = copy_to_replica(spark, estate, WriteMode.INSERT, core=core, replica=replica)
    again = (first.rejected().where(F.col("reason") == ALREADY_EXISTS)
             .select(*first.labels))
    report, failures = job_logs(replica, "replay-update")
    return run_job(spark, CopyJob(
        table="replica_accounts", mode=WriteMode.UPDATE, destination=replica, batch=again,
        report_path=report, failure_path=failures)).table


def sync_replica_mirror(spark: SparkSession, estate: str) -> DataFrame:
    """Upsert every account into the replica, then delete replica keys accounts no longer has."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    copy_to_replica(spark, estate, WriteMode.INSERT_OR_UPDATE, core=core, replica=replica)
    gone = (replica.read("replica_accounts").select("account_id")
            .join(core.read("accounts").select("account_id"), "account_id", "left_anti"))
    report, failures = job_logs(replica, "mirror-delete")
    return run_job(spark, CopyJob(
        table="replica_accounts", mode=WriteMode.DELETE, destination=replica, batch=gone,
        report_path=report, failure_path=failures)).table


def _copy_into_new(spark: SparkSession, core: Database, spec: TableSpec, query: str,
                   mode: WriteMode) -> JobResult:
    target = empty_database(spark, {spec.name: spec}, [spec.name], "target")
    report, failures = job_logs(target, f"copy-{spec.name}")
    return run_job(spark, CopyJob(
        table=spec.name, mode=mode, source=core, destination=target, query=query,
        report_path=report, failure_path=failures))


def copy_ledger_to_new_database(spark: SparkSession, estate: str) -> DataFrame:
    """The whole ledger copied into an empty, identically declared table of a new database."""
    core = core_database(spark, estate)
    return _copy_into_new(spark, core, core.specs["ledger_entries"],
                          "SELECT * FROM ledger_entries", WriteMode.INSERT).table


def rekey_ledger_entries(spark: SparkSession, estate: str) -> DataFrame:
    """Ledger entries copied with entry numbers times 100 and 'batch' replaced by 'bulk'."""
    core = core_database(spark, estate)
    return _copy_into_new(
        spark, core, core.specs["ledger_entries"],
        "SELECT account_id, entry_no * 100 AS entry_no, amount, currency, kind, posted_at, "
        "value_date, REPLACE(memo, 'batch', 'bulk') AS memo, ref_hash, meta, labels "
        "FROM ledger_entries", WriteMode.INSERT).table


def partitioned_read_copy(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts inserted into an empty table declared like it. Spark splits the scan itself, by
    ``spark.sql.files.maxPartitionBytes``; every row arrives once whatever the splits."""
    core = core_database(spark, estate)
    return _copy_into_new(spark, core, core.specs["accounts"], "SELECT * FROM accounts",
                          WriteMode.INSERT).table


def carry_scalar_types(spark: SparkSession, estate: str) -> DataFrame:
    """The twelve scalar account columns carried unchanged into an empty table."""
    core = core_database(spark, estate)
    cols = [c for c in core.read("accounts").columns
            if c not in ("settings", "tags", "login_days")]
    schema = core.read("accounts").select(*cols).schema
    spec = TableSpec.from_schema("scalars", schema, ["account_id"])
    return _copy_into_new(spark, core, spec, f"SELECT {', '.join(cols)} FROM accounts",
                          WriteMode.INSERT_OR_UPDATE).table


def carry_arrays(spark: SparkSession, estate: str) -> DataFrame:
    """Array columns carried unchanged: order, repeats, NULL elements, empty and NULL arrays."""
    core = core_database(spark, estate)
    schema = core.read("accounts").select("account_id", "tags", "login_days").schema
    spec = TableSpec.from_schema("arrays", schema, ["account_id"])
    return _copy_into_new(spark, core, spec, "SELECT account_id, tags, login_days FROM accounts",
                          WriteMode.INSERT).table


def write_destination_table(spark: SparkSession, estate: str) -> DataFrame:
    """The replica after an upsert, read back by its name in the catalog."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    copy_to_replica(
        spark, estate, WriteMode.INSERT_OR_UPDATE,
        "SELECT region, account_id, handle, created_at FROM accounts WHERE region = 'us-west'",
        core=core, replica=replica)
    return spark.table(replica.qualified("replica_accounts"))


def reject_unknown_columns(spark: SparkSession, estate: str) -> DataFrame:
    """SELECT * copied into the replica, which lacks login_days: every row is UNKNOWN_COLUMN,
    still reported, and the replica is unchanged."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    result = copy_to_replica(spark, estate, WriteMode.INSERT_OR_UPDATE, "SELECT * FROM accounts",
                             core=core, replica=replica)
    report, _ = job_logs(replica, f"copy-{WriteMode.INSERT_OR_UPDATE.word}")
    reported = (spark.read.text(report).select(F.sha2("value", 256).alias("_line")).distinct()
                .withColumn("_found", F.lit(True)))
    line = mutation_line(result.conformed, "replica_accounts")
    return (result.outcomes.withColumn("_line", F.sha2(line, 256)).join(reported, "_line", "left")
            .select(F.col("_q0").alias("account_id"), F.col("_reason").alias("reason"),
                    F.coalesce("_found", F.lit(False)).alias("reported")))


def reject_bad_values(spark: SparkSession, estate: str) -> DataFrame:
    """Rows breaking the replica's length, JSON or NOT NULL declarations, with the offending
    columns in declared order."""
    result = copy_to_replica(
        spark, estate, WriteMode.INSERT_OR_UPDATE,
        "SELECT account_id, handle, display_name, email, settings, region, created_at "
        "FROM accounts")
    return result.rejected().select("account_id", "reason", "bad_columns")


def replace_missing_required_columns(spark: SparkSession, estate: str) -> DataFrame:
    """A REPLACE omitting NOT NULL columns: every row is BAD_VALUE, the table is unchanged."""
    result = copy_to_replica(spark, estate, WriteMode.REPLACE,
                             "SELECT account_id, display_name FROM accounts")
    return result.outcomes.select(F.col("_q0").alias("account_id"),
                                  F.col("_reason").alias("reason"))


def reject_bad_keys(spark: SparkSession, estate: str) -> DataFrame:
    """A write batch without the key column, and a delete key with one part of two: every row
    is BAD_KEY, the destination is unchanged and neither job aborts."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    first = copy_to_replica(spark, estate, WriteMode.UPDATE,
                            "SELECT handle, display_name FROM accounts", core=core,
                            replica=replica)
    second = run_job(spark, CopyJob(
        table="ledger_entries", mode=WriteMode.DELETE, source=core, destination=core,
        query="SELECT account_id FROM ledger_entries"))
    rows = []
    for case_id, result in ((1, first), (2, second)):
        attempted = sum(result.counts.values())
        rejected = sum(n for reason, n in result.counts.items() if reason == "BAD_KEY")
        rows.append((case_id, attempted, rejected, "BAD_KEY"))
    return spark.createDataFrame(
        rows, "case_id bigint, attempted bigint, rejected bigint, reason string")
