"""One batch applied to the replica in each write mode, and the accounting of its outcomes.

The batch is every ``eu-central`` account with six columns. Keys match by null-safe equality,
columns bind by name ignoring case, and a display name over the replica's 1024-character limit
is ``BAD_VALUE`` before any key check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.jobs.common import core_database, job_logs, replica_database
from keyshift.plans.job import CopyJob, JobResult, run_job
from keyshift.spec import APPLIED, WriteMode

EU_CENTRAL_BATCH = (
    "SELECT account_id, handle, display_name, balance, created_at, region "
    "FROM accounts WHERE region = 'eu-central'")
EU_CENTRAL_KEYS = "SELECT account_id FROM accounts WHERE region = 'eu-central'"


def apply_to_replica(spark: SparkSession, estate: str, mode: WriteMode | str,
                     query: str | None = None, *, logs: bool = True) -> JobResult:
    """Run ``query`` (default: the eu-central batch) against the replica in ``mode``."""
    mode = WriteMode.parse(mode)
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    if query is None:
        query = EU_CENTRAL_KEYS if mode is WriteMode.DELETE else EU_CENTRAL_BATCH
    report, failures = job_logs(replica, f"apply-{mode.word}") if logs else (None, None)
    return run_job(spark, CopyJob(
        table="replica_accounts", mode=mode, source=core, destination=replica, query=query,
        report_path=report, failure_path=failures))


def mode_insert(spark: SparkSession, estate: str) -> DataFrame:
    """Absent keys are inserted with NULL in unsupplied columns; existing keys are rejected."""
    return apply_to_replica(spark, estate, WriteMode.INSERT).table


def mode_update(spark: SparkSession, estate: str) -> DataFrame:
    """Supplied columns of existing keys are overwritten; absent keys are rejected."""
    return apply_to_replica(spark, estate, WriteMode.UPDATE).table


def mode_upsert(spark: SparkSession, estate: str) -> DataFrame:
    """Existing keys are updated, absent keys inserted."""
    return apply_to_replica(spark, estate, WriteMode.INSERT_OR_UPDATE).table


def mode_replace(spark: SparkSession, estate: str) -> DataFrame:
    """Each batch key's row becomes exactly the supplied values, NULL elsewhere."""
    return apply_to_replica(spark, estate, WriteMode.REPLACE).table


def mode_delete(spark: SparkSession, estate: str) -> DataFrame:
    """Matching replica rows are removed; absent keys are no-ops."""
    return apply_to_replica(spark, estate, WriteMode.DELETE).table


def outcome_counts(spark: SparkSession, estate: str) -> DataFrame:
    """Applied and rejected rows per reason, for the batch applied in each mode separately."""
    rows = []
    for mode in WriteMode:
        result = apply_to_replica(spark, estate, mode, logs=False)
        rows += [(mode.value, outcome, n) for outcome, n in sorted(result.counts.items())]
    return spark.createDataFrame(rows, "mode string, outcome string, rows bigint")


def _rejected(spark: SparkSession, estate: str, mode: WriteMode) -> DataFrame:
    result = apply_to_replica(spark, estate, mode)
    return result.rejected().select(
        F.col("account_id").cast("bigint").alias("account_id"), "reason")


def rejected_rows_insert(spark: SparkSession, estate: str) -> DataFrame:
    """Rows of the INSERT batch refused for an existing key or a bad value."""
    return _rejected(spark, estate, WriteMode.INSERT)


def rejected_rows_update(spark: SparkSession, estate: str) -> DataFrame:
    """Rows of the UPDATE batch refused for a missing key or a bad value."""
    return _rejected(spark, estate, WriteMode.UPDATE)


def empty_batch_noop(spark: SparkSession, estate: str) -> DataFrame:
    """A query with no rows changes nothing and logs nothing, in every mode."""
    rows = []
    core = core_database(spark, estate)
    for mode in WriteMode:
        replica = replica_database(spark, estate, core.specs)
        before = replica.read("replica_accounts")
        cols = "account_id" if mode is WriteMode.DELETE else "account_id, handle, display_name"
        report, failures = job_logs(replica, f"empty-{mode.word}")
        result = run_job(spark, CopyJob(
            table="replica_accounts", mode=mode, source=core, destination=replica,
            query=f"SELECT {cols} FROM accounts WHERE 1 = 0",
            report_path=report, failure_path=failures))
        after = result.table
        rows.append((
            mode.value, after.count(),
            after.exceptAll(before).count(),
            spark.read.text(report).count(),
            spark.read.text(failures).count()))
    return spark.createDataFrame(
        rows, "mode string, rows_after bigint, changed_rows bigint, report_lines bigint, "
              "failure_lines bigint")


def reapply_batch_idempotent(spark: SparkSession, estate: str) -> DataFrame:
    """The upsert batch applied twice in a row gives the same table as once."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    for _ in range(2):
        result = run_job(spark, CopyJob(
            table="replica_accounts", mode=WriteMode.INSERT_OR_UPDATE, source=core,
            destination=replica, query=EU_CENTRAL_BATCH))
    return result.table


def bind_by_name(spark: SparkSession, estate: str) -> DataFrame:
    """Reordered, differently cased query columns bind to the replica's columns by name."""
    return apply_to_replica(
        spark, estate, WriteMode.UPDATE,
        "SELECT region AS REGION, handle AS Handle, account_id AS Account_Id "
        "FROM accounts WHERE region = 'ap-east'").table


def carry_nulls(spark: SparkSession, estate: str) -> DataFrame:
    """Untyped NULLs fit any column and overwrite existing values in UPDATE mode."""
    return apply_to_replica(
        spark, estate, WriteMode.UPDATE,
        "SELECT account_id, NULL AS email, NULL AS birth_date, NULL AS tags "
        "FROM accounts WHERE region = 'sa-east'").table


def carry_json_text(spark: SparkSession, estate: str) -> DataFrame:
    """Account settings written into the replica's JSON column: valid text is kept as it is,
    invalid text is rejected. One row per account with its outcome and the stored text."""
    result = apply_to_replica(spark, estate, WriteMode.UPDATE,
                              "SELECT account_id, settings FROM accounts")
    outcomes = result.outcomes.select(
        F.col("_q0").alias("account_id"),
        F.coalesce("_reason", F.lit(APPLIED)).alias("outcome"))
    stored = result.table.select(F.col("account_id").alias("_key"),
                                 F.col("settings").alias("stored_settings"))
    joined = outcomes.join(stored, outcomes.account_id.eqNullSafe(stored._key), "left")
    return joined.select(
        "account_id", "outcome",
        F.when(F.col("outcome") == "NOT_FOUND", F.lit(None).cast("string"))
        .otherwise(F.col("stored_settings")).alias("stored_settings"))


def repeated_keys_update(spark: SparkSession, estate: str) -> DataFrame:
    """An UPDATE batch repeating a key leaves exactly one row per key, with one of its values."""
    core = core_database(spark, estate)
    return run_job(spark, CopyJob(
        table="accounts", mode=WriteMode.UPDATE, source=core, destination=core,
        query="SELECT account_id, display_name FROM account_imports "
              "WHERE account_id IS NOT NULL")).table


def insert_repeated_keys(spark: SparkSession, estate: str) -> DataFrame:
    """Import rows inserted into accounts: per key, one row gets in if the key is new."""
    core = core_database(spark, estate)
    result = run_job(spark, CopyJob(
        table="accounts", mode=WriteMode.INSERT, source=core, destination=core,
        query="SELECT account_id, handle, display_name, received_at AS created_at "
              "FROM account_imports WHERE account_id IS NOT NULL AND handle IS NOT NULL"))
    return (result.outcomes.groupBy(F.col("_q0").alias("account_id"))
            .agg(F.count(F.lit(1)).alias("attempted"),
                 F.count_if(F.col("_reason").isNull()).alias("inserted"))
            .select("account_id", "attempted", "inserted",
                    (F.col("attempted") - F.col("inserted")).alias("rejected")))


__all__ = [
    "APPLIED", "apply_to_replica", "mode_delete", "mode_insert", "mode_replace", "mode_update",
    "mode_upsert", "outcome_counts", "empty_batch_noop", "reapply_batch_idempotent",
    "bind_by_name", "carry_nulls", "carry_json_text", "repeated_keys_update",
    "insert_repeated_keys", "rejected_rows_insert", "rejected_rows_update",
]
