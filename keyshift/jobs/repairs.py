"""Repairs of accounts: mistaken jobs and bad periods undone, single values set right in place."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.jobs.common import ACCOUNT_HISTORY, ACCOUNT_IMAGE, core_database, job_logs
from keyshift.jobs.history import RECOVERY_TIME
from keyshift.plans.job import CopyJob, JobResult, run_job, stage
from keyshift.sources.database import Database
from keyshift.sources.history import parse_read_time, periods, state_in
from keyshift.spec import WriteMode

BAD_PERIOD_END = "2026-04-01T00:00:00Z"

BLANKED = "SELECT account_id, NULL AS email, NULL AS balance FROM accounts WHERE region = 'eu-west'"
RESTORED = "SELECT account_id, email, balance FROM accounts WHERE region = 'eu-west'"
APPROVED = (r"SELECT account_id FROM closure_requests "
            r"WHERE lower(regexp_replace(status, r'^\s+|\s+$', '')) = 'approved'")
NAN_LIMITS = "SELECT account_id, NULL AS credit_limit FROM accounts WHERE isnan(credit_limit)"

UNDONE_PERIOD_SQL = f"""
WITH changed AS (
    SELECT account_id FROM account_versions GROUP BY account_id
    HAVING count(*) FILTER (commit_ts > '2026-03-01' AND commit_ts <= '2026-04-01') > 0
       AND max(commit_ts) <= '2026-04-01'),
states AS (
    SELECT * FROM account_versions WHERE commit_ts <= '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY commit_ts DESC, change_seq DESC) = 1),
restored AS (
    SELECT * FROM states SEMI JOIN changed USING (account_id)
    WHERE NOT deleted AND handle IS NOT NULL AND created_at IS NOT NULL),
refused AS (
    SELECT account_id FROM states SEMI JOIN changed USING (account_id)
    WHERE NOT deleted AND (handle IS NULL OR created_at IS NULL))
SELECT account_id, {', '.join(ACCOUNT_IMAGE)} FROM restored
UNION ALL
SELECT account_id, {', '.join(ACCOUNT_IMAGE)} FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM changed)
   OR account_id IN (SELECT account_id FROM refused)
"""

REPAIRED_LIMITS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit)
FROM accounts
"""

TIMELINE_SQL = f"""
WITH changes AS (
    SELECT * FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY account_id, commit_ts ORDER BY change_seq DESC) = 1),
states AS (
    SELECT *, struct_pack(deleted, {', '.join(ACCOUNT_IMAGE)}) AS state FROM changes),
turns AS (
    SELECT *, lag(state) OVER (PARTITION BY account_id ORDER BY commit_ts) AS earlier FROM states
    QUALIFY earlier IS NULL OR earlier IS DISTINCT FROM state),
ended AS (
    SELECT *, lead(commit_ts) OVER (PARTITION BY account_id ORDER BY commit_ts) AS valid_to
    FROM turns)
SELECT account_id, commit_ts AS valid_from, valid_to, {', '.join(ACCOUNT_IMAGE)}
FROM ended WHERE NOT deleted
"""


def _in_place(core: Database, job: str, mode: WriteMode, query: str,
              as_of: datetime | None = None) -> JobResult:
    report, failures = job_logs(core, job)
    return run_job(core.spark, CopyJob(
        table="accounts", mode=mode, source=core, destination=core, query=query, as_of=as_of,
        report_path=report, failure_path=failures))


def undo_mistaken_job(spark: SparkSession, estate: str) -> DataFrame:
    """A mistaken UPDATE taken back, although accounts were deleted after it.

    The old values come from the history that the jobs leave. Returns every change that the mistake
    (1), the deletion (2) and the cure (3) added to it.
    """
    core = core_database(spark, estate)
    history = core.start_history("accounts", "account_changes")
    before = datetime.now(timezone.utc)
    jobs = [("mistake", WriteMode.UPDATE, BLANKED, None),
            ("closures", WriteMode.DELETE, APPROVED, None),
            ("cure", WriteMode.UPDATE, RESTORED, before)]
    times = []
    for number, job in enumerate(jobs, 1):
        if _in_place(core, *job).new_version is not None:
            times.append((number, core.committed_at("accounts")))
    named = spark.createDataFrame(times, "job bigint, commit_ts timestamp")
    return (core.read(history.table).join(F.broadcast(named), "commit_ts")
            .select("job", "account_id", "deleted", *ACCOUNT_IMAGE))


def undo_changes(core: Database, start: datetime, end: datetime) -> DataFrame:
    """Take accounts back to their state at ``start`` where their last change was committed after
    it and up to ``end``.

    Accounts changed again after ``end`` are left alone and listed in the table
    ``accounts_left_alone``. One pass over the history finds all three groups.
    """
    commit, order = F.col("commit_ts"), ACCOUNT_HISTORY.order
    image = F.struct("deleted", *ACCOUNT_IMAGE)
    within = (commit > F.lit(start)) & (commit <= F.lit(end))
    # changes without an order do not count, so the state is that of the last change up to the start
    found = core.read("account_versions").groupBy("account_id").agg(
        F.max_by(image, F.when(commit <= F.lit(start), order)).alias("state"),
        F.bool_or(within).alias("changed"), F.bool_or(commit > F.lit(end)).alias("again"))
    changed, _ = stage(core.spark, found.where("changed"), "changed-accounts")
    core.publish("accounts_left_alone", changed.where("again").select("account_id"))
    damaged = changed.where("NOT again")
    live = F.coalesce(~F.col("state.deleted"), F.lit(False))
    for mode, batch in (
            (WriteMode.REPLACE, damaged.where(live).select("account_id", *[
                F.col(f"state.{c}").alias(c) for c in ACCOUNT_IMAGE])),
            (WriteMode.DELETE, damaged.where(~live).select("account_id"))):
        report, failures = job_logs(core, f"undo-{mode.word}")
        result = run_job(core.spark, CopyJob(
            table="accounts", mode=mode, destination=core, batch=batch, report_path=report,
            failure_path=failures))
    return result.table


def undo_changes_between(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts after a bad month is undone, except where they were changed again later."""
    return undo_changes(core_database(spark, estate), parse_read_time(RECOVERY_TIME),
                        parse_read_time(BAD_PERIOD_END))


def repair_nan_credit_limits(spark: SparkSession, estate: str, parts: int = 16) -> DataFrame:
    """Accounts with credit limits of NaN set to NULL.

    The table is divided first, as it would be at full size. The repair then writes only the parts
    that hold such an account.
    """
    core = core_database(spark, estate)
    core.divide("accounts", parts)
    return _in_place(core, "repair-limits", WriteMode.UPDATE, NAN_LIMITS).table


def build_account_timeline(spark: SparkSession, estate: str) -> DataFrame:
    """The history of accounts as a stored table of validity periods."""
    core = core_database(spark, estate)
    return core.publish("account_timeline", periods(core.read("account_versions"), ACCOUNT_HISTORY))


def accounts_at(core: Database, at: datetime) -> DataFrame:
    """The accounts at a past time, read from the stored table of periods."""
    return state_in(core.read("account_timeline"), at)
