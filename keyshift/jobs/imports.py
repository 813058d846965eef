"""The raw account import feed: exact conversion of its text fields and its INSERT into accounts.

``balance_text`` must be an optional minus sign, digits and optionally a point with one to nine
digits, within DECIMAL(38,9), after trimming; ``is_active_text`` must be 'true' or 'false',
ignoring case and surrounding white space. NULL or blank text converts to NULL. Nothing is ever
rounded: a value that does not convert exactly makes its row ``BAD_VALUE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.convert import boolean_from_text, decimal_from_text
from keyshift.jobs.common import core_database, job_logs
from keyshift.operators.conform import SOURCE_LINE
from keyshift.plans.job import CopyJob, JobResult, run_job
from keyshift.spec import APPLIED, WriteMode


def convert_imports(imports: DataFrame) -> DataFrame:
    """Feed rows as account rows, plus ``_convertible`` (both text fields converted) and the feed
    row as JSON, which lets a rejected row be repaired from the failure log."""
    balance, balance_ok = decimal_from_text(F.col("balance_text"))
    active, active_ok = boolean_from_text(F.col("is_active_text"))
    return imports.select(
        "account_id", "handle", "display_name", "email",
        balance.alias("balance"), active.alias("is_active"), "settings", "tags",
        F.col("received_at").alias("created_at"),
        (balance_ok & active_ok).alias("_convertible"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(SOURCE_LINE))


def convert_import_values(spark: SparkSession, estate: str) -> DataFrame:
    """Each feed row's balance and is_active converted, with BAD_VALUE where either fails."""
    imports = core_database(spark, estate).read("account_imports")
    balance, balance_ok = decimal_from_text(F.col("balance_text"))
    active, active_ok = boolean_from_text(F.col("is_active_text"))
    return imports.select(
        "import_id",
        F.when(balance_ok, balance).alias("balance"),
        F.when(active_ok, active).alias("is_active"),
        F.when(~(balance_ok & active_ok), F.lit("BAD_VALUE")).alias("error"))


def run_import(spark: SparkSession, estate: str) -> JobResult:
    core = core_database(spark, estate)
    report, failures = job_logs(core, "import-feed")
    return run_job(spark, CopyJob(
        table="accounts", mode=WriteMode.INSERT, destination=core,
        batch=convert_imports(core.read("account_imports")), valid_column="_convertible",
        report_path=report, failure_path=failures))


def import_account_feed(spark: SparkSession, estate: str) -> DataFrame:
    """The feed inserted into accounts; bad or conflicting rows go to the failure log."""
    return run_import(spark, estate).table


def import_failure_summary(spark: SparkSession, estate: str) -> DataFrame:
    """Feed rows per outcome of the import: applied, BAD_VALUE or ALREADY_EXISTS."""
    result = run_import(spark, estate)
    return (result.outcomes.groupBy(F.coalesce("_reason", F.lit(APPLIED)).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))

LATEST_LINES_SQL = """
WITH winners AS (
    SELECT * FROM account_imports WHERE account_id IS NOT NULL AND handle IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id
                               ORDER BY received_at DESC, import_id DESC) = 1)
SELECT coalesce(w.account_id, a.account_id) AS account_id,
    CASE WHEN w.account_id IS NULL THEN a.handle ELSE w.handle END AS handle,
    CASE WHEN w.account_id IS NULL THEN a.display_name ELSE w.display_name END AS display_name,
    CASE WHEN w.account_id IS NULL THEN a.email ELSE w.email END AS email,
    a.balance, a.credit_limit, a.is_active, a.avatar, a.settings,
    CASE WHEN w.account_id IS NULL THEN a.tags ELSE w.tags END AS tags, a.login_days,
    coalesce(a.created_at, w.received_at) AS created_at,
    CASE WHEN w.account_id IS NULL THEN a.updated_at ELSE w.received_at END AS updated_at,
    a.birth_date, a.region
FROM accounts a FULL JOIN winners w ON a.account_id = w.account_id
"""


def apply_latest_feed_lines(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts brought up to date from the feed, where an account's latest line wins."""
    core = core_database(spark, estate)
    known = core.read("accounts").select("account_id", F.col("created_at").alias("_created"))
    lines = core.read("account_imports").join(known, "account_id", "left").select(
        "account_id", "handle", "display_name", "email", "tags",
        F.col("received_at").alias("updated_at"),
        F.coalesce("_created", "received_at").alias("created_at"), "received_at", "import_id")
    report, failures = job_logs(core, "latest-lines")
    return run_job(spark, CopyJob(
        table="accounts", mode=WriteMode.INSERT_OR_UPDATE, destination=core, batch=lines,
        latest_by=("received_at", "import_id"), report_path=report, failure_path=failures)).table
