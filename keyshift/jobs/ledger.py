"""Jobs on the ledger: account states at posting time, and monthly statements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.jobs.common import ACCOUNT_HISTORY, core_database, empty_database, job_logs
from keyshift.plans.job import CopyJob, run_job
from keyshift.sources.asof import DAY, states_at
from keyshift.spec import APPLIED, TableSpec, WriteMode

DISPUTE_COLUMNS = ("handle", "region", "balance", "credit_limit", "is_active")

# statement column: the ledger column whose values it lists
STATEMENT_LISTS = {
    "entry_nos": "entry_no", "amounts": "amount", "posted_ats": "posted_at",
    "value_dates": "value_date", "memos": "memo", "ref_hashes": "ref_hash", "metas": "meta",
}

STATE_AT_POSTING_SQL = """
SELECT l.account_id, l.entry_no, l.posted_at,
       CASE WHEN v.account_id IS NULL THEN 'unknown' WHEN v.deleted THEN 'deleted' ELSE 'live' END
           AS account_state,
       v.commit_ts AS changed_at, v.handle, v.region, v.balance, v.credit_limit, v.is_active
FROM ledger_entries l
LEFT JOIN account_versions v ON v.account_id = l.account_id AND v.commit_ts <= l.posted_at
QUALIFY row_number() OVER (PARTITION BY l.account_id, l.entry_no
                           ORDER BY v.commit_ts DESC NULLS LAST, v.change_seq DESC) = 1
"""

MONTHLY_STATEMENTS_SQL = """
SELECT account_id, CAST(date_trunc('month', posted_at) AS DATE) AS month,
       CASE WHEN bool_and(coalesce(json_valid(meta), true)) THEN 'applied' ELSE 'BAD_VALUE' END
           AS outcome,
       list(entry_no ORDER BY entry_no) AS entry_nos, list(amount ORDER BY entry_no) AS amounts,
       list(posted_at ORDER BY entry_no) AS posted_ats,
       list(value_date ORDER BY entry_no) AS value_dates, list(memo ORDER BY entry_no) AS memos,
       list(ref_hash ORDER BY entry_no) AS ref_hashes, list(meta ORDER BY entry_no) AS metas
FROM ledger_entries GROUP BY ALL
"""


def ledger_state_at_posting(spark: SparkSession, estate: str) -> DataFrame:
    """For disputes and audits: every ledger entry with its account's state when it was posted.

    The state is ``live``, ``deleted``, or ``unknown`` where the account's history starts later.
    """
    core = core_database(spark, estate)
    entries = core.read("ledger_entries").select("account_id", "entry_no", "posted_at")
    found = states_at(entries, "posted_at", core.read("account_versions"),
                      replace(ACCOUNT_HISTORY, image=DISPUTE_COLUMNS))
    state = (F.when(F.col("state").isNull(), "unknown").when(F.col("state.deleted"), "deleted")
             .otherwise("live"))
    return found.select(
        "account_id", "entry_no", "posted_at", state.alias("account_state"),
        F.col("state.commit_ts").alias("changed_at"),
        *[F.when(state == "live", F.col(f"state.{c}")).alias(c) for c in DISPUTE_COLUMNS])


def monthly_statements(entries: DataFrame) -> DataFrame:
    """Ledger entries folded to one row per account and month (UTC), listed by entry number."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / DAY).cast("int"))
    folded = entries.groupBy("account_id", F.trunc(day, "month").alias("month")).agg(
        F.array_sort(F.collect_list(F.struct(*STATEMENT_LISTS.values()))).alias("_entries"))
    return folded.select("account_id", "month", *[
        F.col(f"_entries.{c}").alias(name) for name, c in STATEMENT_LISTS.items()])


def build_monthly_statements(spark: SparkSession, estate: str) -> DataFrame:
    """Monthly statements inserted into a new table whose ``metas`` are arrays of JSON.

    Returns every attempted row with its ``outcome``; statements with invalid JSON are rejected
    and logged.
    """
    batch = monthly_statements(core_database(spark, estate).read("ledger_entries"))
    spec = TableSpec.from_schema("statements", T.StructType(batch.schema.fields),
                                 ("account_id", "month"), json_columns=("metas",))
    target = empty_database(spark, {spec.name: spec}, [spec.name], "statements")
    report, failures = job_logs(target, "build-statements")
    result = run_job(spark, CopyJob(
        table=spec.name, mode=WriteMode.INSERT, destination=target, batch=batch,
        report_path=report, failure_path=failures))
    rows = result.outcomes.select(
        F.coalesce("_reason", F.lit(APPLIED)).alias("outcome"),
        *[F.col(f"_q{i}").alias(name) for i, name in enumerate(result.labels)])
    return rows.select("account_id", "month", "outcome", *STATEMENT_LISTS)
