"""Mutation reports, failure logs and previews of the eu-central INSERT job into the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.jobs.common import core_database, job_logs, replica_database
from keyshift.jobs.modes import EU_CENTRAL_BATCH
from keyshift.operators.report import line_of as mutation_line_of
from keyshift.operators.report import render_batch
from keyshift.plans.job import CopyJob, run_job
from keyshift.sources.query import run_source_query
from keyshift.spec import WriteMode


def render_mutations(spark: SparkSession, estate: str) -> DataFrame:
    """Each batch row with its rendered INSERT line; the destination is never read."""
    batch = run_source_query(core_database(spark, estate), EU_CENTRAL_BATCH).df
    line = mutation_line_of(batch, "replica_accounts", WriteMode.INSERT)
    return batch.select("account_id", line.alias("line"))


def _insert_job(spark: SparkSession, estate: str, *, dry_run: bool):
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    report, failures = job_logs(replica, "eu-central-insert")
    run_job(spark, CopyJob(
        table="replica_accounts", mode=WriteMode.INSERT, source=core, destination=replica,
        query=EU_CENTRAL_BATCH, dry_run=dry_run, report_path=report, failure_path=failures))
    return report, failures


def mutation_report(spark: SparkSession, estate: str) -> DataFrame:
    """The report files of the INSERT job, read back: one line per attempted row."""
    report, _ = _insert_job(spark, estate, dry_run=False)
    return spark.read.text(report).select(F.col("value").alias("line"))


def failure_log(spark: SparkSession, estate: str) -> DataFrame:
    """The failure-log files of the INSERT job, read back: one line per rejected row."""
    _, failures = _insert_job(spark, estate, dry_run=False)
    return spark.read.text(failures).select(F.col("value").alias("line"))


def dry_run_report(spark: SparkSession, estate: str) -> DataFrame:
    """The report of the INSERT job run dry: nothing else is written or read."""
    report, _ = _insert_job(spark, estate, dry_run=True)
    return spark.read.text(report).select(F.col("value").alias("line"))


def sample_report_preview(spark: SparkSession, estate: str, fraction: float = 0.01,
                          seed: int | None = None) -> DataFrame:
    """About ``fraction`` of the dry-run report lines, each kept independently."""
    batch = run_source_query(core_database(spark, estate), EU_CENTRAL_BATCH).df
    lines = render_batch(batch, "replica_accounts", WriteMode.INSERT)
    return lines.sample(withReplacement=False, fraction=fraction, seed=seed)
