"""Account feeds applied as streams: the change log into the replica, the import feed and
closure requests into accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.convert import strip_space
from keyshift.jobs.common import (
    ACCOUNT_HISTORY, SHARED_COLUMNS, core_database, replica_database)
from keyshift.jobs.imports import convert_imports
from keyshift.plans.job import CopyJob, run_job
from keyshift.sources.database import Database
from keyshift.sources.history import latest_changes
from keyshift.spec import WriteMode
from keyshift.streaming.apply import run_stream

APPLIED_VERSIONS = "_applied_versions"


def _stream_of(spark: SparkSession, db: Database, table: str, files_per_batch: int = 100):
    path = db.location(table).rstrip("/")
    schema = db.read(table).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.getFileStatus(place).isDirectory():
        # a table kept as a single file: watch its folder for that file name
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def apply_change_batch(spark: SparkSession, replica: Database, changes: DataFrame,
                       batch: tuple[str, int], logs: str) -> None:
    """Apply one micro-batch of account changes to the replica.

    Per key only the newest change of the batch counts, and only if it is newer by
    (commit_ts, change_seq) than the newest change already applied, so late or repeated
    records never undo newer ones. Upserts and deletes are two jobs; the applied versions are
    then recorded.
    """
    latest = latest_changes(changes, ACCOUNT_HISTORY)
    if replica.exists(APPLIED_VERSIONS):
        seen = replica.read(APPLIED_VERSIONS).select(
            F.col("account_id").alias("_a"), F.col("commit_ts").alias("_t"),
            F.col("change_seq").alias("_s"))
        newer = (latest.join(seen, latest.account_id == seen._a, "left")
                 .where(F.col("_a").isNull()
                        | (F.struct("commit_ts", "change_seq") > F.struct("_t", "_s")))
                 .drop("_a", "_t", "_s"))
    else:
        seen, newer = None, latest
    newer = newer.persist()
    try:
        live = newer.where(~F.col("deleted")).select(*SHARED_COLUMNS)
        dead = newer.where(F.col("deleted")).select("account_id")
        run_job(spark, CopyJob(table="replica_accounts", mode=WriteMode.INSERT_OR_UPDATE,
                               destination=replica, batch=live, report_path=f"{logs}/upsert/report",
                               failure_path=f"{logs}/upsert/failures"))
        run_job(spark, CopyJob(table="replica_accounts", mode=WriteMode.DELETE,
                               destination=replica, batch=dead, report_path=f"{logs}/delete/report",
                               failure_path=f"{logs}/delete/failures"))
        versions = newer.select("account_id", "commit_ts", "change_seq")
        if seen is not None:
            old = replica.read(APPLIED_VERSIONS).join(versions.select("account_id"),
                                                       "account_id", "left_anti")
            versions = old.unionByName(versions)
        replica.publish(APPLIED_VERSIONS, versions, batch)
    finally:
        newer.unpersist()


def replicate_changes(spark: SparkSession, changes: DataFrame, replica: Database,
                      checkpoint: str) -> None:
    """Drain a streaming DataFrame of account changes into the replica."""
    run_stream(changes, replica, APPLIED_VERSIONS, "apply_changes",
               lambda df, batch, logs: apply_change_batch(spark, replica, df, batch, logs),
               checkpoint)


def stream_apply_changes(spark: SparkSession, estate: str) -> DataFrame:
    """The account change log replicated continuously into the replica; the newest change
    of each key by commit time decides, whatever the arrival order."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    replicate_changes(spark, _stream_of(spark, core, "account_versions"), replica,
                      f"{replica.warehouse}/_checkpoints/apply_changes")
    return replica.read("replica_accounts")


def import_accounts(spark: SparkSession, feed: DataFrame, core: Database, checkpoint: str) -> None:
    """Drain a streaming DataFrame of import rows into accounts."""
    def handle(rows: DataFrame, batch: tuple[str, int], logs: str) -> None:
        run_job(spark, CopyJob(table="accounts", mode=WriteMode.INSERT, destination=core,
                               batch=convert_imports(rows), valid_column="_convertible",
                               report_path=f"{logs}/report", failure_path=f"{logs}/failures",
                               stream_batch=batch))

    run_stream(feed, core, "accounts", "import_feed", handle, checkpoint)


def stream_import_feed(spark: SparkSession, estate: str) -> DataFrame:
    """The account import feed inserted into accounts as it arrives."""
    core = core_database(spark, estate)
    import_accounts(spark, _stream_of(spark, core, "account_imports"), core,
                    f"{core.warehouse}/_checkpoints/import_feed")
    return core.read("accounts")


def delete_closed(spark: SparkSession, requests: DataFrame, core: Database,
                  checkpoint: str) -> None:
    """Drain a streaming DataFrame of closure requests, deleting the approved accounts."""
    def handle(rows: DataFrame, batch: tuple[str, int], logs: str) -> None:
        approved = F.lower(strip_space(F.col("status"))) == "approved"
        keys = rows.where(approved & F.col("account_id").isNotNull()).select("account_id")
        run_job(spark, CopyJob(table="accounts", mode=WriteMode.DELETE, destination=core,
                               batch=keys, report_path=f"{logs}/report",
                               failure_path=f"{logs}/failures", stream_batch=batch))

    run_stream(requests, core, "accounts", "closure_deletes", handle, checkpoint)


def stream_closure_deletes(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts deleted as closure requests are approved, reading the requests as a stream."""
    core = core_database(spark, estate)
    delete_closed(spark, _stream_of(spark, core, "closure_requests"), core,
                  f"{core.warehouse}/_checkpoints/closure_deletes")
    return core.read("accounts")
