"""Jobs and streams that are stopped, run again, or compete for a table."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift import (
    BatchStats, ColumnSpec, CopyJob, Database, TableSpec, conform, plan_mutations, run_job)
from keyshift.jobs import copies, deletes, streams
from keyshift.jobs.oracles import COMPETING_JOBS_SQL
from keyshift.session import scratch_path
from keyshift.sources.database import ChangedMeanwhile
from keyshift.spec import WriteMode
from tests.rows import assert_same_rows, spark_rows

ACCOUNTS = "account_id BIGINT, handle STRING, balance DECIMAL(38,9), created_at TIMESTAMP"
FEED = ("account_id BIGINT, handle STRING, display_name STRING, email STRING, balance_text STRING, "
        "is_active_text STRING, settings STRING, tags ARRAY<STRING>, received_at TIMESTAMP")
IMPORTED = ("account_id BIGINT, handle STRING, display_name STRING, email STRING, "
            "balance DECIMAL(38,9), is_active BOOLEAN, settings STRING, tags ARRAY<STRING>, "
            "created_at TIMESTAMP")


def table_spec(name, ddl, spark, required=()):
    fields = spark.createDataFrame([], ddl).schema.fields
    return TableSpec(name, tuple(ColumnSpec(f.name, f.dataType, nullable=f.name not in required)
                                 for f in fields), ("account_id",))


def accounts_database(spark, warehouse):
    db = Database(spark, "core", warehouse)
    db.declare(table_spec("accounts", IMPORTED, spark, ("account_id", "handle")), create=True)
    return db


def feed_files(spark, folder):
    # made-up import rows: 1 and 2 are good, one balance does not convert, one key comes again
    rows = [[(1, "a", "12.50"), (3, "c", "12,5")], [(2, "b", None), (1, "again", "7")]]
    for part in rows:
        full = [(k, h, None, None, b, "true", None, None, datetime(2025, 1, 1)) for k, h, b in part]
        spark.createDataFrame(full, FEED).coalesce(1).write.mode("append").parquet(folder)
    return (spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(folder))


def logged(spark, db, what):
    return sorted(r.value for r in spark.read.text(f"{db.warehouse}/_logs/*/*/{what}").collect())


@pytest.mark.parametrize("after_switch", [False, True])
def test_import_stream_resumes_without_repeats(spark, tmp_path, monkeypatch, after_switch):
    feed = feed_files(spark, str(tmp_path / "feed"))
    warehouse, checkpoint = scratch_path(spark, "core"), str(tmp_path / "checkpoint")
    switch = Database.repoint

    def stopped(self, table, path, replaces=None):
        if after_switch:
            switch(self, table, path, replaces)
        raise RuntimeError("stopped")

    db = accounts_database(spark, warehouse)
    monkeypatch.setattr(Database, "repoint", stopped)
    with pytest.raises(Exception, match="stopped"):
        streams.import_accounts(spark, feed, db, checkpoint)
    monkeypatch.setattr(Database, "repoint", switch)

    again = accounts_database(spark, warehouse)
    streams.import_accounts(spark, feed, again, checkpoint)
    handles = {r.account_id: r.handle for r in again.read("accounts").collect()}
    assert set(handles) == {1, 2} and again.read("accounts").count() == 2
    assert len(logged(spark, again, "report")) == 4
    failures = logged(spark, again, "failures")
    assert [line.split(" ", 1)[0] for line in failures] == ["ALREADY_EXISTS", "BAD_VALUE"]
    assert json.loads(failures[1].split(" ", 1)[1])["balance_text"] == "12,5"


def test_database_opened_again_and_competing_jobs(spark):
    warehouse = scratch_path(spark, "shared")
    spec = table_spec("accounts", ACCOUNTS, spark)

    def opened(cls=Database):
        db = cls(spark, "shared", warehouse)
        db.declare(spec, create=True)
        return db

    def insert(db, key):
        batch = spark.createDataFrame([(key, "x")], "account_id BIGINT, handle STRING")
        return run_job(spark, CopyJob(table="accounts", mode="INSERT", destination=db, batch=batch))

    class Overtaken(Database):
        def write_version(self, table, df, batch=None):
            path = super().write_version(table, df, batch)
            if self.exists(table):
                insert(opened(), 2)
            return path

    insert(opened(), 1)
    assert [r.account_id for r in opened().read("accounts").collect()] == [1]
    with pytest.raises(ChangedMeanwhile):
        insert(opened(Overtaken), 3)
    assert sorted(r.account_id for r in opened().read("accounts").collect()) == [1, 2]


def test_repeated_keys_are_settled_on_narrow_rows(spark, tmp_path):
    spec = TableSpec("t", (ColumnSpec("k", T.LongType()), ColumnSpec("wide", T.StringType())), ("k",))
    rows = spark.range(20).select((F.col("id") % 15).alias("k"), F.lit("text").alias("wide"))
    seen = []

    def keep(df):
        seen.append(df._jdf.queryExecution().optimizedPlan().toString())
        path = str(tmp_path / f"kept{len(seen)}")
        df.write.parquet(path)
        return spark.read.parquet(path), BatchStats(5, 100, 0)

    c = conform(rows, spec, WriteMode.INSERT)
    c.df.write.parquet(str(tmp_path / "batch"))
    c.df = spark.read.parquet(str(tmp_path / "batch"))
    dest = spark.createDataFrame([(100, "old")], "k BIGINT, wide STRING")
    plan = plan_mutations(c, dest, None, keep)
    assert len(seen) == 1 and "_d1" not in seen[0].split("Relation")[0]
    assert "Exchange hashpartitioning" not in plan.new_dest._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(plan.new_dest.groupBy().count()) == {(16,): 1}


def test_competing_jobs_lose_nothing(spark, estate):
    assert_same_rows(deletes.apply_competing_jobs(spark, estate), COMPETING_JOBS_SQL, estate)


def test_counts_beside_the_report(spark, estate):
    counts = {r.outcome: r.rows for r in copies.copy_with_report_counts(spark, estate).collect()}
    accounts = spark.read.parquet(f"{estate}/accounts.parquet")
    replica = spark.read.parquet(f"{estate}/replica_accounts.parquet")
    assert sum(counts.values()) == accounts.count()
    assert counts["applied"] <= accounts.join(replica, "account_id", "left_anti").count()
    assert counts["applied"] > 0 and counts["ALREADY_EXISTS"] > 0
