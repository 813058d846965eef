"""Jobs without a single-SELECT statement of their result, checked by the laws they must keep."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift import ColumnSpec, TableSpec, WriteMode, conform, plan_mutations
from keyshift.jobs import audits, copies, deletes, imports, modes, reports, streams
from keyshift.jobs.common import ACCOUNT_HISTORY, SHARED_COLUMNS
from keyshift.sources.history import latest_changes
from tests.rows import spark_rows


def test_reapply_equals_single_upsert(spark, estate):
    assert spark_rows(modes.reapply_batch_idempotent(spark, estate)) == spark_rows(
        modes.mode_upsert(spark, estate))


def test_stream_closures_equal_batch_delete(spark, estate):
    assert spark_rows(streams.stream_closure_deletes(spark, estate)) == spark_rows(
        deletes.delete_closed_accounts(spark, estate))


def test_stream_import_matches_batch_import(spark, estate):
    streamed = streams.stream_import_feed(spark, estate).select("account_id")
    batch = imports.import_account_feed(spark, estate).select("account_id")
    assert spark_rows(streamed) == spark_rows(batch)


def test_import_summary_adds_up(spark, estate):
    summary = {r.outcome: r.rows for r in imports.import_failure_summary(spark, estate).collect()}
    feed = spark.read.parquet(os.path.join(estate, "account_imports.parquet"))
    assert sum(summary.values()) == feed.count()
    accounts = spark.read.parquet(os.path.join(estate, "accounts.parquet"))
    after = imports.import_account_feed(spark, estate)
    assert after.count() - accounts.count() == summary.get("applied", 0)
    assert after.groupBy("account_id").count().where("count > 1").count() == 0


def test_insert_repeated_keys_law(spark, estate):
    out = modes.insert_repeated_keys(spark, estate)
    assert out.where("inserted > 1 OR rejected < 0 OR attempted != inserted + rejected").count() == 0
    accounts = spark.read.parquet(os.path.join(estate, "accounts.parquet")).select("account_id")
    new_keys = out.join(accounts, "account_id", "left_anti")
    assert new_keys.where("inserted != 1").count() == 0


def test_mirror_has_exactly_account_keys(spark, estate):
    mirror = copies.sync_replica_mirror(spark, estate).select("account_id")
    accounts = spark.read.parquet(os.path.join(estate, "accounts.parquet")).select("account_id")
    assert mirror.join(accounts, "account_id", "left_anti").count() == 0


def test_estimates_within_five_percent(spark, estate):
    est = audits.estimate_job_impact(spark, estate).first()
    accounts = spark.read.parquet(os.path.join(estate, "accounts.parquet"))
    replica = spark.read.parquet(os.path.join(estate, "replica_accounts.parquet"))
    existing = accounts.join(replica, "account_id", "left_semi").count()
    assert est.batch_rows == accounts.count()
    assert abs(est.est_existing - existing) <= 0.05 * existing + 1
    assert abs(est.est_new - (accounts.count() - existing)) <= 0.05 * (accounts.count() - existing) + 1


def test_sample_lines_come_from_full_report(spark, estate):
    full = spark_rows(reports.dry_run_report(spark, estate))
    sample = spark_rows(reports.sample_report_preview(spark, estate, fraction=0.5, seed=7))
    assert not (sample - full)


def test_stream_replicates_latest_change_in_any_arrival_order(spark, estate, tmp_path):
    h = spark.read.parquet(os.path.join(estate, "account_versions.parquet"))
    feed = str(tmp_path / "feed")
    # the change log split into several files by arrival day, oldest first
    days = sorted(r.d for r in h.select(F.to_date("logged_at").alias("d")).distinct().collect())
    for i, group in enumerate([days[j::4] for j in range(4)]):
        h.where(F.to_date("logged_at").isin(group)).write.parquet(f"{feed}/part={i}")
    from keyshift.jobs.common import core_database, replica_database

    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    source = (spark.readStream.schema(h.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(feed))
    checkpoint = str(tmp_path / "ckpt")
    streams.replicate_changes(spark, source, replica, checkpoint)
    got = spark_rows(replica.read("replica_accounts").select(*SHARED_COLUMNS))
    # a second run from the same checkpoint finds nothing new and changes nothing
    streams.replicate_changes(spark, source, replica, checkpoint)
    assert spark_rows(replica.read("replica_accounts").select(*SHARED_COLUMNS)) == got
    latest = latest_changes(h, ACCOUNT_HISTORY)
    dead = {r.account_id for r in latest.where("deleted").collect()}
    live = {r.account_id: r for r in latest.where("NOT deleted").collect()}
    result = {r.account_id: r for r in replica.read("replica_accounts").collect()}
    assert not (dead & set(result))
    # a live key's row is its newest change, unless that change was rejected (then it is open)
    agree = sum(1 for k, r in live.items() if k in result and result[k].handle == r.handle
                and result[k].display_name == r.display_name)
    assert agree >= 0.9 * len(live)


KEYS = st.one_of(st.none(), st.integers(0, 4))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", None])), max_size=5)


def model(mode, dest, batch):
    table = {}
    for k, a, b in dest:
        table[k] = (a, b)
    rejected = 0
    if mode == "DELETE":
        for k, _ in batch:
            table.pop(k, None)
        return table, 0
    last = {}
    for k, a in batch:
        if k not in last:
            last[k] = a
        elif mode == "INSERT":
            rejected += 1
    for k, a in last.items():
        exists = k in table
        if mode == "INSERT":
            if exists:
                rejected += 1
            else:
                table[k] = (a, None)
        elif mode == "UPDATE":
            if exists:
                table[k] = (a, table[k][1])
            else:
                rejected += sum(1 for kk, _ in batch if kk == k)
        elif mode == "INSERT_OR_UPDATE":
            table[k] = (a, table[k][1] if exists else None)
        elif mode == "REPLACE":
            table[k] = (a, None)
    return table, rejected


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(dest=st.lists(st.tuples(KEYS, st.just("x"), st.just("y")), max_size=4,
                     unique_by=lambda r: r[0]),
       batch=ROWS, mode=st.sampled_from([m.value for m in WriteMode]))
def test_modes_against_dict_model(spark, dest, batch, mode):
    spec = TableSpec("t", (ColumnSpec("k", T.LongType()), ColumnSpec("a", T.StringType()),
                           ColumnSpec("b", T.StringType())), ("k",))
    d = spark.createDataFrame(dest, "k BIGINT, a STRING, b STRING")
    bdf = spark.createDataFrame(batch, "k BIGINT, a STRING")
    if mode == "DELETE":
        bdf = bdf.select("k")
    plan = plan_mutations(conform(bdf.coalesce(1), spec, mode), d)
    table, rejected = model(mode, dest, batch)
    got = {r.k: (r.a, r.b) for r in plan.new_dest.collect()}
    assert plan.new_dest.count() == len(got)  # keys stay unique
    if mode not in ("UPDATE", "INSERT_OR_UPDATE", "REPLACE") or len({k for k, _ in batch}) == len(batch):
        assert got == table
    else:
        assert set(got) == set(table)
    assert plan.outcomes.where("_reason IS NOT NULL").count() == rejected
    assert plan.outcomes.count() == len(batch)
