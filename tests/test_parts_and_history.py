"""Divided tables, the history that jobs leave, saved states, and reads at one time."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from keyshift import CopyJob, Database, HistorySpec, TableSpec, run_job
from keyshift.session import scratch_path
from keyshift.sources.statements import read_only_plan, tables_read

KIND = "key BIGINT, value STRING, note STRING"
MODES = ["INSERT", "UPDATE", "INSERT_OR_UPDATE", "REPLACE", "DELETE"]


def database(spark, name="parts", **options):
    db = Database(spark, name, scratch_path(spark, name), **options)
    rows = spark.createDataFrame([(i, f"v{i}", None) for i in range(40)], KIND)
    db.declare(TableSpec.from_schema("t", rows.schema, ["key"]))
    db.publish("t", rows)
    return db


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(db, table="t"):
    """The table's files with the time of their last change."""
    parts = db.parts(table).rows.inputFiles()
    return {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in parts}


def apply(spark, db, mode, batch, **options):
    kind = "key BIGINT" if mode == "DELETE" else "key BIGINT, value STRING"
    return run_job(spark, CopyJob(table="t", mode=mode, destination=db,
                                  batch=spark.createDataFrame(batch, kind), **options))


def test_one_key_leaves_all_other_parts_in_place(spark):
    db = database(spark)
    db.divide("t", 8)
    before, reader = files(db), db.read("t")
    old = rows(reader)
    apply(spark, db, "UPDATE", [(7, "new")])
    after = files(db)
    assert len(before) == 8 and len(set(before) - set(after)) == 1
    assert all(before[f] == after[f] for f in set(before) & set(after))
    assert rows(db.read("t")) == sorted([r for r in old if r[0] != 7] + [(7, "new", None)], key=repr)
    assert rows(reader) == old  # a reader that began earlier sees no mix


@pytest.mark.parametrize("mode", MODES)
def test_divided_tables_give_the_same_results(spark, mode):
    batch = [(k,) if mode == "DELETE" else (k, f"n{k}") for k in (3, 3, 5, 39, 40, 41, 41)]
    plain, divided = database(spark), database(spark, "divided")
    divided.divide("t", 5)
    want, got = (apply(spark, db, mode, batch) for db in (plain, divided))
    assert [r[0] for r in rows(got.table)] == [r[0] for r in rows(want.table)]
    assert len(rows(got.table)) == len({r[0] for r in rows(got.table)})
    assert got.counts == want.counts
    again = Database(spark, divided.label, divided.warehouse)
    again.declare(divided.spec("t"))
    assert again.parts("t").count == 5 and rows(again.read("t")) == rows(got.table)


def test_a_job_without_effect_writes_nothing(spark):
    db = database(spark)
    db.divide("t", 4)
    version = db.location("t")
    apply(spark, db, "DELETE", [(1000,)])
    apply(spark, db, "INSERT", [(3, "there already")])
    assert db.location("t") == version


def test_a_large_copy_divides_its_table(spark):
    db = database(spark, part_bytes=500)
    apply(spark, db, "INSERT", [(k, "x" * 50) for k in range(100, 160)])
    assert db.parts("t").count > 3 and db.read("t").count() == 100


@pytest.mark.parametrize("parts", [1, 6])
def test_a_bad_update_is_undone_from_the_history_it_left(spark, parts):
    db = database(spark)
    if parts > 1:
        db.divide("t", parts)
    db.start_history("t", "t_changes")
    apply(spark, db, "INSERT", [(50, "later")])
    before, good = datetime.now(timezone.utc), rows(db.read("t"))
    bad = run_job(spark, CopyJob(table="t", mode="UPDATE", source=db, destination=db,
                                 query="SELECT key, NULL AS value FROM t WHERE key < 90"))
    assert {r.value for r in bad.table.collect()} == {None}
    apply(spark, db, "DELETE", [(1,), (2,), (2000,)])
    cure = run_job(spark, CopyJob(table="t", mode="INSERT_OR_UPDATE", source=db, destination=db,
                                  query="SELECT * FROM t", as_of=before))
    assert rows(cure.table) == good
    assert rows(db.sql("SELECT * FROM t", as_of=before)) == good
    changes = db.read("t_changes").groupBy("commit_ts", "deleted").count().orderBy("commit_ts")
    assert [r["count"] for r in changes.collect()] == [40, 1, 41, 2, 41]


def test_changes_join_an_existing_history_and_survive_a_stop(spark, monkeypatch):
    db = database(spark)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    past = spark.createDataFrame(
        [(i, f"v{i}", None, start, i, False, start) for i in range(40)],
        f"{KIND}, commit_ts TIMESTAMP, change_seq BIGINT, deleted BOOLEAN, logged_at TIMESTAMP")
    db.publish("t_versions", past)
    spec = HistorySpec("t_versions", ("key",), ("value", "note"), logged_at="logged_at")
    db.add_history("t", spec)
    monkeypatch.setattr(Database, "settle", lambda self, table: None)
    apply(spark, db, "UPDATE", [(7, "new")])
    assert db.read("t_versions").count() == 40
    monkeypatch.undo()
    again = Database(spark, db.label, db.warehouse)
    again.declare(db.spec("t"))
    again.add_history("t", spec)
    now = datetime.now(timezone.utc)
    for _ in range(2):
        assert rows(again.sql("SELECT value FROM t WHERE key = 7", as_of=now)) == [("new",)]
    assert again.read("t_versions").count() == 41


def test_saved_states_shorten_reads(spark):
    db = database(spark)
    day = timedelta(days=1)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    # (key, value, day of commit, number, deleted, day of arrival)
    changes = [(1, "a", 0, 1, False, 0), (2, "b", 1, 2, False, 1), (1, None, 2, 3, True, 2),
               (3, "late", 3, 4, False, 9), (2, "c", 6, 5, False, 6), (1, "back", 7, 6, False, 7),
               (4, "old", 1, 7, False, 8), (4, "new", 3, 8, False, 3), (2, "c", 6, 5, False, 6)]
    early = [c for c in changes if c[5] <= 5]

    def publish(some):
        db.publish("t_versions", spark.createDataFrame(
            [(k, v, None, start + c * day, s, d, start + a * day) for k, v, c, s, d, a in some],
            f"{KIND}, commit_ts TIMESTAMP, seq BIGINT, deleted BOOLEAN, logged_at TIMESTAMP"))

    spec = HistorySpec("t_versions", ("key",), ("value", "note"), seq="seq", logged_at="logged_at")
    db.add_history("t", spec)
    publish(changes)
    times = [start + n * day for n in range(10)]
    want = [rows(db.sql("SELECT * FROM t", as_of=t)) for t in times]
    publish(early)
    db.save_state("t", start + 4 * day)
    publish(changes)
    assert [rows(db.sql("SELECT * FROM t", as_of=t)) for t in times] == want
    read = db.changes_until("t", times[8])
    assert "2025-01-05" in read._jdf.queryExecution().executedPlan().toString()
    assert read.count() == 3 + 5  # three keys of the saved state and what came after it


# --- reads at one time ------------------------------------------------------------------------
def test_table_names_come_from_the_parsed_query(spark):
    def named(query):
        return {".".join(n) for n in tables_read(read_only_plan(spark, query))}

    assert named("SELECT * FROM (SELECT 1 AS one) s, Entries l") == {"entries"}
    assert named("SELECT * FROM a JOIN (b x JOIN d.c) ON true") == {"a", "b", "d.c"}
    assert named("SELECT 'copied from a' AS `from b` FROM c -- from d") == {"c"}
    assert named("SELECT (SELECT max(x) FROM a) FROM b WHERE x IN (SELECT 1 FROM c) "
                 "OR EXISTS (SELECT 1 FROM d)") == {"a", "b", "c", "d"}
    assert named("WITH a AS (SELECT * FROM a), b AS (SELECT * FROM a) SELECT * FROM b, c") == {
        "a", "c"}
    assert named("SELECT * FROM (WITH a AS (SELECT 1) SELECT * FROM a) x, a") == {"a"}
    assert named("SELECT * FROM b UNION SELECT * FROM c; -- done") == {"b", "c"}


def test_every_table_of_a_query_needs_a_history(spark):
    db = database(spark)
    db.publish("entries", spark.createDataFrame([(1, "e")], "key BIGINT, entry STRING"))
    db.start_history("t", "t_changes")
    now = datetime.now(timezone.utc)
    for query in ("SELECT * FROM (SELECT 1 AS one) s, entries l",
                  "SELECT * FROM t JOIN (entries l) ON true",
                  f"SELECT * FROM t, {db.qualified('entries')}", f"SELECT * FROM {db.qualified('t')}"):
        with pytest.raises(ValueError, match="keeps no history"):
            db.sql(query, as_of=now)
    assert db.sql("SELECT 'copied from entries' AS x FROM t", as_of=now).count() == 40
    with pytest.raises(ValueError, match="starts after"):
        db.sql("SELECT * FROM t", as_of=now - timedelta(days=1))


# --- a chosen winner --------------------------------------------------------------------------
@pytest.mark.parametrize("mode", MODES[:4])
def test_the_latest_row_of_a_key_wins(spark, mode):
    key = 900 if mode == "INSERT" else 7
    batch = spark.createDataFrame(
        [(key, "early", 1, 9), (key, "latest", 3, 2), (key, "tie", 3, 1), (key, "none", None, 99)],
        "key BIGINT, value STRING, at INT, id INT")
    for order in (batch, batch.orderBy("at"), batch.orderBy("value")):
        db = database(spark)
        done = run_job(spark, CopyJob(table="t", mode=mode, destination=db, batch=order,
                                      latest_by=("at", "id")))
        assert rows(done.table.where(f"key = {key}")) == [(key, "latest", None)]
        assert done.counts == ({"applied": 1, "ALREADY_EXISTS": 3} if mode == "INSERT"
                               else {"applied": 4})


def test_failed_queries_leave_no_state_behind(spark):
    db = database(spark)
    db.start_history("t", "t_changes")
    with pytest.raises(PySparkException):
        db.sql("SELECT missing FROM t", as_of=datetime.now(timezone.utc))
    assert not spark.catalog.tableExists("t")
