"""End-to-end jobs on a small key/value table, as a user would run them."""

import pytest

from keyshift import CopyJob, Database, SchemaCheckError, TableSpec, WriteMode, run_job
from keyshift.session import scratch_path

KV = "key BIGINT, value STRING"


@pytest.fixture()
def dbs(spark):
    src = Database(spark, "src", scratch_path(spark, "src"))
    src.publish("source", spark.createDataFrame(
        [(1, "Hello World"), (2, "Goodbye World"), (3, None)], KV))
    dst = Database(spark, "dst", scratch_path(spark, "dst"))
    spec = TableSpec.from_schema("dest", spark.createDataFrame([], KV).schema, ["key"])
    dst.declare(spec, create=True)
    return src, dst


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def paths(db, name):
    return f"{db.warehouse}/{name}/report", f"{db.warehouse}/{name}/failures"


def test_copy_inserts_and_reports(spark, dbs):
    src, dst = dbs
    report, failures = paths(dst, "copy")
    result = run_job(spark, CopyJob(table="dest", mode="INSERT", source=src, destination=dst,
                                    query="SELECT * FROM source", report_path=report,
                                    failure_path=failures))
    assert rows(result.table) == rows(src.read("source"))
    assert lines(spark, report) == [
        "insert(dest{key=1,value=Hello World})", "insert(dest{key=2,value=Goodbye World})",
        "insert(dest{key=3,value=NULL})"]
    assert lines(spark, failures) == []


def test_dry_run_writes_report_only(spark, dbs):
    src, dst = dbs
    report, failures = paths(dst, "dry")
    before = dst.location("dest")
    run_job(spark, CopyJob(table="dest", mode="INSERT", source=src, destination=dst,
                           query="SELECT * FROM source", dry_run=True, report_path=report,
                           failure_path=failures))
    assert len(lines(spark, report)) == 3
    assert dst.location("dest") == before
    assert dst.read("dest").count() == 0
    with pytest.raises(Exception):
        spark.read.text(failures).collect()


@pytest.mark.parametrize("mode, query", [
    ("DELETE", "SELECT key + 100 FROM source"), ("INSERT", "SELECT * FROM source"),
    ("UPDATE", "SELECT key + 100 AS key, value FROM source")])
def test_job_without_effect_writes_no_table(spark, dbs, mode, query):
    src, dst = dbs
    dst.publish("dest", src.read("source"))
    before = dst.location("dest")
    result = run_job(spark, CopyJob(table="dest", mode=mode, source=src, destination=dst,
                                    query=query))
    assert sum(result.counts.values()) == 3
    assert result.new_version is None and dst.location("dest") == before
    assert rows(result.table) == rows(src.read("source"))


def test_reports_are_compressed(spark, dbs):
    src, dst = dbs
    report, failures = paths(dst, "zipped")
    query = "SELECT id AS key, repeat('Hello World ', 20) AS value FROM range(1000)"
    run_job(spark, CopyJob(table="dest", mode="INSERT", source=src, destination=dst, query=query,
                           report_path=report, failure_path=failures))
    written = lines(spark, report)
    folder = spark._jvm.org.apache.hadoop.fs.Path(report)
    stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder)
    assert len(written) == 1000
    assert stored.getLength() < sum(map(len, written)) / 5


def test_transform_rekeys_and_replaces(spark, dbs):
    src, dst = dbs
    result = run_job(spark, CopyJob(
        table="dest", mode="INSERT", source=src, destination=dst,
        query='SELECT key*100 AS key, REPLACE(value, "World", "Jupiter") AS value FROM source'))
    assert rows(result.table) == rows(spark.createDataFrame(
        [(100, "Hello Jupiter"), (200, "Goodbye Jupiter"), (300, None)], KV))


def test_unknown_columns_rejected_and_reported(spark, dbs):
    src, dst = dbs
    report, failures = paths(dst, "unknown")
    result = run_job(spark, CopyJob(
        table="dest", mode="INSERT", source=src, destination=dst,
        query='SELECT key*15 AS notkey, "hello" AS notvalue FROM source',
        report_path=report, failure_path=failures))
    expected = [f"insert(dest{{notkey={k},notvalue=hello}})" for k in (15, 30, 45)]
    assert lines(spark, report) == expected
    assert lines(spark, failures) == expected
    assert result.counts == {"UNKNOWN_COLUMN": 3}
    assert result.table.count() == 0


def test_anonymous_column_aborts(spark, dbs):
    src, dst = dbs
    report, failures = paths(dst, "anon")
    with pytest.raises(SchemaCheckError, match="Anonymous column at position: 1"):
        run_job(spark, CopyJob(table="dest", mode="INSERT", source=src, destination=dst,
                               query='SELECT key*15 AS notkey, "hello" FROM source',
                               report_path=report, failure_path=failures))
    with pytest.raises(Exception):
        spark.read.text(report).collect()


def test_existing_row_goes_to_failure_log(spark, dbs):
    src, dst = dbs
    dst.publish("dest", spark.createDataFrame([(1, "existing row")], KV))
    report, failures = paths(dst, "existing")
    result = run_job(spark, CopyJob(table="dest", mode="INSERT", source=src, destination=dst,
                                    query="SELECT key, value FROM source", report_path=report,
                                    failure_path=failures))
    assert rows(result.table) == rows(spark.createDataFrame(
        [(1, "existing row"), (2, "Goodbye World"), (3, None)], KV))
    assert lines(spark, failures) == ["insert(dest{key=1,value=Hello World})"]
    assert len(lines(spark, report)) == 3


def test_delete_by_query(spark, dbs):
    src, dst = dbs
    dst.publish("dest", spark.createDataFrame([(1, "a"), (4, "b")], KV))
    report, failures = paths(dst, "delete")
    result = run_job(spark, CopyJob(table="dest", mode="DELETE", source=src, destination=dst,
                                    query="SELECT key FROM source", report_path=report,
                                    failure_path=failures))
    assert rows(result.table) == [(4, "b")]
    assert lines(spark, report) == ["delete(dest{[1]})", "delete(dest{[2]})", "delete(dest{[3]})"]
    assert lines(spark, failures) == []


def test_replace_as_of_recovers_deleted_rows(spark, dbs):
    from datetime import datetime, timezone

    from keyshift import HistorySpec

    src, dst = dbs
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    t1 = datetime(2024, 1, 2, tzinfo=timezone.utc)
    history = spark.createDataFrame(
        [(1, "Hello World", t0, 1, False), (2, "Goodbye World", t0, 2, False),
         (3, None, t0, 3, False), (1, None, t1, 4, True), (2, None, t1, 5, True),
         (3, None, t1, 6, True)],
        "key BIGINT, value STRING, commit_ts TIMESTAMP, seq BIGINT, deleted BOOLEAN")
    src.publish("source_history", history)
    src.publish("source", spark.createDataFrame([], KV))
    src.add_history("source", HistorySpec("source_history", ("key",), ("value",), seq="seq"))
    report, _ = paths(dst, "pitr")
    result = run_job(spark, CopyJob(table="dest", mode="REPLACE", source=src, destination=dst,
                                    query="SELECT * FROM source", as_of="2024-01-01T12:00:00Z",
                                    report_path=report))
    assert rows(result.table) == [(1, "Hello World"), (2, "Goodbye World"), (3, None)]
    assert "replace(dest{key=1,value=Hello World})" in lines(spark, report)


def test_in_place_update_changes_each_row_once(spark, dbs):
    src, _ = dbs
    src.declare(TableSpec.from_schema("source", src.read("source").schema, ["key"]))
    result = run_job(spark, CopyJob(table="source", mode="UPDATE", source=src, destination=src,
                                    query="SELECT key, concat(value, '!') AS value FROM source"))
    assert rows(result.table) == [(1, "Hello World!"), (2, "Goodbye World!"), (3, None)]


def test_read_time_must_be_past_rfc3339(spark, dbs):
    src, dst = dbs
    for bad in ("2999-01-01T00:00:00Z", "yesterday", "2024-01-01 00:00:00"):
        with pytest.raises(ValueError):
            run_job(spark, CopyJob(table="dest", mode="INSERT", source=src, destination=dst,
                                   query="SELECT * FROM source", as_of=bad))


def test_unknown_mode_is_an_error():
    with pytest.raises(ValueError):
        WriteMode.parse("UPSERT")
    assert WriteMode.parse("INSERT_OR_UPDATE") is WriteMode.INSERT_OR_UPDATE


def test_empty_batch_changes_nothing(spark, dbs):
    src, dst = dbs
    dst.publish("dest", spark.createDataFrame([(7, "x")], KV))
    for mode in WriteMode:
        cols = "key" if mode is WriteMode.DELETE else "key, value"
        result = run_job(spark, CopyJob(table="dest", mode=mode, source=src, destination=dst,
                                        query=f"SELECT {cols} FROM source WHERE 1 = 0"))
        assert rows(result.table) == [(7, "x")]
        assert result.counts == {}


def test_report_escapes_and_never_truncates(spark, dbs):
    _, dst = dbs
    text = "a\\b\nc\rd" + "x" * 5000  # made-up value with a backslash and line breaks
    batch = spark.createDataFrame([(1, text)], KV)
    report, _ = paths(dst, "escape")
    run_job(spark, CopyJob(table="dest", mode="INSERT", destination=dst, batch=batch,
                           report_path=report))
    assert lines(spark, report) == ["insert(dest{key=1,value=a\\\\b\\nc\\rd" + "x" * 5000 + "})"]
