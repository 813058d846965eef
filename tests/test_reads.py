"""Source queries only read, at one time, and values arrive unchanged or not at all."""

from datetime import datetime, timezone

import pytest
from keyshift.jobs import deletes, streams
from keyshift.jobs.common import core_database
from keyshift.operators.conform import conform
from keyshift.sources.query import run_source_query
from keyshift.spec import TableSpec
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def core(spark, estate):
    return core_database(spark, estate)


@pytest.mark.parametrize("query", [
    "INSERT INTO accounts SELECT * FROM accounts", "DROP TABLE accounts",
    "WITH a AS (SELECT 1 AS x) INSERT INTO accounts SELECT * FROM a",
    "SELECT 1 AS a; DROP TABLE accounts", "SELECT 1 AS a) UNION (SELECT 2"])
def test_statements_that_do_more_than_read_are_refused(core, query):
    with pytest.raises(Exception, match="only reads|PARSE_SYNTAX_ERROR"):
        core.sql(query)


def test_comments_and_a_closing_semicolon_are_allowed(core):
    assert core.sql("-- first\nSELECT ';--' AS a; -- last").first().a == ";--"


@pytest.mark.parametrize("query, unnamed", [
    ("SELECT " + ", ".join(f"{i} AS c{i}" for i in range(30)) + ", 7", {30}),
    ("SELECT 'a, b' AS v, 1", {1}), ("SELECT '(' AS v, CAST(1 AS STRING)", {1}),
    ("SELECT 1, * FROM (SELECT 2 AS a, 3 AS b)", {0}),
    ("SELECT *, 1 FROM (SELECT 2 AS a, 3 AS b)", {2}),
    ("WITH t AS (SELECT 1 AS a) SELECT a, 5 FROM t ORDER BY a LIMIT 3", {1}),
    ("SELECT 1 UNION ALL SELECT 2 AS a", {0}), ("SELECT 1 AS a, 2 AS b", set())])
def test_unnamed_columns_are_found(core, query, unnamed):
    assert run_source_query(core, query).unnamed == unnamed


def test_all_tables_are_read_at_one_time(core):
    then = datetime(2026, 3, 1, tzinfo=timezone.utc)
    assert core.sql("SELECT account_id FROM accounts", then).count() > 0
    with pytest.raises(ValueError, match="no history"):
        core.sql("SELECT a.account_id FROM accounts a JOIN ledger_entries l "
                 "ON a.account_id = l.account_id", then)
    with pytest.raises(ValueError, match="starts after"):
        core.sql("SELECT account_id FROM accounts", datetime(2001, 1, 1, tzinfo=timezone.utc))


def test_values_are_carried_exactly_or_rejected(spark):
    declared = spark.createDataFrame([], "Id int, amount decimal(38,9), tags array<string>")
    spec = TableSpec.from_schema("t", declared.schema, ["id"])
    assert spec.key == ("Id",)
    batch = spark.sql("""SELECT * FROM VALUES
        (1L, 1.123456789000BD), (2L, 1.123456789999BD), (5000000000L, 1.0BD), (4L, NULL)
        AS t(id, amount)""").withColumn("tags", F.array())
    rows = conform(batch, spec, "INSERT").df.collect()
    assert [(r._reason0, r._bad) for r in rows] == [
        (None, []), ("BAD_VALUE", ["amount"]), ("BAD_VALUE", ["Id"]), (None, [])]


def test_streams_read_tables_kept_as_folders(spark, estate, tmp_path):
    folder = tmp_path / "estate"
    folder.mkdir()
    for name in ("accounts", "account_versions", "table_specs"):
        (folder / f"{name}.parquet").symlink_to(f"{estate}/{name}.parquet")
    requests = spark.read.parquet(f"{estate}/closure_requests.parquet")
    requests.repartition(3).write.parquet(f"{folder}/closure_requests.parquet")
    streamed = streams.stream_closure_deletes(spark, str(folder))
    expected = deletes.delete_closed_accounts(spark, estate)
    ids = [sorted(r.account_id for r in t.select("account_id").collect())
           for t in (streamed, expected)]
    assert ids[0] == ids[1]
    assert len(ids[0]) < spark.read.parquet(f"{estate}/accounts.parquet").count()
