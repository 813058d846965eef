"""Jobs that fill new databases, and the tracing of saved queries."""

import pytest
from pyspark.errors import AnalysisException

from keyshift import CopyJob, Database, TableSpec, run_job
from keyshift.functions.json import object_members
from keyshift.functions.pseudonyms import with_new_ids
from keyshift.jobs import databases, moves
from keyshift.jobs.common import core_database, empty_database
from keyshift.plans.database_copy import parents_first
from keyshift.session import scratch_path
from keyshift.spec import Reference
from tests.rows import assert_same_rows, spark_rows


def test_database_copy_matches_sql(spark, estate01):
    assert_same_rows(databases.copy_database(spark, estate01), databases.COPIED_DATABASE_SQL,
                     estate01)


@pytest.mark.parametrize("stop", [1, 3, 5, 6])
def test_a_stopped_copy_ends_as_it_would_have(spark, estate, monkeypatch, stop):
    core = core_database(spark, estate)
    target = empty_database(spark, core.specs, [], "copy")
    for table in ("replica_accounts", "ledger_entries"):
        target.declare(core.specs[table], create=True)
    target.declare(TableSpec.from_schema(
        "closure_requests", core.read("closure_requests").schema, ["request_id"]), create=True)
    switch, calls = Database.repoint, []

    def stopping(self, *args, **named):
        calls.append(args)
        if len(calls) > stop:
            raise RuntimeError("stopped")
        switch(self, *args, **named)

    monkeypatch.setattr(Database, "repoint", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        databases.copy_all(core, target)
    monkeypatch.undo()
    core.publish("accounts", core.read("accounts").limit(3))  # the source goes on changing
    assert_same_rows(databases.copy_all(core, target), databases.COPIED_DATABASE_SQL, estate)
    assert target.read("ledger_entries").count() == databases.copy_all(core, target).where(
        "table_name = 'ledger_entries' AND outcome = 'applied'").count()


def test_rows_without_a_parent_are_set_aside(spark):
    db = Database(spark, "family", scratch_path(spark, "family"))
    kind = "id BIGINT, up BIGINT, name STRING"
    parent = TableSpec.from_schema("parent", spark.createDataFrame([], "id BIGINT").schema, ["id"])
    child = TableSpec.from_schema("child", spark.createDataFrame([], kind).schema, ["id"],
                                  not_null=("name",)).referring(Reference(("up",), "parent"))
    db.declare(parent, create=True)
    db.declare(child, create=True)
    db.publish("parent", spark.createDataFrame([(1,), (2,)], "id BIGINT"))
    batch = [(10, 1, "a"), (11, 3, "b"), (12, None, "c"), (13, 3, None), (10, 3, "d"), (14, 2, "e")]
    done = run_job(spark, CopyJob(table="child", mode="INSERT", destination=db,
                                  batch=spark.createDataFrame(batch, kind)))
    assert done.counts == {"applied": 3, "NO_PARENT": 2, "BAD_VALUE": 1}
    assert {r.id for r in done.table.collect()} == {10, 12, 14}
    changed = run_job(spark, CopyJob(
        table="child", mode="UPDATE", destination=db,
        batch=spark.createDataFrame([(10, 9), (12, 2)], "id BIGINT, up BIGINT")))
    assert changed.counts == {"applied": 1, "NO_PARENT": 1}
    assert [s.name for s in parents_first([child, parent])] == ["parent", "child"]
    with pytest.raises(ValueError, match="circle"):
        parents_first([child, parent.referring(Reference(("id",), "child"))])


def test_new_ids_link_but_do_not_tell(spark):
    ids = [0, 1, 2, -1, 2**63 - 1, -2**63, 2**32, 5_000_000_000, None]
    df = spark.createDataFrame([(i, "x") for i in ids] * 2, "id BIGINT, other STRING")
    new = [r.id for r in with_new_ids(df, "id", "made-up secret").collect()]
    assert new[:9] == new[9:] and len(set(new)) == 9 and new[8] is None
    assert not set(new) & set(ids[:8])
    assert new != [r.id for r in with_new_ids(df, "id", "another").collect()]
    plan = with_new_ids(df, "id", "made-up secret")._jdf.queryExecution().toString()
    assert "made-up secret" not in plan


def test_copy_for_tests(spark, estate):
    rows = databases.copy_to_test_database(spark, estate).cache()
    core = core_database(spark, estate)
    want = core.sql("""SELECT region, a.created_at, balance, entry_no, amount, posted_at
                       FROM accounts a FULL JOIN ledger_entries l ON a.account_id = l.account_id""")
    assert spark_rows(rows.select(*want.columns)) == spark_rows(want)
    assert rows.where("memo IS NOT NULL OR handle <> concat('user', account_id)").isEmpty()
    assert rows.join(core.read("accounts"), "account_id").isEmpty()
    ids = core.sql("SELECT account_id FROM accounts UNION SELECT account_id FROM ledger_entries")
    assert rows.select("account_id").distinct().count() == ids.count()


def test_members_of_json_objects():
    assert object_members(' {"a" : [1, {"b":2}] , "a":"x,}" , "\\u0062": -1.5 } ') == [
        ("a", '[1, {"b":2}]'), ("a", '"x,}"'), ("b", "-1.5")]
    assert object_members("{}") == [] and object_members('{"a":{}}') == [("a", "{}")]
    assert object_members("[1]") is None and object_members('{"a":1} x') is None
    deep = '{"a":' + "[" * 5000 + "]" * 5000 + ', "theme": null}'
    assert [name for name, _ in object_members(deep)] == ["a", "theme"]


@pytest.mark.parametrize("text,want", [
    ('{"theme":"d\\u00e9j\\u00e0","lang":null,"other":[1],"daily_limit":-5}', ("déjà", None, None, -5)),
    ('{"notify":true,"Theme":7}', (None, None, True, None)), ("{}", (None,) * 4),
    ('{"daily_limit":9223372036854775807}', (None, None, None, 2**63 - 1)),
    ('{"daily_limit":9223372036854775808}', None), ('{"daily_limit":1.0}', None),
    ('{"daily_limit":1e3}', None), ('{"notify":"true"}', None), ('{"theme":"a","theme":"a"}', None),
    ('{"theme":"\\ud800"}', None), ("", None), ("null", None), ("[]", None), ('{"theme":1}', None)])
def test_typed_settings(text, want):
    assert databases.typed_settings(text) == want


def test_settings_move_to_columns(spark, estate01):
    found = {r.account_id: tuple(r)[1:] for r in
             databases.move_settings_to_columns(spark, estate01).collect()}
    rows = core_database(spark, estate01).sql(
        "SELECT account_id, settings FROM accounts WHERE settings IS NOT NULL").collect()
    typed = {r.account_id: databases.typed_settings(r.settings) for r in rows}
    assert found == {k: ("BAD_VALUE", *[None] * 4) if t is None else ("applied", *t)
                     for k, t in typed.items()}
    assert {o for o, *_ in found.values()} == {"applied", "BAD_VALUE"}


def test_a_move_keeps_what_did_not_arrive(spark, estate):
    core = core_database(spark, estate)
    tables = ["accounts", "ledger_entries"]
    west = core.read("accounts").where("region = 'eu-west'")
    kept, other = west.first().account_id, core.read("accounts").where(
        "region <> 'eu-west'").first().account_id
    target = empty_database(spark, {t: core.specs[t] for t in tables}, tables, "target")
    old = core.read("accounts").where(f"account_id IN ({kept}, {other})").selectExpr(
        "* EXCEPT (handle)", "'an older name' AS handle").select(core.read("accounts").columns)
    target.publish("accounts", old)
    entries = core.read("ledger_entries").where(f"account_id = {kept}").count()
    for _ in range(2):
        moves.move_region(spark, core, target, "eu-west")
        left = {r.account_id for r in core.read("accounts").where("region = 'eu-west'").collect()}
        assert left == {kept}
        assert core.read("accounts").where(f"account_id = {other}").count() == 1
        assert core.read("ledger_entries").where(f"account_id = {kept}").count() == entries


# --- saved queries ----------------------------------------------------------------------------
@pytest.fixture(scope="module")
def core(spark, estate):
    return core_database(spark, estate)


@pytest.mark.parametrize("query,want", [
    ("SELECT a.*, 1, b.* FROM accounts a, closure_requests b", {15}),
    ("SELECT a.*, (1 + 2), 'x' AS y, ((3)), b.* FROM accounts a, closure_requests b", {15, 17}),
    ("SELECT 1, a.*, 2 FROM accounts a", {0, 16}), ("SELECT a.*, a.handle, b.* FROM accounts a, "
                                                    "closure_requests b", set())])
def test_unnamed_columns_between_stars(core, query, want):
    from keyshift.sources.query import run_source_query

    assert run_source_query(core, query).unnamed == want


def test_unknown_tables_fail(core):
    with pytest.raises(AnalysisException):
        core.sql("SELECT * FROM nowhere")
