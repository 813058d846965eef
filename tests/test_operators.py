"""Operators on small tables built here, including NULL keys, repeated keys and odd values."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift import (
    ColumnSpec, SchemaCheckError, TableSpec, WriteMode, check_batch_schema, conform,
    plan_mutations)
from keyshift.functions import boolean_from_text, decimal_from_text, is_valid_json_text
from keyshift.operators.report import render_batch
from keyshift.sources.history import HistorySpec, parse_read_time, snapshot

DEST = "k BIGINT, a STRING, b STRING"


def edge_spec():
    return TableSpec("dest", (ColumnSpec("k", T.LongType()), ColumnSpec("a", T.StringType()),
                              ColumnSpec("b", T.StringType())), ("k",))


def apply(spark, mode, dest_rows, batch_df, spec=None):
    dest = spark.createDataFrame(dest_rows, DEST)
    c = conform(batch_df, spec or edge_spec(), mode)
    plan = plan_mutations(c, dest)
    rejected = sorted((r._q0 for r in plan.outcomes.where("_reason IS NOT NULL").collect()),
                      key=repr)
    return sorted((tuple(r) for r in plan.new_dest.collect()), key=repr), rejected


EDGE_DEST = [(1, "a1", "b1"), (2, "a2", "b2"), (None, "an", "bn")]


@pytest.mark.parametrize("mode,after,rejected", [
    ("INSERT", [(1, "a1", "b1"), (2, "a2", "b2"), (None, "an", "bn"), (3, "x", None)], [1, None]),
    ("UPDATE", [(1, None, "b1"), (2, "a2", "b2"), (None, "y", "bn")], [3]),
    ("INSERT_OR_UPDATE", [(1, None, "b1"), (2, "a2", "b2"), (None, "y", "bn"), (3, "x", None)],
     []),
    ("REPLACE", [(1, None, None), (2, "a2", "b2"), (None, "y", None), (3, "x", None)], []),
])
def test_modes_with_null_keys(spark, mode, after, rejected):
    batch = spark.createDataFrame([(1, None), (3, "x"), (None, "y")], "k BIGINT, a STRING")
    got, rej = apply(spark, mode, EDGE_DEST, batch)
    assert got == sorted(after, key=repr)
    assert rej == sorted(rejected, key=repr)


def test_delete_with_null_key(spark):
    keys = spark.createDataFrame([(1,), (3,), (None,)], "k BIGINT")
    got, rej = apply(spark, "DELETE", EDGE_DEST, keys)
    assert got == [(2, "a2", "b2")] and rej == []


def test_repeated_keys_insert_one_wins(spark):
    batch = spark.createDataFrame([(5, "p"), (5, "q"), (5, "p"), (6, "r")], "k BIGINT, a STRING")
    c = conform(batch, edge_spec(), "INSERT")
    plan = plan_mutations(c, spark.createDataFrame([], DEST))
    out = plan.new_dest.collect()
    assert sorted(r.k for r in out) == [5, 6]
    reasons = [r._reason for r in plan.outcomes.collect()]
    assert reasons.count(None) == 2 and reasons.count("ALREADY_EXISTS") == 2


def test_repeated_keys_update_keeps_one_row(spark):
    batch = spark.createDataFrame([(1, "p"), (1, "q")], "k BIGINT, a STRING")
    got, rej = apply(spark, "UPDATE", EDGE_DEST, batch)
    assert len([r for r in got if r[0] == 1]) == 1 and rej == []
    assert [r for r in got if r[0] == 1][0][1] in ("p", "q")


def test_reordered_and_cased_columns_bind_by_name(spark):
    batch = spark.createDataFrame([("new", 2)], "A STRING, K BIGINT")
    got, _ = apply(spark, "UPDATE", EDGE_DEST, batch)
    assert (2, "new", "b2") in got


def test_bad_key_and_unknown_column(spark):
    no_key = spark.createDataFrame([("x",)], "a STRING")
    c = conform(no_key, edge_spec(), "UPDATE")
    assert c.job_reason == "BAD_KEY"
    unknown = spark.createDataFrame([(1, "x")], "k BIGINT, zz STRING")
    assert conform(unknown, edge_spec(), "UPDATE").job_reason == "UNKNOWN_COLUMN"
    wrong_arity = spark.createDataFrame([(1, 2)], "k BIGINT, j BIGINT")
    assert conform(wrong_arity, edge_spec(), "DELETE").job_reason == "BAD_KEY"


def test_declared_limits_reject_rows(spark):
    # made-up rows: over-long names and deliberately invalid JSON
    spec = TableSpec("t", (ColumnSpec("k", T.LongType(), nullable=False),
                           ColumnSpec("name", T.StringType(), nullable=False, max_length=3),
                           ColumnSpec("doc", T.StringType(), is_json=True)), ("k",))
    batch = spark.createDataFrame(
        [(1, "abc", '{"a":1,"a":2}'), (2, "abcd", None), (3, None, "null"), (4, "é😀x", "{} x"),
         (5, "ok", "")],
        "k BIGINT, name STRING, doc STRING")
    c = conform(batch, spec, "INSERT")
    bad = {r._q0: list(r._bad) for r in c.df.collect()}
    assert bad == {1: [], 2: ["name"], 3: ["name"], 4: ["doc"], 5: ["doc"]}


def test_missing_required_columns(spark):
    spec = TableSpec("t", (ColumnSpec("k", T.LongType(), nullable=False),
                           ColumnSpec("name", T.StringType(), nullable=False),
                           ColumnSpec("x", T.StringType())), ("k",))
    dest = spark.createDataFrame([(1, "n", "x")], "k BIGINT, name STRING, x STRING")
    batch = spark.createDataFrame([(1, "y"), (2, "z")], "k BIGINT, x STRING")
    for mode, expected in (("REPLACE", {1: "BAD_VALUE", 2: "BAD_VALUE"}),
                           ("INSERT_OR_UPDATE", {1: None, 2: "BAD_VALUE"}),
                           ("UPDATE", {1: None, 2: "NOT_FOUND"})):
        plan = plan_mutations(conform(batch, spec, mode), dest)
        assert {r._q0: r._reason for r in plan.outcomes.collect()} == expected, mode


@pytest.mark.parametrize("ddl,mode,message", [
    ("`` STRING", "INSERT", "Anonymous column at position: 0"),
    ("s STRUCT<key: STRING>", "INSERT", "Unsupported column type in position: 0: STRUCT"),
    ("s ARRAY<STRUCT<key: STRING>>", "INSERT",
     "Unsupported array column value type in position: 0: STRUCT"),
    ("s STRUCT<key: STRING>", "DELETE", "Unsupported key column type in position: 0: STRUCT"),
    ("s ARRAY<BIGINT>", "DELETE", "Unsupported key column type in position: 0: ARRAY"),
    ("m MAP<STRING, STRING>", "INSERT", "Unsupported column type in position: 0: MAP"),
])
def test_schema_check_messages(ddl, mode, message):
    schema = T.StructType.fromDDL(ddl) if not ddl.startswith("``") else T.StructType(
        [T.StructField("", T.StringType())])
    with pytest.raises(SchemaCheckError) as err:
        check_batch_schema(schema, WriteMode.parse(mode))
    assert str(err.value) == message


def test_repeated_names_abort_writes_only():
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("A", T.LongType())])
    with pytest.raises(SchemaCheckError, match="a"):
        check_batch_schema(schema, WriteMode.INSERT)
    check_batch_schema(schema, WriteMode.DELETE)


def test_render_every_type(spark):
    ts = datetime(2022, 2, 14, 16, 32, tzinfo=timezone.utc)
    row = (True, 100, Decimal("124567890123456.78"), 123.45, "Hello World", b"goodbye world",
           ts, date(2022, 3, 30), None, ["a", None], [ts.replace(microsecond=120000)],
           [ts.replace(microsecond=123456)], [])
    ddl = ("b BOOLEAN, i BIGINT, n DECIMAL(38,9), f DOUBLE, s STRING, y BINARY, t TIMESTAMP, "
           "d DATE, z BOOLEAN, sa ARRAY<STRING>, ta ARRAY<TIMESTAMP>, tb ARRAY<TIMESTAMP>, "
           "e ARRAY<BIGINT>")
    line = render_batch(spark.createDataFrame([row], ddl), "dest", "INSERT").first().line
    assert line == (
        "insert(dest{b=true,i=100,n=124567890123456.780000000,f=123.45,s=Hello World,"
        "y=Z29vZGJ5ZSB3b3JsZA==,t=2022-02-14T16:32:00Z,d=2022-03-30,z=NULL,sa=[a,NULL],"
        "ta=[2022-02-14T16:32:00.120Z],tb=[2022-02-14T16:32:00.123456Z],e=[]})")
    keys = render_batch(spark.createDataFrame([(1, "a")], "x BIGINT, y STRING"), "t", "DELETE")
    assert keys.first().line == "delete(t{[1,a]})"


def test_json_validity():
    # made-up texts, some deliberately malformed
    valid = ['{"a":1,"a":2}', "null", "[1,2]", ' {"a": "é"} ', "1e400", '"x"', "-0"]
    invalid = ["", " ", "{'a':1}", '{"a":1', '{"a":1} x', "[1] [2]", "NaN", "Infinity",
               '{"a":1,}', "01", ".5", '"a\tb"']
    assert all(is_valid_json_text(v) for v in valid)
    assert not any(is_valid_json_text(v) for v in invalid)


def test_text_conversions(spark):
    # made-up feed values, several deliberately malformed
    texts = ["12.50", " 7 ", "1,234.50", "12,5", "1e40", "n/a", "", None, "0.123456789012",
             "1" * 32, "-3.000000001", "\t42\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    value, ok = decimal_from_text(F.col("t"))
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [
        (Decimal("12.5"), True), (Decimal(7), True), (None, False), (None, False),
        (None, False), (None, False), (None, True), (None, True), (None, False), (None, False),
        (Decimal("-3.000000001"), True), (Decimal(42), True)]
    flags = spark.createDataFrame([(t,) for t in ["true", " TRUE ", "False", "yes", "1", None]],
                                  "t STRING")
    value, ok = boolean_from_text(F.col("t"))
    got = [(r.v, r.ok) for r in flags.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [(True, True), (True, True), (False, True), (None, False), (None, False),
                   (None, True)]


def test_read_time_parsing():
    now = datetime(2026, 6, 1, tzinfo=timezone.utc)
    same = parse_read_time("2026-02-28T19:00:00-05:00", now)
    assert same == parse_read_time("2026-03-01T00:00:00Z", now)
    assert parse_read_time("2026-03-01T00:00:00.123456789Z", now).microsecond == 123456
    for bad in ("2026-03-01", "2026-03-01 00:00:00", "2027-01-01T00:00:00Z", "now"):
        with pytest.raises(ValueError):
            parse_read_time(bad, now)


HIST = "k BIGINT, v STRING, commit_ts TIMESTAMP, seq BIGINT, deleted BOOLEAN"


def hist_rows():
    t = [datetime(2024, 1, d, tzinfo=timezone.utc) for d in range(1, 6)]
    return [(1, "a", t[0], 1, False), (1, "b", t[1], 2, False), (1, "b", t[1], 2, False),
            (1, None, t[2], 3, True), (1, "c", t[3], 4, False),
            (2, "x", t[0], 5, False), (2, "y", t[0], 6, False), (2, None, t[1], 7, True),
            (3, "late", t[4], 8, False)]


def test_snapshot_laws(spark):
    spec = HistorySpec("h", ("k",), ("v",), seq="seq")
    h = spark.createDataFrame(hist_rows(), HIST)

    def at(day, df=h):
        return sorted(tuple(r) for r in snapshot(
            df, spec, datetime(2024, 1, day, tzinfo=timezone.utc)).collect())

    assert at(1) == [(1, "a"), (2, "y")]
    assert at(2) == [(1, "b")]
    assert at(3) == []
    assert at(4) == [(1, "c")]
    assert sorted(tuple(r) for r in snapshot(h, spec).collect()) == [(1, "c"), (3, "late")]
    assert at(4, h.union(h)) == at(4)  # repeating records changes nothing
    later = spark.createDataFrame(
        [(1, "z", datetime(2024, 2, 1, tzinfo=timezone.utc), 9, False)], HIST)
    assert at(4, h.union(later)) == at(4)  # changes after T change nothing


def test_apply_plan_has_no_python_or_nested_loops(spark):
    batch = spark.createDataFrame([(1, "p"), (3, "q")], "k BIGINT, a STRING")
    dest = spark.createDataFrame(EDGE_DEST, DEST)
    for mode in WriteMode:
        b = batch.select("k") if mode is WriteMode.DELETE else batch
        plan = plan_mutations(conform(b, edge_spec(), mode), dest)
        text = plan.new_dest._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                    "CartesianProduct"):
            assert bad not in text, (mode, bad)
