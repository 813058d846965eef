"""Checks around jobs: messages, declarations, comparisons, overflow, time zones."""

import pytest
from pyspark.sql import functions as F

from keyshift.functions.render import render_timestamp
from keyshift.jobs import audits, modes
from keyshift.session import sql_conf
from tests.rows import duck_rows


def test_messages_of_schema_checks(spark, estate):
    found = {r.case_id: r.message for r in audits.schema_checks(spark, estate).collect()}
    assert "handle" in found.pop(6)
    assert found == {
        1: "Anonymous column at position: 1", 2: "Unsupported column type in position: 1: STRUCT",
        3: "Unsupported array column value type in position: 1: STRUCT",
        4: "Unsupported key column type in position: 0: STRUCT",
        5: "Unsupported key column type in position: 0: ARRAY", 7: None, 8: None}


def test_one_row_per_repeated_key(spark, estate):
    names = {r.account_id: r.display_name for r in modes.repeated_keys_update(spark, estate).collect()}
    choices = {}
    for key, name in duck_rows("SELECT account_id, display_name FROM account_imports", estate):
        choices.setdefault(key, set()).add(name)
    before = dict(list(duck_rows("SELECT account_id, display_name FROM accounts", estate)))
    assert set(names) == set(before) and set(names) & set(choices)
    assert all(n in choices.get(k, {before[k]}) for k, n in names.items())


def test_tables_against_their_declarations(spark, estate):
    rows = {(r.table_name, r.column_name): r for r in
            audits.validate_tables_against_specs(spark, estate).collect()}
    declared = duck_rows("SELECT table_name, column_name FROM table_specs "
                         "WHERE table_name <> 'accounts_archive'", estate)
    assert set(rows) == set(declared) and {r.status for r in rows.values()} == {"ok"}
    assert not any(r.null_violations or r.length_violations or r.json_violations
                   for r in rows.values())


def test_equal_ranges_are_not_joined(spark):
    a = spark.range(50_000).select(F.col("id").alias("k"), F.lit("x").alias("v"),
                                   F.lit(float("nan")).alias("n"))
    b = a.where("k <> 17").withColumn("v", F.expr("if(k = 40000, NULL, v)")).union(
        spark.createDataFrame([(60_000, "x", 1.0)], a.schema))
    found = {tuple(r)[:2]: r.differing_columns for r in audits.compare_tables(a, b, "k").collect()}
    assert found == {(17, "missing"): [], (60_000, "orphan"): [], (40_000, "different"): ["v"]}
    assert 0 < audits.differing_ranges(a, b, ["k"]).count() <= 3
    assert audits.differing_ranges(a, a, ["k"]).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_reports_have_utc_times_in_any_session(spark, zone):
    times = {"2026-03-08 02:30:00": "2026-03-08T02:30:00Z", "2026-11-01 05:30:00.12": None,
             "2026-11-01 06:30:00.000001": None, "1969-12-31 23:59:59.5": "1969-12-31T23:59:59.500Z",
             "0001-01-01 00:00:00": "0001-01-01T00:00:00Z"}
    with sql_conf(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame([(t,) for t in times], "t string").select(
            "t", F.expr("timestamp_micros(unix_micros(cast(t || ' UTC' AS timestamp)))").alias("at"))
        found = dict(df.select("t", render_timestamp(F.col("at"), df.schema["at"].dataType)).collect())
    assert found["2026-11-01 05:30:00.12"] == "2026-11-01T05:30:00.120Z"
    assert found["2026-11-01 06:30:00.000001"] == "2026-11-01T06:30:00.000001Z"
    assert all(found[t] == want for t, want in times.items() if want)
