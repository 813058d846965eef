"""Moves, archives, statements, states at posting time and the screening of saved queries."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from keyshift.functions.json import is_valid_json_text
from keyshift.jobs import ledger, moves
from keyshift.jobs.common import core_database, empty_database
from keyshift.sources.asof import states_at
from keyshift.sources.history import HistorySpec
from tests.rows import assert_same_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (moves.move_region_to_new_database, moves.MOVED_REGION_SQL),
    (moves.archive_pending_closures_as_of, moves.PENDING_CLOSURES_SQL),
    (ledger.ledger_state_at_posting, ledger.STATE_AT_POSTING_SQL),
    (ledger.build_monthly_statements, ledger.MONTHLY_STATEMENTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql(spark, estate, job, sql):
    assert_same_rows(job(spark, estate), sql, estate)


def test_every_row_is_in_one_database_after_a_move(spark, estate):
    core = core_database(spark, estate)
    tables = ["accounts", "ledger_entries"]
    before = {t: spark_rows(core.read(t)) for t in tables}
    target = empty_database(spark, {t: core.specs[t] for t in tables}, tables, "moved")
    moves.move_region(spark, core, target, "eu-west")
    moves.move_region(spark, core, target, "eu-west")  # again: nothing is left to move
    for t in tables:
        assert target.read(t).count() > 0
        assert spark_rows(core.read(t)) + spark_rows(target.read(t)) == before[t]


def test_states_across_spans_and_ties(spark):
    spec = HistorySpec("versions", ("k",), ("v",))
    history = spark.createDataFrame([
        (1, datetime(2025, 1, 1, 12), 1, False, "a"), (1, datetime(2025, 1, 9, 12), 2, False, "b"),
        (1, datetime(2025, 1, 9, 12), 3, False, "c"), (1, datetime(2025, 1, 9, 12), 3, False, "c"),
        (1, datetime(2025, 1, 9, 13), 4, True, None), (2, datetime(2025, 1, 2), 5, False, "z"),
    ], "k long, commit_ts timestamp, change_seq long, deleted boolean, v string")
    events = spark.createDataFrame([
        (1, 1, datetime(2025, 1, 1, 11)), (1, 2, datetime(2025, 1, 5)),
        (1, 3, datetime(2025, 1, 9, 11)), (1, 4, datetime(2025, 1, 9, 12)),
        (1, 5, datetime(2025, 2, 1)), (3, 6, datetime(2025, 2, 1)), (2, 7, None),
    ], "k long, n long, at timestamp")
    found = {r.n: r.state and (r.state.deleted, r.state.v)
             for r in states_at(events, "at", history, spec).collect()}
    assert found == {1: None, 2: (False, "a"), 3: (False, "a"), 4: (False, "c"), 5: (True, None),
                     6: None, 7: None}


SCREENED = [
    ("INSERT", None, "REFUSED"),
    ("INSERT", "  ", "REFUSED"),
    ("INSERT", "DROP TABLE accounts", "REFUSED"),
    ("INSERT", "SELECT account_id FROM accounts; DROP TABLE accounts", "REFUSED"),
    ("INSERT", "SELECT account_id, nickname FROM accounts", "REFUSED"),
    ("INSERT", "SELECT account_id, 'a; DROP TABLE x' AS handle FROM accounts; -- done", None),
    ("INSERT", "SELECT account_id, contact.email FROM account_imports", None),
    ("INSERT", "SELECT account_id, contact, 'x' FROM account_imports",
     "Unsupported column type in position: 1: STRUCT"),
    ("INSERT", "SELECT account_id, 'x', contact FROM account_imports",
     "Anonymous column at position: 1"),
    ("UPDATE", "SELECT account_id, array(tags) AS t FROM accounts",
     "Unsupported array column value type in position: 1: ARRAY"),
    ("UPDATE", "SELECT account_id, handle, handle FROM accounts", None),
    ("UPDATE", "SELECT account_id, lower(handle) FROM accounts "
               "UNION ALL SELECT account_id, handle AS handle FROM replica_accounts",
     "Anonymous column at position: 1"),
    ("DELETE", "SELECT account_id + 0 FROM accounts", None),
    ("DELETE", "SELECT account_id, tags FROM accounts",
     "Unsupported key column type in position: 1: ARRAY"),
    ("DELETE", "SELECT account_id, settings FROM accounts", None),
    ("DELETE", "SELECT account_id, settings FROM replica_accounts",
     "Unsupported key column type in position: 1: JSON"),
]


def test_long_numbers_and_deep_nesting_are_json():
    deep = 200_000
    assert is_valid_json_text("9" * 5000)
    assert is_valid_json_text("[" * deep + "]" * deep)
    assert is_valid_json_text('{"a": [1, "x", {}], "b":' * deep + "null" + "}" * deep)
    for wrong in ("[" * deep + "]" * (deep - 1), "[" * deep + "1,]" + "]" * (deep - 1),
                  '{"a":' * deep + "}" * deep, "[" * deep + "]" * deep + " 1",
                  "[" * deep + "01" + "]" * deep, '[{"a" 1}' + "[" * deep):
        assert not is_valid_json_text(wrong)
