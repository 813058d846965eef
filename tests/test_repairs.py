"""Repairs and updates of accounts: results against SQL, and the laws they keep."""

import os

import pytest

from keyshift import CopyJob, run_job
from keyshift.jobs import imports, repairs
from keyshift.jobs.common import core_database
from tests.rows import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (repairs.undo_changes_between, repairs.UNDONE_PERIOD_SQL),
    (repairs.repair_nan_credit_limits, repairs.REPAIRED_LIMITS_SQL),
    (repairs.build_account_timeline, repairs.TIMELINE_SQL),
    (imports.apply_latest_feed_lines, imports.LATEST_LINES_SQL)], ids=lambda x: getattr(
        x, "__name__", ""))
def test_job_matches_sql(spark, estate01, job, sql):
    assert_same_rows(job(spark, estate01), sql, estate01)


def test_mistake_is_undone(spark, estate):
    changes = repairs.undo_mistaken_job(spark, estate).cache()
    west = duck_rows("SELECT account_id, email, balance FROM accounts WHERE region = 'eu-west'",
                     estate)
    closed = duck_rows("SELECT DISTINCT account_id FROM closure_requests JOIN accounts "
                       "USING (account_id) WHERE lower(trim(status)) = 'approved'", estate)
    blank = spark_rows(changes.where("job = 1").select("account_id", "deleted", "email", "balance"))
    assert blank == {(r[0], False, None, None): 1 for r in west}
    assert spark_rows(changes.where("job = 2 AND deleted AND handle IS NULL")
                      .select("account_id")) == closed
    cured = spark_rows(changes.where("job = 3").select("account_id", "email", "balance"))
    assert cured == {r: 1 for r in west if r[:1] not in closed} and cured


def test_repair_leaves_other_parts_alone(spark, estate01):
    core = core_database(spark, estate01)
    core.divide("accounts", 16)
    before = set(core.parts("accounts").rows.inputFiles())
    run_job(spark, CopyJob(table="accounts", mode="UPDATE", source=core, destination=core,
                           query=repairs.NAN_LIMITS))
    after = set(core.parts("accounts").rows.inputFiles())
    assert 0 < len(after - before) <= 2 and all(os.path.exists(f[7:]) for f in before)
    version = core.location("accounts")
    again = run_job(spark, CopyJob(table="accounts", mode="UPDATE", source=core, destination=core,
                                   query=repairs.NAN_LIMITS))
    assert core.location("accounts") == version and again.counts == {}
