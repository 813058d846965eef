"""Jobs that fill new databases: whole copies, copies for tests, settings as typed columns."""

from __future__ import annotations

import json
import re
import secrets
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.json import object_members
from keyshift.functions.pseudonyms import with_new_ids
from keyshift.jobs.common import core_database, empty_database, job_logs
from keyshift.plans.database_copy import copy_tables
from keyshift.plans.job import CopyJob, run_job
from keyshift.sources.database import Database
from keyshift.spec import APPLIED, ColumnSpec, Reference, TableSpec, WriteMode

# ship this module's code with its function, so executors need not have the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPIED = {"accounts": "replica_accounts", "ledger_entries": "ledger_entries",
          "closure_requests": "closure_requests"}

COPIED_DATABASE_SQL = """
WITH arrived AS (
    SELECT account_id, CASE WHEN length(handle) <= 64 AND length(region) <= 16
        AND coalesce(length(display_name) <= 1024, true) AND coalesce(length(email) <= 320, true)
        AND coalesce(json_valid(settings), true) THEN 'applied' ELSE 'BAD_VALUE' END AS outcome
    FROM accounts),
here AS (SELECT account_id FROM arrived WHERE outcome = 'applied')
SELECT 'accounts', account_id, NULL, outcome FROM arrived
UNION ALL
SELECT 'ledger_entries', account_id, entry_no,
    CASE WHEN account_id IN (FROM here) THEN 'applied' ELSE 'NO_PARENT' END FROM ledger_entries
UNION ALL
SELECT 'closure_requests', account_id, request_id,
    CASE WHEN account_id IS NULL OR account_id IN (FROM here) THEN 'applied' ELSE 'NO_PARENT' END
FROM closure_requests
"""

SETTINGS = TableSpec("account_settings", (
    ColumnSpec("account_id", T.LongType(), nullable=False), ColumnSpec("theme", T.StringType()),
    ColumnSpec("lang", T.StringType()), ColumnSpec("notify", T.BooleanType()),
    ColumnSpec("daily_limit", T.LongType())), ("account_id",))


def copy_all(core: Database, target: Database) -> DataFrame:
    """Copy accounts, ledger and closure requests; every source row with its outcome."""
    requests = TableSpec.from_schema(
        "closure_requests", core.read("closure_requests").schema, ["request_id"])
    owner = Reference(("account_id",), "replica_accounts")
    for spec in (core.specs["replica_accounts"], core.specs["ledger_entries"].referring(owner),
                 requests.referring(owner)):
        target.declare(spec, create=True)
    outcomes = copy_tables(core, target, COPIED, f"{target.warehouse}/_logs/copy")
    items = {"accounts": F.lit(None), "ledger_entries": F.col("entry_no"),
             "closure_requests": F.col("request_id")}
    parts = [outcomes[table].select(
        F.lit(table).alias("table_name"), "account_id", item.cast("bigint").alias("item_id"),
        "outcome") for table, item in items.items()]
    return parts[0].union(parts[1]).union(parts[2])


def copy_database(spark: SparkSession, estate: str) -> DataFrame:
    """Accounts, their ledger and their closure requests copied into a new database.

    Entries and requests whose account did not arrive there are refused.
    """
    core = core_database(spark, estate)
    return copy_all(core, empty_database(spark, core.specs, [], "copy"))


def copy_to_test_database(spark: SparkSession, estate: str,
                          secret: str | None = None) -> DataFrame:
    """Accounts and their ledger without personal data, for tests; the entries with their accounts.

    Account ids are replaced in both tables alike. The secret behind them is drawn anew for each
    copy unless it is given, and is kept nowhere.
    """
    core = core_database(spark, estate)
    tables = ["accounts", "ledger_entries"]
    test = empty_database(spark, {t: core.specs[t] for t in tables}, tables, "test")
    secret = secret or secrets.token_hex(32)
    masked = {"accounts": ["display_name", "email", "avatar", "settings", "birth_date"],
              "ledger_entries": ["memo", "meta"]}
    for table, blank in masked.items():
        rows = with_new_ids(core.read(table), "account_id", secret)
        rows = rows.withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in blank})
        if table == "accounts":
            rows = rows.withColumn("handle", F.concat(F.lit("user"), F.col("account_id")))
        report, failures = job_logs(test, f"copy-{table}")
        run_job(spark, CopyJob(table=table, mode=WriteMode.INSERT, destination=test, batch=rows,
                               report_path=report, failure_path=failures))
    entry = ["entry_no", "amount", "currency", "kind", "posted_at", "memo"]
    accounts = test.read("accounts").select(
        "account_id", "handle", "region", "balance", "created_at")
    entries = test.read("ledger_entries").select("account_id", *entry)
    alone = accounts.join(entries.select("account_id").distinct(), "account_id", "left_anti")
    return (entries.join(accounts, "account_id", "left").select(*accounts.columns, *entry)
            .unionByName(alone, allowMissingColumns=True))


def typed_settings(text: str) -> tuple | None:
    """Theme, language, notify flag and daily limit of a settings object; None if they don't fit."""
    members = object_members(text)
    if members is None:
        return None
    found: dict[str, object] = {}
    for name, value in members:
        if name not in ("theme", "lang", "notify", "daily_limit"):
            continue
        if name in found:
            return None
        if value == "null":
            found[name] = None
        elif name in ("theme", "lang") and value.startswith('"'):
            found[name] = json.loads(value)
            if re.search("[\ud800-\udfff]", found[name]):  # half a character, which no text holds
                return None
        elif name == "notify" and value in ("true", "false"):
            found[name] = value == "true"
        elif (name == "daily_limit" and re.fullmatch("-?[0-9]{1,19}", value)
              and -2**63 <= int(value) < 2**63):
            found[name] = int(value)
        else:
            return None
    return tuple(found.get(name) for name in ("theme", "lang", "notify", "daily_limit"))


@F.pandas_udf(T.StructType([T.StructField("fits", T.BooleanType()), *SETTINGS.schema.fields[1:]]))
def _settings_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [typed_settings(t) for t in texts]
    table = pd.DataFrame([(r is not None, *(r or [None] * 4)) for r in rows],
                         columns=["fits", "theme", "lang", "notify", "daily_limit"], dtype=object)
    return table.astype({"fits": "bool", "notify": "boolean", "daily_limit": "Int64"})


def move_settings_to_columns(spark: SparkSession, estate: str) -> DataFrame:
    """The JSON settings of accounts as typed columns of a new table, and those that don't fit."""
    core = core_database(spark, estate)
    target = empty_database(spark, {SETTINGS.name: SETTINGS}, [SETTINGS.name], "settings")
    rows = (core.read("accounts").where(F.col("settings").isNotNull())
            .select("account_id", _settings_udf("settings").alias("s")))
    report, failures = job_logs(target, "move-settings")
    result = run_job(spark, CopyJob(
        table=SETTINGS.name, mode=WriteMode.INSERT, destination=target,
        batch=rows.select("account_id", "s.theme", "s.lang", "s.notify", "s.daily_limit", "s.fits"),
        valid_column="fits", report_path=report, failure_path=failures)).rows()
    fits = F.col("outcome") == APPLIED
    return result.select("account_id", "outcome", *[
        F.when(fits, F.col(c)).alias(c) for c in ("theme", "lang", "notify", "daily_limit")])
