"""Checks around jobs: schema checks, copy verification, declaration checks, impact estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.compare import differing_columns
from keyshift.functions.json import json_valid
from keyshift.jobs.common import SHARED_COLUMNS, core_database, replica_database
from keyshift.plans.job import CopyJob, check_job, stage
from keyshift.spec import WriteMode

# (case id, mode, query) of the schema-check examples.
SCHEMA_CHECK_CASES = [
    (1, "INSERT", 'SELECT account_id AS legacy_key, "pending" FROM accounts'),
    (2, "INSERT", "SELECT account_id, contact FROM account_imports"),
    (3, "INSERT", "SELECT import_id, array(contact) AS contacts FROM account_imports"),
    (4, "DELETE", "SELECT contact FROM account_imports"),
    (5, "DELETE", "SELECT tags FROM accounts"),
    (6, "INSERT", "SELECT account_id, handle, email AS handle FROM accounts"),
    (7, "DELETE", "SELECT account_id, entry_no FROM ledger_entries"),
    (8, "INSERT", "SELECT account_id, tags, login_days FROM accounts"),
]


def schema_checks(spark: SparkSession, estate: str) -> DataFrame:
    """The abort message of each example job, NULL when its schema passes."""
    core = core_database(spark, estate)
    rows = [(case, check_job(CopyJob(table="replica_accounts", mode=mode, source=core, query=q)))
            for case, mode, q in SCHEMA_CHECK_CASES]
    return spark.createDataFrame(rows, "case_id bigint, message string")


def differing_ranges(a: DataFrame, b: DataFrame, key: list[str],
                     rows_per_range: int = 5_000) -> DataFrame:
    """Ranges of key hashes in which two tables of the same columns differ: ``_range``, ``_ranges``.

    Each table is reduced to a count and two digests per range, which do not depend on the order of
    rows. Nothing else is shuffled.
    """
    ranges = F.lit(max(1, a.count() // rows_per_range))

    def digests(df: DataFrame, sign: int) -> DataFrame:
        row = [F.xxhash64(*df.columns), F.xxhash64(F.lit("again"), *df.columns)]
        return df.groupBy(F.pmod(F.xxhash64(*key), ranges).alias("_range")).agg(
            (F.count(F.lit(1)) * sign).alias("n"),
            *[(F.sum(r.cast("decimal(20,0)")) * sign).alias(f"d{i}") for i, r in enumerate(row)])

    both = digests(a, 1).union(digests(b, -1)).groupBy("_range").agg(
        *[F.sum(c).alias(c) for c in ("n", "d0", "d1")])
    return both.where("n <> 0 OR d0 <> 0 OR d1 <> 0").select("_range", ranges.alias("_ranges"))


def compare_tables(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys that are missing in ``b``, orphans of ``b``, or different, with the differing columns.

    Only rows in ranges whose digests differ are joined. Where the tables agree, they are read but
    not moved.
    """
    found = F.broadcast(stage(a.sparkSession, differing_ranges(a, b, [key]), "ranges")[0])

    def suspect(df: DataFrame) -> DataFrame:
        return df.join(found, F.pmod(F.xxhash64(key), F.col("_ranges")) == F.col("_range"),
                       "left_semi")

    left, right = suspect(a).alias("a"), suspect(b).alias("b")
    diff = differing_columns([(c, F.col(f"a.{c}"), F.col(f"b.{c}")) for c in a.columns if c != key])
    status = (F.when(F.col(f"b.{key}").isNull(), F.lit("missing"))
              .when(F.col(f"a.{key}").isNull(), F.lit("orphan"))
              .when(F.size(diff) > 0, F.lit("different")))
    return (left.join(right, F.col(f"a.{key}") == F.col(f"b.{key}"), "full")
            .select(F.coalesce(f"a.{key}", f"b.{key}").alias(key), status.alias("status"),
                    F.when(status == "different", diff)
                    .otherwise(F.array().cast("array<string>")).alias("differing_columns"))
            .where(F.col("status").isNotNull()))


def verify_copy(spark: SparkSession, estate: str) -> DataFrame:
    """Keys of accounts and the replica that are missing, orphaned or different in the shared
    columns, with the differing columns in accounts column order."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    return compare_tables(core.read("accounts").select(*SHARED_COLUMNS),
                          replica.read("replica_accounts").select(*SHARED_COLUMNS), "account_id")


def verify_copy_summary(spark: SparkSession, estate: str) -> DataFrame:
    """Counts behind verify_copy: keys missing, orphaned, and differing per shared column."""
    detail = verify_copy(spark, estate)
    statuses = detail.groupBy(F.col("status").alias("item")).agg(F.count(F.lit(1)).alias("keys"))
    columns = (detail.select(F.explode("differing_columns").alias("item"))
               .groupBy("item").agg(F.count(F.lit(1)).alias("keys")))
    return statuses.unionByName(columns)


def estimate_job_impact(spark: SparkSession, estate: str, log_entries: int = 16) -> DataFrame:
    """Rows, distinct keys, keys to update and keys to insert for the replica copy, estimated.

    Both tables give a theta sketch of their keys in one pass, and the sketches are intersected. So
    no keys are joined or shuffled, and nothing is written. ``log_entries`` is the size of a sketch
    as a power of two.
    """
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    batch = core.read("accounts").select("account_id", F.lit(True).alias("_batch"))
    there = replica.read("replica_accounts").select("account_id", F.lit(False).alias("_batch"))

    def sketch(which: F.Column) -> F.Column:
        return F.theta_sketch_agg(F.when(which, F.col("account_id")), F.lit(log_entries))

    sketches = batch.union(there).agg(
        F.count_if("_batch").alias("batch_rows"), sketch(F.col("_batch")).alias("a"),
        sketch(~F.col("_batch")).alias("b"))
    return sketches.select(
        "batch_rows", F.theta_sketch_estimate("a").alias("est_distinct_keys"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("est_existing"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("est_new"))


def _norm_type(text: str) -> str:
    return "".join(text.split()).upper()


def validate_tables_against_specs(spark: SparkSession, estate: str,
                                  tables: tuple[str, ...] = (
                                      "accounts", "replica_accounts", "ledger_entries")) -> DataFrame:
    """Each stored table against its declaration: presence, type, NULLs in NOT NULL columns,
    over-long strings and invalid JSON; one aggregation pass per table."""
    core = core_database(spark, estate)
    replica = replica_database(spark, estate, core.specs)
    parts = []
    schema = ("table_name string, column_name string, declared_type string, stored_type string, "
              "status string, null_violations bigint, length_violations bigint, "
              "json_violations bigint")
    for table in tables:
        db = replica if table == "replica_accounts" else core
        df = db.read(table)
        spec = core.specs[table]
        stored = {f.name.lower(): f for f in df.schema.fields}
        declared = {c.name.lower(): c for c in spec.columns}
        static, aggs, checked = [], [], []
        for c in spec.columns:
            f = stored.get(c.name.lower())
            if f is None:
                static.append((table, c.name, c.data_type.simpleString().upper(), None,
                               "missing", None, None, None))
                continue
            stype = f.dataType.simpleString()
            status = ("ok" if _norm_type(stype) == _norm_type(c.data_type.simpleString())
                      else "type_mismatch")
            col = F.col(f"`{f.name}`")
            nulls = F.count_if(col.isNull()) if not c.nullable else F.lit(0)
            if c.max_length is not None and isinstance(f.dataType, T.StringType):
                longs = F.count_if(F.length(col) > c.max_length)
            else:
                longs = F.lit(0)
            if c.is_json and isinstance(f.dataType, T.StringType):
                bad_json = F.count_if(~json_valid(col))
            else:
                bad_json = F.lit(0)
            i = len(checked)
            aggs += [nulls.cast("bigint").alias(f"n{i}"), longs.cast("bigint").alias(f"l{i}"),
                     bad_json.cast("bigint").alias(f"j{i}")]
            checked.append((c, stype, status))
        for name, f in stored.items():
            if name not in declared:
                static.append((table, f.name, None, f.dataType.simpleString(), "undeclared",
                               None, None, None))
        if static:
            parts.append(spark.createDataFrame(static, schema))
        if checked:
            counts = df.agg(*aggs)
            rows = [F.struct(
                F.lit(table).alias("table_name"), F.lit(c.name).alias("column_name"),
                F.lit(c.data_type.simpleString().upper()).alias("declared_type"),
                F.lit(stype).alias("stored_type"), F.lit(status).alias("status"),
                F.col(f"n{i}").alias("null_violations"), F.col(f"l{i}").alias("length_violations"),
                F.col(f"j{i}").alias("json_violations"))
                for i, (c, stype, status) in enumerate(checked)]
            parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
