"""A bulk-change job: run a query, turn its rows into mutations and apply them by primary key.

Order of work:

1. run the source query (as of a time if given) or take a ready DataFrame;
2. check the query's schema (aborts: nothing is written);
3. bind it to the destination's declaration and stage it once as Parquet in the shared scratch
   folder, numbering the rows; the report, the failure log and the new table all read this one
   copy, so a non-deterministic query cannot give them different rows, and a lost executor
   recomputes from the staged copy;
4. write the mutation report (every attempted row) if a report path is set;
5. dry run: stop here, without reading the destination;
6. classify the rows against the destination, write the new table to a fresh folder (of a divided
   table, the parts that change), write the changes for the table's history if it has one, write the
   failure log (rejected rows) if a path is set, and only then switch the table name to the new
   version. A job stopped before that switch leaves the destination as it was. If no row is written
   or deleted, the table keeps its version.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.operators.apply import BatchStats, MutationPlan, plan_mutations
from keyshift.operators.changes import changed_rows
from keyshift.operators.checks import SchemaCheckError, check_batch_schema
from keyshift.operators.conform import RANK, SOURCE_LINE, Conformed, conform, qcol
from keyshift.operators.references import reject_orphans
from keyshift.operators.report import mutation_line, render_batch, write_lines
from keyshift.session import STORED, scratch_path
from keyshift.sources.database import Database
from keyshift.sources.history import parse_read_time
from keyshift.sources.parts import Parts
from keyshift.sources.query import SourceBatch, run_source_query
from keyshift.spec import APPLIED, TableSpec, WriteMode


@dataclass
class CopyJob:
    """Parameters of one job. ``query`` runs in ``source``; ``batch`` may replace both."""

    table: str
    mode: WriteMode | str
    destination: Database | None = None
    query: str | None = None
    source: Database | None = None
    batch: DataFrame | None = None
    spec: TableSpec | None = None
    key: tuple[str, ...] | None = None
    as_of: str | datetime | None = None
    dry_run: bool = False
    report_path: str | None = None
    failure_path: str | None = None
    counts_path: str | None = None  # rows applied and rejected per reason, as Parquet
    valid_column: str | None = None
    # columns of the batch that are not written: of rows with one key, the greatest wins
    latest_by: tuple[str, ...] = ()
    stream_batch: tuple[str, int] | None = None  # recorded together with the new table version


@dataclass
class JobResult:
    """What a job did. ``outcomes`` has the query's columns (``_q0..``), ``_reason``, ``_bad``."""

    mode: WriteMode
    labels: list[str]
    report: DataFrame
    outcomes: DataFrame | None = None
    table: DataFrame | None = None
    counts: dict[str, int] = field(default_factory=dict)
    conformed: Conformed | None = None
    new_version: str | None = None  # folder of the table after the job
    replaces: str | None = None  # folder of the table that the job read

    def rejected(self) -> DataFrame:
        """Rejected rows with their original column names and types, plus ``reason`` and
        ``bad_columns``."""
        rows = self.outcomes.where(F.col("_reason").isNotNull())
        return rows.select(*[F.col(qcol(i)).alias(n) for i, n in enumerate(self.labels)],
                           F.col("_reason").alias("reason"), F.col("_bad").alias("bad_columns"))

    def rows(self) -> DataFrame:
        """All rows with their original column names and types, and their ``outcome``: ``applied``
        or the reason why not."""
        return self.outcomes.select(
            *[F.col(qcol(i)).alias(n) for i, n in enumerate(self.labels)],
            F.coalesce("_reason", F.lit(APPLIED)).alias("outcome"))

    def failure_lines(self) -> DataFrame:
        """One line per rejected row: the mutation, or the reason and the row's source line."""
        line = mutation_line(self.conformed, self.conformed.spec.name)
        if SOURCE_LINE in self.outcomes.columns:
            line = F.concat_ws(" ", "_reason", SOURCE_LINE)
        return self.outcomes.where(F.col("_reason").isNotNull()).select(line.alias("line"))


def _size_estimate(schema: T.StructType, names: list[str]) -> F.Column:
    total = F.lit(0).cast("long")
    for name in names:
        c, kind = F.col(f"`{name}`"), schema[name].dataType
        texts = (T.StringType, T.BinaryType)
        if isinstance(kind, texts):
            total += F.coalesce(F.octet_length(c), F.lit(0))
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, texts):
            total += F.coalesce(F.aggregate(
                c, F.lit(0).cast("long"),
                lambda sum_, x: sum_ + F.coalesce(F.octet_length(x), F.lit(0)) + 16), F.lit(0))
        elif isinstance(kind, T.ArrayType):
            total += F.greatest(F.size(c), F.lit(0)) * 16
        total += 16
    return total


def _storable(df: DataFrame) -> DataFrame:
    """Parquet stores no NULL-typed columns; an all-NULL column is kept as a string column."""
    cols = []
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, T.NullType):
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.NullType):
            cols.append(F.col(f"`{f.name}`").cast("array<string>").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def stage(spark: SparkSession, df: DataFrame, label: str = "batch",
          keys: list[str] | None = None) -> tuple[DataFrame, BatchStats]:
    """Write ``df`` once to the shared scratch folder and read it back, measuring its size."""
    path = scratch_path(spark, label)
    df = _storable(df)
    obs = Observation(label)
    measured = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          *[F.coalesce(F.sum(_size_estimate(df.schema, names)), F.lit(0)).alias(what)
                            for what, names in (("bytes", df.columns), ("key_bytes", keys or []))])
    measured.write.parquet(path, **STORED)
    metrics = obs.get
    return spark.read.parquet(path), BatchStats(
        *[int(metrics[what]) for what in ("rows", "bytes", "key_bytes")])


def resolve_spec(job: CopyJob) -> TableSpec:
    if job.spec is not None:
        return job.spec.renamed(job.table) if job.spec.name != job.table else job.spec
    if job.destination is not None and job.destination.spec(job.table) is not None:
        return job.destination.spec(job.table)
    if job.destination is not None and job.key and job.destination.exists(job.table):
        return TableSpec.from_schema(job.table, job.destination.read(job.table).schema, job.key)
    raise ValueError(f"no declaration for destination table {job.table!r}")


def source_rows(job: CopyJob) -> SourceBatch:
    as_of = parse_read_time(job.as_of) if job.as_of else None
    if job.batch is not None:
        if as_of is not None:
            raise ValueError("a read time needs a query, not a ready batch")
        return SourceBatch(job.batch, set())
    if job.source is None or not job.query or not job.query.strip():
        raise ValueError("a job needs a query and a source database")
    return run_source_query(job.source, job.query, as_of)


def check_job(job: CopyJob) -> str | None:
    """Run only the query and the schema checks; the abort message, or None if the job passes."""
    src = source_rows(job)
    try:
        check_batch_schema(src.df.schema, WriteMode.parse(job.mode), src.unnamed)
    except SchemaCheckError as e:
        return str(e)
    return None


def _write(job: CopyJob, spec: TableSpec, plan: MutationPlan, parts: Parts | None,
           stats: BatchStats) -> str | None:
    """Write the destination's next version and its changes; None if nothing changes."""
    db, table = job.destination, job.table
    count = parts.count if parts else db.parts_wanted(table, stats.bytes)
    if parts and not parts.touched and not job.stream_batch:
        return None
    if count > 1:
        db.declare(spec)
        path = db.write_parts(table, plan.new_dest, count, parts and parts.touched,
                              job.stream_batch)
    else:
        path = db.write_version(table, plan.new_dest, job.stream_batch)
    if table in db.histories:
        after = db.version(table, path, parts and parts.touched)
        db.write_changes(table, path, changed_rows(plan.keys, after, db.histories[table],
                                                   WriteMode.parse(job.mode) is WriteMode.DELETE))
    return path


def run_job(spark: SparkSession, job: CopyJob, *, publish: bool = True) -> JobResult:
    """Run one job to the end; see the module documentation for the order of work.

    With ``publish=False`` everything is written but the table name is not switched, which is
    what a job stopped just before its last step leaves behind.
    """
    mode = WriteMode.parse(job.mode)
    version = None  # of the destination before the query reads anything
    if not job.dry_run and job.destination is not None and job.destination.exists(job.table):
        version = job.destination.location(job.table)
    src = source_rows(job)
    rows = src.df
    if job.latest_by:
        rows = rows.withColumn(RANK, F.struct(*job.latest_by)).drop(*job.latest_by)
    query_df = rows.drop(SOURCE_LINE, RANK, *[job.valid_column] if job.valid_column else [])
    check_batch_schema(query_df.schema, mode, src.unnamed)
    labels = list(query_df.columns)

    if job.dry_run:
        report = render_batch(query_df, job.table, mode)
        write_lines(report, job.report_path)
        return JobResult(mode, labels, report)

    spec = resolve_spec(job)
    conformed = conform(rows, spec, mode, job.valid_column)
    # bound columns that merely rename a query column are not stored twice
    keys = [conformed.renames.get(k, k) for k in conformed.key_cols if k is not None]
    staged, stats = stage(spark, conformed.without_renames(), keys=keys)
    c = replace(conformed, df=conformed.with_renames(staged))
    report = staged.select(mutation_line(c, job.table).alias("line"))
    write_lines(report, job.report_path)

    db = job.destination
    if c.job_reason is None and c.mode is not WriteMode.DELETE and spec.references:
        c = reject_orphans(c, lambda parent: db.read(parent).select(*db.spec(parent).key),
                           lambda df: stage(spark, df, "orphans")[0])
    parts = db.parts(job.table)
    plan = plan_mutations(c, db.read(job.table), stats, lambda df: stage(spark, df, "verdicts"),
                          parts)
    counts = {(r[0] or APPLIED): int(r[1])
              for r in plan.outcomes.groupBy("_reason").count().collect()}
    result = JobResult(mode, labels, report, plan.outcomes, None, counts, c)
    # a batch that is empty or wholly rejected leaves the destination's version in place, as does
    # one that deletes only keys which are not there
    changes = APPLIED in counts and (
        mode is not WriteMode.DELETE or parts is not None or not plan.keys.isEmpty())
    new_version = None
    if job.stream_batch or changes:
        new_version = _write(job, spec, plan, parts, stats)
    if job.failure_path:
        write_lines(result.failure_lines(), job.failure_path)
    if job.counts_path:
        rows = spark.createDataFrame(list(result.counts.items()), "outcome string, rows bigint")
        rows.coalesce(1).write.mode("overwrite").parquet(job.counts_path)
    result.new_version, result.replaces = new_version, version
    if publish:
        publish_result(job, result)
    result.table = db.read(job.table)
    return result


def publish_result(job: CopyJob, result: JobResult) -> None:
    """Switch the destination to the job's result.

    Raises :class:`~keyshift.sources.database.ChangedMeanwhile` if another job was faster.
    """
    if result.new_version is not None:
        job.destination.repoint(job.table, result.new_version, replaces=result.replaces)
