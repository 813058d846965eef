"""Copies of several tables into another database in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.plans.job import CopyJob, publish_result, run_job
from keyshift.sources.database import Database
from keyshift.spec import APPLIED, TableSpec, WriteMode

PINNED = "_copied_versions"
COPY = "database_copy"


def parents_first(specs: list[TableSpec]) -> list[TableSpec]:
    """``specs`` in an order in which every table comes after those that it refers to."""
    left, ordered = list(specs), []
    while left:
        names = {s.name for s in left}
        ready = [s for s in left if not names & {r.parent for r in s.references if r.parent != s.name}]
        if not ready:
            raise ValueError(f"tables refer to each other in a circle: {sorted(names)}")
        ordered += ready
        left = [s for s in left if s not in ready]
    return ordered


def _pin(source: Database, tables: list[str]) -> dict[str, str]:
    """The versions that all ``tables`` had at one moment.

    Versions never come back, so if two readings agree, all of them held between the two.
    """
    seen: dict[str, str] = {}
    while True:
        now = {t: source.location(t) for t in tables}
        if now == seen:
            return now
        seen = now


def copy_tables(source: Database, target: Database, tables: dict[str, str],
                logs: str) -> dict[str, DataFrame]:
    """INSERT whole tables (name in ``source``: name in ``target``) into declared, empty ones.

    All are read as they were at one moment. Those that others refer to come first, so a row whose
    parent was refused is refused too. Columns that the target does not declare are left out.
    Returns for each source table the key and reference columns of every row, and its ``outcome``.

    The target keeps the versions read, and marks every table that is done. So a copy that was
    stopped can be called again and ends as it would have, whatever has happened to the source.
    """
    spark = target.spark
    if not target.exists(PINNED):
        target.publish(PINNED, spark.createDataFrame(
            list(_pin(source, list(tables)).items()), "name string, location string"))
    pinned = {r.name: r.location for r in target.read(PINNED).collect()}
    names = {copy: name for name, copy in tables.items()}
    outcomes = {}
    for spec in parents_first([target.specs[copy] for copy in names]):
        name, kept = names[spec.name], f"_{spec.name}_outcomes"
        if target.last_batch(spec.name, COPY) < 0:
            rows = source.version(name, pinned[name])
            job = CopyJob(
                table=spec.name, mode=WriteMode.INSERT, destination=target,
                batch=rows.select([c for c in rows.columns if spec.column(c)]),
                report_path=f"{logs}/{spec.name}/report",
                failure_path=f"{logs}/{spec.name}/failures", stream_batch=(COPY, 0))
            result = run_job(spark, job, publish=False)
            shown = dict.fromkeys([*spec.key, *[c for r in spec.references for c in r.columns]])
            target.publish(kept, result.rows().select(*shown, "outcome"))
            publish_result(job, result)
        outcomes[name] = target.read(kept)
    return outcomes
