"""keyshift: query-driven bulk changes to keyed tables, on Spark.

A job runs a Spark SQL query (on current data or on a table's history as of a past time) and
applies each result row to a destination table by primary key as an insert, update, upsert,
replace or delete. Rows that cannot be applied are set aside with a reason while the rest go
through; every attempted change can be reported, and a dry run previews a job without writing.
"""

from keyshift.operators import (
    BatchStats, SchemaCheckError, check_batch_schema, conform, plan_mutations, render_batch)
from keyshift.plans import CopyJob, JobResult, run_job
from keyshift.sources import Database, HistorySpec, parse_read_time, snapshot
from keyshift.spec import ColumnSpec, TableSpec, WriteMode, specs_from_table

__all__ = [
    "BatchStats", "ColumnSpec", "CopyJob", "Database", "HistorySpec", "JobResult",
    "SchemaCheckError", "TableSpec", "WriteMode", "check_batch_schema", "conform",
    "parse_read_time", "plan_mutations", "render_batch", "run_job", "snapshot",
    "specs_from_table",
]
