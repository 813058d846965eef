"""Apply a conformed batch to a destination by primary key, in one of five write modes.

Every batch row ends up applied or rejected with one reason. Keys match by equality, with NULL equal
to NULL where a key column may be NULL.
Repeated keys in the batch are not de-duplicated beforehand: per key the row with the greatest
``_rank`` wins, if the batch has that column, and among equals the one with the smallest ``_row_id``.
In INSERT mode the other rows fail with ``ALREADY_EXISTS``, in the other modes they count as applied
and overwritten.

A destination that is divided into parts is read and rebuilt only where the batch has keys that
change it.

Plan shape (``dest`` may be far larger than the batch):

* verdicts: which rows are not applied as they stand (a key that is there or not, a repeated key)
  is settled on keys and row numbers alone. The other columns of the batch take no part, and rows
  rejected before never enter. ``groupBy(key)`` aggregates before its shuffle, so a hot key does not
  gather in one task;
* existence: only the key columns of ``dest`` are read;
* apply: the accepted rows are the batch minus the verdicts, by row number, which has no hot values.
  INSERT is a union, UPDATE / INSERT_OR_UPDATE a left join of ``dest`` with the accepted rows,
  REPLACE / DELETE an anti join plus a union. No full outer join, so ``dest`` is never shuffled when
  the batch side is broadcast.

Broadcasts are used only when the batch's measured size (:class:`BatchStats`) is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise the joins are planned as shuffles on the key
and adaptive execution may still switch them or split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.conform import RANK, ROW_ID, Conformed
from keyshift.sources.parts import Parts
from keyshift.spec import ALREADY_EXISTS, BAD_VALUE, NOT_FOUND, WriteMode

# Verdict on a row that counts as applied but whose key another row of the batch also writes.
OVERWRITTEN = "OVERWRITTEN"


@dataclass(frozen=True)
class BatchStats:
    """Measured size of a staged batch: rows, approximate bytes, and those of its keys."""

    rows: int
    bytes: int
    key_bytes: int


@dataclass
class MutationPlan:
    """``outcomes``: every batch row with ``_reason`` (NULL when applied) and ``_bad``.
    ``new_dest``: the destination after the job, in declared column order; of a divided one, the
    parts that change. ``keys``: those of the rows that were written or deleted."""

    outcomes: DataFrame
    new_dest: DataFrame | None
    keys: DataFrame | None = None


def broadcast_limit(spark) -> int:
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    digits = "".join(ch for ch in text if ch.isdigit() or ch == "-")
    try:
        value = int(digits)
    except ValueError:
        return 10 * 1024 * 1024
    units = text.strip().lower()
    if units.endswith(("k", "kb")):
        value *= 1024
    elif units.endswith(("m", "mb")):
        value *= 1024 ** 2
    elif units.endswith(("g", "gb")):
        value *= 1024 ** 3
    return value


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def join_keys(left: DataFrame, right: DataFrame, lkeys: list[str], rkeys: list[str],
              how: str, nulls: bool = True) -> DataFrame:
    """Join by equality of the keys; with ``nulls``, NULL equals NULL."""
    cond = [F.col(a).eqNullSafe(F.col(b)) if nulls else F.col(a) == F.col(b)
            for a, b in zip(lkeys, rkeys)]
    return left.join(right, cond, how)


def _dest_row(c: Conformed, src: DataFrame) -> DataFrame:
    """Rows of ``src`` as destination rows: supplied values, NULL elsewhere."""
    return src.select(*[
        (F.col(c.bound[col.name]) if col.name in c.bound else F.lit(None).cast(col.data_type))
        .alias(col.name)
        for col in c.spec.columns])


def _present_keys(dest: DataFrame, dest_keys: list[str], names: list[str], keys: DataFrame,
                  key_names: list[str], small_keys: bool, nulls: bool) -> DataFrame:
    """Keys of ``dest``; with few keys in the batch, only those that it has, to be broadcast."""
    present = dest.select(*[F.col(k).alias(n) for k, n in zip(dest_keys, names)])
    if not small_keys:
        return present
    return F.broadcast(join_keys(present, F.broadcast(keys), names, key_names, "left_semi",
                               nulls))


def _verdicts(c: Conformed, dest: DataFrame, dest_keys: list[str], small_keys: bool) -> DataFrame:
    """``_row`` and ``_verdict`` of the valid rows that are not applied as they stand."""
    mode, n, nulls = c.mode, range(len(dest_keys)), c.spec.null_keys
    kn, gn, en = [f"_k{i}" for i in n], [f"_g{i}" for i in n], [f"_e{i}" for i in n]
    ranked = [RANK] if RANK in c.df.columns else []
    rows = c.df.where(F.col("_reason0").isNull()).select(
        F.col(ROW_ID).alias("_row"), *ranked, *[F.col(k).alias(a) for k, a in zip(c.key_cols, kn)])
    first = F.max_by("_row", F.struct(RANK, -F.col("_row"))) if ranked else F.min("_row")
    groups = rows.groupBy(*[F.col(k).alias(g) for k, g in zip(kn, gn)]).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("_times"))

    later = F.col("_row") != F.col("_first")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    if mode is WriteMode.INSERT:
        refused, verdict = exists, F.when(exists | later, F.lit(ALREADY_EXISTS))
    elif mode is WriteMode.UPDATE:
        refused = ~exists
        verdict = F.when(refused, F.lit(NOT_FOUND)).when(later, F.lit(OVERWRITTEN))
    elif mode is WriteMode.INSERT_OR_UPDATE and c.missing_required:
        # a new key would get NULL in a NOT NULL column that the batch does not supply
        refused = ~exists
        verdict = F.when(refused, F.lit(BAD_VALUE)).when(later, F.lit(OVERWRITTEN))
    else:
        refused, verdict = None, F.when(later, F.lit(OVERWRITTEN))

    if refused is None:
        groups = groups.where(F.col("_times") > 1)
    else:
        present = _present_keys(dest, dest_keys, en, rows.select(*kn), kn, small_keys, nulls)
        groups = (join_keys(groups, present.withColumn("_exists", F.lit(True)), gn, en, "left", nulls)
                  .where(refused | (F.col("_times") > 1)))
    return (join_keys(rows, _maybe_broadcast(groups, small_keys), kn, gn, "inner", nulls)
            .select("_row", verdict.alias("_verdict")).where(F.col("_verdict").isNotNull()))


def plan_mutations(c: Conformed, dest: DataFrame, stats: BatchStats | None = None,
                   keep: Callable[[DataFrame], tuple[DataFrame, BatchStats]] | None = None,
                   parts: Parts | None = None) -> MutationPlan:
    """Classify every row of ``c`` against ``dest`` and build the destination after the job.

    ``keep`` stores a DataFrame and returns it with its measured size. The verdicts go through it,
    so that the new table, the failure log and the counts do not each work them out again. With
    ``parts``, those of ``dest``, its other parts are left out of the result.
    """
    spec, mode, nulls = c.spec, c.mode, c.spec.null_keys
    limit = broadcast_limit(dest.sparkSession)
    small = stats is not None and stats.bytes <= limit
    small_keys = stats is not None and stats.key_bytes <= limit

    def typed(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(col.name).cast(col.data_type).alias(col.name)
                             for col in spec.columns])

    dest = typed(dest)
    dest_keys = [k.name for k in spec.key_columns()]
    kn = [f"_k{i}" for i in range(len(spec.key))]
    b = c.df

    if c.job_reason is not None:
        # nothing in the batch can be applied: the destination stays as it is
        return MutationPlan(b.withColumn("_reason", F.col("_reason0")), dest)

    valid = b.where(F.col("_reason0").isNull())
    if parts is not None:
        dest = typed(parts.holding(valid, c.key_cols))
    if mode is WriteMode.DELETE:
        outcomes = b.withColumn("_reason", F.col("_reason0"))
        doomed = valid.select(*[F.col(k).alias(n) for k, n in zip(c.key_cols, kn)])
        doomed = _maybe_broadcast(doomed, small_keys)
        gone = join_keys(dest.select(*dest_keys), doomed, dest_keys, kn, "left_semi", nulls)
        if parts is not None:
            dest = typed(parts.holding(gone, dest_keys))
        left = join_keys(dest, doomed, dest_keys, kn, "left_anti", nulls)
        return MutationPlan(outcomes, left, gone)

    verdicts, few = _verdicts(c, dest, dest_keys, small_keys), False
    if keep is not None:
        verdicts, size = keep(verdicts)
        few = size.bytes <= limit
    verdicts = _maybe_broadcast(verdicts, few)
    same_row = F.col(ROW_ID) == F.col("_row")
    reason = F.coalesce("_reason0", F.when(F.col("_verdict") != OVERWRITTEN, F.col("_verdict")))
    outcomes = b.join(verdicts, same_row, "left").withColumn("_reason", reason)
    if mode is WriteMode.INSERT_OR_UPDATE and c.missing_required:
        outcomes = outcomes.withColumn("_bad", F.when(
            F.col("_verdict") == BAD_VALUE, F.array(*[F.lit(m) for m in c.missing_required]))
            .otherwise(F.col("_bad")))
    outcomes = outcomes.drop("_row", "_verdict")
    accepted = valid.join(verdicts, same_row, "left_anti")
    keys = accepted.select(*[F.col(k).alias(n) for k, n in zip(c.key_cols, kn)])
    if parts is not None:
        dest = typed(parts.holding(keys, kn))

    if mode is WriteMode.INSERT:
        new = dest.unionByName(_dest_row(c, accepted))
    elif mode is WriteMode.REPLACE:
        kept = join_keys(dest, _maybe_broadcast(keys, small_keys), dest_keys, kn, "left_anti",
                         nulls)
        new = kept.unionByName(_dest_row(c, accepted))
    else:
        changed = [col.name for col in spec.columns
                   if col.name in c.bound and col.name not in spec.key]
        un = {name: f"_u{j}" for j, name in enumerate(changed)}
        upd = accepted.select(*[F.col(k).alias(n) for k, n in zip(c.key_cols, kn)],
                              *[F.col(c.bound[name]).alias(un[name]) for name in changed],
                              F.lit(True).alias("_hit"))
        merged = join_keys(dest, _maybe_broadcast(upd, small), dest_keys, kn, "left", nulls)
        new = merged.select(*[
            (F.when(F.col("_hit"), F.col(un[col.name])).otherwise(F.col(col.name))
             if col.name in un else F.col(col.name)).alias(col.name)
            for col in spec.columns])
        if mode is WriteMode.INSERT_OR_UPDATE and not c.missing_required:
            en = [f"_e{i}" for i in range(len(spec.key))]
            present = _present_keys(dest, dest_keys, en, keys, kn, small_keys, nulls)
            new = new.unionByName(_dest_row(c, join_keys(
                accepted, present, c.key_cols, en, "left_anti", nulls)))
    return MutationPlan(outcomes, new, keys.toDF(*dest_keys))
